"""Near-duplicate texts: five-word shingles, MinHash prefixes, and exact verification.

Every text gets a MinHash signature for each of several trees. Texts whose
signatures in a tree have a common prefix are candidates. The prefix is as long
as it can be for pairs at the least similarity to meet in at least one tree
with the target probability. Candidates that hang together are then compared
exactly, by their full sets of shingles.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek import config
from mixweek.llm import groups
from mixweek.llm.groups import lowest_linked

WORDS, LEAST_SIMILARITY, TARGET_RECALL = 5, 0.8, 0.995
#: Trees and the longest prefix of one. Each tree has signature values of its own, so that trees fail independently.
TREES, LONGEST_PREFIX = 24, 10
#: Texts that one task compares at most from each side, and characters of texts it gathers about.
BLOCK_ROWS, BUNDLE_CHARS = 400, 8_000_000
#: Characters hashed together; a longer text makes a longer batch.
BATCH_CHARS = 1_000_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers over their whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_length(least: float = LEAST_SIMILARITY, target: float = TARGET_RECALL, trees: int = TREES,
                  longest: int = LONGEST_PREFIX) -> int:
    """The longest prefix with which pairs of similarity ``least`` are found with probability ``target``."""
    length = longest
    while length > 1 and 1 - (1 - least ** length) ** trees < target:
        length -= 1
    return length


class WordHashes:
    """Hashes of words, remembered while a task runs; at most a million at a time."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of all texts, and the number of words of each text."""
        from xxhash import xxh3_64_intdigest
        split = [text.split() for text in texts]
        known = self.known
        if len(known) > 1_000_000:
            known.clear()
        for words in split:
            for word in set(words).difference(known):
                known[word] = xxh3_64_intdigest(word)
        counts = np.array([len(words) for words in split], np.int64)
        hashes = np.fromiter((known[word] for words in split for word in words), np.uint64, int(counts.sum()))
        return hashes, counts


def shingles(hashes: np.ndarray, counts: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``words`` words, and their numbers. A shorter text is one run."""
    padded = np.concatenate((hashes, np.zeros(words - 1, np.uint64)))
    sums = np.zeros(len(hashes), np.uint64)
    owner = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))  # words from here to the text's end
    for k in range(words):
        part = padded[k:k + len(hashes)]
        sums += np.where(left > k, part, np.uint64(0)) * np.uint64(pow(int(_MULTIPLIER), k, 1 << 64))
    first = np.concatenate(([True], owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, bool)
    keep = (left >= words) | first
    return mix(sums[keep]), np.bincount(owner[keep], minlength=len(counts))


def signatures(values: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """MinHash signatures of texts with at least one shingle each: ``length`` values for every tree."""
    random = np.random.default_rng(1)
    factors = random.integers(0, 1 << 32, TREES * length, dtype=np.uint32) | np.uint32(1)
    shifts = random.integers(0, 1 << 32, TREES * length, dtype=np.uint32)
    starts, small = np.cumsum(counts) - counts, (values >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(small * a + b, starts) for a, b in zip(factors, shifts)], 1)


def tree_keys(signature: np.ndarray, length: int) -> np.ndarray:
    """For each text and tree, a hash of the tree's number and of its ``length`` signature values."""
    keys = []
    for tree in range(TREES):
        key = np.full(len(signature), tree + 1, np.uint64)
        for place in range(tree * length, (tree + 1) * length):
            key = mix(key * _MULTIPLIER + signature[:, place])
        keys.append(key)
    return np.stack(keys, 1).view(np.int64)


def sign(docs: DataFrame, length: int) -> DataFrame:
    """Each document's id, a hash of its words, its number of characters and its keys in the forest."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest
        words = WordHashes()

        def signed(ids: list, texts: list[str]) -> pa.RecordBatch:
            hashes, counts = words.of(texts)
            ends = np.cumsum(counts)
            full = np.flatnonzero(counts)
            keys = np.zeros((0, TREES), np.int64)
            if len(full):
                keys = tree_keys(signatures(*shingles(hashes, counts[full]), length), length)
            raw = [hashes[end - count:end].tobytes() for end, count in zip(ends, counts)]
            offsets = np.concatenate(([0], np.cumsum(np.where(counts, TREES, 0)))).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([xxh3_128_digest(r) for r in raw], pa.binary()),
                 pa.array([len(t) for t in texts], pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))], ["doc_id", "words", "chars", "keys"])

        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BATCH_CHARS:
                    yield signed(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield signed(ids, texts)

    return docs.select("doc_id", "text").mapInArrow(add, "doc_id long, words binary, chars long, keys array<long>")


def link_texts(docs: DataFrame, least: float = LEAST_SIMILARITY, target: float = TARGET_RECALL) -> DataFrame:
    """Each document's group of near duplicates and its number of links.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Words are what white space separates; a text of fewer than five words is
    one shingle. Returns doc_id, copy_of (smallest doc_id with the same words),
    n_links (other documents of similarity ``least`` or more, copies included),
    class_id (smallest doc_id reachable by links) and kept (doc_id = class_id).
    Texts without words, null ones included, are linked to nothing. Rows
    without a doc_id are left out.
    """
    config.pickle_by_value(groups, sys.modules[__name__])
    docs = docs.where(F.col("doc_id").isNotNull())
    signed = config.cut_lineage(sign(docs, prefix_length(least, target)), "signed")
    copies = config.cut_lineage(signed.where(F.size("keys") > 0).groupBy("words").agg(
        F.min("doc_id").alias("copy_of"), F.count("*").alias("copies"), F.first("chars").alias("chars"),
        F.first("keys").alias("keys")), "copies")
    # Texts that share a prefix in a tree hang together; a star around the smallest id says so.
    places = copies.select("copy_of", F.explode("keys").alias("key"))
    shared = places.groupBy("key").agg(F.min("copy_of").alias("low"), F.max("copy_of").alias("high")).where("low < high")
    candidates = groups.components(places.join(shared, "key").select(
        F.col("copy_of").alias("a"), F.col("low").alias("b")))
    members = config.cut_lineage(candidates.withColumnRenamed("id", "copy_of").join(
        copies.select("copy_of", "copies", "chars"), "copy_of"), "members")
    compared = config.cut_lineage(compare(docs, members, least), "compared")
    together = groups.components(compared.select(F.col("doc_id").alias("a"), F.col("low").alias("b")))
    links = compared.groupBy("doc_id").agg(F.sum("links").alias("links"))
    result = (copies.select("words", "copy_of", "copies")
              .join(links.withColumnRenamed("doc_id", "copy_of"), "copy_of", "left")
              .join(together.withColumnRenamed("id", "copy_of"), "copy_of", "left"))
    return (signed.select("doc_id", F.when(F.size("keys") > 0, F.col("words")).alias("words"))
            .join(result, "words", "left").select(
        "doc_id", F.coalesce("copy_of", "doc_id").alias("copy_of"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component", "copy_of", "doc_id").alias("class_id"),
        (F.coalesce("component", "copy_of", "doc_id") == F.col("doc_id")).alias("kept")))


def compare(docs: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """Exact links within groups of candidates: doc_id, links (copies counted) and the lowest linked doc_id."""
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"))
    # A text of a large group goes to as many blocks as the group has chunks.
    gathered = sizes.agg(F.sum(F.col("chars") * F.ceil(F.col("n") / BLOCK_ROWS))).first()[0] or 0
    bundles = max(1, math.ceil(gathered / BUNDLE_CHARS))
    blocks = groups.in_blocks(members, sizes, "component", "copy_of", BLOCK_ROWS)
    # Small groups share a task, blocks of large groups are spread.
    bundle = F.pmod(F.xxhash64("component", "block_low", "block_high"), F.lit(bundles))
    # Only candidates' texts are shuffled.
    texts, _ = groups.split_rows(docs.select(F.col("doc_id").alias("copy_of"), "text"), "copy_of", members)
    texts = texts.join(blocks, "copy_of")
    return texts.withColumn("bundle", bundle).drop("chars").groupBy("bundle").applyInPandas(
        lambda rows: compare_bundle(rows, least), "doc_id long, links long, low long")


def compare_bundle(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    rows = rows.sort_values(["component", "block_low", "block_high", "copy_of"], ignore_index=True)
    words, names = WordHashes(), rows["copy_of"].to_numpy()
    copies, chunk = rows["copies"].to_numpy(), rows["chunk"].to_numpy()
    links, low = np.zeros(len(rows), np.int64), np.arange(len(rows))
    place = rows[["component", "block_low", "block_high"]].to_numpy()
    starts = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]).any(1))))
    for begin, end in zip(starts, [*starts[1:], len(rows)]):
        a, b = similar_pairs(*shingles(*words.of(list(rows["text"].iloc[begin:end]))), least)
        a, b = a + begin, b + begin
        low[begin:end] = lowest_linked(end - begin, a - begin, b - begin) + begin
        # Pairs of one chunk meet in several blocks and count in the chunk's own.
        own = (chunk[a] != chunk[b]) | (place[begin, 1] == place[begin, 2])
        links += np.bincount(a[own], copies[b[own]], len(rows)).astype(np.int64)
        links += np.bincount(b[own], copies[a[own]], len(rows)).astype(np.int64)
    return pd.DataFrame({"doc_id": names, "links": links, "low": names[low]})


def similar_pairs(values: np.ndarray, counts: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of texts whose sets of shingles have a Jaccard similarity of ``least`` or more."""
    texts = len(counts)
    found, place = np.unique(values, return_inverse=True)
    cells = np.unique(place * texts + np.repeat(np.arange(texts), counts))
    shingle, text = np.divmod(cells, texts)
    sizes = np.bincount(text, minlength=texts)
    common = np.zeros((texts, texts), np.float32)
    width = max(256, 4_000_000 // texts)  # shingles in one table of 16 MB
    cuts = np.searchsorted(shingle, np.arange(0, len(found) + width, width))
    for k, (begin, end) in enumerate(zip(cuts[:-1], cuts[1:])):
        table = np.zeros((texts, min(width, len(found) - k * width)), np.float32)
        table[text[begin:end], shingle[begin:end] - k * width] = 1
        common += table @ table.T
    a, b = np.nonzero(np.triu(common, 1))
    shared = common[a, b].astype(np.int64)
    similar = shared >= least * (sizes[a] + sizes[b] - shared) - 1e-9
    return a[similar], b[similar]


def near_text_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes and link counts of all documents."""
    return link_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
