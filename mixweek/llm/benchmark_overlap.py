"""Test passages inside training documents, found by winnowing.

Texts are rows of words. Of the short word runs in every window, the one with
the smallest hash becomes a fingerprint, so that two texts with a whole window
in common always share one. Documents and test items are joined by their
fingerprints, and each match is extended word by word until it covers a window
or fails. Items shorter than a window are one fingerprint each.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek import config
from mixweek.llm import groups, near_texts
from mixweek.llm.near_texts import mix

#: Words that a shared passage has at least, and words that are hashed together.
WINDOW, GRAM = 10, 5
#: Bytes of texts hashed together; a longer text is hashed alone.
BATCH_BYTES = 2_000_000

_FACTOR = 0x9E3779B97F4A7C15
MARKS = "array<struct<gram: bigint, place: int, need: int, before: array<bigint>, after: array<bigint>>>"


def letter_values() -> np.ndarray:
    """A random number for every byte of a word, 0 for all others; A to Z count as a to z."""
    values = np.random.default_rng(3).integers(1, 1 << 63, 256, np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    word = np.zeros(256, bool)
    for first, last in ("09", "AZ", "az", "\x80\xff"):
        word[ord(first):ord(last) + 1] = True
    return np.where(word, values, np.uint64(0))


def powers(count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate(([1], np.full(max(count - 1, 0), _FACTOR, np.uint64))), dtype=np.uint64)


def word_hashes(texts: list[bytes], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and each text's number of words."""
    found = values[np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)]
    edges = np.flatnonzero(np.diff(found != 0)) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    sizes = ends - starts
    firsts = np.cumsum(sizes) - sizes
    letters = found[found != 0] * powers(int(sizes.max()))[np.arange(sizes.sum()) - np.repeat(firsts, sizes)]
    limits = np.cumsum([len(t) + 1 for t in texts]) + 1
    counts = np.diff(np.searchsorted(starts, limits), prepend=0)
    return mix(np.add.reduceat(letters, firsts)), counts


def grams(words: np.ndarray, size: int, kind: int) -> np.ndarray:
    """A hash of each run of ``size`` words; runs of different kinds never match."""
    padded, total = np.concatenate((words, np.zeros(size, np.uint64))), np.full(len(words), kind, np.uint64)
    for k in range(size):
        total = total * np.uint64(_FACTOR) + padded[k:k + len(words)]
    return mix(total)


def fingerprints(words: np.ndarray, counts: np.ndarray, short: list[int], items: bool) -> tuple[np.ndarray, ...]:
    """Hash and place of each fingerprint, and how many words a match needs there, in order of place.

    ``short`` lists the sizes of items below a window. A document gets all its
    runs of these sizes, an item (``items``) only itself.
    """
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    whole = np.repeat(counts, counts) == left  # where a text begins
    found = []
    windows = np.flatnonzero(left >= WINDOW)
    if len(windows):
        near = np.lib.stride_tricks.sliding_window_view(grams(words, GRAM, WINDOW), WINDOW - GRAM + 1)
        lowest = np.empty(len(near), np.int64)
        for k in range(0, len(near), 1 << 18):
            lowest[k:k + (1 << 18)] = near[k:k + (1 << 18)].argmin(1)
        places = np.unique(windows + lowest[windows])
        found.append((grams(words, GRAM, WINDOW)[places], places, np.full(len(places), WINDOW)))
    for size in short:
        places = np.flatnonzero(whole & (left == size) if items else left >= size)
        found.append((grams(words, size, size)[places], places, np.full(len(places), size)))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, places, needs = map(np.concatenate, zip(*found))
    order = np.argsort(places, kind="stable")
    return hashes[order], places[order], needs[order]


def surroundings(words: np.ndarray, text: np.ndarray, places: np.ndarray, needs: np.ndarray, step: int) -> pa.Array:
    """The words before (step -1) or after (1) each fingerprint that its window can hold, nearest first.

    The list ends where the text does. Fingerprints of whole short items need no more words.
    """
    start = places - 1 if step < 0 else places + GRAM
    around = start[:, None] + step * np.arange(WINDOW - GRAM)
    inside = (around >= 0) & (around < len(words)) & (needs == WINDOW)[:, None]
    around = np.where(inside, around, 0)
    inside &= text[around] == text[places][:, None]
    ends = np.concatenate(([0], np.cumsum(inside.sum(1)))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(words[around[inside]].view(np.int64)))


def mark(texts: DataFrame, name: str, short: list[int], table=None) -> DataFrame:
    """Each text's ``name`` column, number of words and fingerprints; with a table, only those that it lists."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = letter_values()

        def marked(names: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
            words, counts = word_hashes(texts, values)
            hashes, places, needs = fingerprints(words, counts, short, table is None)
            if table is not None:
                known = groups.in_table(hashes, table.value)
                hashes, places, needs = hashes[known], places[known], needs[known]
            text, firsts = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
            owner = text[places]
            rows = pa.StructArray.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array((places - firsts[owner]).astype(np.int32)),
                 pa.array(needs.astype(np.int32)), surroundings(words, text, places, needs, -1),
                 surroundings(words, text, places, needs, 1)], ["gram", "place", "need", "before", "after"])
            ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(counts))))).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [names, pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(ends, rows)],
                [name, "n_words", "marks"])

        for batch in batches:
            first, size, texts = 0, 0, []
            for text in batch["text"]:
                texts.append((text.as_py() or "").encode())
                size += len(texts[-1])
                if size >= BATCH_BYTES:
                    yield marked(batch[name].slice(first, len(texts)), texts)
                    first, size, texts = first + len(texts), 0, []
            if texts:
                yield marked(batch[name].slice(first), texts)

    kind = texts.schema[name].dataType.simpleString()
    return texts.select(name, "text").mapInArrow(add, f"`{name}` {kind}, n_words long, marks {MARKS}")


def shared(one: Column, other: Column) -> Column:
    """How many words two lists have in common from their beginning."""
    same = F.zip_with(one, other, lambda a, b: F.coalesce(a == b, F.lit(False)))
    first = F.array_position(same, False)
    return F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int")


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents hold ten or more consecutive words of a test item, or a whole shorter item.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are ignored. Words are runs of letters, digits and non-ASCII characters,
    whatever the case of A to Z. Returns a row for each document, repeated ones
    too: doc_id, n_words, n_hit (its words inside matches), passages (begin and
    end of each matched word range; ranges may overlap) and items (the distinct
    ids of matched items as sorted strings). Null and empty texts have no words
    and match nothing. Rows of ``items`` with one id count as one item; those
    without an id mark words as hit, and aren't listed.
    """
    config.pickle_by_value(groups, near_texts, sys.modules[__name__])
    spark = docs.sparkSession
    index = config.cut_lineage(mark(items, "item_id", list(range(1, WINDOW)), None).select(
        F.col("item_id").cast("string").alias("item_id"), F.inline("marks")).drop("place"), "items")
    short = [r.need for r in index.where(F.col("need") < WINDOW).select("need").distinct().collect()]
    table = spark.sparkContext.broadcast(groups.hash_table(index, "gram"))
    marked = config.cut_lineage(
        mark(docs, "doc_id", short, table).withColumn("row", F.monotonically_increasing_id()), "marked")
    # Items with the same words around a fingerprint are looked up once.
    passages = index.groupBy("gram", "need", "before", "after").agg(F.collect_set("item_id").alias("items"))
    places = marked.select("row", F.inline("marks")).withColumnsRenamed({"before": "words_before", "after": "words_after"})
    size = F.when(F.col("need") == WINDOW, GRAM).otherwise(F.col("need"))
    found = (places.join(passages, ["gram", "need"])
             .withColumns({"back": shared(F.col("words_before"), F.col("before")),
                           "ahead": shared(F.col("words_after"), F.col("after"))})
             .where(F.col("back") + size + F.col("ahead") >= F.col("need"))
             .select("row", "items", F.struct((F.col("place") - F.col("back")).alias("begin"),
                                              (F.col("place") + size + F.col("ahead")).alias("end")).alias("passage")))
    found = found.groupBy("row").agg(F.array_sort(F.collect_set("passage")).alias("passages"), F.array_sort(
        F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate("passages", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda so_far, p: F.struct(
        (so_far["n"] + F.greatest(F.lit(0), p["end"] - F.greatest(so_far["end"], p["begin"]))).alias("n"),
        F.greatest(so_far["end"], p["end"]).alias("end")), lambda so_far: so_far["n"].cast("long"))
    nothing = F.array().cast("array<string>")
    return marked.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"), "passages",
        F.coalesce("items", nothing).alias("items"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is in the benchmark, and a checksum of the items found."""
    found = find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
