"""Token files in a grammar-compressed format with random access.

A shard holds the token ids of consecutive documents. Frequent pairs of ids are
replaced by new symbols, again and again, each with a rule naming its pair and
the number of ids it stands for. The end-of-document id is part of no rule, so
documents stay separable, and summed expansion lengths lead to any token
without decoding what lies before it.

Shards are rows of a Parquet table: Spark's committer publishes whole files
only, on any store, and a lost executor's shards are simply written again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixweek import config
from mixweek.llm import tokens as tokens_module
from mixweek.llm.tokens import ChunkEncoder, Definition, read_definition, tokenizer_folder

#: Tokens gathered before a shard is closed; one longer document makes a longer shard.
SHARD_TOKENS = 1 << 21
#: The most new symbols that one pass over a shard makes, and the fewest occurrences worth a rule.
RULES_PER_PASS, LEAST_COUNT = 10_000, 8
SLOT_BITS = 18

SHARD_SCHEMA = ("shard long, n_tokens long, width int, alphabet binary, doc_ids binary, "
                "null_ids binary, doc_lengths binary, rules binary, rule_lengths binary, symbols binary")


def slots(keys: np.ndarray) -> np.ndarray:
    """Each key's place in a lookup table of 2 ** SLOT_BITS places."""
    bits = keys.itemsize * 8
    factor, shift = keys.dtype.type(0x9E3779B97F4A7C15 >> 64 - bits | 1), keys.dtype.type(bits - SLOT_BITS)
    return (keys * factor >> shift).astype(np.intp)


def compress(ids: np.ndarray, end_id: int, per_pass: int = RULES_PER_PASS,
             least: int = LEAST_COUNT) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs by new symbols until no pair occurs ``least`` times.

    Returns the alphabet (the ids that occur; symbols below its length are
    places in it), each rule's pair, each rule's expansion length, and the
    remaining sequence. Every rule is used.
    """
    present = np.bincount(ids, minlength=end_id + 1) > 0
    alphabet = np.flatnonzero(present)
    # Symbols start at 0, so that a shard's symbols and rules fit in two bytes each.
    end = int(np.searchsorted(alphabet, end_id)) if present[end_id] else -1
    seq = np.append((np.cumsum(present) - 1)[ids], end)
    # Where a frequent pair may begin. A rare pair stays rare, so that only new symbols open a place again.
    live = seq != end
    live[:-1] &= live[1:]
    pairs, lengths = [np.zeros((0, 2), np.int64)], np.ones(len(alphabet), np.int64)
    while len(at := np.flatnonzero(live)):
        size = len(lengths)
        keys = (seq[at] * size + seq[at + 1]).astype(np.uint32 if size < 1 << 16 else np.uint64)
        ranked = np.sort(keys)
        starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
        counts = np.diff(np.append(starts, len(ranked)))
        often = counts >= least
        found, counts = ranked[starts[often]], counts[often]
        if not len(found):
            break
        chosen = np.sort(found[np.argsort(-counts, kind="stable")[:per_pass]])
        # Of chosen pairs that share a slot, one is found now; a later pass may choose the others.
        slot, table, frequent = slots(keys), np.zeros(1 << SLOT_BITS, np.int32), np.zeros(1 << SLOT_BITS, bool)
        table[slots(chosen)] = np.arange(len(chosen))
        frequent[slots(found)] = True
        live[at] = frequent[slot]
        rule = table[slot]
        hit = np.flatnonzero(chosen[rule] == keys)
        # Of overlapping pairs in a run, every second one is replaced.
        begins = np.concatenate(([True], np.diff(at[hit]) != 1))
        run_start = np.maximum.accumulate(np.where(begins, np.arange(len(hit)), 0))
        hit = hit[((np.arange(len(hit)) - run_start) & 1) == 0]
        places, rule = at[hit], rule[hit]
        # Pairs that others left no place for get no rule now; a later pass may choose them.
        used = np.bincount(rule, minlength=len(chosen)) > 0
        seq[places] = size + (np.cumsum(used) - 1)[rule]
        live[places], live[places - 1] = seq[places + 2] != end, seq[places - 1] != end
        keep = np.ones(len(seq), bool)
        keep[places + 1] = False
        seq, live = seq[keep], live[keep]
        pair = np.stack(np.divmod(chosen[used].astype(np.int64), size), 1)
        pairs.append(pair)
        lengths = np.concatenate((lengths, lengths[pair].sum(1)))
    return alphabet, np.concatenate(pairs), lengths[len(alphabet):], seq[:-1]


def expand(seq: np.ndarray, first: int, rules: np.ndarray) -> np.ndarray:
    """Undo ``compress``: replace new symbols by their pairs until none is left."""
    seq = seq.astype(np.int64)
    while len(places := np.flatnonzero(seq >= first)):
        pair = rules[seq[places] - first]
        counts = np.ones(len(seq), np.int64)
        counts[places] = 2
        at = (np.cumsum(counts) - counts)[places]
        seq = np.repeat(seq, counts)
        seq[at], seq[at + 1] = pair[:, 0], pair[:, 1]
    return seq


class Shard:
    """One stored shard, decoded as a whole or from any token to any other."""

    def __init__(self, row: dict):
        kind = f"<u{row['width']}"
        self.alphabet = np.frombuffer(row["alphabet"], "<u4")
        self.first = len(self.alphabet)
        self.rules = np.frombuffer(row["rules"], kind).reshape(-1, 2).astype(np.int64)
        self.lengths = np.frombuffer(row["rule_lengths"], "<u4")
        self.symbols = np.frombuffer(row["symbols"], kind).astype(np.int64)
        missing = np.frombuffer(row["null_ids"], bool)
        self.doc_ids = [None if gone else int(d) for d, gone
                        in zip(np.frombuffer(row["doc_ids"], "<i8"), missing)]
        self.doc_lengths = np.frombuffer(row["doc_lengths"], "<i8")

    def all_ids(self) -> np.ndarray:
        """Every id of the shard: each rule is expanded once, and copied to all places of its symbol."""
        expanded = self.alphabet[expand(np.arange(self.first + len(self.rules)), self.first, self.rules)]
        sizes = np.concatenate((np.ones(self.first, np.int64), self.lengths))
        counts = sizes[self.symbols]
        shift = (np.cumsum(sizes) - sizes)[self.symbols] - (np.cumsum(counts) - counts)
        return expanded[np.repeat(shift, counts) + np.arange(counts.sum())]

    def ids_between(self, start: int, stop: int) -> np.ndarray:
        """Ids at places ``start`` to ``stop`` (exclusive), expanding only what covers them."""
        sizes = np.ones(len(self.symbols), np.int64)
        new = self.symbols >= self.first
        sizes[new] = self.lengths[self.symbols[new] - self.first]
        ends = np.cumsum(sizes)
        low = int(np.searchsorted(ends, start, side="right"))
        high = int(np.searchsorted(ends, stop, side="left")) + 1
        before = int(ends[low - 1]) if low else 0
        return self.alphabet[expand(self.symbols[low:high], self.first, self.rules)[start - before:stop - before]]


def pack_shard(shard: int, doc_ids: list, encoded: list[bytes], end_id: int) -> dict:
    lengths = np.array([len(e) // 4 for e in encoded], "<i8")
    alphabet, rules, rule_lengths, seq = compress(np.frombuffer(b"".join(encoded), "<u4"), end_id)
    width = 2 if len(alphabet) + len(rules) <= 1 << 16 else 4
    return {"shard": shard, "n_tokens": int(lengths.sum()), "width": width, "alphabet": alphabet.astype("<u4").tobytes(),
            "doc_ids": np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
            "null_ids": np.array([d is None for d in doc_ids], bool).tobytes(),
            "doc_lengths": lengths.tobytes(), "rules": rules.astype(f"<u{width}").tobytes(),
            "rule_lengths": rule_lengths.astype("<u4").tobytes(),
            "symbols": seq.astype(f"<u{width}").tobytes()}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Encode every document and store its ids, ``end_id`` appended, in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty and is stored as the end id alone. Null doc_ids come
    first. Rows with equal doc_ids are each stored. An empty table gives an
    empty set of files.
    """
    config.pickle_by_value(tokens_module, _this_module())
    definition = docs.sparkSession.sparkContext.broadcast(tuple(read_definition(tokenizer_path)))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoder = ChunkEncoder.shared(Definition(*definition.value))
        shard, ids, encoded, size = TaskContext.get().partitionId() << 24, [], [], 0
        out = lambda: pa.RecordBatch.from_pylist([pack_shard(shard, ids, encoded, end_id)], schema=_ARROW)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                encoded.append(encoder.encode(text.as_py()) + end)
                size += len(encoded[-1]) // 4
                if size >= SHARD_TOKENS:
                    yield out()
                    shard, ids, encoded, size = shard + 1, [], [], 0
        if ids:
            yield out()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(encode, SHARD_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str, **values: F.Column) -> DataFrame:
    """Every stored document: doc_id, ``start`` (ids stored before it), ``n_tokens`` and ``ids``
    (binary, little-endian unsigned 32-bit integers).

    Columns given as ``values`` are computed from those and returned instead of ``ids``.
    """
    config.pickle_by_value(tokens_module, _this_module())
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                shard = Shard(row)
                ids, ends = shard.all_ids(), np.cumsum(shard.doc_lengths)
                starts = ends - shard.doc_lengths
                for k in range(0, len(ends), 2000):
                    part = slice(k, k + 2000)
                    yield pa.RecordBatch.from_pydict({
                        "shard": [row["shard"]] * len(ends[part]), "doc_id": shard.doc_ids[part],
                        "place": starts[part], "n_tokens": shard.doc_lengths[part],
                        "ids": [ids[a:b].tobytes() for a, b in zip(starts[part], ends[part])]},
                        schema=_DECODED)

    # One small row per shard is summed in order; documents never meet in one task.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("offset"))
    decoded = shards.mapInArrow(decode, "shard long, doc_id long, place long, n_tokens long, ids binary")
    wanted = {name: value.alias(name) for name, value in (values or {"ids": F.col("ids")}).items()}
    return decoded.select("shard", "doc_id", "place", "n_tokens", *wanted.values()).join(offsets, "shard").select(
        "doc_id", (F.col("offset") + F.col("place")).alias("start"), "n_tokens", *wanted)


_ARROW = pa.schema([("shard", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32()),
                    *((name, pa.binary()) for name in (
                        "alphabet", "doc_ids", "null_ids", "doc_lengths", "rules", "rule_lengths", "symbols"))])
_DECODED = pa.schema([("shard", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()),
                      ("n_tokens", pa.int64()), ("ids", pa.binary())])


def _this_module():
    import sys
    return sys.modules[__name__]


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    path = f"{config.new_work_dir(spark, 'token_files')}/shards"
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path,
                      f"{tokenizer_folder()}/word_bpe_49k.json")
    return read_token_files(spark, path, ids_crc32=F.crc32("ids"))
