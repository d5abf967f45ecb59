"""Pack tokenised documents into fixed-size training sequences.

Only documents longer than a sequence are cut. Pieces are dealt into blocks of
bounded size; within a block, longest first, each piece goes to the open
sequence it fits best, where what is left is a vector of tokens, documents and
attention cost, and every limit holds.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek import config
from mixweek.llm import tokens as tokens_module
from mixweek.llm.tokens import ChunkEncoder, Definition, read_definition, tokenizer_folder


class Limits(NamedTuple):
    """What a sequence holds at most, and how much each measure counts when choosing one.

    Attention costs the square of a piece's length, as attention stays within documents.
    """
    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, longest: int = 1024,
                  id_bytes: int = 4) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and ids.

    A document is its ids followed by ``end_id``; a null text counts as empty
    and gives the end id alone. Documents over ``longest`` ids are cut so that
    every piece but the first is full. ``ids`` is binary, little-endian
    unsigned integers of ``id_bytes`` bytes (2 do for vocabularies of up to
    65,536 entries). Rows with equal doc_ids are each cut.
    """
    config.pickle_by_value(tokens_module, sys.modules[__name__])
    definition = docs.sparkSession.sparkContext.broadcast(tuple(read_definition(tokenizer_path)))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.shared(Definition(*definition.value))
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part, rows = batch.slice(begin, 500), []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                    ids = encoder.encode(text.as_py()) + end
                    size = len(ids) // 4
                    starts = [0, *range((size - 1) % longest + 1, size, longest)]
                    for k, (a, b) in enumerate(zip(starts, [*starts[1:], size])):
                        part_ids = ids[4 * a:4 * b]
                        if id_bytes != 4:
                            part_ids = np.frombuffer(part_ids, "<u4").astype(f"<u{id_bytes}").tobytes()
                        rows.append((doc_id, k, a, b - a, part_ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), _PIECE.types)], schema=_PIECE)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids", pa.binary())])


def choose_sequences(lengths: np.ndarray, limits: Limits = Limits()) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, given in descending order of length."""
    size = np.array([limits.tokens, limits.documents, limits.attention], float)
    weights = np.array(limits.weights) / size ** 2
    left = np.zeros((3, len(lengths)))
    chosen, offsets, count = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    open_ones = np.zeros(0, np.int64)
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1.0, float(length) ** 2])
        rest = left[:, open_ones] - need[:, None]
        # The residual norm after placing: the fullest sequence that still fits has the smallest.
        norm = np.where((rest >= 0).all(0), weights @ (rest * rest), np.inf)
        if len(norm) and np.isfinite(norm[best := int(norm.argmin())]):
            at = int(open_ones[best])
        else:
            if (need > size).any():
                raise ValueError(f"a piece of {length} tokens exceeds the limits of an empty sequence")
            at, count = count, count + 1
            left[:, at] = size
            open_ones = np.append(open_ones, at)
        chosen[i], offsets[i] = at, limits.tokens - left[0, at]
        left[:, at] -= need
        if (left[:, at] < 1).any():
            open_ones = open_ones[open_ones != at]
    return chosen, offsets


def pack(pieces: DataFrame, limits: Limits = Limits(), block_pieces: int = 8192, expected: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces; their other columns stay as they are.

    ``pieces`` needs doc_id, piece and length. Unless their number is
    ``expected`` to be about known, they are read twice: give a stored table
    then. Pieces are dealt to blocks by their place in the table, so that null
    and repeated ids are spread too. Blocks hold about ``block_pieces`` pieces each, however many
    there are, and leave a few part-filled sequences apiece. Sequence numbers
    are unique, with gaps.
    """
    config.pickle_by_value(tokens_module, sys.modules[__name__])
    blocks = max(1, math.ceil((pieces.count() if expected is None else expected) / block_pieces))
    columns = pieces.columns

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True],
                                  ignore_index=True)
        number, offset = choose_sequences(group["length"].to_numpy(), limits)
        group["sequence_id"] = (int(group["packing_block"].iloc[0]) << 32) + number
        group["offset"] = offset
        return group[[*columns, "sequence_id", "offset"]]

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("packing_block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))
            .groupBy("packing_block").applyInPandas(fill, f"{schema}, sequence_id long, offset long"))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids themselves: one row per sequence with its ids in order and its documents."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("n_tokens")).select(
        "sequence_id", "n_tokens", F.col("parts.doc_id").alias("doc_ids"), F.col("parts.piece").alias("pieces"),
        F.expr("aggregate(parts.ids, cast('' as binary), (joined, x) -> concat(joined, x))").alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their checksums and their places in sequences of 1,024 tokens."""
    pieces = cut_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           f"{tokenizer_folder()}/byte_bpe_50k.tiktoken")
    stored = config.cut_lineage(pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack(stored)
