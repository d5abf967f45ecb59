"""Connected components of links, and groups of any size cut into bounded blocks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixweek import config


#: Bits of a table that tells which hashes may be in a set: at most 8 MB, however large the set is.
TABLE_BITS = 1 << 26


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def hash_table(df: DataFrame, column: str) -> np.ndarray:
    """One bit for each hash in a column, at its value modulo the table's size, which bounds what the driver gets."""
    place = F.pmod(column, F.lit(TABLE_BITS))
    bits = df.select(F.floor(place / 32).alias("slot"), F.pow(F.lit(2.0), place % 32).cast("long").alias("bit"))
    found = bits.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(TABLE_BITS // 32, "<u4")
    table[found["slot"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def in_table(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set that the table was made from; False is certain."""
    slot = (hashes.view(np.uint64) % np.uint64(TABLE_BITS)).astype(np.int64)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def split_rows(df: DataFrame, key: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose key may be in ``wanted``, and those whose key certainly isn't.

    Large rows that a join would drop or leave alone needn't be shuffled then.
    ``wanted`` has the column ``key``. The more keys it has, the more other
    rows are in the first part; from about 60 million on, nearly all are.
    """
    config.pickle_by_value(sys.modules[__name__])
    table = df.sparkSession.sparkContext.broadcast(hash_table(wanted.select(F.xxhash64(key).alias("hash")), "hash"))
    hashed = df.select(F.xxhash64(key).alias(free_name(df, "hash")), "*")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)

    def part(listed: bool) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = pa.RecordBatch.from_arrays(batch.columns[1:], batch.schema.names[1:])
                yield rows.filter(pa.array(in_table(batch.column(0).to_numpy(), table.value) == listed))

        return hashed.mapInArrow(keep, schema)

    return part(True), part(False)


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each id can reach: columns id and component.

    ``links`` has columns a and b; ids without links don't appear. In each
    round every id's larger neighbours, then its smaller ones, are linked to
    its smallest neighbour instead, which leaves stars around the smallest ids
    after a few rounds. Each round is stored, so that plans stay short.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = config.cut_lineage(pairs, "links"), None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select("a", "b", "low")
        moved = (smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", F.col("low").alias("b"))).distinct())
        pairs = config.cut_lineage(moved, "links")
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())


def in_blocks(members: DataFrame, sizes: DataFrame, group: str, row_id: str, most: int) -> DataFrame:
    """Spread groups over blocks so that any two rows of a group meet in one, each of bounded size.

    ``sizes`` has each group's number of rows, ``n``. Groups over ``most`` rows
    are cut into chunks by a hash of the row's id, and each pair of chunks
    gets a block. Adds chunk, block_low and block_high; within a block, pairs
    of one chunk belong to the block where both are that chunk.
    """
    chunks = F.ceil(F.col("n") / most).cast("int")
    chunk = F.pmod(F.xxhash64(row_id), F.col("chunks")).cast("int")
    return (members.join(sizes.select(group, chunks.alias("chunks")), group)
            .withColumn("chunk", chunk)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .withColumns({"block_low": F.least("chunk", "other"), "block_high": F.greatest("chunk", "other")})
            .drop("other", "chunks"))


def lowest_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``count`` nodes and links between a and b, the smallest node that each can reach."""
    low = np.arange(count)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        new = new[new]
        if (new == low).all():
            return low
        low = new
