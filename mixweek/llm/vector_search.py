"""The vectors with the highest inner products with each query, exactly.

Queries and data are each indexed in a cover tree: nodes with a centre and the
radius that covers all below it. Pairs of nodes are searched together. The
centres and radii bound every product between two nodes, and a pair is skipped
if that bound is below the worst kth score in the query node.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixweek import config

#: Vectors in a leaf, children of a node, and queries that are sent to all tasks at once.
LEAF, BRANCHES, QUERIES_AT_ONCE = 64, 12, 20_000
#: Vectors of one tree. A task with more makes several.
TREE_ROWS = 50_000
NONE = np.iinfo(np.int64).min


def usable(ids: pa.Array, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors by dimension, without vectors that are null, empty or hold null or non-finite numbers."""
    found: dict[int, tuple[list, list]] = {}
    flat, offsets = vectors.flatten(), np.concatenate(([0], np.cumsum(vectors.value_lengths().fill_null(0).to_numpy(
        zero_copy_only=False)))).astype(int)
    values = flat.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    good = np.isfinite(values)
    for vec_id, a, b in zip(ids.to_pylist(), offsets[:-1], offsets[1:]):
        if vec_id is not None and b > a and good[a:b].all():
            rows = found.setdefault(int(b - a), ([], []))
            rows[0].append(vec_id)
            rows[1].append(values[a:b])
    return {size: (np.array(i, np.int64), np.array(v)) for size, (i, v) in found.items()}


class Tree:
    """A cover tree over rows of a matrix. Each node's rows lie within ``radius`` of ``centre``."""

    def __init__(self, rows: np.ndarray, members: np.ndarray | None = None):
        self.members = np.arange(len(rows)) if members is None else members
        own = rows[self.members]
        self.centre = own.mean(0)
        distance = np.sqrt(((own - self.centre) ** 2).sum(1))
        self.radius, self.size = float(distance.max()), float(np.sqrt((self.centre ** 2).sum()))
        self.children: list[Tree] = []
        if len(own) <= LEAF:
            return
        # Far-apart rows become the children's seeds, until they cover the node at half its radius.
        nearest, seed = np.zeros(len(own), int), int(distance.argmax())
        closest = np.full(len(own), np.inf)
        for k in range(BRANCHES):
            reach = np.sqrt(((own - own[seed]) ** 2).sum(1))
            nearer = reach < closest
            nearest[nearer], closest[nearer] = k, reach[nearer]
            seed = int(closest.argmax())
            if k and closest[seed] <= self.radius / 2:
                break
        groups = [self.members[nearest == k] for k in range(nearest.max() + 1)]
        if len(groups) < 2:  # equal vectors can't be told apart by distance
            groups = np.array_split(self.members, 2)
        self.children = [Tree(rows, group) for group in groups if len(group)]


class Search:
    """The best ``k`` data rows of each query row, gathered over any number of data trees."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, k: int, floor: np.ndarray | None = None):
        self.ids, self.rows, self.k, self.tree = ids, rows, k, Tree(rows)
        self.scores = np.full((len(ids), k), NONE)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        #: Scores that each query's kth best is known to reach.
        self.floor = np.full(len(ids), NONE) if floor is None else floor

    def worst(self, members: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[members, -1], self.floor[members])

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        waiting = [(self.tree, Tree(rows))]
        while waiting:
            query, data = waiting.pop()
            bound = float(query.centre @ data.centre) + query.size * data.radius + (
                data.size + data.radius) * query.radius
            if bound + 1e-6 * abs(bound) + 1 < self.worst(query.members).min():
                continue
            if query.children and (not data.children or len(query.members) > len(data.members)):
                waiting += [(child, data) for child in query.children]
            elif data.children:
                # The most promising child is searched first and raises the bar for the others.
                waiting += sorted(((query, child) for child in data.children), key=lambda pair: float(
                    query.centre @ pair[1].centre) + query.size * pair[1].radius)
            else:
                self.compare(query.members, ids[data.members], rows[data.members])

    def compare(self, members: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        scores = (self.rows[members] @ rows.T).astype(np.int64)
        scores[self.ids[members][:, None] == ids] = NONE
        better = (scores >= self.worst(members)[:, None]) & (scores != NONE)
        members, scores, better = members[hit := better.any(1)], scores[hit], better[hit]
        if not len(members):
            return
        scores = np.concatenate((self.scores[members], np.where(better, scores, NONE)), 1)
        names = np.concatenate((self.found[members], np.where(better, ids, np.iinfo(np.int64).max)), 1)
        # Small negated scores first; the lowest number has no negative and stands for no score.
        order = np.lexsort((names, np.where(scores == NONE, np.iinfo(np.int64).max, -scores)), axis=1)[:, :self.k]
        self.scores[members] = np.take_along_axis(scores, order, 1)
        self.found[members] = np.take_along_axis(names, order, 1)


def whole_numbers(rows: np.ndarray) -> np.ndarray:
    """Components as floor(256 x). Products are exact while their sums stay below 2**53."""
    return np.floor(256.0 * rows)


def vectors_of(table: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """A small table's usable ids and vectors by dimension."""
    rows = table.select("vec_id", "embedding").toArrow().combine_chunks()
    return usable(*(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in rows.columns))


def top_products(data: DataFrame, queries: DataFrame, k: int = 5,
                 queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """Each query's ``k`` rows of ``data`` with the highest inner product: query_id, rank, vec_id, score.

    Both tables need ``vec_id`` (unique) and ``embedding``. A query's own
    vec_id is no candidate, ties go to the smaller vec_id, and a query with
    fewer candidates gets all. Vectors that are null, empty or hold null or
    non-finite numbers take no part, and only vectors of equal length are compared.
    Queries go to the tasks in bounded batches, each over all data.
    """
    config.pickle_by_value(sys.modules[__name__])
    spark = data.sparkSession
    batches = max(1, math.ceil(queries.count() / queries_at_once))
    block, results = vectors_of(data.limit(queries_at_once)), []
    for number in range(batches):
        batch = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(batches)) == number).select("vec_id", "embedding")
        searches = {}
        for size, (ids, vectors) in vectors_of(batch).items():
            # In a first block of the data, queries find scores that all data can only raise.
            first = Search(ids, whole_numbers(vectors), k)
            if size in block:
                first.add(block[size][0], whole_numbers(block[size][1]))
            searches[size] = (ids, first.rows, first.scores[:, -1])
        sent = spark.sparkContext.broadcast(searches)
        results.append(data.select("vec_id", "embedding").mapInArrow(
            lambda parts, sent=sent: search_part(parts, sent.value, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_part(parts: Iterator[pa.RecordBatch], queries: dict, k: int) -> Iterator[pa.RecordBatch]:
    """The best of one task's rows for every query."""
    searches = {size: Search(ids, rows, k, floor) for size, (ids, rows, floor) in queries.items()}
    held: dict[int, list] = {}

    def empty(size: int) -> None:
        ids, rows = (np.concatenate(x) for x in zip(*held.pop(size)))
        searches[size].add(ids, whole_numbers(rows))

    for part in parts:
        for size, (ids, rows) in usable(part["vec_id"], part["embedding"]).items():
            if size in searches:
                held.setdefault(size, []).append((ids, rows))
                if sum(len(x[0]) for x in held[size]) >= TREE_ROWS:
                    empty(size)
    for size in list(held):
        empty(size)
    for search in searches.values():
        row, place = np.nonzero(search.scores != NONE)
        yield pa.RecordBatch.from_pydict({"query_id": search.ids[row], "vec_id": search.found[row, place],
                                          "score": search.scores[row, place]})


def top_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector, among all vectors."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
