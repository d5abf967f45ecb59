"""Near-duplicate vectors, found by search in a flat neighbour graph.

Vectors are dealt to clusters that overlap. Each cluster builds a graph whose
edges are pruned to a few neighbours in diverse directions; a vector's edges
from all its clusters are united. Every vector is then searched for greedily
from its cluster's medoid, and from what is in range the search goes on to all
that is in range. What it finds also belongs to other clusters, and the search
follows it there, round by round, until it meets nothing new. Links are
verified in double precision, and recall is measured against brute force on a
sample.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek import config
from mixweek.llm import groups, vector_search
from mixweek.llm.vector_search import usable

#: Vectors per cluster aimed at, the most clusters (their centres go to every task), clusters that a
#: vector joins, and vectors of a cluster that one task holds at most from each side.
CLUSTER_ROWS, MOST_CLUSTERS, OVERLAP, BLOCK_ROWS = 1000, 4096, 3, 1500
#: Edges kept per node, nearest nodes considered for them, and how much nearer to a kept
#: neighbour than to the node itself another one must be to be pruned.
EDGES, CONSIDERED, SLACK = 24, 64, 1.2
#: Places that a greedy search remembers.
BEAM = 12


def unit_vectors(table: DataFrame) -> DataFrame:
    """Usable vectors at length one (double precision), with their ids and number of dimensions."""
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, (ids, rows) in usable(batch["vec_id"], batch["embedding"]).items():
                rows = rows / np.maximum(np.abs(rows).max(1, keepdims=True), 1e-300)  # no overflow in squares
                length = np.sqrt((rows ** 2).sum(1))
                keep = length > 0
                rows = rows[keep] / length[keep, None]
                yield pa.RecordBatch.from_pydict({"vec_id": ids[keep], "size": np.full(keep.sum(), size, np.int32),
                                                  "unit": pa.array([r.tobytes() for r in rows], pa.binary())})
    return table.select("vec_id", "embedding").mapInArrow(scale, "vec_id long, size int, unit binary")


def matrix(units) -> np.ndarray:
    return np.frombuffer(b"".join(units), float).reshape(len(units), -1)


def build_graph(rows: np.ndarray) -> np.ndarray:
    """Each row's pruned neighbours; unused places hold the row itself."""
    count = len(rows)
    near = np.zeros((count, min(CONSIDERED, count)), np.int64)
    for at in range(0, count, 512):
        likeness = rows[at:at + 512] @ rows.T
        part = np.argpartition(-likeness, near.shape[1] - 1, axis=1)[:, :near.shape[1]]
        order = np.argsort(-np.take_along_axis(likeness, part, 1), axis=1, kind="stable")
        near[at:at + 512] = np.take_along_axis(part, order, 1)
    own = np.arange(count)
    edges = np.repeat(own[:, None], EDGES, 1)
    for at in range(0, count, 256):
        names, here = near[at:at + 256], own[at:at + 256]
        sides = rows[names]
        apart = 2 - 2 * np.einsum("nd,nkd->nk", rows[here], sides)
        between = 2 - 2 * np.matmul(sides, sides.transpose(0, 2, 1))
        alive, used = names != here[:, None], np.zeros(len(here), int)
        for k in range(names.shape[1]):
            take = np.flatnonzero(alive[:, k] & (used < EDGES))
            edges[here[take], used[take]] = names[take, k]
            used[take] += 1
            alive[take] &= ~(SLACK * between[take, k] <= apart[take])
    return edges


def search_range(rows: np.ndarray, edges: np.ndarray, least: float, steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """All pairs that greedy searches from the medoid, widened within range, find at ``least`` or more."""
    count, own = len(rows), np.arange(len(rows))
    medoid = int((rows @ rows.mean(0)).argmax())
    beam = np.full((count, BEAM), medoid)
    value = np.full((count, BEAM), -np.inf)
    value[:, 0] = rows @ rows[medoid]
    seen = value == -np.inf
    found = [own * count + own]
    for _ in range(steps):
        best = np.where(seen, -np.inf, value).argmax(1)
        active = np.flatnonzero(~seen[own, best])
        if not len(active):
            break
        seen[active, best[active]] = True
        fresh = edges[beam[active, best[active]]]
        likeness = np.einsum("nd,nkd->nk", rows[active], rows[fresh])
        near, place = np.nonzero(likeness >= least)
        found.append(active[near] * count + fresh[near, place])
        names = np.concatenate((beam[active], fresh), 1)
        values = np.concatenate((value[active], likeness), 1)
        marks = np.concatenate((seen[active], np.zeros(fresh.shape, bool)), 1)
        order = np.lexsort((~marks, names), axis=1)  # of equal names the one already visited comes first
        names, values, marks = (np.take_along_axis(x, order, 1) for x in (names, values, marks))
        values[:, 1:][names[:, 1:] == names[:, :-1]] = -np.inf
        order = np.argsort(-values, axis=1, kind="stable")[:, :BEAM]
        beam[active], value[active], seen[active] = (np.take_along_axis(x, order, 1) for x in (names, values, marks))
        seen[active] |= value[active] == -np.inf
    return widen(rows, edges, np.unique(np.concatenate(found)), least)


def widen(rows: np.ndarray, edges: np.ndarray, found: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Follow edges from what each search has found to all that is in range, for all searches at once.

    Row n of the tables has a bit for each search that has found node n, so
    that a step along all edges is a union of rows, however many pairs there are.
    """
    count = len(rows)
    near = np.concatenate([np.packbits(rows[at:at + 512] @ rows.T >= least, axis=1) for at in range(0, count, 512)])
    marks = np.zeros((count, count), bool)
    query, node = np.divmod(found, count)
    marks[node, query] = True
    bits = np.packbits(marks, axis=1)
    # Edges lead both ways here: pruning may leave a node without any edge towards it.
    begin, end = np.repeat(np.arange(count), edges.shape[1]), edges.ravel()
    links = np.unique(np.concatenate((end * count + begin, begin * count + end)))
    target, source = np.divmod(links, count)
    starts = np.flatnonzero(np.concatenate(([True], target[1:] != target[:-1])))
    while True:
        before = bits.copy()
        for at in range(0, len(starts), 256):
            part = starts[at:at + 256]
            stop = starts[at + 256] if at + 256 < len(starts) else len(target)
            reached = np.bitwise_or.reduceat(bits[source[part[0]:stop]], part - part[0])
            bits[target[part]] |= reached & near[target[part]]
        if (bits == before).all():
            node, query = np.nonzero(np.unpackbits(bits, axis=1, count=count))
            return query, node


def link_vectors(table: DataFrame, least: float = 0.95, overlap: int | None = OVERLAP) -> DataFrame:
    """Each vector's number of near duplicates and its group.

    ``table`` needs ``vec_id`` (unique) and ``embedding``; other columns are
    ignored. Returns every row's vec_id, n_links (vectors with a cosine of
    ``least`` or more), component_id (smallest vec_id reachable by links) and
    kept. Vectors that are null, zero, or hold null or non-finite numbers, and
    vectors of different lengths, are not linked. Without an ``overlap`` all
    vectors of equal length are compared, which finds every link.
    """
    config.pickle_by_value(vector_search, groups, sys.modules[__name__])
    # Equal directions are one node; their number of copies counts in the links.
    copies = config.cut_lineage(unit_vectors(table).withColumn("key", F.sha2("unit", 256)), "units")
    nodes = copies.groupBy("size", "key").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"),
                                              F.first("unit").alias("unit"))
    nodes = config.cut_lineage(nodes, "nodes")
    members = deal_to_clusters(nodes, overlap or 1)
    homes = members.where("cluster = home").drop("cluster")
    if overlap:
        sizes = members.groupBy("cluster").agg(F.count("*").alias("n"))
        blocks = groups.in_blocks(members, sizes, "cluster", "node", BLOCK_ROWS)
        edges = blocks.groupBy("cluster", "block_low", "block_high").applyInPandas(
            build_block, "node long, neighbours array<long>")
        united = edges.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
        reached = blocks.join(united, "node").groupBy("cluster", "block_low", "block_high").applyInPandas(
            lambda block: search_block(block, least), "node long, cells array<long>")
    else:
        cells = homes.groupBy("size").agg(F.collect_set("home").alias("cells"))
        reached = homes.select("node", "size").join(cells, "size").select("node", "cells")
    found = visit_cells(homes, reached, least)
    together = groups.components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    result = (nodes.join(links, "node", "left").join(together.withColumnRenamed("id", "node"), "node", "left")
              .select("size", "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    result = copies.select("vec_id", "size", "key").join(result, ["size", "key"]).drop("size", "key")
    return table.select("vec_id").join(result, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def deal_to_clusters(nodes: DataFrame, overlap: int) -> DataFrame:
    """Nodes, once for each cluster they join; ``home`` is the nearest. Centres are a bounded, hashed sample."""
    wanted = max(1, min(MOST_CLUSTERS, math.ceil(nodes.count() / CLUSTER_ROWS)))
    sample = nodes.select("size", "unit", F.xxhash64("key").alias("order")).orderBy("order").limit(wanted).collect()
    centres: dict[int, list[bytes]] = {}
    for row in sample:
        centres.setdefault(row["size"], []).append(bytes(row["unit"]))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for size, part in rows.groupby("size"):
                names = np.full((len(part), 1), -1)
                if size in centres:
                    likeness = -(matrix(list(part["unit"])) @ matrix(centres[size]).T)
                    names = np.argsort(likeness, axis=1, kind="stable")[:, :overlap]
                names = names + 1 + size * (MOST_CLUSTERS + 1)
                part = part.assign(home=names[:, 0], clusters=list(names))
                yield pa.RecordBatch.from_pandas(part, preserve_index=False)

    joined = nodes.select("node", "size", "copies", "unit").mapInArrow(
        assign, "node long, size int, copies long, unit binary, home long, clusters array<long>")
    return config.cut_lineage(joined.withColumn("cluster", F.explode("clusters")), "clusters")


def build_block(block: pd.DataFrame) -> pd.DataFrame:
    edges, names = build_graph(matrix(list(block["unit"]))), block["node"].to_numpy()
    return pd.DataFrame({"node": names, "neighbours": list(names[edges])})


def search_block(block: pd.DataFrame, least: float) -> pd.DataFrame:
    """The clusters that a search for each row leads to: all that the rows it finds have joined."""
    block = block.sort_values("node", ignore_index=True)
    names, rows = block["node"].to_numpy(), matrix(list(block["unit"]))
    # Neighbours in other blocks are left out, and the table is as wide as the most that stay.
    counts = block["neighbours"].map(len).to_numpy()
    owner, neighbours = np.repeat(np.arange(len(names)), counts), np.concatenate(list(block["neighbours"]))
    place = np.minimum(np.searchsorted(names, neighbours), len(names) - 1)
    owner, place = owner[names[place] == neighbours], place[names[place] == neighbours]
    counts = np.bincount(owner, minlength=len(names))
    edges = np.repeat(np.arange(len(names))[:, None], counts.max(), 1)
    edges[owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)] = place
    a, b = search_range(rows, edges, least)
    a, b = a[a != b], b[a != b]
    a, b = np.concatenate((a, b)), np.concatenate((b, a))
    joined, code = np.unique(np.stack(block["clusters"].to_numpy()), return_inverse=True)
    reached = np.zeros((len(names), len(joined)), bool)
    for column in code.reshape(len(names), -1).T:
        reached[a, column[b]] = True
    some = reached.any(1)
    return pd.DataFrame({"node": names[some], "cells": pd.Series([joined[row] for row in reached[some]], dtype=object)})


def visit_cells(homes: DataFrame, reached: DataFrame, least: float) -> DataFrame:
    """Compare each node with all nodes at home in the clusters it reached, and go on from what it finds.

    Returns node, links (copies counted) and the lowest node linked to it, by
    parts. A cluster is visited once by a node, so each link counts once from
    either side; whoever is found looks back.
    """
    cells = lambda rows: rows.select("node", F.explode("cells").alias("cell")).distinct()
    fresh, known, parts = config.cut_lineage(cells(reached), "visits"), None, []
    sizes = homes.groupBy(F.col("home").alias("cell")).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("chunks"))
    sizes = config.cut_lineage(sizes, "sizes")
    part = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count).cast("int") - 1))
    while not fresh.isEmpty():
        known = fresh if known is None else known.union(fresh)
        rows = homes.join(known.groupBy("node").agg(F.collect_list("cell").alias("known")), "node", "left")
        # Visitors and residents of a cluster are both cut into chunks, and each pair of chunks meets.
        visits = fresh.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("crowds")).join(sizes, "cell")
        visitors = (rows.join(fresh, "node").join(visits, "cell")
                    .withColumn("crowd", part("crowds")).withColumn("chunk", every("chunks")))
        residents = (rows.withColumn("cell", F.col("home")).join(visits, "cell")
                     .withColumn("chunk", part("chunks")).withColumn("crowd", every("crowds")))
        both = visitors.withColumn("visits", F.lit(True)).unionByName(residents.withColumn("visits", F.lit(False)))
        found = config.cut_lineage(both.groupBy("cell", "crowd", "chunk").applyInPandas(
            lambda rows: meet(rows[rows["visits"]], rows[~rows["visits"]], least),
            "node long, links long, low long, cells array<long>"), "found")
        parts.append(found.select("node", "links", "low"))
        fresh = config.cut_lineage(cells(found).join(known, ["node", "cell"], "left_anti"), "visits")
    if not parts:
        return homes.limit(0).select("node", F.lit(0).cast("long").alias("links"), F.col("node").alias("low"))
    return reduce(DataFrame.union, parts)


def meet(visitors: pd.DataFrame, residents: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of visitors to residents, each row's lowest linked node, and clusters that a row has yet to visit."""
    if visitors.empty or residents.empty:
        return pd.DataFrame({"node": [], "links": [], "low": [], "cells": []}, dtype=object)
    left, right = visitors["node"].to_numpy(), residents["node"].to_numpy()
    near = matrix(list(visitors["unit"])) @ matrix(list(residents["unit"])).T >= least
    near &= left[:, None] != right
    links = near.astype(float) @ residents["copies"].to_numpy(float)
    low, low_right, none = left, right, np.iinfo(np.int64).max
    while True:
        before = low, low_right
        low = np.minimum(low, np.where(near, low_right, none).min(1))
        low_right = np.minimum(low_right, np.where(near, low[:, None], none).min(0))
        if (low == before[0]).all() and (low_right == before[1]).all():
            break
    ahead = unvisited(near, residents["clusters"], visitors["known"])
    back = unvisited(near.T, visitors["home"].map(lambda home: [home]), residents["known"])
    out = pd.DataFrame({"node": np.concatenate((left, right)), "low": np.concatenate((low, low_right)),
                        "links": np.concatenate((links, np.zeros(len(right)))).astype(np.int64),
                        "cells": pd.Series(ahead + back, dtype=object)})
    return out[np.concatenate((near.any(1), near.any(0)))][["node", "links", "low", "cells"]]


def unvisited(near: np.ndarray, clusters: pd.Series, known: pd.Series) -> list[np.ndarray]:
    """For each row of ``near``, the clusters of what it found, without those it knows."""
    joined, code = np.unique(np.stack(clusters.to_numpy()), return_inverse=True)
    table = np.zeros((len(clusters), len(joined)), np.float32)
    for column in code.reshape(len(clusters), -1).T:
        table[np.arange(len(clusters)), column] = 1
    reached = near.astype(np.float32) @ table > 0
    return [np.setdiff1d(joined[row], () if old is None else old) if row.any() else joined[:0]
            for row, old in zip(reached, known)]


def recall(table: DataFrame, linked: DataFrame, least: float = 0.95, sample_rows: int = 500) -> float:
    """The share of its true links that a vector has in ``linked``, on average over a hashed sample.

    The sample is compared with all vectors. Vectors with few links weigh as
    much as those with many; vectors without links don't count.
    """
    units = unit_vectors(table)
    sample = units.orderBy(F.xxhash64("vec_id", F.lit(3)), "vec_id").limit(sample_rows).collect()
    by_size: dict[int, tuple[list, list]] = {}
    for row in sample:
        ids, rows = by_size.setdefault(row["size"], ([], []))
        ids.append(row["vec_id"])
        rows.append(bytes(row["unit"]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, part in batch.to_pandas().groupby("size"):
                if size in by_size:
                    near = (matrix(by_size[size][1]) @ matrix(list(part["unit"])).T >= least).sum(1)
                    yield pa.RecordBatch.from_pydict({"vec_id": by_size[size][0], "n": near})

    true = units.mapInArrow(count, "vec_id long, n long").groupBy("vec_id").agg((F.sum("n") - 1).alias("n"))
    share = true.where("n > 0").join(linked, "vec_id").agg(F.avg(F.least("n", "n_links") / F.col("n"))).first()[0]
    return 1.0 if share is None else share


def near_vectors(spark: SparkSession, data_dir: str, least_recall: float = 0.95) -> DataFrame:
    """Near duplicates among all embeddings.

    If the audit finds too many links missing, clusters overlap more, and if
    that doesn't help, all vectors are compared.
    """
    table, overlap = spark.read.parquet(f"{data_dir}/embeddings.parquet"), OVERLAP
    while True:
        linked = config.cut_lineage(link_vectors(table, overlap=overlap), "linked")
        found = recall(table, linked)
        if found >= least_recall or overlap is None:
            return linked.withColumn("audited_recall", F.lit(found))
        overlap = 2 * overlap if overlap < 4 * OVERLAP else None
