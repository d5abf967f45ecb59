"""Clusters in whole numbers, against plain Python arithmetic."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from mixweek.llm import centroids


def by_hand(rows: list, clusters: int, rounds: int, scale: int = 1024, seed: int = 3) -> dict:
    rows = [(i, [math.floor(x * scale) for x in v]) for i, v in rows]
    middle = [v for _, v in sorted(rows, key=lambda r: (sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    for turn in range(rounds + 1):
        found = [min((sum((a - b) ** 2 for a, b in zip(v, m)), k) for k, m in enumerate(middle)) for _, v in rows]
        if turn == rounds:
            return sorted((i, k, d, middle[k]) for (i, _), (d, k) in zip(rows, found))
        for k in range(len(middle)):
            own = [v for (_, v), (_, c) in zip(rows, found) if c == k]
            if own:
                middle[k] = [sum(part) // len(own) for part in zip(*own)]


@pytest.mark.parametrize("block", [7, 16_384])
def test_clusters_equal_plain_arithmetic(spark, monkeypatch, block):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", block)
    random = np.random.default_rng(2)
    rows = [(i, v) for i, v in enumerate((random.normal(size=(150, 4)) + 3 * random.integers(0, 3, (150, 1))).tolist())]
    rows += [(500 + i, [0.5, -0.25, 0.0, 1e-9]) for i in range(30)] + [rows[0]] * 3
    # Made up for the test: rows that can't be clustered.
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [math.nan] * 4),
           (905, [math.inf] * 4), (906, [1e300] * 4), (None, [1.0] * 4)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows + odd],
                                  "vec_id long, embedding array<double>, cluster string, entries int").repartition(3)
    found = centroids.cluster_vectors(table, clusters=5, rounds=4, dimensions=4).collect()
    assert sorted(tuple(r) for r in found) == by_hand(rows, 5, 4)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>")
    found = centroids.cluster_vectors(table, dimensions=2).collect()
    assert sorted(r.vec_id for r in found) == [1, 2] and all(r.distance == 0 for r in found)
    assert centroids.cluster_vectors(table.limit(0), dimensions=2).count() == 0
    assert centroids.cluster_vectors(table).count() == 0


def test_report_of_a_data_folder(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    usable = [(i, v) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    expected = by_hand(usable, 8, 10)
    per_cluster = {k: sum(d for _, c, d, _ in expected if c == k) for k in range(8)}
    found = centroids.vector_clusters(spark, small_dir).collect()
    assert sorted(tuple(r) for r in found) == sorted(
        (i, k, d, per_cluster[k], sum(per_cluster.values()), sha256(",".join(map(str, m)).encode()).hexdigest())
        for i, k, d, m in expected)
