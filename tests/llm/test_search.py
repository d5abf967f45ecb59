"""Vector search and near duplicates against brute force, on small tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mixweek import config
from mixweek.llm import flat_graph, groups, near_texts, vector_search

NAN = float("nan")


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 8))
    rows = (centres[random.integers(0, 12, 400)] + random.normal(scale=0.12, size=(400, 8))).tolist()
    rows += [rows[0]] * 5 + [None, [], [0.0] * 8, [NAN] * 8, [1.0, None] * 4, [3.0, 4.0]]
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)],
                                 "vec_id long, embedding array<double>, score string")


def usable(vectors) -> tuple[np.ndarray, np.ndarray]:
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()
            if r.embedding and len(r.embedding) == 8 and None not in r.embedding and np.isfinite(r.embedding).all()]
    return np.array([i for i, _ in rows]), np.array([v for _, v in rows])


def test_search_equals_brute_force(vectors):
    ids, rows = usable(vectors)
    rows, expected = np.floor(256 * rows).astype(int), []
    for i, row in zip(ids, rows):
        if i % 7 == 0:
            scores = sorted((-int(s), int(j)) for s, j in zip(rows @ row, ids) if j != i)[:4]
            expected += [(int(i), k, j, -s) for k, (s, j) in enumerate(scores, 1)]
    found = vector_search.top_products(vectors, vectors.where("vec_id % 7 = 0 and vec_id < 408"), 4, queries_at_once=20)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert vector_search.top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_queries_need_not_be_data(spark):
    data = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(30)], "vec_id long, embedding array<double>")
    # The queries are far longer than the data, so that they score higher with each other than with any of it.
    queries = spark.createDataFrame([(100 + i, [1000.0 + i, 0.0]) for i in range(8)], data.schema)
    found = vector_search.top_products(data, queries, 3).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [
        (100 + i, rank, 30 - rank) for i in range(8) for rank in (1, 2, 3)]


def test_near_vectors_link_as_brute_force_does(vectors):
    ids, rows = usable(vectors)
    keep = np.linalg.norm(rows, axis=1) > 0
    ids, rows = ids[keep], rows[keep] / np.linalg.norm(rows[keep], axis=1)[:, None]
    near = rows @ rows.T >= 0.95
    linked = flat_graph.link_vectors(vectors)
    found = {r.vec_id: r for r in linked.collect()}
    assert len(found) == vectors.count()
    links = np.array([found[i].n_links for i in ids])
    assert (links <= near.sum(1) - 1).all() and links.sum() >= 0.95 * (near.sum() - len(ids))
    for i in set(found) - set(ids.tolist()):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert flat_graph.recall(vectors, linked) >= 0.95
    assert flat_graph.link_vectors(vectors.limit(0)).count() == 0


def test_near_vectors_are_linked_across_clusters(monkeypatch, spark):
    monkeypatch.setattr(flat_graph, "CLUSTER_ROWS", 20)
    monkeypatch.setattr(flat_graph, "BLOCK_ROWS", 30)
    random = np.random.default_rng(9)
    hot = random.normal(size=16) + random.normal(scale=0.03, size=(900, 16))
    rows = np.concatenate((hot, random.normal(size=(100, 16))))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    units = rows / np.linalg.norm(rows, axis=1)[:, None]
    expected = {i: int(n) - 1 for i, n in enumerate((units @ units.T >= 0.95).sum(1))}
    assert expected[0] > 800
    for overlap in (3, None):
        found = flat_graph.link_vectors(table, overlap=overlap).collect()
        assert {r.vec_id: r.n_links for r in found} == expected
        assert {r.component_id for r in found if r.vec_id < 900} == {0}


def test_too_low_a_recall_is_not_returned(monkeypatch, spark, tmp_path):
    pairs = [(i, [1.0, float(i // 2 * 9)]) for i in range(4)] + [(i, [-1.0, i / 1e5]) for i in range(4, 40)]
    spark.createDataFrame(pairs, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    table, link = spark.read.parquet(f"{tmp_path}/embeddings.parquet"), flat_graph.link_vectors
    lossy = link(table).withColumn("n_links", F.when(F.col("vec_id") < 4, 0).otherwise(F.col("n_links")))
    assert flat_graph.recall(table, lossy) == pytest.approx(0.9)  # four of forty vectors lack their only link
    monkeypatch.setattr(flat_graph, "link_vectors", lambda table, overlap: lossy if overlap else link(table, overlap=None))
    rows = flat_graph.near_vectors(spark, str(tmp_path)).collect()
    assert {r.audited_recall for r in rows} == {1.0} and all(r.n_links for r in rows)


def test_near_texts_link_as_brute_force_does(spark, odd_texts):
    random = np.random.default_rng(6)
    texts = [r.text for r in odd_texts.collect()]
    for _ in range(25):
        words = [f"w{k}" for k in random.integers(0, 5000, 60)]
        texts.append(" ".join(words))
        for cut in (1, 3, 20):
            texts.append(" ".join(words[:-cut]))
        texts.append(" \n".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        if words:
            sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}
    links = {i: {j for j in sets if j != i and i in sets
                 and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in range(len(texts))}
    found = {r.doc_id: r for r in near_texts.link_texts(docs).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(near) for i, near in links.items()}
    for i, near in links.items():
        assert found[i].class_id == min([i, *near, *(k for j in near for k in links[j])])
    assert near_texts.link_texts(docs.limit(0)).count() == 0


def test_texts_at_the_least_similarity_become_candidates():
    random, pairs, length = np.random.default_rng(11), 4000, near_texts.prefix_length()
    shared = random.integers(0, 1 << 63, (pairs, 1, 80), dtype=np.uint64).repeat(2, 1)
    own = random.integers(0, 1 << 63, (pairs, 2, 10), dtype=np.uint64)
    values = np.concatenate((shared, own), 2).ravel()  # 80 of 100 shingles are common
    keys = near_texts.tree_keys(near_texts.signatures(values, np.full(2 * pairs, 90), length), length)
    assert (keys[::2] == keys[1::2]).any(1).mean() >= near_texts.TARGET_RECALL - 0.003


def test_one_of_each_text_stays_whatever_the_ids(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "g h i j k l"), (None, "g h i j k l"), (9, "m n o p q r"),
            (3, "m n o p q r"), (None, "m n o p q r"), (7, "s t u v w x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r.text[0], r.doc_id) for r in kept) == [("a", 7), ("g", None), ("m", 3), ("s", 7)]


def test_tasks_stay_bounded_however_large_a_group_is(monkeypatch, spark):
    monkeypatch.setattr(near_texts, "BLOCK_ROWS", 10)
    monkeypatch.setattr(near_texts, "BUNDLE_CHARS", 2000)
    monkeypatch.setattr(near_texts, "compare_bundle", lambda rows, least: rows[["copy_of"]].head(1).assign(
        links=rows["text"].str.len().sum(), low=0).rename(columns={"copy_of": "doc_id"}))
    config.pickle_by_value(groups, near_texts)
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("x" * 100).alias("text"))
    members = docs.select(F.col("doc_id").alias("copy_of"), F.lit(0).alias("component"), F.lit(1).alias("copies"),
                          F.lit(100).alias("chars"))
    gathered = [r.links for r in near_texts.compare(docs, members, 0.8).collect()]
    assert sum(gathered) == 400 * 100 * 40 and max(gathered) <= 10 * 2000


def test_blocks_bring_every_pair_together_once(monkeypatch, spark):
    monkeypatch.setattr(near_texts, "BLOCK_ROWS", 7)
    words = [f"w{k}" for k in range(200)]
    docs = spark.createDataFrame([(i, " ".join(words + [f"end{i}"])) for i in range(40)], "doc_id long, text string")
    rows = near_texts.link_texts(docs).collect()
    assert {(r.n_links, r.class_id) for r in rows} == {(39, 0)}
