"""Every stage of the corpus pipeline on documents with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mixweek.llm import groups, packing

COLUMNS = "doc_id long, text string, n_chars int, spans string, base long, quality_score string, row_key string, hash string"
KEY = "password = 'hunter2hunter2'"  # made up


@pytest.fixture(scope="module")
def docs(spark):
    plain = " ".join(f"word{k}" for k in range(60))
    texts = [(1, plain), (1, plain), (2, plain + " end"), (None, plain), (None, "another text of six words"), (3, None), (3, None),
             (4, ""), (5, KEY), (5, KEY), (6, "long " * 60_000 + KEY), (None, KEY + " and more"), (7, "\U0001f600 é")]
    return spark.createDataFrame([(i, t, len(t or ""), f"s{k}", k, f"q{k}", f"r{k}", f"h{k}") for k, (i, t) in enumerate(texts)], COLUMNS)


def by_place(df) -> dict:
    return {r.base: r for r in df.collect()}


def test_quality_keeps_rows_and_columns_as_they_are(spark, docs, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path))  # without labels, every text scores 0.5 and stays
    assert kept.columns == docs.columns and by_place(kept) == by_place(docs)
    assert corpus_pipeline.keep_good(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_one_of_each_group_stays_with_all_its_columns(spark, docs):
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    rows, before = by_place(kept), by_place(docs)
    assert kept.columns == docs.columns and all(rows[k] == before[k] for k in rows)
    assert len({0, 1} & set(rows)) == 1 and len({8, 9} & set(rows)) == 1
    assert set(rows) - {0, 1, 8, 9} == {4, 5, 6, 7, 10, 11, 12}
    assert corpus_pipeline.keep_one_of_each(spark, docs.limit(0), "").count() == 0


def test_secrets_are_hidden_and_all_else_stays(spark, docs):
    clean = corpus_pipeline.hide_secrets(spark, docs, "")
    assert clean.columns == docs.columns and clean.schema == docs.schema
    rows, before = by_place(clean), by_place(docs)
    assert set(rows) == set(before)
    for k, row in rows.items():
        old = before[k].asDict()
        if "hunter2" in (old["text"] or ""):
            assert "hunter2" not in row.text and "[secret]" in row.text and row.n_chars == len(row.text)
            assert row.asDict() | {"text": 0, "n_chars": 0} == old | {"text": 0, "n_chars": 0}
        else:
            assert row == before[k]
    assert corpus_pipeline.hide_secrets(spark, docs.limit(0), "").count() == 0


def test_every_document_is_packed_without_gaps(spark, docs, tokenizers, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizers)
    places, sizes = {}, []
    for r in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        sizes.append(r.length)
        assert len(r.ids) == 2 * r.length
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024
    whole = packing.cut_documents(docs, f"{tokenizers}/byte_bpe_50k.json").agg(F.sum("length"), F.count("*")).first()
    assert (sum(sizes), len(sizes)) == tuple(whole)
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), "").count() == 0


def test_copies_without_ids_are_spread_over_blocks(spark):
    pieces = spark.range(0, 40_000, 1, 4).select(F.lit(None).cast("long").alias("doc_id"), F.lit(0).alias("piece"), F.lit(700).alias("length"))
    packed = packing.pack(pieces, block_pieces=8_000)
    sizes = [r[1] for r in packed.groupBy(F.shiftright("sequence_id", 32)).count().collect()]
    assert len(sizes) == 5 and max(sizes) < 9_000


def test_rows_are_split_by_a_set_of_keys(spark):
    rows = spark.range(1000).select("id", F.col("id").cast("string").alias("hash"))
    listed, others = groups.split_rows(rows, "id", rows.where("id % 10 = 0"))
    found, rest = {r.id for r in listed.collect()}, {r.id for r in others.collect()}
    assert found >= set(range(0, 1000, 10)) and len(found) < 110 and found | rest == set(range(1000)) and not found & rest
    assert groups.split_rows(rows, "id", rows.limit(0))[1].count() == 1000
