"""Clean a document corpus for training: quality, near duplicates, secrets, packed sequences.

Each stage takes the session, the documents that the stage before kept, and the
data folder, and returns a DataFrame. All but the last keep the columns of the
documents. ``run`` stores each stage's result and starts the next from it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek import config
from mixweek.llm import groups, near_texts, packing, quality, secrets
from mixweek.llm.tokens import tokenizer_folder

#: Documents that are more likely bad than good are rejected.
LEAST_QUALITY = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents of low quality; the network learns from the labelled ones.

    Null texts are scored as empty ones, and repeated rows each.
    """
    network = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    name = groups.free_name(docs, "quality_score")
    return quality.score(docs, network, name).where(F.col(name) >= LEAST_QUALITY).drop(name)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and all others.

    Rows are told apart by a key of their own, as ids may repeat or be null.
    Documents without words are all kept.
    """
    row = groups.free_name(docs, "row_key")
    keyed = config.cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()), "keyed")
    linked = config.cut_lineage(near_texts.link_texts(keyed.select(F.col(row).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(row), "class_id", "n_links"), "linked")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = keyed.select(row, "doc_id").join(linked, row).groupBy("class_id").agg(F.min_by(row, order).alias(row))
    # Documents without links stay where they are; only the others are shuffled.
    grouped, alone = groups.split_rows(keyed, row, linked.where("n_links > 0"))
    return alone.unionByName(grouped.join(first, row, "left_semi")).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays, null texts and repeated rows too."""
    return secrets.redact(docs, secrets.learn(secrets.labelled_strings(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, two bytes each, placed in training sequences of 1,024 tokens.

    Null texts are an end mark alone, and repeated rows are each packed.
    """
    pieces = packing.cut_documents(docs, f"{tokenizer_folder()}/byte_bpe_50k.json", id_bytes=2)
    # Pieces are at most 1,024 tokens, of about two bytes at least.
    expected = docs.agg(F.sum(1 + F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / 2048))).first()[0] or 0
    return packing.pack(pieces, expected=expected)


STAGES = [("quality", keep_good), ("near duplicates", keep_one_of_each), ("secrets", hide_secrets),
          ("packing", pack_sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = config.store_result(spark, partial(stage, spark, docs, data_dir), "documents")
    return docs
