"""Declared schemas of the raw tables and a checked loader.

Raw tables are Parquet files named ``<table>.parquet`` below a data folder.
``load`` selects and casts exactly the declared columns, so every downstream
plan sees stable types and Catalyst can prune unread columns at the scan.
A declared column that is missing stops the job with an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared column types of each raw input, as the feeds deliver them.
SCHEMAS: dict[str, str] = {
    "order_lines": (
        "row_id BIGINT, order_id STRING, order_date DATE, ship_date DATE, ship_mode STRING, "
        "customer_id STRING, customer_name STRING, segment STRING, country STRING, city STRING, "
        "state STRING, postal_code STRING, region STRING, brand STRING, sku STRING, "
        "category STRING, sub_category STRING, product_name STRING, sales DECIMAL(18,2), "
        "quantity BIGINT, unit_price BIGINT, ingested_at TIMESTAMP"),
    "markets": "dma_code BIGINT, dma_name STRING, total_hh BIGINT",
    "postal_markets": "postal_code STRING, dma_name STRING",
    "event_days": "day DATE, sales_event INT",
    "monthly_indicators": "period STRING, cci DOUBLE, unemployment_rate DOUBLE",
    "offline_ratings": "date DATE, dma STRING, brand STRING, tv_grp DOUBLE, magazine_grp DOUBLE",
    "display_delivery": (
        "delivery_id BIGINT, received_at TIMESTAMP, date DATE, brand STRING, "
        "campaign_name STRING, served_impressions STRING"),
    "search_delivery": (
        "delivery_id BIGINT, received_at TIMESTAMP, date_id DATE, brand STRING, "
        "campaign_name STRING, impressions BIGINT, clicks BIGINT"),
    "social_delivery": (
        "period DATE, brand STRING, campaign_objective STRING, ap_total_imps DOUBLE, "
        "ap_total_reach DOUBLE, ap_total_video_likes DOUBLE, ap_total_clicks DOUBLE, "
        "ap_total_share DOUBLE"),
    "messaging_delivery": (
        "period DATE, brand STRING, campaign STRING, article_unique_read BIGINT, "
        "article_total_read BIGINT, account_unique_read BIGINT, account_total_read BIGINT, "
        "moments_unique_read BIGINT, moments_total_read BIGINT, unique_share BIGINT, "
        "total_share BIGINT, add_to_favoriates_unique_count BIGINT, add_to_favoriates_count BIGINT"),
    "competitor_spend": "week DATE, brand STRING, competitor STRING, competitive_media_spend DECIMAL(18,2)",
    "media_spend": (
        "period DATE, brand STRING, channel STRING, campaign STRING, activity DOUBLE, "
        "spend DECIMAL(18,2)"),
}


class MissingColumnError(ValueError):
    """A raw table lacks a column its declared schema requires."""


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` from ``df`` with declared types.

    Header names are matched after trimming and ignoring case, as exported
    sheets pad and re-case them.
    """
    schema = schema_of(name)
    present = {c.strip().lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{name}: missing declared columns {missing}")
    cols = []
    for field in schema.fields:
        src = df[present[field.name.lower()]]
        if df.schema[present[field.name.lower()]].dataType != field.dataType:
            src = src.cast(field.dataType)
        cols.append(src.alias(field.name))
    return df.select(*cols)


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a raw table from ``base`` with its declared schema."""
    df = spark.read.parquet(table_path(base, name))
    return conform(df, name) if name in SCHEMAS else df


def load_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table as stored, without conforming it."""
    return spark.read.parquet(table_path(base, name))


