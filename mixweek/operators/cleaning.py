"""Cleaning of raw order lines and exported indicator sheets.

Order lines arrive in load batches; a reloaded batch repeats lines exactly
(same ``row_id``). Cleaning keeps one row per ``row_id``, quarantines lines
that cannot be placed in a week (no date, no amount or no brand) and unifies
spelling variants of the geographic text columns.

Reloaded copies are exact (rows equal in ``row_id`` are equal in every
column), so deduplication is a ``distinct()`` over ``row_id`` and the
columns a job needs. Grouping by those columns runs as a hash aggregate
(``dropDuplicates`` would aggregate ``first()`` of string columns, which
Spark can only do with a sort aggregate over the whole fact table), the
projection lets Catalyst read only those columns, and partial aggregation
collapses copies map-side, so even a row id copied into a third of all
rows sends one row per map task, not all its copies, to one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixweek.functions.dates import month_start
from mixweek.functions.text import REGIONS, canonical_member, squish, title_words

ORDER_LINE_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "brand", "sku", "category", "sub_category", "product_name", "sales", "quantity",
    "unit_price", "ingested_at",
]


def reject_reason(df: DataFrame | None = None) -> Column:
    """The first reason a line cannot be loaded, or null for a valid line."""
    return (F.when(F.col("order_date").isNull(), F.lit("order_date missing"))
            .when(F.col("sales").isNull(), F.lit("sales missing"))
            .when(F.col("brand").isNull(), F.lit("brand missing")))


def is_valid_line() -> Column:
    return F.col("order_date").isNotNull() & F.col("sales").isNotNull() & F.col("brand").isNotNull()


def unify_text(df: DataFrame) -> DataFrame:
    """Give case and spacing variants of the text columns one spelling."""
    rules = {
        "state": title_words("state"),
        "city": title_words("city"),
        "region": canonical_member("region", REGIONS),
        "customer_name": squish("customer_name"),
        "country": F.trim("country"),
    }
    return df.withColumns({c: rule for c, rule in rules.items() if c in df.columns})


def one_per_row_id(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``row_id`` keeping ``columns`` (all order-line columns by default)."""
    keep = ORDER_LINE_COLUMNS if columns is None else \
        ["row_id", *[c for c in ORDER_LINE_COLUMNS if c in columns and c != "row_id"]]
    return df.select(*keep).distinct()


def clean_lines(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid lines, one per ``row_id``, with unified text columns.

    ``columns`` limits the output to what a job reads (``row_id`` is always
    kept). Filtering before deduplication lets the filter reach the Parquet
    scan and shrinks the shuffle.
    """
    return unify_text(one_per_row_id(raw.where(is_valid_line()), columns))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Quarantined lines, one per ``row_id``, with the reason."""
    bad = one_per_row_id(raw.where(~is_valid_line()),
                         ["order_id", "brand", "order_date", "sales", "ingested_at"])
    return bad.select("row_id", reject_reason().alias("reason"), "order_id", "brand",
                      "order_date", "sales", "ingested_at")


def clean_monthly_indicators(raw: DataFrame) -> DataFrame:
    """One typed row per real month of an exported indicator sheet.

    Filler rows (a period that is not a calendar date, such as
    ``1900/01/00``, or rows without any value) are dropped. Several rows for
    one month average their non-null values.
    """
    period = F.try_to_date(F.trim(F.col("period")), "yyyy/MM/dd")
    typed = raw.select(period.alias("period"), F.col("cci").cast("double").alias("cci"),
                       F.col("unemployment_rate").cast("double").alias("unemployment_rate"))
    kept = typed.where(F.col("period").isNotNull()
                       & (F.col("cci").isNotNull() | F.col("unemployment_rate").isNotNull()))
    return (kept.groupBy(month_start("period").alias("month"))
            .agg(F.avg("cci").alias("cci"), F.avg("unemployment_rate").alias("unemployment_rate")))
