"""Sales jobs: clean order lines, weekly sales and the descriptive report.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
Functions named after a stored table (``order_lines_clean``,
``sales_weekly_load``, ``descriptive_report``) also write that table below
the session's checkpoint folder and return it read back from storage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek.config import new_work_dir
from mixweek.functions.dates import month_start, week_start
from mixweek.functions.numbers import safe_ratio
from mixweek.functions.text import REGIONS
from mixweek.operators import cleaning, periods, reports
from mixweek.sources import load, materialize

DEFAULT_LIMIT = 250000
DEFAULT_CUTOFF = _dt.datetime(2017, 12, 31, 0, 0, 0, tzinfo=_dt.timezone.utc)


# ---------------------------------------------------------------- lazy plans

def clean_order_lines(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Valid order lines, one per row id, with unified text columns.

    ``columns`` names the columns a job reads; deduplicating only those
    keeps the scan and the shuffle narrow.
    """
    return cleaning.clean_lines(load(spark, base, "order_lines"), columns)


def weekly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Weekly sales per brand: exact sum of sales and count of clean lines."""
    lines = clean_order_lines(spark, base, ["brand", "order_date", "sales"])
    return periods.weekly_total(lines, "order_date", "sales", ["brand"])


# ---------------------------------------------------------------- stored tables

def write_clean_lines(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Write the clean line table and the quarantine of invalid lines."""
    raw = load(spark, base, "order_lines")
    paths = {"order_lines_clean": f"{out}/order_lines_clean",
             "order_lines_rejects": f"{out}/order_lines_rejects"}
    materialize(cleaning.rejected_lines(raw), paths["order_lines_rejects"])
    materialize(cleaning.clean_lines(raw), paths["order_lines_clean"])
    return paths


def order_lines_clean(spark: SparkSession, base: str) -> DataFrame:
    """Load raw order lines into the clean line table, quarantining bad lines."""
    paths = write_clean_lines(spark, base, new_work_dir(spark, "order_lines_clean"))
    return spark.read.parquet(paths["order_lines_clean"])


def order_lines_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined order lines with the first reason that applies."""
    return cleaning.rejected_lines(load(spark, base, "order_lines"))


def sales_weekly_load(spark: SparkSession, base: str) -> DataFrame:
    """Write the quarantine of invalid lines and the weekly sales table.

    The weekly table needs four columns of the order lines, so only those
    are read and deduplicated for it.
    """
    out = new_work_dir(spark, "sales_weekly_load")
    materialize(order_lines_rejects(spark, base), f"{out}/order_lines_rejects")
    materialize(weekly_sales(spark, base), f"{out}/sales_weekly")
    return spark.read.parquet(f"{out}/sales_weekly")


# ---------------------------------------------------------------- weekly views

def weeks_above_threshold(spark: SparkSession, base: str, limit=DEFAULT_LIMIT) -> DataFrame:
    """Each brand's weeks with sales strictly above ``limit``."""
    return periods.above(weekly_sales(spark, base), "sales", limit).select("brand", "week", "sales")


def week_over_week_growth(spark: SparkSession, base: str) -> DataFrame:
    """Weeks that sold more than the same brand's week exactly 7 days before."""
    weekly = weekly_sales(spark, base)
    return periods.increased(weekly, "week", "sales", ["brand"]).select(
        "brand", "week", "sales", "previous_sales")


def quarterly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Weekly sales summed by year and quarter of each week's Monday."""
    return periods.quarterly(weekly_sales(spark, base), "week", "sales", ["brand"])


def best_quarter(spark: SparkSession, base: str) -> DataFrame:
    """Per brand and year, the quarter or quarters with the highest sales."""
    q = quarterly_sales(spark, base)
    return periods.top_per_group(q, ["brand", "year"], "sales").select(
        "brand", "year", "quarter", "sales")


def late_sales_by_week(spark: SparkSession, base: str, late_after_days: int = 7) -> DataFrame:
    """Per brand and week, how much of the sales loaded a week or more late."""
    lines = clean_order_lines(spark, base, ["brand", "order_date", "sales", "ingested_at"])
    due = F.unix_date(F.col("order_date")).cast("bigint") + late_after_days
    late = F.unix_micros(F.col("ingested_at")) >= due * 86_400_000_000
    out = lines.groupBy("brand", week_start("order_date").alias("week")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("sales"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.coalesce(F.sum(F.when(late, F.col("sales"))), F.lit(0).cast("decimal(28,2)")).alias("late_sales"))
    return out.withColumn("late_share", safe_ratio(F.col("late_sales"), F.col("sales")))


def weekly_sales_as_of(spark: SparkSession, base: str, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Weekly sales as known at a load cutoff, and the later revision."""
    lines = clean_order_lines(spark, base, ["brand", "order_date", "sales", "ingested_at"])
    known = F.col("ingested_at") < F.lit(cutoff)
    out = lines.groupBy("brand", week_start("order_date").alias("week")).agg(
        F.coalesce(F.sum(F.when(known, F.col("sales"))), F.lit(0).cast("decimal(28,2)")).alias("sales_as_of"),
        F.sum("sales").alias("sales_final"))
    return out.withColumn("revision", F.col("sales_final") - F.col("sales_as_of"))


def distinct_customers_weekly_approx(spark: SparkSession, base: str, log_buckets: int = 14) -> DataFrame:
    """Distinct customers per brand and week from a HyperLogLog sketch.

    The sketch is small for small groups and never larger than its
    ``2 ** log_buckets`` registers, so the estimate costs no shuffle of
    customer ids; 14 keeps estimates well inside a 5% relative error.
    """
    lines = clean_order_lines(spark, base, ["brand", "order_date", "customer_id"])
    return lines.groupBy("brand", week_start("order_date").alias("week")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_buckets)).cast("double").alias("customers"),
        F.count(F.lit(1)).alias("lines"))


def line_sales_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of line sales per brand and year (rank error 1/accuracy)."""
    lines = clean_order_lines(spark, base, ["brand", "order_date", "sales"])
    q = F.percentile_approx(F.col("sales"), [0.5, 0.9], accuracy)
    out = lines.groupBy("brand", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_lines"), q.alias("_q"))
    return out.select("brand", "year", "n_lines", F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p90"))


# ---------------------------------------------------------------- report views

def region_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sales per brand with one column per region; empty cells null."""
    lines = clean_order_lines(spark, base, ["brand", "order_date", "region", "sales"]) \
        .withColumn("month", month_start("order_date"))
    names = [f"{r.lower()}_sales" for r in REGIONS]
    return reports.pivot_sum(lines, ["brand", "month"], "region", REGIONS, "sales", names)


def region_month_long(spark: SparkSession, base: str) -> DataFrame:
    """The region columns back as one row per brand, month and region."""
    wide = region_pivot(spark, base)
    return reports.to_long(wide, ["brand", "month"],
                           {f"{r.lower()}_sales": r for r in REGIONS}, "region", "sales")


def yearly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Order lines, distinct orders and sales per brand and year of order."""
    lines = clean_order_lines(spark, base, ["brand", "order_date", "order_id", "sales"])
    return lines.groupBy("brand", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.sum("sales").alias("sales"))


def metric_by_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Sales and average order value by year, region or category, in one pass.

    Average order value divides by lines (as the report does) and, in a
    second column, by distinct orders.
    """
    lines = clean_order_lines(spark, base, ["order_date", "region", "category", "order_id", "sales"])
    views = {"year": F.year("order_date"), "region": F.col("region"), "category": F.col("category")}
    out = reports.multi_view(lines, views, [
        F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("_lines"),
        F.count_distinct("order_id").alias("_orders")], "dimension", "member")
    return out.select("dimension", "member", "sales",
                      safe_ratio(F.col("sales"), F.col("_lines")).alias("avg_order_value"),
                      safe_ratio(F.col("sales"), F.col("_orders")).alias("avg_order_value_distinct"))


def sales_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Sales and lines per clean state, the data behind the sales map."""
    return reports.sales_summary(clean_order_lines(spark, base, ["state", "sales"]), ["state"])


def category_summary(spark: SparkSession, base: str) -> DataFrame:
    """Sales and lines per brand, category and sub-category."""
    lines = clean_order_lines(spark, base, ["brand", "category", "sub_category", "sales"])
    return reports.sales_summary(lines, ["brand", "category", "sub_category"])


def subcategory_rank(spark: SparkSession, base: str) -> DataFrame:
    """Sub-categories ranked by sales within their category."""
    summary = clean_order_lines(spark, base, ["category", "sub_category", "sales"]).groupBy(
        "category", "sub_category").agg(
        F.sum("sales").alias("sales"))
    return periods.rank_within(summary, ["category"],
                               [F.col("sales").desc(), F.col("sub_category").asc_nulls_last()])


def _product_totals(spark: SparkSession, base: str) -> DataFrame:
    lines = clean_order_lines(spark, base, ["brand", "product_name", "sales"])
    return reports.sales_summary(lines, ["brand", "product_name"])


def top_products_sales(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Each brand's ``k`` products with the highest sales."""
    ranked = reports.top_k(_product_totals(spark, base), ["brand"],
                           [F.col("sales").desc(), F.col("product_name").asc_nulls_last()], k)
    return ranked.select("brand", "rank", "product_name", "sales", "lines")


def top_products_orders(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Each brand's ``k`` products with the most order lines."""
    ranked = reports.top_k(_product_totals(spark, base), ["brand"],
                           [F.col("lines").desc(), F.col("product_name").asc_nulls_last()], k)
    return ranked.select("brand", "rank", "product_name", "lines", "sales")


DESCRIPTIVE_VIEWS = ["year", "region", "state", "category", "sub_category"]
REPORT_COLUMNS = ["brand", "order_date", "region", "state", "category", "sub_category", "product_name", "sales"]


def descriptive_views(lines: DataFrame) -> DataFrame:
    """Sales and lines by year, region, state, category and sub-category."""
    views = {v: (F.year("order_date") if v == "year" else F.col(v)) for v in DESCRIPTIVE_VIEWS}
    return reports.multi_view(lines, views, [F.sum("sales").alias("sales"),
                                             F.count(F.lit(1)).alias("lines")])


def descriptive_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the descriptive report tables and return the long view table.

    Stores the columns of the clean lines that the report uses, then one
    table per view and the two top product lists, all read from the stored
    lines. Both lists rank the same stored product totals.
    """
    out = new_work_dir(spark, "descriptive_report")
    lines_path = f"{out}/order_lines_clean"
    materialize(clean_order_lines(spark, base, REPORT_COLUMNS), lines_path)
    lines = spark.read.parquet(lines_path)
    long_path = f"{out}/views"
    materialize(descriptive_views(lines), long_path, partition_by=["view"])
    materialize(reports.sales_summary(lines, ["brand", "product_name"]), f"{out}/product_totals")
    totals = spark.read.parquet(f"{out}/product_totals")
    materialize(reports.top_k(totals, ["brand"], [F.col("sales").desc(),
                                                  F.col("product_name").asc_nulls_last()], 10),
                f"{out}/top_products_sales")
    materialize(reports.top_k(totals, ["brand"], [F.col("lines").desc(),
                                                  F.col("product_name").asc_nulls_last()], 10),
                f"{out}/top_products_orders")
    return spark.read.parquet(long_path).select("view", "member", "sales", "lines")
