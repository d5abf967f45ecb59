"""Period rollups of sales: weeks, quarters, years, week-over-week changes.

Every function takes ``keys``, the series columns (brand, market, ...), so
one plan serves all series at once; the single-series case is ``keys=[]``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixweek.functions.dates import quarter_label, week_start


def weekly_total(df: DataFrame, day: str, value: str, keys: Sequence[str] = (),
                 count_as: str | None = "lines") -> DataFrame:
    """Sum ``value`` per series and Monday week of ``day``.

    Decimal sums stay exact (``decimal(18,2)`` sums to ``decimal(28,2)``).
    Partial aggregation runs map-side, so the shuffle carries one row per
    map task and group, however skewed the series are.
    """
    aggs = [F.sum(value).alias(value)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys, week_start(day).alias("week")).agg(*aggs)


def above(df: DataFrame, column: str, limit) -> DataFrame:
    """Rows whose ``column`` is strictly greater than ``limit``."""
    return df.where(F.col(column) > F.lit(limit))


def increased(df: DataFrame, week: str, value: str, keys: Sequence[str] = (),
              previous_as: str = "previous_sales") -> DataFrame:
    """Weeks whose value beats the same series' week exactly 7 days earlier.

    A ``lag`` over each series gives the previous row; the date check makes
    a week after a gap drop out, as there is no week 7 days before it.
    The window is partitioned by the series keys only, so it never becomes
    a global sort.
    """
    w = Window.partitionBy(*keys).orderBy(week)
    prev_week = F.lag(week).over(w)
    prev_value = F.lag(value).over(w)
    with_prev = df.select(*keys, week, value, prev_week.alias("_prev_week"),
                          prev_value.alias(previous_as))
    return (with_prev
            .where((F.col("_prev_week") == F.date_sub(F.col(week), 7))
                   & (F.col(value) > F.col(previous_as)))
            .drop("_prev_week"))


def quarterly(df: DataFrame, week: str, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Sum weekly values by year and ``Qn`` of each week's Monday."""
    return (df.groupBy(*keys, F.year(week).alias("year"), quarter_label(week).alias("quarter"))
            .agg(F.sum(value).cast("decimal(38,2)").alias(value), F.count(F.lit(1)).alias("weeks")))


def top_per_group(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rows whose value equals the largest in their group; ties all kept."""
    w = Window.partitionBy(*group)
    return (df.withColumn("_max", F.max(value).over(w))
            .where(F.col(value) == F.col("_max")).drop("_max"))


def rank_within(df: DataFrame, within: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """Gap-free 1-based rank of rows within ``within`` by ``order``."""
    w = Window.partitionBy(*within).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
