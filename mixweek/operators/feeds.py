"""Weekly rollups of the media feeds.

Each feed becomes one row per series and week with its measures and
campaign buckets. All buckets of a feed are computed in one aggregation
(one ``sum(when(rule, x))`` per bucket), so a feed is scanned once however
many buckets it has. Buckets are independent tests: they may overlap or
miss rows, and an empty bucket is 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixweek.functions.numbers import round_half_away


def bucket_sums(df: DataFrame, by: Sequence[str | Column], measure: Column,
                rules: Mapping[str, Column], total_as: str | None = None,
                extra: Sequence[Column] = ()) -> DataFrame:
    """Sum ``measure`` in total and per bucket rule, nulls counting 0.

    ``rules`` maps an output column to a boolean expression over a row;
    ``extra`` adds further aggregates to the same pass.
    """
    value = F.coalesce(measure, F.lit(0))
    aggs = list(extra)
    if total_as:
        aggs.append(F.sum(value).alias(total_as))
    for name, rule in rules.items():
        aggs.append(F.sum(F.when(rule, value).otherwise(F.lit(0))).alias(name))
    return df.groupBy(*by).agg(*aggs)


def weighted_mean(df: DataFrame, by: Sequence[str | Column], measures: Mapping[str, str],
                  weight: str, scale: float = 100.0, digits: int = 0) -> DataFrame:
    """Weight-averaged measures per group, rounded half away from zero.

    Rating points are shares of households times ``scale``, so the national
    figure is ``scale * sum(x / scale * w) / sum(w)``. A row with a weight
    but no rating stays in the denominator; a row without a weight is left
    out of both sums. Null when the weights sum to null or 0.
    """
    w = F.col(weight)
    den = F.sum(w)
    aggs = []
    for out, column in measures.items():
        num = F.sum(F.col(column) / F.lit(scale) * w)
        aggs.append(round_half_away(
            F.try_divide(F.lit(scale) * num, F.when(den != 0, den).cast("double")), digits).alias(out))
    return df.groupBy(*by).agg(*aggs)


def rate(df: DataFrame, by: Sequence[str | Column], num: str, den: str,
         num_as: str, den_as: str, rate_as: str, digits: int = 3) -> DataFrame:
    """Sums of ``num`` and ``den`` and their rounded ratio, 0 when ``den`` sums to 0."""
    out = df.groupBy(*by).agg(F.coalesce(F.sum(den), F.lit(0.0)).alias(den_as),
                              F.coalesce(F.sum(num), F.lit(0.0)).alias(num_as))
    ratio = F.when(F.col(den_as) == 0, F.lit(0.0)).otherwise(
        round_half_away(F.col(num_as) / F.col(den_as), digits))
    return out.select(*out.columns, ratio.alias(rate_as))


def read_totals(df: DataFrame, by: Sequence[str | Column], first: str, parts: Sequence[str],
                rules: Mapping[str, Column], first_as: str, total_as: str) -> DataFrame:
    """Sum of one read count, of the sum of several, and that sum per rule.

    A row adds to the multi-part total only when every part is present,
    as ``a + b + c`` is null when any part is null.
    """
    total = None
    for p in parts:
        total = F.col(p) if total is None else total + F.col(p)
    zero = F.lit(0).cast("bigint")
    aggs = [F.coalesce(F.sum(first), zero).alias(first_as),
            F.coalesce(F.sum(total), zero).alias(total_as)]
    for name, rule in rules.items():
        aggs.append(F.coalesce(F.sum(F.when(rule, total)), zero).alias(name))
    return df.groupBy(*by).agg(*aggs)
