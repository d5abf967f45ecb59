"""Attribution arithmetic: shares of a total, term groups, ratios of sums.

Shares use a window over the already aggregated rows (a handful per brand),
never over a fact table, so the window's partitions stay small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixweek.functions.numbers import safe_ratio


def share(df: DataFrame, value: str, within: Sequence[str], share_as: str = "share",
          hide: Column | None = None) -> DataFrame:
    """Each row's share of the signed total of its group; null when the total is 0.

    ``hide`` filters rows after the total is taken, so hidden rows still
    count in the denominator (a report that shows only media shares of all
    sales).
    """
    total = F.sum(value).over(Window.partitionBy(*within))
    out = df.withColumn(share_as, safe_ratio(F.col(value), total))
    return out.where(~hide) if hide is not None else out


def regroup(c: Column | str, groups: Mapping[str, Sequence[str]], keep_unlisted: bool = True) -> Column:
    """Map members to group labels; unlisted members keep their own name."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for label, members in groups.items():
        cond = c.isin(list(members))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(c if keep_unlisted else F.lit(None).cast("string"))


def peer_average(df: DataFrame, value: str, within: Sequence[str], avg_as: str,
                 above_as: str | None = None) -> DataFrame:
    """Unweighted mean of ``value`` over the group beside each row, and a flag above it."""
    out = df.withColumn(avg_as, F.avg(value).over(Window.partitionBy(*within)))
    if above_as:
        out = out.withColumn(above_as, F.col(value) > F.col(avg_as))
    return out


def split_by_activity(contrib: DataFrame, activity: DataFrame, keys: Sequence[str],
                      part: str, value: str = "value", weight: str = "activity") -> DataFrame:
    """Split each key's value among its parts in proportion to their positive weight.

    ``contrib`` has one row per ``keys``; ``activity`` one per ``keys`` and
    ``part``. Keys whose parts have no positive total attribute nothing.
    """
    total = F.sum(weight).over(Window.partitionBy(*keys))
    weighted = activity.withColumn("_total", total)
    joined = weighted.join(contrib, list(keys))
    return joined.select(*keys, part, weight,
                         F.when(F.col("_total") > 0, F.col(value) * F.col(weight) / F.col("_total"))
                         .alias("attributed"))
