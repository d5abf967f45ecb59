"""Descriptive report tables: summaries, multi-view rollups, top-k, pivots.

Several report views over one fact table are computed in one scan with
grouping sets: Spark expands each row once per view map-side and then
aggregates partially, so five views cost one shuffle instead of five.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sales_summary(df: DataFrame, by: Sequence[str | Column], value: str = "sales",
                  lines_as: str = "lines") -> DataFrame:
    """Exact sum of ``value`` and count of lines per group; nulls form groups."""
    return df.groupBy(*by).agg(F.sum(value).alias(value), F.count(F.lit(1)).alias(lines_as))


def multi_view(df: DataFrame, views: Mapping[str, Column], aggs: Sequence[Column],
               view_as: str = "view", member_as: str = "member") -> DataFrame:
    """One row per view and member, all views from one pass over ``df``.

    ``views`` maps a view name to the member expression (cast to text).
    A null member stays null and is told apart from other views by
    ``grouping_id``, never by the member value.
    """
    names = list(views)
    projected = df.select(*[views[n].cast("string").alias(f"_v{i}") for i, n in enumerate(names)],
                          *[c for c in df.columns])
    keys = [f"_v{i}" for i in range(len(names))]
    grouped = projected.groupingSets([[k] for k in keys], *keys).agg(
        *aggs, F.grouping_id(*keys).alias("_gid"))
    # grouping_id sets a bit for every key that is aggregated away; the view
    # of a row is the one key whose bit is clear.
    n = len(keys)
    view = None
    member = None
    for i, name in enumerate(names):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("_gid") == F.lit(gid)
        view = F.when(cond, F.lit(name)) if view is None else view.when(cond, F.lit(name))
        member = F.when(cond, F.col(keys[i])) if member is None else member.when(cond, F.col(keys[i]))
    agg_names = [c for c in grouped.columns if c not in keys and c != "_gid"]
    return grouped.select(view.alias(view_as), member.alias(member_as), *agg_names)


def top_k(df: DataFrame, within: Sequence[str], order: Sequence[Column], k: int,
          rank_as: str = "rank") -> DataFrame:
    """The first ``k`` rows per group by ``order``, with a gap-free rank.

    ``order`` must end in a tie-breaker so the result is deterministic.
    Spark plans a ``row_number() <= k`` filter as a per-partition group
    limit before the shuffle, so at most ``k`` rows per group and map task
    move, even for a group holding most rows.
    """
    w = Window.partitionBy(*within).orderBy(*order)
    return df.withColumn(rank_as, F.row_number().over(w)).where(F.col(rank_as) <= k)


def pivot_sum(df: DataFrame, by: Sequence[str | Column], column: str, values: Sequence[str],
              measure: str, names: Sequence[str] | None = None) -> DataFrame:
    """One column per listed value of ``column`` holding the sum of ``measure``.

    Listing the values avoids the extra job Spark runs to discover them.
    A value without rows in a group gives null, not 0; rows whose value is
    not listed count in no column.
    """
    out = df.groupBy(*by).pivot(column, list(values)).agg(F.sum(measure))
    if names:
        out = out.withColumnsRenamed(dict(zip(values, names)))
    return out


def to_long(df: DataFrame, ids: Sequence[str], values: Mapping[str, str],
            variable_as: str = "variable", value_as: str = "value") -> DataFrame:
    """Turn value columns into rows, keeping null cells.

    ``values`` maps a column to the label it gets in ``variable_as``.
    """
    renamed = df.select(*ids, *[F.col(c).alias(label) for c, label in values.items()])
    return renamed.unpivot(list(ids), list(values.values()), variable_as, value_as)


def sort_manual(df: DataFrame, column: str, order: Sequence[str], position_as: str = "position") -> DataFrame:
    """Order rows by a given list of members; unlisted members come last, by value.

    Adds ``position_as`` (1-based place in the list, null when unlisted) so
    the order survives later steps that do not keep row order.
    """
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(column))
    out = df.withColumn(position_as, F.when(pos > 0, pos.cast("int")))
    return out.orderBy(F.col(position_as).asc_nulls_last(), F.col(column).asc_nulls_last())


def first_row(df: DataFrame, order: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per series, ``values`` taken from the row with the smallest ``order``."""
    return df.groupBy(*keys).agg(*[F.min_by(v, order).alias(v) for v in values])
