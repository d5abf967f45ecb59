"""Row filters used by the reports: members, ranges, exclusions, listed pairs.

All are plain predicates Catalyst can push to the Parquet scan, except
``keep_tuples``, a left-semi join against the listed pairs; the pairs come
from the caller as a literal list, so their size is bounded by the list and
they are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose ``column`` equals a value or is in a list of values."""
    values = list(values) if isinstance(values, (list, tuple, set)) else [values]
    return df.where(F.col(column).isin(values))


def in_range(df: DataFrame, column: str, lo=None, hi=None, keep_null: bool = False) -> DataFrame:
    """Rows with ``lo <= column <= hi`` (either bound optional), optionally also nulls."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(column) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(column) <= F.lit(hi))
    if keep_null:
        cond = cond | F.col(column).isNull()
    return df.where(cond)


def exclude(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Every row except those whose ``column`` is listed; null members are kept.

    A listed ``None`` excludes nulls too (null-safe comparison).
    """
    cond = F.lit(True)
    for v in values:
        cond = cond & ~F.col(column).eqNullSafe(F.lit(v))
    return df.where(cond)


def keep_tuples(df: DataFrame, columns: Sequence[str], tuples: Iterable[Sequence]) -> DataFrame:
    """Rows whose values in ``columns`` form one of the listed tuples."""
    pairs = df.sparkSession.createDataFrame([tuple(t) for t in tuples], df.select(*columns).schema)
    return df.join(F.broadcast(pairs), list(columns), "left_semi")
