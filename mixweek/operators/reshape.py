"""Joining weekly tables side by side and building gap-free series.

``stack`` joins many weekly tables on their shared keys. Each input is an
aggregate already hash-partitioned by ``(brand, week)``, so the fold of
equi-joins on those keys reuses that partitioning instead of shuffling at
every step; week-only calendar tables (fixed at 208 rows) are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixweek.functions.dates import week_sequence


class DuplicateColumnError(ValueError):
    """Two joined tables would give the result the same column name twice."""


def spine(series: DataFrame, keys: Sequence[str], week_as: str = "week") -> DataFrame:
    """One row per series and Monday of the span, built by exploding a sequence.

    No cross join: every series row expands on its own executor.
    """
    return series.select(*keys).distinct().select(*keys, F.explode(week_sequence()).alias(week_as))


def check_unique_columns(frames: Sequence[DataFrame], on: Sequence[str]) -> None:
    seen: dict[str, int] = {}
    for i, f in enumerate(frames):
        for c in f.columns:
            if c in on:
                continue
            if c in seen:
                raise DuplicateColumnError(f"column {c!r} appears in inputs {seen[c]} and {i}")
            seen[c] = i


def stack(base: DataFrame, frames: Sequence[DataFrame], on: Sequence[str], how: str = "left",
          fill: Mapping[str, Column] | None = None, broadcast: Sequence[int] = ()) -> DataFrame:
    """Join ``frames`` onto ``base`` by ``on``, one key column per name.

    Raises ``DuplicateColumnError`` when a non-key column name repeats.
    With ``how='left'`` each frame carries a presence marker so that
    ``fill`` can stand in for a missing source row without hiding nulls
    that a present row holds. ``broadcast`` lists frames of a size fixed
    independently of the data (such as the 208-week calendar), which are
    broadcast instead of shuffled.
    """
    check_unique_columns([base, *frames], on)
    out = base
    markers = []
    for i, f in enumerate(frames):
        marker = f"_present_{i}"
        markers.append((marker, [c for c in f.columns if c not in on]))
        keys = [k for k in on if k in f.columns]
        side = f.withColumn(marker, F.lit(True))
        out = out.join(F.broadcast(side) if i in broadcast else side, keys, how)
    if fill:
        filled = {}
        for marker, cols in markers:
            for c in cols:
                if c in fill:
                    filled[c] = F.when(F.col(marker).isNull(), fill[c]).otherwise(F.col(c))
        out = out.withColumns(filled)
    return out.drop(*[m for m, _ in markers])
