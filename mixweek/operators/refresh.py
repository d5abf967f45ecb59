"""Restated deliveries: find covered periods and replace them whole.

A feed is delivered several times; a later delivery restates the periods
it covers. Replacement is by whole period: every row of a restated period
comes from the latest delivery covering it, so a campaign missing from the
restatement disappears, and repeated rows inside a delivery all count.

Set-based forms (``latest_delivery``, ``keep_latest``) resolve any number
of deliveries in one pass; ``replace_periods`` applies one new delivery to
a stored table, as an incremental load does. Both give the same result
when deliveries are applied in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_weeks(df: DataFrame, keys: Sequence[str], period: str,
                   delivery: str = "delivery_id", received: str = "received_at") -> DataFrame:
    """One row per series, period and delivery that contains it."""
    return df.groupBy(*keys, period, delivery).agg(F.max(received).alias(received))


def latest_delivery(df: DataFrame, keys: Sequence[str], period: str,
                    delivery: str = "delivery_id", received: str = "received_at") -> DataFrame:
    """Per series and period: how many deliveries cover it, the first and the latest.

    Deliveries order by receipt time, then id. The pre-aggregation to one
    row per delivery and period happens map-side, so a hot period costs a
    few rows in the shuffle, not its detail rows.
    """
    per = delivery_weeks(df, keys, period, delivery, received)
    order = F.struct(F.col(received), F.col(delivery))
    return per.groupBy(*keys, period).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max(order)[delivery].alias("latest_delivery_id"),
        F.min(order)[delivery].alias("first_delivery_id"))


def overlap(df: DataFrame, keys: Sequence[str], period: str, delivery: str = "delivery_id",
            received: str = "received_at") -> DataFrame:
    """Periods covered by at least two deliveries of the same series."""
    return latest_delivery(df, keys, period, delivery, received).where(F.col("deliveries") >= 2)


def keep_latest(df: DataFrame, keys: Sequence[str], period: str, delivery: str = "delivery_id",
                received: str = "received_at") -> DataFrame:
    """Detail rows of the latest delivery covering each series and period.

    A left-semi join against the per-period winners; the winners table has
    one row per series and period, and AQE broadcasts it when small.
    """
    winners = latest_delivery(df, keys, period, delivery, received).select(
        *keys, period, F.col("latest_delivery_id").alias(delivery))
    return df.join(winners, [*keys, period, delivery], "left_semi")


def without_periods(stored: DataFrame, new: DataFrame, on: Sequence[str]) -> DataFrame:
    """Stored rows whose period (``on``) the new delivery does not cover.

    Null periods never match, so they survive; loaders reject them first.
    """
    covered = new.select(*on).distinct()
    return stored.join(covered, list(on), "left_anti")


def replace_periods(stored: DataFrame, new: DataFrame, on: Sequence[str]) -> DataFrame:
    """Replace every period the new delivery covers; keep the rest.

    Applying the same delivery twice gives the same table.
    """
    return without_periods(stored, new, on).unionByName(new.select(*stored.columns))


def pick_latest(per: DataFrame, keys: Sequence[str], period: str, columns: Sequence[str],
                delivery: str = "delivery_id", received: str = "received_at", earliest: bool = False) -> DataFrame:
    """Per series and period, the row of the latest delivery (or of the ``earliest``).

    ``per`` holds one row per series, period and delivery (a rollup). The
    latest row is the maximum of a struct led by the receipt time and the
    delivery id, so choosing costs one aggregation and no join back.
    """
    choose = F.min if earliest else F.max
    packed = choose(F.struct(F.col(received), F.col(delivery), *[F.col(c) for c in columns]))
    out = per.groupBy(*keys, period).agg(packed.alias("_latest"))
    return out.select(*keys, period, *[F.col("_latest")[c].alias(c) for c in [delivery, received, *columns]])
