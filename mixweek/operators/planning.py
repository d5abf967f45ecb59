"""Budget planning on power response curves.

A channel's modelled contribution at spend ``s`` is

    c(s) = r0 * (s / s0) ** alpha

where ``s0`` is the current spend, ``r0`` the contribution it bought and
``alpha`` (0 < alpha <= 1) the saturation power. Reallocation maximises the
sum of ``c`` over channels for a fixed total within ``lo * s0 <= s <= hi * s0``.

The optimum equalises marginal returns: for a concave channel the spend at
marginal return ``m`` is ``s0 * (alpha * r0 / (m * s0)) ** (1 / (1 - alpha))``
clipped to its bounds, and a linear channel (alpha = 1) sits at its cap
while its return ``r0 / s0`` beats ``m`` and at its floor otherwise. The
total spend falls as ``m`` rises, so ``m`` is found by bisection; what is
left once every channel is placed goes to the linear channels tied at
``m``, in channel-name order.

Each brand's channels (a handful) are solved together in one task with
``applyInPandas``; brands are spread across executors. A budget that all
brands share has no such bound on its curves: ``allocate_shared`` finds the
same ``m`` from totals that Spark adds up.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType


def response(spend, s0, r0, alpha):
    """Contribution at ``spend`` on the power curve through (s0, r0)."""
    return r0 * (spend / s0) ** alpha


def _spend_at(m: float, s0, r0, alpha, lo, hi) -> np.ndarray:
    out = np.empty(len(s0))
    for i in range(len(s0)):
        if alpha[i] >= 1.0:
            out[i] = hi[i] if r0[i] / s0[i] > m else lo[i]
        else:
            s = s0[i] * (alpha[i] * r0[i] / (m * s0[i])) ** (1.0 / (1.0 - alpha[i]))
            out[i] = min(max(s, lo[i]), hi[i])
    return out


def allocate(names, s0, r0, alpha, budget: float, lo_ratio: float = 0.7,
             hi_ratio: float = 1.3) -> tuple[np.ndarray | None, bool]:
    """Optimal spends for one brand; ``(None, False)`` when the budget is infeasible.

    All ``r0`` must be positive and all ``s0`` positive.
    """
    s0 = np.asarray(s0, float)
    r0 = np.asarray(r0, float)
    alpha = np.asarray(alpha, float)
    lo, hi = lo_ratio * s0, hi_ratio * s0
    n = len(s0)
    if n == 0:
        return np.zeros(0), True
    tol = 1e-9 * max(1.0, abs(budget))
    if budget < lo.sum() - tol or budget > hi.sum() + tol:
        return None, False
    # Marginal returns at the bounds bracket the multiplier.
    marg_lo = alpha * r0 / s0 * (lo / s0) ** (alpha - 1.0)
    marg_hi = alpha * r0 / s0 * (hi / s0) ** (alpha - 1.0)
    a, b = float(min(marg_hi.min(), marg_lo.min())) * 0.5, float(max(marg_lo.max(), marg_hi.max())) * 2.0
    # Smallest m whose total spend fits the budget (total falls as m rises).
    for _ in range(200):
        mid = math.sqrt(a * b)
        if _spend_at(mid, s0, r0, alpha, lo, hi).sum() <= budget:
            b = mid
        else:
            a = mid
        if b - a <= 1e-15 * b:
            break
    m = b
    spend = _spend_at(m, s0, r0, alpha, lo, hi)
    left = budget - spend.sum()
    order = sorted(range(n), key=lambda i: names[i])
    # Linear channels tied at m take the remainder first, then any channel with room.
    tied = [i for i in order if alpha[i] >= 1.0 and abs(r0[i] / s0[i] - m) <= 1e-9 * m]
    rest = [i for i in order if i not in tied]
    for i in tied + rest:
        if left <= 0:
            break
        room = hi[i] - spend[i]
        give = min(room, left)
        spend[i] += give
        left -= give
    if left < 0:
        for i in reversed(order):
            take = min(spend[i] - lo[i], -left)
            spend[i] -= take
            left += take
            if left >= 0:
                break
    return spend, True


ALLOCATION_FIELDS = [StructField("spend", DoubleType()), StructField("feasible", BooleanType())]


def allocate_groups(curves: DataFrame, keys: list[str], budget_col: str,
                    lo_ratio: float = 0.7, hi_ratio: float = 1.3) -> DataFrame:
    """Optimise spend per group of curves.

    ``curves`` has one row per group and channel with ``channel``, ``s0``,
    ``r0``, ``alpha``, a boolean ``optimise`` and the group's budget for the
    optimised channels in ``budget_col``. Channels not optimised keep
    ``s0``. Returns the input columns plus ``spend`` and ``feasible``;
    an infeasible group gets null spend on its optimised channels.
    """
    from mixweek.config import pickle_by_value
    import sys

    fields = [curves.schema[c] for c in curves.columns]
    schema = StructType([StructField(f.name, f.dataType) for f in fields] + ALLOCATION_FIELDS)
    columns = [f.name for f in schema.fields]

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.copy()
        opt = pdf["optimise"].astype(bool).to_numpy()
        sub = pdf[opt]
        budget = float(sub[budget_col].iloc[0]) if len(sub) else 0.0
        spend, ok = allocate(list(sub["channel"]), sub["s0"], sub["r0"], sub["alpha"], budget,
                             lo_ratio, hi_ratio)
        values = pdf["s0"].astype(float).to_numpy().copy()
        if ok:
            values[opt] = spend
        pdf["spend"] = values
        pdf["feasible"] = ok
        out = pdf[columns].astype(object)
        if not ok:
            out.loc[opt, "spend"] = None
        return out

    pickle_by_value(sys.modules[__name__])
    return curves.groupBy(*keys).applyInPandas(solve, schema)


#: Marginal returns tried in one pass over the curves of a shared budget.
TRIED_AT_ONCE = 128


def spend_at(marginal: Column, lo_ratio: float, hi_ratio: float) -> Column:
    """A curve's best spend, within its bounds, where a unit of money must return ``marginal``."""
    s0, r0, alpha = F.col("s0"), F.col("r0"), F.col("alpha")
    ratio = F.when(alpha < 1, F.least(F.lit(hi_ratio), F.greatest(
        F.lit(lo_ratio), F.pow(alpha * r0 / (marginal * s0), 1 / (1 - alpha)))))
    return s0 * ratio.otherwise(F.when(r0 / s0 > marginal, hi_ratio).otherwise(lo_ratio))


def shared_return(curves: DataFrame, lo_ratio: float, hi_ratio: float) -> tuple[float, float]:
    """The marginal return at which all curves together spend what they spend now.

    Returns two values next to each other: at the first the curves spend more
    than their budget, at the second no more. Each pass narrows the range by
    ``TRIED_AT_ONCE``; only the totals reach the driver.
    """
    def marginal(ratio: float) -> Column:
        return F.col("alpha") * F.col("r0") / F.col("s0") * F.pow(F.lit(ratio), F.col("alpha") - 1)

    low, high, budget = curves.agg(F.min(marginal(hi_ratio)) / 2, F.max(marginal(lo_ratio)) * 2, F.sum("s0")).first()
    while True:
        tried = sorted({float(m) for m in np.geomspace(low, high, TRIED_AT_ONCE + 2)[1:-1] if low < m < high})
        if not tried:
            return low, high
        totals = curves.select("s0", "r0", "alpha", F.explode(F.lit(tried)).alias("m")).groupBy("m").agg(
            F.sum(spend_at(F.col("m"), lo_ratio, hi_ratio)).alias("spend"))
        spends = {row["m"]: row["spend"] for row in totals.collect()}
        low = max([low, *(m for m in tried if spends[m] > budget)])
        high = min([high, *(m for m in tried if spends[m] <= budget and m > low)])
        if high <= low * (1 + 1e-14):
            return low, high


def running_total(rows: DataFrame, value: str, order: list[str], out: str) -> DataFrame:
    """Add the sum of ``value`` over all rows before each row, in the order of unique columns.

    Ranges of rows are summed apart, and only the ranges' totals are summed in one task.
    """
    from mixweek.config import cut_lineage

    ranged = cut_lineage(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.sum(value).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(before(Window.orderBy("_range"))), F.lit(0.0)).alias("_start"))
    inside = F.coalesce(F.sum(value).over(before(Window.partitionBy("_range").orderBy(*order))), F.lit(0.0))
    return (ranged.withColumn(out, inside).join(starts, "_range")
            .withColumn(out, F.col(out) + F.col("_start")).drop("_range", "_start"))


def allocate_shared(curves: DataFrame, order: list[str], lo_ratio: float = 0.7, hi_ratio: float = 1.3) -> DataFrame:
    """Add ``spend``: the current total of all curves, shared so that they return most together.

    ``curves`` has ``s0`` above 0, ``r0``, ``alpha`` and the columns of
    ``order``, which name a curve. Curves with a null ``r0`` or none above 0
    keep ``s0``. Linear curves that return the same at the margin are filled
    up in order.
    """
    free = F.coalesce(F.col("r0") > 0, F.lit(False))
    shared, fixed = curves.where(free), curves.where(~free).withColumn("spend", F.col("s0"))
    if shared.isEmpty():
        return fixed
    low, high = shared_return(shared, lo_ratio, hi_ratio)
    placed = shared.withColumn("spend", spend_at(F.lit(high), lo_ratio, hi_ratio))
    left = placed.agg(F.sum("s0") - F.sum("spend")).first()[0]
    gain = F.col("r0") / F.col("s0")
    tied = (F.col("alpha") >= 1) & (gain > low) & (gain <= high)
    filled = running_total(placed.where(tied).withColumn("_room", (hi_ratio - lo_ratio) * F.col("s0")),
                           "_room", order, "_before")
    more = F.greatest(F.lit(0.0), F.least(F.col("_room"), F.lit(left) - F.col("_before")))
    filled = filled.withColumn("spend", F.col("spend") + more).drop("_room", "_before")
    return placed.where(~tied).unionByName(filled).unionByName(fixed)
