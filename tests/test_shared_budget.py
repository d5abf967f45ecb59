"""One budget for all brands, against the plan that solves all curves in one go."""

from __future__ import annotations

import numpy as np
import pytest

from mixweek.operators import planning
from mixweek.plans import budget

CURVES = "brand string, channel string, s0 double, r0 double, alpha double"


def plan_of(spark, rows):
    return {(r["brand"], r["channel"]): r for r in budget.portfolio_plan(spark.createDataFrame(rows, CURVES)).collect()}


def test_shared_budget_equals_one_large_brand(spark):
    rng = np.random.default_rng(5)
    rows = [(f"B{i % 40:02}", f"C{i // 40}", float(rng.uniform(10, 1e6)), float(rng.uniform(1, 1e5)),
             float(rng.choice([0.6, 0.85, 1.0]))) for i in range(240)]
    plan = plan_of(spark, rows)
    s0, r0, alpha = (np.array([r[k] for r in rows]) for k in (2, 3, 4))
    expected, _ = planning.allocate([r[:2] for r in rows], s0, r0, alpha, s0.sum())
    np.testing.assert_allclose([plan[r[:2]]["spend"] for r in rows], expected, rtol=1e-6)
    np.testing.assert_allclose([plan[r[:2]]["contribution"] for r in rows], r0 * (expected / s0) ** alpha, rtol=1e-6)
    for brand in {r[0] for r in rows}:
        mine = [i for i, r in enumerate(rows) if r[0] == brand]
        assert plan[rows[mine[0]][:2]]["brand_budget_ratio"] == pytest.approx(expected[mine].sum() / s0[mine].sum())


def test_tied_curves_are_filled_in_order(spark):
    rows = [(f"B{i:02}", channel, 100.0, 50.0, 1.0) for i in range(20) for channel in ("x", "y")]
    plan = plan_of(spark, rows[::-1])
    spends = [plan[r[:2]]["spend"] for r in rows]
    assert spends == pytest.approx([130.0] * 20 + [70.0] * 20)


def test_curves_without_gain_keep_their_spend(spark):
    rows = [("A", "x", 100.0, None, 1.0), ("A", "y", 50.0, -3.0, 0.6), ("B", "x", 10.0, 0.0, 0.85)]
    plan = plan_of(spark, rows)
    assert [plan[r[:2]]["spend"] for r in rows] == [100.0, 50.0, 10.0]
    assert plan["A", "x"]["contribution"] is None and plan["A", "y"]["contribution"] == -3.0
    assert plan_of(spark, rows[:0] + [("A", "z", 5.0, 2.0, 0.6)])["A", "z"]["spend"] == pytest.approx(5.0)
    assert plan_of(spark, []) == {}


def test_sharing_beats_each_brand_alone(spark, small_dir):
    plan = budget.portfolio_budget_plan(spark, small_dir).toPandas()
    alone = budget.budget_plan(spark, small_dir).where("scenario = 'Optimized'").toPandas()
    assert plan["spend"].sum() == pytest.approx(plan["current_spend"].sum(), rel=1e-9)
    assert plan["contribution"].sum() >= alone["contribution"].sum() - 1e-6
