"""Physical plan checks: the plans stay distributed, pruned and JVM-side."""

from __future__ import annotations

import pytest

from mixweek.plans import feeds, media, sales, stack

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    sales.weekly_sales, sales.top_products_sales, sales.metric_by_dimension,
    sales.region_pivot, stack.weekly_stack, stack.stack_coverage, media.transform_grid_search,
    media.media_lag, feeds.national_grp, feeds.display_restatement_diff, feeds.overlap_weeks,
], ids=lambda f: f.__name__)
def test_no_cartesian_or_row_udf(spark, small_dir, build):
    plan = plan_of(build(spark, small_dir))
    assert not [op for op in FORBIDDEN if op in plan]


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = plan_of(sales.top_products_sales(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_used_columns(spark, small_dir):
    plan = plan_of(sales.weekly_sales(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ["product_name", "customer_name", "postal_code", "ship_mode"]:
        assert unused not in scan
