"""Every job with an exact SQL statement matches it on the small and odd tables."""

from __future__ import annotations

import pytest

from mixweek.plans import (calendar, channels, channels_sql, feeds, feeds_sql, media, media_sql, sales,
                           sales_sql, stack, stack_sql)
from mixweek.streaming import sales_sql as stream_sql
from tests import oracle

CASES = [
    (sales.order_lines_clean, sales_sql.CLEAN_ORDER_LINES_SQL, ["row_id"]),
    (sales.order_lines_rejects, sales_sql.REJECTED_ORDER_LINES_SQL, ["row_id"]),
    (sales.sales_weekly_load, sales_sql.WEEKLY_SALES_SQL, ["brand", "week"]),
    (sales.weeks_above_threshold, sales_sql.WEEKS_ABOVE_THRESHOLD_SQL, ["brand", "week"]),
    (sales.week_over_week_growth, sales_sql.WEEK_OVER_WEEK_GROWTH_SQL, ["brand", "week"]),
    (sales.quarterly_sales, sales_sql.QUARTERLY_SALES_SQL, ["brand", "year", "quarter"]),
    (sales.best_quarter, sales_sql.BEST_QUARTER_SQL, ["brand", "year", "quarter"]),
    (sales.late_sales_by_week, sales_sql.LATE_SALES_BY_WEEK_SQL, ["brand", "week"]),
    (sales.weekly_sales_as_of, sales_sql.WEEKLY_SALES_AS_OF_SQL, ["brand", "week"]),
    (sales.region_pivot, sales_sql.REGION_PIVOT_SQL, ["brand", "month"]),
    (sales.region_month_long, sales_sql.REGION_MONTH_LONG_SQL, ["brand", "month", "region"]),
    (sales.yearly_trend, sales_sql.YEARLY_TREND_SQL, ["brand", "year"]),
    (sales.metric_by_dimension, sales_sql.METRIC_BY_DIMENSION_SQL, ["dimension", "member"]),
    (sales.sales_by_state, sales_sql.SALES_BY_STATE_SQL, ["state"]),
    (sales.category_summary, sales_sql.CATEGORY_SUMMARY_SQL, ["brand", "category", "sub_category"]),
    (sales.subcategory_rank, sales_sql.SUBCATEGORY_RANK_SQL, ["category", "sub_category"]),
    (sales.top_products_sales, sales_sql.TOP_PRODUCTS_SALES_SQL, ["brand", "rank"]),
    (sales.top_products_orders, sales_sql.TOP_PRODUCTS_ORDERS_SQL, ["brand", "rank"]),
    (sales.descriptive_report, sales_sql.DESCRIPTIVE_REPORT_SQL, ["view", "member"]),
    (calendar.event_weeks, feeds_sql.EVENT_WEEKS_SQL, ["week"]),
    (calendar.flag_totals, feeds_sql.FLAG_TOTALS_SQL, ["flag"]),
    (calendar.monthly_indicator_clean, feeds_sql.MONTHLY_INDICATOR_CLEAN_SQL, ["month"]),
    (calendar.monthly_to_weekly, feeds_sql.MONTHLY_TO_WEEKLY_SQL, ["week"]),
    (feeds.national_grp, feeds_sql.NATIONAL_GRP_SQL, ["brand", "week"]),
    (feeds.unmatched_markets, feeds_sql.UNMATCHED_MARKETS_SQL, ["dma"]),
    (feeds.competitor_weekly, feeds_sql.COMPETITOR_WEEKLY_SQL, ["brand", "week"]),
    (feeds.social_ctr, feeds_sql.SOCIAL_CTR_SQL, ["brand", "week"]),
    (feeds.social_buckets, feeds_sql.SOCIAL_BUCKETS_SQL, ["brand", "week"]),
    (feeds.social_buckets_script_rules, feeds_sql.SOCIAL_BUCKETS_SCRIPT_RULES_SQL, ["brand", "week"]),
    (feeds.messaging_reads, feeds_sql.MESSAGING_READS_SQL, ["brand", "week"]),
    (feeds.display_refresh, feeds_sql.DISPLAY_REFRESH_SQL, ["brand", "week"]),
    (feeds.search_refresh, feeds_sql.SEARCH_REFRESH_SQL, ["brand", "week"]),
    (feeds.overlap_weeks, feeds_sql.OVERLAP_WEEKS_SQL, ["feed", "brand", "week"]),
    (feeds.display_restatement_diff, feeds_sql.DISPLAY_RESTATEMENT_DIFF_SQL, ["brand", "week"]),
    (feeds.feed_duplicate_keys, feeds_sql.FEED_DUPLICATE_KEYS_SQL, ["table_name", "brand"]),
    (feeds.feed_ingest_validate, feeds_sql.FEED_INGEST_VALIDATE_SQL, ["table_name"]),
    (stack.weekly_stack_build, stack_sql.WEEKLY_STACK_SQL, ["brand", "week"]),
    (stack.weekly_stack_inner, stack_sql.WEEKLY_STACK_INNER_SQL, ["brand", "week"]),
    (stack.stack_coverage, stack_sql.STACK_COVERAGE_SQL, ["brand", "source"]),
    (stack.event_overlay, stack_sql.EVENT_OVERLAY_SQL, ["brand", "week", "driver"]),
    (channels.media_delivery_audit, channels_sql.MEDIA_DELIVERY_AUDIT_SQL, ["brand", "year", "channel", "campaign"]),
    (media.media_lag, media_sql.MEDIA_LAG_SQL, ["brand", "channel", "week"]),
    (media.media_decay, media_sql.MEDIA_DECAY_SQL, ["brand", "channel", "week"]),
    (media.media_saturation, media_sql.MEDIA_SATURATION_SQL, ["brand", "channel", "week"]),
]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def con(base):
    return oracle.duck(base)


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, con, job, sql, keys):
    oracle.assert_same(job(spark, base), con, sql, keys)


def test_late_lines_stream_matches_sql(spark, base, con):
    from mixweek.streaming import sales as stream
    oracle.assert_same(stream.late_lines_stream_weekly(spark, base), con,
                       stream_sql.ON_TIME_WEEKLY_SALES_SQL, ["brand", "week"])
