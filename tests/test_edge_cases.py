"""Edge cases of the operators on small rows built here.

All rows in this module are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from mixweek.functions.numbers import to_count, to_money
from mixweek.functions.stats import t_two_sided
from mixweek.functions.text import REGIONS, canonical_member, title_words
from mixweek.operators import attribution, feeds, periods, refresh, regression, reports, reshape
from mixweek.operators.planning import allocate
from mixweek.plans import budget, calendar
from mixweek.plans import feeds as feed_plans

W1 = dt.date(2014, 1, 6)


def wk(i: int) -> dt.date:
    return W1 + dt.timedelta(days=7 * (i - 1))


def test_text_variants_get_one_spelling(spark):
    df = spark.createDataFrame([("  new   YORK ",), ("DISTRICT OF COLUMBIA",), ("New York",), (None,)], "s string")
    got = [r[0] for r in df.select(title_words("s")).collect()]
    assert got == ["New York", "District of Columbia", "New York", None]
    reg = spark.createDataFrame([(" east",), ("SOUTH",), ("Central",), (None,)], "r string")
    assert [r[0] for r in reg.select(canonical_member("r", REGIONS)).collect()] == ["East", "South", None, None]


def test_counts_and_money_parse_or_give_null(spark):
    df = spark.createDataFrame([("1,234",), (" 56 ",), ("n/a",), ("",), ("-",), ("1,2O4",), (None,)], "s string")
    assert [r[0] for r in df.select(to_count("s")).collect()] == [1234, 56, None, None, None, None, None]
    money = spark.createDataFrame([(" $1,234.50 ",), ("abc",)], "s string")
    got = [r[0] for r in money.select(to_money("s")).collect()]
    assert float(got[0]) == 1234.5 and got[1] is None


def test_event_week_is_flagged_once(spark):
    # Saturday 2014-01-11 lies in the week of Monday 2014-01-06; the day is listed twice.
    days = spark.createDataFrame([(dt.date(2014, 1, 11), 1), (dt.date(2014, 1, 11), 1),
                                  (dt.date(2013, 12, 28), 1)], "day date, sales_event int")
    out = calendar.event_weeks_of(spark, days)
    rows = {r["week"]: r for r in out.collect()}
    assert len(rows) == 208
    assert rows[W1]["sales_event"] == 1 and rows[wk(2)]["sales_event"] == 0
    assert sum(r["black_friday"] for r in rows.values()) == 4
    assert sum(r["july_4th"] for r in rows.values()) == 4


def test_week_takes_month_of_its_sunday(spark):
    # The week of Monday 2014-01-27 ends on Sunday 2014-02-02.
    months = spark.createDataFrame([(dt.date(2014, 1, 1), 10.4, 6.0), (dt.date(2014, 2, 1), 20.5, 7.0)],
                                   "month date, cci double, unemployment_rate double")
    rows = {r["week"]: r for r in calendar.monthly_to_weekly_of(spark, months).collect()}
    assert rows[dt.date(2014, 1, 27)]["cci"] == 21.0
    assert rows[dt.date(2014, 1, 20)]["cci"] == 10.0
    assert rows[dt.date(2014, 3, 3)]["cci"] is None


def test_social_rules_differ_for_launch_and_july_4th(spark):
    social = spark.createDataFrame([(W1, "b", "New Product Launch ", 5.0), (W1, "b", "july 4th", 7.0)],
                                   "period date, brand string, campaign_objective string, ap_total_imps double")
    row = feed_plans.social_buckets_of(social).first()
    assert (row["facebook_branding_impressions"], row["facebook_holiday_impressions"],
            row["facebook_other_impressions"]) == (5.0, 7.0, 0.0)


def test_replacing_periods_drops_missing_campaigns(spark):
    old = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (2, "b", 3)], "week int, campaign string, v int")
    new = spark.createDataFrame([(2, "a", 9)], "week int, campaign string, v int")
    once = refresh.replace_periods(old, new, ["week"])
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a", 1), (2, "a", 9)]
    twice = refresh.replace_periods(once, new, ["week"])
    assert sorted(tuple(r) for r in twice.collect()) == [(1, "a", 1), (2, "a", 9)]


def test_week_after_a_gap_is_never_growth(spark):
    df = spark.createDataFrame([("b", wk(1), 10), ("b", wk(2), 20), ("b", wk(4), 30), ("b", wk(5), 30)],
                               "brand string, week date, sales int")
    out = periods.increased(df, "week", "sales", ["brand"]).collect()
    assert [(r["week"], r["previous_sales"]) for r in out] == [(wk(2), 10)]


def test_inner_stack_keeps_common_weeks_and_rejects_duplicates(spark):
    a = spark.createDataFrame([("b", wk(1), 1), ("b", wk(2), 2)], "brand string, week date, x int")
    b = spark.createDataFrame([("b", wk(2), 5), ("b", wk(3), 6)], "brand string, week date, y int")
    out = reshape.stack(a, [b], ["brand", "week"], "inner").collect()
    assert [(r["week"], r["x"], r["y"]) for r in out] == [(wk(2), 2, 5)]
    with pytest.raises(reshape.DuplicateColumnError):
        reshape.stack(a, [a], ["brand", "week"])


def test_null_rating_stays_in_denominator(spark):
    df = spark.createDataFrame([("b", 10.0, 100), ("b", 30.0, 300), ("b", None, 100), ("b", 99.0, None)],
                               "brand string, grp double, hh long")
    out = feeds.weighted_mean(df, ["brand"], {"national": "grp"}, "hh").first()
    assert out["national"] == 20.0  # 100 * (10 + 90) / (100 + 300 + 100)


def test_display_buckets_overlap_and_read_text(spark):
    df = spark.createDataFrame([("b", W1, 1, "always-on Website", "1,000"), ("b", W1, 1, "AlwaysOn", "5")],
                               "brand string, week date, delivery_id long, campaign_name string, "
                               "served_impressions string")
    rows = feed_plans.display_impressions(df)
    out = feeds.bucket_sums(rows, ["brand"], F.col("impressions"), feed_plans.display_rules(),
                            "display_impressions").first()
    assert (out["display_impressions"], out["always_on_impressions"], out["website_impressions"],
            out["holiday_impressions"]) == (1005, 1000, 1000, 0)


def test_read_totals_skip_rows_with_a_missing_part(spark):
    df = spark.createDataFrame([("b", 1, 2, 3), ("b", 4, None, 6)], "brand string, a long, b long, c long")
    out = feeds.read_totals(df, ["brand"], "a", ["a", "b", "c"], {}, "article", "total").first()
    assert (out["article"], out["total"]) == (5, 6)


def test_hidden_groups_stay_in_the_denominator(spark):
    df = spark.createDataFrame([("x", "base", 80.0), ("x", "media", 30.0), ("x", "competitor", -10.0)],
                               "brand string, group string, v double")
    out = attribution.share(df, "v", ["brand"], hide=F.col("group") != "media").collect()
    assert [(r["group"], round(r["share"], 10)) for r in out] == [("media", 0.3)]


def test_scenario_totals_are_recomputed_from_sums(spark):
    plan = spark.createDataFrame(
        [("x", c, s, sp, co) for s in ("Original", "Optimized") for c, sp, co in (("a", 10.0, 40.0), ("b", 30.0, 40.0))],
        "brand string, channel string, scenario string, spend double, contribution double")
    avm = spark.createDataFrame([("x", dt.date(2017, 1, 2), 0.0, 180.0)],
                                "brand string, week date, sales double, predicted_sales double")
    rows = {r["scenario"]: r for r in budget.scenario_summary_of(plan, avm).collect()}
    assert rows["Optimized"]["efficiency"] == 2.0 and rows["Optimized"]["total_sales"] == 180.0


def test_top_k_breaks_ties_by_name(spark):
    df = spark.createDataFrame([("x", "a", 5), ("x", "b", 5), ("x", "c", 9), ("x", None, 9)],
                               "brand string, p string, v int")
    out = reports.top_k(df, ["brand"], [F.col("v").desc(), F.col("p").asc_nulls_last()], 2).collect()
    assert [(r["rank"], r["p"]) for r in out] == [(1, "c"), (2, None)]


def test_zero_impressions_give_zero_rate(spark):
    df = spark.createDataFrame([("b", 0.0, 0.0)], "brand string, clicks double, imps double")
    out = feeds.rate(df, ["brand"], "clicks", "imps", "c", "i", "ctr").first()
    assert out["ctr"] == 0.0


def test_pivot_keeps_empty_cells_null_and_unpivot_keeps_them(spark):
    df = spark.createDataFrame([("b", "East", 5.0), ("b", None, 7.0)], "brand string, region string, s double")
    wide = reports.pivot_sum(df, ["brand"], "region", REGIONS, "s", [r.lower() for r in REGIONS]).first()
    assert (wide["east"], wide["south"], wide["west"], wide["north"]) == (5.0, None, None, None)
    long = reports.to_long(reports.pivot_sum(df, ["brand"], "region", REGIONS, "s"), ["brand"],
                           {r: r for r in REGIONS}, "region", "s")
    assert long.count() == 4


def test_best_quarter_keeps_ties(spark):
    df = spark.createDataFrame([("b", 2015, "Q1", 5), ("b", 2015, "Q2", 5), ("b", 2015, "Q3", 4)],
                               "brand string, year int, quarter string, sales int")
    out = sorted(r["quarter"] for r in periods.top_per_group(df, ["brand", "year"], "sales").collect())
    assert out == ["Q1", "Q2"]


def test_planted_coefficients_are_recovered(spark):
    rows = [("k", wk(i), float(i % 5), float((i * 7) % 11)) for i in range(1, 41)]
    df = spark.createDataFrame(rows, "brand string, week date, a double, b double") \
        .withColumn("y", 3 + 2 * F.col("a") - F.col("b")).withColumn("c", F.col("a") + F.col("b"))
    fitted = regression.fit_models(df, ["brand"], "y", {1: ["a", "b", "c"]})
    est = {r["term"]: r["estimate"] for r in fitted.collect()}
    assert est["intercept"] == pytest.approx(3.0) and est["a"] == pytest.approx(2.0)
    assert est["b"] == pytest.approx(-1.0) and est["c"] is None
    contrib = regression.contributions(df, fitted, ["brand"], "week", ["a", "b", "c"])
    sums = contrib.groupBy("week").agg(F.sum("value").alias("v")).join(df, "week").collect()
    assert all(r["v"] == pytest.approx(r["y"]) for r in sums)


def test_student_t_tail():
    assert t_two_sided(2.0, 10.0) == pytest.approx(0.0733880347, rel=1e-7)
    assert t_two_sided(0.0, 5.0) == pytest.approx(1.0)
    assert t_two_sided(-3.5, 30.0) == pytest.approx(0.00147, rel=1e-2)


def test_mape_skips_zero_actuals(spark):
    df = spark.createDataFrame([("x", 100.0, 90.0), ("x", 200.0, 240.0), ("x", 0.0, 5.0)],
                               "brand string, sales double, fitted double")
    out = regression.mape(df, ["brand"], "sales", "fitted").first()
    assert out["mape"] == pytest.approx(0.15) and out["weeks_used"] == 2 and out["weeks_skipped"] == 1


def test_linear_channels_fill_in_name_order():
    spend, ok = allocate(["a", "b"], [100, 100], [300, 100], [1.0, 1.0], 200)
    assert ok and list(spend) == [130.0, 70.0]
    assert allocate(["a", "b"], [100, 100], [300, 100], [1.0, 1.0], 300) == (None, False)
    spend, ok = allocate(["a", "b"], [100, 100], [100, 100], [1.0, 1.0], 220)
    assert list(spend) == [130.0, 90.0]


def test_published_plan_is_reproduced():
    names = ["National TV", "Display", "Facebook", "Magazine", "Paid Search", "Wechat"]
    s0 = [274552.4, 46368.0, 25770.7, 57546.8, 209566.3, 9532.8]
    r0 = [163548.6, 63489.6, 48458.1, 220072.8, 1082200.0, 170055.9]
    alpha = [0.6, 0.85, 0.85, 1.0, 1.0, 0.85]
    spend, ok = allocate(names, s0, r0, alpha, sum(s0))
    ratios = [round(s / b, 4) for s, b in zip(spend, s0)]
    assert ok and ratios == [0.7, 0.8197, 1.3, 1.3, 1.3, 1.3]
    total = sum(r * (s / b) ** a for r, s, b, a in zip(r0, spend, s0, alpha))
    assert total == pytest.approx(2151719.6, abs=1.0)


def test_exact_fit_has_no_inference(spark):
    rows = [("k", wk(i), float(i % 5), float((i * 7) % 11)) for i in range(1, 21)]
    df = spark.createDataFrame(rows, "brand string, week date, a double, b double") \
        .withColumn("y", 3 + 2 * F.col("a") - F.col("b"))
    out = {r["term"]: r for r in regression.fit_models(df, ["brand"], "y", {1: ["a", "b"]}).collect()}
    assert out["a"]["estimate"] == pytest.approx(2.0)
    assert all(out[t]["std_error"] is None or out[t]["std_error"] < 1e-6 for t in out)
    assert all(out[t]["p_value"] is None or out[t]["std_error"] > 0 for t in out)
