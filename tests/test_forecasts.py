"""Forecasts of given spend plans and campaign regressions, against figures worked out by hand or by NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from mixweek.config import SPAN_END, SPAN_START
from mixweek.operators import regression
from mixweek.plans import budget, feeds, model, studies
from mixweek.sources import load

CURVES = "brand string, channel string, s0 double, r0 double, alpha double"


def test_forecast_of_a_given_plan(spark):
    curves = spark.createDataFrame([
        ("A", "Display", 100.0, 50.0, 0.5), ("A", "Wechat", 10.0, 7.0, 1.0), ("A", "Magazine", 10.0, None, 1.0),
        ("B", "Display", 20.0, 9.0, 0.85)], CURVES)
    plan = spark.createDataFrame([
        ("A", "Display", 300.0), ("A", "Display", 100.0), ("A", "Magazine", 5.0), ("B", "Display", 20.0),
        ("B", "Radio", 99.0)], "brand string, channel string, spend double")
    found = {(r.brand, r.channel): (r.plan_spend, r.forecast_contribution)
             for r in budget.forecast_of(curves, plan).collect()}
    assert found == {("A", "Display"): (400.0, 100.0), ("A", "Wechat"): (0.0, 0.0),
                     ("A", "Magazine"): (5.0, None), ("B", "Display"): (20.0, 9.0)}


def test_supplied_plans_are_checked_and_totalled(spark, small_dir, tmp_path):
    curves = budget.response_curves(spark, small_dir).toPandas()
    sales = budget.scenario_summary(spark, small_dir).where("scenario = 'Original'").toPandas()
    # Made up for the test: last year's spend in two halves, and rows that can't be forecast.
    rows = [("Same", r.brand, f" {r.channel.upper()} ", r.s0 / 2) for r in curves.itertuples() for _ in range(2)]
    brand = curves["brand"][0]
    bad = [("Less", brand, "Radio", 5.0), ("Less", brand, "Display", -1.0), ("Less", brand, "Display", None),
           (None, brand, "Display", 1.0), ("Less", "no such brand", "Display", 1.0), ("Less", brand, "Display", 0.0)]
    plans = spark.createDataFrame(rows + bad, "plan string, brand string, channel string, spend double")
    out = budget.supplied_plan_forecast(spark, small_dir, plans, f"{tmp_path}/run").toPandas()
    same = out[out["plan"] == "Same"].set_index("brand")
    assert len(out) == len(same) + 1 and set(same.index) == set(curves["brand"])
    for row in sales.itertuples():
        assert same["total_sales"][row.brand] == pytest.approx(row.total_sales, rel=1e-9)
        assert same["spend"][row.brand] == pytest.approx(row.spend, rel=1e-9)
    less = out[out["plan"] == "Less"].iloc[0]
    kept = curves[curves["brand"] == brand]["r0"].sum()
    assert (less["spend"], less["contribution"]) == (0, 0) and np.isnan(less["efficiency"])
    assert less["total_sales"] == pytest.approx(same["total_sales"][brand] - kept, rel=1e-9)
    aside = spark.read.parquet(f"{tmp_path}/run/set_aside").groupBy("reason").count().collect()
    assert dict(map(tuple, aside)) == {"no response curve": 2, "negative spend": 1, "no spend": 1, "no plan name": 1}


def test_growth_is_explained_by_its_drivers(spark):
    week = {year: dt.date(year, 3, 2) for year in (2014, 2015, 2016, 2017)}
    contrib = spark.createDataFrame(
        [("A", week[y], t, v) for y, t, v in [(2014, "intercept", 60.0), (2014, "wechat", 20.0),
                                              (2015, "intercept", 60.0), (2015, "wechat", 45.0),
                                              (2017, "intercept", 60.0), (2017, "wechat", 1.0)]]
        + [("B", week[y], "intercept", 5.0) for y in (2015, 2016)],
        "brand string, week date, term string, value double")
    avm = spark.createDataFrame(
        [("A", week[2014], 90.0, 80.0), ("A", week[2015], 100.0, 105.0), ("A", week[2017], 61.0, 61.0),
         ("B", week[2015], 0.0, 5.0), ("B", week[2016], 7.0, 5.0)],
        "brand string, week date, sales double, predicted_sales double")
    found = {(r.brand, r.year, r.driver): (r.contribution, r.previous_contribution, r.growth)
             for r in model.growth_drivers(contrib, avm).collect()}
    assert found == {
        ("A", 2015, "intercept"): (60.0, 60.0, 0.0), ("A", 2015, "wechat"): (45.0, 20.0, 0.2778),
        ("A", 2015, "unexplained"): (-5.0, 10.0, -0.1667),
        ("B", 2016, "intercept"): (5.0, 5.0, None), ("B", 2016, "unexplained"): (2.0, -5.0, None)}


def test_a_brand_without_complete_weeks_has_a_fit_without_figures(spark):
    avm = spark.createDataFrame([("A", float(i), i + 0.5) for i in range(4)],
                                "brand string, sales double, predicted_sales double")
    fitted = spark.createDataFrame([("A", "intercept", 1.0), ("B", "intercept", None)],
                                   "brand string, term string, estimate double")
    found = {r["brand"]: r for r in regression.fit_statistics(avm, fitted, ["brand"], "sales").collect()}
    assert found["A"]["n_weeks"] == 4 and found["B"][1:3] == (0, 0) and set(found["B"][3:]) == {None}


def test_campaign_estimates_allow_for_other_channels(spark, small_dir):
    buckets = studies.SECOND_MODEL_BUCKETS["Paid Search"]
    table = studies.published_model_table(spark, small_dir).toPandas()
    feed = feeds.search_weekly(load(spark, small_dir, "search_delivery")).select("brand", "week", *buckets).toPandas()
    feed = feed[(feed["week"] >= SPAN_START) & (feed["week"] <= SPAN_END)]
    found = studies.campaign_second_regression(spark, small_dir).where("channel = 'Paid Search'").toPandas()
    brand = found.dropna(subset=["effectiveness"])["brand"].min()
    rows = table[table["brand"] == brand].merge(feed, on=["brand", "week"], how="left").fillna(0)
    others = ["july_4th", "black_friday", "national_tv_grp", "wechat", "magazine_grp", "display_impressions",
              "facebook_impressions"]
    terms = rows[[*others, *buckets]].to_numpy(float)
    size = np.where(np.abs(terms).max(0) > 0, np.abs(terms).max(0), 1)
    estimates = np.linalg.lstsq(np.column_stack([np.ones(len(rows)), terms / size]), rows["sales"].to_numpy(float))[0]
    expected = dict(zip(buckets.values(), (estimates[1:] / size)[len(others):]))
    for row in found[found["brand"] == brand].dropna(subset=["effectiveness"]).itertuples():
        assert row.effectiveness == pytest.approx(expected[row.campaign], rel=1e-6)
