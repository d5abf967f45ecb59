"""Figures of the channel reports and of the model's inference, worked out again with pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from mixweek.plans import budget, channels, model, stack
from mixweek.sources import load

TERMS = {"national_tv_grp": "National TV", "magazine_grp": "Magazine", "paid_search": "Paid Search",
         "display_impressions": "Display", "facebook_impressions": "Facebook", "wechat": "Wechat"}
YEARLY = ["brand", "year", "channel"]


@pytest.fixture(scope="module")
def weekly(spark, small_dir) -> pd.DataFrame:
    """Weekly contributions with year and channel."""
    found = model.weekly_contributions(spark, small_dir).toPandas()
    return found.assign(year=pd.to_datetime(found["week"]).dt.year, channel=found["term"].map(TERMS))


@pytest.fixture(scope="module")
def spend(spark, small_dir) -> pd.DataFrame:
    found = load(spark, small_dir, "media_spend").toPandas()
    return found.assign(year=pd.to_datetime(found["period"]).dt.year, spend=found["spend"].astype(float))


def compare(df, keys: list[str], expected: pd.DataFrame) -> None:
    """Rows and all columns of ``expected`` equal those of a DataFrame."""
    found = df.toPandas().set_index(keys).sort_index()
    expected = expected.reset_index().set_index(keys).sort_index()
    assert len(found) == len(expected) > 0 and found.index.equals(expected.index)
    for column in expected.columns:
        np.testing.assert_allclose(found[column].astype(float), expected[column].astype(float), rtol=1e-9, atol=1e-9)


def ratio(top: pd.Series, bottom: pd.Series) -> pd.Series:
    return top / bottom.where(bottom != 0)


def test_yearly_figures_of_channels(spark, small_dir, weekly, spend):
    paid = spend.groupby(YEARLY)[["spend", "activity"]].sum()
    compare(channels.spend_by_year(spark, small_dir), YEARLY, paid)
    mix = paid[["spend"]].assign(share=paid["spend"] / paid.groupby(["brand", "year"])["spend"].transform("sum"))
    compare(channels.spend_mix(spark, small_dir), YEARLY, mix)
    gained = weekly.dropna(subset="channel").groupby(YEARLY)["value"].sum().to_frame("contribution")
    total = weekly.groupby(["brand", "year"])["value"].sum().rename("total")
    share = gained.join(total)
    compare(channels.media_share(spark, small_dir), YEARLY,
            gained.assign(share=share["contribution"] / share["total"]))
    both = gained.join(paid)
    compare(channels.channel_efficiency(spark, small_dir), YEARLY, gained.assign(
        spend=both["spend"].fillna(0), efficiency=ratio(both["contribution"], both["spend"])))
    compare(channels.channel_effectiveness(spark, small_dir), YEARLY, gained.assign(
        activity=both["activity"], effectiveness=ratio(both["contribution"], both["activity"])))


def test_scorecard_splits_each_week_by_activity(spark, small_dir, weekly, spend):
    keys = ["brand", "channel", "campaign"]
    act = spend.dropna(subset="campaign").rename(columns={"period": "week"})
    act = act.groupby([*keys, "week"])[["activity", "spend"]].sum().reset_index()
    act["part"] = ratio(act["activity"], act.groupby(["brand", "channel", "week"])["activity"].transform("sum"))
    rows = act.merge(weekly[["brand", "channel", "week", "value"]], how="left", on=["brand", "channel", "week"])
    rows["contribution"] = rows["part"] * rows["value"]
    inside = rows["week"].between(pd.Timestamp(2014, 1, 6).date(), pd.Timestamp(2017, 12, 25).date())
    out = rows[inside].groupby(keys)[["contribution", "activity", "spend"]].sum()
    compare(channels.campaign_scorecard(spark, small_dir), keys, out.assign(
        effectiveness=ratio(out["contribution"], out["activity"]), efficiency=ratio(out["contribution"], out["spend"])))


def test_range_covers_both_plans(spark, small_dir):
    both = budget.scenario_summary(spark, small_dir).toPandas().melt(["brand", "scenario"], var_name="measure")
    values = both.groupby(["brand", "measure"])["value"].agg(min_value="min", max_value="max")
    compare(budget.scenario_range(spark, small_dir), ["brand", "measure"], values)


def design(rows: pd.DataFrame, terms: list[str]) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows[terms].astype(float)])


def test_standard_errors_and_forecast_match_the_normal_equations(spark, small_dir):
    """Both follow from the inverse of X'X, here of columns scaled to length 1."""
    st = stack.weekly_stack(spark, small_dir).toPandas()
    fitted = model.coefficient_inference(spark, small_dir).toPandas()
    for brand, rows in st.dropna(subset=["cci"]).groupby("brand"):
        found = fitted[fitted["brand"] == brand].set_index("term")["std_error"].dropna()
        kept = [t for t in found.index if t != "intercept"]
        x, y = design(rows, kept), rows["sales"].astype(float).to_numpy()
        size = np.linalg.norm(x, axis=0)
        inverse = np.linalg.inv((x / size).T @ (x / size))
        rest = y - x @ (inverse @ ((x / size).T @ y) / size)
        errors = np.sqrt(np.diag(inverse) * (rest @ rest) / (len(x) - x.shape[1])) / size
        np.testing.assert_allclose(found[["intercept", *kept]], errors, rtol=1e-6)


def test_next_year_repeats_the_plan(spark, small_dir):
    """The forecast and its error for one brand, from media transformed here week by week."""
    forecast = model.next_year_forecast(spark, small_dir).toPandas()
    st = stack.weekly_stack(spark, small_dir).toPandas().sort_values(["brand", "week"])
    usual = {"national_tv_grp": (1, 0.5, 0.6), "magazine_grp": (0, 0.3, 1.0), "paid_search": (0, 0.0, 1.0),
             "display_impressions": (0, 0.3, 0.85), "facebook_impressions": (0, 0.3, 0.85), "wechat": (0, 0.3, 0.85)}
    assert set(forecast["brand"]) == set(st["brand"])
    for brand, rows in st.groupby("brand"):
        ahead = rows.tail(52).assign(cci=rows["cci"].dropna().iloc[-1])
        both = pd.concat([rows, ahead], ignore_index=True)
        for name, (lag, keep, power) in usual.items():
            raw, held = both[name].astype(float).shift(lag, fill_value=0.0), []
            for value in raw:
                held.append(value + keep * (held[-1] if held else 0.0))
            both[name] = np.array(held) ** power
        known, new = both.iloc[:208].dropna(subset=["cci"]), both.iloc[208:]
        terms = [t for t in model.TERMS if known[t].astype(float).std() > 0]
        x, x_new, y = design(known, terms), design(new, terms), known["sales"].astype(float).to_numpy()
        size = np.linalg.norm(x, axis=0)
        x, x_new = x / size, x_new / size
        assert np.linalg.matrix_rank(x) == x.shape[1]
        inverse = np.linalg.inv(x.T @ x)
        beta = inverse @ x.T @ y
        scatter = ((y - x @ beta) ** 2).sum() / (len(x) - x.shape[1])
        found = forecast[forecast["brand"] == brand].sort_values("week")
        assert [str(found["week"].iloc[i]) for i in (0, -1)] == ["2018-01-01", "2018-12-24"] and len(found) == 52
        np.testing.assert_allclose(found["predicted_sales"], x_new @ beta, rtol=1e-6)
        np.testing.assert_allclose(found["std_error"], np.sqrt(scatter * (1 + np.einsum(
            "ij,jk,ik->i", x_new, inverse, x_new))), rtol=1e-6)


def test_short_series_have_no_error_or_no_forecast(spark):
    import datetime as dt
    from mixweek.operators import regression
    day = lambda n: dt.date(2017, 12, 4) + dt.timedelta(weeks=n)
    rows = [("two weeks", day(0), 1.0, 1.0), ("two weeks", day(1), 3.0, 2.0), ("two weeks", day(4), None, 4.0),
            ("two weeks", day(5), None, None), ("none complete", day(0), 1.0, None), ("none complete", day(4), None, 1.0)]
    out = regression.forecast_models(spark.createDataFrame(rows, "brand string, week date, sales double, x double"),
                                     ["brand"], "week", "sales", ["x"], day(4)).orderBy("week").collect()
    assert [(r["brand"], r["week"], r["std_error"]) for r in out] == [
        ("two weeks", day(4), None), ("two weeks", day(5), None)]
    assert out[0]["predicted_sales"] == pytest.approx(7.0) and out[1]["predicted_sales"] is None
