"""Laws of the model, attribution and planning jobs on the small tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixweek.plans import budget, channels, media, model, stack


@pytest.fixture(scope="module")
def parts(spark, small_dir):
    st = stack.weekly_stack(spark, small_dir).persist()
    fitted = model.fit(st).persist()
    contrib = model.weekly_contributions_of(st, fitted).persist()
    avm = model.actual_vs_model_of(st, fitted).persist()
    return st, fitted, contrib, avm


def test_fit_matches_numpy_least_squares(parts):
    st, fitted, _, _ = parts
    stack_pdf = st.toPandas()
    est = fitted.toPandas()
    assert len(stack_pdf.brand.unique()) > 0
    for brand, g in stack_pdf.groupby("brand"):
        g = g.dropna(subset=model.TERMS)
        x = np.column_stack([np.ones(len(g))] + [g[t].astype(float) for t in model.TERMS])
        y = g["sales"].astype(float).to_numpy()
        mine = est[est.brand == brand].set_index("term")["estimate"]
        assert len(mine) == 12
        if np.linalg.matrix_rank(x) == x.shape[1]:
            beta = np.linalg.lstsq(x, y, rcond=None)[0]
            for i, term in enumerate(["intercept", *model.TERMS]):
                assert mine[term] == pytest.approx(beta[i], rel=1e-6, abs=1e-6 * max(1.0, abs(beta[0])))


def test_contributions_add_up_to_fitted_sales(parts):
    _, _, contrib, avm = parts
    sums = contrib.groupBy("brand", "week").agg(F.sum("value").alias("v")).join(avm, ["brand", "week"])
    worst = sums.select(F.max(F.abs(F.col("v") - F.col("predicted_sales")))).first()[0]
    assert worst < 1e-6
    resid = avm.groupBy("brand").agg(F.sum(F.col("sales") - F.col("predicted_sales")).alias("r")).collect()
    assert all(abs(r["r"]) < 1e-4 for r in resid)


def test_ladder_r2_never_falls(spark, small_dir):
    rows = model.model_ladder(spark, small_dir).orderBy("brand", "model").collect()
    by_brand = {}
    for r in rows:
        by_brand.setdefault(r["brand"], []).append(r["r2"])
    for r2 in by_brand.values():
        assert len(r2) == 8
        assert all(b >= a - 1e-9 for a, b in zip(r2, r2[1:]))


def test_fit_quality_and_inference_are_consistent(spark, small_dir):
    q = {r["brand"]: r for r in model.fit_quality(spark, small_dir).collect()}
    ladder = {r["brand"]: r for r in model.model_ladder(spark, small_dir).where("model = 8").collect()}
    for brand, r in q.items():
        assert r["r2"] == pytest.approx(ladder[brand]["r2"], abs=1e-9)
        assert r["resid_min"] <= r["resid_q1"] <= r["resid_median"] <= r["resid_q3"] <= r["resid_max"]
    inf = model.coefficient_inference(spark, small_dir).collect()
    for r in inf:
        if r["std_error"]:
            assert r["t_value"] == pytest.approx(r["estimate"] / r["std_error"])
            assert 0.0 <= r["p_value"] <= 1.0


def test_shares_sum_to_one(spark, small_dir):
    shares = channels.contribution_share(spark, small_dir).groupBy("brand").agg(F.sum("share").alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in shares.collect())
    mix = channels.spend_mix(spark, small_dir).groupBy("brand", "year").agg(F.sum("share").alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in mix.collect())


def test_campaigns_sum_to_their_channel(spark, small_dir, parts):
    _, _, contrib, _ = parts
    from mixweek.sources import load
    spend = load(spark, small_dir, "media_spend")
    camp = channels.campaign_attribution_of(contrib, spend).groupBy("brand", "channel").agg(
        F.sum("contribution").alias("c"))
    act = channels.campaign_activity(spend).groupBy("brand", "channel", "week").agg(
        F.sum("activity").alias("a")).where("a > 0")
    weekly = channels.with_channel(contrib).groupBy("brand", "channel", "week").agg(F.sum("value").alias("v"))
    covered = weekly.join(act, ["brand", "channel", "week"]).groupBy("brand", "channel").agg(
        F.sum("v").alias("v"))
    for r in camp.join(covered, ["brand", "channel"]).collect():
        assert r["c"] == pytest.approx(r["v"], rel=1e-9, abs=1e-6)


def test_channel_report_has_six_channels(spark, small_dir):
    report = channels.channel_report_frame(spark, small_dir)
    counts = report.groupBy("brand").count().collect()
    assert counts and all(r["count"] == 6 for r in counts)


def test_plan_keeps_total_and_bounds(spark, small_dir):
    shift = budget.scenario_spend(spark, small_dir).collect()
    assert shift
    by_brand = {}
    for r in shift:
        by_brand[r["brand"]] = by_brand.get(r["brand"], 0.0) + r["change"]
        assert 0.7 - 1e-9 <= r["change_ratio"] <= 1.3 + 1e-9
    assert all(abs(v) < 1e-3 for v in by_brand.values())
    scen = budget.budget_scenarios(spark, small_dir).where("budget_ratio = 1.0").collect()
    plan = {(r["brand"], r["channel"]): r["spend"] for r in
            budget.budget_plan_frame(spark, small_dir).where("scenario = 'Optimized'").collect()}
    for r in scen:
        assert r["spend"] == pytest.approx(plan[(r["brand"], r["channel"])])


def test_forecast_at_current_spend_returns_r0(spark, small_dir):
    curves = budget.response_curves(spark, small_dir).where(F.col("r0").isNotNull())
    current = curves.select("brand", "channel", F.col("s0").alias("spend"))
    out = budget.forecast_of(curves, current).collect()
    assert out and all(r["forecast_contribution"] == pytest.approx(r["r0"]) for r in out)


def test_grid_search_matches_brute_force(spark, small_dir):
    st = stack.weekly_stack(spark, small_dir).orderBy("brand", "week").toPandas()
    got = {(r["brand"], r["variable"]): r for r in media.transform_grid_search(spark, small_dir).collect()}
    for (brand, variable), r in got.items():
        g = st[st.brand == brand]
        x = g[variable].astype(float).to_numpy()
        y = g["sales"].astype(float).to_numpy()
        if x.std() == 0 or y.std() == 0:
            assert r["retention"] is None
            continue
        best = None
        for ret in media.RETENTION_GRID:
            a = np.zeros(len(x))
            for t in range(len(x)):
                a[t] = x[t] + (ret * a[t - 1] if t else 0.0)
            c = np.corrcoef(a, y)[0, 1]
            if best is None or c > best[1] + 1e-12:
                best = (ret, c)
        assert r["retention"] == pytest.approx(best[0])
        assert r["correlation"] == pytest.approx(best[1], abs=1e-9)


def test_transformed_model_identity_settings(spark, small_dir):
    st = stack.weekly_stack(spark, small_dir)
    identity = {v: (0, 0.0, 1.0) for v in media.MEDIA_VARIABLES}
    long = media.model_variables(st, identity)
    assert long.where(F.abs(F.col("value") - F.col("raw")) > 1e-9).count() == 0


def test_curve_grid_passes_through_current_spend(spark, small_dir):
    grid = budget.response_curve_grid(spark, small_dir).collect()
    curves = {(r.brand, r.channel): r for r in budget.response_curves(spark, small_dir).collect()}
    assert grid
    for r in grid:
        c = curves[(r.brand, r.channel)]
        if r.spend_ratio == 1.0 and c.r0 is not None:
            assert r.contribution == pytest.approx(c.r0) and r.spend == pytest.approx(c.s0)
        if c.r0 is not None and c.r0 > 0 and c.alpha < 1 and r.spend_ratio > 0.5:
            lower = [g for g in grid if (g.brand, g.channel) == (r.brand, r.channel)
                     and g.spend_ratio == round(r.spend_ratio - 0.1, 1)][0]
            assert r.marginal_return < lower.marginal_return


def test_model_variables_match_brute_force(spark, parts):
    st, _, _, _ = parts
    got = {(r.brand, r.week, r.variable): r.value for r in media.model_variables(st).collect()}
    pdf = st.orderBy("brand", "week").toPandas()
    for brand, g in pdf.groupby("brand"):
        weeks = list(g["week"])
        for variable, (lag, retention, alpha) in media.MODEL_TRANSFORMS.items():
            x = g[variable].astype(float).to_numpy()
            u = np.concatenate([np.zeros(lag), x[:len(x) - lag]]) if lag else x
            a = np.zeros(len(u))
            for t in range(len(u)):
                a[t] = u[t] + (retention * a[t - 1] if t else 0.0)
            expected = a ** alpha
            for t, week in enumerate(weeks):
                assert got[(brand, week, variable)] == pytest.approx(expected[t], rel=1e-9, abs=1e-9)


def test_holdout_and_residual_quartiles_match_numpy(spark, small_dir, parts):
    import datetime as dt
    st, _, _, avm = parts
    pdf = st.toPandas()
    hold = {(r.brand, r.week): r.predicted_sales for r in model.holdout_forecast(spark, small_dir).collect()}
    quality = {r.brand: r for r in model.fit_quality(spark, small_dir).collect()}
    fitted_all = avm.toPandas()
    for brand, g in pdf.groupby("brand"):
        g = g.dropna(subset=model.TERMS)
        train = g[g.week < dt.date(2017, 1, 2)]
        x = np.column_stack([np.ones(len(train))] + [train[t].astype(float) for t in model.TERMS])
        if np.linalg.matrix_rank(x) < x.shape[1]:
            continue
        beta = np.linalg.lstsq(x, train["sales"].astype(float).to_numpy(), rcond=None)[0]
        test = g[g.week >= dt.date(2017, 1, 2)]
        xt = np.column_stack([np.ones(len(test))] + [test[t].astype(float) for t in model.TERMS])
        for week, p in zip(test.week, xt @ beta):
            assert hold[(brand, week)] == pytest.approx(p, rel=1e-6, abs=1e-3)
        f = fitted_all[fitted_all.brand == brand]
        resid = (f.sales - f.predicted_sales).to_numpy()
        q = quality[brand]
        for name, level in (("resid_q1", 25), ("resid_median", 50), ("resid_q3", 75)):
            assert getattr(q, name) == pytest.approx(np.percentile(resid, level), rel=1e-9, abs=1e-6)
