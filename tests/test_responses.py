"""Responses by market and chosen media variants, against plain computations on the same tables."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixweek.operators import regression
from mixweek.plans import model, responses, sales, stack
from mixweek.sources import load


def carried(x: list, lag: int, retention: float, alpha: float) -> np.ndarray:
    out, last = [], 0.0
    for t in range(len(x)):
        last = (x[t - lag] if t >= lag else 0.0) + retention * last
        out.append(last ** alpha)
    return np.array(out)


def fit_r2(columns: list, y: np.ndarray) -> tuple[float, int]:
    x = np.column_stack([np.ones(len(y)), *columns])
    kept = regression.independent_columns(x)
    x = x[:, kept] / np.linalg.norm(x[:, kept], axis=0)
    left = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    return 1 - left @ left / ((y - y.mean()) @ (y - y.mean())), len(kept)


@pytest.fixture(scope="module")
def weekly(spark, small_dir):
    st = stack.weekly_stack(spark, small_dir).cache()
    rows = defaultdict(list)
    for r in st.orderBy("brand", "week").collect():
        rows[r.brand].append(r)
    return rows


def test_chosen_variants_equal_refitting_every_variant(spark, small_dir, weekly):
    found = defaultdict(dict)
    for r in responses.media_variant_selection(spark, small_dir).collect():
        found[r.brand][r.variable] = r
    assert set(found) == set(weekly)
    settings = [(lag, keep, alpha) for lag in (0, 1, 2) for keep in (0, 0.3, 0.5, 0.7) for alpha in (0.6, 0.85, 1)]
    for brand in sorted(weekly)[:3]:
        rows = weekly[brand]
        used = np.array([all(r[c] is not None for c in ["sales", *model.TERMS]) for r in rows])
        y = np.array([float(r.sales) for r in rows])[used]
        terms = [np.array([float(r[t] or 0) for r in rows])[used] for t in model.BASE_TERMS]
        r2, kept = fit_r2(terms, y)
        for variable in responses.CHOSEN_IN_ORDER:
            raw = [float(r[variable]) for r in rows]
            tried = [carried(raw, *s)[used] for s in settings]
            scores = [fit_r2([*terms, t], y) for t in tried]
            scores = [score if size > kept else -1 for score, size in scores]
            row = found[brand][variable]
            if max(scores) < 0:
                assert (row.variant, row.lag, row.retention, row.alpha) == (None,) * 4
            else:
                best = next(k for k, s in enumerate(scores) if s >= max(scores) - 1e-9)
                assert (row.variant, row.lag, row.retention, row.alpha) == (best + 1, *settings[best])
                terms.append(tried[best])
                r2, kept = scores[best], kept + 1
            assert row.r2 == pytest.approx(r2, abs=1e-8)


def test_markets_are_fitted_alone_on_their_own_sales(spark, small_dir, weekly):
    found = responses.model_fit_by_market(spark, small_dir).collect()
    per_series = defaultdict(dict)
    for r in found:
        per_series[r.brand, r.market][r.term] = r
    assert all(len(terms) == 12 for terms in per_series.values())
    places = dict(map(tuple, load(spark, small_dir, "postal_markets").distinct().collect()))
    names = {name.rstrip().lower(): name for name in places.values()}
    ratings, sold = defaultdict(list), defaultdict(float)
    for r in load(spark, small_dir, "offline_ratings").collect():
        if r.dma and r.dma.rstrip().lower() in names:
            ratings[r.brand, names[r.dma.rstrip().lower()], r.date].append((r.tv_grp or 0, r.magazine_grp or 0))
    lines = sales.clean_order_lines(spark, small_dir).withColumn("week", F.date_trunc("week", "order_date").cast("date"))
    for r in lines.select("brand", "postal_code", "week", "sales").collect():
        if r.postal_code in places:
            sold[r.brand, places[r.postal_code], r.week] += float(r.sales)
    assert set(per_series) == {(b, m) for b, m, _ in ratings}
    for brand, market in sorted(per_series)[::max(1, len(per_series) // 25)]:
        x, y = [], []
        for r in weekly[brand]:
            own = np.mean(ratings.get((brand, market, r.week), [(0, 0)]), axis=0)
            values = {**r.asDict(), "national_tv_grp": own[0], "magazine_grp": own[1]}
            if all(values[t] is not None for t in model.TERMS):
                x.append([1.0, *[float(values[t]) for t in model.TERMS]])
                y.append(sold.get((brand, market, r.week), 0.0))
        expected = regression.ols(np.array(x), np.array(y))
        for k, term in enumerate([regression.INTERCEPT, *model.TERMS]):
            r = per_series[brand, market][term]
            assert r.n_weeks == len(y) and (r.estimate is None) == np.isnan(expected["estimate"][k])
            if r.estimate is not None:
                assert r.estimate == pytest.approx(expected["estimate"][k], rel=1e-6, abs=1e-7)
            if r.std_error is not None:
                assert r.std_error == pytest.approx(expected["std_error"][k], rel=1e-6)
