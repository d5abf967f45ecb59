"""Least squares from cross-products, against a fit of all rows."""

from __future__ import annotations

import numpy as np
import pytest

from mixweek.operators import crossproducts, regression

TERMS = ["a", "b", "c", "d"]


def made_up_series() -> list:
    """Weekly rows of made-up series: ordinary, with dependent and constant terms, with gaps, short and exact ones."""
    random, rows = np.random.default_rng(6), []
    for series in range(40):
        n = [208, 208, 60, 5, 4, 1][series % 6]
        a, b, c = random.normal(1e6, 3e5, n), random.integers(0, 2, n).astype(float), random.normal(90, 2, n)
        d = [random.normal(0, 1e-3, n), 2 * a - 5 * b, np.full(n, 7.0), np.zeros(n), b + 1][series % 5]
        y = 1e4 + 0.02 * a + 500 * b - 3 * c + random.normal(0, 100, n)
        if series == 7:
            y = 3 + 2 * b
        if series == 8:
            y = np.zeros(n)
        for k in range(n):
            rows.append([f"s{series}", k, *[float(v[k]) for v in (a, b, c, d, y)]])
            if series % 4 == 3 and k % 9 == 4:
                rows[-1][2 + k % 5] = None
    rows.append(["empty", 0, None, 1.0, 1.0, 1.0, 1.0])
    return rows


def test_series_equal_a_fit_of_all_rows(spark):
    table = spark.createDataFrame(made_up_series(), "brand string, week int, a double, b double, c double, d double, y double")
    expected = {(r.brand, r.term): r for r in regression.fit_models(table, ["brand"], "y", {1: TERMS}).collect()}
    found = crossproducts.fit_series(table.repartition(3), ["brand"], "y", TERMS).collect()
    assert len(found) == len(expected) == 41 * 5
    for r in found:
        other = expected[r.brand, r.term]
        assert r.n_weeks == other.n_weeks and (r.estimate is None) == (other.estimate is None), (r, other)
        if r.estimate is not None:
            assert r.estimate == pytest.approx(other.estimate, rel=1e-6, abs=1e-6)
        if r.brand in ("s7", "s8"):
            assert r.std_error is None
        elif r.std_error is not None:
            assert r.std_error == pytest.approx(other.std_error, rel=1e-6)
        else:
            assert other.std_error is None
    assert crossproducts.fit_series(table.limit(0), ["brand"], "y", TERMS).count() == 0


def r_squared(columns: list, y: np.ndarray) -> float:
    x = np.column_stack([np.ones(len(y)), *columns])
    x = x[:, regression.independent_columns(x)]
    x = x / np.linalg.norm(x, axis=0)
    left = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    return 1 - (left @ left) / ((y - y.mean()) @ (y - y.mean()))


@pytest.mark.parametrize("seed", range(6))
def test_choice_equals_refitting_every_candidate(seed):
    random = np.random.default_rng(seed)
    fixed = np.column_stack([random.integers(0, 2, 50), random.normal(90, 3, 50), np.ones(50)]).astype(float)
    groups = [random.gamma(1, 1e5, (50, 6)) * (random.random((50, 6)) < 0.4) for _ in range(3)]
    groups[1][:, 4] = groups[1][:, 2]  # a tie
    groups.insert(1, np.column_stack([fixed[:, 0] * 3, np.zeros(50), np.full(50, 5.0)]))  # adds nothing
    y = 1e5 + groups[0][:, 3] * 2 + groups[2][:, 2] + fixed[:, 0] * 1e5 + random.normal(0, 1e4, 50)
    terms, expected = list(fixed.T), []
    for group in groups:
        kept = [k for k, c in enumerate(group.T) if len(regression.independent_columns(
            np.column_stack([np.ones(50), *terms, c]))) > len(regression.independent_columns(np.column_stack([np.ones(50), *terms])))]
        scores = {k: r_squared([*terms, group[:, k]], y) for k in kept}
        best = next((k for k in kept if scores[k] >= max(scores.values()) - 1e-9), None)
        if best is not None:
            terms.append(group[:, best])
        expected.append((best, r_squared(terms, y)))
    found = crossproducts.choose_forward(fixed, y, groups)
    assert [k for k, _ in found] == [k for k, _ in expected]
    assert [r for _, r in found] == pytest.approx([r for _, r in expected], abs=1e-9)
    assert crossproducts.choose_forward(fixed, np.full(50, 3.0), groups) == [(None, None)] * 4
