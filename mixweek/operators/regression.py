"""Ordinary least squares per series, with inference and fit statistics.

Fitting runs as ``applyInPandas`` grouped by the series keys: each group is
one brand's weekly rows, whose count is fixed by the calendar (208 weeks),
so a group stays small however large the raw tables grow, and brands are
spread over all executors. Everything around the fit (building the design
rows, predictions, contributions, residual statistics) is plain DataFrame
work in the JVM.

Dependent terms follow the usual least-squares convention: walking the
terms in order, a term whose column is (numerically) a linear combination
of the intercept and the terms kept before it is dropped and reported with
a null estimate. The test is a Gram-Schmidt residual below ``tol`` times
the column's norm, which does not depend on the column's units.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from mixweek.config import pickle_by_value
from mixweek.functions import stats
from mixweek.functions.stats import t_two_sided

INTERCEPT = "intercept"
FIT_FIELDS = [
    StructField("model", IntegerType()), StructField("term", StringType()),
    StructField("position", IntegerType()), StructField("estimate", DoubleType()),
    StructField("std_error", DoubleType()), StructField("t_value", DoubleType()),
    StructField("p_value", DoubleType()), StructField("n_weeks", LongType()),
    StructField("n_terms", LongType()), StructField("rss", DoubleType()),
    StructField("tss", DoubleType()),
]


def independent_columns(x: np.ndarray, tol: float = 1e-7) -> list[int]:
    """Indices of columns kept walking left to right (later dependents dropped)."""
    basis: list[np.ndarray] = []
    kept: list[int] = []
    for j in range(x.shape[1]):
        col = x[:, j].astype(float)
        norm0 = float(np.linalg.norm(col))
        if norm0 == 0.0:
            continue
        v = col.copy()
        for _ in range(2):
            for q in basis:
                v -= (q @ v) * q
        nv = float(np.linalg.norm(v))
        if nv <= tol * norm0:
            continue
        basis.append(v / nv)
        kept.append(j)
    return kept


def ols(x: np.ndarray, y: np.ndarray, tol: float = 1e-7) -> dict:
    """Least squares of ``y`` on the columns of ``x`` with dependent columns dropped."""
    n, k = x.shape
    est = np.full(k, np.nan)
    se = np.full(k, np.nan)
    tv = np.full(k, np.nan)
    pv = np.full(k, np.nan)
    if n == 0:
        return {"estimate": est, "std_error": se, "t_value": tv, "p_value": pv,
                "n": 0, "p": 0, "rss": np.nan, "tss": np.nan}
    kept = independent_columns(x, tol)
    xk = x[:, kept]
    q, r = np.linalg.qr(xk)
    beta = np.linalg.solve(r, q.T @ y)
    resid = y - xk @ beta
    rss = float(resid @ resid)
    tss = float(((y - y.mean()) ** 2).sum())
    p = len(kept)
    df = n - p
    est[kept] = beta
    if df > 0:
        sigma2 = rss / df
        rinv = np.linalg.solve(r, np.eye(p))
        var = sigma2 * (rinv ** 2).sum(axis=1)
        s = np.sqrt(var)
        for i, j in enumerate(kept):
            # A zero standard error (an exact fit) leaves all three null.
            if s[i] > 0:
                se[j] = s[i]
                tv[j] = beta[i] / s[i]
                pv[j] = t_two_sided(float(tv[j]), float(df))
    return {"estimate": est, "std_error": se, "t_value": tv, "p_value": pv,
            "n": n, "p": p, "rss": rss, "tss": tss}


def fit_models(df: DataFrame, keys: Sequence[str], target: str,
               models: Mapping[int, Sequence[str]], tol: float = 1e-7) -> DataFrame:
    """Fit every model per series; one row per series, model and term.

    Rows with a null in the target or in any term of any model are left
    out, so all models of a series use the same weeks. Each model has an
    intercept (term ``'intercept'``, position 0) and its terms in order.
    """
    all_terms: list[str] = []
    for terms in models.values():
        for t in terms:
            if t not in all_terms:
                all_terms.append(t)
    data = df.select(*keys, F.col(target).cast("double").alias("_y"),
                     *[F.col(t).cast("double").alias(t) for t in all_terms])
    key_fields = [df.schema[k] for k in keys]
    schema = StructType([StructField(f.name, f.dataType) for f in key_fields] + FIT_FIELDS)
    model_items = [(int(m), list(t)) for m, t in models.items()]

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        key_values = {k: pdf[k].iloc[0] for k in keys}
        complete = pdf.dropna(subset=["_y", *all_terms])
        y = complete["_y"].to_numpy(dtype=float)
        rows = []
        for model, terms in model_items:
            x = np.column_stack([np.ones(len(complete))]
                                + [complete[t].to_numpy(dtype=float) for t in terms]) \
                if len(complete) else np.zeros((0, len(terms) + 1))
            res = ols(x, y, tol)
            for pos, term in enumerate([INTERCEPT, *terms]):
                rows.append({**key_values, "model": model, "term": term, "position": pos,
                             "estimate": res["estimate"][pos], "std_error": res["std_error"][pos],
                             "t_value": res["t_value"][pos], "p_value": res["p_value"][pos],
                             "n_weeks": res["n"], "n_terms": res["p"],
                             "rss": res["rss"], "tss": res["tss"]})
        out = pd.DataFrame(rows, columns=[f.name for f in schema.fields])
        return out.replace({np.nan: None})

    pickle_by_value(stats, regression_module())
    return data.groupBy(*keys).applyInPandas(solve, schema)


def forecast_models(df: DataFrame, keys: Sequence[str], week: str, target: str, terms: Sequence[str],
                    start: _dt.date, tol: float = 1e-7) -> DataFrame:
    """Fit each series before ``start`` and predict its weeks from then on, each with its standard error.

    The error is that of a single new observation: it covers both the
    coefficients' uncertainty and the scatter around the fit, and is null if
    the fit leaves no degree of freedom. A week that lacks a value the model
    needs has no prediction; a series without a complete week to learn from
    has no rows.
    """
    data = df.select(*keys, week, F.col(target).cast("double").alias("_y"),
                     *[F.col(t).cast("double").alias(t) for t in terms])
    schema = StructType([df.schema[k] for k in [*keys, week]] + [
        StructField(f"predicted_{target}", DoubleType()), StructField("std_error", DoubleType())])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        new = pdf[week] >= start
        known, ahead = pdf[~new].dropna(subset=["_y", *terms]), pdf[new]
        if known.empty:
            return pd.DataFrame(columns=schema.names)
        design = lambda rows: np.column_stack([np.ones(len(rows)), rows[list(terms)].to_numpy(float)])
        x, x_new = design(known), design(ahead)
        fitted = ols(x, known["_y"].to_numpy(float), tol)
        kept = ~np.isnan(fitted["estimate"])
        # Squared lengths of rows in the fit's orthogonal basis give their leverage.
        r = np.linalg.qr(x[:, kept], mode="r")
        leverage = (np.linalg.solve(r.T, x_new[:, kept].T) ** 2).sum(0)
        free = fitted["n"] - fitted["p"]
        error = np.sqrt(fitted["rss"] / free * (1 + leverage)) if free > 0 else np.full(len(ahead), np.nan)
        out = ahead[[*keys, week]].copy()
        out[f"predicted_{target}"], out["std_error"] = x_new[:, kept] @ fitted["estimate"][kept], error
        return out.astype(object).where(out.notna(), None)

    pickle_by_value(stats, regression_module())
    return data.groupBy(*keys).applyInPandas(solve, schema)


def regression_module():
    import sys
    return sys.modules[__name__]


def design_long(df: DataFrame, keys: Sequence[str], week: str, terms: Sequence[str]) -> DataFrame:
    """Complete design rows in long form: (keys, week, term, x) with the intercept as 1."""
    complete = df.dropna(subset=list(terms))
    cols = [F.lit(1.0).alias(INTERCEPT), *[F.col(t).cast("double").alias(t) for t in terms]]
    return complete.select(*keys, week, *cols).unpivot(
        [*keys, week], [INTERCEPT, *terms], "term", "x")


def contributions(df: DataFrame, coefs: DataFrame, keys: Sequence[str], week: str,
                  terms: Sequence[str]) -> DataFrame:
    """Each kept term's contribution per week: estimate times the term's value."""
    kept = coefs.where(F.col("estimate").isNotNull()).select(*keys, "term", "estimate")
    long = design_long(df, keys, week, terms)
    return long.join(kept, [*keys, "term"]).select(
        *keys, week, "term", (F.col("estimate") * F.col("x")).alias("value"))


def predictions(df: DataFrame, coefs: DataFrame, keys: Sequence[str], week: str, target: str,
                terms: Sequence[str]) -> DataFrame:
    """Actual and fitted target per complete week, matched by key, never by position.

    The coefficients are pivoted to one row per series so the fitted value
    is one dot product per week after a single join.
    """
    wide = coefs.groupBy(*keys).pivot("term", [INTERCEPT, *terms]).agg(F.first("estimate"))
    wide = wide.select(*keys, *[F.col(t).alias(f"_b_{t}") for t in [INTERCEPT, *terms]])
    complete = df.dropna(subset=list(terms)).select(*keys, week, F.col(target).cast("double").alias(target),
                                                    *[F.col(t).cast("double").alias(t) for t in terms])
    joined = complete.join(wide, list(keys))
    fitted = F.coalesce(F.col(f"_b_{INTERCEPT}"), F.lit(0.0))
    for t in terms:
        fitted = fitted + F.coalesce(F.col(f"_b_{t}"), F.lit(0.0)) * F.col(t)
    return joined.select(*keys, week, target, fitted.alias(f"predicted_{target}"))


def fit_statistics(avm: DataFrame, coefs: DataFrame, keys: Sequence[str], target: str) -> DataFrame:
    """R², adjusted R², residual error, F and residual quartiles per series.

    A series without a complete week has 0 weeks and terms, and no other figures.
    """
    resid = F.col(target) - F.col(f"predicted_{target}")
    per = avm.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.sum(resid * resid).alias("_rss"),
        F.var_pop(target).alias("_var"),
        F.percentile(resid, [0.0, 0.25, 0.5, 0.75, 1.0]).alias("_q"))
    p = coefs.groupBy(*keys).agg(F.count(F.col("estimate")).alias("n_terms"))
    out = p.join(per, list(keys), "left").fillna(0, ["n_weeks"])
    n = F.col("n_weeks").cast("double")
    k = F.col("n_terms").cast("double")
    tss = F.col("_var") * n
    rss = F.col("_rss")
    dof = n - k
    r2 = F.when(tss != 0, F.lit(1.0) - rss / tss)
    adj = F.when((tss != 0) & (dof != 0), F.lit(1.0) - (F.lit(1.0) - r2) * (n - 1) / dof)
    rse = F.when(dof > 0, F.sqrt(rss / dof))
    fstat = F.when((k > 1) & (dof > 0) & (rss != 0), ((tss - rss) / (k - 1)) / (rss / dof))
    return out.select(*keys, "n_weeks", "n_terms", r2.alias("r2"), adj.alias("adj_r2"),
                      rse.alias("residual_se"), fstat.alias("f_statistic"),
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(
                          ["resid_min", "resid_q1", "resid_median", "resid_q3", "resid_max"])])


def mape(avm: DataFrame, keys: Sequence[str], actual: str, fitted: str) -> DataFrame:
    """Mean absolute percentage error over non-zero actuals, divided by the signed actual."""
    nonzero = F.col(actual) != 0
    ape = F.when(nonzero, F.abs(F.col(actual) - F.col(fitted)) / F.col(actual))
    return avm.groupBy(*keys).agg(F.avg(ape).alias("mape"),
                                  F.count(F.when(nonzero, 1)).alias("weeks_used"),
                                  F.count(F.when(~nonzero, 1)).alias("weeks_skipped"))
