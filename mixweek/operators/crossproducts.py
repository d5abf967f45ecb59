"""Least squares from cross-products, for many series or many candidate terms at once.

A regression needs only the sums of products of its columns. Spark adds these
up in one pass with partial aggregation, so that a series is one small matrix
however many rows it has. The sweep step then brings one term at a time into
the model: it turns the matrix into coefficients for the terms swept in, and
into what is still unexplained for all others.

Columns are centred, which takes care of the intercept, and scaled, so that
terms of very different size lose no digits to each other.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixweek.config import pickle_by_value
from mixweek.operators.regression import INTERCEPT

#: A term is dependent if what the terms before it leave of its column is at most this part of the column's norm.
TOLERANCE = 1e-7
#: Unexplained parts of the target's variance below this are rounding errors of an exact fit.
ROUNDING = 1e-13


def cross_products(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per series: n, means, and the columns' covariances (upper triangle, row by row).

    Rows with a null in any of the columns are left out; a series without any
    other row has n = 0 and null sums.
    """
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    values = df.select(*keys, complete.alias("_complete"),
                       *[F.when(complete, F.col(c).cast("double")).alias(c) for c in columns])
    pairs = [F.covar_pop(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    return values.groupBy(*keys).agg(
        F.count(F.when(F.col("_complete"), 1)).alias("n"),
        F.array(*[F.avg(c) for c in columns]).alias("means"), F.array(*pairs).alias("covariances"))


def sweep(tables: np.ndarray, term: int, which: np.ndarray) -> None:
    """Bring a term into the models of the series in ``which``; ``tables`` has one matrix per series."""
    part = tables[which]
    pivot, column = part[:, term, term, None].copy(), part[:, :, term].copy()
    row = part[:, term, :] / pivot
    part -= column[:, :, None] * row[:, None, :]
    part[:, term, :], part[:, :, term] = row, -column / pivot
    part[:, term, term] = 1 / pivot[:, 0]
    tables[which] = part


def scaled(covariances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlations, and the deviations that they were divided by (1 for constant columns)."""
    deviations = np.sqrt(np.einsum("sii->si", covariances))
    deviations = np.where(deviations > 0, deviations, 1)
    return covariances / deviations[:, :, None] / deviations[:, None, :], deviations


def independent(left: np.ndarray, deviations: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Whether the unexplained part ``left`` of a scaled column is more than rounding."""
    return left * deviations ** 2 > TOLERANCE ** 2 * (deviations ** 2 + means ** 2)


def solve(n: np.ndarray, means: np.ndarray, covariances: np.ndarray) -> dict[str, np.ndarray]:
    """Fit the last column on the intercept and all others, for every series at once.

    Terms enter in order; one that depends on those before it is dropped: its
    values are NaN. The intercept comes first in the result.
    """
    tables, deviations = scaled(covariances)
    terms = means.shape[1] - 1
    kept = np.zeros((len(n), terms), bool)
    for term in range(terms):
        kept[:, term] = independent(tables[:, term, term], deviations[:, term], means[:, term])
        sweep(tables, term, np.flatnonzero(kept[:, term]))
    scale, target = deviations[:, :terms], deviations[:, terms]
    estimates = np.where(kept, tables[:, :terms, terms] * target[:, None] / scale, 0)
    both = kept[:, :, None] & kept[:, None, :]
    inverse = np.where(both, tables[:, :terms, :terms] / scale[:, :, None] / scale[:, None, :], 0)
    middle = means[:, :terms]
    spread = np.concatenate((1 + np.einsum("si,sij,sj->s", middle, inverse, middle)[:, None],
                             np.einsum("sii->si", inverse)), 1) / n[:, None]
    left = np.where(tables[:, terms, terms] > ROUNDING, tables[:, terms, terms], 0) * target ** 2 * n
    left = np.where(covariances[:, terms, terms] > 0, left, 0)
    freedom = n - 1 - kept.sum(1)
    errors = np.sqrt(spread * (left / np.where(freedom > 0, freedom, np.nan))[:, None])
    start = means[:, terms] - (estimates * middle).sum(1)
    kept = np.concatenate((np.ones((len(n), 1), bool), kept), 1)
    return {"estimate": np.where(kept, np.concatenate((start[:, None], estimates), 1), np.nan),
            "std_error": np.where(kept & (errors > 0), errors, np.nan)}


def fit_series(df: DataFrame, keys: Sequence[str], target: str, terms: Sequence[str]) -> DataFrame:
    """Regress ``target`` on an intercept and ``terms``, per series: one row per series and term.

    Returns the keys, term, estimate, std_error and n_weeks (rows used: those
    complete in all columns). A term that is a linear combination of the
    intercept and of kept earlier terms has a null estimate, and a series
    without a complete row has only nulls. std_error is null for an exact fit
    and where as many terms as rows are kept.
    """
    pickle_by_value(sys.modules[__name__])
    size, names = len(terms) + 1, [INTERCEPT, *terms]
    upper = np.triu_indices(size)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for series in batches:
            found = {name: np.full((len(series), size), np.nan) for name in ("estimate", "std_error")}
            used = np.flatnonzero(series["n"] > 0)
            if len(used):
                covariances = np.zeros((len(used), size, size))
                covariances[:, upper[0], upper[1]] = np.stack(series["covariances"].iloc[used].to_list())
                covariances[:, upper[1], upper[0]] = covariances[:, upper[0], upper[1]]
                result = solve(series["n"].to_numpy()[used], np.stack(series["means"].iloc[used].to_list()), covariances)
                for name, values in result.items():
                    found[name][used] = values
            rows = series[[*keys, "n"]].loc[series.index.repeat(size)].rename(columns={"n": "n_weeks"})
            rows["term"] = np.tile(names, len(series))
            for name, values in found.items():
                rows[name] = pd.array(values.ravel(), "Float64")
                rows.loc[np.isnan(values.ravel()), name] = pd.NA
            yield rows[[*keys, "term", "estimate", "std_error", "n_weeks"]]

    fields = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    return cross_products(df, keys, [*terms, target]).mapInPandas(
        fit, f"{fields}, term string, estimate double, std_error double, n_weeks long")


def choose_forward(fixed: np.ndarray, target: np.ndarray, groups: Sequence[np.ndarray],
                   tie: float = 1e-9) -> list[tuple[int | None, float | None]]:
    """From each group of candidate columns in turn, the one that raises R squared most, and R squared with it.

    ``fixed`` columns are in the model from the start. All candidates share one
    matrix of cross-products, which a sweep updates after each choice, so that
    no model is fitted again. Candidates within ``tie`` of the best are equal,
    and the first one wins. A group whose candidates all depend on the model's
    terms adds nothing: None. Candidates with missing values are never chosen.
    With a constant target there is no R squared.
    """
    columns = np.column_stack([fixed, *groups, target]).astype(float)
    usable = np.isfinite(columns).all(0)
    columns[:, ~usable] = 0
    means = columns.mean(0) if len(columns) else np.zeros(columns.shape[1])
    centred = columns - means
    tables, deviations = scaled((centred.T @ centred / max(1, len(columns)))[None])
    table, deviations = tables[0], deviations[0]
    if not independent(table[-1, -1], deviations[-1], means[-1]):
        return [(None, None)] * len(groups)
    free = lambda places: independent(np.diag(table)[places], deviations[places], means[places])
    for term in range(fixed.shape[1]):
        if free(np.array([term]))[0]:
            sweep(tables, term, np.array([0]))
    chosen, first = [], fixed.shape[1]
    for group in groups:
        places = np.arange(first, first + group.shape[1])
        first += group.shape[1]
        places = places[free(places) & usable[places]]
        best = None
        if len(places):
            gains = table[places, -1] ** 2 / np.diag(table)[places]
            best = int(places[np.flatnonzero(gains >= gains.max() - tie)[0]])
            sweep(tables, best, np.array([0]))
        chosen.append((None if best is None else best - first + group.shape[1], float(1 - table[-1, -1])))
    return chosen
