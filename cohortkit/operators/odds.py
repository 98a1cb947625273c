"""Adjusted odds ratios with confidence intervals, by unpenalised logistic regression."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import col
from cohortkit.session import materialize

RESULT = "feature string, n long, odds_ratio double, ci_low double, ci_high double, p_value double"
MAX_STEPS = 60


def _sums_at(rows: DataFrame, coefficients: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Log-likelihood, number of rows on the wrong side, gradient and information matrix at
    ``coefficients``, as one flat array. Each task adds up its own rows."""

    def part(batches):
        total = np.zeros(2 + len(coefficients) * (len(coefficients) + 1))
        for batch in batches:
            values = batch.to_numpy(dtype=float)
            x = np.c_[np.ones(len(values)), (values[:, 1:] - centre) / scale]
            towards = (2 * values[:, 0] - 1) * (x @ coefficients)
            p = 1 / (1 + np.exp(-np.clip(x @ coefficients, -700, 700)))
            total += np.r_[-np.logaddexp(0, -towards).sum(), (towards <= 0).sum(), x.T @ (values[:, 0] - p),
                           ((x * (p * (1 - p))[:, None]).T @ x).ravel()]
        yield pd.DataFrame({"place": range(len(total)), "value": total})

    sums = rows.mapInPandas(part, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(sums)])


def fit_maximum(rows: DataFrame, centre: np.ndarray, scale: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients (intercept first) at the maximum likelihood and their standard errors, or
    None if there is no single finite maximum.

    Newton's method: near a finite maximum its steps shrink fast. Where the features separate
    the labels, the coefficients grow for ever, until no row is on the wrong side or the
    information matrix has lost a direction.
    """
    size = len(centre) + 1
    at, step, best = np.r_[math.log(share / (1 - share)), np.zeros(size - 1)], None, -math.inf
    for _ in range(MAX_STEPS):
        sums = _sums_at(rows, at, centre, scale)
        likelihood, wrong, gradient, information = sums[0], sums[1], sums[2:2 + size], sums[2 + size:].reshape(size, size)
        if likelihood < best - 1e-9 * abs(best):  # the step went too far
            step = step / 2
            at = at - step
            continue
        strengths = np.linalg.eigvalsh(information)
        if wrong == 0 or not strengths[0] > 1e-10 * strengths[-1]:
            return None
        best, step = likelihood, np.linalg.solve(information, gradient)
        if np.abs(step).max() < 1e-8:
            return at + step, np.sqrt(np.diag(np.linalg.inv(information)))
        at = at + step
    return None


def odds_ratios(rows: DataFrame, label: str, numeric, binary=()) -> DataFrame:
    """One row per feature: ``n``, the rows used, and the odds ratio of ``label`` 1 with its 95%
    interval and two-sided p-value, adjusted for the other features.

    Numbers count per population standard deviation, 0/1 features from 0 to 1. ``rows`` must be
    complete. Everything but ``n`` is NULL if no single finite maximum exists, as with one
    label only, a constant feature or features that separate the labels.
    """
    features = [*numeric, *binary]
    rows = materialize(rows.select(*[col(c).cast("double").alias(f"x{i}") for i, c in enumerate([label, *features])]), "odds-rows")
    names = rows.columns
    found = rows.agg(F.count(F.lit(1)), *[f(c) for c in names for f in (F.min, F.max, F.avg, F.stddev_pop)]).first()
    n, low, high, mean, spread = found[0], found[1::4], found[2::4], found[3::4], found[4::4]
    fitted = None
    if n and all(a < b for a, b in zip(low, high)):
        scale = np.r_[spread[1:1 + len(numeric)], np.ones(len(binary))]
        fitted = fit_maximum(rows, np.array(mean[1:]), scale, mean[0])
    out = []
    for i, feature in enumerate(features, start=1):
        scores = (None,) * 4
        if fitted is not None:
            b, error = float(fitted[0][i]), float(fitted[1][i])
            scores = (math.exp(b), math.exp(b - 1.96 * error), math.exp(b + 1.96 * error), math.erfc(abs(b / error) / math.sqrt(2)))
        out.append((feature, n, *scores))
    return rows.sparkSession.createDataFrame(out, RESULT)
