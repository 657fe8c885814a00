"""Proportional hazards regression (Cox, 1972) for covariate effects on the time to an event.

Each Newton step runs one aggregation over all spells and returns weighted moments per duration.
Only these are collected, so driver memory scales with the log's time span, not its row count.
Whole-hour durations produce many ties, which are handled with Efron's (1977) method in a closed
form whose cost is independent of the number of tied spells.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolytics.errors import InputError
from convolytics.sources.tables import create_literal_df

# Equivalent to a wide normal prior; keeps coefficients finite under perfect separation.
RIDGE_PENALTY = 0.01

_MAX_COLLECTED_VALUES = 20_000_000
_MAX_PASSES = 100
_SETTLED_GAIN = 1e-10
_LONGEST_STEP = 3.0
_ROUNDING_TOLERANCE = 1e-11
_NUM_EXACT_TERMS = 64
_NORMAL_975 = 1.959963984540054
_REPORT_SCHEMA = (
    "term string, spell_count long, event_count long, coefficient double, std_error double, "
    "hazard_ratio double, ratio_low double, ratio_high double"
)


class _PartialLikelihood(NamedTuple):
    """The penalised partial log likelihood and its derivatives at given coefficients."""

    likelihood: float
    score: np.ndarray
    information: np.ndarray


def harmonic_sums(
    offsets: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sums of 1 / (offset + m) and of its square for m from 1 to each count.

    The leading terms are summed exactly. The tail uses Euler-Maclaurin, accurate to ten digits.
    """
    indices = np.arange(1, _NUM_EXACT_TERMS + 1)
    terms = (indices <= counts[:, None]) / (offsets[:, None] + indices)
    remaining = np.maximum(counts - _NUM_EXACT_TERMS, 0)
    a = 1 / (offsets + _NUM_EXACT_TERMS)
    b = 1 / (offsets + _NUM_EXACT_TERMS + remaining)
    tail = (
        np.log1p(remaining * a) - (a - b) / 2 + (a**2 - b**2) / 12 - (a**4 - b**4) / 120
    )
    sq_tail = (
        remaining * a * b - (a**2 - b**2) / 2 + (a**3 - b**3) / 6 - (a**5 - b**5) / 30
    )
    return terms.sum(axis=1) + tail, np.square(terms).sum(axis=1) + sq_tail


def _compute_risk_set_moments(
    spells: DataFrame, terms: Sequence[str], coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the event count, event moments and remaining risk set's moments per event time.

    Moments are hazard-weighted sums of the outer product of (1, terms) with itself.
    """
    values = [F.lit(1.0), *map(F.col, terms)]
    hazard = F.exp(
        sum(F.col(term) * float(weight) for term, weight in zip(terms, coefficients))
    )
    rows, columns = np.triu_indices(len(values))
    sums = [
        F.sum(F.col("_hazard") * values[i] * values[j]) for i, j in zip(rows, columns)
    ]
    hourly = spells.withColumn("_hazard", hazard).groupBy("hours", "happened")
    hourly = hourly.agg(F.count("*").alias("count"), F.array(*sums).alias("sums"))
    limit = _MAX_COLLECTED_VALUES // len(values) ** 2
    table = hourly.limit(limit + 1).toArrow()
    if len(table) > limit:
        raise InputError(
            f"Expected at most {limit // 2} durations for {len(terms)} terms"
        )

    table = table.sort_by([("hours", "descending"), ("happened", "ascending")])
    moments = np.zeros((len(table), len(values), len(values)))
    upper_triangles = (
        table["sums"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    moments[:, rows, columns] = moments[:, columns, rows] = upper_triangles
    survivor_moments = np.concatenate(
        [np.zeros_like(moments[:1]), np.cumsum(moments[:-1], axis=0)]
    )
    is_event = table["happened"].to_numpy()
    return (
        table["count"].to_numpy()[is_event],
        moments[is_event],
        survivor_moments[is_event],
    )


def _compute_efron_terms(
    counts: np.ndarray, event_moments: np.ndarray, survivor_moments: np.ndarray
) -> _PartialLikelihood:
    """Sum the risk set's log total hazard, mean and covariance over all events.

    With m of d tied events remaining, the risk set holds the survivors plus m / d of the tied
    spells. Its normalised moments are ``base + excess / (offset + m)``, so the total reduces to
    harmonic sums.
    """
    scale = counts / event_moments[:, 0, 0]
    offsets = scale * survivor_moments[:, 0, 0]
    base = event_moments / event_moments[:, :1, :1]
    excess = scale[:, None, None] * survivor_moments - offsets[:, None, None] * base
    sums, sq_sums = harmonic_sums(offsets, counts)
    moments = np.tensordot(counts, base, 1) + np.tensordot(sums, excess, 1)
    base_mean = base[:, 0, 1:]
    excess_mean = excess[:, 0, 1:]
    cross = (base_mean.T * sums) @ excess_mean
    squared_means = (
        (base_mean.T * counts) @ base_mean
        + cross
        + cross.T
        + (excess_mean.T * sq_sums) @ excess_mean
    )
    log_sum = math.fsum(
        math.lgamma(c + d + 1) - math.lgamma(c + 1) for c, d in zip(offsets, counts)
    )
    return _PartialLikelihood(
        log_sum - counts @ np.log(scale),
        moments[0, 1:],
        moments[1:, 1:] - squared_means,
    )


def _maximise_likelihood(
    spells: DataFrame, terms: Sequence[str], event_sums: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the coefficients and standard errors by Newton's method with step halving."""

    def evaluate(beta: np.ndarray) -> _PartialLikelihood:
        risk = _compute_efron_terms(*_compute_risk_set_moments(spells, terms, beta))
        return _PartialLikelihood(
            event_sums @ beta - risk.likelihood - ridge * beta @ beta / 2,
            event_sums - risk.score - ridge * beta,
            risk.information + ridge * np.eye(len(terms)),
        )

    beta, damping = np.zeros(len(terms)), 1.0
    fit = evaluate(beta)
    for _ in range(_MAX_PASSES):
        step = np.linalg.solve(fit.information, fit.score)
        if step @ fit.score < _SETTLED_GAIN:
            return beta + step, np.sqrt(np.linalg.inv(fit.information).diagonal())
        step *= damping * min(1.0, _LONGEST_STEP / np.abs(step).max())
        trial = evaluate(beta + step)
        is_ascending = step @ trial.score >= 0
        if (
            is_ascending
            or trial.likelihood
            >= fit.likelihood - _ROUNDING_TOLERANCE * abs(fit.likelihood)
        ):
            beta, fit, damping = beta + step, trial, 1.0
        else:
            damping /= 2
    raise InputError(
        f"The hazards did not settle in {_MAX_PASSES} passes; rescale the terms"
    )


def estimate_hazard_ratios(
    spells: DataFrame, terms: Sequence[str], ridge: float = RIDGE_PENALTY
) -> DataFrame:
    """Estimate each term's hazard ratio per unit increase, with a 95% confidence interval.

    ``spells`` must be a materialised table with a duration in whole ``hours``, an event indicator
    ``happened`` (false if censored) and one numeric column per term, scaled to roughly 0 to 1.
    Rows with a null or NaN in these columns are dropped. A constant term gets ratio 1 and the
    prior's wide interval. The result is empty if there are no events.
    """
    if not terms or ridge <= 0:
        raise ValueError("At least one term and a positive ridge are needed")
    term_cols = [F.col(term).cast("double") for term in terms]
    spells = spells.select("hours", "happened", *term_cols).dropna()
    sum_cols = [F.sum(F.when(F.col("happened"), F.col(term))) for term in terms]
    spell_count, event_count, *event_sums = spells.agg(
        F.count("*"), F.count_if("happened"), *sum_cols
    ).first()
    rows = []
    if event_count:
        for term, coefficient, std_error in zip(
            terms, *_maximise_likelihood(spells, terms, np.array(event_sums), ridge)
        ):
            ratios = np.exp(
                coefficient + _NORMAL_975 * std_error * np.array([0, -1, 1])
            )
            rows.append(
                (term, spell_count, event_count, coefficient, std_error, *ratios)
            )
    return create_literal_df(spells.sparkSession, rows, _REPORT_SCHEMA)
