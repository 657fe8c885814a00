"""Learn each account's session gap threshold from the gaps between its messages.

On a log scale, gaps are bimodal, with one mode within sessions and one between them. A
two-component Gaussian mixture is fitted to them, and the threshold is the point where the long-gap
component becomes the more likely one.

Expectation-maximisation (EM) takes hundreds of iterations, but none of them reads the log. A single
pass aggregates all accounts' gaps into a count, mean and variance per bin, using bins much narrower
than any component. The only approximation is that all gaps in a bin share their responsibilities.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolytics.functions.times import SECOND, elapsed
from convolytics.operators.cleaning import clean_timeline
from convolytics.operators.joins import lookup_join, repartition_by_keys
from convolytics.operators.ordering import with_lag_values
from convolytics.operators.sessions import SESSION_GAP
from convolytics.sources.tables import write_parquet
from convolytics.sources.workspace import materialize, new_scratch_path

MIN_GAPS_PER_SIDE = 5
MIN_STD_DEV = 0.1

# Gives at most 10,400 bins per account for gaps from one microsecond to ten thousand years.
_BINS_PER_UNIT = 256
_SETTLED_GAIN, _MAX_STEPS = 1e-12, 100_000
_MIXTURE_PARAMS = ["short_weight", "short_mean", "short_sd", "long_mean", "long_sd"]
_FIT_COLUMNS = ["model_name", *_MIXTURE_PARAMS, "threshold_seconds"]


class GaussianMixture(NamedTuple):
    """Parameters of a two-component univariate Gaussian mixture."""

    weights: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    def log_densities(
        self, centres: np.ndarray, variances: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return the mean weighted log density per component and bin, up to a constant."""
        weights, means, deviations = (param[:, None] for param in self)
        squared_z_scores = (np.square(centres - means) + variances) / np.square(
            deviations
        )
        return np.log(weights / deviations) - squared_z_scores / 2

    def crossing(self) -> float | None:
        """Find the point between the means where the weighted densities are equal, if any.

        Uses bisection and assumes the means are in ascending order.
        """

        def log_density_ratio(point: float) -> float:
            return float(np.subtract(*self.log_densities(np.array([point]))[:, 0]))

        low, high = self.means
        if log_density_ratio(low) < 0 or log_density_ratio(high) > 0:
            return None
        while low < (middle := (low + high) / 2) < high:
            low, high = (
                (middle, high) if log_density_ratio(middle) > 0 else (low, middle)
            )
        return middle


def fit_mixture(
    counts: np.ndarray, centres: np.ndarray, variances: np.ndarray, is_long: np.ndarray
) -> GaussianMixture:
    """Fit a mixture by EM, initialised from the ``is_long`` split. Components are sorted by mean."""
    responsibilities = np.array([~is_long, is_long], float)
    log_likelihood = -math.inf
    for _ in range(_MAX_STEPS):
        weighted_counts = responsibilities * counts
        sizes = weighted_counts.sum(axis=1)
        means = weighted_counts @ centres / sizes
        component_variances = (
            weighted_counts * (np.square(centres - means[:, None]) + variances)
        ).sum(axis=1) / sizes
        mixture = GaussianMixture(
            sizes / sizes.sum(),
            means,
            np.maximum(component_variances**0.5, MIN_STD_DEV),
        )

        log_densities = mixture.log_densities(centres, variances)
        log_total = np.logaddexp(*log_densities)
        prev_log_likelihood = log_likelihood
        log_likelihood = np.average(log_total, weights=counts)
        if log_likelihood - prev_log_likelihood < _SETTLED_GAIN:
            break
        responsibilities = np.exp(log_densities - log_total)
    return GaussianMixture(*(param[np.argsort(mixture.means)] for param in mixture))


def _fit_account(bins: pd.DataFrame) -> pd.DataFrame:
    bins = bins.sort_values("centre")
    counts = bins["count"].to_numpy()
    is_long = bins["is_long"].to_numpy()
    if min(counts[is_long].sum(), counts[~is_long].sum()) < MIN_GAPS_PER_SIDE:
        return pd.DataFrame(columns=_FIT_COLUMNS)
    mixture = fit_mixture(
        counts, bins["centre"].to_numpy(), bins["variance"].to_numpy(), is_long
    )
    (short_params, long_params), log_threshold = (
        zip(mixture.means, mixture.deviations),
        mixture.crossing(),
    )
    threshold = None if log_threshold is None else math.exp(log_threshold)
    row = (
        bins["model_name"].iloc[0],
        mixture.weights[0],
        *short_params,
        *long_params,
        threshold,
    )
    return pd.DataFrame([row], columns=_FIT_COLUMNS)


def _materialize_gaps(log: DataFrame) -> DataFrame:
    gap = elapsed(F.col("previous")[0], "datetime", SECOND).alias("gap")
    gaps = with_lag_values(clean_timeline(log), F.col("datetime")).select(
        "model_name", gap
    )
    return write_parquet(gaps, new_scratch_path(log.sparkSession, "gaps"))


def _fit_accounts(gaps: DataFrame) -> DataFrame:
    gap = F.col("gap")
    default_threshold = SESSION_GAP.total_seconds()
    bin_number = F.floor(F.log(gap) * _BINS_PER_UNIT)
    bins = (
        gaps.where(gap > 0)
        .groupBy("model_name", (gap > default_threshold).alias("is_long"), bin_number)
        .agg(F.count("*"), F.avg(F.log(gap)), F.var_pop(F.log(gap)))
        .toDF("model_name", "is_long", "bin", "count", "centre", "variance")
    )
    schema = ", ".join(
        ["model_name string", *(f"{name} double" for name in _FIT_COLUMNS[1:])]
    )
    bins_by_account = repartition_by_keys(bins, "model_name").groupBy("model_name")
    return materialize(bins_by_account.applyInPandas(_fit_account, schema))


def learn_thresholds(log: DataFrame) -> DataFrame:
    """Return ``threshold_seconds`` per account, omitting accounts with no fitted threshold."""
    return (
        _fit_accounts(_materialize_gaps(log))
        .select("model_name", "threshold_seconds")
        .dropna()
    )


def learn_session_gaps(log: DataFrame) -> DataFrame:
    """Return each account's fitted mixture, ``threshold_seconds`` and session counts.

    Sessions are counted under both the learned threshold and the four-hour default. The fit is
    initialised by splitting at four hours and needs at least five positive gaps on each side.
    Accounts with no fit, or whose components do not cross between their means, use the default.
    """
    gaps = _materialize_gaps(log)
    gap = F.col("gap")
    default_threshold = SESSION_GAP.total_seconds()
    fits = _fit_accounts(gaps)
    threshold = F.coalesce("threshold_seconds", F.lit(default_threshold))
    counts = (
        lookup_join(
            gaps, fits.select("model_name", "threshold_seconds"), ["model_name"], "left"
        )
        .groupBy("model_name")
        .agg(
            F.count_if(gap > 0).alias("gap_count"),
            F.count_if(gap.isNull() | (gap > threshold)).alias("session_count"),
            F.count_if(gap.isNull() | (gap > default_threshold)).alias(
                "session_count_4h"
            ),
        )
    )
    summary = counts.join(fits, "model_name", "left").withColumn(
        "threshold_seconds", threshold
    )
    return summary.select(
        "model_name",
        "gap_count",
        *_FIT_COLUMNS[1:],
        "session_count",
        "session_count_4h",
    )
