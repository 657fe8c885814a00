"""Tests for Cox proportional hazards against a published trial and a reference likelihood."""

import numpy as np
import pytest

from convolytics.learning.hazards import (
    RIDGE_PENALTY,
    harmonic_sums,
    estimate_hazard_ratios,
)
from convolytics.learning.openings import build_opening_spells
from convolytics.plans.predictions import opening_hazard_ratios
from convolytics.sources.tables import create_literal_df
from tests.building import time_at, make_df, make_message
from tests.comparing import assert_same_rows, collect_rows


def reference_log_likelihood(hours, observed, covariates, coefficients):
    hazards = np.exp(covariates @ coefficients)
    total = -RIDGE_PENALTY * coefficients @ coefficients / 2
    for hour in set(hours[observed]):
        tied_hazards = hazards[observed & (hours == hour)]
        risk_set_sum = hazards[hours >= hour].sum()
        for tie_index, hazard in enumerate(tied_hazards):
            total += np.log(
                hazard
                / (risk_set_sum - tie_index / len(tied_hazards) * tied_hazards.sum())
            )
    return total


@pytest.mark.parametrize("offset", [0, 0.3, 500, 1e12])
@pytest.mark.parametrize("count", [1, 64, 65, 1_000_000])
def test_harmonic_sums_match_direct_summation(offset, count):
    terms = 1 / (offset + np.arange(1, count + 1))
    actual = np.ravel(harmonic_sums(np.array([offset], float), np.array([count])))
    np.testing.assert_allclose(
        actual, [terms.sum(), np.square(terms).sum()], rtol=1e-10
    )


def test_coefficient_matches_published_remission_trial(spark):
    # Weeks in remission, from Freireich et al. (1963); negative values are right-censored.
    treated = [6, 6, 6, 7, 10, 13, 16, 22, 23]
    treated += [-6, -9, -10, -11, -17, -19, -20, -25, -32, -32, -34, -35]
    placebo = [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23]
    rows = [
        (abs(n), n > 0, arm)
        for arm, weeks in enumerate([treated, placebo])
        for n in weeks
    ]
    spells_df = create_literal_df(
        spark, rows, "hours long, happened boolean, placebo int"
    )
    (actual,) = estimate_hazard_ratios(spells_df, ["placebo"], ridge=1e-9).collect()
    assert (actual.spell_count, actual.event_count) == (42, 30)
    assert (actual.coefficient, actual.std_error) == pytest.approx(
        (1.5721, 0.4124), abs=1e-4
    )


def test_fit_maximises_reference_likelihood_with_ties_and_degenerate_covariates(spark):
    rng = np.random.default_rng(0)
    covariates = np.c_[
        rng.random(900) < 0.4, rng.random(900), np.ones(900), np.arange(900) < 15
    ]
    event_times = rng.exponential(3 * np.exp(-covariates[:, :2] @ [0.9, -0.6]))
    censor_times = rng.integers(1, 12, 900)
    hours = np.minimum(event_times, censor_times - 1).astype(int)
    observed = (event_times < censor_times) & (covariates[:, 3] == 0)
    rows = [*zip(hours.tolist(), observed.tolist(), *covariates.T.tolist())]
    rows += [(None, True, 1.0, 1.0, 1.0, 0.0), (1, True, float("nan"), None, 1.0, 0.0)]
    covariate_cols = ["flag", "share", "constant", "never_buys"]
    schema = ", ".join(
        ["hours long, happened boolean", *(f"{name} double" for name in covariate_cols)]
    )
    actual_df = estimate_hazard_ratios(
        create_literal_df(spark, rows, schema), covariate_cols
    )
    coefficients, std_errors = np.array(
        collect_rows(actual_df.select("coefficient", "std_error"))
    ).T

    def estimate_gradient(point):
        point_pairs = [(point + step, point - step) for step in steps]
        values = [
            [reference_log_likelihood(hours, observed, covariates, p) for p in pair]
            for pair in point_pairs
        ]
        return np.array(values) @ [500, -500]

    steps = np.eye(4) / 1_000
    negative_hessian = [
        (
            estimate_gradient(coefficients - step)
            - estimate_gradient(coefficients + step)
        )
        * 500
        for step in steps
    ]
    assert estimate_gradient(coefficients) == pytest.approx(0, abs=1e-4)
    assert std_errors == pytest.approx(
        np.sqrt(np.linalg.inv(negative_hessian).diagonal()), rel=1e-3
    )
    assert (
        np.abs(coefficients[:3] - [0.9, -0.6, 0]) < [*3 * std_errors[:2], 1e-6]
    ).all()


def test_opening_covariates_use_only_first_message(spark):
    # The chat messages are synthetic.
    rows = [
        make_message(2, time=time_at(1), said=None, answered="x" * 60, price=5.0),
        make_message(1, time=time_at(1), said="there?"),
        make_message(3, time=time_at(4.5), purchased=True),
        make_message(
            4, model="n", time=time_at(130), said=None, answered="x" * 60, price=5.0
        ),
    ]
    first_covariates = True, False, True, False, True, False, False
    second_covariates = tuple(not flag for flag in first_covariates)
    expected = [
        ("purchase", 3, True, *first_covariates),
        ("lapse", 51, True, *first_covariates),
    ]
    expected += [
        (event, 0, False, *second_covariates) for event in ("purchase", "lapse")
    ]
    assert_same_rows(build_opening_spells(make_df(spark, rows * 2)), expected)


def test_report_includes_every_covariate_for_both_events(spark, sample_dir, empty_dir):
    actual = opening_hazard_ratios(spark, sample_dir).collect()
    assert len({(row.event, row.term) for row in actual}) == len(actual) == 14
    assert all(0 < row.ratio_low < row.hazard_ratio < row.ratio_high for row in actual)
    assert opening_hazard_ratios(spark, empty_dir).count() == 0
