"""Tests for survival curves, bootstrap intervals and learned session gaps against references."""

import math
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from convolytics.learning.session_gaps import GaussianMixture, learn_session_gaps
from convolytics.operators.bootstrap import poisson_weights, bootstrap_cluster_value
from convolytics.operators.cleaning import clean_log
from convolytics.operators.survival import build_survival_spells, survival_curves
from convolytics.plans import sessions, sessions_sql
from convolytics.sources.tables import create_literal_df
from tests.building import time_at, make_df, make_message
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows, run_sql

LABEL_SCHEMA = "fan_id string, model_name string, stage int, cluster_id long"


def test_survival_curves_match_published_remission_trial(spark):
    # Weeks in remission, from Freireich et al. (1963); negative values are right-censored.
    treated = [
        6,
        6,
        6,
        7,
        10,
        13,
        16,
        22,
        23,
        -6,
        -9,
        -10,
        -11,
        -17,
        -19,
        -20,
        -25,
        -32,
        -32,
        -34,
        -35,
    ]
    control = [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23]
    rows = [
        (arm, "relapse", abs(t), t > 0)
        for arm, weeks in enumerate([treated, control])
        for t in weeks
    ]
    rows += [(0, "alone", 1, True), (0, "alone", 2, True), (0, "alone", 2, False)]
    curves_df = survival_curves(
        create_literal_df(
            spark, rows, "cluster_id long, event string, hours long, happened boolean"
        )
    )
    steps = sorted(
        collect_rows(
            curves_df.filter("event = 'relapse' AND cluster_id = 0 AND event_count > 0")
        )
    )
    assert [step[3] for step in steps] == [21, 17, 15, 12, 11, 7, 6]
    expected = [0.857, 0.807, 0.753, 0.690, 0.627, 0.538, 0.448]
    assert [step[6] for step in steps] == pytest.approx(expected, abs=0.0005)
    log_rank_stats = {row[:2]: row[7] for row in collect_rows(curves_df)}
    assert log_rank_stats["relapse", 1] == pytest.approx(math.sqrt(16.793), abs=0.001)
    assert log_rank_stats["relapse", 0] == pytest.approx(-log_rank_stats["relapse", 1])
    assert log_rank_stats["alone", 0] is None
    assert "SinglePartition" not in get_physical_plan(curves_df)


def test_lapse_is_censored_unless_strictly_before_end_of_log(spark):
    rows = [
        make_message(1, "a", time=time_at(52)),
        make_message(2, "b", time=time_at(52, microseconds=-1)),
    ]
    rows += [
        make_message(3, "c", time=time_at(0.5)),
        make_message(4, "c", time=time_at(2), purchased=True),
    ]
    rows += [make_message(5, "unlabelled", time=time_at(100))]
    labels_df = create_literal_df(
        spark,
        [(fan, "m", 1, ord(fan)) for fan in "abc"] + [("c", "m", 2, 0)],
        LABEL_SCHEMA,
    )
    spells_df = build_survival_spells(clean_log(make_df(spark, rows)), labels_df)
    expected = [
        (97, "lapse", 48, False),
        (98, "lapse", 48, True),
        (99, "lapse", 49, True),
    ]
    expected += [
        (97, "purchase", 48, False),
        (98, "purchase", 48, False),
        (99, "purchase", 1, True),
    ]
    assert_same_rows(spells_df, expected)


def test_weights_are_independent_poisson_draws():
    weights = poisson_weights(np.arange(20_000), 50, seed=1)
    frequencies = np.bincount(weights.astype(int).ravel())[:4] / weights.size
    assert frequencies == pytest.approx(
        np.array([1, 1, 1 / 2, 1 / 6]) / math.e, abs=0.002
    )
    assert np.corrcoef(weights.T) == pytest.approx(np.eye(50), abs=0.035)
    assert abs(np.corrcoef(weights[1:].ravel(), weights[:-1].ravel())[0, 1]) < 0.005


def test_intervals_and_rank_probabilities_match_reference_bootstrap(spark):
    rng = np.random.default_rng(0)
    revenue = np.append(rng.lognormal(2, 1.2, 290).round(2), np.zeros(10))
    clusters = [range(150), range(100, 300), range(150), range(40, 60), range(7, 8)]
    rows = [
        (f"fan{n}", "m", 1, cluster)
        for cluster, fans in enumerate(clusters)
        for n in fans
    ]
    labels_df = create_literal_df(spark, rows + rows[:20], LABEL_SCHEMA)
    fan_revenue = [(f"fan{n}", "m", amount) for n, amount in enumerate(revenue[:290])]
    fan_revenue = create_literal_df(
        spark, fan_revenue, "fan_id string, model_name string, total_revenue double"
    )
    actual = sorted(collect_rows(bootstrap_cluster_value(labels_df, fan_revenue)))
    assert len(actual) == 25
    assert actual == sorted(
        collect_rows(
            bootstrap_cluster_value(
                labels_df.repartition(7), fan_revenue.repartition(3)
            )
        )
    )

    weights = rng.poisson(1, (40_000, 300))
    resamples = [
        (weights[:, fans] @ revenue[fans], weights[:, fans].sum(axis=1))
        for fans in clusters
    ]
    bootstrap_means = np.array(
        [total / np.maximum(count, 1) for total, count in resamples]
    )
    ranks = 1 + (bootstrap_means[:, None] > bootstrap_means).sum(axis=0)
    for cluster, rank, size, mean, ci_low, ci_high, probability in actual:
        assert (size, mean) == (
            len(clusters[cluster]),
            pytest.approx(revenue[clusters[cluster]].mean()),
        )
        bounds = np.quantile(
            bootstrap_means[cluster], [0.005, 0.05, 0.95, 0.995]
        ).round(9)
        assert (
            bounds[0] <= round(ci_low, 9) <= bounds[1]
            and bounds[2] <= round(ci_high, 9) <= bounds[3]
        )
        assert probability == pytest.approx((ranks[cluster] == rank).mean(), abs=0.05)


def weighted_densities(log_gaps, weight, *moments):
    means, std_devs = np.reshape(moments, (2, 2)).T[:, :, None]
    densities = np.exp(-np.square((log_gaps - means) / std_devs) / 2) / std_devs
    return np.array([[weight], [1 - weight]]) * densities


def reference_log_likelihood(log_gaps):
    """Run standard EM on the individual log gaps and return the converged mean log-likelihood."""
    responsibilities = np.array(
        [log_gaps <= math.log(14_400), log_gaps > math.log(14_400)], float
    )
    log_likelihoods = [-np.inf]
    while len(log_likelihoods) < 2 or log_likelihoods[-1] - log_likelihoods[-2] > 1e-12:
        moments = []
        for weights in responsibilities:
            mean = np.average(log_gaps, weights=weights)
            moments += [
                mean,
                max(
                    np.average(np.square(log_gaps - mean), weights=weights) ** 0.5, 0.1
                ),
            ]
        densities = weighted_densities(log_gaps, responsibilities[0].mean(), *moments)
        responsibilities = densities / densities.sum(axis=0)
        log_likelihoods.append(np.log(densities.sum(axis=0)).mean())
    return log_likelihoods[-1]


def test_per_account_fit_reaches_reference_em_likelihood(spark, data_dir):
    gaps_by_account = defaultdict(list)
    for account, gap in run_sql(data_dir, sessions_sql.MESSAGE_GAPS)[1]:
        gaps_by_account[account].append(math.inf if gap is None else gap)
    actual = collect_rows(sessions.learned_session_gaps(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(gaps_by_account)
    for (
        account,
        gap_count,
        *params,
        threshold,
        session_count,
        session_count_4h,
    ) in actual:
        gaps = np.array(gaps_by_account[account])
        positive_gaps = gaps[(gaps > 0) & (gaps < math.inf)]
        assert (gap_count, session_count, session_count_4h) == (
            len(positive_gaps),
            sum(gaps > threshold),
            sum(gaps > 14_400),
        )
        if min(sum(positive_gaps > 14_400), sum(positive_gaps <= 14_400)) < 5:
            assert (params, threshold) == ([None] * 5, 14_400)
            continue
        log_likelihood = np.log(
            weighted_densities(np.log(positive_gaps), *params).sum(axis=0)
        ).mean()
        assert log_likelihood > reference_log_likelihood(np.log(positive_gaps)) - 1e-6
        if threshold != 14_400:
            assert np.divide(
                *weighted_densities(math.log(threshold), *params)
            ) == pytest.approx(1)


def test_recovers_known_thresholds_from_synthetic_gaps(spark, tiny_blocks):
    rng, rows = np.random.default_rng(0), []
    for account, threshold in ("brisk", 1_800), ("slow", 40_000):
        log_gaps = rng.normal(math.log(threshold) + rng.choice([-2.5, 2.5], 4_000), 0.8)
        for seconds in accumulate(np.exp(log_gaps)):
            rows.append(
                make_message(len(rows), model=account, time=time_at(seconds=seconds))
            )
    for seconds in accumulate([0] + [60, 86_400] * 5):
        rows.append(
            make_message(len(rows), model="clockwork", time=time_at(seconds=seconds))
        )
    fast, periodic, slow = (
        learn_session_gaps(make_df(spark, rows)).orderBy("model_name").collect()
    )
    assert fast.threshold_seconds == pytest.approx(1_800, rel=0.1)
    assert slow.threshold_seconds == pytest.approx(40_000, rel=0.1)
    assert fast.session_count > fast.session_count_4h
    assert slow.session_count < slow.session_count_4h
    assert (periodic.short_sd, periodic.long_sd) == (0.1, 0.1)
    assert periodic.threshold_seconds == pytest.approx(math.sqrt(60 * 86_400))
    assert GaussianMixture(*np.array([[0.01, 0.99], [5, 6], [2, 2]])).crossing() is None
