"""Test prediction quality on held-out pairs and guard against data leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from convolytics.learning import purchases, retention
from convolytics.operators.cleaning import clean_log
from convolytics.plans import predictions, streams_sql
from convolytics.schemas import PAIR_KEY
from convolytics.sources.tables import load
from tests.building import time_at, make_df, make_message
from tests.comparing import collect_rows, run_sql

MONTH = timedelta(days=30)


def read_clean_rows(data_dir):
    columns, rows = run_sql(data_dir, streams_sql.DISTINCT_CLEAN_LOG)
    log_pdf = pd.DataFrame(rows, columns=columns)
    pair_start = log_pdf.groupby(PAIR_KEY).datetime.transform("min")
    return log_pdf.assign(purchased=log_pdf.purchased.eq(True), start=pair_start)


def to_pandas_by_pair(df):
    return df.toPandas().set_index(PAIR_KEY).sort_index()


def auc(labels, scores):
    positive = scores[labels].to_numpy()[:, None]
    negative = scores[~labels].to_numpy()
    return (positive > negative).mean() + (positive == negative).mean() / 2


def after(cutoff):
    return F.col("datetime") > F.lit(str(cutoff)).cast("timestamp_ntz")


def test_purchase_labels_and_split(spark, data_dir):
    log_pdf = read_clean_rows(data_dir)
    pairs_pdf = log_pdf.groupby(PAIR_KEY).agg(
        bought=("purchased", "any"), start=("start", "min")
    )
    examples_pdf = to_pandas_by_pair(
        purchases.build_opening_examples(load(spark, data_dir, "chat_log"))
    )
    assert examples_pdf.bought.equals(pairs_pdf.bought)
    assert examples_pdf.is_test.equals(
        log_pdf.datetime.max() - pairs_pdf.start < timedelta(days=40)
    )


def test_purchase_prediction_meets_auc_without_price_revenue_or_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_pdf = to_pandas_by_pair(predictions.purchase_prediction(spark, sample_dir))
    test_pdf = scored_pdf[scored_pdf.is_test]
    assert auc(test_pdf.bought, test_pdf.purchase_probability) >= 0.8

    zero_amounts = {"price": F.lit(0.0), "revenue": F.lit(0.0)}
    zeroed_df = load(spark, sample_dir, "chat_log").withColumns(zero_amounts)
    flipped_df = purchases.build_opening_examples(zeroed_df).withColumn(
        "bought", F.expr("bought != is_test")
    )
    rescored_df, metrics = purchases.predict_purchases(
        flipped_df, str(tmp_path / "model")
    )
    assert_allclose(
        to_pandas_by_pair(rescored_df).purchase_probability,
        scored_pdf.purchase_probability,
        atol=1e-6,
    )
    assert metrics.auc == pytest.approx(
        auc(~test_pdf.bought, test_pdf.purchase_probability)
    )


def test_every_model_beats_chance_and_metrics_match_saved_predictions(
    spark, sample_dir, tmp_path
):
    examples_df = purchases.build_opening_examples(load(spark, sample_dir, "chat_log"))
    rows = collect_rows(purchases.compare_models(examples_df, str(tmp_path)))
    assert [row[0] for row in rows] == ["logistic", "boosted_trees", "neural"]
    for name, _, num_test_pairs, num_buyers, reported_auc, accuracy in rows:
        saved_pdf = pd.read_parquet(tmp_path / name / "predictions")
        assert (num_test_pairs, num_buyers) == (len(saved_pdf), saved_pdf.bought.sum())
        assert (
            0.7
            <= reported_auc
            == pytest.approx(auc(saved_pdf.bought, saved_pdf.purchase_probability))
        )
        assert (
            accuracy
            == ((saved_pdf.purchase_probability >= 0.5) == saved_pdf.bought).mean()
        )


def test_explanations_identify_predictive_word(spark, tmp_path):
    # Synthetic chats in which a single word separates buyers from non-buyers.
    chats = [("hello browse", False), ("hello unlock", True)] * 20
    rows = [
        make_message(i, f"fan{i}", said=text, purchased=bought)
        for i, (text, bought) in enumerate(chats)
    ]
    rows.append(make_message(99, "late", time=time_at(days=90)))
    examples_df = purchases.build_opening_examples(make_df(spark, rows))
    reasons_df = purchases.explain_purchases(examples_df, str(tmp_path / "model"))
    top_reasons_df = reasons_df.where("reason_rank = 1 AND abs(log_odds) > 0.1")
    assert set(
        collect_rows(
            top_reasons_df.selectExpr("purchase_probability > 0.5", "effect", "reason")
        )
    ) == {
        (True, "raises", "fan: unlock"),
        (False, "lowers", "fan: browse"),
    }


def test_explanations_include_rare_predictive_word(spark, tmp_path):
    # Synthetic chats in which 600 words are more frequent than the predictive one.
    common_words = " ".join(f"word{n}" for n in range(600))
    chats = [(f"{common_words} unlock", True)] * 5 + [(common_words, False)] * 35
    rows = [
        make_message(i, f"fan{i}", said=text, purchased=bought)
        for i, (text, bought) in enumerate(chats)
    ]
    examples_df = purchases.build_opening_examples(
        make_df(spark, [*rows, make_message(99, time=time_at(days=90))])
    )
    reasons_df = purchases.explain_purchases(examples_df, str(tmp_path / "model"))
    top_reason_df = reasons_df.where(
        "fan_id = 'fan0' AND effect = 'raises' AND reason_rank = 1"
    )
    assert collect_rows(top_reason_df.select("reason")) == [("fan: unlock",)]


def test_churn_rows_and_labels(spark, data_dir):
    log_pdf = read_clean_rows(data_dir)
    cutoff = log_pdf.datetime.max() - MONTH
    fan_messages_pdf = log_pdf[log_pdf.fan_message.notna()]
    active_pdf = fan_messages_pdf[
        fan_messages_pdf.datetime.between(cutoff - MONTH, cutoff, inclusive="right")
    ]
    retained_pairs = (
        fan_messages_pdf[fan_messages_pdf.datetime > cutoff].set_index(PAIR_KEY).index
    )
    scored_pdf = to_pandas_by_pair(predictions.churn_prediction(spark, data_dir))
    assert (
        scored_pdf.last_written.to_dict()
        == active_pdf.groupby(PAIR_KEY).datetime.max().to_dict()
    )
    assert (scored_pdf.churned == ~scored_pdf.index.isin(retained_pairs)).all()
    assert scored_pdf.churn_probability.between(0, 1).all()


def test_churn_prediction_beats_baseline_without_post_cutoff_leakage(
    spark, sample_dir, tmp_path
):
    log_df = load(spark, sample_dir, "chat_log")
    scored_df, metrics = retention.predict_churn(log_df, str(tmp_path / "first"))
    assert metrics.auc >= 0.75 and metrics.accuracy > metrics.majority_share + 0.1

    is_after_cutoff = after(read_clean_rows(sample_dir).datetime.max() - MONTH)
    masked_df = clean_log(log_df).withColumns(
        {
            "fan_message": F.when(~is_after_cutoff, F.col("fan_message")),
            "chatter_message": F.lit(""),
        }
    )
    rescored_pdf = to_pandas_by_pair(
        retention.predict_churn(masked_df, str(tmp_path / "second"))[0]
    )
    assert rescored_pdf.churned.all()
    assert_allclose(
        rescored_pdf.churn_probability,
        to_pandas_by_pair(scored_df).churn_probability,
        atol=1e-6,
    )


def test_early_value_rows_and_targets(spark, data_dir):
    log_pdf = read_clean_rows(data_dir)
    as_of = log_pdf.datetime.max()
    pair_age = log_pdf.datetime - log_pdf.start
    log_pdf["later"] = log_pdf.revenue.where(
        pair_age.between(timedelta(days=7), MONTH, inclusive="right")
    )
    pairs_pdf = (
        log_pdf[as_of - log_pdf.start >= MONTH]
        .groupby(PAIR_KEY)
        .agg({"later": "sum", "start": "min"})
    )
    scored_pdf = to_pandas_by_pair(predictions.early_value_prediction(spark, data_dir))
    assert scored_pdf.is_test.equals(as_of - pairs_pdf.start < 2 * MONTH)
    assert_allclose(scored_pdf.later_revenue, pairs_pdf.later, atol=1e-9)
    assert np.isfinite(scored_pdf.predicted_revenue).all()


def test_top_early_value_quintile_captures_large_share_of_later_revenue(
    spark, sample_dir
):
    test_pdf = to_pandas_by_pair(
        predictions.early_value_prediction(spark, sample_dir)
    ).query("is_test")
    top_quintile_pdf = test_pdf.nlargest(len(test_pdf) // 5, "predicted_revenue")
    assert top_quintile_pdf.later_revenue.sum() >= 0.4 * test_pdf.later_revenue.sum()


def test_purchase_prediction_falls_back_to_base_rate_without_buyers(spark, tmp_path):
    log_df = make_df(
        spark, [make_message(i, f"fan{i}", time=time_at(days=50 * i)) for i in range(3)]
    )
    examples_df = purchases.build_opening_examples(log_df)
    scored_df, metrics = purchases.predict_purchases(
        examples_df, str(tmp_path / "model")
    )
    assert {row[-1] for row in collect_rows(scored_df)} == {
        0.25
    } and metrics.auc is None
    comparison_df = purchases.compare_models(examples_df, str(tmp_path))
    assert {row[1:] for row in collect_rows(comparison_df)} == {(2, 1, 0, None, None)}
