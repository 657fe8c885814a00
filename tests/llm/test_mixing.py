"""Tests for raking (iterative proportional fitting) to target shares and for document sampling."""

import numpy as np
import pytest

from convolytics.llm import mixing, queries
from convolytics.operators import joins
from convolytics.sources.tables import create_literal_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, read_sample_texts

TOKEN_COUNT_SCHEMA = "doc_id long, source string, lang string, n_tokens long"


def expected_shares(result_pdf, dimension):
    expected_tokens = (
        (result_pdf.n_tokens * result_pdf.probability)
        .groupby(result_pdf[dimension], dropna=False)
        .sum()
    )
    return expected_tokens / expected_tokens.sum()


def target_shares(result_pdf, targets, dimension):
    target = targets[dimension]
    if not isinstance(target, mixing.Within):
        weights = result_pdf.groupby(dimension, dropna=False).n_tokens.sum() ** target
        return weights / weights.sum()
    cell_tokens = result_pdf.groupby(
        [dimension, target.dimension], dropna=False
    ).n_tokens.sum()
    weights = cell_tokens.unstack(fill_value=0) ** target.exponent
    return (
        weights / weights.sum() @ target_shares(result_pdf, targets, target.dimension)
    ).sort_index()


def test_raking_matches_both_marginals_and_preserves_odds_ratio(spark):
    rows = [
        (0, "a", "de", 80),
        (1, "a", "en", 20),
        (2, "b", "de", 30),
        (3, "b", "en", 70),
    ]
    targets = {"source": {"a": 30, "b": 20}, "lang": {"de": 25, "en": 25}}
    result_df = mixing.mix_to_targets(
        create_literal_df(spark, rows, TOKEN_COUNT_SCHEMA), targets, 0.25
    )
    expected_tokens = np.reshape(
        [row.n_tokens * row.probability for row in sorted(result_df.collect())], (2, 2)
    )
    np.testing.assert_allclose(expected_tokens.sum(axis=1), [30, 20])
    np.testing.assert_allclose(expected_tokens.sum(axis=0), [25, 25])
    odds = expected_tokens[:, 0] / expected_tokens[:, 1]
    assert odds[0] / odds[1] == pytest.approx(80 * 70 / (20 * 30))


def test_conflicting_targets_warn_and_last_dimension_takes_precedence(spark):
    token_counts_df = create_literal_df(
        spark, [(0, "a", "de", 8), (1, "b", "en", 8)], TOKEN_COUNT_SCHEMA
    )
    targets = {"source": {"a": 1, "b": 3}, "lang": {"de": 3, "en": 1}}
    with pytest.warns(UserWarning, match="cannot all be met"):
        result_df = mixing.mix_to_targets(token_counts_df, targets, 0.25)
    assert_same_rows(
        result_df.select("doc_id", "probability"), [(0, 3 / 8), (1, 1 / 8)]
    )


def test_handles_skewed_sources_above_broadcast_limit(spark, monkeypatch):
    for module in mixing, joins:
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 100)
    token_counts_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, NULL, concat('site', id % 5003)) AS source",
        "IF(id % 7 < 2, 'de', 'en') AS lang",
        "1 + id % 11 AS n_tokens",
    )
    targets = {"lang": 0.0, "source": 0.8}
    result_pdf = mixing.mix_to_targets(token_counts_df, targets, 0.3).toPandas()
    assert sorted(result_pdf.doc_id) == list(range(60_000))
    for dimension, exponent in targets.items():
        weights = result_pdf.groupby(dimension, dropna=False).n_tokens.sum() ** exponent
        np.testing.assert_allclose(
            expected_shares(result_pdf, dimension), weights / weights.sum()
        )


def test_rejects_negative_share(spark):
    with pytest.raises(ValueError, match="not negative"):
        mixing.mix_to_targets(
            create_literal_df(spark, [], TOKEN_COUNT_SCHEMA), {"source": {"web": -1}}
        )


def test_query_matches_all_three_marginals_with_half_the_tokens(spark, sample_dir):
    result_pdf = queries.source_mixture(spark, sample_dir).toPandas()
    texts = read_sample_texts(sample_dir)
    token_counts = {
        i: len(brute_force.words(text, brute_force.ALPHANUMERIC_TOKEN_PATTERN))
        for i, text in texts.items()
    }
    assert dict(zip(result_pdf.doc_id, result_pdf.n_tokens)) == token_counts
    assert (result_pdf.n_tokens * result_pdf.probability).sum() == pytest.approx(
        result_pdf.n_tokens.sum() / 2
    )
    for dimension in queries.TARGET_MIX:
        shares = target_shares(result_pdf, queries.TARGET_MIX, dimension)
        np.testing.assert_allclose(
            expected_shares(result_pdf, dimension), shares, atol=1e-3
        )


def test_sampling_matches_explicit_targets_regardless_of_partitioning(spark):
    sources = ["web"] * 6 + ["books", "books", None, "spam"]
    rows = [
        (i, sources[i % 10], "de" if i % 3 else "en", 1 + i % 7) for i in range(30_000)
    ]
    targets = {"source": {"web": 2, "books": 1, None: 1}, "lang": 0.0}
    token_counts_df = create_literal_df(spark, rows, TOKEN_COUNT_SCHEMA)
    result_df = mixing.mix_to_targets(token_counts_df, targets, 0.2)
    result_pdf = result_df.toPandas()
    np.testing.assert_allclose(
        expected_shares(result_pdf, "source"), [0.25, 0, 0.5, 0.25], atol=1e-6
    )
    sampled_pdf = result_pdf.assign(probability=result_pdf.selected)
    np.testing.assert_allclose(
        expected_shares(sampled_pdf, "source"), [0.25, 0, 0.5, 0.25], atol=0.02
    )
    np.testing.assert_allclose(
        expected_shares(sampled_pdf, "lang"), [0.5, 0.5], atol=0.02
    )
    assert_same_rows(
        mixing.mix_to_targets(token_counts_df.repartition(7), targets, 0.2),
        collect_rows(result_df),
    )


def test_redistributes_share_that_exceeds_available_tokens(spark):
    token_counts_df = create_literal_df(
        spark, [(1, "rare", None, 10), (2, "web", None, 90)], TOKEN_COUNT_SCHEMA
    )
    result_df = mixing.mix_to_targets(token_counts_df, {"source": 0.0}, 0.55)
    assert_same_rows(result_df.select("doc_id", "probability"), [(1, 1.0), (2, 0.5)])


def test_preserves_edge_case_rows_and_samples_duplicates_consistently(spark):
    long_text = "keyword " * 100_000
    docs_df = make_corpus(
        spark,
        dict(enumerate(EDGE_CASE_TEXTS)),
        (50, long_text),
        (50, long_text),
        (None, "Keyword"),
    )
    result_pdf = queries.draw_mixture(docs_df).toPandas()
    assert (
        len(result_pdf) == docs_df.count()
        and result_pdf.probability.between(0, 1).all()
    )
    assert not result_pdf.query("n_tokens == 0").selected.any()
    assert len(result_pdf.query("doc_id == 50").drop_duplicates()) == 1
    assert result_pdf[~(result_pdf.doc_id < 50)].topic.nunique() == 1


def test_probabilities_match_reference_raking(spark):
    tokens = np.random.default_rng(0).integers(50, 500, (2, 3, 4))
    fitted = tokens.astype(float)
    for axes in [(1, 2), (0, 2), (0, 1)] * 200:
        weights = np.sqrt(tokens.sum(axes, keepdims=True))
        fitted *= (
            weights / weights.sum() * tokens.sum() / 4 / fitted.sum(axes, keepdims=True)
        )
    rows = [
        (doc_id, *cell, int(n_tokens))
        for doc_id, (cell, n_tokens) in enumerate(np.ndenumerate(tokens))
    ]
    token_counts_df = create_literal_df(
        spark, rows, "doc_id long, topic int, lang int, source int, n_tokens long"
    )
    result_df = mixing.mix_to_targets(
        token_counts_df, dict.fromkeys(["topic", "lang", "source"], 0.5), 0.25
    )
    assert_same_rows(
        result_df.select("doc_id", "probability"), enumerate((fitted / tokens).ravel())
    )


def test_nested_target_splits_each_parent_share(spark):
    rows = [
        (0, "a", "de", "web", 900),
        (1, "b", "en", "web", 800),
        (2, None, "en", "web", 300),
    ]
    schema = "doc_id long, topic string, lang string, source string, n_tokens long"
    targets = {"topic": mixing.Within("lang", 0.0), "lang": 0.0, "source": 1.0}
    result_df = mixing.mix_to_targets(
        create_literal_df(spark, rows, schema), targets, 0.3
    )
    assert_same_rows(
        result_df.select("doc_id", "probability"), [(0, 1 / 3), (1, 3 / 16), (2, 1 / 2)]
    )


def test_rejects_target_nested_in_last_dimension(spark):
    targets = {"lang": mixing.Within("source", 0.5), "source": 1.0}
    with pytest.raises(ValueError, match="nested target"):
        mixing.mix_to_targets(create_literal_df(spark, [], TOKEN_COUNT_SCHEMA), targets)
