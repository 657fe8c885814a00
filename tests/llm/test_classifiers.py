"""Test the quality and language classifiers on held-out documents. Spam and insults are synthetic."""

import random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from convolytics.llm import language, quality, queries
from convolytics.llm.evidence import fit_classifier
from convolytics.llm.inputs import load
from convolytics.sources.tables import create_literal_df
from tests.building import read_rows
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    assign_fold,
    prose,
    read_sample_texts,
    table,
    with_conflicting_columns,
)


def test_quality_and_toxicity_accuracy_on_held_out_labels(spark, sample_dir):
    docs = load(spark, sample_dir, "documents")
    labels = load(spark, sample_dir, "labels")
    result = queries.score_quality_by_source(docs, labels.where("doc_id % 5 > 0"))
    held_out = result.join(labels.where("doc_id % 5 = 0"), "doc_id").toPandas()
    assert ((held_out.quality_score >= 0.5) == held_out.quality).mean() > 0.95
    assert held_out.query("quality == 1 and toxic == 0").keep.mean() > 0.95
    assert held_out.query("toxic == 1").keep.mean() < 0.5


def test_site_priors_shift_borderline_texts_according_to_site_size(spark):
    def make_text(seed, noise):
        return " ".join(
            word + "#$" * (index < noise) for index, word in enumerate(prose(seed, 40))
        )

    sites = [("https://good.example/a/", 0, 40), ("http://www.spam.example/a/", 40, 40)]
    sites += [
        ("https://mixed.example/blog/", 0, 30),
        ("https://mixed.example/ads/", 40, 30),
    ]
    sites += [("https://tiny.example/a/", 40, 1), ("https://new.example/", 0, 0)]
    pages = [(site, noise) for site, noise, count in sites for _ in range(count)]
    rows = [
        (i, make_text(i, noise), None, f"{site}{i}", None)
        for i, (site, noise) in enumerate(pages)
    ]
    labels = [(i, int(not noise), 0) for i, (_, noise) in enumerate(pages)]
    # Label half of the partly noisy texts as good so that such a text gets a borderline score.
    rows += [(500 + i, make_text(999, 10), None, f"other{i}", None) for i in range(40)]
    labels += [(500 + i, i % 2, None) for i in range(40)]
    rows += [
        (1000 + i, make_text(999, 10), None, site, None)
        for i, (site, *_) in enumerate(sites)
    ]

    docs = with_conflicting_columns(table(spark, "documents", rows))
    result = queries.score_quality_by_source(docs, table(spark, "labels", labels))
    good, spam, blog, ads, tiny, new = (
        result.where("doc_id >= 1000").orderBy("doc_id").collect()
    )
    assert good.text_score == pytest.approx(spam.text_score)
    assert good.keep and blog.keep and not spam.keep and not ads.keep
    assert blog.host_prior == pytest.approx(ads.host_prior)
    assert spam.path_prior < tiny.path_prior < new.path_prior < good.path_prior
    assert new.path_prior == pytest.approx(0.5, abs=0.05)

    scores = result.join(docs.select("doc_id", "source"), "doc_id").toPandas()
    url_parts = scores.source.str.extract(r"(?:.*//)?([^/]*)(/\w+/)?").fillna("")
    text_scores = scores.text_score
    expected = prior = text_scores * 0 + (text_scores.sum() + 1) / (
        len(text_scores) + 2
    )
    for column, site in ("host_prior", url_parts[0]), (
        "path_prior",
        url_parts[0] + url_parts[1],
    ):
        total, pages = (
            text_scores.groupby(site).transform(agg) for agg in ("sum", "size")
        )
        variance = pages * expected * (1 - expected)
        is_first = ~site.duplicated()
        excess_variance = ((total - pages * expected) ** 2 - variance)[is_first].sum()
        prior_strength = max(
            (variance * (pages - 1))[is_first].sum() / excess_variance - 1, 2
        )
        prior = (total - text_scores + prior * prior_strength) / (
            pages - 1 + prior_strength
        )
        expected = (total + expected * prior_strength) / (pages + prior_strength)
        np.testing.assert_allclose(scores[column], prior)


def test_rejects_prose_like_gibberish_given_labelled_examples(spark, sample_dir):
    good_ids = {
        row["doc_id"] for row in read_rows(sample_dir, "labels") if row["quality"]
    }
    good_texts = [
        text
        for i, text in read_sample_texts(sample_dir).items()
        if i in good_ids and len(text) > 500
    ]

    def scramble_text(index):
        letters = "".join(random.Random(index).sample(ascii_lowercase, 26))
        return good_texts[index].translate(str.maketrans(ascii_lowercase, letters))

    texts = {n: scramble_text(n) if n % 2 else good_texts[n] for n in range(200)}
    labels = table(spark, "labels", [(n, 1 - n % 2, 0) for n in range(100)])
    result = queries.score_quality_by_source(make_corpus(spark, texts), labels).where(
        "doc_id >= 100"
    )
    assert sum(row.keep == (row.doc_id % 2 == 0) for row in result.collect()) >= 98


def test_rejects_long_text_with_single_learned_toxic_word(spark):
    def make_text(seed, length, num_insults):
        return " ".join(prose(seed, length) + ["Grubwit!"] * num_insults)

    texts = {i: make_text(i, 30 + 9 * i, i % 5 == 0) for i in range(100)}
    docs = make_corpus(
        spark, texts | {200: make_text(200, 50_000, 1), 201: make_text(201, 50_000, 0)}
    )
    labels = table(spark, "labels", [(i, 1, int(i % 5 == 0)) for i in texts] * 2)
    classifier = fit_classifier(docs, labels, 80)
    null_site = F.lit(None)
    result = quality.score_quality(docs, classifier, null_site, null_site).where(
        "doc_id >= 200"
    )
    assert_same_rows(result.select("doc_id", "keep"), [(200, False), (201, True)])


def test_without_labels_only_blank_texts_are_rejected(spark):
    docs = make_corpus(
        spark, dict(enumerate(EDGE_CASE_TEXTS)), (3, "one"), (None, "two")
    )
    result = queries.score_quality_by_source(
        docs, table(spark, "labels", [(None, None, None)])
    )
    assert (
        result.count()
        == docs.count()
        == result.dropna(subset=result.columns[1:]).count()
    )
    assert sorted(collect_rows(result.where("NOT keep").select("doc_id"))) == [
        (0,),
        (1,),
        (2,),
    ]


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    result = queries.document_languages(spark, sample_dir)
    result = result.join(load(spark, sample_dir, "documents"), "doc_id").toPandas()
    assert (
        result.held_out == [assign_fold(doc_id, 5) == 0 for doc_id in result.doc_id]
    ).all()
    assert result.query("held_out").eval("lang_pred == lang").mean() > 0.98
    assert result.score.between(0, 1).all() and result.ambiguous.mean() < 0.05


@pytest.mark.parametrize("count", [4, 6, 30])
def test_decoding_corrects_single_bit_error(count):
    codes = language.build_codewords(count)
    bit_weights = np.full(codes.shape, 1 / codes.shape[1])
    for flip in 1 - 2 * np.eye(codes.shape[1]):
        probabilities = language.decode(4 * codes * flip, codes, bit_weights)
        assert probabilities.argmax(axis=1).tolist() == list(range(count))


def test_decoding_matches_weighted_loss_reference():
    rng = np.random.default_rng(0)
    codes = language.build_codewords(5)
    bit_weights = rng.dirichlet(np.ones(15), 5)
    margins = rng.normal(0, 3, (40, 15))
    losses = [
        [
            sum(weights * np.log(1 + np.exp(-code * row)))
            for code, weights in zip(codes, bit_weights)
        ]
        for row in margins
    ]
    likelihoods = np.exp(-2 * np.array(losses))
    expected = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    np.testing.assert_allclose(language.decode(margins, codes, bit_weights), expected)


def test_tie_is_ambiguous_and_resolves_to_first_language(spark):
    neutral_params = np.ones((2, 1)), np.zeros((1, 1 << 16)), np.zeros(1)
    model = language.LanguageModel(
        ["de", "en"], language.build_codewords(2), *neutral_params
    )
    result = language.identify_languages(make_corpus(spark, {1: "word"}), model)
    assert_same_rows(result, [(1, "de", 0.5, True)])


def test_handles_many_languages_mixed_texts_and_texts_without_letters(spark):
    alphabets = ["abc", "def", "ghi", "jkl", "mno", "αβγ", "жзи", "一二三"]

    def make_text(letters, seed, num_words=30):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(num_words))

    rows = [(i, make_text(alphabets[i % 8], i), alphabets[i % 8]) for i in range(400)]
    rows += [(400, None, "none"), (401, "abc", None)]
    train_df = create_literal_df(spark, rows, "doc_id long, text string, lang string")
    model = language.fit_languages(train_df, max_per_language=30)
    assert model.languages == sorted(alphabets)

    test_texts = [make_text(letters, 999).upper() for letters in alphabets]
    test_texts += [
        make_text("abc", 1) + " " + make_text("ghi", 2, 50_000),
        None,
        "",
        "12 … 😀",
        "xyz",
    ]
    docs = make_corpus(spark, dict(enumerate(test_texts)))
    result = sorted(collect_rows(language.identify_languages(docs, model)))
    assert [row[1] for row in result[:-1]] == [*alphabets, "ghi", "und", "und", "und"]
    assert [row[3] for row in result] == [False] * 9 + [True] * 4


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0, True)), ("en", ("en", 1.0, False))]
)
def test_handles_fewer_than_two_languages(spark, lang, expected):
    docs = table(spark, "documents", [(1, "word", lang, None, None)] * 2)
    result = language.identify_languages(docs, language.fit_languages(docs))
    assert_same_rows(result, [(1, *expected)] * 2)


def test_memory_limit_reduces_samples_per_language(spark):
    rows = [(i, " ".join(prose(i, 20)), f"lang{i % 3}", None, None) for i in range(60)]
    docs = table(spark, "documents", rows)
    bounded_model = language.fit_languages(docs, max_fit_bytes=5 * 3 * 3 * 8)
    np.testing.assert_allclose(
        bounded_model.weights, language.fit_languages(docs, 5).weights
    )
