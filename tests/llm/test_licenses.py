"""Tests for patience alignment and license notice detection in synthetic texts."""

from itertools import combinations, pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from convolytics.llm import licenses, queries
from convolytics.llm.licenses import (
    align,
    longest_increasing_subsequence,
    scan_licenses,
)
from convolytics.llm.notices import COMMON_NOTICES, Notice
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    prose,
    read_sample_texts,
)


@given(st.permutations(range(7)))
def test_longest_increasing_subsequence_is_optimal(values):
    result = longest_increasing_subsequence(list(enumerate(values)))
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(result))
    assert not any(
        list(subseq) == sorted(subseq)
        for subseq in combinations(values, len(result) + 1)
    )


@given(st.lists(st.integers(0, 6)), st.lists(st.integers(0, 6)))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(template, template)) == len(template)


def test_aligns_repeated_words_between_anchors():
    assert align([0, 1, 9, 0, 2, 0], [0, 1, 0, 2, 0]) == [
        (0, 0),
        (1, 1),
        (3, 2),
        (4, 3),
        (5, 4),
    ]


def test_query_detects_exactly_the_licenses_in_sample(spark, sample_dir):
    license_lines = {
        "Apache-2.0": "licensed under the apache license, version 2.0",
        "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
        "GPL-3.0": "licensed under the gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "released under the mit license",
    }
    expected = [
        (
            doc_id,
            ",".join(
                name for name, line in license_lines.items() if line in text.lower()
            ),
        )
        for doc_id, text in read_sample_texts(sample_dir).items()
    ]
    result_df = queries.license_notices(spark, sample_dir)
    assert_same_rows(result_df.select("doc_id", "licenses"), expected)


def test_distinguishes_each_notice_from_similar_notices(spark):
    filler = " ".join(prose(0, 30))
    texts = {
        i: f"{filler} {n.text.upper()} {filler}" for i, n in enumerate(COMMON_NOTICES)
    }
    result_df = scan_licenses(make_corpus(spark, texts)).select(
        "doc_id", "notices.license", "coverage"
    )
    assert_same_rows(
        result_df, [(i, [n.license], 1.0) for i, n in enumerate(COMMON_NOTICES)]
    )


def test_handles_edited_scattered_repeated_and_edge_case_texts(spark):
    notice_words = prose(1, 50)
    texts = [
        replace_random_words(notice_words, 0, 5),
        replace_random_words(notice_words, 0, 15),
        " ".join(reversed(notice_words)),
        " x x ".join(notice_words),
        "\n# ".join(notice_words * 2),
        " ".join(prose(2, 80_000) + ["x"] * 80 + notice_words),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_corpus(spark, dict(enumerate(texts)), (1, texts[1]), (None, None))
    rows = collect_rows(scan_licenses(docs_df, [Notice("Own", " ".join(notice_words))]))
    assert len(rows) == docs_df.count()
    matches = {
        row[0]: (row[2], [notice["start"] for notice in row[3]])
        for row in rows
        if row[1]
    }
    assert matches == {0: (0.9, [0]), 4: (1.0, [0, 50]), 5: (1.0, [80_080])}


def test_match_requires_notice_keywords(spark):
    result_df = scan_licenses(
        make_corpus(spark, {1: "Released under the Zlib License"})
    )
    assert_same_rows(result_df, [(1, None, 0.0, [])])


@given(st.permutations(range(9)), st.integers(0, 9))
def test_alignment_of_distinct_words_is_longest_common_subsequence(text, length):
    shared_words = [word for word in text if word < length]
    subsequences = (
        subseq
        for size in range(len(shared_words) + 1)
        for subseq in combinations(shared_words, size)
    )
    lcs_length = max(
        len(subseq) for subseq in subsequences if list(subseq) == sorted(subseq)
    )
    assert len(align(list(text), list(range(length)))) == lcs_length


def test_detects_spdx_tags_and_older_versions_but_not_incidental_phrases(spark):
    expected_by_text = {
        "// SPDX-License-Identifier: MIT": "MIT",
        "Photo licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported "
        "License.": "CC-BY-NC-3.0",
        "Knowing all her rights reserved a seat for her.": None,
    }
    result_df = scan_licenses(make_corpus(spark, dict(enumerate(expected_by_text))))
    assert_same_rows(
        result_df.select("doc_id", "license"), enumerate(expected_by_text.values())
    )


def test_allows_unbounded_insertions_and_breaks_ties_by_license_name(spark):
    notice_words = prose(1, 50)
    docs_df = make_corpus(
        spark,
        {
            1: (" x" * 400 + " ").join(notice_words),
            2: " ".join(notice_words[:25]),
            3: " ".join(notice_words[25:]),
        },
    )
    tied_notices = [Notice(name, " ".join(notice_words)) for name in "BA"]
    result_df = scan_licenses(docs_df, tied_notices, insertions=None).select(
        "doc_id", "license", "coverage"
    )
    assert_same_rows(result_df, [(1, "A", 1.0), (2, None, 0.0), (3, None, 0.0)])
    assert scan_licenses(docs_df.limit(0)).count() == 0


def test_aligns_each_notice_occurrence_once(monkeypatch):
    bsd = next(notice for notice in COMMON_NOTICES if notice.license == "BSD-2-Clause")
    calls = []
    monkeypatch.setattr(
        licenses, "align", lambda *args: calls.append(1) or align(*args)
    )
    text_column = pa.array([f"Copyright and the other {bsd.text} " * 300])
    (matches,) = licenses._scan(
        text_column, *licenses._compile_templates(COMMON_NOTICES, 0.8, 1.0)
    )
    assert [notice[:2] for notice in matches] == [(bsd.license, 1.0)] * 300 and len(
        calls
    ) == 300
