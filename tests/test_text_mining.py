"""Test near-duplicate grouping and frequent phrase mining against brute-force implementations.

All texts are synthetic.
"""

import json
import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from convolytics.operators import joins
from convolytics.operators.phrases import mine_frequent_phrases
from convolytics.plans import profiles, profiles_sql, segments, segments_sql
from convolytics.schemas import PROFILE_FIELDS
from convolytics.sources.tables import create_literal_df
from tests.building import make_df, make_message
from tests.comparing import assert_same_rows, collect_rows, run_sql


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def expected_near_duplicate_groups(texts, max_edit_ratio=Fraction(1, 5), form=str):
    groups = {text: frozenset([text]) for text in texts}
    for left, right in combinations(groups, 2):
        a, b = sorted([form(left), form(right)], key=len)
        if right not in groups[left] and len(b) - len(a) <= max_edit_ratio * len(
            b
        ) >= levenshtein(a, b):
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return set(groups.values())


def collect_groups(grouped_df):
    groups = defaultdict(set)
    for scope, text, group in collect_rows(grouped_df):
        groups[scope, group].add(text)
    return {(scope, frozenset(texts)) for (scope, _), texts in groups.items()}


def test_join_key_skewed_on_both_sides_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 20)
    left = spark.range(400).selectExpr("if(id < 300, 0, id) AS key", "id AS a")
    right = spark.range(350).selectExpr("if(id < 200, 0, id) AS key", "id AS b")
    joined = collect_rows(
        joins.tiled_skew_join(left, right, ["key"]).selectExpr(
            "*", "spark_partition_id()"
        )
    )
    assert sorted(row[:3] for row in joined) == sorted(
        collect_rows(left.join(right, "key"))
    )
    assert max(Counter(row[3] for row in joined).values()) < 0.4 * len(joined)


def test_condensed_profiles_match_brute_force(spark, data_dir):
    counts = defaultdict(Counter)
    for *scope, statement, reply_count in run_sql(
        data_dir, profiles_sql.STATEMENT_COUNTS
    )[1]:
        counts[tuple(scope)][statement] = reply_count
    expected = []
    for fan_id, model_name, *_ in run_sql(data_dir, profiles_sql.MERGED_PROFILES)[1]:
        counts_by_field = [
            counts[fan_id, model_name, field] for field in PROFILE_FIELDS
        ]
        deduplicated = [
            sorted(
                max(sorted(group), key=statement_counts.get)
                for group in expected_near_duplicate_groups(
                    statement_counts, form=str.lower
                )
            )
            for statement_counts in counts_by_field
        ]
        texts = [
            ". ".join(statements) + "." if statements else "Not mentioned"
            for statements in deduplicated
        ]
        expected.append(
            (
                fan_id,
                model_name,
                *texts,
                sum(map(len, counts_by_field)),
                sum(map(len, deduplicated)),
            )
        )
    assert_same_rows(profiles.condensed_profiles_job(spark, data_dir), expected)


def find_closed_phrases(messages, min_stages=5, min_share=0.01):
    """Return the closed frequent phrases per cluster from ``(cluster, stage, text)`` rows.

    Counts n-grams by brute force, in order of increasing length.
    """
    cluster_sizes = Counter(cluster for cluster, _ in {row[:2] for row in messages})
    tokenized = [
        (row[:2], re.findall(r"\w+", (row[2] or "").lower())) for row in set(messages)
    ]
    candidates = [
        (stage, words, start)
        for stage, words in tokenized
        for start in range(len(words))
    ]
    frequent, length = {}, 1
    while candidates:
        length = length + 1
        occurrences_by_phrase = defaultdict(list)
        for stage, words, start in candidates:
            if start + length <= len(words):
                occurrences_by_phrase[tuple(words[start : start + length])].append(
                    (stage, words, start)
                )
        candidates = []
        for phrase, occurrences in occurrences_by_phrase.items():
            counts = Counter(
                cluster for cluster, _ in {occurrence[0] for occurrence in occurrences}
            )
            candidates += occurrences if counts.total() >= min_stages else []
            for cluster, count in counts.items():
                if (
                    count >= min_stages
                    and (share := count / cluster_sizes[cluster]) >= min_share
                ):
                    frequent[cluster, phrase] = (
                        count,
                        share,
                        share * cluster_sizes.total() / counts.total(),
                    )
    subsumed = {
        (cluster, subphrase)
        for (cluster, phrase), (count, *_) in frequent.items()
        for subphrase in (phrase[1:], phrase[:-1])
        if len(subphrase) > 1 and frequent[cluster, subphrase][0] == count
    }
    return [
        (c, " ".join(p), len(p), *frequent[c, p]) for c, p in frequent.keys() - subsumed
    ]


def test_frequent_phrases_match_brute_force(spark, data_dir):
    rows = run_sql(data_dir, segments_sql.CLUSTER_MESSAGES)[1]
    expected = find_closed_phrases(
        [(cluster, tuple(stage), text) for cluster, *stage, text in rows]
    )
    assert_same_rows(segments.cluster_frequent_phrases(spark, data_dir), expected)


def test_injected_phrases_of_any_length_are_mined_without_truncation(spark):
    rng = random.Random(0)
    vocabulary = [f"word{i}" for i in range(300)]
    rows, labels, cluster_messages = [], [], []
    for i in range(60):
        noise = " ".join(rng.choices("abc", k=14))
        injected_phrase = ", ".join(
            vocabulary[i % 3 : (300, 65, 17, 16, 4)[i % 5]]
        ).upper()
        for texts in (
            (noise, injected_phrase),
            ("ha " * (20 + i % 7), f"{injected_phrase} {noise}"),
            (None, None),
        ):
            rows.append(
                make_message(len(rows), f"fan{i}", said=texts[0], answered=texts[1])
            )
            cluster_messages += [(i % 2, i, text) for text in texts]
        labels.append((f"fan{i}", "m", 1, i % 2))
    labels = create_literal_df(
        spark, labels, "fan_id string, model_name string, stage int, cluster_id long"
    )
    expected = find_closed_phrases(cluster_messages, 2, 0.06)
    assert max(row[2] for row in expected) >= 300
    assert_same_rows(
        mine_frequent_phrases(make_df(spark, rows * 2), labels, 2, 0.06), expected
    )
