"""Tests for URL filtering against brute-force matching. All URLs and credentials are synthetic."""

import random

import pytest

from convolytics.errors import InputError
from convolytics.llm import queries, queries_sql
from convolytics.llm.urls import MAX_TRIE_BYTES, filter_urls, build_rule_table
from convolytics.operators import joins
from convolytics.sources.tables import create_literal_df
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.llm import brute_force
from tests.llm.corpora import table, with_conflicting_columns

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "a.org/x",
        "://",
        "http://",
        "http://a.org",
        "http://A.ORG?x=/x/",
        "x://org#/x",
    ),
    *(
        "http://.org/x",
        "http://a..org//x",
        "http://É.org/É",
        "a://b://a.org/x",
        "http://org./x",
    ),
    "http://a.org/x\n/y",
    "http://" + "a." * 2_000 + "org" + "/x" * 50_000,
]


def make_pages_df(spark, urls):
    rows = [(page_id, url, None) for page_id, url in enumerate(urls)]
    df = with_conflicting_columns(table(spark, "pages", rows))
    return df.selectExpr("*", "1 AS rule", "2 AS path")


def make_rules_df(spark, rows):
    return create_literal_df(spark, rows, "host string, path string, verdict string")


@pytest.fixture(params=["trie", "broadcast joins", "shuffled joins"])
def trie_bytes(request, monkeypatch):
    if request.param == "shuffled joins":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    return MAX_TRIE_BYTES if request.param == "trie" else 0


def test_verdicts_match_brute_force(spark, trie_bytes):
    rng = random.Random(1)

    def make_host(max_labels):
        return ".".join(rng.choices(["a", "ba", "org"], k=rng.randint(1, max_labels)))

    def make_path(max_segments):
        return "".join(
            rng.choices(["/", "/x", "/xy", "/1"], k=rng.randint(0, max_segments))
        )

    rules = [
        (make_host(3), make_path(3), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    rules = [rule for rule in rules if rule[:2] != ("org", "")] + [
        ("", "/1/1", "block")
    ]
    urls = [
        f"https://{make_host(4)}{make_path(4)}?q=/x" for _ in range(1_500)
    ] + EDGE_CASE_URLS
    result_df = filter_urls(
        make_pages_df(spark, urls),
        make_rules_df(spark, rules),
        "block",
        False,
        trie_bytes,
    )
    expected = [
        (n, *brute_force.url_verdict(url, rules, "block")) for n, url in enumerate(urls)
    ]
    assert len({row[3] for row in expected}) > 50
    assert_same_rows(result_df, expected)


def test_ties_prefer_longer_host_then_block_verdict(spark, trie_bytes):
    rules_df = build_rule_table(
        spark, ["a.org/", "both.net/", "Org/xy/z"], ["org/xy", "both.net/"]
    )
    urls = [
        "http://a.org/xy",
        "http://a.org/xy/z",
        "http://both.net/",
        "http://borg/xy",
    ]
    result_df = filter_urls(
        make_pages_df(spark, urls), rules_df, max_trie_bytes=trie_bytes
    ).orderBy("page_id")
    expected = [
        ("a.org/", "allow"),
        ("org/xy/z", "allow"),
        ("both.net/", "block"),
        (None, "allow"),
    ]
    assert collect_rows(result_df.select("rule", "verdict")) == expected


def test_host_parsing_strips_credentials_ports_and_trailing_dots(spark):
    urls = [
        "http://me:pw@bad.test:8080/",
        "http://www.bad.test./",
        "http://bad.test@good.test/",
    ]
    result_df = filter_urls(
        make_pages_df(spark, urls), build_rule_table(spark, [], ["bad.test"])
    ).orderBy("page_id")
    expected = [
        ("bad.test", "block"),
        ("www.bad.test", "block"),
        ("good.test", "allow"),
    ]
    assert collect_rows(result_df.select("host", "verdict")) == expected


def test_handles_nulls_duplicates_and_empty_tables(spark, trie_bytes):
    rules_df = make_rules_df(
        spark, [(None, "/", "block"), ("org", "/", None), ("net", None, "block")] * 2
    )
    pages_df = table(
        spark, "pages", [(None, "x://a.net", None), (1, "x://a.org/", None)] * 2
    )
    expected = [
        (None, "a.net", "", "net", "block"),
        (1, "a.org", "/", None, "allow"),
    ] * 2
    assert_same_rows(
        filter_urls(pages_df, rules_df, max_trie_bytes=trie_bytes), expected
    )
    assert (
        filter_urls(pages_df.limit(0), rules_df, max_trie_bytes=trie_bytes).count() == 0
    )
    assert (
        filter_urls(pages_df, rules_df.limit(0)).filter("verdict = 'allow'").count()
        == 4
    )


def test_unknown_verdict_raises_input_error(spark):
    with pytest.raises(InputError):
        filter_urls(
            make_pages_df(spark, []), make_rules_df(spark, [("org", "/", "deny")])
        )


def test_query_matches_sql_without_shuffling_or_reading_html(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts_df, sample_dir, queries_sql.URL_VERDICTS)
    assert "Exchange" not in get_physical_plan(verdicts_df)
    assert "html" not in get_physical_plan(verdicts_df)
