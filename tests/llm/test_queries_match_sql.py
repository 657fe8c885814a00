"""Tests that corpus queries with a SQL equivalent match DuckDB on sample and edge-case texts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from convolytics.llm import queries, queries_sql
from convolytics.sources.tables import table_path
from tests.comparing import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, replace_random_words, prose

CASES = [
    (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES),
    (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
]


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(replace_random_words(prose(n % 3, 90), n, n % 4) for n in range(20)),
    ]
    pq.write_table(
        make_corpus(spark, dict(enumerate(texts))).toArrow(),
        table_path(data_dir, "documents"),
    )
    # The benchmark items are synthetic test data.
    benchmark_items = [
        None,
        "?!",
        "One",
        "B, c",
        "ab " * 12,
        " ".join(prose(1, 30)),
        " ".join(prose(1, 11)),
    ]
    benchmark_table = pa.table(
        {"item_id": range(4, 4 + len(benchmark_items)), "text": benchmark_items}
    )
    pq.write_table(benchmark_table, table_path(data_dir, "benchmark"))
    return str(data_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize(
    ("query", "statement"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_query_matches_sql(spark, request, folder, query, statement):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, statement)
