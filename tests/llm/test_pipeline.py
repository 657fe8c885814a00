"""Tests for pipeline stages on synthetic cases, an end-to-end run on the sample, and empty inputs."""

import pytest

import corpus_pipeline
from convolytics.llm import queries
from convolytics.llm.inputs import CORPUS_TABLES, load
from convolytics.sources.tables import table_path
from tests.building import read_rows
from tests.comparing import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    prose,
    table,
)


def write_data_dir(spark, data_dir, **rows_by_table):
    for name in CORPUS_TABLES:
        table(spark, name, rows_by_table.get(name, [])).write.parquet(
            table_path(data_dir, name)
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return write_data_dir(spark, tmp_path_factory.mktemp("nothing"))


def test_each_stage_removes_only_its_targeted_content(spark, tmp_path):
    # The spam text, toxic word and benchmark item are synthetic test data.
    texts = {i: " ".join(prose(i, 120)) for i in range(100)}
    texts |= {i: "BUY!!! $$$ " * (9 + i) for i in range(10)}
    texts |= {i: texts[i] + " grubwit" for i in range(10, 25)}
    labels = [(i, int(i >= 10), int(10 <= i < 25)) for i in range(1, 100) if i != 10]
    passage = " ".join(prose(500, 55))
    benchmark_item = " ".join(prose(501, 12))
    texts |= {
        100: texts[30],
        101: replace_random_words(prose(31, 120), 0, 1),
        102: None,
    }
    texts |= {
        40: f"{texts[40]}.{passage}",
        41: f"{texts[41]};{passage}",
        50: f"{benchmark_item} {texts[50]}",
    }
    data_dir = write_data_dir(
        spark, tmp_path, labels=labels, benchmark=[("1", benchmark_item)]
    )

    docs_df = make_corpus(spark, texts, (60, texts[60]), (None, "no id"))
    snapshots = [texts]
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        snapshots.append(dict(collect_rows(docs_df.select("doc_id", "text"))))
        assert docs_df.dtypes == input_dtypes
        assert docs_df.count() == len(snapshots[-1]) + (name == "quality_classifier")

    dropped_ids = [
        set(before) - set(after) for before, after in zip(snapshots, snapshots[1:])
    ]
    assert dropped_ids[:4] == [{*range(25), 102}, {100, 101}, set(), {50}]
    assert snapshots[3].items() - snapshots[2].items() == {
        (41, texts[41].removesuffix(passage))
    }
    assert (
        0.3 < len(snapshots[5]) / len(snapshots[4]) < 0.7
        and snapshots[5].items() < snapshots[4].items()
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:4]])
def test_intermediate_stages_preserve_texts_without_words(spark, nothing, stage):
    docs_df = make_corpus(spark, dict(enumerate(EDGE_CASE_TEXTS[:3])))
    assert sorted(collect_rows(stage(spark, docs_df, nothing))) == sorted(
        collect_rows(docs_df)
    )


def test_stages_do_not_truncate_very_long_texts(spark, nothing):
    texts = {doc_id: " ".join(prose(doc_id, 20_000)) for doc_id in range(8)}
    for name, stage in corpus_pipeline.STAGES:
        output_texts = dict(
            collect_rows(
                stage(spark, make_corpus(spark, texts), nothing).select(
                    "doc_id", "text"
                )
            )
        )
        assert output_texts and output_texts.items() <= texts.items()
        assert output_texts == texts or name == "source_mixing"


def test_pipeline_filters_deduplicates_and_decontaminates_sample(spark, sample_dir):
    result_df = corpus_pipeline.run(spark, sample_dir)
    assert result_df.dtypes == load(spark, sample_dir, "documents").dtypes
    assert result_df.filter("n_chars != length(text)").isEmpty()
    texts = dict(collect_rows(result_df.select("doc_id", "text")))
    low_quality_ids = {
        row["doc_id"] for row in read_rows(sample_dir, "labels") if not row["quality"]
    }
    benchmark_items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    assert len(texts) > 250 and not low_quality_ids & set(texts)
    assert not brute_force.find_jaccard_pairs(texts, 5, 0.8)[1]
    assert not any(
        hit
        for _, hit, _ in brute_force.contamination(texts, benchmark_items, 10).values()
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.near_duplicate_classes,
        queries.source_mixture,
        queries.benchmark_contamination,
        queries.repeated_passages,
        queries.url_verdicts,
        queries.license_notices,
        queries.document_quality,
        queries.document_languages,
        queries.nearest_embeddings,
        queries.document_perplexity,
        queries.page_articles,
    ],
)
def test_empty_tables_produce_empty_results(spark, nothing, query):
    assert collect_rows(query(spark, nothing)) == []
