"""Tests for incremental cluster label refresh and cluster reports. All chats are synthetic."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from convolytics.errors import InputError
from convolytics.functions import messages
from convolytics.jobs import cluster_reports
from convolytics.jobs.stored_clusters import ClusterStore
from convolytics.learning.embeddings import HashingEncoder
from convolytics.plans import stages_sql, vectors, vectors_sql
from convolytics.schemas import CHAT_UPDATES, PAIR_FEATURES, STAGE_LABELS
from convolytics.sources.tables import create_literal_df
from tests.brute_force import assert_valid_clusters
from tests.building import time_at, make_df, make_message, stored
from tests.comparing import assert_same_rows, collect_rows, run_sql


def test_refresh_labels_only_changed_stages_and_is_idempotent(spark, tmp_path):
    text_by_fan = {"kept": "tea", "moved": "cake", "changed": "tea", "removed": "tea"}
    log_df = make_df(
        spark,
        [
            make_message(i, fan, said=text)
            for i, (fan, text) in enumerate(text_by_fan.items())
        ],
    )
    update_rows = [
        make_message(1, "moved", time=time_at(5), said="cake"),
        make_message(2, "changed", said="cake cake tea"),
        make_message(3, "new", said="tea"),
    ]
    updates_df = make_df(
        spark, [(i, 1, *row) for i, row in enumerate(update_rows)], CHAT_UPDATES
    )
    scores_df = make_df(spark, [], PAIR_FEATURES)
    store = ClusterStore(spark, str(tmp_path), HashingEncoder())
    store.fit(log_df, scores_df, k=2)

    assert_same_rows(
        store.refresh(log_df, updates_df, scores_df).drop("model_name", "stage"),
        [
            ("kept", "kept", 0, 0, 0, 0),
            ("moved", "kept", 1, 1, 1, 1),
            ("changed", "changed", 0, 0, 1, 1),
            ("removed", "removed", 0, 0, None, None),
            ("new", "new", None, None, 0, 0),
        ],
    )
    (delta_path,) = Path(store.labelled.path).glob("*-delta-*")
    assert spark.read.parquet(str(delta_path)).count() == 3
    saved_rows = collect_rows(store.labelled.read())
    assert {
        row[3] for row in collect_rows(store.refresh(log_df, updates_df, scores_df))
    } == {"kept"}
    assert_same_rows(store.labelled.read(), saved_rows)

    with pytest.raises(InputError, match="model for width 64, not 8"):
        ClusterStore(spark, str(tmp_path), HashingEncoder(8)).refresh(
            log_df, updates_df, scores_df
        )
    for part_file in tmp_path.glob("cluster_model_b.parquet/part-*"):
        # Deliberately corrupt the saved model.
        part_file.write_text("not parquet")
    with pytest.raises(InputError, match="not a readable cluster model"):
        store.refresh(log_df, updates_df, scores_df)


def test_new_stages_have_null_labels_after_fit_on_empty_input(spark, tmp_path):
    log_df = make_df(spark, [])
    scores_df = make_df(spark, [], PAIR_FEATURES)
    store = ClusterStore(spark, str(tmp_path), HashingEncoder(4))
    store.fit(log_df, scores_df)
    actual_df = store.refresh(
        log_df, make_df(spark, [(1, 1, *make_message(1))], CHAT_UPDATES), scores_df
    )
    assert collect_rows(actual_df) == [("a", "m", 1, "new", None, None, None, None)]


def test_refresh_statuses_match_stage_table_changes(spark, odd_dir):
    status_by_change_type = {"insert": "new", "delete": "removed", "update": "changed"}
    changes = run_sql(odd_dir, stages_sql.STAGE_TABLE_CHANGES)[1]
    expected = [
        (*row[:3], status_by_change_type[row[3]])
        for row in changes
        if row[3] == "delete" or row[-1]
    ]
    actual = collect_rows(vectors.cluster_label_refresh(spark, odd_dir))
    assert_same_rows([row[:4] for row in actual if row[3] != "kept"], expected)
    assert all(
        row[4:6] == row[6:] != (None, None) for row in actual if row[3] == "kept"
    )


def test_cluster_metrics_match_hand_computed_values(spark, tmp_path):
    rows = [
        make_message(1, "a", time=time_at(9), price=10.0, purchased=True),
        make_message(2, "a", time=time_at(24 + 8), price=20.0, purchased=True),
        make_message(3, "b", time=time_at(9)),
        make_message(4, "c", time=time_at(48 + 23)),
    ]
    labels = [
        ("a", "m", 1, 9, 0),
        ("a", "m", 2, 9, 0),
        ("b", "m", 1, 9, 0),
        ("c", "m", 1, 9, 1),
    ]
    paths = stored(tmp_path / "log", rows), stored(
        tmp_path / "labels", labels, STAGE_LABELS
    )
    assert_same_rows(
        cluster_reports.run(spark, *paths, str(tmp_path), "cluster_b"),
        [
            ("a", "m", 1, 0, 2 / 3, 1, 1, 9, 0.5, 12.5, 15.0, 17.5),
            ("a", "m", 2, 0, 1 / 3, 0, 1, 9, 0.5, 12.5, 15.0, 17.5),
            ("b", "m", 1, 0, 2 / 3, 1, 1, 9, 0.5, 12.5, 15.0, 17.5),
            ("c", "m", 1, 1, 1.0, 1, 3, 23, 0.0, None, None, None),
        ],
    )
    row_counts = [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in cluster_reports.REPORT_FILES
    ]
    assert row_counts == [3, 3, 1]


def test_fitted_playbook_assigns_valid_clusters_to_all_stages(spark, odd_dir):
    embedding_rows = sorted(run_sql(odd_dir, vectors_sql.STAGE_TEXT_EMBEDDINGS)[1])
    actual = sorted(collect_rows(vectors.fitted_cluster_playbook_job(spark, odd_dir)))
    assert [row[:3] for row in actual] == [row[:3] for row in embedding_rows]
    assert_valid_clusters(
        np.array([row[-1] for row in embedding_rows]), [row[3] for row in actual]
    )
    cluster_sizes = Counter(row[3] for row in actual)
    stage_cluster_counts = Counter(row[2:4] for row in actual)
    assert [row[4] for row in actual] == pytest.approx(
        [stage_cluster_counts[r[2:4]] / cluster_sizes[r[3]] for r in actual]
    )


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1, 0.2, 0.3], 0.6),
        ([0.3, 0.2, 0.1], 0.6),
        ([1e-9], 1e-9),
        ([1.0, np.inf], np.inf),
    ],
)
def test_total_revenue_is_exact_and_order_independent(spark, amounts, total):
    revenue_df = create_literal_df(
        spark, [(amount,) for amount in amounts], "revenue double"
    ).coalesce(1)
    assert revenue_df.agg(messages.total_revenue()).first()[0] == total
