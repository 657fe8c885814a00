"""End-to-end tests for the jobs, their rerun behaviour, and the CLI."""

import re
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from convolytics import cli
from convolytics.errors import InputError
from convolytics.jobs import (
    clustered_stages,
    conversation_features,
    full_analysis,
    refresh,
    stage_conversations,
)
from convolytics.jobs.full_analysis import PHASES, FullAnalysis
from convolytics.jobs.ingest import ExportLoader, ChatLogStore
from convolytics.learning.embeddings import HashingEncoder
from convolytics.plans import (
    log_sql,
    profiles_sql,
    segments,
    segments_sql,
    sessions_sql,
    stages_sql,
)
from convolytics.schemas import (
    CHAT_LOG,
    CLUSTERED_STAGES,
    MESSAGE_LOG,
    PAIR_KEY,
    STAGE_KEY,
)
from convolytics.sources.tables import load, read_csv, table_path
from tests.brute_force import assert_valid_clusters, make_word_encoder
from tests.building import make_df, make_message, stored
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql


def test_session_job_reports_dropped_row_counts(spark, tmp_path):
    rows = [
        make_message(1),
        make_message(2, None, None),
        make_message(3, " !"),
        make_message(4, model=None),
    ]
    log_path = stored(tmp_path / "log", [*rows, make_message(5, time=None)])
    drop_counts = conversation_features.run(spark, log_path, str(tmp_path / "out"))
    assert vars(drop_counts) == {
        "log_rows": 5,
        "invalid_fan_id": 2,
        "null_model": 1,
        "null_time": 1,
    }


def test_session_job_scans_log_twice(spark, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_read_table = conversation_features.read_table

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_with_row_count(*args):
        log_df = original_read_table(*args)
        return log_df.mapInArrow(count_rows, log_df.schema)

    monkeypatch.setattr(conversation_features, "read_table", read_with_row_count)
    log_path = stored(tmp_path / "log", [make_message(msg_id) for msg_id in range(10)])
    conversation_features.run(spark, log_path, str(tmp_path / "out"))
    assert rows_read.value == 20


def test_stage_job_raises_on_missing_features_table(spark, tmp_path):
    log_path = stored(tmp_path / "log", [make_message(1)])
    with pytest.raises(InputError, match="not found.*features"):
        stage_conversations.run(
            spark, log_path, str(tmp_path / "features"), str(tmp_path / "out")
        )


def test_stage_job_detects_legacy_schema_and_quarantines_invalid_timestamps(
    spark, tmp_path
):
    timestamps = ["2024-01-01T10:00:00", "soon", None]
    rows = [
        (i, "a", "m", timestamp, "hi", 0.0, 0, 0.0)
        for i, timestamp in enumerate(timestamps)
    ]
    log_path = stored(tmp_path / "log", rows, MESSAGE_LOG)
    quarantine_path = str(tmp_path / "quarantine")
    report = stage_conversations.run(
        spark, log_path, None, str(tmp_path / "out"), quarantine_path
    )
    assert report == stage_conversations.StageReport(
        "single_message", quarantined_rows=2
    )
    assert_same_rows(spark.read.parquet(quarantine_path), rows[1:])


def test_export_load_is_idempotent(spark, odd_dir, tmp_path):
    lines_df = load(spark, odd_dir, "chat_export_lines")
    loader = ExportLoader(spark, str(tmp_path))
    loader.load(lines_df)
    loader.load(lines_df)
    assert_matches_sql(loader.log.read(), odd_dir, log_sql.CHAT_EXPORT_INGEST)
    assert (
        loader.log.read().count() + loader.quarantine.read().count() == lines_df.count()
    )


def test_upsert_handles_out_of_order_and_duplicate_batches(spark, odd_dir, tmp_path):
    store = ChatLogStore(spark, str(tmp_path))
    store.create(load(spark, odd_dir, "chat_log"))
    for batch_no in (2, 1, 2):
        store.apply(
            load(spark, odd_dir, "chat_updates").where(f"batch_no = {batch_no}")
        )
    assert_matches_sql(store.read(), odd_dir, log_sql.CHAT_LOG_UPSERT)


@pytest.mark.parametrize("open_table", [refresh.session_table, refresh.stage_table])
def test_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, tmp_path, open_table
):
    log_df = load(spark, odd_dir, "chat_log")
    updates_df = load(spark, odd_dir, "chat_updates")
    refreshed, rebuilt = (open_table(spark, str(tmp_path / name)) for name in "ab")
    refreshed.build(log_df)
    assert refreshed.refresh(log_df, updates_df).count() > 0
    assert refreshed.refresh(log_df, updates_df).count() == 0
    rebuilt.build(
        make_df(spark, run_sql(odd_dir, log_sql.CHAT_LOG_UPSERT)[1], CHAT_LOG)
    )
    assert_same_rows(refreshed.table.read(), collect_rows(rebuilt.table.read()))


def test_stage_changes_are_independent_of_chunk_size(spark, odd_dir, tmp_path):
    log_df = load(spark, odd_dir, "chat_log")
    table = refresh.stage_table(spark, str(tmp_path), 7)
    table.build(log_df)
    changes_df = refresh.get_stages_to_embed(
        table.refresh(log_df, load(spark, odd_dir, "chat_updates"))
    )
    assert_matches_sql(changes_df, odd_dir, stages_sql.STAGE_TABLE_CHANGES)


def test_restart_runs_pending_phases_after_redo_or_failure(spark, odd_dir, tmp_path):
    def write_success_markers(phase):
        for name in full_analysis._OUTPUTS_BY_PHASE[phase]:
            (tmp_path / name).mkdir(exist_ok=True)
            (tmp_path / name / "_SUCCESS").touch()

    def make_pipeline(**overrides):
        pipeline = FullAnalysis(spark, odd_dir, str(tmp_path), encoder=HashingEncoder())
        vars(pipeline).update(
            {f"_{phase}": partial(write_success_markers, phase) for phase in PHASES},
            **overrides,
        )
        return pipeline

    assert make_pipeline().run() == list(PHASES)
    assert make_pipeline().run(stop_after="stages", redo="stages") == ["stages"]
    assert make_pipeline().run() == ["profiles", "clusters", "reports"]
    with pytest.raises(ZeroDivisionError):
        make_pipeline(_clusters=lambda: 1 / 0).run(redo="clusters")
    assert make_pipeline().run() == ["clusters", "reports"]
    (tmp_path / "playbook.md" / "_SUCCESS").unlink()
    assert make_pipeline().run() == ["reports"]
    assert make_pipeline().run() == []


@pytest.fixture(scope="module")
def analysis(spark, odd_dir, tmp_path_factory):
    """Return a full analysis that was stopped after the stages phase and then resumed."""
    output_dir = str(tmp_path_factory.mktemp("analysis"))
    assert FullAnalysis(spark, odd_dir, output_dir).run(stop_after="stages") == [
        "features",
        "stages",
    ]
    resumed = FullAnalysis(spark, odd_dir, output_dir)
    assert resumed.run() == ["profiles", "clusters", "reports"]
    assert resumed.run() == []
    return resumed


def test_full_analysis_outputs_match_reference_sql(analysis, odd_dir):
    expected = []
    for name, query in {
        "conversation_features": sessions_sql.CONVERSATION_FEATURES,
        "fan_profiles": profiles_sql.FAN_PROFILES,
        "stage_conversations": stages_sql.STAGE_CONVERSATIONS,
    }.items():
        assert_matches_sql(analysis.read(name), odd_dir, query)
        rows = run_sql(odd_dir, query)[1]
        expected.append((name, len(rows), len({row[1:3] for row in rows})))
    per_stage_tables = [
        "embeddings_without_profile",
        "embeddings_with_profile",
        "clustered_stages",
    ]
    expected += [(name, *expected[-1][1:]) for name in per_stage_tables]
    assert_same_rows(analysis.summary(), expected)


def test_clustering_phase_embeds_and_labels_every_stage(analysis, odd_dir):
    labelled_df = analysis.read("clustered_stages")
    unlabelled_df = labelled_df.drop("cluster_a", "cluster_b")
    assert_matches_sql(unlabelled_df, odd_dir, stages_sql.STAGE_CONVERSATIONS)
    stages_pdf = labelled_df.orderBy(*STAGE_KEY).toPandas()
    expected = [make_word_encoder(odd_dir)(text)[1] for text in stages_pdf.text]
    for method, name in {
        "a": "embeddings_without_profile",
        "b": "embeddings_with_profile",
    }.items():
        matrix = np.array([row[3] for row in sorted(collect_rows(analysis.read(name)))])
        np.testing.assert_allclose(matrix[:, :32], expected, atol=1e-6)
        assert_valid_clusters(matrix, stages_pdf[f"cluster_{method}"])


def test_full_analysis_writes_plot_data_and_reports(analysis):
    def read_output(name):
        return pd.read_parquet(Path(analysis.output_dir) / f"{name}.parquet")

    stages_pdf = analysis.read("clustered_stages").toPandas()
    assert len(read_output("elbow_curves")) == 20
    for name in ("coordinates_2d", "coordinates_3d"):
        assert len(read_output(name).dropna()) == 2 * len(stages_pdf)
    cluster_sizes = read_output("cluster_playbook").set_index("cluster_id").stage_count
    assert cluster_sizes.to_dict() == stages_pdf.cluster_a.value_counts().to_dict()
    assert read_output("cluster_value").pct_of_cluster_revenue.sum() == pytest.approx(
        100
    )
    for row in read_output("cluster_top_words").itertuples():
        text = " ".join(stages_pdf[stages_pdf.cluster_a == row.cluster_id].text).lower()
        assert re.findall(r"\w+", text).count(row.word) == row.word_count


def test_playbook_pages_match_report_values(spark, analysis, odd_dir):
    pages = {
        row[0]: row[2]
        for row in collect_rows(segments.cluster_playbook_pages(spark, odd_dir))
    }
    value_rows = run_sql(odd_dir, segments_sql.CLUSTER_VALUE_REPORT)[1]
    assert set(pages) == {row[0] for row in value_rows}
    for cluster, fans, revenue, *_ in value_rows:
        assert f"It earned {revenue:,.2f} from {fans} fans" in pages[cluster]
    for cluster, rank, word, count in run_sql(odd_dir, segments_sql.CLUSTER_TOP_WORDS)[
        1
    ]:
        assert re.findall("- `.*", pages[cluster])[rank - 1] == f"- `{word}` ({count})"

    (playbook_path,) = Path(analysis.output_dir).glob("playbook.md/part-*")
    assert re.findall(r"Number (\d)", playbook_path.read_text("utf-8")) == list("12345")


def test_chunked_stage_texts_get_same_cluster_labels(
    spark, analysis, odd_dir, tmp_path
):
    chunks_path = f"{tmp_path}/pieces.csv"
    scores_path = table_path(odd_dir, "pair_features")
    stage_conversations.run(spark, analysis.log_path, None, chunks_path, piece_chars=50)
    clustered_stages.run(
        spark, chunks_path, scores_path, str(tmp_path), analysis.encoder, max_k=1
    )
    labelled_df = read_csv(
        spark, f"{tmp_path}/{clustered_stages.LABELLED_STAGES_FILE}", CLUSTERED_STAGES
    )
    unchunked_df = analysis.read("clustered_stages").drop("text")
    assert labelled_df.count() > 2 * unchunked_df.count()
    assert_same_rows(labelled_df.drop("text").distinct(), collect_rows(unchunked_df))


def test_full_analysis_validates_inputs_before_running(spark, tmp_path):
    stored(tmp_path / "chat_log.parquet", [make_message(1)])
    with pytest.raises(InputError, match="pair_features"):
        FullAnalysis(spark, str(tmp_path), str(tmp_path / "out")).run()
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("experiment_arm_assignment", ["cluster_id", *PAIR_KEY]),
        ("hashed_stage_embeddings", STAGE_KEY),
        ("purchase_prediction_reasons", [*PAIR_KEY, "effect", "reason_rank"]),
        ("clustered_stages_job", STAGE_KEY),
    ],
)
def test_plan_outputs_have_unique_keys_and_no_nulls(spark, sample_dir, name, key):
    actual_pdf = cli.PLANS[name](spark, sample_dir).toPandas()
    assert (
        len(actual_pdf) > 500
        and not actual_pdf.duplicated(key).any()
        and actual_pdf.notna().all(axis=None)
    )


def test_catalogue_lists_every_plan():
    catalogue = (Path(__file__).parents[1] / "ANALYSES.md").read_text("utf-8")
    assert re.findall(r"\*\*`(\w+)`\*\*", catalogue) == list(cli.PLANS)


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    assert (
        cli.main(
            ["features", "--log", f"{tmp_path}/nowhere", "--output", str(tmp_path)]
        )
        == 1
    )
    assert "Input not found" in capsys.readouterr().err
