"""Test that tables round-trip in every format and that invalid inputs and unsafe writes raise."""

import json
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from convolytics.errors import InputError, OutputError
from convolytics.schemas import CHAT_LOG, DOUBLE, INT, LONG, TEXT, TIME, schema_of
from convolytics.sources import files, tables, workspace
from convolytics.sources.keyed_table import KeyedTable
from tests.building import time_at, make_df, make_message, stored
from tests.comparing import assert_same_rows
from tests.odd_tables import DST_GAP_TIME

NOTES_SCHEMA = schema_of(id=LONG, note=TEXT)
EDGE_CASE_TEXTS = [
    *(None, "", " ", " x ", "\t", "NULL", "nan", "\\N", "#x", "a,b", '"', '""', '"a"b'),
    *(
        "\\",
        '\\"',
        "\r",
        "\n",
        "a\r\nb",
        "x\r",
        "\x00",
        "\ufeffx",
        "\u2028",
        "\U0001f600",
    ),
    "long " * 300_000,
]


def test_csv_round_trip_is_exact(spark, tmp_path):
    schema = schema_of(first=TEXT, number=DOUBLE, time=TIME, last=TEXT)
    rows = [
        (text, 0.1 + 0.2, time_at(microseconds=1), text) for text in EDGE_CASE_TEXTS
    ]
    rows += [(None, None, None, None), ("x", math.inf, DST_GAP_TIME, "y")]
    tables.write_csv(make_df(spark, rows, schema), str(tmp_path))
    assert_same_rows(tables.read_csv(spark, str(tmp_path), schema), rows)


def test_external_csv_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_bytes(b'note,extra,time,id\r\n"a\nb",x,2024-01-01 01:00:00,1\r\n')
    result_df = tables.read_table(
        spark, str(path), schema_of(id=LONG, note=TEXT, time=TIME)
    )
    assert_same_rows(result_df, [(1, "a\nb", time_at(1))])


def test_json_lines_are_read_with_declared_schema(spark, tmp_path):
    path = tmp_path / "notes.jsonl"
    path.write_text(json.dumps({"note": None, "id": 1, "extra": 2}))
    assert_same_rows(tables.read_table(spark, str(path), NOTES_SCHEMA), [(1, None)])


@pytest.mark.parametrize("name", ["log.parquet", "log.csv", "log.jsonl"])
def test_read_table_casts_string_timestamps_and_integer_purchase_flags(
    spark, tmp_path, name
):
    declared_types = {field.name: field.dataType for field in CHAT_LOG}
    source_schema = schema_of(**declared_types | {"datetime": TEXT, "purchased": INT})
    rows = [make_message(i, time="2024-01-01 01:00:00", purchased=i) for i in (0, 1)]
    path = str(tmp_path / name)
    file_format = name.split(".")[1].removesuffix("l")
    make_df(spark, rows, source_schema).write.save(
        path, file_format, header=True, ignoreNullFields=False
    )
    expected = [make_message(i, time=time_at(1), purchased=bool(i)) for i in (0, 1)]
    assert_same_rows(tables.read_table(spark, path, CHAT_LOG), expected)


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(InputError, match="not found"):
        tables.load(spark, str(tmp_path), "chat_log")


def test_read_table_accepts_glob_patterns(spark, tmp_path):
    for day in (1, 2):
        stored(tmp_path / f"day-{day}.parquet", [make_message(day)])
    assert tables.read_table(spark, f"{tmp_path}/day-*.parquet", CHAT_LOG).count() == 2
    with pytest.raises(InputError, match="not found"):
        tables.read_table(spark, f"{tmp_path}/week-*.parquet", CHAT_LOG)


def test_unparseable_timestamp_raises(spark, tmp_path):
    path = stored(tmp_path / "times.parquet", [("soon",)], schema_of(time=TEXT))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        tables.read_table(spark, path, schema_of(time=TIME)).collect()


def test_missing_column_raises_in_every_format(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n1\n")
    (tmp_path / "a.json").write_text('{"id": 1}')
    stored(tmp_path / "a.parquet", [(1,)], schema_of(id=LONG))
    for path in tmp_path.iterdir():
        with pytest.raises(InputError, match="lacks required columns: note"):
            tables.read_table(spark, str(path), NOTES_SCHEMA)


def test_only_previous_outputs_are_overwritten(spark, tmp_path):
    tables.write_parquet(make_df(spark, [(1, "old")], NOTES_SCHEMA), str(tmp_path))
    new_df = make_df(spark, [(2, "new")], NOTES_SCHEMA)
    assert_same_rows(tables.write_parquet(new_df, str(tmp_path)), [(2, "new")])
    (tmp_path / "thesis.txt").write_text("precious")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(OutputError):
            tables.write_csv(new_df, str(path))
    assert (tmp_path / "thesis.txt").read_text() == "precious"


def test_external_table_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "input")
    notes_df = make_df(spark, [(1, "source data")], NOTES_SCHEMA)
    notes_df.write.parquet(path)
    with pytest.raises(OutputError):
        tables.write_parquet(notes_df.filter("false"), path)
    assert spark.read.parquet(path).count() == 1


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(InputError, match="at most 3"):
        tables.collect_bounded(spark.range(4), 3, "rows")


def make_fake_cluster_session(conf):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_scratch_path_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs://shared/work/"})
    assert workspace.new_scratch_path(session, "x").startswith(
        "hdfs://shared/work/convolytics/x-"
    )


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(OutputError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(make_fake_cluster_session({}))


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "notes"), NOTES_SCHEMA, ["id"], max_deltas=2
    )


def changes(spark, *rows):
    """Build a DataFrame of upserts, marking rows with a null note as deletes."""
    return make_df(spark, rows, NOTES_SCHEMA).withColumn(
        "_deleted", F.col("note").isNull()
    )


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, table):
    assert table.read().count() == 0
    expected = {}
    for step, (upserted_id, deleted_id) in enumerate(
        [(1, 2), (2, 3), (3, 1), (1, 2), (4, 9), (1, 4)]
    ):
        table.merge(changes(spark, (upserted_id, f"v{step}"), (deleted_id, None)))
        expected[upserted_id] = f"v{step}"
        expected.pop(deleted_id, None)
        assert_same_rows(table.read(), expected.items())
    assert table.version() == 6
    assert len(table.superseded_paths()) == 3
    assert_same_rows(table.read(as_of=2), [(1, "v0"), (2, "v1")])


def test_failed_merge_preserves_previous_version(spark, table):
    table.merge(changes(spark, (1, "safe")))
    failing_df = spark.range(4).selectExpr(
        "id", "if(id = 3, raise_error('boom'), 'x') AS note"
    )
    with pytest.raises(Exception, match="boom"):
        table.merge(failing_df)
    changes(spark, (1, "unmarked")).write.parquet(f"{table.path}/0000000002-delta-ff")
    assert_same_rows(table.read(), [(1, "safe")])
    table.merge(changes(spark, (2, "next")))
    assert_same_rows(table.read(), [(1, "safe"), (2, "next")])


def test_merge_onto_same_version_is_idempotent(spark, table):
    table.merge(changes(spark, (1, "a")))
    for _ in range(2):
        table.merge(
            table.read(1).withColumn("note", F.concat("note", F.lit("b"))), onto=1
        )
    assert table.version() == 2
    assert_same_rows(table.read(), [(1, "ab")])


def test_corrupt_table_raises_instead_of_reading_as_empty(spark, table):
    table.merge(changes(spark, (1, "a")))
    for part_file in Path(table.path).glob("*/part-*"):
        # Deliberately corrupt the data file.
        part_file.write_text("not parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()
    files.touch(spark, f"{table.path}/0000000002-full-ff/_COMMITTED")
    with pytest.raises(InputError, match="not found"):
        table.read()
    (Path(table.path) / "cache.json").write_text("{")
    with pytest.raises(InputError, match="not a readable keyed table"):
        table.read()
