import os
import re

import pyarrow.parquet as pq
import pytest

from convolytics.operators import blocks
from convolytics.schemas import INPUT_TABLES
from convolytics.session import build_session
from convolytics.sources.tables import table_path
from tests import odd_tables
from tests.building import to_arrow_table
from tests.comparing import get_physical_plan

SETTINGS_TABLES = (
    "cluster_anchors",
    "search_requests",
    "word_vectors",
    "prompt_templates",
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
            # Use a time zone with DST; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def _write_data_dir(output_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, INPUT_TABLES[name]), table_path(output_dir, name)
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return _write_data_dir(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {
        name: rows if name in SETTINGS_TABLES else []
        for name, rows in odd_tables.build().items()
    }
    return _write_data_dir(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the minimum block size so that even small groups count as oversized and are split."""
    monkeypatch.setattr(blocks, "MIN_BLOCK_ROWS", 1)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def broadcast_keys(spark, monkeypatch):
    """Gathers the key columns of the broadcast joins in all that a test writes or checkpoints."""
    keys, df_class = set(), type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint

    def record_keys(df):
        for key_list in re.findall(
            r"BroadcastHashJoin \[(.*?)\]", get_physical_plan(df)
        ):
            keys.update(re.findall(r"(\w+)#", key_list))
        return df

    monkeypatch.setattr(
        df_class, "write", property(lambda self: original_write(record_keys(self)))
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda self: original_checkpoint(record_keys(self))
    )
    return keys
