"""Helpers for building small test inputs."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from convolytics import schemas
from convolytics.sources.tables import table_path

START = datetime(2024, 1, 1)


def time_at(hours=0.0, **kwargs):
    """Return the timestamp at the given offset from the start of 2024."""
    return START + timedelta(hours=hours, **kwargs)


def make_message(
    msg_id, fan="a", model="m", time=START, said="hi", answered=None, **purchase_fields
):
    """Build a chat log row; ``price``, ``purchased`` and ``revenue`` default to a free message."""
    purchase_fields = {
        "price": 0.0,
        "purchased": False,
        "revenue": 0.0,
        **purchase_fields,
    }
    return (msg_id, fan, model, time, said, answered, *purchase_fields.values())


def to_arrow_table(rows, schema):
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema=schemas.CHAT_LOG):
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def stored(path, rows, schema=schemas.CHAT_LOG):
    """Write rows as a Parquet file and return its path."""
    pq.write_table(to_arrow_table(rows, schema), path)
    return str(path)


def make_vector_df(spark, matrix):
    """Build one stage-1 vector per matrix row for a single account, with fan ids in row order."""
    rows = [(f"fan{i:06d}", "m", 1, list(vector)) for i, vector in enumerate(matrix)]
    return make_df(spark, rows, schemas.STAGE_VECTORS)


def read_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def _is_usable(vector):
    return len(vector) == 64 and np.isfinite(np.array(vector, float)).all()


def read_vectors(data_dir):
    """Return the sorted keys of the valid stage vectors and the feature matrix for each method."""
    vectors = {
        (row["fan_id"], row["model_name"], row["stage"]): row["embedding"]
        for row in read_rows(data_dir, "stage_vectors")
        if _is_usable(row["embedding"] or [])
    }
    scores = {
        (row["fan_id"], row["model_name"]): [
            row[name] for name in schemas.PROFILE_SCORES
        ]
        for row in read_rows(data_dir, "pair_features")
    }
    keys = sorted(vectors)
    embeddings = np.array([vectors[key] for key in keys])
    profile_features = np.nan_to_num(
        np.array([scores.get(key[:2], [0, 0]) for key in keys], float)
    )
    return keys, {"a": embeddings, "b": np.hstack([embeddings, profile_features])}
