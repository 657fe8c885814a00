"""Parquet, CSV and JSON Lines table I/O. Reads always enforce a declared schema."""

import uuid
from collections.abc import Iterable, Sequence
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from convolytics import schemas
from convolytics.errors import InputError, OutputError
from convolytics.sources import files

# RFC 4180 quoting. An explicit line separator preserves carriage returns inside string values.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_CSV_ROWS_PER_FILE = 500_000
_OUTPUT_MARKER = "_CONVOLYTICS"
_TEMPORARY_DIR = "_temporary"


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``InputError`` if the path or glob pattern matches nothing."""
    if not files.path_exists(spark, path):
        raise InputError(f"Input not found: {path}")


def require_columns(
    actual: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``InputError`` if any required column is missing."""
    present = set(actual)
    missing = [name for name in required if name not in present]
    if missing:
        raise InputError(f"{source} lacks required columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types."""
    require_columns(df.columns, schema.names, source)
    return df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet and validate the file schema, since Spark reads missing columns as null."""
    require_input(spark, path)
    return conform_to_schema(spark.read.parquet(path), schema, path)


def _booleans_as_strings(schema: StructType) -> dict[str, DataType]:
    """Map boolean columns to strings, since only a cast parses both true/false and 1/0."""
    return {
        f.name: schemas.TEXT if f.dataType == schemas.BOOL else f.dataType
        for f in schema
    }


def read_csv(
    spark: SparkSession, path: str, schema: StructType, optional: Sequence[str] = ()
) -> DataFrame:
    """Read CSV by header name. An unquoted empty field is null; ``""`` is an empty string."""
    require_input(spark, path)
    # The default nullValue also turns quoted empty fields into null, so use a unique sentinel.
    options = {**_CSV_DIALECT, "multiLine": "true", "nullValue": uuid.uuid4().hex}
    header = spark.read.options(**options).csv(path).columns
    if header and header[-1].endswith("\r"):
        options["lineSep"] = "\r\n"
        header = spark.read.options(**options).csv(path).columns
    schema = StructType(
        [f for f in schema if f.name in header or f.name not in optional]
    )
    require_columns(header, schema.names, path)
    read_types = _booleans_as_strings(schema)
    file_schema = schemas.schema_of(
        **{name: read_types.get(name, schemas.TEXT) for name in header}
    )
    reader = spark.read.schema(file_schema).options(
        **options, mode="FAILFAST", enforceSchema="false"
    )
    return conform_to_schema(reader.csv(path), schema, path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines, failing on malformed records. A column is missing if no record has its key."""
    require_input(spark, path)
    keys_df = spark.read.text(path).select(F.json_object_keys("value").alias("keys"))
    key_presence = keys_df.agg(
        *[F.bool_or(F.array_contains("keys", name)) for name in schema.names]
    ).first()
    found_columns = [
        name
        for name, is_present in zip(schema.names, key_presence)
        if is_present is not False
    ]
    require_columns(found_columns, schema.names, path)
    reader = spark.read.schema(schemas.schema_of(**_booleans_as_strings(schema)))
    return conform_to_schema(reader.json(path, mode="FAILFAST"), schema, path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file or directory as CSV or JSON Lines based on its extension, otherwise as Parquet."""
    normalized_path = path.rstrip("/").lower()
    if normalized_path.endswith(".csv"):
        return read_csv(spark, path, schema)
    if normalized_path.endswith((".json", ".jsonl")):
        return read_json_lines(spark, path, schema)
    return read_parquet(spark, path, schema)


def read_with_fallback_schema(
    spark: SparkSession, path: str, schema: StructType, fallback: StructType
) -> DataFrame:
    """Read a table with ``schema``, retrying with ``fallback`` if required columns are missing."""
    try:
        return read_table(spark, path, schema)
    except InputError:
        with suppress(InputError):
            return read_table(spark, path, fallback)
        raise


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from a data directory."""
    return read_parquet(spark, table_path(data_dir, name), schemas.INPUT_TABLES[name])


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``OutputError`` unless the path is missing, empty or contains only previous output.

    This prevents a mistyped path from overwriting unrelated data.
    """
    names = files.list_names(spark, path)
    unexpected_names = [
        name for name in names if not name.startswith(("part-", "_", "."))
    ]
    is_previous_output = _OUTPUT_MARKER in names or _TEMPORARY_DIR in names
    if unexpected_names or (names and not is_previous_output):
        raise OutputError(
            f"Refusing to overwrite {path}: it holds more than an earlier output"
        )


def _overwrite(df: DataFrame, path: str, kind: str, **options) -> None:
    require_safe_to_overwrite(df.sparkSession, path)
    df.write.save(path, kind, "overwrite", **options)
    files.touch(df.sparkSession, f"{path}/{_OUTPUT_MARKER}")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write or overwrite a Parquet table and return a DataFrame that reads it back."""
    _overwrite(df, path, "parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, column: str, path: str) -> DataFrame:
    """Write a new Parquet table partitioned by ``column`` and return a DataFrame that reads it back."""
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write or overwrite a CSV directory that round-trips through ``read_csv``."""
    write_options = {
        "timestampNTZFormat": _CSV_TIME_FORMAT,
        "maxRecordsPerFile": _CSV_ROWS_PER_FILE,
    }
    _overwrite(df, path, "csv", **_CSV_DIALECT, **write_options)


def write_text(df: DataFrame, path: str) -> None:
    """Write or overwrite a directory of text files from a single-column DataFrame."""
    _overwrite(df, path, "text")


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small config table to the driver, raising ``InputError`` above ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise InputError(f"Expected at most {limit} {description}")
    return rows


def collect_distinct_values(df: DataFrame, column: str, limit: int = 10_000) -> list:
    """Collect the sorted distinct values of a column, such as batch or run numbers to iterate over."""
    rows = collect_bounded(df.select(column).distinct(), limit, f"values of {column}")
    return sorted(value for (value,) in rows)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it does not trigger a Spark job."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
