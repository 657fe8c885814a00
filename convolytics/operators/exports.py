"""Parsing and validation of the platform's JSON Lines log exports."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolytics.functions.evaluation import with_pushdown_barrier
from convolytics.functions.parsing import (
    is_valid_json,
    parse_json_fields,
    json_type,
    is_json_object,
    parse_timestamp,
)
from convolytics.schemas import CHAT_LOG

ACCEPTED = "accepted"
VALIDATION_STATUSES = ["malformed", "missing_column", "bad_time", "bad_value", ACCEPTED]

_TEXT_OR_NULL = ["STRING", "VOID"]
_NUMBER_OR_NULL = ["BIGINT", "DECIMAL", "DOUBLE", "VOID"]
_ALLOWED_TYPES = {
    "msg_id": ["BIGINT"],
    "fan_id": _TEXT_OR_NULL,
    "model_name": _TEXT_OR_NULL,
    "fan_message": _TEXT_OR_NULL,
    "chatter_message": _TEXT_OR_NULL,
    "price": _NUMBER_OR_NULL,
    "purchased": ["BOOLEAN", "BIGINT", "VOID"],
    "revenue": _NUMBER_OR_NULL,
}


def _json_field(name: str) -> Column:
    return F.col(f"_members.{name}")


def _cast_json_field(name: str, data_type: str) -> Column:
    if name == "datetime":
        return parse_timestamp(_json_field(name).try_cast("string"))
    return _json_field(name).try_cast(data_type)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add the parsed log columns and a ``verdict``: the first failed check, or ``accepted``."""
    line = F.col("line")
    json_fields = with_pushdown_barrier(parse_json_fields(line, CHAT_LOG.names))
    parsed_df = lines_df.withColumn("_members", json_fields).withColumns(
        {
            field.name: _cast_json_field(field.name, field.dataType.simpleString())
            for field in CHAT_LOG
        }
    )
    has_missing_field = reduce(
        or_, [_json_field(name).isNull() for name in CHAT_LOG.names]
    )
    has_valid_types = reduce(
        and_,
        [json_type(_json_field(n)).isin(types) for n, types in _ALLOWED_TYPES.items()],
    )
    has_valid_purchased = F.coalesce(
        _cast_json_field("purchased", "bigint"), F.lit(0)
    ).isin(0, 1)
    status = (
        F.when(~(is_json_object(line) & is_valid_json(line)), "malformed")
        .when(has_missing_field, "missing_column")
        .when(F.col("datetime").isNull(), "bad_time")
        .when(~(has_valid_types & has_valid_purchased), "bad_value")
        .otherwise(ACCEPTED)
    )
    return parsed_df.withColumn("verdict", status).drop("_members")


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed log rows for lines that passed validation."""
    return validated_df.filter(F.col("verdict") == ACCEPTED).select(
        "line_id", *CHAT_LOG.names
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with the rejection reason."""
    rejected_df = validated_df.filter(F.col("verdict") != ACCEPTED)
    return rejected_df.select(
        "line_id", "file_name", "line", F.col("verdict").alias("reason")
    )


def audit_files(validated_df: DataFrame) -> DataFrame:
    """Count each file's lines, in total and by validation status."""
    status_counts = [
        F.count_if(F.col("verdict") == status).alias(status)
        for status in VALIDATION_STATUSES
    ]
    return validated_df.groupBy("file_name").agg(
        F.count("*").alias("line_count"), *status_counts
    )
