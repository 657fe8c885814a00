"""Strict parsing of JSON and timestamp strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from convolytics.schemas import schema_of

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def is_valid_json(text: Column) -> Column:
    """Check whether a string is exactly one JSON value.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the string
    is parsed as the first element of an array whose second element must be a sentinel. The sentinel
    is the string's own hash, so the input cannot spoof it.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    return F.get(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(sentinel)


def is_json_object(text: Column) -> Column:
    """Check whether a JSON string is an object."""
    return text.rlike(r"\A[ \t\r\n]*\{")


def parse_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields of a JSON object into a struct of variants.

    A missing field is SQL null, while a JSON null is a variant of type ``VOID``. For duplicate
    keys, the last value is kept.
    """
    return F.from_json(
        text,
        schema_of(**dict.fromkeys(field_names, VariantType())),
        _STRICT_JSON_OPTIONS,
    )


def json_type(variant: Column) -> Column:
    """Return a variant's type name.

    This is ``STRING``, ``BIGINT``, ``DECIMAL``, ``DOUBLE``, ``BOOLEAN``, ``VOID`` or a nested type.
    """
    return F.substring_index(F.schema_of_variant(variant), "(", 1)


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid.

    A ``T`` separator and fractional seconds are also accepted.
    """
    return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))
