"""Arithmetic on timezone-naive timestamps.

Log timestamps have no time zone. ``timestamp_diff`` and ``date_trunc`` would convert them through
the session time zone and shift any in a daylight-saving gap, so this module uses intervals instead.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# The bucket origin precedes all real timestamps, because integer division truncates towards zero.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def count_full_periods(
    start: Column | str, end: Column | str, period: timedelta | Column
) -> Column:
    """Count the complete periods between two timestamps."""
    return F.call_function("div", _to_column(end) - _to_column(start), F.lit(period))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional units."""
    return count_full_periods(start, end, MICROSECOND) / (unit / MICROSECOND)


def epoch_micros(time: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return count_full_periods(F.expr(_EPOCH), time, MICROSECOND)


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + F.lit(MICROSECOND) * _to_column(micros)


def time_bucket(time: Column | str, width: timedelta | Column) -> Column:
    """Return the index of the fixed-width bucket that contains a timestamp."""
    return count_full_periods(F.expr(_ORIGIN), time, width)


def time_bucket_start(time: Column | str, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its bucket."""
    return F.expr(_ORIGIN) + F.lit(width) * time_bucket(time, width)


def get_max_timestamp(df: DataFrame, column: str) -> Column:
    """Eagerly compute a column's maximum timestamp and return it as a literal for scan pruning."""
    return F.lit(df.agg(F.max(column).cast("string")).first()[0]).cast("timestamp_ntz")
