"""Column expressions for chat log rows: validity checks, revenue aggregates and message text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from convolytics.functions.text import strip

# Markers that the platform writes into the log for an invalid fan id and a system notice.
JUNK_FAN_ID = "!"
NOTICE_MARKER = "System:"

MONEY_SCALE = 10_000
_MAX_EXACT_AMOUNT = 2**53 / MONEY_SCALE


def is_junk_fan() -> Column:
    """Check whether the fan id is the junk marker. ``contains`` skips the strip for most rows."""
    return F.col("fan_id").contains(JUNK_FAN_ID) & (strip("fan_id") == JUNK_FAN_ID)


def is_system_notice() -> Column:
    """Check whether the fan message is a platform-generated notice."""
    return F.col("fan_message").isNotNull() & F.col("fan_message").contains(
        NOTICE_MARKER
    )


def has_text() -> Column:
    """Check whether the fan or chatter message is non-null. An empty string counts as text."""
    return F.col("fan_message").isNotNull() | F.col("chatter_message").isNotNull()


def has_pair_key() -> Column:
    """Check whether both pair key columns are non-null."""
    return F.col("fan_id").isNotNull() & F.col("model_name").isNotNull()


def has_timeline_key() -> Column:
    """Check whether the pair key and timestamp are non-null."""
    return has_pair_key() & F.col("datetime").isNotNull()


def is_clean() -> Column:
    """Check whether the row has a valid pair key, timestamp and text and is not a system notice."""
    return has_timeline_key() & ~is_junk_fan() & ~is_system_notice() & has_text()


def is_offer() -> Column:
    """Check whether the row has a positive price, purchased or not.

    NaN is excluded explicitly because Spark orders it above every number.
    """
    return F.col("price").isNotNull() & (F.col("price") > 0) & ~F.isnan("price")


def is_purchase() -> Column:
    """Check whether the row is a purchased offer or a paid tip."""
    return F.col("purchased").eqNullSafe(True)


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(number, F.lit(None).cast("double"))


def or_zero(number: Column | str) -> Column:
    """Replace null and NaN with 0."""
    return F.coalesce(F.nanvl(number, F.lit(0.0)), F.lit(0.0))


def split_amount(amount: Column | str) -> tuple[Column, Column]:
    """Split an amount into fixed-point units (whole ten-thousandths) and a remainder."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    units = F.when(
        F.abs(amount) < _MAX_EXACT_AMOUNT, F.rint(amount * MONEY_SCALE)
    ).otherwise(0.0)
    return units, amount - units / MONEY_SCALE


def money_sum(amount: Column | str) -> Column:
    """Sum amounts, independently of row order for values with up to four decimal places.

    Amounts are summed as whole ten-thousandths, which is exact and far cheaper than a decimal
    type. Remainders are summed separately, so nothing is lost to rounding.
    """
    units, remainder = split_amount(amount)
    return F.sum(units) / MONEY_SCALE + F.sum(remainder)


def total_revenue() -> Column:
    """Sum revenue, net of refunds."""
    return money_sum(or_zero("revenue"))


def pair_label() -> Column:
    """Build the ``<fan_id>_<model_name>`` label. It is not unique, so never use it as a key."""
    return F.concat("fan_id", F.lit("_"), "model_name")


def concat_texts() -> Column:
    """Concatenate the fan and chatter messages with a space. The result is never null."""
    return F.concat_ws(" ", "fan_message", "chatter_message")


def merged_message() -> Column:
    """Concatenate the fan and chatter messages and strip surrounding whitespace."""
    return strip(concat_texts())
