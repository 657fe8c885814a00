"""Estimate how a pair's opening message affects time to purchase and time to churn.

Features use only what is known at the pair's first message. Later data would leak the outcome,
because a fan can only send many messages by staying active.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolytics.functions import messages
from convolytics.learning.hazards import estimate_hazard_ratios
from convolytics.operators import survival
from convolytics.operators.joins import lookup_join
from convolytics.operators.sessions import ACTIVE_WINDOW
from convolytics.schemas import PAIR_KEY, MESSAGE_ORDER
from convolytics.sources.workspace import stored

LONG_OPENER_CHARS = 60
NIGHT_END_HOUR = 6
_SATURDAY = 5


def _opening_features() -> dict[str, Column]:
    return {
        "fan_wrote": F.col("fan_message").isNotNull(),
        "opened_with_offer": messages.is_offer(),
        "opened_with_question": messages.concat_texts().contains("?"),
        "long_opener": F.length(messages.concat_texts()) >= LONG_OPENER_CHARS,
        "opened_at_night": F.hour("datetime") < NIGHT_END_HOUR,
        "opened_on_weekend": F.weekday("datetime") >= _SATURDAY,
    }


def build_opening_spells(
    clean_df: DataFrame, inactivity_threshold: timedelta = ACTIVE_WINDOW
) -> DataFrame:
    """Return one survival spell per pair and event, with features of the pair's first clean row.

    ``known_fan`` is true if the fan had a strictly earlier message with another account.
    """
    features = [feature.alias(name) for name, feature in _opening_features().items()]
    opener = F.min(F.struct(*MESSAGE_ORDER, *features)).alias("opener")
    pairs = clean_df.groupBy(*PAIR_KEY).agg(*survival.milestone_aggregates(), opener)
    pairs = stored(pairs.select("*", "opener.*").drop("opener", *MESSAGE_ORDER))
    first_seen = stored(
        pairs.groupBy("fan_id").agg(F.min("first_time").alias("arrival"))
    )
    known_fan = (F.col("arrival") < F.col("first_time")).alias("known_fan")
    spells = survival.spells_from_milestones(pairs, inactivity_threshold)
    return lookup_join(pairs, first_seen, ["fan_id"]).select(
        spells, *_opening_features(), known_fan
    )


def estimate_opening_effects(
    clean_df: DataFrame, inactivity_threshold: timedelta = ACTIVE_WINDOW
) -> DataFrame:
    """Estimate each opening feature's hazard ratio per ``event``, controlling for the others."""
    spells = stored(build_opening_spells(clean_df, inactivity_threshold))
    covariates = [*_opening_features(), "known_fan"]

    def estimate_for_event(event: str) -> DataFrame:
        ratios = estimate_hazard_ratios(
            spells.filter(F.col("event") == event), covariates
        )
        return ratios.select(F.lit(event).alias("event"), "*")

    return reduce(DataFrame.union, map(estimate_for_event, survival.SURVIVAL_EVENTS))
