"""Merge and validate profiles, and find the pairs that need one."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolytics.functions import messages
from convolytics.functions.text import strip
from convolytics.functions.times import DAY, count_full_periods
from convolytics.operators.joins import lookup_join
from convolytics.operators.ordering import top_n_per_group, with_global_running_total
from convolytics.profiling.prompts import NOT_MENTIONED
from convolytics.profiling.replies import accepted, parse_replies
from convolytics.schemas import PAIR_KEY, PROFILE_FIELDS
from convolytics.sources.workspace import materialize

MIN_FIELD_CHARS = 10


def _is_invalid_field(field: str) -> Column:
    return F.col(field).isNull() | F.length(strip(field)).between(
        1, MIN_FIELD_CHARS - 1
    )


def is_valid() -> Column:
    """Check that every field is non-null and either blank or at least ``MIN_FIELD_CHARS`` long."""
    return ~reduce(or_, map(_is_invalid_field, PROFILE_FIELDS))


def invalid_field_names() -> Column:
    """Return the comma-separated names of a profile's invalid fields."""
    return F.concat_ws(
        ",", *[F.when(_is_invalid_field(field), field) for field in PROFILE_FIELDS]
    )


def split_sentences(field: str) -> Column:
    """Split a profile field into stripped sentences. Blanks are kept, so the array is never empty."""
    text = F.when(F.col(field) != NOT_MENTIONED, F.col(field)).otherwise("")
    return F.transform(F.split(text, "[.;]"), lambda sentence: strip(sentence))


def join_sentences(sentences: Column) -> Column:
    """Sort and join distinct sentences into a profile field, or ``NOT_MENTIONED`` if there are none."""
    text = F.concat(F.array_join(F.sort_array(sentences), ". "), F.lit("."))
    return F.when(F.size(sentences) > 0, text).otherwise(NOT_MENTIONED)


def merge_profiles(partials: DataFrame, count_col: str) -> DataFrame:
    """Merge partial profiles into one per pair, keeping each field's distinct sentences, sorted.

    A merged profile can be merged again with later ones. ``count_col`` holds the number of partial
    profiles, or the sum of that column if the input already has it. Sentences are deduplicated
    before the shuffle, so no task holds more than the final profile.
    """

    def tag_sentences(index: int, field: str) -> Column:
        tag = F.lit(index).alias("field")
        return F.transform(
            split_sentences(field), lambda text: F.struct(tag, text.alias("text"))
        )

    def merge_field(index: int) -> Column:
        text = F.col("sentence.text")
        is_field_sentence = (F.col("sentence.field") == index) & (text != "")
        return join_sentences(F.collect_set(F.when(is_field_sentence, text)))

    weight = F.col(count_col) if count_col in partials.columns else F.lit(1)
    all_sentences = F.concat(
        *[tag_sentences(i, field) for i, field in enumerate(PROFILE_FIELDS)]
    )
    exploded_sentences = F.posexplode(all_sentences).alias("i", "sentence")
    return (
        partials.select(*PAIR_KEY, weight.alias("weight"), exploded_sentences)
        .groupBy(*PAIR_KEY)
        .agg(
            *[merge_field(i).alias(field) for i, field in enumerate(PROFILE_FIELDS)],
            F.sum(F.when(F.col("i") == 0, F.col("weight"))).alias(count_col),
        )
        .withColumn("is_valid", is_valid())
    )


def build_profiles_from_replies(chunk_replies: DataFrame) -> DataFrame:
    """Build one profile for each pair with an accepted ``reply``. Expects one reply per chunk."""
    return merge_profiles(accepted(parse_replies(chunk_replies)), "chunks_used")


def get_valid_profiles(entries: DataFrame) -> DataFrame:
    """Return each pair's latest entry if it is valid, with no fallback to older valid entries."""
    latest = top_n_per_group(entries, PAIR_KEY, [F.desc("entry_id")], 1, "_rank").drop(
        "_rank"
    )
    return latest.filter(is_valid())


def pair_coverage(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each pair in the log with its ``turn_count``, flagged ``pending`` if it has no profile."""
    pairs = (
        log.filter(messages.has_pair_key())
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("turn_count"))
    )
    coverage = pairs.join(
        profiles.select(*PAIR_KEY, F.lit(False).alias("pending")), PAIR_KEY, "left"
    )
    return coverage.fillna({"pending": True})


def assign_batches(pending: DataFrame, batch_size: int = 50) -> DataFrame:
    """Order pairs by label and assign each a ``queue_position`` and ``batch_no``."""
    queued = with_global_running_total(
        pending, [messages.pair_label(), "fan_id"], "queue_position"
    )
    return queued.withColumn("batch_no", F.ceil(F.col("queue_position") / batch_size))


def find_stale_profiles(profiles: DataFrame, log: DataFrame) -> DataFrame:
    """Return the profiles whose pair has messages newer than the profile's ``saved_at``."""
    save_times = materialize(profiles.select(*PAIR_KEY, "entry_id", "saved_at"))
    return (
        lookup_join(log, save_times, PAIR_KEY)
        .filter(F.col("datetime") > F.col("saved_at"))
        .groupBy(*PAIR_KEY, "entry_id", "saved_at")
        .agg(F.count("*").alias("new_rows"), F.max("datetime").alias("last_time"))
        .withColumn("days_behind", count_full_periods("saved_at", "last_time", DAY))
    )
