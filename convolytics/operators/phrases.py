"""Frequent phrase mining: n-grams of any length that occur in many stages of a cluster.

Each pass extends the maximum phrase length by up to a factor of four. A start position remains a
candidate only while its phrase is frequent (a rare phrase has no frequent extension) and has more
than one left context (otherwise a longer phrase subsumes it and all its extensions). As a result, a
templated message of any length is soon tracked from its first word only.

Short phrases start at nearly every position, and most are rare. They are first counted in hash
buckets (Park, Chen and Yu, 1995), which gives an upper bound, and only those in frequent buckets
are counted exactly. Messages are partitioned by stage so that per-stage deduplication of phrases
needs no shuffle.
"""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convolytics.functions.text import words
from convolytics.operators.joins import (
    broadcast_if_small,
    lookup_join,
    estimate_row_weight,
)
from convolytics.operators.stages import with_clusters
from convolytics.sources.workspace import materialize, stored

MIN_STAGES = 5
MIN_SHARE = 0.01

_LENGTH_GROWTH_FACTOR = 4
# Up to this length, exploding every occurrence is cheaper than shuffling to group duplicates first.
_MAX_SHORT_PHRASE_WORDS = 16
_WORDS_PER_TASK = 1_000_000
# Stages with more words than this are not repartitioned by stage, to avoid skew.
_GIANT_STAGE_WORDS = 250_000
# Target mean bucket count per phrase length, as a fraction of the frequency threshold.
_BUCKET_LOAD_FACTOR = 1 / 16


def _first_words(phrase: Column | str, count: Column | int) -> Column:
    return F.call_function("substring_index", phrase, F.lit(" "), F.lit(count))


def _distinct_messages(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each stage's distinct messages as ``text`` and ``length``, null if under two words."""
    stage_ids = F.struct(
        "cluster_id", F.monotonically_increasing_id().alias("stage_id")
    )
    rows = with_clusters(log, materialize(labels.withColumn("cluster_id", stage_ids)))
    tokens = F.explode(F.array(words("fan_message"), words("chatter_message"))).alias(
        "words"
    )
    tokenized = rows.filter(F.col("cluster_id").isNotNull()).select(
        "cluster_id.*", tokens
    )
    multiword = F.when(F.size("words") >= 2, F.col("words"))
    tokenized = tokenized.withColumns(
        {"text": F.array_join(multiword, " "), "length": F.array_size(multiword)}
    )
    return stored(tokenized.drop("words").distinct())


def _phrase_at_position(count: Column | int) -> Column:
    return F.array_join(F.slice("words", F.col("at"), count), " ")


def _bound_aggregates() -> list[Column]:
    return [F.min("low").alias("low"), F.max("high").alias("high")]


def _find_candidate_starts(
    messages: DataFrame, known: int, prefixes: Mapping[int, DataFrame]
) -> DataFrame:
    """Return positions with over ``known`` words left that match ``prefixes`` at every length.

    Aggregated over a phrase's occurrences, ``low`` and ``high`` differ if the phrase starts a
    message or is preceded by different words.
    """
    positions = F.explode(F.sequence(F.lit(1), F.size("words") - known))
    starts = messages.filter(F.col("length") > known).withColumn(
        "words", F.split("text", " ")
    )
    starts = starts.select("cluster_id", "stage_id", "words", positions.alias("at"))
    for length, phrases in prefixes.items():
        candidates = starts.withColumn("phrase", _phrase_at_position(length))
        starts = lookup_join(
            candidates, phrases, ["phrase"], "left_semi", estimate_row_weight(phrases)
        )
    prev_hash = F.xxhash64(F.get("words", F.col("at") - 2))
    is_first = F.col("at") == 1
    return starts.drop("phrase").withColumns(
        {
            "low": F.when(is_first, 0).otherwise(prev_hash),
            "high": F.when(is_first, 1).otherwise(prev_hash),
        }
    )


def _explode_phrases(
    starts: DataFrame, known: int, max_words: int, buckets: int
) -> DataFrame:
    """Emit each ``phrase`` of ``known + 1`` to ``max_words`` words, with its hash ``bucket``."""
    longest = F.least(F.size("words") - F.col("at") + 1, F.lit(max_words))
    return (
        starts.withColumn(
            "phrase_words", F.explode(F.sequence(F.lit(known + 1), longest))
        )
        .withColumn("phrase", _phrase_at_position(F.col("phrase_words")))
        .withColumn("bucket", F.pmod(F.xxhash64("phrase"), buckets))
        .drop("words", "at")
    )


def _count_short_phrases(
    subsets: list[DataFrame], frequent_buckets: DataFrame
) -> DataFrame:
    """Count stages per cluster and phrase in the given buckets. Subsets must not share a stage."""
    phrase_key = ["cluster_id", "phrase", "phrase_words"]
    deduplicated = [
        lookup_join(occurrences, frequent_buckets, ["bucket"])
        .groupBy(*phrase_key, "stage_id")
        .agg(*_bound_aggregates())
        for occurrences in subsets
    ]
    stage_count = F.count("*").alias("stage_count")
    return (
        reduce(DataFrame.union, deduplicated)
        .groupBy(*phrase_key)
        .agg(stage_count, *_bound_aggregates())
    )


def _count_long_phrases(starts: DataFrame, known: int, max_words: int) -> DataFrame:
    """Count stages per cluster and phrase, for phrases of ``known + 1`` to ``max_words`` words."""
    windows = starts.withColumn("window", _phrase_at_position(max_words))
    bounds = _bound_aggregates()
    windows = windows.groupBy("cluster_id", "stage_id", "window").agg(*bounds)

    # In sorted order, a word window contributes only the prefixes it does not share with the
    # previous one in its stage. Counts are then additive, so equal windows merge before exploding.
    by_prefix = Window.partitionBy(
        "stage_id", _first_words("window", known + 1)
    ).orderBy("window")
    windows = windows.withColumn("previous", F.lag("window").over(by_prefix))
    matches = F.zip_with(F.split("window", " "), F.split("previous", " "), F.equal_null)
    prefix_length = F.coalesce(
        F.array_position(matches, False).cast("int") - 1, F.lit(known)
    )
    merged = windows.groupBy("cluster_id", "window", prefix_length.alias("shared")).agg(
        F.count("*").alias("stage_count"), *bounds
    )
    lengths = F.sequence(F.col("shared") + 1, F.size(F.split("window", " ")))
    phrase = _first_words("window", F.col("phrase_words")).alias("phrase")
    return (
        merged.withColumn("phrase_words", F.explode(lengths))
        .groupBy("cluster_id", phrase, "phrase_words")
        .agg(F.sum("stage_count").alias("stage_count"), *bounds)
    )


def _drop_subsumed_phrases(phrases: DataFrame, text: Column) -> DataFrame:
    """Drop phrases whose ``text`` is a prefix of a longer phrase's with the same stage count."""
    by_prefix = Window.partitionBy("cluster_id", "stage_count", _first_words(text, 2))
    next_text = F.lead(text).over(by_prefix.orderBy(text))
    is_covered = F.startswith(next_text, F.concat(text, F.lit(" "))).eqNullSafe(True)
    return (
        phrases.withColumn("is_covered", is_covered)
        .filter("NOT is_covered")
        .drop("is_covered")
    )


def mine_frequent_phrases(
    log: DataFrame,
    labels: DataFrame,
    min_stages: int = MIN_STAGES,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Return each cluster's phrases of two or more words that occur in enough of its stages.

    Only closed phrases are returned: a phrase is dropped if a longer one containing it occurs in
    as many stages. ``lift`` is its ``share`` of the cluster's stages divided by its share of all
    stages.
    """
    messages = _distinct_messages(log, labels)
    stages = stored(
        messages.groupBy("cluster_id", "stage_id").agg(F.sum("length").alias("words"))
    )
    total_stages, total_words = stages.agg(
        F.count("*"), F.zeroifnull(F.sum("words"))
    ).first()
    cluster_sizes = materialize(
        stages.groupBy("cluster_id").agg(F.count("*").alias("size"))
    )
    cluster_sizes, by_phrase = broadcast_if_small(cluster_sizes), Window.partitionBy(
        "phrase"
    )
    share = F.col("stage_count") / F.col("size")
    metrics = {
        "share": share,
        "lift": share / (F.sum("stage_count").over(by_phrase) / F.lit(total_stages)),
        "is_varied": F.min("low").over(by_phrase) != F.max("high").over(by_phrase),
    }
    is_frequent = (F.col("stage_count") >= min_stages) & (share >= min_share)

    skewed_stages = stages.filter(F.col("words") > _GIANT_STAGE_WORDS).select(
        "stage_id"
    )
    num_partitions = max(
        total_words // _WORDS_PER_TASK, log.sparkSession.sparkContext.defaultParallelism
    )
    colocated = lookup_join(
        messages, skewed_stages, ["stage_id"], "left_anti"
    ).repartition(num_partitions, "stage_id")
    skewed = lookup_join(messages, skewed_stages, ["stage_id"], "left_semi")
    subsets = [colocated] if skewed_stages.isEmpty() else [colocated, skewed]
    buckets = math.ceil(
        (total_words + 1)
        / max(min_stages, min_share * total_stages, 1)
        / _BUCKET_LOAD_FACTOR
    )

    def count_stages(
        known: int, max_words: int, prefixes: Mapping[int, DataFrame]
    ) -> DataFrame:
        if max_words > _MAX_SHORT_PHRASE_WORDS:
            return _count_long_phrases(
                _find_candidate_starts(messages, known, prefixes), known, max_words
            )
        all_phrases, *subset_phrases = (
            _explode_phrases(
                _find_candidate_starts(df, known, prefixes), known, max_words, buckets
            )
            for df in (messages, *subsets)
        )
        upper_bounds = all_phrases.groupBy("cluster_id", "bucket").agg(
            F.count("*").alias("stage_count")
        )
        frequent_buckets = (
            upper_bounds.join(cluster_sizes, "cluster_id")
            .filter(is_frequent)
            .select("bucket")
            .distinct()
        )
        return _count_short_phrases(subset_phrases, stored(frequent_buckets))

    known, max_words, prefixes, results = 1, 2, {}, []
    while True:
        counts = count_stages(known, max_words, prefixes).join(
            cluster_sizes, "cluster_id"
        )
        results.append(stored(counts.withColumns(metrics).filter(is_frequent)))
        extendable = results[-1].filter(
            F.col("is_varied") & (F.col("phrase_words") == max_words)
        )
        if extendable.isEmpty():
            break
        prefixes[max_words] = extendable.select("phrase")
        known, max_words = max_words, max_words * min(max_words, _LENGTH_GROWTH_FACTOR)

    right_closed = _drop_subsumed_phrases(
        reduce(DataFrame.union, results), F.col("phrase")
    )
    closed = _drop_subsumed_phrases(
        right_closed.filter("is_varied"), F.reverse("phrase")
    )
    return closed.select(
        "cluster_id", "phrase", "phrase_words", "stage_count", "share", "lift"
    )
