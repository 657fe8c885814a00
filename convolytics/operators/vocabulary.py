"""Word frequency analysis: top and distinctive words per cluster, and purchase lift per word."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convolytics.functions import messages
from convolytics.functions.text import STOP_WORDS, is_content_word, words
from convolytics.operators.cleaning import clean_timeline
from convolytics.operators.ordering import top_n_per_group, with_lag_values
from convolytics.operators.sessions import SESSION_GAP
from convolytics.operators.stages import with_clusters
from convolytics.sources.workspace import materialize


def cluster_texts(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``cluster_id`` and ``text`` for every log row whose stage is assigned to a cluster."""
    texts = with_clusters(log, labels).select(
        "cluster_id", messages.concat_texts().alias("text")
    )
    return texts.filter(F.col("cluster_id").isNotNull())


def _word_counts(texts: DataFrame) -> DataFrame:
    occurrences = texts.select("cluster_id", F.explode(words("text")).alias("word"))
    return occurrences.groupBy("cluster_id", "word").agg(
        F.count("*").alias("word_count")
    )


def top_words(
    texts: DataFrame, count: int = 10, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return the most frequent content words in each cluster."""
    counts = _word_counts(texts).filter(is_content_word(F.col("word"), stop_words))
    ranked = top_n_per_group(
        counts, ["cluster_id"], [F.desc("word_count"), "word"], count, "word_rank"
    )
    return ranked.select("cluster_id", "word_rank", "word", "word_count")


def distinctive_words(
    texts: DataFrame, count: int = 10, smoothing: int = 20
) -> DataFrame:
    """Return each cluster's top words, ranked by the cluster's share of their total occurrences.

    ``smoothing`` is added to the denominator so that rare words do not dominate the ranking.
    """
    scored = (
        _word_counts(texts)
        .withColumn("total_count", F.sum("word_count").over(Window.partitionBy("word")))
        .withColumn("score", F.col("word_count") / (F.col("total_count") + smoothing))
    )
    ranked = top_n_per_group(
        scored, ["cluster_id"], [F.desc("score"), "word"], count, "word_rank"
    )
    return ranked.select(
        "cluster_id", "word_rank", "word", "word_count", "total_count", "score"
    )


def trigger_words(
    log: DataFrame,
    min_offers: int = 10,
    stop_words: Sequence[str] = STOP_WORDS,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Compute conversion rate and lift for each word in an offer or its preceding message."""
    timeline = clean_timeline(
        log,
        messages.concat_texts().alias("text"),
        messages.is_offer().alias("offer"),
        messages.is_purchase().alias("bought"),
        keep_copies=False,
    )
    previous = F.col("previous")[0]
    previous_text = F.when(
        F.col("datetime") <= previous["datetime"] + F.lit(gap), previous["text"]
    )
    offers = materialize(
        with_lag_values(timeline, F.struct("datetime", "text"))
        .filter("offer")
        .select("bought", F.concat_ws(" ", previous_text, "text").alias("text"))
    )
    base_rate = offers.agg(F.avg(F.col("bought").cast("int"))).scalar()
    conversion_rate = F.col("bought_count") / F.col("offer_count")
    return (
        offers.select(
            "bought", F.explode(F.array_distinct(words("text"))).alias("word")
        )
        .filter(is_content_word(F.col("word"), stop_words))
        .groupBy("word")
        .agg(
            F.count("*").alias("offer_count"),
            F.count_if("bought").alias("bought_count"),
        )
        .filter(F.col("offer_count") >= min_offers)
        .withColumns(
            {
                "conversion_rate": conversion_rate,
                "lift": F.try_divide(conversion_rate, base_rate),
            }
        )
    )
