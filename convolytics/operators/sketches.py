"""Per-account estimates from mergeable sketches, whose size does not grow with the log."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convolytics.functions.text import STOP_WORDS, is_content_word, words
from convolytics.functions.times import SECOND, elapsed
from convolytics.operators.cleaning import clean_timeline
from convolytics.operators.ordering import top_n_per_group, with_lag_values
from convolytics.operators.sessions import SESSION_GAP

_GAP_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
_WORDS_PER_MERGE = 500_000


def audience_counts(clean: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate daily and trailing 7-day distinct fans per account from daily HyperLogLog sketches.

    The standard error is about ``2 ** (-precision / 2)``.
    """
    # Hash the ids first, because the sketch ignores empty strings.
    daily = clean.groupBy("model_name", F.to_date("datetime").alias("log_day")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("fan_id"), precision).alias("fans"),
    )
    trailing_week = (
        Window.partitionBy("model_name")
        .orderBy(F.unix_date("log_day"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumns(
        {
            "fans_day": F.hll_sketch_estimate("fans"),
            "fans_7d": F.hll_sketch_estimate(
                F.hll_union_agg("fans").over(trailing_week)
            ),
        }
    ).drop("fans")


def gap_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate quantiles of the gaps between a pair's clean rows, to ``1 / accuracy`` in rank."""
    gap = elapsed(F.col("previous")[0], "datetime", SECOND)
    gaps = with_lag_values(clean_timeline(log), F.col("datetime")).filter(
        gap.isNotNull()
    )
    estimates = F.percentile_approx(gap, list(_GAP_QUANTILES.values()), accuracy)
    return gaps.groupBy("model_name").agg(
        F.count("*").alias("gap_count"),
        F.count_if(gap > SESSION_GAP.total_seconds()).alias("gaps_over_4h"),
        *[estimates[i].alias(name) for i, name in enumerate(_GAP_QUANTILES)],
    )


def _merge_summaries(summaries: list[pa.Table], counters: int) -> pa.Table:
    """Merge Misra-Gries summaries and prune to ``counters`` per account (Agarwal et al., 2012).

    ``seen`` counts a word's occurrences since it last entered the summary. Words are retained even
    when their ``credit`` reaches zero, so a summary stays full even without heavy hitters.
    """
    grouped = pa.concat_tables(summaries).group_by(
        ["model_name", "word"], use_threads=False
    )
    merged = grouped.aggregate([("seen", "sum"), ("credit", "sum")])
    accounts = (
        merged["model_name"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    order = np.lexsort((-merged["credit_sum"].to_numpy(), accounts))
    accounts = accounts[order]
    credit = merged["credit_sum"].to_numpy()[order]
    ranks = np.arange(len(order)) - np.searchsorted(accounts, accounts)
    decrements = np.bincount(accounts, credit * (ranks == counters)).astype(np.int64)
    keep_mask = ranks < counters
    top_words = merged.take(order[keep_mask]).select(["model_name", "word", "seen_sum"])
    return pa.table(
        [*top_words.columns, (credit - decrements[accounts])[keep_mask]],
        summaries[0].column_names,
    )


def _summarise_words(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Build one partition's summary for every account, buffering words and merging them in bulk."""
    summaries, buffered_rows = [], 0
    for batch in batches:
        ones = np.ones(len(batch), np.int64)
        summaries.append(
            pa.table(
                [*batch.columns, ones, ones], ["model_name", "word", "seen", "credit"]
            )
        )
        buffered_rows += len(batch)
        if buffered_rows >= max(_WORDS_PER_MERGE, len(summaries[0])):
            summaries = [_merge_summaries(summaries, counters)]
            buffered_rows = 0
    if summaries:
        yield from _merge_summaries(summaries, counters).drop_columns(
            "credit"
        ).to_batches()


def frequent_fan_words(
    clean: DataFrame,
    count: int = 10,
    stop_words: Sequence[str] = STOP_WORDS,
    counters: int = 1_000,
) -> DataFrame:
    """Estimate each account's most frequent fan words using bounded-size mergeable summaries.

    Counts are underestimated by at most ``1 / counters`` of the account's total word count.
    """
    tokens = clean.select("model_name", F.explode(words("fan_message")).alias("word"))
    summaries = tokens.filter(is_content_word(F.col("word"), stop_words)).mapInArrow(
        lambda batches: _summarise_words(batches, max(counters, count)),
        "model_name string, word string, seen long",
    )
    counts = summaries.groupBy("model_name", "word").agg(
        F.sum("seen").alias("est_count")
    )
    top_words = top_n_per_group(
        counts, ["model_name"], [F.desc("est_count"), "word"], count, "word_rank"
    )
    return top_words.select("model_name", "word_rank", "word", "est_count")
