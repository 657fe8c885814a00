"""Incremental profiling of a changing log, calling the LLM only for uncached text."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convolytics.operators.joins import lookup_join, estimate_row_weight
from convolytics.operators.ordering import top_n_per_group
from convolytics.profiling import profiles, transcripts
from convolytics.profiling.chunking import content_defined_chunks
from convolytics.profiling.dispatch import request_key, send_pending_chunks
from convolytics.profiling.inference import Backend, CallPolicy
from convolytics.profiling.journal import CallJournal
from convolytics.profiling.prompts import DEFAULT_PROMPT, Prompt
from convolytics.profiling.store import ProfileStore, as_entries
from convolytics.schemas import CHUNK_KEY
from convolytics.sources.tables import write_parquet
from convolytics.sources.workspace import materialize, new_scratch_path

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CachedRunReport:
    """LLM usage and cache savings for one run. Token counts are estimates for whole requests.

    ``chunks`` lists every current chunk with its ``reply`` and a ``was_sent`` flag.
    """

    run_no: int
    profiles: int
    calls: int
    failed_calls: int
    input_tokens: int
    billed_tokens: int
    sent_chunks: int
    sent_tokens: int
    reused_chunks: int
    reused_tokens: int
    unanswered_chunks: int
    chunks: DataFrame = field(repr=False)


def open_cache(
    spark: SparkSession, cache_path: str
) -> tuple[CallJournal, ProfileStore]:
    """Open the call journal and profile store in a cache directory."""
    return CallJournal(spark, f"{cache_path}/calls"), ProfileStore(
        spark, f"{cache_path}/profiles"
    )


def _join_cached_replies(
    chunks: DataFrame, journal: CallJournal, run_no: int
) -> DataFrame:
    """Add each chunk's cached ``reply`` and a ``was_sent`` flag for this run.

    A third of all pairs may share one canned transcript, so the cache key is too skewed for a
    plain shuffle join.
    """
    replies = materialize(
        journal.replies().join(chunks.select("key").distinct(), "key")
    )
    sent_chunks = journal.sent_chunks(run_no).withColumn("was_sent", F.lit(True))
    chunk_replies = lookup_join(
        chunks, replies, ["key"], "left", estimate_row_weight(replies)
    )
    return chunk_replies.join(sent_chunks, CHUNK_KEY, "left").fillna(
        {"was_sent": False}
    )


def _compute_cache_savings(chunk_replies: DataFrame, prompt: Prompt) -> tuple:
    was_sent = F.col("was_sent")
    has_reply = F.col("reply").isNotNull()
    agg_exprs = [
        expr
        for condition in (was_sent, ~was_sent & has_reply)
        for expr in (
            F.count_if(condition),
            F.zeroifnull(F.sum(F.when(condition, F.col("input_tokens")))),
        )
    ]
    requests = transcripts.draft_requests(chunk_replies, prompt, ["was_sent", "reply"])
    return tuple(requests.agg(*agg_exprs, F.count_if(~has_reply)).first())


def run(
    log: DataFrame,
    cache_path: str,
    backend: Backend,
    prompt: Prompt = DEFAULT_PROMPT,
    policy: CallPolicy = CallPolicy(),
    slots: int = 1,
) -> CachedRunReport:
    """Profile every pair in the log, sending each distinct chunk text only once across runs.

    Replies are cached by a hash of the text, prompt and model, so pairs with identical text share a
    reply, and a different prompt or model is a cache miss. The store is then overwritten with the
    valid profiles built from the current chunks, so content from deleted messages is dropped. If
    ``slots`` is greater than 1, uncached chunks are also batched into shared requests.
    """
    spark = log.sparkSession
    journal, store = open_cache(spark, cache_path)
    cache_key = request_key(backend, prompt, policy, "chunk_text")
    chunks = content_defined_chunks(log, prompt.longest_chunk).withColumn(
        "key", cache_key
    )
    chunks = write_parquet(chunks, new_scratch_path(spark, "chunks"))

    run_no = journal.begin_run()
    deduplicated_chunks = top_n_per_group(chunks, ["key"], CHUNK_KEY, 1, "_rank")
    send_pending_chunks(
        deduplicated_chunks, journal, run_no, backend, prompt, policy, slots
    )

    chunk_replies = _join_cached_replies(chunks, journal, run_no)
    chunk_replies = chunk_replies.select(*CHUNK_KEY, "chunk_text", "reply", "was_sent")
    chunk_replies = write_parquet(
        chunk_replies, new_scratch_path(spark, "answered-chunks")
    )
    store.replace(
        as_entries(
            profiles.build_profiles_from_replies(chunk_replies).filter("is_valid"),
            run_no,
            run_no,
        )
    )

    metrics = (
        store.read().count(),
        *journal.totals(run_no),
        *_compute_cache_savings(chunk_replies, prompt),
    )
    report = CachedRunReport(run_no, *metrics, chunk_replies)
    logger.info("%s", report)
    return report
