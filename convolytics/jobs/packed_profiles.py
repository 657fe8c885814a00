"""Profile fans with multiple transcripts per model call to amortise the cost of the prompt."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolytics.errors import InputError
from convolytics.operators.joins import lookup_join
from convolytics.profiling import packing, profiles, transcripts
from convolytics.profiling.dispatch import request_key, send_pending_chunks
from convolytics.profiling.inference import Backend, CallPolicy
from convolytics.profiling.journal import CallJournal
from convolytics.profiling.prompts import DEFAULT_PROMPT, Prompt
from convolytics.profiling.store import ProfileStore, as_entries
from convolytics.schemas import CHUNK_KEY, PAIR_KEY, PROFILE_FIELDS
from convolytics.sources.tables import write_parquet
from convolytics.sources.workspace import materialize, new_scratch_path

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PackedRunReport:
    """A run's actual cost and the estimated cost of sending the same chunks one per request.

    ``outcomes`` has one row per pending pair, with its outcome (``new``, ``invalid`` or
    ``no_reply``), the new profile fields, ``chunk_count`` and ``answered_chunks``.
    """

    run_no: int
    removed: int
    pending: int
    new: int
    calls: int
    failed_calls: int
    input_tokens: int
    billed_tokens: int
    unpacked_calls: int
    unpacked_tokens: int
    outcomes: DataFrame = field(repr=False)


def open_call_journal(store: ProfileStore) -> CallJournal:
    """Open the journal of packed model calls for a profile store."""
    return CallJournal(store.spark, f"{store.table.path}/_calls/packed")


def _build_pair_outcomes(chunk_replies: DataFrame) -> DataFrame:
    chunk_counts = chunk_replies.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("chunk_count"), F.count("reply").alias("answered_chunks")
    )
    is_valid = F.col("is_valid")
    outcome = F.when(is_valid, "new").when(~is_valid, "invalid").otherwise("no_reply")
    return chunk_counts.join(
        profiles.build_profiles_from_replies(chunk_replies), PAIR_KEY, "left"
    ).select(
        *PAIR_KEY,
        outcome.alias("outcome"),
        *[F.when(is_valid, F.col(name)).alias(name) for name in PROFILE_FIELDS],
        "chunk_count",
        "answered_chunks",
    )


def run(
    log: DataFrame,
    store_path: str,
    backend: Backend,
    prompt: Prompt = DEFAULT_PROMPT,
    policy: CallPolicy = CallPolicy(),
    slots: int = packing.DEFAULT_SLOTS,
) -> PackedRunReport:
    """Profile the pairs without a valid stored profile, with up to ``slots`` chunks per call.

    Produces the same profiles as one call per chunk. To resume a failed run, run it again: saved
    replies are reused and are not billed twice.
    """
    if slots < 1:
        raise InputError("A request must hold at least one chunk")
    store = ProfileStore(log.sparkSession, store_path)
    journal = open_call_journal(store)
    removed_count = store.remove_invalid()
    pending_pairs = materialize(
        profiles.pair_coverage(log, store.read()).filter("pending")
    )
    chunks = transcripts.chunk_transcripts(
        lookup_join(log, pending_pairs, PAIR_KEY, "left_semi"), prompt.budget
    )
    key = request_key(backend, prompt, policy, *CHUNK_KEY, "chunk_text")
    chunks = write_parquet(
        chunks.withColumn("key", key), new_scratch_path(log.sparkSession, "chunks")
    )

    run_no = journal.begin_run()
    send_pending_chunks(chunks, journal, run_no, backend, prompt, policy, slots)

    outcomes = materialize(
        _build_pair_outcomes(chunks.join(journal.replies(), "key", "left"))
    )
    is_new = F.col("outcome") == "new"
    pending_count, new_count = outcomes.agg(F.count("*"), F.count_if(is_new)).first()
    if new_count:
        _, *store_counters = store.standing()
        store.insert(as_entries(outcomes.filter(is_new), *store_counters))

    sent_chunks = chunks.join(journal.sent_chunks(run_no), CHUNK_KEY, "left_semi")
    costs = *journal.totals(run_no), *packing.estimate_unpacked_cost(
        sent_chunks, prompt
    )
    report = PackedRunReport(
        run_no, removed_count, pending_count, new_count, *costs, outcomes
    )
    logger.info("%s", report)
    return report
