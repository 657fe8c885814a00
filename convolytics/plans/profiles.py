"""Plans for LLM-based fan profiling, covering individual pipeline steps and end-to-end jobs."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convolytics.jobs import (
    cached_profiles,
    condensed_profiles,
    fan_profiles,
    packed_profiles,
)
from convolytics.operators.pairs import distinct_pairs
from convolytics.operators.updates import updated_log
from convolytics.profiling import packing, profiles, replies, transcripts
from convolytics.profiling.backends import DigestBackend, RecordedBackend
from convolytics.profiling.inference import ANSWERS, Backend, CallPolicy, infer
from convolytics.profiling.prompts import (
    DEFAULT_PROMPT,
    Prompt,
    read_prompt,
    read_prompts,
)
from convolytics.profiling.store import ProfileStore
from convolytics.schemas import CALL_KEY, FAN_PROFILES
from convolytics.sources.tables import (
    collect_distinct_values,
    load,
    read_csv,
    table_path,
    write_parquet,
    write_partitioned,
)
from convolytics.sources.workspace import materialize, new_scratch_path

logger = logging.getLogger(__name__)

REPLAY_POLICY = CallPolicy(requests_per_minute=300_000)


def _create_seeded_store(spark: SparkSession, data_dir: str, path: str) -> ProfileStore:
    store = ProfileStore(spark, path)
    store.upsert(load(spark, data_dir, "profile_cache"))
    return store


def _build_replay_job(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[ProfileStore, Callable]:
    """Return a store seeded from earlier runs and a job that replays recorded replies into it."""
    paths = (
        table_path(data_dir, "chat_log"),
        f"{folder}/store",
        f"{folder}/profiles.csv",
    )
    backend = RecordedBackend(load(spark, data_dir, "llm_replies"))
    store = _create_seeded_store(spark, data_dir, paths[1])
    return store, partial(fan_profiles.run, spark, *paths, backend, waves=2)


def _run_inference_for_all_pairs(
    log: DataFrame, backend: Backend, prompt: Prompt, policy: CallPolicy | None = None
) -> DataFrame:
    requests = transcripts.build_requests(
        transcripts.chunk_transcripts(log, prompt.budget), prompt
    )
    answers = infer(requests, backend, prompt.output_tokens, policy)
    return write_parquet(answers, new_scratch_path(log.sparkSession, "replies")).select(
        *ANSWERS.names
    )


def pair_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one speaker-labelled transcript per pair, with its estimated token count."""
    return transcripts.build_transcripts(load(spark, data_dir, "chat_log"))


def transcript_chunks(
    spark: SparkSession, data_dir: str, budget: int = DEFAULT_PROMPT.budget
) -> DataFrame:
    """Split the transcripts into chunks that fit the per-request token budget."""
    return transcripts.chunk_transcripts(load(spark, data_dir, "chat_log"), budget)


def extraction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write requests built from the default prompt template and return the sendable ones."""
    prompt = read_prompt(load(spark, data_dir, "prompt_templates"))
    drafts = transcripts.draft_requests(
        transcript_chunks(spark, data_dir, prompt.budget), prompt
    )
    requests = write_partitioned(
        drafts, "sendable", new_scratch_path(spark, "requests")
    )
    logger.info(
        "Skipped %d blank or oversized chunks", requests.filter("NOT sendable").count()
    )
    return requests.filter("sendable").drop("sendable")


def token_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the token usage of a profiling run per account and prompt template."""
    prompts = read_prompts(load(spark, data_dir, "prompt_templates"))
    return transcripts.forecast_tokens(load(spark, data_dir, "chat_log"), prompts)


def pending_pair_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the pairs without a valid stored profile to batches of 50."""
    valid_profiles = profiles.get_valid_profiles(load(spark, data_dir, "profile_cache"))
    coverage = materialize(
        profiles.pair_coverage(load(spark, data_dir, "chat_log"), valid_profiles)
    )
    total, pending = coverage.agg(F.count("*"), F.count_if("pending")).first()
    logger.info("%d pairs: %d stored, %d pending", total, total - pending, pending)
    return profiles.assign_batches(coverage.filter("pending").drop("pending"))


def batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every chunk to the recorded backend with retries, writing each reply or failure once."""
    backend = RecordedBackend(load(spark, data_dir, "llm_replies"))
    return _run_inference_for_all_pairs(
        load(spark, data_dir, "chat_log"), backend, DEFAULT_PROMPT
    )


def parsed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the recorded replies into partial profiles, writing rejected replies to a table."""
    answered_calls = replies.answered_calls(load(spark, data_dir, "llm_replies"))
    parsed = materialize(replies.parse_replies(answered_calls))
    write_parquet(replies.rejected(parsed), new_scratch_path(spark, "rejected-replies"))
    return parsed.drop("reply")


def reply_quote_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover partial profiles from replies that failed to parse because of unescaped quotes."""
    answered_calls = replies.answered_calls(load(spark, data_dir, "llm_replies"))
    return replies.repair_quotes(replies.parse_replies(answered_calls))


def merged_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the first reply to each chunk into one validated profile per pair."""
    return profiles.build_profiles_from_replies(
        replies.first_replies(load(spark, data_dir, "llm_replies"))
    )


def live_profile_extraction(
    spark: SparkSession,
    data_dir: str,
    backend: Backend | None = None,
    template: str = "default",
    policy: CallPolicy = REPLAY_POLICY,
) -> DataFrame:
    """Profile every pair with the given backend and template, within the policy's rate limits.

    If no backend is given, the recorded replies in ``data_dir`` are replayed.
    """
    prompt = read_prompt(load(spark, data_dir, "prompt_templates"), template)
    backend = backend or RecordedBackend(load(spark, data_dir, "llm_replies"))
    answers = _run_inference_for_all_pairs(
        load(spark, data_dir, "chat_log"), backend, prompt, policy
    )
    return profiles.build_profiles_from_replies(answers)


def token_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actual calls, failures, retries and billed tokens per day and account."""
    return replies.token_usage(load(spark, data_dir, "llm_replies"))


def stale_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid stored profiles that were saved before their pair's latest message."""
    valid_profiles = profiles.get_valid_profiles(load(spark, data_dir, "profile_cache"))
    return profiles.find_stale_profiles(
        valid_profiles, load(spark, data_dir, "chat_log")
    )


def profile_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cached profiles into an empty store one run at a time, and return its contents."""
    entries = load(spark, data_dir, "profile_cache")
    store = ProfileStore(spark, new_scratch_path(spark, "profile-store"))
    for run_no in collect_distinct_values(entries, "run_no"):
        store.upsert(entries.filter(F.col("run_no") == run_no))
    return store.read()


def profile_store_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove invalid profiles from a seeded store and return each pair's validation result."""
    store = _create_seeded_store(
        spark, data_dir, new_scratch_path(spark, "profile-store")
    )
    validation_results = store.verdicts()
    logger.info("Removed %d invalid profiles", store.remove_invalid())
    return validation_results


def fan_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile job on a seeded store with the recorded backend and return its CSV output."""
    folder = new_scratch_path(spark, "fan-profiles")
    _, run_job = _build_replay_job(spark, data_dir, folder)
    run_job()
    return read_csv(spark, f"{folder}/profiles.csv", FAN_PROFILES)


def fan_profiles_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the profile job after its first save, resume it, and report the outcome for every pair.

    A third run shows that rerunning adds no profiles. ``calls_after_saved`` comes from the call log
    and counts redundant calls for pairs whose profile was already in the store.
    """
    store, run_job = _build_replay_job(
        spark, data_dir, new_scratch_path(spark, "fan-profiles")
    )
    first_report = run_job(stop_after_waves=1)
    run_job(waves=1)
    run_job(waves=1)
    pairs = distinct_pairs(load(spark, data_dir, "chat_log"))
    return fan_profiles.account_for(pairs, store, first_report.run_no)


def metered_profiling_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile job with the default template and return each call with its billed tokens."""
    folder = new_scratch_path(spark, "metered-profiles")
    store, run_job = _build_replay_job(spark, data_dir, folder)
    prompt = read_prompt(load(spark, data_dir, "prompt_templates"))
    report = run_job(prompt=prompt, usage_path=f"{folder}/token_usage.parquet")
    calls = store.attempts(report.run_no)
    return calls.select(*CALL_KEY, "error_code", "input_tokens", "token_usage.*")


def stale_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stale profiles, keeping the existing profile when a refresh fails."""
    store, run_job = _build_replay_job(
        spark, data_dir, new_scratch_path(spark, "renewed-profiles")
    )
    log = load(spark, data_dir, "chat_log")
    report = run_job(only_stale=True)
    outcomes = materialize(fan_profiles.renewal_outcomes(store, log, report.run_no))
    logger.info(
        "Profiles by outcome: %s", dict(outcomes.groupBy("outcome").count().collect())
    )
    return outcomes


def packed_extraction_requests(
    spark: SparkSession,
    data_dir: str,
    template: str = "default",
    slots: int = packing.DEFAULT_SLOTS,
) -> DataFrame:
    """Pack each account's short transcripts into shared requests, write them and return the chunks."""
    prompt = read_prompt(load(spark, data_dir, "prompt_templates"), template)
    packed = packing.pack_chunks(
        transcript_chunks(spark, data_dir, prompt.budget), prompt, slots
    )
    write_parquet(
        packing.build_packed_requests(packed, prompt),
        new_scratch_path(spark, "packed-requests"),
    )
    logger.info("%s", packing.estimate_packing_savings(packed, prompt))
    return packed


def packed_profiling_run(
    spark: SparkSession, data_dir: str, slots: int = packing.DEFAULT_SLOTS
) -> DataFrame:
    """Profile pending pairs with up to ``slots`` transcripts per call to the recorded backend."""
    path = new_scratch_path(spark, "packed-profiles")
    _create_seeded_store(spark, data_dir, path)
    prompt = read_prompt(load(spark, data_dir, "prompt_templates"))
    backend = RecordedBackend(load(spark, data_dir, "llm_replies"))
    result = packed_profiles.run(
        load(spark, data_dir, "chat_log"), path, backend, prompt, slots=slots
    )
    return result.outcomes.withColumn("run_calls", F.lit(result.calls).cast("long"))


def cached_profiling_run(
    spark: SparkSession, data_dir: str, backend: Backend = DigestBackend()
) -> DataFrame:
    """Profile the log before and after applying updates, and report each run's cache misses.

    The default backend performs a dry run, returning each chunk's digest as its reply.
    """
    log = load(spark, data_dir, "chat_log")
    cache_path = new_scratch_path(spark, "reply-cache")

    def run_profiling(log_version: DataFrame) -> DataFrame:
        result = cached_profiles.run(log_version, cache_path, backend)
        return result.chunks.select(F.lit(result.run_no).alias("run_no"), "*")

    return run_profiling(log).union(
        run_profiling(updated_log(log, load(spark, data_dir, "chat_updates")))
    )


def condensed_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each pair's partial profiles, deduplicating near-identical statements."""
    answers = replies.first_replies(load(spark, data_dir, "llm_replies"))
    return condensed_profiles.run(
        answers, new_scratch_path(spark, "condensed-profiles")
    )
