"""Send chunks to the model, singly or packed, and checkpoint calls to a journal every few minutes.

``parcel`` identifies an initial request and its retries: a pack of chunks, or one unpacked chunk.
"""

import dataclasses
import hashlib
import json
import math
import time
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolytics.profiling import packing
from convolytics.profiling.inference import (
    Backend,
    Caller,
    CallPolicy,
    call_each,
    save_as_it_goes,
)
from convolytics.profiling.journal import LOGGED_CALL_SCHEMA, SLOT_SCHEMA, CallJournal
from convolytics.profiling.prompts import Prompt
from convolytics.schemas import CHUNK_KEY
from convolytics.sources.tables import write_partitioned
from convolytics.sources.workspace import materialize, new_scratch_path

# The request queue is partitioned into batches so that checkpoints do not rescan the whole backlog.
REQUESTS_PER_TASK_PER_BATCH = 5_000


def request_key(
    backend: Backend, prompt: Prompt, policy: CallPolicy, *columns: str
) -> Column:
    """Return a SHA-256 cache key over ``columns`` and the model, prompt and sampling settings."""
    prompt_parts = prompt.system_text, prompt.user_prefix, prompt.user_suffix
    settings = (
        backend.identity,
        *prompt_parts,
        prompt.output_tokens,
        policy.temperature,
        policy.json_mode,
    )
    fingerprint = hashlib.sha256(json.dumps(settings).encode()).hexdigest()
    return F.sha2(F.concat(F.lit(fingerprint), F.to_json(F.struct(*columns))), 256)


@dataclasses.dataclass(frozen=True)
class _RequestSender:
    """Sends one request and retries any unanswered chunks."""

    caller: Caller
    prompt: Prompt
    parcel: str
    is_pack: bool

    def send(self, chunks: list[dict], attempt: int = 1) -> Iterator[dict]:
        """Send the chunks and yield a record per call. Omitted slots are retried together, a pack
        with no answers is split in half, and a chunk is abandoned only after failing on its own.
        """
        answers, call = self._call(chunks, attempt)
        yield call
        missing = [chunk for slot, chunk in enumerate(chunks, 1) if slot not in answers]
        if not missing or (
            len(chunks) == 1 and attempt >= self.caller.policy.max_attempts
        ):
            return
        if call["error_code"] is not None:
            self.caller.back_off(attempt)
        split_idx = 0 if answers else len(missing) // 2
        for retry_chunks in filter(None, [missing[:split_idx], missing[split_idx:]]):
            yield from self.send(retry_chunks, attempt + 1)

    def _call(self, chunks: list[dict], attempt: int) -> tuple[dict[int, str], dict]:
        texts = [chunk["chunk_text"] for chunk in chunks]
        contexts = [chunk.get("context") for chunk in chunks]
        if self.is_pack:
            prompt = packing.with_slot_format(self.prompt)
            text = packing.join_slots(texts)
            slots, context = len(chunks), contexts
        else:
            prompt = self.prompt
            text = texts[0]
            slots = 0
            context = contexts[0]
        tokens = prompt.input_tokens(len(text))
        reply, call = self.caller.call(
            prompt.messages(text), tokens, attempt, context, slots
        )

        answers = {}
        if reply is not None:
            answers = packing.split_reply(reply, slots) if self.is_pack else {1: reply}
        slot_records = [
            {name: chunk.get(name) for name in SLOT_SCHEMA.names}
            | {"reply": answers.get(slot)}
            for slot, chunk in enumerate(chunks, 1)
        ]
        return answers, dict(
            call, parcel=self.parcel, input_tokens=tokens, slots=slot_records
        )


def _build_requests(
    chunks: DataFrame, backend: Backend, prompt: Prompt, policy: CallPolicy, slots: int
) -> DataFrame:
    if slots > 1:
        assigned = packing.pack_chunks(
            chunks, packing.with_slot_format(prompt), slots, ["key"]
        )
    else:
        assigned = chunks.withColumns(
            {"request_id": F.lit(None).cast("string"), "slot": F.lit(1)}
        )
    prepared = backend.prepare(assigned, policy.max_attempts)
    context_cols = ["context"] if "context" in prepared.columns else []
    chunk = F.struct("slot", "key", *CHUNK_KEY, "chunk_text", *context_cols)
    sorted_chunks = F.array_sort(F.collect_list(chunk), lambda a, b: a.slot - b.slot)
    return prepared.groupBy(
        F.coalesce("request_id", "key").alias("parcel"),
        F.isnotnull("request_id").alias("is_pack"),
    ).agg(sorted_chunks.alias("chunks"))


def send_pending_chunks(
    chunks: DataFrame,
    journal: CallJournal,
    run_no: int,
    backend: Backend,
    prompt: Prompt,
    policy: CallPolicy,
    slots: int = 1,
) -> None:
    """Send each chunk whose ``key`` has no reply in the journal. Expects one chunk per key.

    Up to ``slots`` chunks of one account share a request; oversized chunks are sent unpacked.
    Calls are checkpointed every ``policy.save_seconds``, so a rerun after a crash repeats only the
    calls since the last checkpoint. Failed calls are logged without aborting the run, and are
    retried by a later run.
    """
    spark = chunks.sparkSession
    requested = chunks.select("key", *CHUNK_KEY, "chunk_text")
    unanswered = materialize(requested.join(journal.replies(), "key", "left_anti"))
    num_batches = math.ceil(
        unanswered.count() / (REQUESTS_PER_TASK_PER_BATCH * policy.tasks(spark))
    )
    if not num_batches:
        return
    requests = _build_requests(unanswered, backend, prompt, policy, slots)
    requests = requests.withColumn(
        "lot", F.pmod(F.xxhash64("parcel"), num_batches).cast("int")
    )
    queue = write_partitioned(
        requests.hint("rebalance", "lot"), "lot", new_scratch_path(spark, "queue")
    )

    def send_request(caller: Caller, row: dict) -> Iterator[dict]:
        return _RequestSender(caller, prompt, row["parcel"], row["is_pack"]).send(
            row["chunks"]
        )

    def send_and_save(pending: DataFrame) -> DataFrame:
        settings = backend, prompt.output_tokens, policy
        calls = call_each(
            pending,
            ["parcel"],
            send_request,
            LOGGED_CALL_SCHEMA,
            *settings,
            policy.save_seconds,
        )
        return journal.save(calls, run_no)

    for batch_idx in range(num_batches):
        if batch_idx:
            time.sleep(policy.quota_seconds(prompt.max_tokens))
        pending = queue.filter(F.col("lot") == batch_idx)
        save_as_it_goes(pending, ["parcel"], send_and_save, policy, prompt.max_tokens)
