"""Stateful streaming sessionization. A micro-batch updates only the state buckets of its own pairs.

Sessions are more than a gap apart, so a pair's state is bounded by the log's time span, not by its
message count. Python call overhead far exceeds the computation for one pair, so pairs are hashed
into *buckets*, and all sessions of a bucket are merged in one call. Shuffling, sorting and
serializing a row also cost more than the computation, so rows are pre-aggregated map-side into
*partial sessions*, which are packed into one row per chunk and bucket before the shuffle.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from convolytics.functions import messages
from convolytics.functions.times import MICROSECOND, epoch_micros, from_epoch_micros
from convolytics.schemas import PAIR_KEY

STATE_BUCKETS = 4_096

_CHUNK_BYTES = 16 * 2**20
# Session aggregates, each with its dtype and the ufunc that merges partial values.
_SESSION_AGGREGATES = {
    "start": (np.int64, np.minimum),
    "end": (np.int64, np.maximum),
    "row_count": (np.int64, np.add),
    "message_count": (np.int64, np.add),
    "num_purchases": (np.int64, np.add),
    "units": (np.float64, np.add),
    "rest": (np.float64, np.add),
}
_SESSION_DTYPE = np.dtype(
    [(name, dtype) for name, (dtype, _) in _SESSION_AGGREGATES.items()]
    + [("purchases_so_far", np.int64), ("next_start", np.int64), ("pair", np.int64)]
)
# A session's ``pair`` field is an index into ``fan_ids`` and ``model_names``.
_STATE_SCHEMA = "fan_ids array<string>, model_names array<string>, sessions binary"
_PARTIAL_SESSIONS_SCHEMA = f"bucket long, {_STATE_SCHEMA}"
_CHANGES_SCHEMA = (
    "fan_id string, model_name string, start long, end long, row_count long, message_count long, "
    "num_purchases long, units double, rest double, purchases_so_far long, next_start long, "
    "_deleted boolean"
)
_MAX_TIMESTAMP = np.iinfo(np.int64).max


def _merge_spans(spans: np.ndarray, gap: int) -> np.ndarray:
    """Merge possibly overlapping time spans into sessions, sorted by pair and start time."""
    spans = spans.take(np.lexsort((spans["start"], spans["pair"])))
    # At a session boundary every earlier span has ended, so end times can be sorted independently.
    ends = spans["end"][np.lexsort((spans["end"], spans["pair"]))]
    is_boundary = (np.diff(spans["pair"]) != 0) | (spans["start"][1:] - ends[:-1] > gap)
    start_indices = np.flatnonzero(np.append(True, is_boundary))
    sessions = np.empty(len(start_indices), _SESSION_DTYPE)
    for name, (_, combine) in _SESSION_AGGREGATES.items():
        sessions[name] = combine.reduceat(spans[name], start_indices)

    sessions["pair"] = pairs = spans["pair"][start_indices]
    purchase_cumsum = np.append(0, sessions["num_purchases"].cumsum())
    sessions["purchases_so_far"] = (
        purchase_cumsum[1:] - purchase_cumsum[np.searchsorted(pairs, pairs)]
    )
    next_starts = np.where(np.diff(pairs) == 0, sessions["start"][1:], _MAX_TIMESTAMP)
    sessions["next_start"] = np.append(next_starts, _MAX_TIMESTAMP)
    return sessions


def _rechunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``_CHUNK_BYTES``, so each has many rows per bucket."""
    buffered, size = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        if (size := size + batch.nbytes) >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffered)
            buffered, size = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _build_partial_sessions(chunk: pa.Table, gap: int) -> pa.RecordBatch:
    """Pre-aggregate a chunk into partial sessions, returning one row per bucket in the state layout."""
    key_columns = [chunk[name].combine_chunks().cast(pa.string()) for name in PAIR_KEY]
    fan_codes, model_codes = (
        column.dictionary_encode().indices.to_numpy() for column in key_columns
    )
    buckets = chunk["bucket"].to_numpy()
    spans = np.zeros(len(chunk), _SESSION_DTYPE)
    pair_codes = (buckets * (fan_codes.max() + 1) + fan_codes) * (
        model_codes.max() + 1
    ) + model_codes
    _, first_indices, spans["pair"] = np.unique(
        pair_codes, return_index=True, return_inverse=True
    )
    for name in _SESSION_AGGREGATES:
        spans[name] = chunk[name].to_numpy()
    sessions = _merge_spans(spans, gap)

    buckets, bucket_starts = np.unique(buckets[first_indices], return_index=True)
    pair_offsets = np.append(bucket_starts, len(first_indices)).astype(np.int32)
    session_offsets = np.searchsorted(sessions["pair"], pair_offsets).astype(np.int32)
    sessions["pair"] -= np.repeat(bucket_starts, np.diff(session_offsets))
    key_lists = [
        pa.ListArray.from_arrays(pair_offsets, column.take(first_indices))
        for column in key_columns
    ]
    buffers = [
        None,
        pa.py_buffer(session_offsets * _SESSION_DTYPE.itemsize),
        pa.py_buffer(sessions.tobytes()),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(buckets), buffers)
    return pa.record_batch(
        [buckets, *key_lists, packed], ["bucket", "fan_ids", "model_names", "sessions"]
    )


def _decode_sessions(
    partials: pd.DataFrame, pair_to_index: dict[tuple, int]
) -> np.ndarray:
    """Decode partial sessions and reindex them by ``pair_to_index``, adding new pairs to it in place."""
    fans, models, packed = (
        partials[n].tolist() for n in ("fan_ids", "model_names", "sessions")
    )
    pairs = zip(chain.from_iterable(fans), chain.from_iterable(models))
    pair_indices = np.array(
        [pair_to_index.setdefault(pair, len(pair_to_index)) for pair in pairs]
    )
    pair_offsets = np.cumsum([0, *map(len, fans[:-1])])
    session_counts = [len(sessions) // _SESSION_DTYPE.itemsize for sessions in packed]
    spans = np.frombuffer(bytearray().join(packed), _SESSION_DTYPE)
    spans["pair"] = pair_indices[
        spans["pair"] + np.repeat(pair_offsets, session_counts)
    ]
    return spans


def _diff_sessions(
    before: np.ndarray, after: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sessions to upsert (new or changed) and the sessions to delete."""
    combined = np.concatenate([before, after])
    order = np.lexsort((combined["start"], combined["pair"]))
    is_same_key = (np.diff(combined["pair"][order]) == 0) & (
        np.diff(combined["start"][order]) == 0
    )
    old_idx = order[:-1][is_same_key]
    new_idx = order[1:][is_same_key] - len(before)
    return np.delete(
        after, new_idx[before.take(old_idx) == after.take(new_idx)]
    ), np.delete(before, old_idx)


def _update_bucket_state(
    batches: Iterable[pd.DataFrame], state: GroupState, gap: int
) -> dict:
    *key_lists, packed = state.get if state.exists else ([], [], b"")
    pair_to_index = {pair: index for index, pair in enumerate(zip(*key_lists))}
    before = after = np.frombuffer(packed, _SESSION_DTYPE)
    for partials in batches:
        after = _merge_spans(
            np.concatenate([after, _decode_sessions(partials, pair_to_index)]), gap
        )
    key_lists = [list(column) for column in zip(*pair_to_index)]
    state.update((*key_lists, after.tobytes()))

    upserts, deletes = _diff_sessions(before, after)
    changes = np.concatenate([upserts, deletes])
    columns = {
        name: np.array(column, object)[changes["pair"]]
        for name, column in zip(PAIR_KEY, key_lists)
    }
    columns |= {name: changes[name] for name in _SESSION_DTYPE.names if name != "pair"}
    return columns | {"_deleted": np.arange(len(changes)) >= len(upserts)}


def compute_session_changes(
    clean_df: DataFrame, gap: timedelta, buckets: int = STATE_BUCKETS
) -> DataFrame:
    """Sessionize a cleaned stream and emit each micro-batch's upserts and ``_deleted`` tombstones.

    Each session also has its pair's cumulative ``purchases_so_far`` and ``returned_at``, the start
    of the pair's next session. The number of ``buckets`` does not affect results, but must not
    change for the lifetime of a checkpoint.
    """
    event_time = epoch_micros("datetime")
    gap_micros = gap // MICROSECOND
    counts = F.lit(1), F.col("fan_message").isNotNull(), messages.is_purchase()
    revenue_parts = messages.split_amount(F.zeroifnull("revenue"))
    agg_inputs = (
        event_time,
        event_time,
        *(count.cast("long") for count in counts),
        *revenue_parts,
    )
    bucketed_df = clean_df.select(
        F.pmod(F.xxhash64(*PAIR_KEY), buckets), *PAIR_KEY, *agg_inputs
    )

    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_partial_sessions(chunk, gap_micros)
            for chunk in _rechunk_batches(batches)
        )

    def update_state(
        bucket: tuple, batches: Iterable, state: GroupState
    ) -> Iterator[pd.DataFrame]:
        columns = _update_bucket_state(batches, state, gap_micros)
        values = np.array(list(columns.values()), object).T
        yield pd.DataFrame(values, columns=list(columns), dtype=object)

    partials = bucketed_df.toDF("bucket", *PAIR_KEY, *_SESSION_AGGREGATES).mapInArrow(
        pre_aggregate, _PARTIAL_SESSIONS_SCHEMA
    )
    changes = partials.groupBy("bucket").applyInPandasWithState(
        update_state,
        _CHANGES_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changes.withColumns(
        {
            "session_start": from_epoch_micros("start"),
            "session_end": from_epoch_micros("end"),
            "total_revenue": F.col("units") / messages.MONEY_SCALE + F.col("rest"),
            "returned_at": from_epoch_micros(
                F.nullif("next_start", F.lit(_MAX_TIMESTAMP))
            ),
        }
    )
