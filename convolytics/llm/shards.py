"""Batched shuffles of per-word or per-shingle records, where one Spark row each is too expensive.

The records from one sender to one target are batched into a *message*: a row holding a compressed
set of columns. Spark groups messages by shard. The shard count scales with the corpus so that
shards stay small, and senders pre-aggregate, so a hot key costs only one record per sender.

With n shards, an all-to-all shuffle needs n * n messages, in the worst case one per record. For a
large corpus, about sqrt(n) consecutive shards therefore form a *shard group*, whose size is stored
as ``district``. A sender emits one message per group, and a *relay* for each pair of groups
repartitions the records by target shard. Relays hold about as much data as shards, and records
arrive in the same order as in a direct shuffle.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from convolytics.llm import arrays

BLOCK_BYTES = 4 << 20
# Up to this many blocks, small messages cost less than the second shuffle that relays require.
DIRECT_BLOCKS = 1_024
MESSAGE_SCHEMA = "shard long, topic string, sender long, payload binary"
_ROW_OVERHEAD_BYTES = 32
# Split even a small corpus into up to this many shards, so that it runs on several cores.
_MIN_SHARDS, _MIN_SHARD_BYTES = 16, 1 << 18
# Type code for the data buffer of a string column; its lengths are stored in the preceding buffer.
_STRING_TYPE_CODE = "S"

ColumnValues = np.ndarray | pa.LargeBinaryArray


def _to_numpy_buffers(column: ColumnValues) -> list[np.ndarray]:
    if isinstance(column, np.ndarray):
        return [np.ascontiguousarray(column)]
    data, lengths = arrays.from_binary_array(column)
    return [lengths, data.view(f"{_STRING_TYPE_CODE}1")]


def _pack(columns: Sequence[ColumnValues]) -> bytes:
    """Serialize and compress columns, splitting values into byte planes for better compression.

    High-order bytes that are zero throughout a column are omitted.
    """
    columns = [part for column in columns for part in _to_numpy_buffers(column)]
    header, planes = [len(columns)], []
    for column in columns:
        num_planes = (
            int(column.view(f"u{column.itemsize}").max(initial=0)).bit_length() + 7
        ) // 8
        header += [ord(column.dtype.char), len(column), num_planes]
        planes.append(
            column.view(np.uint8).reshape(-1, column.itemsize).T[:num_planes].copy()
        )
    raw = b"".join(part.tobytes() for part in [np.array(header, np.int64), *planes])
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _deserialize_payload(payload: bytes) -> list[ColumnValues]:
    raw = pa.decompress(
        payload[8:], int.from_bytes(payload[:8], "little"), "zstd", asbytes=True
    )
    num_buffers = int.from_bytes(raw[:8], "little")
    remaining = np.frombuffer(raw, np.uint8)[8 + 24 * num_buffers :]
    columns = []
    for type_code, length, num_planes in (
        np.frombuffer(raw, np.int64, 3 * num_buffers, 8).reshape(-1, 3).tolist()
    ):
        column = np.zeros(length, chr(type_code))
        for plane in range(num_planes):
            column.view(np.uint8)[plane :: column.itemsize], remaining = (
                remaining[:length],
                remaining[length:],
            )
        if chr(type_code) == _STRING_TYPE_CODE:
            column = arrays.to_binary_array(column.view(np.uint8), columns.pop())
        columns.append(column)
    return columns


def _concatenate(parts: Sequence[ColumnValues]) -> ColumnValues:
    return (
        np.concatenate(parts)
        if isinstance(parts[0], np.ndarray)
        else pa.concat_arrays(parts)
    )


def _argsort_by_shard(targets: np.ndarray) -> np.ndarray:
    """Return a stable argsort of shard ids, using NumPy's radix sort if they fit in two bytes."""
    downcast = targets.astype(np.min_scalar_type(targets.max(initial=0)))
    return (
        np.argsort(downcast, kind="stable")
        if downcast.itemsize <= 2
        else arrays.stable_argsort(targets)
    )


def _build_message_table(
    topic: str, sender: int, targets: Sequence[int], payloads: list[bytes]
) -> pa.Table:
    return pa.table(
        {
            "shard": pa.array(targets, pa.int64()),
            "topic": pa.array([topic] * len(payloads), pa.string()),
            "sender": np.full(len(payloads), sender, np.int64),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


class Shard(NamedTuple):
    """One shuffle partition: its id, its incoming messages, and the shard group size."""

    number: int
    parcels: pa.Table | None = None
    district: int = 1

    def _about(self, topic: str) -> pa.Table:
        return self.parcels.filter(pc.equal(self.parcels["topic"], topic)).sort_by(
            "sender"
        )

    def has(self, topic: str) -> bool:
        """Return whether this shard has any messages or saved state for a topic."""
        return topic in self.parcels["topic"].unique().to_pylist()

    def keep(self, topic: str, *state: np.ndarray) -> pa.Table:
        """Save state as one message to this shard's next step. The arrays may differ in length."""
        return _build_message_table(topic, self.number, [self.number], [_pack(state)])

    def recall(self, topic: str) -> list[np.ndarray]:
        """Load the state arrays that this shard saved with ``keep``."""
        (payload,) = self._about(topic)["payload"].to_pylist()
        return _deserialize_payload(payload)

    def deal(self, topic: str, targets: np.ndarray, *columns: ColumnValues) -> pa.Table:
        """Build messages that route each record to its target shard, preserving record order."""
        order = _argsort_by_shard(targets)
        targets, columns = targets[order], [column.take(order) for column in columns]
        if self.district > 1:
            columns.append(targets % self.district)
            targets = targets - columns[-1]
        offsets = arrays.run_offsets(targets).tolist()
        payloads = [
            _pack([c[start:end] for c in columns])
            for start, end in zip(offsets, offsets[1:])
        ]
        return _build_message_table(topic, self.number, targets[offsets[:-1]], payloads)

    def receive(self, topic: str) -> tuple[np.ndarray, list[ColumnValues]]:
        """Return the sender of each record and the record columns, ordered by sender."""
        messages = self._about(topic)
        decoded = [
            _deserialize_payload(payload) for payload in messages["payload"].to_pylist()
        ]
        senders = np.repeat(
            messages["sender"].to_numpy(), [len(part[0]) for part in decoded]
        )
        columns = [_concatenate(column) for column in zip(*decoded)]
        if self.district > 1:
            senders += columns.pop()
        return senders, columns

    def read(self, topic: str) -> list[ColumnValues]:
        """Return the columns received on a topic."""
        return self.receive(topic)[1]

    def answers(self, topic: str, targets: np.ndarray) -> list[ColumnValues]:
        """Return the responses to records sent to ``targets``, in the original record order."""
        inverse_order = np.empty(len(targets), np.int64)
        inverse_order[_argsort_by_shard(targets)] = np.arange(len(targets))
        return [column.take(inverse_order) for column in self.read(topic)]


def relay_messages(
    topic: str, origin: int, destination: int, messages: pa.Table
) -> pa.Table:
    """Repartition the messages between two shard groups, each identified by its first shard.

    The last column of a record holds the target's offset within its group on input, and the
    sender's offset within its group on output.
    """
    senders, (*columns, target_offsets) = Shard(destination, messages).receive(topic)
    return Shard(origin).deal(
        topic, destination + target_offsets, *columns, senders - origin
    )


def hash_to_shard(hashes: np.ndarray, count: int) -> np.ndarray:
    """Map each 64-bit hash to a shard by range-partitioning on its upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).view(
        np.int64
    )


class Exchange(NamedTuple):
    """Runs per-shard steps and shuffles their messages, through relays if ``district`` > 1."""

    district: int = 1

    def deliver(self, messages_df: DataFrame) -> DataFrame:
        """Return the records as messages addressed to individual shards, relaying if needed."""
        if self.district == 1:
            return messages_df
        origin = F.col("sender") - F.col("sender") % self.district
        relays = messages_df.withColumn("origin", origin).groupBy(
            "topic", "origin", "shard"
        )
        return relays.applyInArrow(
            lambda key, rows: relay_messages(*(part.as_py() for part in key), rows),
            MESSAGE_SCHEMA,
        )

    def per_shard(
        self,
        func: Callable[[Shard], pa.Table],
        *message_dfs: DataFrame,
        kept: DataFrame | None = None,
        ddl: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Apply ``func`` to each shard, with its incoming records and saved state (``kept``)."""
        delivered_df = self.deliver(reduce(DataFrame.union, message_dfs))
        grouped = (delivered_df if kept is None else kept.union(delivered_df)).groupBy(
            "shard"
        )
        return grouped.applyInArrow(
            lambda key, rows: func(Shard(key[0].as_py(), rows, self.district)), ddl
        )

    def per_parcel(
        self,
        func: Callable[[Shard], pa.Table],
        kept: DataFrame,
        ddl: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Apply ``func`` to shards that consist of a single state message, without a shuffle."""

        def process_batches(batches):
            for batch in batches:
                for row, shard_id in enumerate(batch["shard"].to_pylist()):
                    shard = Shard(
                        shard_id, pa.table(batch.slice(row, 1)), self.district
                    )
                    yield from func(shard).to_batches()

        return kept.mapInArrow(process_batches, ddl)


def filter_by_topic(messages_df: DataFrame, *topics: str) -> DataFrame:
    """Return the messages on the given topics."""
    return messages_df.filter(F.col("topic").isin(*topics))


def _deduplicate_by_id(rows: pa.Table) -> pa.Table:
    order = pc.sort_indices(
        rows, [("doc_id", "ascending"), ("text", "ascending")]
    ).to_numpy()
    return rows.take(order[arrays.run_start_mask(rows["doc_id"].to_numpy()[order])])


class DocumentBlocks:
    """Documents hash-partitioned by id into blocks of about ``block_bytes``, stable across passes.

    Passes within one query reuse a single shuffle of the texts. Rows with a null id are dropped,
    and rows with the same id are deduplicated, keeping the one whose text sorts first.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        docs = docs.filter(F.col("doc_id").isNotNull())
        row_bytes = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
            + _ROW_OVERHEAD_BYTES
        )
        self._bytes = docs.agg(F.sum(row_bytes)).first()[0] or 1
        self._block_bytes = block_bytes
        num_blocks = self.shards(1)
        self._docs = docs.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks))
        )
        self.exchange = Exchange(
            math.isqrt(num_blocks) + 1 if num_blocks > DIRECT_BLOCKS else 1
        )

    def shards(self, blocks_per_shard: int) -> int:
        """Return the shard count that gives each the records of about ``blocks_per_shard`` blocks."""
        min_shards = min(_MIN_SHARDS, math.ceil(self._bytes / _MIN_SHARD_BYTES))
        return max(
            min_shards, math.ceil(self._bytes / (blocks_per_shard * self._block_bytes))
        )

    def map(self, func: Callable[[Shard, pa.Table], pa.Table]) -> DataFrame:
        """Apply ``func`` to each block's documents, sorted by id, and return its messages."""
        group_size = self.exchange.district

        def process_block(key, rows):
            return func(
                Shard(key[0].as_py(), None, group_size), _deduplicate_by_id(rows)
            )

        return self._docs.groupBy("shard").applyInArrow(process_block, MESSAGE_SCHEMA)

    def join(
        self,
        messages_df: DataFrame,
        func: Callable[[Shard, pa.Table], pa.Table],
        ddl: str | StructType,
    ) -> DataFrame:
        """Apply ``func`` to each block's documents, cogrouped with the records sent to the block."""
        delivered_df = self.exchange.deliver(messages_df)
        group_size = self.exchange.district

        def process_block(key, rows, messages):
            return func(
                Shard(key[0].as_py(), messages, group_size), _deduplicate_by_id(rows)
            )

        cogrouped = self._docs.groupBy("shard").cogroup(delivered_df.groupBy("shard"))
        return cogrouped.applyInArrow(process_block, ddl)


def count_corpus_keys(
    blocks: DocumentBlocks,
    extract_keys: Callable[[pa.Table], np.ndarray],
    blocks_per_shard: int,
) -> DataFrame:
    """Count 64-bit keys across all blocks, returning per-block messages for ``read_corpus_counts``.

    Only 32 bits of each key are sent to its shard, so in rare cases two keys collide and both get
    the sum of their counts. A count is never too low, and is the same wherever the key occurs.
    """
    num_shards = blocks.shards(blocks_per_shard)

    def emit_local_counts(block: Shard, docs: pa.Table) -> pa.Table:
        keys, counts = np.unique(extract_keys(docs), return_counts=True)
        return block.deal(
            "keys",
            hash_to_shard(keys, num_shards),
            keys.astype("u4"),
            counts.astype("u4"),
        )

    def aggregate_counts(shard: Shard) -> pa.Table:
        senders, (keys, counts) = shard.receive("keys")
        _, key_ids = arrays.distinct(keys)
        totals = np.minimum(
            arrays.sum_by_index(key_ids, counts), np.iinfo("u4").max
        ).astype("u4")
        return shard.deal("counts", senders, totals[key_ids])

    return blocks.exchange.per_shard(aggregate_counts, blocks.map(emit_local_counts))


def read_corpus_counts(block: Shard) -> np.ndarray:
    """Return the corpus-wide count of each distinct key in a block, in ascending key order."""
    return block.read("counts")[0] if block.has("counts") else np.zeros(0, "u4")
