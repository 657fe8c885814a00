"""Exact substring deduplication with a sharded suffix array.

A *window* is the first ``min_bytes`` of a suffix. Equal windows must land in the same shard, so
they are partitioned by their *anchor* (minimizer): the short substring with the smallest hash.
Adjacent windows usually share an anchor and are shuffled together as one *piece* of text.

1. Count anchors across the corpus. A window whose anchor occurs only once cannot be a duplicate.
2. Shuffle the remaining pieces by anchor, sending only the earliest copy of byte-identical ones.
3. In each shard, sort the suffixes with the difference-cover algorithm and compare adjacent
   prefixes. Among equal windows, all but the earliest are marked for removal from their documents.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from convolytics.llm import arrays, shards, texts
from convolytics.llm.shards import Shard
from convolytics.llm.suffixes import shares_prefix_with_previous, build_suffix_array

_RESULT_SCHEMA = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary, text string"
_SORT_BYTES = 1 << 17
_SPLIT_WINDOWS = 1 << 18
_SCAN_BYTES = 1 << 15
_BYTE_HASHES = arrays.mix_hash(np.arange(1, 257)).astype(np.uint32)


class _Pieces(NamedTuple):
    """Byte spans of a block in ascending order, each with the anchor that its windows share."""

    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Pieces":
        return _Pieces(*(column[indexer] for column in self))


def _find_anchor_positions(
    data: np.ndarray, window: int, anchor_len: int
) -> np.ndarray:
    """Return the start position of each window's anchor. Ties go to the leftmost candidate."""
    hashes, width = _BYTE_HASHES.take(data), 1
    while width < anchor_len:
        left = hashes[:-width]
        hashes = (left ^ left >> np.uint32(15)) * np.uint32(0x9E3779B1) + hashes[width:]
        width *= 2
    min_keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    n_candidates, width = window - anchor_len + 1, 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width += step
    return min_keys & (1 << 31) - 1


def _compute_doc_offsets(docs: pa.Table) -> np.ndarray:
    """Return each document's byte offset in its block.

    A separator byte keeps the spans of adjacent documents from merging.
    """
    return arrays.lengths_to_offsets(texts.byte_lengths(docs["text"]) + 1)


def _split_into_pieces(docs: pa.Table, window: int) -> tuple[np.ndarray, _Pieces]:
    """Return a block's bytes and pieces that cover each window of each document exactly once."""
    data = np.frombuffer(b" ".join([*texts.to_utf8_bytes(docs["text"]), b""]), np.uint8)
    anchor_len = 1 << max(0, (window // 3).bit_length() - 1)
    doc_offsets = _compute_doc_offsets(docs)
    tail_lengths = np.minimum(np.diff(doc_offsets), window)
    crosses_end = np.zeros(len(data), bool)
    crosses_end[arrays.concat_ranges(doc_offsets[1:] - tail_lengths, tail_lengths)] = (
        True
    )

    piece_batches = [np.zeros((3, 0), np.int64)]
    for chunk_start in range(0, len(data) - window + 1, _SCAN_BYTES):
        chunk = data[chunk_start : chunk_start + _SCAN_BYTES + window - 1]
        positions = _find_anchor_positions(chunk, window, anchor_len)
        positions[crosses_end[chunk_start : chunk_start + len(positions)]] = -1
        bounds = arrays.run_offsets(positions)
        run_anchors = positions[bounds[:-1]]
        runs = np.stack(
            [
                chunk_start + bounds[:-1],
                np.diff(bounds) + window - 1,
                chunk_start + run_anchors,
            ]
        )
        piece_batches.append(runs[:, run_anchors >= 0])
    starts, lengths, positions = np.concatenate(piece_batches, axis=1)
    anchors = texts.hash_spans(data, positions, np.full(len(positions), anchor_len))
    return data, _Pieces(starts, lengths, anchors)


def _is_first_occurrence(values: pa.Array) -> np.ndarray:
    """Return a mask that is true at the first occurrence of each value."""
    codes = values.dictionary_encode().indices.to_numpy()
    return arrays.run_start_mask(np.maximum.accumulate(codes))


def _route_pieces(
    block: Shard, docs: pa.Table, window: int, crowd: int, count: int
) -> pa.Table:
    """Partition the candidate duplicate pieces across ``count`` shards by anchor.

    An anchor that occurs more than ``crowd`` times is a hot key that would skew its shard, so its
    windows are partitioned individually by their own hash.
    """
    data, pieces = _split_into_pieces(docs, window)
    anchor_counts = shards.read_corpus_counts(block)[arrays.distinct(pieces.anchors)[1]]
    doc_ids = docs["doc_id"].to_numpy()
    doc_ends = _compute_doc_offsets(docs)[1:]
    messages, duplicate_spans = [], []

    def deduplicate(batch: _Pieces) -> tuple[_Pieces, pa.Array]:
        values = texts.spans_to_arrow(data, batch.starts, batch.lengths)
        is_first = _is_first_occurrence(values)
        duplicates = batch.take(~is_first)
        duplicate_spans.append(
            arrays.merge_spans(
                duplicates.starts, duplicates.starts + duplicates.lengths
            )
        )
        return batch.take(is_first), values.filter(is_first)

    def send(batch: _Pieces, values: pa.Array) -> None:
        order = arrays.stable_argsort(batch.anchors)
        starts, _, anchors = batch.take(order)
        ids = doc_ids[np.searchsorted(doc_ends, starts, "right")]
        columns = ids, starts, anchors.astype("u4"), values.take(order)
        messages.append(
            block.deal("pieces", shards.hash_to_shard(anchors, count), *columns)
        )

    send(*deduplicate(pieces.take((anchor_counts > 1) & (anchor_counts <= crowd))))
    hot_pieces, _ = deduplicate(pieces.take(anchor_counts > crowd))
    for chunk in arrays.split_by_weight(
        hot_pieces.lengths - window + 1, _SPLIT_WINDOWS
    ):
        starts = arrays.concat_ranges(
            hot_pieces.starts[chunk], hot_pieces.lengths[chunk] - window + 1
        )
        lengths = np.full(len(starts), window)
        send(
            *deduplicate(
                _Pieces(starts, lengths, texts.hash_spans(data, starts, lengths))
            )
        )
    starts, ends = arrays.merge_spans(*np.concatenate(duplicate_spans, axis=1))
    messages.append(
        block.deal("copies", np.full(len(starts), block.number), starts, ends - starts)
    )
    return pa.concat_tables(messages).combine_chunks()


def _find_repeated_windows(
    values: pa.Array, piece_ranks: np.ndarray, window: int
) -> np.ndarray:
    """Find runs of windows that duplicate an earlier window.

    Returns rows of piece index, offset and length in bytes. ``piece_ranks`` orders the pieces by
    their position in the corpus.
    """
    data, lengths = arrays.from_binary_array(values)
    piece_idx = arrays.parent_indices(lengths - window + 1)
    offsets = arrays.concat_ranges(0, lengths - window + 1)
    window_at = np.full(len(data), -1)
    window_at[arrays.lengths_to_offsets(lengths)[piece_idx] + offsets] = np.arange(
        len(piece_idx)
    )

    suffixes = build_suffix_array(data.astype(np.int64) + 1, window)
    suffixes = suffixes[window_at[suffixes] >= 0]
    is_group_start = ~shares_prefix_with_previous(data, suffixes, window)
    windows = window_at[suffixes]
    ranks = (piece_ranks[piece_idx] * window + offsets)[windows]
    min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]

    repeated = np.sort(windows[ranks > min_ranks])
    bounds = arrays.run_offsets(
        piece_idx[repeated], repeated - np.arange(len(repeated))
    )
    run_starts = repeated[bounds[:-1]]
    return np.stack(
        [piece_idx[run_starts], offsets[run_starts], np.diff(bounds) + window - 1]
    )


def _find_repeats(shard: Shard, window: int) -> pa.Table:
    """Find the byte spans that duplicate earlier text and send them to their source blocks."""
    spans = []
    if shard.has("copies"):
        blocks, (starts, lengths) = shard.receive("copies")
        spans.append((blocks, starts, lengths))
    if shard.has("pieces"):
        blocks, (doc_ids, starts, anchors, values) = shard.receive("pieces")
        lengths = texts.byte_lengths(values)
        corpus_order = np.lexsort((starts, doc_ids))
        is_first = _is_first_occurrence(values.take(corpus_order))
        first_idx = corpus_order[is_first]
        duplicate_idx = corpus_order[~is_first]
        spans.append(
            (blocks[duplicate_idx], starts[duplicate_idx], lengths[duplicate_idx])
        )

        # Windows with different anchors cannot match, so sort in cache-sized batches of anchors.
        anchor_order = arrays.stable_argsort(anchors[first_idx])
        bounds = arrays.run_offsets(anchors[first_idx[anchor_order]])
        anchor_bytes = arrays.reduce_lists(lengths[first_idx[anchor_order]], bounds)
        for chunk in arrays.split_by_weight(anchor_bytes, _SORT_BYTES):
            ranks = anchor_order[bounds[chunk.start] : bounds[chunk.stop]]
            piece_idx, offsets, span_lengths = _find_repeated_windows(
                values.take(first_idx[ranks]), ranks, window
            )
            piece_idx = first_idx[ranks[piece_idx]]
            spans.append((blocks[piece_idx], starts[piece_idx] + offsets, span_lengths))
    return shard.deal("spans", *np.concatenate(spans, axis=1))


def _remove_spans(block: Shard, docs: pa.Table) -> pa.Table:
    doc_sizes = texts.byte_lengths(docs["text"])
    doc_offsets = _compute_doc_offsets(docs)
    starts, lengths = (
        block.read("spans") if block.has("spans") else np.zeros((2, 0), np.int64)
    )
    starts, ends = arrays.merge_spans(starts, starts + lengths)
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    starts = starts - doc_offsets[doc_idx]
    ends = ends - doc_offsets[doc_idx]
    span_counts = np.bincount(doc_idx, minlength=len(doc_sizes))

    kept_bytes = texts.to_utf8_bytes(docs["text"])
    valid_utf8 = docs["text"].cast(pa.large_binary()).to_pylist()
    bounds = arrays.lengths_to_offsets(span_counts)
    for row in np.flatnonzero(span_counts):
        row_spans = slice(bounds[row], bounds[row + 1])
        kept_ranges = zip(
            [0, *ends[row_spans].tolist()], [*starts[row_spans].tolist(), None]
        )
        segments = [kept_bytes[row][start:end] for start, end in kept_ranges]
        kept_bytes[row] = b"".join(segments)
        valid_utf8[row] = "".join(
            segment.decode(errors="ignore") for segment in segments
        ).encode()

    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    result_columns = {
        "n_bytes": doc_sizes,
        "spans": arrays.to_list_array(spans, span_counts),
        "kept": pa.array(kept_bytes, pa.binary()),
        "text": pa.array(valid_utf8, pa.binary()).view(pa.string()),
    }
    passthrough = docs.drop_columns(["text", "shard"])
    return pa.table(
        {**dict(zip(passthrough.column_names, passthrough.columns)), **result_columns}
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    carry: Column | None = None,
    crowded_anchor: int = 10_000,
    block_bytes: int = shards.BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs earlier.

    Occurrences are ordered by document id, then by start offset. They may overlap, never cross
    document boundaries, and are matched against the original input. Equality is checked on bytes,
    not hashes.

    Returns one row per document: ``doc_id``, the passthrough column ``carry`` if given,
    ``n_bytes``, the maximal removed ``spans`` as byte offsets, the ``kept`` bytes, and ``text``,
    which is ``kept`` without any character split by a span boundary. A null text is treated as
    empty and stays null. Rows with a null id are dropped, and rows are deduplicated by id.
    ``crowded_anchor`` (the hot-key threshold) and ``block_bytes`` affect performance only. Empty
    input returns no rows. Each text is loaded in full by a single task, using memory proportional
    to its length.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    input_df = texts.select_documents(
        docs, *([] if carry is None else [carry.alias("carry")])
    )
    blocks = shards.DocumentBlocks(input_df, block_bytes)
    counts_df = shards.count_corpus_keys(
        blocks, lambda batch: _split_into_pieces(batch, min_bytes)[1].anchors, 8
    )
    route_fn = partial(
        _route_pieces, window=min_bytes, crowd=crowded_anchor, count=blocks.shards(1)
    )
    pieces_df = blocks.join(counts_df, route_fn, shards.MESSAGE_SCHEMA)
    spans_df = blocks.exchange.per_shard(
        partial(_find_repeats, window=min_bytes), pieces_df
    )
    schema = StructType(
        [*input_df.drop("text").schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return blocks.join(spans_df, _remove_spans, schema)
