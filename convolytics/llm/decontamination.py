"""Detect benchmark contamination in documents with Wu-Manber multi-pattern search (1994).

The search operates on words rather than characters, and its patterns are the word n-grams (windows)
of the benchmark items. The last *block* of words in the current window indexes a shift table, which
gives how far the search can advance without missing a pattern. On a zero shift, the block's hash
selects a bucket of patterns, the hash of the first block filters them, and an exact word comparison
verifies each match.
"""

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolytics.llm import arrays, texts
from convolytics.sources.workspace import materialize

_BLOCK_WORDS = 3
# Each batch is split into segments of this many positions, scanned in lockstep by one cursor each.
_SEGMENT_WORDS = 64
_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


class _PatternTable(NamedTuple):
    """Distinct patterns of one length, sorted by key, with the items that contain each."""

    length: int
    block: int
    shifts: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray


class _BenchmarkIndex(NamedTuple):
    """The concatenated words of the benchmark items, with one table per pattern length.

    Separate tables keep short patterns from limiting the shift distance of long ones.
    """

    item_ids: pa.Array
    words: texts.Words
    tables: list[_PatternTable]


def _block_hashes(
    hashes: np.ndarray, starts: np.ndarray, block_size: int
) -> np.ndarray:
    block_hashes = hashes[starts]
    for offset in range(1, block_size):
        block_hashes = arrays.mix_hash(block_hashes) + hashes[starts + offset]
    return block_hashes


def _shift_table_slots(block_hashes: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    return block_hashes.view(np.int64) & len(shifts) - 1


def _bucket_keys(
    hashes: np.ndarray, starts: np.ndarray, length: int, block_size: int
) -> np.ndarray:
    """Pack each window's last-block hash (high 32 bits) and first-block hash (low) into a key."""
    suffix_hashes = _block_hashes(hashes, starts + length - block_size, block_size)
    return suffix_hashes << np.uint64(32) | _block_hashes(
        hashes, starts, block_size
    ) >> np.uint64(32)


def _build_benchmark_index(items: pa.Table, window: int) -> _BenchmarkIndex:
    words = texts.split_words(items["text"], texts.ALPHANUMERIC)
    hashes = words.hashes()
    item_offsets = arrays.lengths_to_offsets(words.counts)
    word_ids = (
        words.spell(np.arange(len(hashes))).dictionary_encode().indices.to_numpy()
    )
    lengths = np.minimum(words.counts, window)
    tables = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        window_counts = words.counts[rows] - length + 1
        starts, item_indices = arrays.concat_ranges(
            item_offsets[rows], window_counts
        ), np.repeat(rows, window_counts)
        block_size = min(_BLOCK_WORDS, math.ceil(length / 2))
        keys = _bucket_keys(hashes, starts, length, block_size)

        # Items often share windows, so deduplicate them into a single pattern.
        order = np.lexsort(
            [
                item_indices,
                *(word_ids[starts + offset] for offset in range(length)),
                keys,
            ]
        )
        keys, starts, item_indices = keys[order], starts[order], item_indices[order]
        is_new_pattern = arrays.run_start_mask(
            *(word_ids[starts + offset] for offset in range(length))
        )
        is_new_pair = is_new_pattern | arrays.run_start_mask(item_indices)
        item_bounds = np.append(
            np.flatnonzero(is_new_pattern[is_new_pair]), is_new_pair.sum()
        )
        keys, starts = keys[is_new_pattern], starts[is_new_pattern]

        max_shift = length - block_size + 1
        table_size = 16 << (len(starts) + len(rows) * max_shift).bit_length()
        shifts = np.full(table_size, max_shift, np.min_scalar_type(max_shift))
        for offset, shift in enumerate(reversed(range(max_shift))):
            shifts[
                _shift_table_slots(
                    _block_hashes(hashes, starts + offset, block_size), shifts
                )
            ] = shift
        tables.append(
            _PatternTable(
                length,
                block_size,
                shifts,
                keys,
                starts,
                item_bounds,
                item_indices[is_new_pair],
            )
        )
    return _BenchmarkIndex(items["item_id"].combine_chunks(), words, tables)


def _find_candidate_starts(hashes: np.ndarray, table: _PatternTable) -> np.ndarray:
    """Return the start positions of the windows that the shift table cannot rule out."""
    num_windows = len(hashes) - table.length + 1
    cursors = np.arange(0, num_windows, _SEGMENT_WORDS)
    segment_ends = np.minimum(cursors + _SEGMENT_WORDS, num_windows)
    candidates = [cursors[:0]]
    while len(cursors):
        block_hashes = _block_hashes(
            hashes, cursors + table.length - table.block, table.block
        )
        shifts = table.shifts[_shift_table_slots(block_hashes, table.shifts)]
        candidates.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        cursors, segment_ends = (
            cursors[cursors < segment_ends],
            segment_ends[cursors < segment_ends],
        )
    return np.concatenate(candidates)


def _find_occurrences(
    words: texts.Words,
    hashes: np.ndarray,
    rows: np.ndarray,
    item_words: texts.Words,
    table: _PatternTable,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and pattern index of every verified match."""
    starts = _find_candidate_starts(hashes, table)
    starts = starts[rows[starts] == rows[starts + table.length - 1]]
    keys = _bucket_keys(hashes, starts, table.length, table.block)
    bucket_starts = np.searchsorted(table.keys, keys)
    bucket_sizes = np.searchsorted(table.keys, keys, "right") - bucket_starts
    starts = np.repeat(starts, bucket_sizes)
    patterns = arrays.concat_ranges(bucket_starts, bucket_sizes)
    for offset in range(table.length):
        expected = item_words.spell(table.starts[patterns] + offset)
        is_match = pc.equal(words.spell(starts + offset), expected).to_numpy(
            zero_copy_only=False
        )
        starts = starts[is_match]
        patterns = patterns[is_match]
    return starts, patterns


def _distinct_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(rows << 32 | values), 1 << 32)


def _search_batch(batch: pa.RecordBatch, benchmark: _BenchmarkIndex) -> list:
    words = texts.split_words(batch["text"], texts.ALPHANUMERIC)
    hashes = words.hashes()
    rows = arrays.parent_indices(words.counts)
    is_hit = np.zeros(len(hashes), bool)
    row_item_pairs = [np.zeros((2, 0), np.int64)]
    for table in benchmark.tables:
        starts, patterns = _find_occurrences(
            words, hashes, rows, benchmark.words, table
        )
        for offset in range(table.length):
            is_hit[starts + offset] = True
        matched_rows, patterns = _distinct_pairs(rows[starts], patterns)
        item_starts = table.item_bounds[patterns]
        item_counts = table.item_bounds[patterns + 1] - item_starts
        row_item_pairs.append(
            [
                np.repeat(matched_rows, item_counts),
                table.items[arrays.concat_ranges(item_starts, item_counts)],
            ]
        )

    hits = np.flatnonzero(is_hit)
    positions = (hits - arrays.lengths_to_offsets(words.counts)[rows[hits]]).astype(
        np.int32
    )
    matched_rows, item_indices = _distinct_pairs(
        *np.concatenate(row_item_pairs, axis=1)
    )
    return [
        words.counts,
        arrays.to_list_array(positions, np.bincount(rows[hits], minlength=len(batch))),
        arrays.to_list_array(
            benchmark.item_ids.take(item_indices),
            np.bincount(matched_rows, minlength=len(batch)),
        ),
    ]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 8 << 20
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words from a ``benchmark`` item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than ``window`` is a single pattern; an item with no words or null text matches nothing.

    Returns one row per document with ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions
    of the words covered by any match) and the sorted, distinct ``item_ids`` as strings. An item
    with a null ID contributes to ``hit_words`` but not ``item_ids``. Rows with the same ``doc_id``,
    including null, are aggregated together. Empty input returns no rows, and an empty benchmark
    produces no hits. Each text is processed by a single task, using memory proportional to its
    length.

    Only the pattern tables for about ``part_bytes`` of items are held in memory at a time; a larger
    benchmark is partitioned and searched in sequential scans.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    item_bytes = F.octet_length("text").cast("long") + F.coalesce(
        F.octet_length("item_id"), F.lit(0)
    )
    items = items.filter(F.col("text") != "").distinct()
    num_parts = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / part_bytes)

    scans = []
    for part in range(num_parts):
        part_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == part
        ).toArrow()
        search = partial(
            _search_batch, benchmark=_build_benchmark_index(part_items, window)
        )
        scan = texts.map_texts(texts.select_documents(docs), search, _HITS_SCHEMA)
        # The first scan keeps every document. Later scans materialize only their hits, so their
        # pattern tables can be freed.
        scans.append(
            materialize(scan.filter(F.size("hit_words") > 0)) if scans else scan
        )

    def merge_arrays(column: str):
        values = F.array_distinct(F.flatten(F.collect_set(column)))
        return F.sort_array(F.array_compact(values)).alias(column)

    by_document = reduce(DataFrame.union, scans).groupBy("doc_id")
    n_words = F.max("n_words").alias("n_words")
    return by_document.agg(n_words, merge_arrays("hit_words"), merge_arrays("item_ids"))
