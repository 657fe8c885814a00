"""Find all runs in a sequence using string synchronising sets (Kempa and Kociumaka, 2019).

At scale t, whether a position is *synchronising* depends only on its *context*, the 2t symbols
starting there. About one in every t/2 positions qualifies. Inside a run, these positions therefore
recur once per period. For periods from t up to 2t a context spans a whole period, so the next
position with an equal context is exactly one period later. With four repeats, every run is long
enough to contain such a pair.

Hashes only generate candidate periods. Every run is verified and delimited on the actual symbols.
"""

from typing import NamedTuple

import numpy as np

from convolytics.llm import arrays

MIN_REPEATS = 4

# At smaller scales nearly every position would be synchronising.
_INITIAL_SCALE = 8
_EXCLUDED_HASH = np.iinfo(np.uint64).max
# 2**64 divided by the golden ratio. Makes a window's hash depend on the order of its two halves.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Half-open intervals of a sequence, each with a period."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    def take(self, indexer: np.ndarray) -> "Runs":
        """Select runs by index array or boolean mask."""
        return Runs(*(column[indexer] for column in self))


def _concat_runs(run_sets: list[Runs]) -> Runs:
    return Runs(*map(np.concatenate, zip(*run_sets)))


def _find_true_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _double_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine window hashes into hashes of twice the ``width``. The last windows wrap around."""
    return arrays.mix_hash(hashes * _HASH_MULTIPLIER + np.roll(hashes, -width))


def find_short_period_runs(symbols: np.ndarray, period: int, min_repeats: int) -> Runs:
    """Find the runs of one short period by comparing the sequence with a shifted copy."""
    starts, ends = _find_true_ranges(symbols[period:] == symbols[:-period])
    runs = Runs(starts, ends + period, np.full(len(starts), period))
    return runs.take(runs.ends - runs.starts >= min_repeats * period)


def synchronising_positions(
    hashes: np.ndarray, scale: int, periodic: np.ndarray
) -> np.ndarray:
    """Return the positions whose first or last window has the minimum hash in their context.

    Windows at the ``periodic`` positions are excluded. Their hashes recur so often that they
    would select nearly every position.
    """
    ranks = hashes.copy()
    ranks[periodic] = _EXCLUDED_HASH
    rolling_min, width = ranks, 1
    while width < scale:
        rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(ranks[:-scale], ranks[scale:])
    return np.flatnonzero(
        (endpoint_min <= rolling_min[:-1]) & (endpoint_min != _EXCLUDED_HASH)
    )


def _find_candidates(
    positions: np.ndarray, contexts: np.ndarray, scale: int
) -> tuple[np.ndarray, ...]:
    """Return positions whose context next occurs [scale, 2 * scale) later, and those distances."""
    order = arrays.stable_argsort(contexts)
    positions = positions[order]
    contexts = contexts[order]
    distances = np.diff(positions)
    is_candidate = (
        (contexts[1:] == contexts[:-1]) & (distances >= scale) & (distances < 2 * scale)
    )
    return positions[:-1][is_candidate], distances[is_candidate]


def _verify_candidates(
    symbols: np.ndarray, positions: np.ndarray, periods: np.ndarray, min_repeats: int
) -> Runs:
    """Return the maximal repetitions around the candidate positions.

    A run's candidates are at most one period apart, so their neighbourhoods merge into one span
    that covers it. Each span is compared with its shifted copy once, which keeps the cost linear
    in the run length.
    """
    size = len(symbols)
    period_offsets = periods * (size + 1)
    span_starts = period_offsets + np.maximum(positions - periods, 0)
    span_ends = period_offsets + np.minimum(positions + 3 * periods + 1, size - periods)
    span_starts, span_ends = arrays.merge_spans(span_starts, span_ends)
    period, index = np.divmod(
        arrays.concat_ranges(span_starts, span_ends - span_starts), size + 1
    )
    starts, ends = _find_true_ranges(symbols[index] == symbols[index + period])
    # A match that touches its span boundary has a shorter period, and is found under that period.
    span_offsets = arrays.lengths_to_offsets(span_ends - span_starts)
    is_interior = np.searchsorted(span_offsets, starts) == np.searchsorted(
        span_offsets, ends, "right"
    )
    runs = Runs(index[starts], index[ends - 1] + 1 + period[starts], period[starts])
    return runs.take(
        is_interior & (runs.ends - runs.starts >= min_repeats * runs.periods)
    )


def _periodic_window_mask(
    runs: Runs, positions: np.ndarray, scale: int, min_repeats: int
) -> np.ndarray:
    """Return indices of the ``positions`` whose window holds ``min_repeats`` periods of a known run."""
    regions = runs.take(
        (runs.periods * min_repeats <= scale) & (runs.ends - runs.starts >= scale)
    )
    start_indices = np.searchsorted(positions, regions.starts)
    return arrays.concat_ranges(
        start_indices,
        np.searchsorted(positions, regions.ends - scale, "right") - start_indices,
    )


def find_runs(
    symbols: np.ndarray, lengths: np.ndarray, min_repeats: int = MIN_REPEATS
) -> Runs:
    """Find every maximal interval that repeats its smallest period at least ``min_repeats`` times.

    ``symbols`` is a concatenation of sequences with the given lengths. Each must start and end
    with a sentinel that occurs nowhere else. A sequence is dropped from the search once it is too
    short for the current scale. Results are sorted by start and period.
    """
    run_sets = [
        find_short_period_runs(symbols, period, min_repeats)
        for period in range(1, _INITIAL_SCALE)
    ]
    hashes, scale = arrays.mix_hash(symbols), 1
    while scale < _INITIAL_SCALE:
        hashes = _double_window_hashes(hashes, scale)
        scale = 2 * scale

    positions = np.arange(len(symbols))
    while (is_long := lengths >= min_repeats * scale).any():
        if not is_long.all():
            keep_mask = np.repeat(is_long, lengths)
            positions = positions[keep_mask]
            hashes = hashes[keep_mask]
            lengths = lengths[is_long]
        periodic = _periodic_window_mask(
            _concat_runs(run_sets), positions, scale, min_repeats
        )
        sync_indices = synchronising_positions(hashes, scale, periodic)
        hashes = _double_window_hashes(hashes, scale)
        candidates = _find_candidates(
            positions[sync_indices], hashes[sync_indices], scale
        )
        run_sets.append(_verify_candidates(symbols, *candidates, min_repeats))
        scale *= 2

    runs = _concat_runs(run_sets)
    runs = runs.take(np.lexsort((runs.periods, runs.ends, runs.starts)))
    # Deduplicate, since multiples of a run's period yield the same interval.
    runs = runs.take(arrays.run_start_mask(runs.starts, runs.ends))
    return runs.take(np.lexsort((runs.periods, runs.starts)))
