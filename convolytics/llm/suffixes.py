"""Suffix array construction with the DC3 algorithm (Kärkkäinen and Sanders, 2003)."""

import numpy as np

from convolytics.llm import arrays
from convolytics.llm.texts import uint64_windows


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of positive ``symbols``, sorted on at least the first ``depth`` symbols.

    Suffixes at positions 1 and 2 modulo 3 form the sample. Their leading triples are sorted and
    ranked, the string of ranks is sorted recursively, and the non-sample suffixes are merged in.
    """
    size = len(symbols)
    padded = np.zeros(size + 4, np.int64)
    padded[:size] = symbols
    base = int(padded.max()) + 1
    pairs = padded[:-1] * base + padded[1:]
    if base * base * max(base, size + 2) >= 1 << 63:
        _, pairs = arrays.distinct(pairs)

    # The first half always ends in padding, so no comparison crosses into the second half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = pairs[sample] * base + padded[sample + 2]
    order = arrays.stable_argsort(triples)
    is_run_start = arrays.run_start_mask(triples[order])
    if depth > 3 and not is_run_start.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_run_start)
        order = build_suffix_array(triple_ranks, -(-depth // 3))
    return _merge_non_sample_suffixes(padded, pairs, sample[order], size)


def _merge_non_sample_suffixes(
    symbols: np.ndarray, pairs: np.ndarray, sample: np.ndarray, size: int
) -> np.ndarray:
    """Merge the suffixes at multiples of 3 into the sorted sample.

    After one or two symbols, a non-sample suffix and a sample suffix both continue with sample
    suffixes, whose ranks decide the comparison.
    """
    ranks = np.zeros(size + 3, np.int64)
    radix = size + 2
    ranks[sample] = np.arange(1, len(sample) + 1)
    is_mod1 = sample % 3 == 1
    non_sample = sample[is_mod1] - 1
    non_sample = non_sample[arrays.stable_argsort(symbols[non_sample])]

    num_smaller = np.zeros(len(non_sample), np.int64)
    for prefixes, offset, sample_subset in (symbols, 1, sample[is_mod1]), (
        pairs,
        2,
        sample[~is_mod1],
    ):
        keys = prefixes[: size + 1] * radix + ranks[offset : size + 1 + offset]
        num_smaller += np.searchsorted(keys[sample_subset], keys[non_sample])

    # Suffixes tied to the full depth are in arbitrary order, so force positions to be monotonic.
    positions = np.maximum.accumulate(num_smaller) + np.arange(len(non_sample))
    merged = np.full(len(sample) + len(non_sample), -1)
    merged[positions] = non_sample
    merged[merged < 0] = sample
    return merged[len(merged) - size :]


def shares_prefix_with_previous(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first ``length`` bytes match the previous entry's."""
    windows = uint64_windows(data)
    unused_bits = np.uint64(8 * max(0, 8 - length))
    candidates = np.arange(1, len(suffixes))
    for offset in [max(0, length - 8), *range(0, length - 8, 8)]:
        difference = (
            windows[suffixes[candidates] + offset]
            ^ windows[suffixes[candidates - 1] + offset]
        )
        candidates = candidates[difference << unused_bits == 0]
    is_match = np.zeros(len(suffixes), bool)
    is_match[candidates] = True
    return is_match
