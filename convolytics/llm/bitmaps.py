"""Bitmap filter for pruning dissimilar pairs in set similarity joins (Sandes et al., 2020).

Each element toggles one bit of its set's bitmap. Common elements toggle the same bits, so the
Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference. A
bitmap has one to two bits per element, and its width is a power of two, so a wide bitmap can be
XOR-folded to match a narrower one.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from convolytics.llm import arrays

_WORD_BITS, _WORD_BYTES = 64, 8


def parity_bitmap(elements: np.ndarray, size: int) -> bytes:
    """Build the XOR bitmap of uniformly distributed hashes, sized for a set of ``size`` elements."""
    num_bits = max(_WORD_BITS, 1 << int(size - 1).bit_length())
    return np.packbits(
        np.bincount(elements & num_bits - 1, minlength=num_bits) & 1
    ).tobytes()


class CandidateSets(NamedTuple):
    """Candidate sets grouped into lists, sorted by list and then by set size.

    Each bitmap covers the ``shared`` elements that its set may have in common with other sets.
    ``reach`` is the maximum size of a set that it can match within the same list.
    """

    lists: np.ndarray
    sizes: np.ndarray
    shared: np.ndarray
    reach: np.ndarray
    bitmaps: pa.LargeBinaryArray


def _fold_bitmaps(bitmaps: pa.LargeBinaryArray, width: int) -> np.ndarray:
    """XOR-fold bitmaps of at least ``width`` bytes to that width, one row of 64-bit words each."""
    data, widths = arrays.from_binary_array(bitmaps)
    chunks = data.view(np.uint64).reshape(-1, width // _WORD_BYTES)
    return np.bitwise_xor.reduceat(
        chunks, arrays.lengths_to_offsets(widths // width)[:-1]
    )


def label_candidate_clusters(sets: CandidateSets, threshold: Fraction) -> np.ndarray:
    """Label sets so that two in a list share a label if their similarity may reach ``threshold``.

    The search is vectorized across lists: each round compares one set per list with the larger sets
    up to its ``reach``. Pairs that already share a label are skipped.
    """
    list_keys = np.cumsum(arrays.run_start_mask(sets.lists)) << 40
    ends = np.searchsorted(
        list_keys + sets.sizes, list_keys + sets.reach.astype(np.int64), "right"
    )
    labels = np.arange(len(list_keys))
    widths = arrays.from_binary_array(sets.bitmaps)[1]
    pair_counts = np.maximum(ends - labels - 1, 0)
    for width in np.unique(widths[pair_counts > 0]):
        is_wide = widths >= width
        folded = _fold_bitmaps(sets.bitmaps.filter(is_wide), width)
        row_index = np.cumsum(is_wide) - 1
        probes = np.flatnonzero((widths == width) & (pair_counts > 0))
        rounds = arrays.concat_ranges(0, np.diff(arrays.run_offsets(list_keys[probes])))
        for batch in np.split(
            probes[np.argsort(rounds)], np.cumsum(np.bincount(rounds))[:-1]
        ):
            a = np.repeat(batch, pair_counts[batch])
            b = arrays.concat_ranges(batch + 1, pair_counts[batch])
            should_compare = (labels[a] != labels[b]) & (sets.sizes[a] <= sets.reach[b])
            a, b = a[should_compare], b[should_compare]
            hamming = np.bitwise_count(folded[row_index[a]] ^ folded[row_index[b]]).sum(
                1, np.int64
            )
            max_overlap = (sets.shared[a] + sets.shared[b] - hamming) // 2
            min_union = sets.sizes[a] + sets.sizes[b] - max_overlap
            if (
                passes := max_overlap * threshold.denominator
                >= min_union * threshold.numerator
            ).any():
                label_map = np.arange(len(labels))
                label_map[labels[b[passes]]] = labels[a[passes]]
                labels = label_map[labels]
    return labels
