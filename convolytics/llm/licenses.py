"""License detection by aligning texts with notice templates using patience diff.

Words that occur exactly once in both a text window and the template are anchors. The longest
sequence of anchors in the same order on both sides is kept, and the gaps between them are aligned
recursively. The fraction of template words that are matched is the notice's *coverage*.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import takewhile
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolytics.llm import arrays, texts
from convolytics.llm.notices import COMMON_NOTICES, Notice

_NOTICES_SCHEMA = (
    "notices array<struct<license: string, coverage: double, start: int, end: int>>"
)
# Phrases this short must match contiguously; with insertions they would match ordinary text.
_MIN_PHRASE_WORDS = 3
_FILTER_SLOTS = 1 << 18


class _Template(NamedTuple):
    """A notice encoded as word ids, with its minimum match count and maximum span in words."""

    license: str
    words: list[int]
    key_words: set[int]
    needed: int
    span: float


class _Match(NamedTuple):
    """A template match. ``misfit`` is missing plus inserted minus matched words; lower is better."""

    misfit: int
    license: str
    coverage: float
    start: int
    end: int


def longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    result, chain = [], chains[-1] if chains else None
    while chain:
        pair, chain = chain
        result.append(pair)
    return result[::-1]


def _find_anchors(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Return the in-order position pairs of words that occur exactly once on each side.

    If there are none, fall back to the first occurrence of the rarest shared word.
    """
    text_counts = Counter(text)
    template_counts = Counter(template)
    unique_positions = {
        w: i
        for i, w in enumerate(template)
        if template_counts[w] == text_counts[w] == 1
    }
    if unique_positions:
        return longest_increasing_subsequence(
            [
                (i, unique_positions[w])
                for i, w in enumerate(text)
                if w in unique_positions
            ]
        )
    shared = [word for word in text_counts if word in template_counts]
    rarest = sorted(shared, key=lambda word: text_counts[word] + template_counts[word])[
        :1
    ]
    return [(text.index(word), template.index(word)) for word in rarest]


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Return the sorted (text position, template position) pairs of the matched words."""
    prefix_length = sum(1 for _ in takewhile(bool, map(eq, text, template)))
    prefix_length *= prefix_length >= _MIN_PHRASE_WORDS
    matched = [(pos, pos) for pos in range(prefix_length)]
    gaps = [((prefix_length - 1, prefix_length - 1), (len(text), len(template)))]
    while gaps:
        before, after = gaps.pop()
        text_start, template_start = before[0] + 1, before[1] + 1
        segments = text[text_start : after[0]], template[template_start : after[1]]
        if all(segments) and (
            anchors := [
                (text_start + i, template_start + j)
                for i, j in _find_anchors(*segments)
            ]
        ):
            matched += anchors
            gaps += zip([before, *anchors], [*anchors, after])
    return sorted(matched)


def _compile_templates(
    notices: Sequence[Notice], min_coverage: float, insertions: float | None
) -> tuple[np.ndarray, list[_Template]]:
    """Return the vocabulary of sorted word hashes, and the templates encoded as indices into it."""
    parts = [part for notice in notices for part in (notice.text, notice.key_words)]
    words = texts.split_words(pa.array(parts, pa.string()), texts.ALPHANUMERIC)
    vocabulary, word_ids = np.unique(words.hashes(), return_inverse=True)
    parts = [part.tolist() for part in np.split(word_ids, np.cumsum(words.counts))]
    templates = []
    for notice, body, keywords in zip(notices, parts[::2], parts[1::2]):
        min_matches = max(1, math.ceil(round(min_coverage * len(body), 9)))
        extra_words = max(len(body) - _MIN_PHRASE_WORDS, 0)
        max_span = (
            math.inf
            if insertions is None
            else len(body) + int(insertions * extra_words)
        )
        templates.append(
            _Template(notice.license, body, set(keywords), min_matches, max_span)
        )
    return vocabulary, templates


def _iter_candidate_windows(
    positions: np.ndarray, word_ids: np.ndarray, template: _Template
) -> Iterator[tuple]:
    """Iterate over windows with all the keywords and enough template words; no others can match.

    The most likely come first, ranked by template word count, then by matching opening words.
    """
    last_offset = template.needed - 1
    starts = np.flatnonzero(
        positions[last_offset:] - positions[: max(len(positions) - last_offset, 0)]
        < template.span
    )
    ends = np.searchsorted(positions, positions[starts] + template.span)
    for word in template.key_words:
        occurrences = np.flatnonzero(word_ids == word)
        has_word = np.searchsorted(occurrences, ends) > np.searchsorted(
            occurrences, starts
        )
        starts, ends = starts[has_word], ends[has_word]
    overlap = np.zeros(len(starts), np.int64)
    for word, count in Counter(template.words).items() if len(starts) else ():
        occurrences = np.flatnonzero(word_ids == word)
        overlap += np.minimum(
            np.searchsorted(occurrences, ends) - np.searchsorted(occurrences, starts),
            count,
        )
    starts, ends, overlap = (
        column[overlap >= template.needed] for column in (starts, ends, overlap)
    )
    template_prefix = template.words[:_MIN_PHRASE_WORDS]
    window_prefixes = word_ids.take(
        starts[:, None] + np.arange(len(template_prefix)), mode="clip"
    )
    order = np.lexsort(
        (-starts, -(window_prefixes == template_prefix).sum(axis=1), -overlap)
    )
    return zip(starts[order].tolist(), ends[order].tolist())


def _iter_matches(
    positions: np.ndarray, word_ids: np.ndarray, template: _Template
) -> Iterator[_Match]:
    in_template = np.isin(word_ids, template.words, kind="table")
    positions = positions[in_template]
    word_ids = word_ids[in_template]
    consumed = bytearray(in_template.sum())
    for window_start, window_end in _iter_candidate_windows(
        positions, word_ids, template
    ):
        # Skip the many windows that overlap an earlier match and have too few unconsumed words.
        if consumed.count(0, window_start, window_end) < template.needed:
            continue
        pairs = align(word_ids[window_start:window_end].tolist(), template.words)
        matched_words = {template.words[pos] for _, pos in pairs}
        if len(pairs) >= template.needed and template.key_words <= matched_words:
            low = window_start + pairs[0][0]
            high = window_start + pairs[-1][0] + 1
            consumed[low:high] = b"\x01" * (high - low)
            start = int(positions[low])
            stop = int(positions[high - 1]) + 1
            cost = len(template.words) + stop - start - 3 * len(pairs)
            yield _Match(
                cost, template.license, len(pairs) / len(template.words), start, stop
            )


def _scan(
    column: pa.Array, vocabulary: np.ndarray, templates: list[_Template]
) -> list[list]:
    words = texts.split_words(column, texts.ALPHANUMERIC)
    hashes = words.hashes()
    slots = (
        hashes.view(np.int64) % _FILTER_SLOTS,
        vocabulary.view(np.int64) % _FILTER_SLOTS,
    )
    hits = np.flatnonzero(np.isin(*slots, kind="table"))
    word_ids = np.searchsorted(vocabulary, hashes[hits], "right") - 1
    in_vocabulary = vocabulary[word_ids] == hashes[hits]
    hits, word_ids = hits[in_vocabulary], word_ids[in_vocabulary]

    # Pad between texts by the largest template span, so no match can cross a text boundary.
    templates = [t._replace(span=min(t.span, words.counts.max())) for t in templates]
    padding = max((template.span for template in templates), default=0)
    offsets = arrays.lengths_to_offsets(words.counts + padding)
    positions = hits + padding * arrays.parent_indices(words.counts)[hits]
    present_ids = set(np.flatnonzero(np.bincount(word_ids)).tolist())
    candidates = [
        template
        for template in templates
        if template.key_words <= present_ids
        and sum(word in present_ids for word in template.words) >= template.needed
    ]
    notices = [[] for _ in words.counts]
    is_covered = np.zeros(len(hashes), bool)
    for match in sorted(
        {
            m
            for template in candidates
            for m in _iter_matches(positions, word_ids, template)
        }
    ):
        row = np.searchsorted(offsets, match.start, "right") - 1
        span_covered = is_covered[
            match.start - padding * row : match.end - padding * row
        ]
        if span_covered.mean() < 0.5:
            span_covered[:] = True
            span = match.start - offsets[row], match.end - offsets[row]
            notices[row].append((match.license, match.coverage, *span))
    return notices


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = COMMON_NOTICES,
    min_coverage: float = 0.8,
    insertions: float | None = 1.0,
) -> DataFrame:
    """Find license notices anywhere in each text, ignoring case and punctuation.

    Returns one row per input row: ``doc_id``, the best matching ``license`` with its ``coverage``,
    and all ``notices``, best first, with spans as zero-based word offsets. When notices mostly
    overlap, only the best match is reported; ties go to the license that sorts first. A null text or
    one without a notice gets a null license and coverage 0. Empty input returns no rows.

    A match must contain at least ``min_coverage`` of its template's words in order. To allow for
    names, years or comment markers, it may include ``insertions`` extra words per template word
    after the third. If ``insertions`` is None, its span is unbounded. Scanning a text uses about 100
    bytes of task memory per word.
    """
    vocabulary, templates = _compile_templates(notices, min_coverage, insertions)
    scanned = texts.map_texts(
        texts.select_documents(docs),
        lambda batch: [_scan(batch["text"], vocabulary, templates)],
        _NOTICES_SCHEMA,
    )
    best_match = F.get("notices", 0)
    coverage = F.coalesce(best_match["coverage"], F.lit(0.0)).alias("coverage")
    return scanned.select(
        "doc_id", best_match["license"].alias("license"), coverage, "notices"
    )
