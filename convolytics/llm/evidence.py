"""Junk and toxicity classifiers trained on labelled documents.

Both are logistic regressions. The junk model uses text shape features (symbols, capitalisation
and repetition) and the document frequencies of words and byte n-grams in good and junk texts.
The toxicity model uses *markers*: words and stems that occur almost exclusively in toxic text.
A few markers are enough to flag a document of any length.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolytics.llm import arrays, texts
from convolytics.llm.logistic import fit_logistic, sigmoid
from convolytics.llm.scratch import Scratch
from convolytics.operators.joins import broadcast_if_small

_SLOT_BITS = 26
_STEM_BYTES = 5
# Document frequencies are indexed by term type (word, prefix, suffix), class, fold and hash slot.
_USAGE_BITS, _GRAM_BYTES = 16, 3
_TERM_COUNTS_SHAPE = 3, 2, 2, 1 << _USAGE_BITS
# P(toxic | document contains a marker), and the prior probability that a term is a marker.
_MARKER_PRECISION, _MARKER_PRIOR = 0.97, 1e-4
_CERTAIN_LOG_ODDS = 10.0
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\v\f\r",
    b"\n",
    b".,;:'\"()-?@/=_",
    b"!",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        _NUM_BYTE_CLASSES - 1,
    )
    for byte in range(256)
)


class ToxicityMarkers(NamedTuple):
    """Sorted term hash slots, their marker log odds, and the update per clean or toxic document."""

    slots: np.ndarray
    log_odds: np.ndarray
    per_clean: float
    per_toxic: float


class DocumentClassifier(NamedTuple):
    """Term statistics, coefficients and intercepts of both models, and the junk label rate."""

    markers: ToxicityMarkers
    usage: np.ndarray
    junk: tuple[np.ndarray | float, float]
    toxic: tuple[np.ndarray | float, float]
    junk_share: float


def _distinct_doc_hashes(
    rows: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document row, truncated hash) pairs."""
    keys = np.sort(rows << bits | (hashes >> np.uint64(64 - bits)).view(np.int64))
    keys = keys[arrays.run_start_mask(keys)]
    return keys >> bits, keys & (1 << bits) - 1


def _shape_features(column: pa.Array) -> np.ndarray:
    """Compute byte class ratios, repetition ratios, mean word length and word count per text."""
    num_docs = len(column)
    byte_lengths = texts.byte_lengths(column)
    class_ids = np.frombuffer(
        b"".join(texts.to_utf8_bytes(column)).translate(_BYTE_CLASS_LOOKUP), np.uint8
    )
    flat_indices = (
        np.repeat(np.arange(num_docs) * _NUM_BYTE_CLASSES, byte_lengths) + class_ids
    )
    class_counts = np.bincount(
        flat_indices, minlength=num_docs * _NUM_BYTE_CLASSES
    ).reshape(num_docs, _NUM_BYTE_CLASSES)

    words = texts.split_words(column, texts.NON_SPACE)
    hashes = words.hashes()
    rows = arrays.parent_indices(words.counts)
    prev_hashes = np.where(arrays.run_start_mask(rows), 0, np.roll(hashes, 1))
    repeat_counts = [np.bincount(rows[hashes == prev_hashes], minlength=num_docs)]
    for ngram_hashes in hashes, arrays.mix_hash(prev_hashes) + hashes:
        distinct_counts = np.bincount(
            _distinct_doc_hashes(rows, ngram_hashes, 40)[0], minlength=num_docs
        )
        repeat_counts.append(words.counts - distinct_counts)

    # Smooth the denominators so that very short texts do not produce extreme ratios.
    ratios = np.vstack(
        [
            class_counts.T / (byte_lengths + 20),
            np.array(repeat_counts) / (words.counts + 4),
        ]
    ).T
    log_lengths = np.log1p([byte_lengths / (words.counts + 1), words.counts]).T
    return np.hstack([ratios, np.sqrt(ratios), log_lengths])


def _extract_word_grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct (row, hash slot) pairs for words, then word prefixes, then word suffixes."""
    data, starts, lengths, counts = texts.split_words(column, texts.ALPHABETIC)
    rows = arrays.parent_indices(counts)
    affix_lengths = np.minimum(lengths, _GRAM_BYTES)
    for spans in (
        (starts, lengths),
        (starts, affix_lengths),
        (starts + lengths - affix_lengths, affix_lengths),
    ):
        yield _distinct_doc_hashes(rows, texts.hash_spans(data, *spans), _USAGE_BITS)


def _assign_fold(column: pa.Array) -> np.ndarray:
    """Assign each text to one of two folds. Exact duplicates always share a fold."""
    return (arrays.mix_hash(texts.byte_lengths(column)) % 2).astype(np.int64)


def _count_terms_by_class(sample_df: DataFrame) -> np.ndarray:
    """Count the good and junk documents containing each word, prefix and suffix, per fold."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_counts = np.zeros(_TERM_COUNTS_SHAPE, np.int32)
        for batch in texts.slice_batches(batches):
            class_fold = 2 * batch["junk"].cast(pa.int64()).to_numpy() + _assign_fold(
                batch["text"]
            )
            for counts, (rows, slots) in zip(
                term_counts, _extract_word_grams(batch["text"])
            ):
                np.add.at(
                    counts.ravel(), class_fold[rows] << _USAGE_BITS | slots, np.int32(1)
                )
        flat_indices = np.flatnonzero(term_counts).astype(np.int32)
        yield pa.record_batch(
            [flat_indices, term_counts.flat[flat_indices]], ["cell", "times"]
        )

    labelled_df = sample_df.filter(F.col("junk").isNotNull()).select("text", "junk")
    totals = (
        labelled_df.mapInArrow(count_partition, "cell int, times int")
        .groupBy("cell")
        .sum("times")
        .toArrow()
    )
    term_counts = np.zeros(_TERM_COUNTS_SHAPE, np.float32)
    term_counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return term_counts


def _junk_features(column: pa.Array, term_counts: np.ndarray) -> np.ndarray:
    """Compute shape features, term rarity in good texts, and term association with junk.
    Counts come from the opposite fold, so a document's own label never leaks into its
    features."""
    features = [_shape_features(column)]
    other_fold = 1 - _assign_fold(column)
    for counts, (rows, slots) in zip(term_counts, _extract_word_grams(column)):
        log_good, log_junk = np.log1p(counts[:, other_fold[rows], slots])
        max_log_good = np.log1p(counts[0].max())
        smoothed_num_terms = np.bincount(rows, minlength=len(column)) + 4
        for term_scores in max_log_good - log_good, np.maximum(log_junk - log_good, 0):
            features.append(
                np.bincount(rows, term_scores, len(column)) / smoothed_num_terms
            )
    return np.column_stack(features)


def _extract_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct words and stems as (row, hash slot) pairs."""
    words = texts.split_words(column, texts.ALPHABETIC)
    rows = arrays.parent_indices(words.counts)
    long_word_idx = np.flatnonzero(words.lengths > _STEM_BYTES)
    stem_hashes = texts.hash_spans(
        words.data,
        words.starts[long_word_idx],
        np.full(len(long_word_idx), _STEM_BYTES),
    )
    return _distinct_doc_hashes(
        np.append(rows, rows[long_word_idx]),
        np.append(words.hashes(), stem_hashes),
        _SLOT_BITS,
    )


def _marker_features(
    column: pa.Array, markers: ToxicityMarkers, self_contribution: np.ndarray
) -> np.ndarray:
    """Compute marker count, confidence and density, leaving out each text's own contribution."""
    rows, slots = _extract_terms(column)
    term_offsets = np.searchsorted(rows, np.arange(len(column) + 1))
    prefilter = np.zeros(1 << _SLOT_BITS - 6, bool)
    prefilter[markers.slots >> 6] = True
    term_idx = np.flatnonzero(prefilter[slots >> 6])
    marker_idx = np.searchsorted(markers.slots, slots[term_idx], "right") - 1
    is_marker = markers.slots[marker_idx] == slots[term_idx]
    term_idx = term_idx[is_marker]
    marker_idx = marker_idx[is_marker]

    log_odds = markers.log_odds[marker_idx] - self_contribution[rows[term_idx]]
    match_offsets = np.searchsorted(term_idx, term_offsets)
    expected_count = arrays.reduce_lists(
        sigmoid(log_odds) * (log_odds > -2), match_offsets
    )
    confident_count = arrays.reduce_lists(log_odds > _CERTAIN_LOG_ODDS, match_offsets)
    max_log_odds = arrays.reduce_lists(
        np.maximum(log_odds, 0), match_offsets, np.maximum
    )
    density = np.sqrt(
        np.array([expected_count, confident_count]) / (np.diff(term_offsets) + 20)
    )
    return np.column_stack(
        [*np.log1p([expected_count, confident_count, max_log_odds]), *density]
    )


def _fit_toxicity_markers(sample_df: DataFrame) -> ToxicityMarkers:
    """Estimate each term's log odds of being a toxicity marker rather than label-independent."""
    labelled_df = sample_df.filter(F.col("toxic").isNotNull()).select("text", "toxic")
    num_docs, num_toxic = labelled_df.agg(F.count("*"), F.count_if("toxic")).first()
    toxic_rate = min((num_toxic + 1) / (num_docs + 2), 0.5)
    per_toxic = float(np.log(_MARKER_PRECISION / toxic_rate))
    per_clean = float(np.log((1 - _MARKER_PRECISION) / (1 - toxic_rate)))

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            packed_keys = [np.zeros(0, np.int64)]
            for batch in texts.slice_batches([input_batch]):
                rows, slots = _extract_terms(batch["text"])
                packed_keys.append(
                    slots << 1 | batch["toxic"].to_numpy(zero_copy_only=False)[rows]
                )
            keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
            offsets = arrays.run_offsets(keys >> 1)
            class_counts = [
                arrays.reduce_lists(counts * (keys & 1 == label), offsets)
                for label in (0, 1)
            ]
            yield pa.record_batch(
                [keys[offsets[:-1]] >> 1, *class_counts], ["slot", "clean", "toxic"]
            )

    log_odds = (
        F.sum("clean") * per_clean
        + F.sum("toxic") * per_toxic
        + float(np.log(_MARKER_PRIOR))
    )
    by_slot = labelled_df.mapInArrow(
        count_partition, "slot long, clean long, toxic long"
    ).groupBy("slot")
    markers = (
        by_slot.agg(log_odds.alias("log_odds"))
        .filter("log_odds > -2")
        .toArrow()
        .sort_by("slot")
    )
    return ToxicityMarkers(
        markers["slot"].to_numpy(), markers["log_odds"].to_numpy(), per_clean, per_toxic
    )


def _fit_head(
    table: pa.Table, label_col: str, features_col: str
) -> tuple[np.ndarray | float, float]:
    """Fit a logistic regression, or return a constant negative model if a class has no examples."""
    labelled = table.filter(table[label_col].is_valid())
    targets = labelled[label_col].to_numpy().astype(float)
    if len(np.unique(targets)) < 2:
        return 0.0, -_CERTAIN_LOG_ODDS
    return fit_logistic(
        arrays.from_list_array(labelled[features_col])[0].reshape(len(targets), -1),
        targets,
    )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 40_000
) -> DocumentClassifier:
    """Train on at most ``max_labelled`` full documents, sampled by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and the flags ``quality`` and ``toxic``. Null flags are ignored, and
    conflicting labels for a document resolve to the worst one (junk or toxic).
    """
    docs = texts.select_documents(docs)
    flags_df = labels.groupBy("doc_id").agg(
        (F.min(F.col("quality").cast("int")) == 0).alias("junk"),
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic"),
    )
    matched_df = flags_df.dropna(how="all", subset=["junk", "toxic"]).join(
        docs, "doc_id", "left_semi"
    )
    with Scratch(docs.sparkSession) as scratch:
        sampled_flags_df = scratch.store(
            matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
        )
        sample_df = scratch.store(
            docs.join(broadcast_if_small(sampled_flags_df), "doc_id")
        )
        markers = _fit_toxicity_markers(sample_df)
        term_counts = _count_terms_by_class(sample_df)

        def extract_features(batch: pa.RecordBatch) -> list:
            contribution_by_label = {
                True: markers.per_toxic,
                False: markers.per_clean,
                None: 0.0,
            }
            self_contribution = np.array(
                [contribution_by_label[label] for label in batch["toxic"].to_pylist()]
            )
            marker_features = _marker_features(
                batch["text"], markers, self_contribution
            )
            return [
                list(_junk_features(batch["text"], term_counts)),
                list(marker_features),
            ]

        features_df = texts.map_texts(
            sample_df, extract_features, "wording array<double>, marks array<double>"
        )
        table = features_df.toArrow().sort_by("doc_id")
    junk_labels = table["junk"].drop_null().to_numpy()
    junk_share = (junk_labels.sum() + 1) / (len(junk_labels) + 2)
    heads = _fit_head(table, "junk", "wording"), _fit_head(table, "toxic", "marks")
    return DocumentClassifier(markers, term_counts, *heads, float(junk_share))


def score_documents(docs: DataFrame, classifier: DocumentClassifier) -> DataFrame:
    """Replace ``text`` with log odds ``junk_odds`` and ``toxic_odds``, treating null as empty."""

    def score_batch(batch: pa.RecordBatch) -> list:
        junk_features = _junk_features(batch["text"], classifier.usage)
        marker_features = _marker_features(
            batch["text"], classifier.markers, np.zeros(len(batch))
        )
        heads = zip(
            (junk_features, marker_features), (classifier.junk, classifier.toxic)
        )
        return [
            (features * coefficients).sum(axis=1) + intercept
            for features, (coefficients, intercept) in heads
        ]

    return texts.map_texts(docs, score_batch, "junk_odds double, toxic_odds double")
