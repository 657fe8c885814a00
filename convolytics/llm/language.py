"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a +1/-1 codeword, and each bit has a linear binary classifier over a text's byte
n-grams. Loss-weighted decoding (Escalera et al., 2010) picks the codeword with the lowest loss,
weighting each bit by its training accuracy for that language.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convolytics.llm import arrays, texts
from convolytics.llm.logistic import fit_logistic
from convolytics.llm.scratch import Scratch
from convolytics.operators.joins import broadcast_if_small
from convolytics.sources.tables import collect_distinct_values

UNDETERMINED = "und"
_MAX_LANGUAGES = 500
_SLOT_BITS = 16
_NGRAM_SIZES = (2, 4)
_MAX_EXHAUSTIVE_LANGUAGES = 6
_CODE_TRIALS = 200
# Shrinks the features, and therefore the margins, of texts with few n-grams toward zero.
_SHORT_TEXT_LENGTH = 40
_SMOOTHING = 0.02


class LanguageModel(NamedTuple):
    """A fitted language classifier.

    ``codes`` and ``trust`` (the decoding weights) have shape (languages, bits); ``weights`` has
    shape (bits, n-gram hash slots).
    """

    languages: list[str]
    codes: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def build_codewords(count: int) -> np.ndarray:
    """Build the +1/-1 code matrix: exhaustive for a few languages, random for many."""
    if count <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(count - 1, 0))
        return (splits >> np.arange(count)[:, None] & 1) * 2 - 1
    balanced_codes = np.tile(
        np.arange(count)[:, None] % 2 * 2 - 1, math.ceil(10 * math.log2(count))
    )
    rng = np.random.default_rng(count)
    trials = (rng.permuted(balanced_codes, axis=0) for _ in range(_CODE_TRIALS))
    return min(
        trials, key=lambda codes: (codes @ codes.T)[np.triu_indices(count, 1)].max()
    )


def _hash_ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams of each text's letters and word boundaries, and per-text offsets."""
    lowered = texts.to_utf8_bytes(pc.utf8_lower(column))
    padding = b" " * max(_NGRAM_SIZES)
    joined = b"".join(b" " + text + padding for text in lowered)
    data = np.frombuffer(joined.translate(texts.ALPHABETIC), np.uint8)
    is_letter = data != texts.SPACE
    starts = np.flatnonzero(is_letter[:-1] | is_letter[1:])
    four_grams = texts.uint64_windows(data)[starts].astype(np.uint32)
    slots = np.empty((len(starts), len(_NGRAM_SIZES)), np.intp)
    for i, size in enumerate(_NGRAM_SIZES):
        ngrams = four_grams & np.uint32((1 << 8 * size) - 1)
        slots[:, i] = ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - _SLOT_BITS)
    byte_offsets = arrays.lengths_to_offsets(
        np.array([1 + len(text) + len(padding) for text in lowered])
    )
    return slots.ravel(), len(_NGRAM_SIZES) * np.searchsorted(starts, byte_offsets)


def _mean_weights(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return the smoothed mean n-gram weight for each text and each row of ``weights``."""
    slots, offsets = _hash_ngrams(column)
    sums = [arrays.reduce_lists(row.take(slots), offsets) for row in weights]
    return (
        np.reshape(sums, (len(weights), len(column)))
        / (np.diff(offsets) + _SHORT_TEXT_LENGTH)
    ).T


def _compute_ngram_log_ratios(sample: DataFrame, languages: list[str]) -> np.ndarray:
    """Return the log ratio of each n-gram's frequency per language to its mean across languages."""

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) << _SLOT_BITS, np.int64)
        for batch in texts.slice_batches(batches):
            slots, offsets = _hash_ngrams(batch["text"])
            language_ids = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            np.add.at(
                counts,
                np.repeat(language_ids << _SLOT_BITS, np.diff(offsets)) + slots,
                1,
            )
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch([nonzero, counts[nonzero]], ["cell", "times"])

    sparse_counts = (
        sample.mapInArrow(count_ngrams, "cell long, times long")
        .groupBy("cell")
        .sum("times")
        .toArrow()
    )
    counts = np.bincount(
        *(c.to_numpy() for c in sparse_counts.columns), len(languages) << _SLOT_BITS
    )
    counts = counts.reshape(len(languages), -1)
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background = frequencies.mean(axis=0)
    smoothing = _SMOOTHING * background + 1 / max(counts.sum(), 1)
    return np.log((frequencies + smoothing) / (background + smoothing))


def _nullify_non_alphabetic_text(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the documents, setting ``text`` to null where it contains no letters."""
    text = F.make_valid_utf8("text")
    return texts.select_documents(docs, *extra_columns).withColumn(
        "text", F.when(text.rlike(r"\p{L}"), text)
    )


def fit_languages(
    labelled: DataFrame, max_per_language: int = 3_000, max_fit_bytes: int = 128 << 20
) -> LanguageModel:
    """Fit a model on at most ``max_per_language`` full texts per ``lang``, sampled by id hash.

    Rows with no id, no language or no letters are ignored. Each bit's n-gram weights are a linear
    combination of the languages' n-gram profiles, fitted by logistic regression. That step holds one
    value per text and language in memory, so with many languages the sample is reduced to fit in
    ``max_fit_bytes``, keeping at least one text per language.
    """
    labelled = _nullify_non_alphabetic_text(labelled, "lang").dropna()
    sample_window = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    with Scratch(labelled.sparkSession) as scratch:
        ids = scratch.store(labelled.drop("text"))
        languages = collect_distinct_values(ids, "lang", _MAX_LANGUAGES)
        codes = build_codewords(len(languages))
        if len(languages) < 2:
            return LanguageModel(languages, codes, codes, np.zeros((0, 0)), np.zeros(0))
        quota = max(
            1, min(max_per_language, max_fit_bytes // (8 * len(languages) ** 2))
        )
        # Downsample to about twice the quota first, so no task has to sort an entire language.
        language_counts = F.broadcast(ids.groupBy("lang").count())
        hash_bucket = F.pmod(F.xxhash64("doc_id", "lang"), F.col("count"))
        downsampled = ids.join(language_counts, "lang").filter(
            hash_bucket < 2 * quota + 20
        )
        sample_ids = downsampled.select(
            "doc_id", F.row_number().over(sample_window).alias("place")
        )
        sample_ids = scratch.store(sample_ids.filter(F.col("place") <= quota))
        sample = scratch.store(
            labelled.join(broadcast_if_small(sample_ids), "doc_id", "left_semi")
        )
        profiles = _compute_ngram_log_ratios(sample, languages)

        def extract_features(batch: pa.RecordBatch) -> list:
            return [list(_mean_weights(batch["text"], profiles))]

        table = (
            texts.map_texts(sample, extract_features, "fit array<double>")
            .toArrow()
            .sort_by("doc_id")
        )

    features = arrays.from_list_array(table["fit"])[0].reshape(len(table), -1)
    language_ids = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
    coefficients, biases = map(
        np.array,
        zip(*(fit_logistic(features, bit[language_ids] > 0) for bit in codes.T)),
    )
    is_correct = (features @ coefficients.T + biases) * codes[language_ids] > 0
    bit_weights = np.array(
        [
            is_correct[language_ids == row].sum(axis=0) + 1
            for row in range(len(languages))
        ]
    )
    bit_weights = bit_weights / bit_weights.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages,
        codes,
        bit_weights,
        (coefficients @ profiles).astype(np.float32),
        biases,
    )


def decode(
    margins: np.ndarray, codes: np.ndarray, bit_weights: np.ndarray
) -> np.ndarray:
    """Return each language's probability, from the weighted logistic loss of its codeword."""
    losses = np.logaddexp(0, -margins) @ (bit_weights * (codes > 0)).T
    losses += np.logaddexp(0, margins) @ (bit_weights * (codes < 0)).T
    # Two codewords differ in about half of their bits, so a loss difference is half the log odds.
    scores = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
    return scores / scores.sum(axis=1, keepdims=True)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its ``score`` (0 to 1) and ``ambiguous`` for each input row.

    Predictions use only the text. A prediction is ambiguous if its score exceeds the runner-up's by
    less than ``min_lead``; ties go to the language that sorts first. If the text is null or has no
    letters, or the model has no languages, the result is ``und`` and ambiguous, with score 0.
    Empty input returns no rows. Each text is processed whole by one task, using memory proportional
    to its length.
    """
    labels = np.array([*model.languages, UNDETERMINED])

    def predict(batch: pa.RecordBatch) -> list:
        probabilities = np.zeros((len(batch), len(labels) + 1))
        if model.languages:
            margins = _mean_weights(batch["text"], model.weights) + model.biases
            probabilities[:, :-2] = decode(margins, model.codes, model.trust)
        probabilities[batch["text"].is_null().to_numpy(zero_copy_only=False)] = 0
        second_score, top_score = np.sort(probabilities, axis=1)[:, -2:].T
        best_idx = np.where(
            top_score > 0, probabilities.argmax(axis=1), len(model.languages)
        )
        return [
            labels[best_idx].tolist(),
            top_score,
            (top_score - second_score < min_lead) | (top_score == 0),
        ]

    schema = "lang_pred string, score double, ambiguous boolean"
    return texts.map_texts(_nullify_non_alphabetic_text(docs), predict, schema)
