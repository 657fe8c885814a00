"""Detect and collapse periodic runs in text: words or passages that repeat consecutively."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolytics.errors import InputError
from convolytics.llm import arrays, texts
from convolytics.llm.synchronising import MIN_REPEATS, find_runs

MIN_WORDS = 6

_CASE_SENSITIVE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _collapse_batch(batch: pa.RecordBatch, min_repeats: int, min_words: int) -> list:
    words = texts.split_words(batch["text"], _CASE_SENSITIVE_TABLE)
    word_array = arrays.to_binary_array(
        words.data[words.data != texts.SPACE], words.lengths
    )

    # Dictionary-encode the words (no collisions) and wrap each text in unique negative sentinels.
    offsets = arrays.lengths_to_offsets(words.counts + 2)
    symbols = -1 - np.arange(offsets[-1])
    word_positions = arrays.concat_ranges(offsets[:-1] + 1, words.counts)
    symbols[word_positions] = word_array.dictionary_encode().indices.to_numpy()
    runs = find_runs(symbols, words.counts + 2, min_repeats)
    runs = runs.take(runs.ends - runs.starts >= min_words)

    doc_idx = np.searchsorted(offsets, runs.starts, "right") - 1
    fields = [runs.starts - offsets[doc_idx] - 1, runs.ends - runs.starts, runs.periods]
    run_structs = pa.StructArray.from_arrays(fields, _RUN_FIELDS)

    starts, ends = arrays.merge_spans(runs.starts + runs.periods, runs.ends)
    keep_mask = symbols >= 0
    keep_mask[arrays.concat_ranges(starts, ends - starts)] = False
    retained_words = arrays.to_list_array(
        word_array.filter(keep_mask[word_positions]),
        arrays.reduce_lists(keep_mask, offsets),
    )
    return [
        words.counts,
        arrays.to_list_array(run_structs, np.bincount(doc_idx, minlength=len(batch))),
        pc.binary_join(retained_words, pa.scalar(b" ", pa.large_binary())).cast(
            pa.string()
        ),
    ]


def collapse_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return each document's ``n_words``, ``runs`` and ``collapsed`` text with repeats removed.

    Words are split on ASCII whitespace and compared exactly, including case. A run is a maximal
    periodic span of at least ``min_words`` words in which the smallest ``period`` occurs at least
    ``min_repeats`` times. Runs may overlap or nest; all are returned, sorted by ``start`` (a
    0-based word offset) and then by period. ``collapsed`` drops every word that follows the first
    period of any run containing it, and joins the rest with single spaces.

    No shuffle is needed, and periods of any length are detected. A text of n words takes about
    O(n log n) time and 150 bytes of task memory per word. Null and blank texts have no words and no
    runs. Rows are processed independently, so duplicate rows and null ``doc_id`` values are kept,
    and empty input returns no rows. Other columns are ignored.
    """
    if min_repeats < MIN_REPEATS:
        raise InputError(f"A run must hold its period at least {MIN_REPEATS} times")
    return texts.map_texts(
        texts.select_documents(docs),
        lambda batch: _collapse_batch(batch, min_repeats, min_words),
        _RESULT_SCHEMA,
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest exact length/period ratio: first on ties, null if none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)
