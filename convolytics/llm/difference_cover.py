"""Distributed suffix sorting of a whole corpus with DC3 (difference cover {1, 2} modulo 3).

Each step of Kärkkäinen and Sanders (2003) is a Spark sort, aggregation or join over one row per
position, so a task only holds its own partition of any recursion level:

1. Sort the triples at positions 1 and 2 modulo 3 and assign them lexicographic names.
2. Rank the string of names recursively, until the names are unique or the depth limit is reached.
3. Merge in the suffixes at multiples of 3 by counting the smaller suffixes of each residue.
4. Compare adjacent prefixes, including across partitions, and group equal ones into runs.

This shuffles hundreds of bytes per byte of text. Prefer ``repeats.remove_repeats`` unless the
global order is needed: it finds the same spans far more cheaply with one suffix array per shard.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convolytics.llm import arrays, texts
from convolytics.llm.scratch import Scratch
from convolytics.operators.joins import lookup_join
from convolytics.operators.ordering import with_global_running_total
from convolytics.sources.workspace import materialize

_TRIPLE_COLUMNS = ["first", "second", "third"]
_POSITIONS_SCHEMA = "pos long, symbol long, doc_id long, start long, prefix long"


def _build_cells(df: DataFrame, column: str) -> DataFrame:
    """Collect the five values starting at every third position, zero-padded past the end."""
    cell_index = F.expr("pos div 3")
    exploded = df.withColumn("cell", F.explode(F.array(cell_index, cell_index - 1)))
    offset = F.col("pos") - 3 * F.col("cell")
    cell_values = [
        F.zeroifnull(F.max(F.when(offset == i, F.col(column)))) for i in range(5)
    ]
    in_range = exploded.filter((offset < 5) & (F.col("cell") >= 0))
    return in_range.groupBy("cell").agg(F.array(*cell_values).alias(column))


def _build_sort_key(key_columns: list[Column], **extra_fields: Column) -> Column:
    """Build a struct of up to three sort keys, zero-padded, followed by any extra fields."""
    fields = (
        dict(zip(_TRIPLE_COLUMNS, [*key_columns, F.lit(0), F.lit(0)])) | extra_fields
    )
    return F.struct(*[value.cast("long").alias(name) for name, value in fields.items()])


def _rank_sample(
    cells: DataFrame, size: int, depth: int, scratch: Scratch
) -> DataFrame:
    """Rank the sample suffixes (positions 1 and 2 modulo 3) relative to each other."""
    half = -(-size // 3)
    cell = F.col("cell")
    symbol = F.col("symbol")
    sample_size = half + size // 3
    # The first half always ends in padding, so comparisons never cross into the second half.
    sample_keys = [
        _build_sort_key([symbol[start + step] for step in range(3)], pos=cell + offset)
        for start, offset in ((1, 0), (2, half))
    ]
    triples = cells.select(F.inline(F.array(*sample_keys))).filter(
        F.col("pos") < sample_size
    )
    names = scratch.store(
        with_global_running_total(
            triples.select(_TRIPLE_COLUMNS).distinct(), _TRIPLE_COLUMNS, "symbol"
        )
    )
    ranks = lookup_join(triples, names, _TRIPLE_COLUMNS).select("pos", "symbol")
    if depth > 3 and names.count() < sample_size:
        ranks = _rank_recursively(ranks, sample_size, -(-depth // 3), scratch)
    index = F.col("pos")
    original_pos = F.when(index < half, 3 * index + 1).otherwise(3 * (index - half) + 2)
    return (
        ranks.toDF("pos", "rank")
        .withColumn("pos", original_pos)
        .filter(F.col("pos") < size)
    )


def _merge_suffix_ranks(cells: DataFrame, size: int) -> DataFrame:
    """Rank all suffixes, given cells with their symbols and sample ranks.

    No single sort key orders all three residues, but every pair of residues shares one. Each
    residue r is therefore sorted together with residue r + 1, in a list whose ``host`` is r. A
    suffix's rank is its position in its own residue's list, plus the number of host-residue
    suffixes that precede it in the other list it appears in.
    """
    symbol, rank = F.col("symbol"), F.col("rank")
    # Per list, the number of symbols to compare before both residues reach sample suffixes.
    prefix_lengths = 1, 0, 2
    sort_keys = [
        _build_sort_key(
            [
                *(symbol[residue + step] for step in range(prefix_length)),
                rank[residue + prefix_length],
            ],
            host=F.lit(host),
            pos=3 * F.col("cell") + residue,
        )
        for host, prefix_length in enumerate(prefix_lengths)
        for residue in (host, (host + 1) % 3)
    ]
    entries = cells.select(F.inline(F.array(*sort_keys))).filter(F.col("pos") < size)
    is_host = F.col("pos") % 3 == F.col("host")
    numbered = with_global_running_total(
        entries, ["host", *_TRIPLE_COLUMNS, "pos"], "place"
    ).drop(*_TRIPLE_COLUMNS)
    with_host_counts = with_global_running_total(
        numbered, ["place"], "hosts", is_host.cast("long")
    )

    residue_counts = [len(range(residue, size, 3)) for residue in range(3)]
    row_offset = F.lit(
        [0, residue_counts[0] + residue_counts[1], size + residue_counts[1]]
    )[F.col("host")]
    host_offset = F.lit([0, residue_counts[0], residue_counts[0] + residue_counts[1]])[
        F.col("host")
    ]
    partial_rank = F.when(is_host, F.col("place") - row_offset).otherwise(
        F.col("hosts") - host_offset
    )
    return with_host_counts.groupBy("pos").agg(F.sum(partial_rank).alias("rank"))


def _rank_recursively(
    symbols: DataFrame, size: int, depth: int, output_scratch: Scratch
) -> DataFrame:
    with Scratch(symbols.sparkSession) as level_scratch:
        cells = level_scratch.store(_build_cells(symbols, "symbol"))
        sample_ranks = _build_cells(
            _rank_sample(cells, size, depth, level_scratch), "rank"
        )
        ranked = cells.join(sample_ranks, "cell", "left")
        ranked = ranked.withColumn("rank", F.coalesce("rank", F.lit([0] * 5)))
        return output_scratch.store(
            _merge_suffix_ranks(level_scratch.store(ranked), size)
        )


def rank_suffixes(symbols: DataFrame, depth: int) -> DataFrame:
    """Return the one-based ``rank`` of every suffix of a string.

    The input has one row per zero-based ``pos``, with ``symbol`` > 0. Suffixes that differ within
    ``depth`` symbols are ranked lexicographically. Those that do not are adjacent in arbitrary
    order and may share a rank. An empty string returns no rows.
    """
    with Scratch(symbols.sparkSession) as scratch:
        return materialize(
            _rank_recursively(
                symbols.select("pos", "symbol"), symbols.count(), depth, scratch
            )
        )


def _explode_byte_positions(docs: DataFrame, length: int) -> DataFrame:
    """Explode the corpus into one row per byte.

    ``prefix`` hashes the ``length`` bytes starting there, or is null if they overrun the document.
    """

    def explode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slice_batches(batches):
            sizes = texts.byte_lengths(batch["text"])
            data = np.frombuffer(b"".join(texts.to_utf8_bytes(batch["text"])), np.uint8)
            doc_indices = arrays.parent_indices(sizes)
            offsets = arrays.concat_ranges(0, sizes)
            has_prefix = offsets + length <= sizes[doc_indices]
            prefix_hashes = np.zeros(len(data), np.uint64)
            starts = np.flatnonzero(has_prefix)
            prefix_hashes[starts] = texts.hash_spans(
                data, starts, np.full(len(starts), length)
            )
            yield pa.record_batch(
                {
                    "pos": (batch["end"].to_numpy() - sizes)[doc_indices] + offsets,
                    "symbol": data.astype(np.int64) + 1,
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": offsets,
                    "prefix": pa.array(prefix_hashes.view(np.int64), mask=~has_prefix),
                }
            )

    doc_sizes = docs.filter("n_bytes > 0").select("doc_id", "n_bytes")
    end_offsets = with_global_running_total(
        doc_sizes, ["doc_id"], "end", F.col("n_bytes")
    ).drop("n_bytes")
    return docs.join(end_offsets, "doc_id").mapInArrow(
        explode_batches, _POSITIONS_SCHEMA
    )


def _find_repeat_occurrences(suffixes: DataFrame) -> DataFrame:
    """Return all but the first occurrence in each run of adjacent suffixes with the same prefix."""
    ordered = with_global_running_total(suffixes, ["rank", "pos"], "place").drop(
        "rank", "pos"
    )
    lagged = ordered.select(
        (F.col("place") + 1).alias("place"), F.col("prefix").alias("previous")
    )
    is_run_start = (
        (~F.col("prefix").eqNullSafe(F.col("previous"))).cast("long").alias("opens")
    )
    flagged = ordered.join(lagged, "place", "left").select(
        "place", "doc_id", "start", is_run_start
    )
    runs = with_global_running_total(flagged, ["place"], "run", F.col("opens"))
    first_occurrences = runs.groupBy("run").agg(
        F.min(F.struct("doc_id", "start")).alias("use")
    )
    return runs.join(
        first_occurrences.select("use.*"), ["doc_id", "start"], "left_anti"
    )


def _merge_repeat_spans(occurrences: DataFrame, length: int) -> DataFrame:
    """Merge overlapping or adjacent occurrences of ``length`` bytes into ``spans`` per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    is_new_span = F.col("start") - F.lag("start").over(doc_window) > length
    span = F.struct(
        F.min("start").alias("start"), (F.max("start") + length).alias("end")
    )
    return (
        occurrences.withColumn("is_apart", is_new_span)
        .withColumn("number", F.count_if("is_apart").over(doc_window))
        .groupBy("doc_id", "number")
        .agg(span.alias("span"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def remove_repeats_globally(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that also occurs earlier in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``spans`` and ``kept``, like ``repeats.remove_repeats``.
    Adjacent suffixes in sort order are compared by a 64-bit hash. Each suffix takes part in two
    comparisons, so the chance of a false match grows linearly with corpus size, not quadratically.

    Null texts are treated as empty, and rows with a null ID are dropped. Rows with the same ID are
    deduplicated by keeping the lexicographically smallest text. Other columns are ignored, and
    empty input returns no rows. Each text is read in full by a single task, using memory
    proportional to its length.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    text = F.coalesce(F.min("text"), F.lit("")).alias("text")
    unique_docs = (
        texts.select_documents(docs).dropna(subset="doc_id").groupBy("doc_id").agg(text)
    )
    with Scratch(docs.sparkSession) as scratch:
        unique_docs = scratch.store(
            unique_docs.withColumn("n_bytes", F.octet_length("text").cast("long"))
        )
        positions = scratch.store(_explode_byte_positions(unique_docs, min_bytes))
        ranks = _rank_recursively(
            positions.select("pos", "symbol"), positions.count(), min_bytes, scratch
        )
        occurrences = _find_repeat_occurrences(
            positions.dropna(subset="prefix").join(ranks, "pos")
        )

        spans = F.coalesce("spans", F.array())
        kept_starts = F.array_prepend(F.col("spans.end"), F.lit(0).cast("long"))
        kept_ends = F.array_append(F.col("spans.start"), F.col("n_bytes"))
        text_bytes = F.col("text").cast("binary")
        hex_segments = F.zip_with(
            kept_starts,
            kept_ends,
            lambda start, end: F.hex(F.substring(text_bytes, start + 1, end - start)),
        )
        kept_bytes = F.unhex(F.array_join(hex_segments, "")).alias("kept")
        docs_with_spans = unique_docs.join(
            _merge_repeat_spans(occurrences, min_bytes), "doc_id", "left"
        ).withColumn("spans", spans)
        return materialize(
            docs_with_spans.select("doc_id", "n_bytes", "spans", kept_bytes)
        )
