"""Content-defined chunking of transcripts, so that an edit changes only the nearby chunks.

Each position is ranked by a rolling hash of the preceding text, and a chunk ends at the best-ranked
position within its allowed length range. Two boundary sequences that start at different offsets
quickly converge and are identical from then on. This keeps edits local, and also lets a very large
transcript be chunked in parallel: each task processes one segment (the ``stretch`` column) and
synchronizes with the previous segment's boundaries within an overlap region.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from convolytics.errors import InputError
from convolytics.functions.batches import in_slices
from convolytics.functions.hashing import scramble
from convolytics.operators.blocks import with_blocks, deduplicate_messages
from convolytics.operators.ordering import chunk_group_texts
from convolytics.profiling.transcripts import ARRIVAL, TURN_SEPARATOR, turns
from convolytics.schemas import INT, PAIR_KEY, TEXT, schema_of
from convolytics.sources.tables import write_parquet
from convolytics.sources.workspace import new_scratch_path

# In multiples of the maximum chunk length. Convergence within the overlap fails about 1 in 1e6 times.
SEGMENT_SIZE = 100
SEGMENT_OVERLAP = 16

# The short hash window keeps edits local; the long one breaks ties between canned messages.
_NEAR_CHARS, _FAR_CHARS = 48, 512
_MIN_CHUNK_DIVISOR = 3
# Any odd base has an inverse modulo 2**64. This one is 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_AT_TURN, _AT_WORD, _ANYWHERE = range(3)
_SEGMENT_CHUNK_SCHEMA = schema_of(
    fan_id=TEXT, model_name=TEXT, stretch=INT, chunk_idx=INT, chunk_text=TEXT
)


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def rolling_hashes(
    codes: np.ndarray, window_sizes: Iterable[int]
) -> Iterator[np.ndarray]:
    """For each window size, yield the polynomial hashes of the windows ending at each position."""
    prefix_sums = np.cumsum(
        scramble(codes + 1, 0) * _powers(pow(_HASH_BASE, -1, 2**64), len(codes))
    )
    scale = _powers(_HASH_BASE, len(codes))
    for size in window_sizes:
        window_sums = prefix_sums.copy()
        window_sums[size:] -= prefix_sums[:-size]
        yield scramble(window_sums * scale, 0)


class _BoundaryFinder:
    """Finds chunk boundaries in ``text``, which starts ``remaining_chars`` from a transcript's end."""

    def __init__(self, text: str, remaining_chars: int, max_chars: int):
        self.end = remaining_chars
        self.longest = max_chars
        self.shortest = max(max_chars // _MIN_CHUNK_DIVISOR, 1)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        priority = np.where(codes <= ord(" "), _AT_WORD, _ANYWHERE).astype(np.uint64)
        turn_lengths = [
            len(turn + TURN_SEPARATOR) for turn in text.split(TURN_SEPARATOR)[:-1]
        ]
        priority[np.cumsum(turn_lengths, dtype=int) - 1] = _AT_TURN
        window_sizes = (min(size, self.shortest) for size in (_NEAR_CHARS, _FAR_CHARS))
        near, far = (
            hashes >> np.uint64(33) for hashes in rolling_hashes(codes, window_sizes)
        )
        self.ranks = priority << np.uint64(62) | near << np.uint64(31) | far

    def after(self, boundary: int) -> int:
        """Return the next boundary, preferring turn ends, then word ends. Ties go to the last."""
        if self.end - boundary <= self.longest:
            return self.end
        candidate_ranks = self.ranks[
            boundary + self.shortest - 1 : boundary + self.longest
        ]
        return boundary + self.longest - int(candidate_ranks[::-1].argmin())

    def settled(self, start: int) -> int:
        """Return the sync point of two segments: the first boundary past the overlap at ``start``."""
        boundary = min(start, self.end)
        while boundary < min(start + SEGMENT_OVERLAP * self.longest, self.end):
            boundary = self.after(boundary)
        return boundary


def _chunk_segment(
    text: str, stretch: int, total_chars: int, max_chars: int, segment_chars: int
) -> Iterator[str]:
    """Yield the chunks between a segment's two sync points. If the boundaries have not converged,
    as in purely repetitive text, the last chunk ends early at the sync point."""
    if total_chars <= max_chars:
        yield text
        return
    finder = _BoundaryFinder(text, total_chars - stretch * segment_chars, max_chars)
    start = finder.settled(0) if stretch else 0
    segment_end = finder.settled(segment_chars)
    while start < segment_end:
        end = min(finder.after(start), segment_end)
        yield text[start:end]
        start = end


def content_defined_chunks(
    log: DataFrame, max_chars: int, stretch: int = SEGMENT_SIZE
) -> DataFrame:
    """Split each pair's transcript into ``chunk_text`` values of at most ``max_chars`` characters.

    Redelivered rows are deduplicated. A transcript within the limit is not split, and the chunks of
    a longer one average two thirds of the limit. Boundaries depend only on the transcript's text.
    """
    if max_chars <= 0:
        raise InputError("The prompt leaves no room for a transcript")
    segment_chars = stretch * max_chars
    arrow_schema = to_arrow_schema(_SEGMENT_CHUNK_SCHEMA)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            records = [
                dict(
                    zip(
                        _SEGMENT_CHUNK_SCHEMA.names,
                        (fan_id, model_name, segment_idx, chunk_idx, chunk),
                    )
                )
                for fan_id, model_name, segment_idx, text, total_chars in zip(
                    *batch.to_pydict().values()
                )
                for chunk_idx, chunk in enumerate(
                    _chunk_segment(
                        text, segment_idx, total_chars, max_chars, segment_chars
                    )
                )
            ]
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    unique_turns = deduplicate_messages(
        with_blocks(turns(log), PAIR_KEY, ARRIVAL, keep_copies=False), ARRIVAL
    )
    # A sync point can be up to one chunk past the overlap; allow one more chunk for the boundary search.
    lookahead = (SEGMENT_OVERLAP + 2) * max_chars
    segments = chunk_group_texts(
        unique_turns,
        PAIR_KEY,
        ARRIVAL,
        TURN_SEPARATOR,
        lambda _: F.lit(segment_chars),
        lookahead,
    )
    chunks = write_parquet(
        segments.mapInArrow(chunk_batches, _SEGMENT_CHUNK_SCHEMA),
        new_scratch_path(log.sparkSession, "chunks"),
    )

    # This window has one row per segment, and only very large transcripts have multiple segments.
    preceding_count = F.sum("count").over(
        Window.partitionBy(*PAIR_KEY).orderBy("stretch")
    ) - F.col("count")
    offsets = (
        chunks.groupBy(*PAIR_KEY, "stretch")
        .count()
        .select(*PAIR_KEY, "stretch", preceding_count.alias("offset"))
    )
    later_chunks = chunks.where("stretch > 0").join(offsets, [*PAIR_KEY, "stretch"])
    later_chunks = later_chunks.withColumn(
        "chunk_idx", (F.col("offset") + F.col("chunk_idx")).cast("int")
    )
    return (
        chunks.where("stretch = 0")
        .unionByName(later_chunks.drop("offset"))
        .drop("stretch")
    )
