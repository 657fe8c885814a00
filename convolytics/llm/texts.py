"""Vectorized tokenization of text batches as flat byte arrays, with no Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from convolytics.llm import arrays

SPACE = ord(" ")
_SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# 2**64 divided by the golden ratio, whose multiples are well spread over the 64-bit range.
_HASH_STRIDE = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    separator_bytes = bytes(separators)
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separator_bytes, b" " * len(separator_bytes)))
    )


# Translation tables that define word characters. All three treat non-ASCII as part of a word.
NON_SPACE = _build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC = _build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)
ALPHABETIC = _build_translation_table(
    code for code in range(128) if not chr(code).isalpha()
)


def select_documents(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as long and ``text`` as string, followed by ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or zero for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, or empty bytes for null."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span."""
    windows = uint64_windows(data)
    hashes = arrays.mix_hash(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, num_extra_chunks)
    offsets = 8 * arrays.concat_ranges(1, num_extra_chunks)
    chunks = (
        windows[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    chunks = arrays.mix_hash(
        arrays.mix_hash(chunks) + offsets.view(np.uint64) * _HASH_STRIDE
    )
    hashes[long_spans] += np.add.reduceat(
        chunks, arrays.lengths_to_offsets(num_extra_chunks)[:-1]
    )
    return arrays.mix_hash(hashes + lengths.astype(np.uint64) * _HASH_STRIDE)


def spans_to_arrow(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Copy byte spans, which may overlap, into an Arrow binary array for exact comparison."""
    raw = data.tobytes()
    spans = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([raw[start:end] for start, end in spans], pa.large_binary())


class Words(NamedTuple):
    """The words of a batch as spans of ``data``. Text i has ``counts[i]`` words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def spell(self, positions: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given positions."""
        return spans_to_arrow(
            self.data, self.starts[positions], self.lengths[positions]
        )


def split_words(texts: pa.Array | pa.ChunkedArray, translation_table: bytes) -> Words:
    """Tokenize whole texts into lowercased words. A null text has no words."""
    data = np.frombuffer(
        b" ".join([b"", *to_utf8_bytes(texts), b""]).translate(translation_table),
        np.uint8,
    )
    is_word_byte = data != SPACE
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = edges[::2].copy()
    word_offsets = np.searchsorted(
        starts, arrays.lengths_to_offsets(byte_lengths(texts) + 1)
    )
    return Words(data, starts, edges[1::2] - starts, np.diff(word_offsets))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries to keep the arrays derived from ``text`` small."""
    for batch in batches:
        for rows in arrays.split_by_weight(
            byte_lengths(batch["text"]) + _ROW_OVERHEAD_BYTES, _SLICE_BYTES
        ):
            yield batch[rows]


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], list], ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns that ``func`` computes per batch, without a shuffle."""
    added_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(added_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            result = batch.drop_columns("text")
            for field, values in zip(arrow_schema, func(batch), strict=True):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return df.mapInArrow(
        process_batches, StructType([*df.drop("text").schema, *added_schema])
    )
