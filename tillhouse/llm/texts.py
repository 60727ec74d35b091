"""Convert Arrow text columns to arrays of bytes, code points or words, in size-bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tillhouse.llm.arrays import (
    BYTE_MASKS,
    GOLDEN,
    sliding_uint64_view,
    mix64,
    counts_to_offsets,
    concat_ranges,
    slice_by_weight,
)

# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_BYTES = 2**18
# Per-row overhead added to the text size, which bounds the number of rows in a block.
ROW_BYTES = 128


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows, each exceeding ``block_bytes`` by at most one row's ``text``."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        yield from (
            batch[row_slice] for row_slice in slice_by_weight(row_sizes, block_bytes)
        )


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one block at a time."""

    @arrow_udf(result_type)
    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(block["text"])
                for block in iter_blocks([pa.record_batch({"text": texts})])
            ]
        )

    return apply_to_blocks(text_or_empty())


def concat_bytes(
    texts: pa.Array, separator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and offsets, with ``separator`` after each text. Nulls count as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if separator:
        binary = pc.binary_join_element_wise(
            binary, *pa.array([b"", separator], binary.type)
        )
    offsets = np.frombuffer(
        binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_code_points(
    texts: pa.Array, separator: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated code points and offsets, with ``separator`` after each text."""
    code_points = np.frombuffer(
        concat_bytes(texts, separator.encode())[0]
        .tobytes()
        .decode()
        .encode("utf-32-le"),
        "<u4",
    )
    return code_points, counts_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy() + len(separator)
    )


def build_translation_table(map_char: Callable[[str], str]) -> np.ndarray:
    """Build a table for :func:`translate_code_points` by applying ``map_char`` to the Basic Multilingual Plane."""
    return np.array(
        [ord(map_char(chr(code_point))[0]) for code_point in range(2**16)], np.uint32
    )


def translate_code_points(
    code_points: np.ndarray, table: np.ndarray, beyond: str | None = None
) -> np.ndarray:
    """Map code points through a lookup table. Out-of-range values become ``beyond``, or are kept if it is None."""
    result = table.take(code_points, mode="clip")
    out_of_range = np.flatnonzero(code_points >= len(table))
    result[out_of_range] = code_points[out_of_range] if beyond is None else ord(beyond)
    return result


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    uint64_view = sliding_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))
    lengths = ends - starts
    sums = (
        mix64(uint64_view[starts] & BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * GOLDEN
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    offsets = 8 * concat_ranges(1, tail_counts)
    span_ids = np.repeat(long_spans, tail_counts)
    tails = uint64_view[starts[span_ids] + offsets] & BYTE_MASKS.take(
        lengths[span_ids] - offsets, mode="clip"
    )
    sums[long_spans] += np.add.reduceat(
        mix64(mix64(tails) + offsets.view(np.uint64)),
        counts_to_offsets(tail_counts)[:-1],
    )
    return mix64(sums)


@dataclass(frozen=True)
class WordSpans:
    """Words in a block of texts, delimited by ASCII whitespace and stored as spans of ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSpans:
        """Split the texts into words; ``counts`` holds the word count of each text."""
        data, offsets = concat_bytes(texts, b" ")
        is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))

    def rows(self) -> np.ndarray:
        """Return the source row index of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, *, lower: bool) -> np.ndarray:
        """Hash each word, lowercasing ASCII letters first if ``lower`` is set."""
        data = (
            self.data | (self.data - np.uint8(ord("A")) < 26) * np.uint8(0x20)
            if lower
            else self.data
        )
        return hash_spans(data, self.starts, self.ends)

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of each sliding window of ``size`` words that lies within one text."""
        return concat_ranges(
            counts_to_offsets(self.counts)[:-1], np.maximum(self.counts - size + 1, 0)
        )


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each full sliding window of ``size`` consecutive hashes."""
    num_windows = max(len(hashes) - size + 1, 0)
    state = np.full(num_windows, size, np.uint64)
    for offset in range(size):
        state *= GOLDEN
        state += hashes[offset : offset + num_windows]
    return mix64(state)
