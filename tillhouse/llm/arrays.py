"""NumPy idioms that the operators' tasks share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

# The odd constants of the SplitMix64 generator.
GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
# At index n, the mask of a cell's first n bytes.
BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    values = values ^ (values >> 30)
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of some unsigned columns. Their order and number count."""
    state = GOLDEN
    for column in columns:
        state = mix64(state + column)
    return state


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one integer, without a copy. The last seven positions have none."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these sizes start, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges of ``counts`` integers from ``starts`` on, one after another."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it, as the first does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in rising order."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def group_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stable order of 64-bit hashes, and the start and size in it of each group of equal ones.

    Sorting values that carry their position in their low bits is several times as fast as ``argsort``.
    """
    position = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~position | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & position).view(np.int64)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = order[np.argsort(ordered, kind="stable")]
        ordered = hashes[order]
    return order, *find_runs(ordered)


def slice_by_weight(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Cut items into consecutive slices that weigh at most ``size`` apart from their first item."""
    starts, _ = find_runs(np.cumsum(weights, dtype=np.int64) // size)
    return (
        slice(low, high) for low, high in pairwise([*starts.tolist(), len(weights)])
    )


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether each of ``size`` positions lies in one of the spans, which may overlap."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, ends, np.int32(-1))
    return np.cumsum(depth[:-1], dtype=np.int32) > 0
