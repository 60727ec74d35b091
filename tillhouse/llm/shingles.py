"""Word shingling, MinHash signatures, and exact Jaccard similarity within small groups of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    distinct,
    group_by_hash,
    mix64,
    counts_to_offsets,
    find_runs,
)
from tillhouse.llm.texts import WordSpans, hash_windows

_COLUMN_BATCH_SIZE = 4096


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``shingle_size`` words, lowercasing A-Z.

    A text with fewer words produces a single shingle of all its words, and a text with no words produces none.
    """
    words = WordSpans.of(texts)
    word_hashes = words.hashes(lower=True)
    offsets = counts_to_offsets(words.counts).tolist()
    shingle_hashes = hash_windows(word_hashes, shingle_size)
    return [
        (
            distinct(shingle_hashes[start : end - shingle_size + 1])
            if end - start >= shingle_size
            else hash_windows(word_hashes[start:end], max(end - start, 1))
        )
        for start, end in zip(offsets, offsets[1:])
    ]


def compute_minhash_signatures(
    shingle_sets: Sequence[np.ndarray], n_hashes: int
) -> np.ndarray:
    """Compute a MinHash signature of ``n_hashes`` values for each set. An empty set's signature is all zeros."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    starts = counts_to_offsets(sizes)[:-1][sizes > 0]
    hashes = shingles.astype(np.uint32)
    high_bits = (shingles >> 32).astype(np.uint32)
    signatures = np.zeros((n_hashes, len(shingle_sets)), np.uint32)
    for row, multiplier in zip(
        signatures,
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1,
    ):
        hashes *= multiplier
        hashes ^= high_bits
        row[sizes > 0] = np.minimum.reduceat(hashes, starts)
    return signatures.T


def find_similar_pairs(
    shingle_sets: Sequence[np.ndarray], threshold_percent: int
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets with Jaccard similarity of at least ``threshold_percent``."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    order, _, counts = group_by_hash(np.concatenate(shingle_sets))
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[
        order[np.repeat(counts > 1, counts)]
    ]
    columns = np.repeat(np.arange(np.count_nonzero(counts > 1)), counts[counts > 1])
    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)))
    for start, count in zip(*find_runs(columns // _COLUMN_BATCH_SIZE)):
        batch_columns = columns[start : start + count] % _COLUMN_BATCH_SIZE
        incidence = np.zeros((len(shingle_sets), batch_columns[-1] + 1), np.float32)
        incidence[set_indices[start : start + count], batch_columns] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, sizes)
    return 100 * intersection_sizes >= threshold_percent * (
        sizes + sizes[:, None] - intersection_sizes
    )


def find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its component. ``adjacency`` must be symmetric with a true diagonal."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, len(adjacency)).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
