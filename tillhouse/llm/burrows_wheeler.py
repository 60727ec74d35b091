"""Build Burrows-Wheeler transforms (BWTs) of collections of short strings and merge them without re-sorting suffixes.

The merge refines an interleave of the shards' rows (Holt and McMillan, 2014): after h passes the rows are ordered by
their suffixes' first h symbols. The pass in which two adjacent rows first differ gives their longest common prefix
(LCP) length (Egidi and Manzini, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import run_start_mask, counts_to_offsets

# String terminator. Terminators sort before all other symbols, are ordered by position and never compare equal.
END_MARKER = 0
_RANK_BITS = 16
MAX_SHARD_SYMBOLS = 2**_RANK_BITS - 256


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """The preceding symbol and start offset of each suffix, in sorted suffix order."""

    symbols: np.ndarray
    starts: np.ndarray


def transform(text: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of a shard: up to ``MAX_SHARD_SYMBOLS`` bytes of strings, each terminated by ``END_MARKER``.

    Suffixes are ranked by prefix tripling. Each sort key packs three ranks and a position.
    """
    positions = np.arange(len(text), dtype=np.uint64)
    end_positions = np.flatnonzero(text == END_MARKER)
    ranks = text + np.uint64(len(end_positions))
    ranks[end_positions] = positions[: len(end_positions)]
    prefix_len = 1
    while True:
        keys = ranks << 3 * _RANK_BITS | positions
        keys[:-prefix_len] |= ranks[prefix_len:] << 2 * _RANK_BITS
        keys[: -2 * prefix_len] |= ranks[2 * prefix_len :] << _RANK_BITS
        keys.sort()
        order = (keys & np.uint64(2**_RANK_BITS - 1)).view(np.int64)
        is_group_start = run_start_mask(keys >> _RANK_BITS)
        if is_group_start.all():
            return BurrowsWheelerTransform(text[order - 1], order)
        ranks[order] = np.cumsum(is_group_start, dtype=np.uint64)
        prefix_len *= 3


def merge_shards(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[BurrowsWheelerTransform, np.ndarray]:
    """Return the merged BWT of the shards, sorted by the first ``depth`` symbols, and its LCP array.

    Each LCP value compares a row with the previous row and is capped at ``depth``. Start offsets are relative
    to the concatenated shards. Only the shards' BWTs are read, not their source text.
    """
    offsets = counts_to_offsets([len(shard.symbols) for shard in shards])
    symbols = np.concatenate([shard.symbols for shard in shards])
    size = int(offsets[-1])
    num_strings = int(np.count_nonzero(symbols == END_MARKER))
    # Map each row to the suffix one symbol longer. Within a shard, rows with the same symbol keep their order.
    lf_mapping = np.empty(size, np.int64)
    for shard, offset in zip(shards, offsets):
        lf_mapping[offset + np.argsort(shard.symbols, kind="stable")] = (
            offset + np.arange(len(shard.symbols))
        )
    end_rows = np.sort(lf_mapping[symbols == END_MARKER])

    interleave = np.arange(size)
    lcp = np.zeros(size, np.int16)
    group_ids = np.zeros(size, np.min_scalar_type(size + 1 << 8))
    for _ in range(depth):
        leading_symbols = symbols.take(interleave)
        order = np.argsort(leading_symbols, kind="stable")
        interleave = lf_mapping.take(interleave.take(order))
        interleave[:num_strings] = end_rows
        is_group_start = run_start_mask((group_ids << 8 | leading_symbols).take(order))
        is_group_start[:num_strings] = True
        if is_group_start.all():
            break
        lcp += ~is_group_start
        group_ids = np.cumsum(is_group_start, dtype=group_ids.dtype)
    starts = np.concatenate(
        [shard.starts + offset for shard, offset in zip(shards, offsets)]
    )
    return BurrowsWheelerTransform(symbols[interleave], starts[interleave]), lcp
