"""Bloom filters over 16-byte digests, built with Spark, and filter cascades for exact membership tests."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, bit_or

from tillhouse.llm.arrays import distinct, mix64, counts_to_offsets, find_runs
from tillhouse.llm.staging import scratch, settle
from tillhouse.llm.texts import concat_bytes

# Maximum filter size (32 MiB). A filter that would need more has a higher false positive rate instead.
MAX_BITS = 2**28
# Maximum number of keys for which a cascade's first level fits in MAX_BITS, given a universe of 10**15 keys.
MAX_CASCADE_KEYS = 5_000_000
# False positive rate of levels after the first. A lower rate uses more bits but needs fewer Spark jobs.
_LATER_LEVEL_ERROR_RATE = 1 / 64


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of digests that allows false positives but no false negatives."""

    size: int
    probes: int
    seed: int
    words: np.ndarray | None = None

    def passes(self, digests: pa.Array) -> np.ndarray:
        """Return a mask marking the digests that may be members."""
        halves = _split_digests(digests)
        candidates = np.arange(len(halves))
        for probe in range(self.probes):
            bit_indices = self._places(halves[candidates], probe)
            candidates = candidates[
                self.words[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
            ]
        return np.bincount(candidates, minlength=len(halves)) > 0

    def set_bits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the word indices and bitmasks to set for each batch of members."""
        for batch in batches:
            halves = _split_digests(batch["digest"])
            bit_indices = distinct(
                np.concatenate(
                    [self._places(halves, probe) for probe in range(self.probes)]
                )
            )
            starts, _ = find_runs(bit_indices >> 6)
            bits = np.bitwise_or.reduceat(1 << (bit_indices & 63), starts)
            yield pa.record_batch({"word": bit_indices[starts] >> 6, "bits": bits})

    def _places(self, halves: np.ndarray, probe: int) -> np.ndarray:
        salt = np.uint64(self.seed << 32 | probe)
        return (
            mix64(mix64(halves[:, 0] + salt) + halves[:, 1]) % np.uint64(self.size)
        ).view(np.int64)


@dataclass(frozen=True)
class BloomFilterCascade:
    """Exact membership test for keys in a known universe (Larisch et al., "CRLite", 2017).

    The first level holds the members, the second the non-members that match the first, the third
    the members that match the second, and so on until there are no false positives. A key is a member
    if it matches an odd number of consecutive levels, starting from the first.
    """

    levels: tuple[BloomFilter, ...]

    def lists(self, digests: Column) -> Column:
        """Test each digest in an array column for membership. Digests must belong to the universe."""

        @arrow_udf("array<boolean>")
        def check_membership(arrays: pa.Array) -> pa.Array:
            keys = arrays.flatten()
            candidates = np.arange(len(keys))
            is_member = np.zeros(len(keys), bool)
            for level in self.levels:
                candidates = candidates[level.passes(keys.take(candidates))]
                is_member[candidates] ^= True
            return pa.ListArray.from_arrays(
                counts_to_offsets(arrays.value_lengths().to_numpy()), is_member
            )

        return check_membership(digests)


def build_filter(
    members: DataFrame, count: int, error_rate: float, seed: int = 0
) -> BloomFilter:
    """Build a filter from ``count`` values in the ``digest`` column, collecting only its bits to the driver."""
    optimal_bits = math.ceil(max(count, 1) * -math.log(error_rate) / math.log(2) ** 2)
    size = min(optimal_bits + -optimal_bits % 64, MAX_BITS)
    probes = min(
        round(size / max(count, 1) * math.log(2)), math.ceil(-math.log2(error_rate))
    )
    empty_filter = BloomFilter(size, max(probes, 1), seed)
    partial_words = members.select("digest").mapInArrow(
        empty_filter.set_bits, "word long, bits long"
    )
    merged_words = (
        partial_words.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(size // 64, np.int64)
    words[merged_words["word"].to_numpy()] = merged_words["bits"].to_numpy()
    return replace(empty_filter, words=words)


def build_cascade(keys_df: DataFrame, universe_df: DataFrame) -> BloomFilterCascade:
    """Build a cascade for up to ``MAX_CASCADE_KEYS`` keys. Either input may contain duplicate ``digest`` values."""
    with scratch(keys_df.sparkSession):
        members, candidates = settle(
            keys_df.select("digest").distinct()
        ), universe_df.select("digest")
        count = members.count()
        if count > MAX_CASCADE_KEYS:
            raise ValueError(
                f"A cascade holds at most {MAX_CASCADE_KEYS} keys, not {count}."
            )
        # Target fewer false positives than members so that level sizes do not scale with the universe.
        error_rate = min(count / (2 * candidates.count() + 1), _LATER_LEVEL_ERROR_RATE)
        levels: list[BloomFilter] = []
        while count:
            levels.append(build_filter(members, count, error_rate, seed=len(levels)))
            false_positives = candidates.filter(
                BloomFilterCascade((levels[-1],)).lists(array("digest"))[0]
            )
            if len(levels) == 1:
                false_positives = false_positives.distinct().join(
                    members, "digest", "left_anti"
                )
            members, candidates, error_rate = (
                settle(false_positives),
                members,
                _LATER_LEVEL_ERROR_RATE,
            )
            count = members.count()
    return BloomFilterCascade(tuple(levels))


def _split_digests(digests: pa.Array) -> np.ndarray:
    return concat_bytes(digests)[0].view("<u8").reshape(-1, 2)
