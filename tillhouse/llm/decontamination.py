"""Find benchmark passages in documents using approximate string matching.

By the q-gram lemma, a passage of m characters that occurs with k edits shares at least m + 1 - q(k + 1) of its
q-grams with the text, all on k + 1 adjacent diagonals. Shared q-grams are counted in overlapping bands of
diagonals (Rasmussen, Stoye and Myers, 2006), over a sliding window on the item, and only the passages that
reach the threshold are aligned. The filter is lossless: the result is the same as aligning the passage at every
offset of every item with every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod, xxhash64

from tillhouse.llm.arrays import (
    run_start_mask,
    counts_to_offsets,
    concat_ranges,
    find_runs,
    slice_by_weight,
)
from tillhouse.llm.staging import settle
from tillhouse.llm.texts import (
    iter_blocks,
    build_translation_table,
    concat_code_points,
    apply_text_udf,
    text_or_empty,
    translate_code_points,
)
from tillhouse.operators.frames import union_by_name

_MATCH_SCHEMA = (
    "doc_id long, item_id long, passage int, start long, end long, edits int"
)
_NORMALIZATION_TABLE = build_translation_table(
    lambda char: " " if char.isspace() or char == "\0" else char.lower()
)
_HITS_AT_ONCE, _BANDS_AT_ONCE = 2**20, 2**14
# Long items are indexed in overlapping chunks of this many passages. Does not affect the results.
_PASSAGES_PER_CHUNK = 2**12
# One passage per group of this size is aligned first to bound the others' edit distance. Does not affect the results.
_NEIGHBOURS = 2**5


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for detecting a benchmark leak. Matching is case-insensitive and collapses whitespace runs.

    A passage is any substring of ``length`` characters in an item. A shorter item is a single passage, but items
    under ``shortest`` characters are skipped because they would match by chance. A passage may differ in
    ``error_rate`` of its characters, capped so that the lemma still guarantees ``q`` shared q-grams. Each corpus
    scan covers about ``passages_per_scan`` non-overlapping passages of the benchmark, which limits the index
    sent to tasks to about 100 MB.
    """

    length: int = 80
    shortest: int = 20
    error_rate: float = 0.1
    q: int = 8
    passages_per_scan: int = 100_000

    def __post_init__(self) -> None:
        if not 0 < self.q <= self.shortest <= self.length:
            raise ValueError(
                "A passage must hold a q-gram: 0 < q <= shortest <= length."
            )

    def budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return max(
            0, min(math.floor(self.error_rate * length), (length + 1) // self.q - 2)
        )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best match per document for each passage in the benchmark's ``(item_id, text)`` rows.

    ``passage`` is the passage's offset in its item; ``start`` and ``end`` are code point offsets in the document.
    Ties go to the match that ends first. Null and empty texts match nothing. Every row is searched, including
    those with a null or duplicate id; benchmark items are deduplicated. The documents are never shuffled.
    """
    texts = documents.select(col("doc_id").cast("long"), text_or_empty())
    match_dfs = [
        settle(texts.mapInArrow(index.matches, _MATCH_SCHEMA))
        for index in _build_indexes(benchmark, matching)
    ]
    return (
        union_by_name(match_dfs)
        if match_dfs
        else documents.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    )


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return a ``contaminated`` flag, matched item and passage counts, and the minimum edit distance per ``doc_id``.

    Null ids form one group. Passages overlap: ``n_passages`` counts every item offset at which a passage matches.
    """
    rows = union_by_name(
        [documents.select("doc_id"), find_leaks(documents, benchmark, matching)]
    )
    per_item = rows.groupBy("doc_id", "item_id").agg(
        F.count("edits").alias("found"), F.min("edits").alias("edits")
    )
    return per_item.groupBy("doc_id").agg(
        (F.sum("found") > 0).alias("contaminated"),
        F.count("edits").alias("n_items"),
        F.sum("found").alias("n_passages"),
        F.min("edits").alias("min_edits"),
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose own text matches a benchmark passage, preserving all columns."""
    for scan, index in enumerate(_build_indexes(benchmark, matching)):
        documents = (settle(documents) if scan else documents).filter(
            apply_text_udf(index.clean, "boolean")
        )
    return documents


def _build_indexes(
    benchmark: DataFrame, matching: MatchConfig
) -> Iterator[_QGramIndex]:
    """Split the benchmark into shards of bounded size and yield a q-gram index for each."""
    items = benchmark.select(col("item_id").cast("long"), text_or_empty()).distinct()
    chunks = settle(
        items.mapInArrow(
            partial(_pieces, matching), "item_id long, offset int, text string"
        )
    )
    num_passages = (
        chunks.agg(F.sum(ceil(F.length("text") / matching.length))).first()[0] or 0
    )
    num_scans = math.ceil(num_passages / matching.passages_per_scan)
    for scan in range(num_scans):
        shard = chunks.filter(pmod(xxhash64("*"), lit(num_scans)) == scan).toArrow()
        if shard.num_rows:
            yield _QGramIndex(shard, matching)


def _normalize_texts(
    texts: pa.Array, gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return normalized code points with ``gap`` zeros after each text, their original positions, and text offsets."""
    code_points, offsets = concat_code_points(texts, " " * gap)
    codes = translate_code_points(code_points, _NORMALIZATION_TABLE)
    codes[(offsets[1:, None] - np.arange(1, gap + 1)).ravel()] = 0
    positions = np.flatnonzero(run_start_mask(codes) | (codes != ord(" ")))
    return codes[positions], positions, offsets


def _pieces(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Normalize items and split them so that each passage is fully contained in exactly one chunk."""
    schema = pa.schema(
        {"item_id": pa.int64(), "offset": pa.int32(), "text": pa.string()}
    )
    chunk_size = _PASSAGES_PER_CHUNK + matching.length - 1
    for block in iter_blocks(batches):
        items = (
            _normalize_texts(block["text"], 1)[0]
            .tobytes()
            .decode("utf-32-le")
            .split("\0")
        )
        rows = []
        for item_id, item in zip(block["item_id"].to_pylist(), map(str.strip, items)):
            if len(item) >= matching.shortest:
                for start in range(
                    0, max(len(item) - matching.length, 0) + 1, _PASSAGES_PER_CHUNK
                ):
                    rows.append(
                        {
                            "item_id": item_id,
                            "offset": start,
                            "text": item[start : start + chunk_size],
                        }
                    )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _hash_qgrams(codes: np.ndarray, q: int, bits: int) -> np.ndarray:
    """Return the hash slot of the q-gram at each position. Collisions only add hits, so no match is lost."""
    count = max(len(codes) - q + 1, 0)
    hashes = np.zeros(count, np.uint32)
    for step in range(q):
        hashes += codes[step : step + count]
        hashes *= np.uint32(0x9E3779B1)
    return hashes >> (32 - bits)


class _QGramIndex:
    """Inverted index of hashed q-grams, used to search texts for the passages in a set of benchmark chunks.

    The chunks are concatenated in ``characters``. A passage is identified by its start offset in that array, and a
    diagonal is a position in the texts minus a position in ``characters``.
    """

    def __init__(self, chunks: pa.Table, matching: MatchConfig) -> None:
        self.matching = matching
        self.item_ids = chunks["item_id"].combine_chunks()
        self.item_offsets = chunks["offset"].to_numpy()
        characters, self.offsets = concat_code_points(
            chunks["text"].combine_chunks(), ""
        )
        self.characters, chunk_sizes = np.pad(
            characters, (0, matching.length)
        ), np.diff(self.offsets)
        self.lengths = np.minimum(chunk_sizes, matching.length)
        self.budgets = np.array(
            [matching.budget(length) for length in self.lengths.tolist()]
        )
        self.needed = self.lengths + 1 - matching.q * (self.budgets + 1)
        # A band is two bins of this many diagonals, so the diagonals of any match lie within one band.
        self.bin = max(int(self.budgets.max()), 1)
        qgram_positions = concat_ranges(self.offsets[:-1], chunk_sizes - matching.q + 1)
        self.slot_bits = min(len(qgram_positions).bit_length() + 2, 23)
        slots = _hash_qgrams(self.characters, matching.q, self.slot_bits)[
            qgram_positions
        ]
        self.grams = qgram_positions[np.argsort(slots, kind="stable")].astype(np.int32)
        self.first_gram = counts_to_offsets(
            np.bincount(slots, minlength=2**self.slot_bits)
        ).astype(np.int32)

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the matches found in batches of ``(doc_id, text)``."""
        for block in iter_blocks(batches):
            rows, passages, starts, ends, edits = self._search(block["text"])
            chunk_ids = self._piece_at(passages)
            passage_offsets = np.int32(
                self.item_offsets[chunk_ids] + passages - self.offsets[chunk_ids]
            )
            columns = [
                block["doc_id"].take(rows),
                self.item_ids.take(chunk_ids),
                passage_offsets,
                starts,
                ends,
                np.int32(edits),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "item_id", "passage", "start", "end", "edits"]
            )

    def clean(self, texts: pa.Array) -> pa.Array:
        """Return a boolean mask that is true for texts with no match."""
        return pa.array(np.bincount(self._search(texts)[0], minlength=len(texts)) == 0)

    def _piece_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, places, "right") - 1

    def _search(self, texts: pa.Array) -> np.ndarray:
        """Return the text index, passage, start, end and edit distance of the best match per text and passage."""
        # The gap is wide enough that no alignment can cross it within the edit budget, and no band spans it.
        gap = 4 * self.bin + 1
        codes, positions, offsets = _normalize_texts(texts, gap)
        best = np.zeros((5, 0), np.int64)
        for candidates in self._dense_bands(codes):
            passages, diagonals = self._within_reach(codes, *candidates)
            if not len(passages):
                continue
            alignments = np.stack([passages, *self._align(codes, passages, diagonals)])
            passages, starts, ends, edits = alignments[
                :, alignments[3] <= self.budgets[self._piece_at(passages)]
            ]
            starts = positions.take(starts, mode="clip")
            ends = positions.take(ends - 1, mode="clip") + 1
            rows = np.searchsorted(offsets, ends) - 1
            starts, ends = (
                np.clip([starts, ends], offsets[rows], offsets[rows + 1] - gap)
                - offsets[rows]
            )
            best = np.hstack([best, [rows, passages, starts, ends, edits]])
            best = best[:, np.lexsort(best[[2, 3, 4, 1, 0]])]
            best = best[:, run_start_mask(best[0]) | run_start_mask(best[1])]
        return best

    def _dense_bands(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate passages, with the first diagonal of each band where they meet the lemma's hit threshold."""
        slots = _hash_qgrams(codes, self.matching.q, self.slot_bits)
        slot_starts = self.first_gram.take(slots)
        counts = self.first_gram[1:].take(slots) - slot_starts
        hit_positions = np.flatnonzero(counts)
        stride = len(self.characters)
        for hit_slice in slice_by_weight(counts[hit_positions], _HITS_AT_ONCE):
            # Overlap the batches by one passage so that a single batch contains all hits of any match.
            positions = hit_positions[
                hit_slice.start : hit_slice.stop + self.matching.length + self.bin
            ]
            qgram_positions = self.grams[
                concat_ranges(slot_starts[positions], counts[positions])
            ]
            hits = (
                np.repeat(positions, counts[positions]) - qgram_positions
            ) // self.bin * stride + qgram_positions
            starts, lengths = self._dense_ranges(
                np.sort(np.concatenate([hits, hits - stride]))
            )
            for range_slice in slice_by_weight(lengths, _BANDS_AT_ONCE):
                bands, passages = np.divmod(
                    concat_ranges(starts[range_slice], lengths[range_slice]), stride
                )
                yield passages, bands * self.bin

    def _dense_ranges(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of the disjoint passage ranges that meet the hit threshold within one band.

        ``hits`` must be sorted. Hits and passages are encoded as ``band * len(characters) + position``.
        """
        shifted_hits = hits[self.needed.min() - 1 :]
        first_indices = np.flatnonzero(
            shifted_hits - hits[: len(shifted_hits)]
            <= self.matching.length - self.matching.q
        )
        first_hits = hits[first_indices]
        positions = first_hits % len(self.characters)
        band_offsets = first_hits - positions
        chunk_ids = self._piece_at(positions)
        last_indices = first_indices + self.needed[chunk_ids] - 1
        lengths = self.lengths[chunk_ids]
        starts = np.maximum(
            hits.take(last_indices, mode="clip") + self.matching.q - lengths,
            band_offsets + self.offsets[chunk_ids],
        )
        ends = (
            np.minimum(first_hits, band_offsets + self.offsets[chunk_ids + 1] - lengths)
            + 1
        )
        has_enough_hits = (last_indices < len(hits)) & (starts < ends)
        starts = starts[has_enough_hits]
        ends = ends[has_enough_hits]
        np.maximum(starts[1:], ends[:-1], out=starts[1:])
        return starts[starts < ends], (ends - starts)[starts < ends]

    def _within_reach(
        self, codes: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prune candidates using a neighbour's edit distance: a one-character shift saves at most one edit."""
        chunk_ids = self._piece_at(passages)
        starts, counts = find_runs(
            np.cumsum(
                run_start_mask(diagonals)
                | run_start_mask(chunk_ids)
                | run_start_mask(passages // _NEIGHBOURS)
            )
        )
        midpoints = starts + counts // 2
        edits = self._align(codes, passages[midpoints], diagonals[midpoints])[2]
        lower_bounds = np.repeat(edits, counts) - np.abs(
            passages - np.repeat(passages[midpoints], counts)
        )
        within_budget = lower_bounds <= self.budgets[chunk_ids]
        return passages[within_budget], diagonals[within_budget]

    def _align(
        self, codes: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and edit distance of each passage's best alignment within its band.

        Each dynamic programming cell stores ``edits * width`` plus the diagonal on which its alignment started.
        """
        width = 2 * self.bin
        band_starts = passages + diagonals
        lengths = self.lengths[self._piece_at(passages)]
        positions = band_starts + np.arange(self.matching.length + width)[:, None]
        text = np.where(positions < 0, 0, codes.take(positions, mode="clip"))
        costs = np.repeat(
            np.arange(width, dtype=np.int32)[:, None], len(passages), axis=1
        )
        final_costs = costs.copy()
        shifts = [2**power for power in range((width - 1).bit_length())]
        for step in range(self.matching.length):
            prev_costs = costs
            costs = prev_costs + np.int32(width) * (
                text[step : step + width] != self.characters[passages + step]
            )
            np.minimum(costs[:-1], prev_costs[1:] + width, out=costs[:-1])
            for shift in shifts:
                np.minimum(
                    costs[shift:], costs[:-shift] + shift * width, out=costs[shift:]
                )
            np.copyto(final_costs, costs, where=lengths == step + 1)
        end_diagonals = (final_costs // width).argmin(axis=0)
        edits, start_diagonals = np.divmod(
            final_costs[end_diagonals, np.arange(len(passages))], width
        )
        return (
            band_starts + start_diagonals,
            band_starts + end_diagonals + lengths,
            edits,
        )
