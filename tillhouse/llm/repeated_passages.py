"""Exact substring deduplication: remove passages that already occur in an earlier document.

The suffixes of a corpus do not fit on one machine, so they are partitioned. Each window of ``length`` bytes has a
*seed*, a substring selected by content alone (the mod-minimizer of Groot Koerkamp and Pibiri, 2024). Consecutive
windows with the same seed form a *piece* (a super-k-mer). Spark shuffles the pieces by seed, which colocates all
identical windows. Within each bucket the pieces are split into shards, whose Burrows-Wheeler transforms (BWTs) are
merged. Rows with a common prefix of at least ``length`` bytes form an LCP interval, and all windows in an interval
are removed except those from its earliest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, lit, pmod, struct, xxhash64

from tillhouse.llm.arrays import (
    BYTE_MASKS,
    GOLDEN,
    sliding_uint64_view,
    run_start_mask,
    hash_columns,
    span_coverage_mask,
    group_by_hash,
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_runs,
    slice_by_weight,
)
from tillhouse.llm.burrows_wheeler import merge_shards, transform
from tillhouse.llm.documents import deduplicate_by_id, total_text_bytes
from tillhouse.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    RecordPacker,
    bucket_count,
    coalesce_record_arrays,
    concat_records,
)
from tillhouse.llm.staging import settle
from tillhouse.llm.texts import iter_blocks, concat_bytes, text_or_empty
from tillhouse.operators.frames import union_by_name

MAX_LENGTH = 1_000
# Target bytes of input text per shuffle bucket.
BUCKET_BYTES = 2**22
# A seed is hot at about this many distinct pieces. The most frequent are found by sampling and broadcast (up to 8 MB).
HOT_PIECES = 1_000
MAX_HOT_SEEDS = 1_000_000
_SAMPLED_ONE_IN = 100
# Sentinel seed offset for a single window that is partitioned by the hash of all its bytes.
_WHOLE_WINDOW = -1
_SPAN_SCHEMA = "doc_id long, start int, end int"
_WINDOWS_AT_ONCE = 2**16 - MAX_LENGTH
_MERGED_SYMBOLS = 2**14
_SHARD_SYMBOLS = 2**12


def remove_repeated_passages(
    documents_df: DataFrame, length: int = 50, passes: int = 2
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)``: each text's UTF-8 size, removed byte ranges and remaining bytes.

    A byte is removed if a substring of ``length`` bytes that covers it also occurs in a document with a smaller id.
    The result is byte-exact, so ``kept`` can end in the middle of a character. Null text is treated as empty. Rows
    that share an id are deduplicated to the one whose text sorts last. Rows with a null id are excluded from
    matching and returned intact.

    The pieces are about twice the size of the text even when compressed, so the shuffle is split into ``passes``
    passes, each covering a subset of the seeds. Pieces are deduplicated before and after the shuffle, and the
    windows of a hot seed are partitioned individually to limit skew. Neither optimisation changes the result.
    """
    if not 2 <= length <= MAX_LENGTH:
        raise ValueError(f"The length must lie between 2 and {MAX_LENGTH}.")
    texts_df = deduplicate_by_id(
        documents_df.select(col("doc_id").cast("long"), text_or_empty())
    )
    with_id_df = texts_df.filter(col("doc_id").isNotNull())
    finder = _DuplicatePassageFinder(
        length,
        bucket_count(
            documents_df.sparkSession,
            total_text_bytes(documents_df) / passes,
            BUCKET_BYTES,
        ),
    )
    finder = replace(finder, hot=_find_hot_seeds(with_id_df, finder))

    def find_duplicate_spans(pass_index: int) -> DataFrame:
        packed_df = with_id_df.mapInArrow(
            partial(finder.dealt, pass_index, passes), PACKED_BATCH_SCHEMA
        )
        return settle(finder.parcels.reduced(packed_df, finder.repeats, _SPAN_SCHEMA))

    spans_by_doc = (
        union_by_name(map(find_duplicate_spans, range(passes)))
        .repartition("doc_id")
        .groupBy("doc_id")
    )
    joined_df = texts_df.join(
        spans_by_doc.agg(collect_list(struct("start", "end")).alias("spans")),
        "doc_id",
        "left",
    )
    return joined_df.mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary",
    )


def _find_hot_seeds(texts_df: DataFrame, finder: _DuplicatePassageFinder) -> np.ndarray:
    sample_df = texts_df.filter(pmod(xxhash64("doc_id"), lit(_SAMPLED_ONE_IN)) == 0)
    counts_df = (
        sample_df.mapInArrow(finder.contents, "seed long, content long")
        .distinct()
        .groupBy("seed")
        .count()
    )
    hot_seeds_df = (
        counts_df.filter(col("count") * _SAMPLED_ONE_IN >= HOT_PIECES)
        .orderBy(desc("count"))
        .limit(MAX_HOT_SEEDS)
    )
    return np.sort(
        hot_seeds_df.select("seed").toArrow()["seed"].to_numpy().view(np.uint64)
    )


@dataclass(frozen=True)
class _DuplicatePassageFinder:
    """Map-side and reduce-side logic for finding duplicate passages.

    Each byte of a piece is incremented by one, which is safe in UTF-8, so that zero padding acts as a terminator.
    """

    length: int
    buckets: int
    hot: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    @property
    def choices(self) -> int:
        """Number of possible seed positions in a window, which is also the maximum number of windows per piece."""
        return max((self.length - 6) // 2, 1)

    @property
    def width(self) -> int:
        """Number of 64-bit words needed to store the longest piece and its terminator."""
        return (self.length + self.choices + 7) // 8

    @property
    def parcels(self) -> RecordPacker:
        """Packer for shuffling pieces. A ``copy`` duplicates a piece of an earlier document and needs no content."""
        fields = (
            ("content", "u8", (self.width,)),
            ("doc_id", "i8"),
            ("start", "i4"),
            ("size", "i2"),
            ("copy", "?"),
        )
        return RecordPacker((*fields, ("seed_at", "i2")), self.buckets)

    def contents(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the seed hash and content hash of each piece."""
        for block in iter_blocks(batches):
            for pieces in self._pieces(block, 0, 1):
                hashes = {
                    "seed": self._seeds_of(pieces),
                    "content": _hash_contents(pieces),
                }
                yield pa.record_batch(
                    {name: values.view(np.int64) for name, values in hashes.items()}
                )

    def dealt(
        self, pass_index: int, passes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield packed batches of the pieces assigned to this pass."""
        for pieces in coalesce_record_arrays(
            part
            for block in iter_blocks(batches)
            for part in self._pieces(block, pass_index, passes)
        ):
            is_duplicate = (
                pieces["doc_id"] > pieces["doc_id"][_find_first_occurrences(pieces)]
            )
            locations = {
                name: pieces[name][is_duplicate] for name in ("doc_id", "start", "size")
            }
            pieces[is_duplicate] = self.parcels.records(
                mix64(locations["doc_id"].view(np.uint64)), copy=True, **locations
            )
            yield self.parcels.pack(pieces)

    def repeats(self, chunks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Yield the spans to remove for one bucket. Identical pieces are included in the BWT only once."""
        pieces = self.parcels.records(np.zeros(0, np.uint64))
        for chunk in chunks:
            pieces = concat_records([pieces, chunk])
            is_duplicate = pieces["copy"] | (
                pieces["doc_id"] > pieces["doc_id"][_find_first_occurrences(pieces)]
            )
            yield _build_span_batch(
                pieces["doc_id"][is_duplicate],
                pieces["start"][is_duplicate],
                pieces["size"][is_duplicate],
            )
            pieces = pieces.compress(~is_duplicate)
        first_indices = _find_first_occurrences(pieces)
        order = np.argsort(first_indices, kind="stable")
        counts = np.bincount(first_indices, minlength=len(pieces))
        group_offsets = counts_to_offsets(counts)
        for indices in self._collections(pieces, np.flatnonzero(counts)):
            piece_indices, starts, sizes = self._repeated_windows(pieces.take(indices))
            n_copies = counts[indices[piece_indices]]
            matches = order[
                concat_ranges(group_offsets[indices[piece_indices]], n_copies)
            ]
            yield _build_span_batch(
                pieces["doc_id"][matches],
                pieces["start"][matches] + starts.repeat(n_copies),
                sizes.repeat(n_copies),
            )

    def _collections(
        self, pieces: np.ndarray, indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of the ``indices`` whose seed occurs in multiple documents, keeping each seed in one batch."""
        order, starts, sizes = group_by_hash(self._seeds_of(pieces)[indices])
        doc_ids = pieces["doc_id"][indices[order]]
        is_shared = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
            doc_ids, starts
        )
        candidates = indices[order[np.repeat(is_shared, sizes)]]
        offsets = counts_to_offsets(sizes[is_shared])
        for seed_slice in slice_by_weight(
            sizes[is_shared] * 8 * self.width, _MERGED_SYMBOLS
        ):
            yield np.sort(
                candidates[offsets[seed_slice.start] : offsets[seed_slice.stop]]
            )

    def _repeated_windows(
        self, pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece index, start and size of each run of windows that also occur in an earlier document."""
        sizes = pieces["size"] + 1
        text = pieces["content"].view(np.uint8)[
            np.arange(8 * self.width) < sizes[:, None]
        ]
        offsets = counts_to_offsets(sizes)
        doc_ids = np.repeat(pieces["doc_id"], sizes)
        shards = [
            transform(text[offsets[part.start] : offsets[part.stop]])
            for part in slice_by_weight(sizes, _SHARD_SYMBOLS)
        ]
        merged, lcp = merge_shards(shards, self.length)

        interval_starts = np.flatnonzero(lcp < self.length)
        suffix_doc_ids = doc_ids[merged.starts]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(suffix_doc_ids, interval_starts),
            np.diff(interval_starts, append=len(text)),
        )
        window_starts = np.sort(merged.starts[suffix_doc_ids > min_doc_ids])
        run_starts, run_lengths = find_runs(
            window_starts - np.arange(len(window_starts))
        )
        piece_indices = np.searchsorted(offsets, window_starts[run_starts], "right") - 1
        return (
            piece_indices,
            window_starts[run_starts] - offsets[piece_indices],
            run_lengths + self.length - 1,
        )

    def _pieces(
        self, block: pa.RecordBatch, pass_index: int, passes: int
    ) -> Iterator[np.ndarray]:
        data, offsets = concat_bytes(block["text"])
        padded = np.concatenate([data + 1, np.zeros(8 * self.width, np.uint8)])
        doc_ids = block["doc_id"].to_numpy()
        masks = BYTE_MASKS.take(
            np.arange(8 * self.width)[:, None] - 8 * np.arange(self.width), mode="clip"
        )
        for chunk_start in range(0, len(data) - self.length + 1, _WINDOWS_AT_ONCE):
            seed_starts = self._seed_places(
                padded[chunk_start:],
                min(_WINDOWS_AT_ONCE, len(data) - self.length + 1 - chunk_start),
            )
            is_piece_start = run_start_mask(seed_starts)
            is_piece_start[
                offsets[
                    (offsets >= chunk_start)
                    & (offsets < chunk_start + len(seed_starts))
                ]
                - chunk_start
            ] = True
            starts = np.flatnonzero(is_piece_start)
            counts = np.diff(starts, append=len(seed_starts))
            seed_starts = seed_starts[starts] + chunk_start
            starts = starts + chunk_start
            rows = np.searchsorted(offsets, starts, "right") - 1
            counts = np.minimum(counts, offsets[rows + 1] - self.length + 1 - starts)
            seeds = _hash_byte_windows(
                padded, seed_starts, self.length - self.choices + 1
            )
            selected = np.flatnonzero(
                (counts > 0) & ((seeds >> 32) * np.uint64(passes) >> 32 == pass_index)
            )
            is_hot = self.hot.searchsorted(
                seeds[selected], "right"
            ) > self.hot.searchsorted(seeds[selected])
            regular = selected[~is_hot]
            skewed = np.repeat(selected[is_hot], counts[selected[is_hot]])
            skewed_starts = concat_ranges(
                starts[selected[is_hot]], counts[selected[is_hot]]
            )
            for piece_rows, piece_starts, sizes, keys, seed_offsets in (
                (
                    rows[regular],
                    starts[regular],
                    counts[regular] + self.length - 1,
                    seeds[regular],
                    (seed_starts - starts)[regular],
                ),
                (
                    rows[skewed],
                    skewed_starts,
                    self.length,
                    _hash_byte_windows(padded, skewed_starts, self.length),
                    _WHOLE_WINDOW,
                ),
            ):
                content = (
                    sliding_window_view(padded, 8 * self.width)[piece_starts].view(
                        np.uint64
                    )
                    & masks[sizes]
                )
                locations = {
                    "doc_id": doc_ids[piece_rows],
                    "start": piece_starts - offsets[piece_rows],
                    "size": sizes,
                }
                yield self.parcels.records(
                    keys, content=content, seed_at=seed_offsets, **locations
                )

    def _seed_places(self, data: np.ndarray, n_windows: int) -> np.ndarray:
        """Return each window's seed start: at its minimum-hash short substring, or ``choices`` bytes before it."""
        n_candidates = 2 * self.choices
        positions = np.arange(n_windows + n_candidates - 1, dtype=np.uint32)
        # Shifting the multiplier drops the bytes beyond the substring. A key is 16 bits of hash and 16 of position.
        hashes = sliding_uint64_view(data)[: len(positions)] * (
            GOLDEN << 64 - 8 * (self.length - n_candidates + 1)
        )
        min_keys = hashes.view("<u4")[1::2] & np.uint32(0xFFFF0000) | positions
        n_covered = 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            n_covered = n_covered + step
        offsets = (min_keys - positions[:n_windows]).astype(np.uint16)
        return (
            positions[:n_windows]
            + np.minimum(offsets, offsets - np.uint16(self.choices))
        ).astype(np.int64)

    def _seeds_of(self, pieces: np.ndarray) -> np.ndarray:
        """Recompute the hash used as each piece's partition key."""
        data = pieces.view(np.uint8)
        starts = np.arange(len(pieces)) * pieces.itemsize
        seeds = _hash_byte_windows(
            data,
            starts + np.maximum(pieces["seed_at"], 0),
            self.length - self.choices + 1,
        )
        is_whole_window = pieces["seed_at"] == _WHOLE_WINDOW
        seeds[is_whole_window] = _hash_byte_windows(
            data, starts[is_whole_window], self.length
        )
        return seeds


def _hash_byte_windows(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size`` bytes at each start offset."""
    return hash_columns(
        sliding_uint64_view(data)[starts + offset] & BYTE_MASKS[min(size - offset, 8)]
        for offset in range(0, size, 8)
    )


def _hash_contents(pieces: np.ndarray) -> np.ndarray:
    multipliers = mix64(
        np.arange(1, pieces["content"].shape[1] + 1, dtype=np.uint64)
    ) | np.uint64(1)
    return mix64(pieces["content"] @ multipliers)


def _find_first_occurrences(pieces: np.ndarray) -> np.ndarray:
    """Map each piece to the index of an identical one in the earliest document, or to itself on a hash collision."""
    order, _, sizes = group_by_hash(_hash_contents(pieces))
    order = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    starts = counts_to_offsets(sizes)[:-1]
    doc_ids = pieces["doc_id"][order]
    is_earliest = doc_ids == np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)
    candidates = np.repeat(np.maximum.reduceat(order * is_earliest, starts), sizes)
    is_match = (pieces["content"][order] == pieces["content"][candidates]).all(axis=1)
    first_indices = np.arange(len(pieces))
    first_indices[order[is_match]] = candidates[is_match]
    return first_indices


def _build_span_batch(
    doc_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": doc_ids, "start": np.int32(starts), "end": np.int32(starts + sizes)}
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    for block in iter_blocks(batches):
        data, offsets = concat_bytes(block["text"], b"\0")
        base_offsets = np.repeat(
            offsets[:-1], block["spans"].value_lengths().fill_null(0).to_numpy()
        )
        is_removed = span_coverage_mask(
            *(
                bound.to_numpy() + base_offsets
                for bound in block["spans"].flatten().flatten()
            ),
            len(data),
        )
        bounds = np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2).T
        span_offsets = np.searchsorted(bounds[0], offsets)
        spans = pa.StructArray.from_arrays(
            list(bounds - np.repeat(offsets[:-1], np.diff(span_offsets))),
            ["start", "end"],
        )
        kept_bytes = (
            data[start:end][~is_removed[start:end]].tobytes()
            for start, end in zip(offsets, offsets[1:] - 1)
        )
        columns = (
            np.diff(offsets) - 1,
            pa.ListArray.from_arrays(span_offsets, spans),
            pa.array(kept_bytes, pa.binary()),
        )
        yield pa.record_batch(
            [block["doc_id"], *columns], ["doc_id", "n_bytes", "spans", "kept"]
        )
