"""Encode and decode a corpus with byte-level BPE, encoding duplicate chunks only once.

Texts are split by content-defined chunking with a rolling hash, so a passage yields the same chunks wherever it
appears. Each duplicate chunk is encoded once and joined back to its occurrences. Chunk boundaries can split words,
so the tokens around each boundary are then re-encoded in an expanding window until its edge tokens stop changing.
"""

from __future__ import annotations

import bisect
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tillhouse.llm.arrays import (
    run_start_mask,
    distinct,
    counts_to_offsets,
    slice_by_weight,
)
from tillhouse.llm.bloom import BloomFilter, build_filter
from tillhouse.llm.byte_bpe import ByteBpe
from tillhouse.llm.staging import scratch, settle
from tillhouse.llm.texts import BLOCK_BYTES, iter_blocks, concat_bytes, text_or_empty
from tillhouse.operators.lookup import lookup

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_HASH_WINDOW, _HASH_BASE = 16, 0x01000193
# Possible final bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LAST_BYTES = frozenset(
    chr(code_point).encode()[-1]
    for code_point in range(0x3001)
    if chr(code_point).isspace()
)


def encode(
    documents: DataFrame, tokenizer: ByteBpe, chunk_bytes: int = 512
) -> DataFrame:
    """Return ``(doc_id, ids)`` for each row. The ids match encoding the whole text, for any mean chunk size.

    Null or empty texts yield no token ids. Rows with a null or duplicate ``doc_id`` are encoded normally. A
    size-bounded Bloom filter lets texts without duplicate chunks skip the shuffle; false positives only cost
    extra work. To handle skew, very frequent chunks are deduplicated before the shuffle and salted in the join.
    """
    texts = documents.select(col("doc_id").cast("long"), text_or_empty())
    with scratch(documents.sparkSession) as persist:
        digests = texts.mapInArrow(
            partial(_compute_chunk_digests, chunk_bytes), "digest binary"
        )
        duplicates = settle(
            digests.groupBy("digest").count().filter("count > 1").select("digest")
        )
        router = _DuplicateChunkRouter(
            chunk_bytes, build_filter(duplicates, duplicates.count(), error_rate=0.001)
        )

        indexed = texts.withColumn("row", monotonically_increasing_id())
        parts = persist(
            indexed.mapInArrow(
                router.parts,
                "doc_id long, row long, place long, digest binary, text string",
            )
        )
        shared = parts.filter("digest IS NOT NULL")
        unique = parts.filter("digest IS NULL")
        chunk_lookup = persist(
            _with_ids(shared.select("digest", "text").distinct(), tokenizer)
        )
    encoded = lookup(shared.drop("text"), {"digest": chunk_lookup}).unionByName(
        _with_ids(unique, tokenizer)
    )
    ordered_parts = sort_array(collect_list(struct("place", "ids")))["ids"]
    grouped = (
        encoded.repartition("row")
        .groupBy("row", "doc_id")
        .agg(ordered_parts.alias("parts"))
    )
    merged = grouped.mapInArrow(
        partial(_merge_encoded_chunks, tokenizer), _ENCODED_SCHEMA
    )
    return texts.mapInArrow(partial(router.unshared, tokenizer), _ENCODED_SCHEMA).union(
        merged
    )


def decode_token_ids(ids: Column, tokenizer: ByteBpe) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array yields an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("binary")
    def decode_to_bytes(id_lists: pa.Array) -> pa.Array:
        decoder = tokenizer.speller()
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                decoder(id_lists[row_slice])
                for row_slice in slice_by_weight(lengths, BLOCK_BYTES)
            ]
        )

    return make_valid_utf8(decode_to_bytes(ids).cast("string"))


def _chunk_texts(
    texts: pa.Array, size: int
) -> tuple[list[bytes], pa.Array, np.ndarray]:
    """Split texts into content-defined chunks; return the chunks, their digests and their source row indices."""
    data, offsets = concat_bytes(texts)
    # Vectorized polynomial rolling hash: each window's hash combines the hashes of its two halves.
    hashes, width = data * np.uint32(0x9E3779B1), 1
    while width < _HASH_WINDOW:
        hashes = (
            hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 2**32)) + hashes[width:]
        )
        width *= 2
    boundaries = np.flatnonzero(hashes <= (2**32 - 1) // size)
    boundaries = boundaries[
        (np.diff(boundaries, prepend=0) >= size // 8)
        & (data[boundaries] & 0xC0 != 0x80)
    ]
    boundaries = distinct(np.concatenate([boundaries, offsets]))
    content = data.tobytes()
    chunks = [content[start:end] for start, end in pairwise(boundaries.tolist())]
    digests = pa.array(map(xxhash.xxh3_128_digest, chunks), pa.binary())
    return chunks, digests, np.searchsorted(offsets, boundaries[:-1], "right") - 1


def _compute_chunk_digests(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        yield pa.record_batch({"digest": _chunk_texts(block["text"], size)[1]})


@dataclass(frozen=True)
class _DuplicateChunkRouter:
    """Separates texts that may contain a duplicate chunk from those that definitely do not."""

    chunk_bytes: int
    repeated: BloomFilter

    def parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split texts with possible duplicate chunks into those chunks and the remaining spans (null digest)."""
        for block in iter_blocks(batches):
            chunks, digests, rows = _chunk_texts(block["text"], self.chunk_bytes)
            is_shared = self.repeated.passes(digests)
            part_starts = np.flatnonzero(
                is_shared | run_start_mask(is_shared) | run_start_mask(rows)
            )
            texts = [
                b"".join(chunks[start:end])
                for start, end in pairwise([*part_starts, len(chunks)])
            ]
            columns = {
                name: block[name].take(rows[part_starts]) for name in ("doc_id", "row")
            } | {
                "place": part_starts,
                "digest": digests.take(
                    pa.array(part_starts, mask=~is_shared[part_starts])
                ),
                "text": pa.array(texts, pa.string()),
            }
            yield pa.record_batch(columns).filter(
                np.isin(rows[part_starts], rows[is_shared])
            )

    def unshared(
        self, tokenizer: ByteBpe, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode the texts that definitely contain no duplicate chunks."""

        def filter_unshared(block: pa.RecordBatch) -> pa.RecordBatch:
            _, digests, rows = _chunk_texts(block["text"], self.chunk_bytes)
            return block.filter(
                np.bincount(rows[self.repeated.passes(digests)], minlength=len(block))
                == 0
            )

        return _encode_batches(tokenizer, map(filter_unshared, iter_blocks(batches)))


def _with_ids(rows: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Replace the ``text`` column with its token ``ids``."""
    return rows.mapInArrow(
        partial(_encode_batches, tokenizer),
        f"{rows.drop('text').schema.toDDL()}, ids array<int>",
    )


def _encode_batches(
    tokenizer: ByteBpe, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = tokenizer.encoder()
    for block in iter_blocks(batches):
        yield block.drop_columns("text").append_column(
            "ids", pa.array(map(encoder, block["text"].to_pylist()), _TOKEN_IDS_TYPE)
        )


def _merge_encoded_chunks(
    tokenizer: ByteBpe, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    retokenize = _make_boundary_retokenizer(tokenizer)
    for batch in batches:
        parts = batch["parts"].flatten()
        ids, part_offsets = parts.flatten().to_numpy(), counts_to_offsets(
            parts.value_lengths().to_numpy()
        )
        row_offsets = counts_to_offsets(batch["parts"].value_lengths().to_numpy())
        for rows in slice_by_weight(np.diff(part_offsets[row_offsets]), BLOCK_BYTES):
            row_bounds = (
                part_offsets[start : end + 1]
                for start, end in pairwise(row_offsets[rows.start : rows.stop + 1])
            )
            merged_ids = [
                retokenize(
                    ids[bounds[0] : bounds[-1]], (bounds[1:-1] - bounds[0]).tolist()
                )
                for bounds in row_bounds
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "ids": pa.array(merged_ids, _TOKEN_IDS_TYPE),
                }
            )


def _make_boundary_retokenizer(
    tokenizer: ByteBpe,
) -> Callable[[np.ndarray, list[int]], list[int]]:
    """Return a function that re-encodes concatenated ids around chunk boundaries to match whole-text encoding.

    Windows are aligned to word boundaries. The tokenizer always starts a new token where whitespace follows a
    non-whitespace character, so a window is final once the tokens at both of its ends are unchanged.
    """
    encoder = tokenizer.encoder()
    tokens = tokenizer.tokens.to_pylist()
    starts_with_space = np.array([token[:1].isspace() for token in tokens])
    ends_with_non_space = np.array(
        [token[-1] not in _WHITESPACE_LAST_BYTES for token in tokens]
    )

    def retokenize(concat_ids: np.ndarray, chunk_boundaries: list[int]) -> list[int]:
        inner_bounds = (
            np.flatnonzero(
                ends_with_non_space[concat_ids[:-1]] & starts_with_space[concat_ids[1:]]
            )
            + 1
        )
        ids = concat_ids.tolist()
        word_bounds = [0, *inner_bounds.tolist(), len(concat_ids)]
        result, cursor = [], 0
        for boundary in chunk_boundaries:
            if boundary <= word_bounds[cursor]:
                continue
            left = bisect.bisect_left(word_bounds, boundary) - 1
            right = bisect.bisect_right(word_bounds, boundary)
            while True:
                old = ids[word_bounds[left] : word_bounds[right]]
                new = encoder(b"".join([tokens[token_id] for token_id in old]).decode())
                expand_left = new[0] != old[0] and left > cursor
                expand_right = new[-1] != old[-1] and word_bounds[right] < len(ids)
                if not expand_left and not expand_right:
                    break
                left = left - expand_left
                right = right + expand_right
            result += chain(ids[word_bounds[cursor] : word_bounds[left]], new)
            cursor = right
        return result + ids[word_bounds[cursor] :]

    return retokenize
