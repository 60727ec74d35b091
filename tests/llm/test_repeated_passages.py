"""Test merged Burrows-Wheeler transforms against a full suffix sort, and passage removal against brute force."""

import os
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    texts_by_id,
    make_documents_df,
    apply_random_edits,
    make_prose,
)
from tillhouse.llm import repeated_passages
from tillhouse.llm.arrays import mix64
from tillhouse.llm.burrows_wheeler import merge_shards, transform
from tillhouse.llm.parcels import PACKED_BATCH_SCHEMA, RecordPacker
from tillhouse.llm.repeated_passages import remove_repeated_passages

SHARDS = st.lists(
    st.lists(st.text("ab", max_size=14), min_size=1, max_size=4), min_size=1, max_size=4
)


@settings(deadline=None, max_examples=200)
@given(SHARDS, st.integers(1, 16))
def test_merge_shards_matches_suffix_order_and_lcp_of_full_sort(shards, depth):
    texts = ["".join(f"{string}\0" for string in shard).encode() for shard in shards]
    merged, lcp = merge_shards(
        [transform(np.frombuffer(text, np.uint8)) for text in texts], depth
    )
    full_text = b"".join(texts)
    prefixes = [full_text[start:].split(b"\0")[0][:depth] for start in merged.starts]
    assert sorted(merged.starts) == list(range(len(full_text))) and prefixes == sorted(
        prefixes
    )
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    if depth > 14:
        assert (
            merged.symbols.tolist()
            == transform(np.frombuffer(full_text, np.uint8)).symbols.tolist()
        )


def assert_matches_reference(spark, rows, length, **options):
    seen, expected = set(), []
    null_id_docs = [(None, text or "") for doc_id, text, *_ in rows if doc_id is None]
    for doc_id, text in [*texts_by_id(rows).items(), *null_id_docs]:
        data = text.encode()
        windows = [
            data[start : start + length]
            for start in range(len(data) - length + 1)
            if doc_id is not None
        ]
        removal_mask = bytearray(len(data))
        for start in (start for start, window in enumerate(windows) if window in seen):
            removal_mask[start : start + length] = b"x" * length
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        expected.append(
            (
                doc_id,
                len(data),
                [start for start, _ in spans],
                [end for _, end in spans],
                kept_bytes,
            )
        )
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), length, **options
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_bytes", "spans.start", "spans.end", "kept"),
        expected,
    )


@pytest.mark.parametrize("length", [7, 13])
def test_random_two_letter_texts_match_reference(spark, length):
    rng = random.Random(length)
    assert_matches_reference(
        spark,
        [(-n, "".join(rng.choices("aé", k=rng.randrange(60)))) for n in range(80)],
        length,
        passes=1,
    )


def test_edge_cases_near_duplicates_and_boundary_lengths_match_reference(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=60))
    texts = [
        f"<{passage}>",
        f"({passage[:49]})",
        f"[{passage[5:55]}]",
        passage[:30],
        passage[30:],
        "b" + "a" * 9_000,
    ]
    texts += [
        make_prose(9, 20) * 5,
        *(apply_random_edits(make_prose(4, 12_000), 40, seed) for seed in range(2)),
    ]
    assert_matches_reference(spark, [*EDGE_CASE_ROWS, *enumerate(texts, 20)], 50)


def test_splitting_hot_seeds_preserves_exact_results(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_SAMPLED_ONE_IN", 3)
    monkeypatch.setattr(repeated_passages, "HOT_PIECES", 30)
    rows = [
        (seed, make_prose(seed, 8) + make_prose(0, 12) + make_prose(seed + 500, 8))
        for seed in range(1, 300)
    ]
    assert len(
        repeated_passages._find_hot_seeds(
            make_documents_df(spark, rows),
            repeated_passages._DuplicatePassageFinder(50, 1),
        )
    )
    assert_matches_reference(spark, rows, 50, passes=1)


def test_multi_stage_shuffle_routes_packed_records_to_their_buckets(spark):
    packer = RecordPacker((("value", "i8"),), buckets=23, fan_out=3)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in (batch["id"].to_numpy() for batch in batches):
            yield packer.pack(
                packer.records(mix64(values.astype(np.uint64) % 100), value=values)
            )

    def count_by_key(chunks):
        keys, counts = np.unique(
            np.concatenate([chunk["value"] for chunk in chunks]) % 100,
            return_counts=True,
        )
        yield pa.record_batch({"key": keys, "count": counts})

    packed_df = spark.range(0, 5_000, numPartitions=3).mapInArrow(
        pack_batches, PACKED_BATCH_SCHEMA
    )
    assert_rows_equal(
        packer.reduced(packed_df, count_by_key, "key long, count long"),
        [(key, 50) for key in range(100)],
    )
