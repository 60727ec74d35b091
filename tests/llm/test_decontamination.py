"""Check that the q-gram filter finds exactly the same matches as brute-force alignment, using synthetic edits."""

import random
from itertools import product

import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    edit_distance,
    apply_random_edits,
    make_prose,
)
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    MatchConfig,
    measure_contamination,
    decontaminate,
    find_leaks,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string").coalesce(1)


@pytest.mark.parametrize("q", [3, 5])
def test_leaks_match_brute_force_alignment(spark, monkeypatch, q):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 500)
    rng = random.Random(q)
    config = MatchConfig(
        length=40, shortest=15, error_rate=0.15, q=q, passages_per_scan=8
    )

    def random_text(min_length, max_length):
        return "".join(rng.choices("abcd", k=rng.randint(min_length, max_length)))

    items = [random_text(15, 40) for _ in range(12)]
    texts = [
        random_text(0, 30)
        + apply_random_edits(rng.choice(items), seed % 9, seed)
        + random_text(0, 30)
        for seed in range(150)
    ]
    pairs = product(enumerate(texts), enumerate(items))
    distances = {
        (doc_id, item_id): edit_distance(item, text, True)
        for (doc_id, text), (item_id, item) in pairs
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= config.budget(len(items[pair[1]]))
    }

    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
        config,
    ).collect()
    assert 40 < len(leaks) == len(expected) < 140
    assert {(row.doc_id, row.item_id): row.edits for row in leaks} == expected
    assert all(
        edit_distance(items[row.item_id], texts[row.doc_id][row.start : row.end])
        == row.edits
        for row in leaks
    )


def test_detects_excerpt_at_every_offset(spark):
    item = make_prose(100, 60).replace(" ", "-")
    offsets = range(len(item) - 79)
    excerpts = [
        (
            offset,
            f"{make_prose(offset, 9)} {item[offset : offset + 80]} {make_prose(offset + 1, 9)}",
        )
        for offset in offsets
    ]
    docs_df = make_documents_df(spark, [*excerpts, (-1, make_prose(1))])
    benchmark_df = make_benchmark_df(spark, [(7, item)])
    assert_rows_equal(decontaminate(docs_df, benchmark_df).select("doc_id"), [(-1,)])
    assert_rows_equal(
        find_leaks(docs_df, benchmark_df)
        .filter("edits = 0")
        .select("doc_id", "passage"),
        [(offset, offset) for offset in offsets],
    )


@pytest.mark.parametrize("q", [3, 5])
def test_long_item_leaks_match_brute_force_alignment_at_every_offset(spark, q):
    rng = random.Random(q)
    config = MatchConfig(
        length=24, shortest=15, error_rate=0.15, q=q, passages_per_scan=8
    )

    def random_text(length):
        return "".join(rng.choices("abcd", k=length))

    items = [*map(random_text, (18, 24, 25, 50, 70)), "ab" * 16]
    excerpts = [
        item[rng.randrange(len(item) - 17) :][:34] for item in items * 6
    ] + items
    texts = [
        random_text(seed % 7)
        + apply_random_edits(text, seed % 5, seed)
        + random_text(seed % 4)
        for seed, text in enumerate(excerpts)
    ]
    passages = {
        (item_id, offset): item[offset : offset + 24]
        for item_id, item in enumerate(items)
        for offset in range(max(len(item) - 23, 1))
    }
    expected = {
        (doc_id, *passage_key): edits
        for (doc_id, text), (passage_key, passage) in product(
            enumerate(texts), passages.items()
        )
        if (edits := edit_distance(passage, text, True)) <= config.budget(len(passage))
    }

    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
        config,
    ).collect()
    assert 100 < len(leaks) == len(expected)
    assert {
        (row.doc_id, row.item_id, row.passage): row.edits for row in leaks
    } == expected
    for row in leaks:
        assert (
            edit_distance(
                passages[row.item_id, row.passage],
                texts[row.doc_id][row.start : row.end],
            )
            == row.edits
        )


def test_multi_chunk_item_reports_each_passage_once(spark):
    item = make_prose(100, 1500)
    leaks_df = find_leaks(
        make_documents_df(spark, [(1, item)]), make_benchmark_df(spark, [(7, item)])
    )
    assert_rows_equal(
        leaks_df.select("passage", "start", "edits"),
        [(offset, offset, 0) for offset in range(len(item) - 79)],
    )
    assert len(item) > 2 * decontamination._PASSAGES_PER_CHUNK


def test_flags_obfuscated_and_partial_copies_but_not_passages_split_across_documents(
    spark,
):
    item = make_prose(100, 60)
    texts = {
        1: f"{make_prose(1)} {item} {make_prose(2)}",
        2: "😀 " + item.upper().replace(" ", " \n "),
        3: apply_random_edits(item, 12, 3),
        4: make_prose(4) + item[95:220],
        5: make_prose(5) + item[:45],
        6: item[45:90] + make_prose(6),
    }
    contamination_df = measure_contamination(
        make_documents_df(spark, texts.items()).sort("doc_id").coalesce(1),
        make_benchmark_df(spark, [(7, item)]),
    )
    assert_rows_equal(
        contamination_df.select("doc_id", "contaminated", "n_items"),
        [(doc_id, doc_id < 5, int(doc_id < 5)) for doc_id in texts],
    )


def test_handles_edge_case_rows(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [
            (None, make_prose(5)[:80]),
            (1, make_prose(8)[:80]),
            (1, make_prose(8)[:80]),
            (2, None),
            (3, "the"),
        ],
    )
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    flagged_df = (
        measure_contamination(docs_df, benchmark_df)
        .filter("contaminated")
        .select("doc_id", "n_items", "n_passages", "min_edits")
    )
    assert_rows_equal(flagged_df, [(doc_id, 1, 1, 0) for doc_id in (5, -6, 8, None)])
    assert_rows_equal(
        decontaminate(docs_df, benchmark_df),
        [
            row
            for row in collect_rows(docs_df)
            if row[1] not in (make_prose(5), make_prose(8))
        ],
    )


def test_empty_benchmark_flags_no_documents(spark):
    assert_rows_equal(
        measure_contamination(
            make_documents_df(spark, [(1, make_prose(1))]), make_benchmark_df(spark, [])
        ),
        [(1, False, 0, 0, None)],
    )
