"""Check near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, texts_by_id, make_documents_df, make_prose
from tillhouse.llm import near_duplicates
from tillhouse.llm.components import connected_components
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillhouse.llm.shingles import build_shingle_sets, compute_minhash_signatures


def reference_components(nodes, edges):
    components = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        if low != high:
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components


def brute_force_groups(rows):
    def extract_shingles(text):
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }

    def is_near_duplicate(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap)

    shingle_sets = {
        doc_id: extract_shingles(text) for doc_id, text in texts_by_id(rows).items()
    }
    components = reference_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_near_duplicate(*map(shingle_sets.get, pair))
        ),
    )
    null_id_rows = [
        (None, len(extract_shingles(text)), None, True)
        for doc_id, text, *_ in rows
        if doc_id is None
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in components.items()
    ] + null_id_rows


def replace_random_words(text, n_replacements, seed):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_replacements):
        words[position] = f"new{seed}"
    return " ".join(words)


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}-{number}" for number in range(start, stop))


def test_handles_edge_cases_short_texts_transitive_matches_and_exact_threshold(spark):
    texts = ["One two", "ONE  two\n", "one two three", "É", "é", " ", " "]
    texts += [numbered_words("at", 0, 104), numbered_words("at", 0, 79)]
    texts += [numbered_words("below", 0, 104), numbered_words("below", 0, 78)]
    texts += [
        numbered_words("chain", 10 * step, 10 * step + 104)
        for step in (5, 1, 3, 0, 4, 2)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, replace_random_words(make_prose(4, 30_000), 300, 1)], 20),
    ]
    assert_rows_equal(
        near_duplicate_groups(make_documents_df(spark, rows)), brute_force_groups(rows)
    )


def test_group_exceeding_block_size_loses_no_matches(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_SHINGLES", 30 * near_duplicates.LEAST_SHINGLES
    )
    variants = [
        replace_random_words(make_prose(1, 150), seed % 7, seed)
        for seed in range(1, 150)
    ]
    derived_variants = [
        replace_random_words(text, 2, seed)
        for seed, text in enumerate(variants[:60], 1000)
    ]
    rows = list(enumerate([*derived_variants, *variants, *[make_prose(2)] * 100]))
    assert_rows_equal(
        near_duplicate_groups(
            make_documents_df(spark, rows), SimilarityConfig(leaf_size=8)
        ),
        brute_force_groups(rows),
    )


def test_documents_sharing_only_a_template_are_partitioned_within_leaf_size(spark):
    rows = [(n, f"{make_prose(0, 64)} {numbered_words(n, 0, 50)}") for n in range(300)]
    config = SimilarityConfig()
    leaves_df = near_duplicates._find_candidate_leaves(
        near_duplicates._compute_sketches(make_documents_df(spark, rows), config),
        config,
    )
    assert leaves_df.groupBy().max("size").first()[0] <= config.leaf_size


def test_task_local_and_shuffle_splits_produce_same_leaves(spark, monkeypatch):
    rows = [(n, f"{make_prose(0, 64)} {numbered_words(n, 0, 50)}") for n in range(300)]
    config = SimilarityConfig(leaf_size=16)
    sketches_df = near_duplicates._compute_sketches(
        make_documents_df(spark, rows), config
    )
    task_local_leaves = collect_rows(
        near_duplicates._find_candidate_leaves(sketches_df, config)
    )
    for shard_size in (1, 60):
        monkeypatch.setattr(near_duplicates, "NODE_SHARE", shard_size)
        assert_rows_equal(
            near_duplicates._find_candidate_leaves(sketches_df, config),
            task_local_leaves,
        )


def test_exact_duplicates_group_with_their_representative_in_sharded_leaf(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "NODE_SHARE", 4)
    variants = [replace_random_words(make_prose(1, 150), 1, seed) for seed in range(20)]
    rows = list(enumerate([*variants, *variants[5:], make_prose(2), make_prose(2)]))
    assert_rows_equal(
        near_duplicate_groups(make_documents_df(spark, rows)), brute_force_groups(rows)
    )
    assert_rows_equal(
        drop_near_duplicates(make_documents_df(spark, rows)).select("doc_id"),
        [(0,), (35,)],
    )


def test_meets_target_recall_for_pairs_at_threshold(spark):
    rows = [
        (2 * pair + is_short, numbered_words(pair, 0, 44 - 10 * is_short))
        for pair in range(600)
        for is_short in (0, 1)
    ]
    config = SimilarityConfig(recall=0.9, depth=4, step=4)
    assert (
        0.9 * 600
        <= near_duplicate_groups(make_documents_df(spark, rows), config)
        .filter("NOT kept")
        .count()
        < 600
    )


def test_meets_target_recall_when_skew_forces_splits_beyond_configured_depth(spark):
    # Every pair among the first 30 documents is exactly at the threshold and shares only the corpus-wide template.
    template = numbered_words("all", 0, 64)
    config = SimilarityConfig(recall=0.9, depth=2, leaf_size=8)
    rows = [
        (n, f"{template} {numbered_words(n, 0, 10 if n < 30 else 30)}")
        for n in range(2000)
    ]
    leaves_df = near_duplicates._find_candidate_leaves(
        near_duplicates._compute_sketches(make_documents_df(spark, rows), config),
        config,
    )
    assignments_df = leaves_df.filter("doc_id < 30").select("node", "doc_id")
    candidate_pairs_df = (
        assignments_df.join(assignments_df.toDF("node", "other"), "node")
        .filter("doc_id < other")
        .drop("node")
        .distinct()
    )
    assert candidate_pairs_df.count() >= config.recall * 30 * 29 / 2


def test_minhash_agreement_estimates_jaccard_similarity():
    texts = [
        numbered_words(pair, 0, length) for pair in range(300) for length in (104, 64)
    ]
    signatures = compute_minhash_signatures(build_shingle_sets(pa.array(texts), 5), 128)
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert (agreement.mean(), agreement.std()) == pytest.approx(
        (0.6, np.sqrt(0.6 * 0.4 / 128)), abs=0.008
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    texts = texts_by_id(EDGE_CASE_ROWS) | {1: None}
    expected = [pair for pair in texts.items() if pair[0] != 5] + [
        (None, make_prose(5)),
        (None, None),
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "kept"),
        [(*pair, "extra") for pair in expected],
    )


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((199, spoke) for spoke in range(100, 199)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, other long").coalesce(2)
    )
    assert_rows_equal(
        components_df,
        [(node, label) for node, label in expected.items() if node != label],
    )
