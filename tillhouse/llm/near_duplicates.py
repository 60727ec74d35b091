"""Group near-duplicate documents with a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Documents with identical shingle sets are deduplicated first. The rest are routed through several independent
trees, where each node samples MinHash coordinates and sends a document to one child per coordinate based on its
MinHash value. Similar documents keep colliding and end up in the same leaf, where their full sets are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import find_runs
from tillhouse.llm.components import connected_components
from tillhouse.llm.documents import deduplicate_by_id
from tillhouse.llm.shingles import (
    find_connected_components,
    build_shingle_sets,
    compute_minhash_signatures,
    find_similar_pairs,
)
from tillhouse.llm.staging import scratch, settle
from tillhouse.llm.texts import iter_blocks
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import bloom_anti_join, lookup, filter_bloom_matches

# Target number of shingles per comparison block, and the minimum weight of a document when sizing blocks.
BLOCK_SHINGLES, LEAST_SHINGLES = 2**19, 2**10
# Approximate maximum number of documents from one node per task. Does not affect the results.
NODE_SHARE = 2**12
_LEAF_COLUMNS = "node", "doc_id", "n_shingles", "size", "depth"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their ``words``-word shingle sets reaches ``percent``.

    The number of trees is chosen so that a pair exactly at the threshold shares a path down to ``depth`` with
    probability ``recall``. Most pairs reach a leaf sooner, and more similar pairs are missed far less often.
    Documents that large nodes push deeper go through additional trees to maintain recall at the depth reached.

    Node sizes are computed every ``step`` levels. A node is a leaf if it has at most ``leaf_size`` documents, or if
    its mean similarity is at least ``dense`` times the threshold, since splitting would barely separate them.
    """

    words: int = 5
    percent: int = 75
    recall: float = 0.999
    depth: int = 6
    step: int = 2
    leaf_size: int = 32
    dense: float = 0.8
    coordinates: int = 128

    @property
    def branching(self) -> float:
        """Mean number of coordinates sampled per node, set so a pair at the threshold has one expected collision."""
        return 100 / self.percent

    @property
    def trees(self) -> int:
        """Number of trees needed to reach the target recall for a pair at the threshold."""
        miss_prob = self.loss(self.depth)
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    def loss(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares no path down to ``depth`` in a single tree."""
        min_draws, extra_draw_prob = divmod(self.branching, 1)
        survival_prob = 1.0
        for _ in range(depth):
            miss_prob = 1 - survival_prob * self.percent / 100
            survival_prob = 1 - miss_prob**min_draws * (
                1 - extra_draw_prob + extra_draw_prob * miss_prob
            )
        return 1 - survival_prob


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, n_shingles, component_id, kept)``.

    ``component_id`` is the lowest id in the connected component, and ``kept`` marks the document with that id.
    Null texts and texts without words match nothing. Rows with the same id are deduplicated to the one whose text
    sorts last. Rows with a null id match nothing and are kept, with a null ``component_id``.
    """
    texts = deduplicate_by_id(documents.select(col("doc_id").cast("long"), "text"))
    with scratch(documents.sparkSession) as keep:
        sketches = _compute_sketches(texts, similarity)
        exact_duplicates, near_duplicates = _find_duplicates(
            sketches, texts, similarity
        )
        exact_with_components = lookup(
            exact_duplicates, {"other": near_duplicates.toDF("other", "lowest")}, "left"
        )
        components = near_duplicates.union(
            exact_with_components.select("doc_id", coalesce("lowest", "other"))
        )
        label_columns = coalesce("lowest", "doc_id").alias("component_id"), isnull(
            "lowest"
        ).alias("kept")
        return keep(
            sketches.join(components, "doc_id", "left").select(
                "doc_id", "n_shingles", *label_columns
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each group from :func:`near_duplicate_groups`, preserving all columns."""
    unique_documents = deduplicate_by_id(documents)
    texts = unique_documents.select(col("doc_id").cast("long"), "text")
    with scratch(documents.sparkSession) as keep:
        exact_duplicates, near_duplicates = _find_duplicates(
            _compute_sketches(texts, similarity), texts, similarity
        )
        return bloom_anti_join(
            unique_documents,
            keep(exact_duplicates.union(near_duplicates).select("doc_id")),
            "doc_id",
        )


def _find_duplicates(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return exact and near duplicates as two DataFrames, excluding the lowest id of each group.

    Exact duplicates are ``(doc_id, other)``, where ``other`` is the lowest id with the same shingle set. Only that
    representative enters the trees and the similarity graph, which yields near duplicates as ``(doc_id, lowest)``.
    """
    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    digest_counts = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("other"), F.count("*").alias("count")
    )
    duplicate_digests = settle(digest_counts.filter("count > 1"))
    matched = lookup(
        eligible.select("doc_id", "digest"),
        {"digest": duplicate_digests.drop("count")},
        uses={"digest": duplicate_digests},
    )
    exact_duplicates = settle(
        matched.filter("doc_id != other").select("doc_id", "other")
    )
    neighbours = _group_leaves_by_pivot(
        _find_candidate_leaves(
            eligible.join(exact_duplicates, "doc_id", "left_anti"), similarity
        )
    )
    return exact_duplicates, connected_components(
        _verify_candidate_links(neighbours, texts, similarity)
    ).toDF("doc_id", "lowest")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = (
        "doc_id long, n_shingles long, digest binary, signature array<int>, bits long"
    )
    return settle(texts.mapInArrow(partial(_sketch_batches, similarity), schema))


def _sketch_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        shingle_sets = build_shingle_sets(block["text"], similarity.words)
        signatures = compute_minhash_signatures(shingle_sets, similarity.coordinates)
        minhashes = signatures.ravel().view(np.int32)
        low_bits = signatures.take(range(64), axis=1, mode="wrap") & 1
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": pa.ListArray.from_arrays(
                    np.arange(len(shingle_sets) + 1) * similarity.coordinates, minhashes
                ),
                "bits": np.packbits(low_bits.ravel()).view(np.int64),
            }
        )


def _find_candidate_leaves(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, doc_id, n_shingles, size, depth)`` for each member of a leaf with multiple documents.

    A pair can be missed within the configured depth or beyond it. In the latter case both documents exceeded that
    depth, so all such documents go through additional trees until the combined miss probability meets the recall.
    """
    tree_ids = range(1, similarity.trees + 1)
    forest, depth = _build_forest(sketches, tree_ids, similarity)
    forests = [forest]
    deep_ids = forest.filter(col("depth") > similarity.depth).select("doc_id")
    base_miss_prob = similarity.loss(similarity.depth) ** len(tree_ids)
    deep_miss_prob = similarity.loss(depth) ** len(tree_ids) - base_miss_prob
    miss_budget = max(1 - similarity.recall - base_miss_prob, math.ulp(1))
    while deep_miss_prob > miss_budget:
        tree_ids = range(
            tree_ids.stop,
            tree_ids.stop
            + math.ceil(math.log(miss_budget / deep_miss_prob, similarity.loss(depth))),
        )
        deep_sketches = settle(
            filter_bloom_matches(sketches, deep_ids, "doc_id").join(
                deep_ids, "doc_id", "left_semi"
            )
        )
        forest, depth = _build_forest(deep_sketches, tree_ids, similarity)
        forests.append(forest)
        deep_miss_prob *= similarity.loss(depth) ** len(tree_ids)
    return union_by_name(forests).filter("size > 1")


def _build_forest(
    sketches: DataFrame, tree_ids: range, similarity: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Build the trees and return their leaves and the maximum depth reached (at least the configured depth).

    A document that passes the configured depth may end as a singleton, so it also gets a row of ``size`` 1 there.

    A node is just the hash of its path and its statistics come from aggregations, so its size is unbounded.
    Once a node fits in one task, that task builds the identical subtree locally with no further shuffles.
    """
    frontier, levels = sketches, []
    nodes = sequence(lit(tree_ids[0]).cast("long"), lit(tree_ids[-1]))
    is_large = col("size") > NODE_SHARE
    while True:
        for _ in range(similarity.step):
            nodes = _children(nodes, similarity)
        members = settle(
            frontier.select(
                explode(nodes).alias("node"), "doc_id", "n_shingles", "bits"
            )
        )
        node_counts = settle(members.groupBy("node").count().filter("count > 1"))
        size_lookup = {"node": node_counts.withColumnRenamed("count", "size")}
        members_with_size = settle(
            lookup(
                filter_bloom_matches(members, node_counts, "node"),
                size_lookup,
                uses={"node": node_counts},
            )
        )
        oversized_nodes = members_with_size.filter(
            col("size") > similarity.leaf_size
        ).groupBy("node", "size")
        should_split = _mean_similarity() < similarity.dense * similarity.percent / 100
        split_nodes = settle(
            oversized_nodes.agg(should_split.alias("splits")).filter("splits")
        )
        level = lookup(
            members_with_size,
            {"node": split_nodes.drop("size")},
            "left",
            uses={"node": node_counts},
        )
        levels.append(
            level.withColumn(
                "depth", lit(similarity.step * (len(levels) + 1)).cast("long")
            )
        )
        if split_nodes.filter(is_large).isEmpty():
            break
        frontier = _with_signatures(
            levels[-1].filter("splits").filter(is_large), sketches
        )
        nodes = array("node")
    all_levels = union_by_name(levels)
    subtree_groups = _with_signatures(
        all_levels.filter("splits").filter(~is_large), sketches
    ).groupBy("node")
    leaves = all_levels.filter("splits IS NULL").select(*_LEAF_COLUMNS)
    split_members = all_levels.filter("splits").filter(is_large)
    singletons = split_members.withColumns(
        {"size": lit(1), "depth": col("depth") + similarity.step}
    ).select(*_LEAF_COLUMNS)
    all_leaves = leaves.union(singletons).union(
        subtree_groups.applyInArrow(
            lambda node: _build_subtree(node, similarity), leaves.schema
        )
    )
    forest = settle(
        all_leaves.filter((col("size") > 1) | (col("depth") > similarity.depth))
    )
    return forest, max(forest.agg(F.max("depth")).first()[0] or 0, similarity.depth)


def _with_signatures(members: DataFrame, sketches: DataFrame) -> DataFrame:
    return filter_bloom_matches(
        sketches.select("doc_id", "signature"), members, "doc_id"
    ).join(members, "doc_id")


def _mean_similarity() -> Column:
    """Return an aggregate that estimates mean pairwise similarity from the bias of 64 one-bit MinHash values."""
    return (
        expr(
            " + ".join(
                f"pow(2 * sum(getbit(bits, {bit})) / count(*) - 1, 2)"
                for bit in range(64)
            )
        )
        / 64
    )


def _children(nodes: Column, similarity: SimilarityConfig) -> Column:
    """Return a document's child nodes: one for its MinHash value at each coordinate sampled by ``nodes``."""

    def expand_node(node: Column) -> Column:
        def hash_child(draw: Column) -> Column:
            coordinate = pmod(xxhash64(node, draw), lit(similarity.coordinates))
            return xxhash64(node, draw, col("signature")[coordinate.cast("int")])

        num_draws = floor(similarity.branching + pmod(xxhash64(node), lit(1000)) / 1000)
        return transform(sequence(lit(1), num_draws.cast("int")), hash_child)

    return flatten(transform(nodes, expand_node))


def _build_subtree(members: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Given all members of a node, return its subtree's leaves plus a singleton row at each member's maximum depth."""
    signatures = (
        members["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(members), -1)
    )
    bits = np.unpackbits(members["bits"].to_numpy().view(np.uint8)).reshape(
        len(members), -1
    )
    root = members["node"].to_numpy()[0]
    all_rows = np.arange(len(members))
    max_depths = members["depth"].to_numpy().copy()
    stack = [(root, all_rows, max_depths[0])]
    leaves = []
    while stack:
        node, rows, parent_depth = stack.pop()
        nodes, depth = [(node, rows)], parent_depth + similarity.step
        max_depths[rows] = np.maximum(max_depths[rows], depth)
        for _ in range(similarity.step):
            nodes = [
                child
                for node, rows in nodes
                for child in _colliding_children(node, rows, signatures, similarity)
            ]
        for node, rows in nodes:
            mean_similarity = np.mean((2 * bits[rows].mean(axis=0) - 1) ** 2)
            if (
                len(rows) > similarity.leaf_size
                and mean_similarity < similarity.dense * similarity.percent / 100
            ):
                stack.append((node, rows, depth))
            else:
                leaves.append(
                    np.stack(np.broadcast_arrays(node, rows, len(rows), depth))
                )
    leaves.append(np.stack(np.broadcast_arrays(root, all_rows, 1, max_depths)))
    node_ids, rows, sizes, depths = np.concatenate(leaves, axis=1)
    return pa.table(
        [
            node_ids,
            members["doc_id"].take(rows),
            members["n_shingles"].take(rows),
            sizes,
            depths,
        ],
        _LEAF_COLUMNS,
    )


def _colliding_children(
    node: np.int64, rows: np.ndarray, tokens: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[np.int64, np.ndarray]]:
    """Yield ``(child, rows)`` for each of a node's :func:`_children` that receives more than one row."""
    for draw in np.arange(
        1, int(similarity.branching + _xxhash64(node) % 1000 / 1000) + 1, dtype=np.int32
    ):
        minhashes = tokens[:, _xxhash64(node, draw) % similarity.coordinates]
        sorted_rows = rows[np.argsort(minhashes[rows])]
        starts, counts = find_runs(minhashes[sorted_rows])
        for start, count in zip(starts[counts > 1], counts[counts > 1]):
            yield _xxhash64(node, draw, minhashes[sorted_rows[start]]), sorted_rows[
                start : start + count
            ]


def _xxhash64(*values: np.integer) -> np.int64:
    """Hash 32-bit and 64-bit integers exactly as Spark's ``xxhash64`` does."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value.tobytes(), state)
    return np.uint64(state).view(np.int64)


def _group_leaves_by_pivot(leaves: DataFrame) -> DataFrame:
    """Merge leaves by pivot (their most central document) into ``(pivot, doc_id, weight)``, including the pivot's row.

    The same documents collide in most trees, so merging avoids repeated comparisons. Centrality is the number of
    other documents summed over a document's leaves. The join to the pivot is salted to spread out large leaves.
    """
    centrality = leaves.groupBy("doc_id").agg(
        F.sum(col("size") - 1).alias("centrality")
    )
    most_central = min_by("doc_id", struct(-col("centrality"), "doc_id")).alias("pivot")
    with_salt_counts = leaves.withColumn("shares", ceil(col("size") / NODE_SHARE))
    pivots = (
        with_salt_counts.join(centrality, "doc_id")
        .groupBy("node", "shares")
        .agg(most_central)
    )
    salted_pivots = pivots.select(
        "node", explode(_all_block_ids("shares")).alias("share"), "pivot"
    )
    with_pivots = with_salt_counts.withColumn("share", _block_id("shares")).join(
        salted_pivots, ["node", "share"]
    )
    weight = greatest("n_shingles", lit(LEAST_SHINGLES)).alias("weight")
    return settle(with_pivots.select("pivot", "doc_id", weight).distinct())


def _verify_candidate_links(
    neighbours: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as comparing all pairs per neighbourhood.

    An oversized neighbourhood is partitioned into blocks, with the pivot replicated to each. Documents connected
    to the pivot need no cross-block comparison with each other, so a huge near-duplicate group has linear cost.
    Only documents not connected to the pivot are then compared against every block.
    """
    candidate_texts = settle(
        filter_bloom_matches(texts, neighbours, "doc_id").join(
            neighbours, "doc_id", "left_semi"
        )
    )
    candidates = settle(
        lookup(neighbours, {"pivot": _block_counts(neighbours, "blocks")})
    )
    block_id = _block_id("blocks")
    no_probe_block = lit(-1)
    target_blocks = when(
        col("doc_id") == col("pivot"), _all_block_ids("blocks")
    ).otherwise(array(block_id))
    first_pass_edges = _compare_within_blocks(
        candidates.select("pivot", "doc_id", explode(target_blocks), no_probe_block),
        candidate_texts,
        similarity,
    )

    multi_block = candidates.filter("blocks > 1")
    matched = first_pass_edges.filter("other = pivot").select(
        "pivot", col("node").alias("doc_id")
    )
    unmatched = settle(
        multi_block.filter("doc_id != pivot").join(
            matched, ["pivot", "doc_id"], "left_anti"
        )
    )
    if unmatched.isEmpty():
        return first_pass_edges.drop("pivot")
    targets = lookup(multi_block, {"pivot": _block_counts(unmatched, "parties")}).drop(
        "weight"
    )
    probes = targets.join(unmatched, ["pivot", "doc_id"], "left_semi")
    assignments = targets.select(
        "pivot", "doc_id", block_id, explode(_all_block_ids("parties"))
    ).union(
        probes.select(
            "pivot", "doc_id", explode(_all_block_ids("blocks")), _block_id("parties")
        )
    )
    return first_pass_edges.union(
        _compare_within_blocks(assignments, candidate_texts, similarity)
    ).drop("pivot")


def _block_counts(neighbours: DataFrame, name: str) -> DataFrame:
    return neighbours.groupBy("pivot").agg(
        ceil(F.sum("weight") / BLOCK_SHINGLES).alias(name)
    )


def _block_id(count: str) -> Column:
    return pmod(xxhash64(lit(count), "doc_id"), col(count))


def _all_block_ids(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _compare_within_blocks(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare all documents in each ``(pivot, block, party)`` group and return ``(pivot, node, other)`` edges."""
    assignments = assignments.toDF("pivot", "doc_id", "block", "party")
    partition_keys = ("pivot", "block", "party")
    partitioned_texts = assignments.join(texts, "doc_id").repartition(*partition_keys)
    sorted_texts = partitioned_texts.sortWithinPartitions(
        *partition_keys, col("doc_id") != col("pivot"), "doc_id"
    )
    return settle(
        sorted_texts.mapInArrow(
            partial(_spanning_links, similarity), "pivot long, node long, other long"
        )
    )


def _spanning_links(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Within each group, link each document to the first in its connected component (the pivot, if reachable)."""

    def iter_shingled_rows() -> Iterator[tuple]:
        for block in iter_blocks(batches):
            key_columns = (
                block[name].to_numpy().tolist()
                for name in ("pivot", "block", "party", "doc_id")
            )
            yield from zip(
                *key_columns, build_shingle_sets(block["text"], similarity.words)
            )

    def iter_edges() -> Iterator[tuple[int, int, int]]:
        for (pivot, _, _), group in groupby(iter_shingled_rows(), itemgetter(0, 1, 2)):
            *_, doc_ids, shingle_sets = zip(*group)
            roots = find_connected_components(
                find_similar_pairs(shingle_sets, similarity.percent)
            )
            yield from (
                (pivot, doc_id, doc_ids[root])
                for doc_id, root in zip(doc_ids, roots)
                if doc_id != doc_ids[root]
            )

    for rows in batched(iter_edges(), 10_000):
        yield pa.record_batch(
            list(np.array(rows, np.int64).T), ["pivot", "node", "other"]
        )
