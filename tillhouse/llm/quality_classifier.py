"""Classify text quality with a support vector machine on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is scaled by the
n-gram's log-count ratio between the classes, which Spark computes over all labelled texts. A linear model with
hinge loss is then fitted on a bounded sample by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    size,
    xxhash64,
)

from tillhouse.llm.arrays import run_start_mask, distinct, mix64, counts_to_offsets
from tillhouse.llm.staging import scratch, settle
from tillhouse.llm.texts import WordSpans, apply_text_udf, hash_windows

FEATURE_BITS = 20
FEATURES = 2**FEATURE_BITS
WORD_ORDERS, SHAPE_ORDERS = (1, 2), (1, 2, 3)
# Word shapes map A-Z to "A", digits to "0", and a-z and non-ASCII bytes to "a". ASCII punctuation is unchanged.
_BYTE_CLASSES = np.arange(256, dtype=np.uint8)
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")
# Sigmoid slope at which a text on the SVM margin scores 0.95 or 0.05.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """A trained NBSVM model with a log-count ratio and a weight for each hashed n-gram."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """Return a quality score from 0 to 1 for the full ``text``, with the decision boundary at 0.5.

        No other column affects the score. Null or empty text is scored from the bias alone.
        """
        return apply_text_udf(self._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        row_indices, features = _extract_ngram_features(texts)
        terms = (
            _l2_normalize_features(self.ratios, row_indices, features)
            * self.weights[features]
        )
        margins = np.bincount(row_indices, terms, len(texts)) + self.bias
        return pa.array(0.5 + 0.5 * np.tanh(_SCORE_SLOPE * margins / 2))


def train_quality_model(
    examples_df: DataFrame,
    *,
    cost: float = 10.0,
    smoothing: float = 1.0,
    sample_rows: int = 20_000,
    sample_ngrams: int = 5_000_000,
) -> QualityModel:
    """Train on ``(text, positive)`` rows. With no rows every score is 0.5; with one class all texts get that class.

    Log-count ratios use all examples. Weights are fitted on the first distinct examples in hash order, capped at
    ``sample_rows`` rows and ``sample_ngrams`` total n-grams to bound the size of the training task.
    """
    with scratch(examples_df.sparkSession):
        sample_key = xxhash64("text", "positive").alias("draw")
        features_df = settle(
            examples_df.select(
                sample_key,
                "positive",
                apply_text_udf(_extract_feature_lists, "array<int>").alias("features"),
            )
        )
        ratios = _compute_log_count_ratios(features_df, smoothing)
        sample_df = (
            _sample_training_rows(features_df, sample_rows, sample_ngrams)
            .repartition(1)
            .sortWithinPartitions("draw")
        )
        fit_results = sample_df.mapInArrow(
            partial(_fit_weights, ratios, cost), "weights binary, bias double"
        ).collect()
    weights, bias = fit_results[0] if fit_results else (bytes(4 * FEATURES), 0.0)
    return QualityModel(ratios, np.frombuffer(weights, np.float32), bias)


def fit_hinge_loss(
    features: list[np.ndarray],
    values: list[np.ndarray],
    labels: np.ndarray,
    cost: float,
    tolerance: float = 0.01,
    max_epochs: int = 100,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias on sparse rows, minimising half their squared norm plus ``cost`` times the hinge loss.

    Each step solves the dual problem exactly for one row's multiplier, which lies between 0 and ``cost``.
    Rows well beyond the margin leave the active set (shrinking) and are rechecked once the others converge.
    """
    weights = np.zeros(FEATURES)
    bias = 0.0
    multipliers = np.zeros(len(labels))
    hessian_diag = [float(row @ row) + 1 for row in values]
    rng = np.random.default_rng(0)
    active = np.ones(len(labels), bool)
    for _ in range(max_epochs):
        max_violation, all_active = 0.0, active.all()
        for row in rng.permutation(np.flatnonzero(active)):
            gradient = labels[row] * (weights[features[row]] @ values[row] + bias) - 1
            step = (
                min(max(multipliers[row] - gradient / hessian_diag[row], 0), cost)
                - multipliers[row]
            )
            if step:
                multipliers[row] += step
                weights[features[row]] += step * labels[row] * values[row]
                bias += step * labels[row]
                max_violation = max(max_violation, abs(gradient))
            elif gradient > max(max_violation, tolerance):
                active[row] = False
        if max_violation < tolerance:
            if all_active:
                break
            active[:] = True
    return weights, float(bias)


def _compute_log_count_ratios(features_df: DataFrame, smoothing: float) -> np.ndarray:
    """Compute the log ratio of each n-gram's relative frequency in the positive class to that in the negative class.

    Smoothing is proportional to class size, so an unseen n-gram favours neither class.
    """
    class_totals = dict(
        features_df.groupBy("positive").agg(F.sum(size("features"))).collect()
    )
    pos_total, neg_total = (class_totals.get(label) or 1 for label in (True, False))
    epsilon = smoothing / min(pos_total, neg_total)
    pos_count = count_if("positive")
    ratio = log(
        (pos_count / pos_total + epsilon)
        / ((count("*") - pos_count) / neg_total + epsilon)
    )
    exploded_df = features_df.select(explode("features").alias("feature"), "positive")
    ratios = np.zeros(FEATURES, np.float32)
    for batch in (
        exploded_df.groupBy("feature")
        .agg(ratio.cast("float").alias("ratio"))
        .toArrow()
        .to_batches()
    ):
        ratios[batch["feature"].to_numpy()] = batch["ratio"].to_numpy()
    return ratios


def _sample_training_rows(df: DataFrame, max_rows: int, max_ngrams: int) -> DataFrame:
    sizes = (
        df.select("draw", size("features").alias("size"))
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    sample_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_ngrams
    ]
    is_sampled = col("draw") <= int(sample_keys[-1]) if len(sample_keys) else lit(False)
    return df.filter(is_sampled).dropDuplicates(["draw"])


def _fit_weights(
    ratios: np.ndarray, cost: float, sample: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = [
        row
        for batch in sample
        for row in zip(batch["features"], batch["positive"].to_pylist())
    ]
    features = [np.asarray(ids.values) for ids, _ in rows]
    labels = np.array([2.0 * label - 1 for _, label in rows])
    values = [
        _l2_normalize_features(ratios, np.zeros(len(ids), int), ids) for ids in features
    ]
    weights, bias = fit_hinge_loss(features, values, labels, cost)
    yield pa.record_batch(
        {"weights": [weights.astype(np.float32).tobytes()], "bias": [bias]}
    )


def _extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature indices of each text's distinct n-grams, sorted by row and then feature."""
    words = WordSpans.of(texts)
    hashes = words.hashes(lower=True)
    row_indices = words.rows().astype(np.uint32)
    is_repeat = (~run_start_mask(hashes) & ~run_start_mask(row_indices)).view(np.uint8)
    is_long = (words.ends - words.starts > 3).view(np.uint8)
    first_class = _BYTE_CLASSES[words.data[words.starts]]
    last_class = _BYTE_CLASSES[words.data[words.ends - 1]]
    shapes = mix64(
        np.stack([first_class, last_class, is_long, is_repeat], axis=1)
        .view("<u4")
        .ravel()
        .astype(np.uint64)
    )
    keys = (
        []
    )  # A block has few enough texts to pack the row index and the feature index into 32 bits.
    for tokens, orders in ((hashes, WORD_ORDERS), (shapes, SHAPE_ORDERS)):
        for order in orders:
            features = (hash_windows(tokens, order) >> (64 - FEATURE_BITS)).astype(
                np.uint32
            )
            start_rows = row_indices[: len(features)]
            end_rows = row_indices[order - 1 :]
            keys.append((start_rows << FEATURE_BITS | features)[start_rows == end_rows])
    unique_keys = distinct(np.concatenate(keys)).astype(np.int64)
    return unique_keys >> FEATURE_BITS, unique_keys & (FEATURES - 1)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    row_indices, features = _extract_ngram_features(texts)
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(row_indices, minlength=len(texts))),
        features.astype(np.int32),
    )


def _l2_normalize_features(
    ratios: np.ndarray, row_indices: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Scale binary features by their ratios and L2-normalize each row so that long texts carry no extra weight."""
    values = ratios[features]
    return (
        values
        / np.maximum(np.sqrt(np.bincount(row_indices, values**2)), 1e-12).astype(
            np.float32
        )[row_indices]
    )
