"""Reject documents that are too short, repetitive, or have unusually low or high perplexity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    exp,
    greatest,
    lit,
    percentile,
    size,
    split,
    xxhash64,
)

from tillhouse.llm.arrays import span_coverage_mask, group_by_hash, mix64
from tillhouse.llm.perplexity import LanguageModel, log_perplexities
from tillhouse.llm.staging import scratch
from tillhouse.llm.texts import WordSpans, apply_text_udf, text_or_empty, hash_windows
from tillhouse.operators.lookup import lookup

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Minimum interquartile range, in nats. Avoids overly tight bounds for languages with few or very uniform documents.
MIN_SPREAD = 0.25


def apply_quality_rules(
    documents_df: DataFrame,
    model: LanguageModel,
    min_median_ratio: float = 0.4,
    iqr_multiplier: float = 2.0,
) -> DataFrame:
    """Compute ``QUALITY_METRICS``, ``base_failed``, ``kept`` and perplexities for each ``(doc_id, lang, text)`` row.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words or over ``MAX_REPEATED_PERCENT`` of its
    words are in repeated n-grams. Otherwise it is kept if its log perplexity is within bounds computed from all
    documents in its language. The upper bound is ``iqr_multiplier`` interquartile ranges above the third quartile.
    The lower bound, ``min_median_ratio`` times the median, is much looser because the model partly memorises good
    texts that have a few duplicates.

    Null text is treated as empty and null languages form their own group. Rows with a null or duplicate id are
    evaluated like any other row.
    """
    keyed_df = documents_df.select("doc_id", "lang", text_or_empty()).withColumn(
        "row", xxhash64("doc_id", "lang", "text")
    )
    with scratch(documents_df.sparkSession) as stage_output:
        metrics_df = keyed_df.select("doc_id", "lang", "row", *_build_metric_columns())
        scored_df = stage_output(
            metrics_df.join(log_perplexities(keyed_df, model), "row")
        )
        thresholds_df = stage_output(
            _compute_language_thresholds(scored_df, min_median_ratio, iqr_multiplier)
        )
    n_words = col("n_words")
    log_perplexity = col("log_perplexity")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return lookup(scored_df, {"lang": thresholds_df}, null_matches=True).select(
        "doc_id",
        *QUALITY_METRICS,
        base_failed.alias("base_failed"),
        (~base_failed & log_perplexity.between(col("lower"), col("upper"))).alias(
            "kept"
        ),
        exp(log_perplexity).alias("perplexity"),
        exp("lower").alias("lower_perplexity"),
        exp("upper").alias("upper_perplexity"),
    )


def _compute_language_thresholds(
    scored_df: DataFrame, min_median_ratio: float, iqr_multiplier: float
) -> DataFrame:
    """Compute each language's log-perplexity bounds from a histogram of all its documents, in 0.01-nat bins."""
    histogram_df = scored_df.groupBy(
        "lang", F.round("log_perplexity", 2).alias("value")
    ).count()
    q1, median, q3 = (
        percentile("value", quantile, col("count")) for quantile in (0.25, 0.5, 0.75)
    )
    upper = q3 + iqr_multiplier * greatest(q3 - q1, lit(MIN_SPREAD))
    return histogram_df.groupBy("lang").agg(
        (min_median_ratio * median).alias("lower"), upper.alias("upper")
    )


def _build_metric_columns() -> list[Column]:
    stats = apply_text_udf(
        _compute_word_stats,
        "struct<words: long, characters: long, symbols: long, repeated: long>",
    )
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    n_dup_lines = size(lines) - size(array_distinct(lines))
    metrics = (
        stats["words"],
        stats["characters"],
        stats["symbols"],
        n_dup_lines,
        stats["repeated"],
    )
    return [
        metric.cast("long").alias(name)
        for name, metric in zip(QUALITY_METRICS, metrics)
    ]


def _compute_word_stats(texts: pa.Array) -> pa.Array:
    """Count each text's words, word characters, symbols, and words covered by n-grams repeated within the text."""
    words = WordSpans.of(texts)
    row_indices = words.rows()
    starts = words.windows(REPEAT_WINDOW)
    ngram_hashes = hash_windows(words.hashes(lower=False), REPEAT_WINDOW)[
        starts
    ] + mix64(row_indices[starts].view(np.uint64))
    order, _, sizes = group_by_hash(ngram_hashes)
    repeat_starts = starts[order[np.repeat(sizes > 1, sizes)]]
    weights = words.ends - words.starts, span_coverage_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW, len(row_indices)
    )
    sizes, n_repeat_words = (
        np.bincount(row_indices, weight, len(texts)).astype(np.int64)
        for weight in weights
    )
    # Whitespace is ASCII, so every UTF-8 continuation byte is inside a word.
    n_chars = (
        sizes - pc.subtract(pc.binary_length(texts), pc.utf8_length(texts)).to_numpy()
    )
    n_symbols = [
        len(text) - len(text.translate(None, SYMBOLS))
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    counts = {
        "words": words.counts,
        "characters": n_chars,
        "symbols": n_symbols,
        "repeated": n_repeat_words,
    }
    return pa.record_batch(counts).to_struct_array()
