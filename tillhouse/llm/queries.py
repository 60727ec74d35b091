"""Predefined queries that each apply one operator, with production settings, to a folder of Parquet tables."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from tillhouse.llm.byte_bpe import ByteBpe, load_tokenizer
from tillhouse.llm.decontamination import measure_contamination
from tillhouse.llm.documents import in_fold, join_labels
from tillhouse.llm.near_duplicates import near_duplicate_groups
from tillhouse.llm.perplexity import train_language_model
from tillhouse.llm.pii import train_span_model
from tillhouse.llm.pii_candidates import BASE_KINDS
from tillhouse.llm.quality_classifier import QualityModel, train_quality_model
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.tokenization import decode_token_ids, encode
from tillhouse.llm.toxicity import train_toxicity_model
from tillhouse.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, apply_url_rules

# Each classifier's held-out fold, as (remainder, divisor), and its minimum score for a positive prediction.
QUALITY_FOLD, QUALITY_THRESHOLD = (1, 3), 0.5
TOXICITY_FOLD, TOXICITY_THRESHOLD = (2, 4), 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from ``folder``: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fit_quality_classifier(
    documents_df: DataFrame, labels_df: DataFrame
) -> QualityModel:
    """Train the quality classifier on the labelled documents outside its held-out fold."""
    return train_quality_model(
        join_labels(documents_df, labels_df.filter(~in_fold(*QUALITY_FOLD)), "quality")
    )


def load_corpus_tokenizer(spark: SparkSession, folder: str | None = None) -> ByteBpe:
    """Load the corpus tokenizer from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return load_tokenizer(
        spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans in each document, plus per-kind counts and a digest of its base spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents_df = table(spark, folder, "documents")
    base_spans = F.filter("spans", lambda span: span.base)
    return documents_df.select(
        "doc_id", train_span_model(documents_df).spans().alias("spans")
    ).select(
        "doc_id",
        *(count_spans(base_spans, kind) for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains benchmark passages, and how many."""
    return measure_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents_df = table(spark, folder, "documents")
    model = fit_quality_classifier(documents_df, table(spark, folder, "labels"))
    return _predict_labels(documents_df, model.score(), QUALITY_FOLD, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    documents_df = table(spark, folder, "documents")
    labels_df = table(spark, folder, "labels")
    model = train_toxicity_model(
        join_labels(documents_df, labels_df.filter(~in_fold(*TOXICITY_FOLD)), "toxic")
    )
    return _predict_labels(
        documents_df, model.score(), TOXICITY_FOLD, TOXICITY_THRESHOLD
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(np.asarray(ids.values, "<u4")).hexdigest()
                for ids in id_lists
            ],
            pa.string(),
        )

    tokenizer = load_corpus_tokenizer(spark)
    return encode(table(spark, folder, "documents"), tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        sha2(decode_token_ids(col("ids"), tokenizer), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, perplexity, and whether it passes the rules."""
    documents_df = table(spark, folder, "documents")
    return apply_quality_rules(documents_df, train_language_model(documents_df))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host and path, the most specific matching rule, and whether the page is allowed."""
    return apply_url_rules(
        table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, RULES_SCHEMA)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and a digest of the remaining bytes."""
    return remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def _predict_labels(
    documents_df: DataFrame, score: Column, fold: tuple[int, int], threshold: float
) -> DataFrame:
    scored_df = documents_df.select(
        "doc_id", in_fold(*fold).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
