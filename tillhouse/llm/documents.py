"""Document DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
)

from tillhouse.llm.texts import text_or_empty
from tillhouse.operators.lookup import filter_bloom_matches

# Broadcast up to this many labels (an id and a flag each) to avoid shuffling the texts.
MAX_BROADCAST_LABELS = 1_000_000


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. All rows with a null id are kept.

    If there are no duplicates, only the ids are shuffled.
    """
    non_null_df = documents.filter(col("doc_id").isNotNull())
    if not non_null_df.groupBy("doc_id").count().filter("count > 1").count():
        return documents
    rows_df = non_null_df.select("doc_id", struct("*").alias("row"))
    deduplicated_df = rows_df.groupBy("doc_id").agg(
        max_by("row", struct("row.text", to_json("row"))).alias("row")
    )
    return deduplicated_df.select("row.*").union(
        documents.filter(col("doc_id").isNull())
    )


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        lit(False),
    )


def join_labels(documents: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``(text, positive)`` for documents labelled 0 or 1 in ``label_col``. Conflicting labels resolve to 1."""
    binary_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max(label_col) == 1).alias("positive"))
    )
    texts = documents.select("doc_id", "text")
    if labels.count() <= MAX_BROADCAST_LABELS:
        binary_labels = broadcast(binary_labels)
    else:
        texts = filter_bloom_matches(texts, labels, "doc_id")
    return texts.join(binary_labels, "doc_id").select(text_or_empty(), "positive")
