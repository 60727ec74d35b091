"""From raw documents to token ids: drop junk, near duplicates and benchmark leaks, redact, and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark``
tables. Its output is written as Parquet to shared storage before the next stage reads it, so losing an executor
recomputes at most part of one stage. All stages but the last preserve the input schema, including extra columns.
Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.pii import redact, train_span_model
from tillhouse.llm.queries import (
    QUALITY_THRESHOLD,
    load_corpus_tokenizer,
    fit_quality_classifier,
    table,
)
from tillhouse.llm.staging import scratch
from tillhouse.llm.tokenization import decode_token_ids, encode
from tillhouse.session import build_session
from tillhouse.workspace import staging_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labelled rows. Keep all rows if there are no labels.

    Each row is scored on its own text, regardless of its id. Null text is treated as empty.
    """
    return docs.filter(
        fit_quality_classifier(docs, table(spark, sf_dir, "labels")).score()
        >= QUALITY_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Rows with no words or a null id are all kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose own text contains a benchmark passage. Rows with null or empty text are kept."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``, preserving all rows and nulls."""
    return redact(docs, train_span_model(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count and SHA-256 of the decoded text. Null text yields no tokens."""
    tokenizer = load_corpus_tokenizer(spark)
    return encode(docs, tokenizer).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "decoded_sha256": sha2(decode_token_ids(col("ids"), tokenizer), 256),
        }
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("token_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the remaining documents' token ids."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with staging_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
