"""Test the predefined queries and the corpus pipeline on sample and empty tables."""

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, when

import corpus_pipeline
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_junk_text,
    make_prose,
)
from tests.llm.test_near_duplicates import brute_force_groups, replace_random_words
from tillhouse.llm import queries, queries_sql
from tillhouse.llm.documents import in_fold
from tillhouse.llm.quality_rules import QUALITY_METRICS

TABLES = ("documents", "labels", "benchmark", "pages")


@pytest.fixture(scope="module")
def texts(spark, sample_tables):
    return dict(
        collect_rows(
            queries.table(spark, sample_tables, "documents").select("doc_id", "text")
        )
    )


@pytest.fixture(scope="module")
def no_rows(sample_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-rows")
    for filename in (f"{name}.parquet" for name in TABLES):
        pq.write_table(
            pq.read_table(Path(sample_tables) / filename)[:0], data_dir / filename
        )
    return str(data_dir)


def test_url_verdicts_match_sql(spark, sample_tables):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_tables),
        sample_tables,
        queries_sql.URL_VERDICTS,
    )


def test_quality_metrics_match_sql_and_perplexity_filter_keeps_good_texts(
    spark, sample_tables
):
    verdicts_df = queries.quality_verdicts(spark, sample_tables)
    metrics_df = verdicts_df.select("doc_id", *QUALITY_METRICS, "base_failed")
    assert_matches_sql(metrics_df, sample_tables, queries_sql.BASE_QUALITY_METRICS)
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        queries.table(spark, sample_tables, "labels"), "doc_id"
    )
    retention_by_class = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_by_class[1] > 0.95 and retention_by_class[0] < 0.8


def test_near_duplicates_match_brute_force(spark, sample_tables, texts):
    assert_rows_equal(
        queries.near_duplicates(spark, sample_tables),
        brute_force_groups(list(texts.items())),
    )


def test_flags_documents_containing_full_benchmark_items_and_few_others(
    spark, sample_tables, texts
):
    items = [
        row.text.lower()
        for row in queries.table(spark, sample_tables, "benchmark").collect()
    ]
    full_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text.lower() for item in items)
    }
    contamination_df = queries.benchmark_contamination(spark, sample_tables)
    flagged_ids = {row.doc_id for row in contamination_df.collect() if row.contaminated}
    assert (
        full_match_ids
        and full_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(full_match_ids)
    )


@pytest.mark.parametrize(
    ("query", "label", "fold"),
    [
        (queries.quality_scores, "quality", queries.QUALITY_FOLD),
        (queries.toxicity_scores, "toxic", queries.TOXICITY_FOLD),
    ],
)
def test_predicts_held_out_labels_without_label_leakage(
    spark, sample_tables, tmp_path, query, label, fold
):
    labels_df = queries.table(spark, sample_tables, "labels")
    flipped_label = when(in_fold(*fold), 1 - col(label)).otherwise(col(label))
    labels_df.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    queries.table(spark, sample_tables, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scored_df = query(spark, str(tmp_path))
    assert_rows_equal(scored_df, collect_rows(query(spark, sample_tables)))
    is_correct = (col("predicted") == col(label)).cast("int")
    accuracy_by_class = dict(
        scored_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy(label)
        .agg(avg(is_correct))
        .collect()
    )
    assert accuracy_by_class[0] >= 0.9 and accuracy_by_class[1] >= 0.9


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.toxicity_scores,
        queries.token_round_trip,
        queries.quality_verdicts,
        queries.url_verdicts,
        queries.repeated_passages,
        corpus_pipeline.run,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_tables_return_no_rows(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


def test_each_pipeline_stage_transforms_input_with_edge_cases(spark, tmp_path):
    item = make_prose(900, 40)
    email = "made.up@example.org"
    good_docs = {doc_id: make_prose(doc_id) for doc_id in range(100, 190)}
    junk_docs = {doc_id: make_junk_text(doc_id) for doc_id in range(200, 230)}
    injected_docs = {
        300: replace_random_words(good_docs[100], 1, 1),
        301: f"{make_prose(301)} {item}",
        302: f"{make_prose(302)} {email}",
    }
    labels = [(doc_id, int(doc_id in good_docs)) for doc_id in good_docs | junk_docs]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    spark.sql("SELECT 1L AS item_id, ? AS text", [item]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *(good_docs | junk_docs | injected_docs).items()]
    ).selectExpr("*", "bigint(NULL) AS n_chars")
    input_dtypes, ids_per_stage = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        redacted_df = docs_df
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_per_stage.append(
            {
                row.doc_id
                for row in docs_df.filter("doc_id BETWEEN 100 AND 999").collect()
            }
        )

    assert ids_per_stage == [
        {*good_docs, 300, 301, 302},
        {*good_docs, 301, 302},
        *[{*good_docs, 302}] * 3,
    ]
    redacted_text = f"{make_prose(302)} [EMAIL]"
    encoder = queries.load_corpus_tokenizer(spark).encoder()
    assert collect_rows(
        redacted_df.filter("doc_id = 302").select("text", "n_chars")
    ) == [(redacted_text, len(redacted_text))]
    assert_rows_equal(
        docs_df.select("doc_id", "ids"),
        [(row.doc_id, encoder(row.text or "")) for row in redacted_df.collect()],
    )
