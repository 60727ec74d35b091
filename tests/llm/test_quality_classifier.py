"""Check the SVM solver for optimality and the quality classifier on held-out texts."""

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_junk_text,
    make_prose,
)
from tillhouse.llm import documents as frames
from tillhouse.llm.documents import join_labels
from tillhouse.llm.quality_classifier import fit_hinge_loss, train_quality_model

TEXTS = [
    make_junk_text(seed) if seed % 4 == 0 else make_prose(seed, 20 + 3 * seed)
    for seed in range(160)
]


def make_labelled_examples(spark, labels):
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int").coalesce(1)
    return join_labels(make_documents_df(spark, enumerate(TEXTS)), labels_df, "quality")


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        make_labelled_examples(
            spark, [(seed, int(seed % 4 > 0)) for seed in range(100)]
        ),
        sample_rows=80,
    )


def test_coordinate_descent_minimizes_primal_objective():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(60, 5))
    labels = np.sign(features @ [1, -2, 0, 1, 0.5] + rng.normal(size=60))
    weights, bias = fit_hinge_loss(
        [np.arange(5)] * 60,
        list(features),
        labels,
        0.5,
        tolerance=1e-7,
        max_epochs=20_000,
    )

    def objective(params):
        return (
            params @ params / 2
            + 0.5
            * np.maximum(1 - labels * (features @ params[:5] + params[5]), 0).sum()
        )

    solution = np.append(weights[:5], bias)
    assert all(
        objective(solution) <= objective(solution + step) + 1e-6
        for step in rng.normal(0, 0.003, (2000, 6))
    )


def test_classifies_held_out_texts_correctly(spark, model):
    scores = (
        make_documents_df(spark, enumerate(TEXTS))
        .filter("doc_id >= 100")
        .select("doc_id", model.score())
        .collect()
    )
    assert len(scores) == 60 and all(
        (score >= 0.5) == (doc_id % 4 > 0) for doc_id, score in scores
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    scores = (
        make_documents_df(spark, EDGE_CASE_ROWS).select("text", model.score()).collect()
    )
    score_by_text = dict(scores)
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score == score_by_text[text] <= 1 for text, score in scores
    )
    assert (
        score_by_text[None] == score_by_text[""]
        and score_by_text[make_prose(4, 30_000)] > 0.5
    )


@pytest.mark.parametrize("limit", [0, 100], ids=["shuffled", "broadcast"])
def test_join_handles_null_duplicate_and_unknown_labels(spark, monkeypatch, limit):
    monkeypatch.setattr(frames, "MAX_BROADCAST_LABELS", limit)
    examples = make_labelled_examples(
        spark, [(0, 0), (0, 0), (1, 0), (1, 1), (2, None), (3, 7), (None, 1), (999, 1)]
    ).collect()
    assert sorted(examples) == sorted([(TEXTS[0], False), (TEXTS[1], True)])


@pytest.mark.parametrize(
    ("labels", "sign"), [([], 0), ([(1, 1), (2, 1)], 1), ([(0, 0)], -1)]
)
def test_training_with_no_labels_or_single_class(spark, labels, sign):
    scores_df = make_documents_df(spark, enumerate(TEXTS[:8])).select(
        train_quality_model(make_labelled_examples(spark, labels)).score()
    )
    assert {np.sign(score - 0.5) for (score,) in scores_df.collect()} == {sign}
