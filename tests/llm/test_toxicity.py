"""Test fuzzy lexicon matching and toxicity scoring. All abusive text is synthetic test data."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    edit_distance,
    make_prose,
)
from tillhouse.llm.lexicon import Lexicon, edit_budget
from tillhouse.llm.toxicity import train_toxicity_model

INSULTS = ("nitwit", "blockhead", "numbskull", "dolt")
WORDS = st.text("abé", min_size=1, max_size=11)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(WORDS, max_size=12, unique=True), st.lists(WORDS, min_size=1, max_size=20)
)
def test_lexicon_search_matches_brute_force(terms, words):
    ends = np.cumsum([len(word) for word in words])
    code_points = np.array([ord(char) for char in "".join(words)], np.uint32)
    matches = Lexicon(terms).search(
        code_points, ends - [len(word) for word in words], ends
    )

    def find_closest_term(word):
        distances = ((edit_distance(term, word), i) for i, term in enumerate(terms))
        return min(
            (pair for pair in distances if pair[0] <= edit_budget(len(terms[pair[1]]))),
            default=None,
        )

    expected = {
        i: find_closest_term(word)
        for i, word in enumerate(words)
        if find_closest_term(word)
    }
    assert {
        word_index: (distance, term_index)
        for word_index, term_index, distance in zip(*matches)
    } == expected


def make_examples_df(spark, rows):
    return spark.createDataFrame(rows, "text string, positive boolean").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    toxic = [
        f"{make_prose(seed, 30)} {' so '.join(rng.sample(INSULTS, 1 + seed % 2))}"
        for seed in range(60)
    ]
    near_duplicates = [f"{make_prose(999, 80)} nitwit {seed}" for seed in range(25)]
    clean = [
        make_prose(seed, 40) + " blockheat" * (seed % 50 == 0)
        for seed in range(100, 700)
    ]
    rows = [(text, True) for text in toxic + near_duplicates] + [
        (text, False) for text in [*clean, "", None]
    ]
    return train_toxicity_model(make_examples_df(spark, rows))


def scores(spark, model, texts):
    return dict(
        make_documents_df(spark, enumerate(texts))
        .select("text", model.score())
        .collect()
    )


def test_lexicon_learns_only_insults_despite_near_duplicates(model):
    assert set(model.lexicon.terms) == set(INSULTS) and "blockheat" in model.innocent


def test_flags_abuse_and_spelling_variants_but_not_mentions(spark, model):
    abusive = [
        "What a nitwit.",
        "you NUMBSKUL",
        "you n1tw1t",
        "you blokhead",
        '"Well," you "great" dolt',
        'a 5" dolt',
    ]
    benign = [
        'He said "you nitwit".',
        "«blockhead»",
        "the word dolt",
        "She is not a nitwit.",
        "doll",
        "blockheat",
    ]
    score_by_text = scores(spark, model, abusive + benign)
    assert [text for text in abusive + benign if score_by_text[text] >= 0.3] == abusive


def test_fuzzy_match_allows_first_letter_edits(spark, model):
    # The obfuscated insults are synthetic test data.
    abusive = [
        "you mitwit",
        "you itwit",
        "you knitwit",
        "you 8lockhead",
        "you #umbskull",
    ]
    score_by_text = scores(
        spark, model, [*abusive, "you mombskull", "you nombskall", "you bolt"]
    )
    assert all(
        score_by_text[text] >= 0.3 > score_by_text["you bolt"] for text in abusive
    )
    assert (
        score_by_text["you mombskull"]
        == score_by_text["you nombskall"]
        > score_by_text["you bolt"]
    )


def test_clean_word_differing_from_term_by_first_letter_is_allowlisted(spark):
    rows = [
        (f"{make_prose(seed, 30)} {'clown' if seed < 10 else 'blown'}", seed < 10)
        for seed in range(40)
    ]
    model = train_toxicity_model(make_examples_df(spark, rows), ["clown"])
    score_by_text = scores(spark, model, ["you klown", "you blown"])
    assert (
        "blown" in model.innocent
        and score_by_text["you klown"] >= 0.3 > score_by_text["you blown"]
    )


def test_edge_case_rows_are_scored_by_text_only(spark, model):
    score_rows = (
        make_documents_df(spark, EDGE_CASE_ROWS).select(model.score()).collect()
    )
    assert (
        len(score_rows) == len(EDGE_CASE_ROWS)
        and len(set(score_rows)) == 1
        and 0 < score_rows[0][0] < 0.1
    )


def test_lexicon_falls_back_to_known_terms_without_labels(spark):
    score_by_text = scores(
        spark,
        train_toxicity_model(make_examples_df(spark, []), ["Nitwit"]),
        ["you nitwitt", "you dolt"],
    )
    assert score_by_text["you nitwitt"] > 0.5 > 0.1 > score_by_text["you dolt"]
