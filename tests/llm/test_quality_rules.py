"""Check the language model against a pure-Python Kneser-Ney reference, and test the quality rules that use it."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, make_prose
from tillhouse.llm.kneser_ney import FALLBACK_DISCOUNTS
from tillhouse.llm.perplexity import log_perplexities, train_language_model
from tillhouse.llm.quality_rules import QUALITY_METRICS, apply_quality_rules


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def extract_ngrams(text, order):
    tokens = ["< start"] * (order - 1) + split_words(text) + ["end >"]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def reference_kneser_ney(texts, order, min_count):
    """Return the textbook Kneser-Ney probability function, with rare n-grams backing off to shorter contexts."""
    raw_counts = Counter(
        ngram[start:]
        for text in texts
        for ngram in extract_ngrams(text, order)
        for start in range(order)
    )
    adjusted_counts = Counter(ngram[1:] for ngram in raw_counts) + Counter(
        {ngram: raw_counts[ngram] for ngram in raw_counts if len(ngram) == order}
    )
    context_totals = Counter()
    discounted_counts = defaultdict(dict)
    for size in range(1, order + 1):
        n = Counter(
            count for ngram, count in adjusted_counts.items() if len(ngram) == size
        )
        can_estimate = all(n[count] for count in (1, 2, 3, 4))
        discounts = [
            (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if can_estimate
                else 0
            )
            for k in (1, 2, 3)
        ]
        discounts = discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS
        for ngram in (ngram for ngram in raw_counts if len(ngram) == size):
            context_totals[ngram[:-1]] += adjusted_counts[ngram]
            if raw_counts[ngram] >= min_count:
                discounted_counts[ngram[:-1]][ngram] = (
                    adjusted_counts[ngram]
                    - discounts[min(adjusted_counts[ngram], 3) - 1]
                )
    discounted_totals = {
        context: sum(counts.values()) for context, counts in discounted_counts.items()
    }

    def probability(ngram):
        if not ngram:
            return 1 / (adjusted_counts[()] + 1)
        context = ngram[:-1]
        total = context_totals[ngram[:-1]] or 1
        return discounted_counts[context].get(ngram, 0) / total + (
            1 - discounted_totals.get(context, 0) / total
        ) * probability(ngram[1:])

    return probability


@pytest.mark.parametrize(
    ("order", "min_count", "max_common", "passes"), [(2, 3, 40, 2), (3, 1, 0, 1)]
)
def test_perplexities_match_reference_model(
    spark, order, min_count, max_common, passes
):
    train_rows = [
        (seed, make_prose(seed % 50, seed * 3), ["en", "en", None][seed % 3])
        for seed in range(60)
    ] + [(60, None, "de")]
    eval_rows = [*train_rows, (61, make_prose(999) + " Unheard", "en")]
    corpora = {
        lang: [text for _, text, doc_lang in train_rows if doc_lang == lang]
        for lang in ("en", "de", None)
    }
    reference_models = {
        lang: reference_kneser_ney(texts, order, min_count)
        for lang, texts in corpora.items()
    }
    vocabulary = {
        word
        for _, text, lang in train_rows
        if lang == "en"
        for word in split_words(text)
    } | {"end >", "Unheard"}
    assert sum(
        reference_models["en"](("of", "the", word)[-order:]) for word in vocabulary
    ) == pytest.approx(1)

    def reference_log_perplexity(text, lang):
        ngrams = extract_ngrams(text, order)
        return -sum(math.log(reference_models[lang](ngram)) for ngram in ngrams) / len(
            ngrams
        )

    model = train_language_model(
        make_documents_df(spark, train_rows), order, min_count, max_common, passes
    )
    actual_df = log_perplexities(
        make_documents_df(spark, eval_rows).withColumn("row", col("doc_id")), model
    )
    assert len(model.common.keys) <= max_common and model.shards.count() > 1
    assert_rows_equal(
        actual_df,
        [
            (doc_id, reference_log_perplexity(text, lang))
            for doc_id, text, lang in eval_rows
        ],
        tolerance=1e-5,
    )


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_base_rules_on_edge_cases_and_both_perplexity_bounds(spark):
    rng = random.Random(1)
    noise = " ".join(f"{rng.getrandbits(40):x}" for _ in range(80))
    boilerplate = " ".join(f"clause{number}" for number in range(30))
    repetitive_texts = [
        f"{make_prose(1, 15)}\n \n \n{make_prose(1, 15)}\n<#> " + make_prose(2, length)
        for length in (68, 69)
    ]
    special_cases = {
        100: noise,
        101: repetitive_texts[0],
        102: repetitive_texts[1],
        103: make_prose(3, 19),
        104: make_prose(3, 20),
    }
    texts = (
        special_cases
        | dict.fromkeys(range(200, 230), boilerplate)
        | {seed: make_prose(seed) for seed in range(300, 700)}
    )
    rows = [*EDGE_CASE_ROWS, *((doc_id, text, "xx") for doc_id, text in texts.items())]

    docs_df = make_documents_df(spark, rows)
    verdicts_df = apply_quality_rules(docs_df, train_language_model(docs_df, passes=1))
    assert_rows_equal(
        verdicts_df.select("doc_id", *QUALITY_METRICS, "base_failed"),
        [(row[0], *reference_quality_metrics(row[1])) for row in rows],
    )
    rejected_ids = {
        row.doc_id
        for row in verdicts_df.filter(
            "doc_id BETWEEN 100 AND 700 AND NOT kept"
        ).collect()
    }
    assert rejected_ids == {100, 101, 103, *range(200, 230)}
    assert verdicts_df.filter("kept IS NULL OR kept AND base_failed").count() == 0
