"""Test that encoding with chunk reuse, and decoding, exactly match the tokenizers library."""

import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, make_prose
from tillhouse.llm import tokenization
from tillhouse.llm.byte_bpe import load_tokenizer
from tillhouse.llm.queries import TOKENIZER_FILE, load_corpus_tokenizer
from tillhouse.llm.tokenization import decode_token_ids, encode

EDGE_CASE_FRAGMENTS = [
    *"' \n\t\u00a0\u3000\x1c😀",
    "'s",
    "'ll",
    "  ",
    "\r\n",
    "<|endoftext|>",
    "<|",
    "123",
    "中文",
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_corpus_tokenizer(spark)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.mark.parametrize("chunk_bytes", [3, 40, 512])
def test_token_ids_and_round_trip_are_exact_for_any_chunk_size(
    spark, tokenizer, library, chunk_bytes
):
    rng = random.Random(chunk_bytes)
    passages = [
        "".join(
            rng.choices(
                [*EDGE_CASE_FRAGMENTS, "the", "à", "interest", "ing", "!"], k=60
            )
        )
        for _ in range(40)
    ]
    texts = ["".join(rng.choices(passages, k=3)) for _ in range(150)] + [
        "".join(make_prose(1, 400).split())
    ] * 2
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    encoded_df = encode(make_documents_df(spark, rows), tokenizer, chunk_bytes).select(
        "*", decode_token_ids(col("ids"), tokenizer)
    )
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text, *_ in rows
    ]
    assert_rows_equal(encoded_df, expected)


def test_shared_passage_is_encoded_once(spark, tokenizer, monkeypatch):
    encoded_lengths = []
    original_with_ids = tokenization._with_ids

    def spy_with_ids(df, tokenizer):
        encoded_lengths.append(df.agg(F.sum(length("text"))).first()[0])
        return original_with_ids(df, tokenizer)

    monkeypatch.setattr(tokenization, "_with_ids", spy_with_ids)
    passage = make_prose(0, 5_000)
    assert (
        encode(
            make_documents_df(
                spark, [(n, make_prose(n, 5) + passage) for n in range(1, 31)]
            ),
            tokenizer,
            64,
        ).count()
        == 30
    )
    assert len(passage) <= sum(encoded_lengths) < 1.5 * len(passage)


def test_encoding_unicode_and_long_whitespace_matches_library(tokenizer, library):
    code_points = (*range(0xD800), *range(0xE000, 0x20000))
    for text in (
        "".join(f"{chr(code_point)}'s1" for code_point in code_points),
        " " * 1_100_000 + "a",
    ):
        assert (
            tokenizer.encoder()(text)
            == library.encode(text, add_special_tokens=False).ids
        )


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer, library):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=12) for _ in range(300)
    ] + [[], None]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, ids array<int>"
    ).coalesce(1)
    expected = [
        (i, library.decode(ids or [], skip_special_tokens=False))
        for i, ids in enumerate(id_lists)
    ]
    assert_rows_equal(
        ids_df.select("n", decode_token_ids(col("ids"), tokenizer)), expected
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
