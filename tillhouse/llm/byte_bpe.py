"""A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file and serializable for use in Spark tasks."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import counts_to_offsets

# Byte-level pre-tokenization pattern. BPE merges apply only within each match.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Vocabulary files store these bytes as is and map all others to characters starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_VISIBLE_BYTES}))
}
# tiktoken's regex engine overflows on whitespace runs not much longer than this.
_MAX_WHITESPACE_RUN = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_MAX_WHITESPACE_RUN}}}")
_VOCABULARY_SCHEMA = "id long, token binary, special boolean"


@dataclass(frozen=True)
class ByteBpe:
    """A tokenizer's JSON definition, token bytes indexed by id, and special token ids."""

    definition: str
    tokens: pa.BinaryArray
    specials: dict[str, int]

    def encoder(self) -> Callable[[str], list[int]]:
        """Return an encode function that matches ``tokenizers`` without added special tokens, truncation or padding.

        Uses ``tiktoken``, which is four times as fast and produces identical ids for all supported tokenizer files.
        """
        indexed_tokens = enumerate(self.tokens.to_pylist())
        ranks = {
            token: token_id
            for token_id, token in indexed_tokens
            if token_id not in self.specials.values()
        }
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.specials,
        )

        def encode(text: str) -> list[int]:
            if len(text) >= _MAX_WHITESPACE_RUN and _LONG_WHITESPACE_PATTERN.search(
                text
            ):
                return (
                    _build_library_tokenizer(self.definition)
                    .encode(text, add_special_tokens=False)
                    .ids
                )
            if any(special in text for special in self.specials):
                return encoding.encode(text, allowed_special="all")
            return encoding.encode_ordinary(text)

        return encode

    def speller(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that decodes id lists to bytes. Null lists and null or unknown ids decode to empty bytes."""
        vocabulary = pa.concat_arrays([self.tokens, pa.array([b""])])

        def decode(id_lists: pa.Array) -> pa.Array:
            ids = np.minimum(
                id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint64),
                len(self.tokens),
            )
            offsets = counts_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, vocabulary.take(ids)), b""
            )

        return decode


def load_tokenizer(spark: SparkSession, path: str) -> ByteBpe:
    """Load a tokenizer from a driver-local JSON file, rejecting anything other than a plain byte-level BPE.

    Validation needs forty times the file's size in memory, so it runs in a Spark task.
    """
    definition = Path(path).read_text(encoding="utf-8")
    vocabulary = (
        spark.range(1, numPartitions=1)
        .mapInArrow(partial(_extract_vocabulary, definition), _VOCABULARY_SCHEMA)
        .toArrow()
    )
    if not vocabulary.num_rows:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    specials = {
        row["token"].decode(): row["id"]
        for row in vocabulary.filter(pc.field("special")).to_pylist()
    }
    return ByteBpe(
        definition,
        vocabulary.sort_by("id")["token"].combine_chunks().cast(pa.binary()),
        specials,
    )


def _build_library_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _extract_vocabulary(
    definition: str, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the vocabulary of a plain byte-level BPE, or nothing for an unsupported tokenizer."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("BPE", "ByteLevel", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model.get("dropout")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(re.search(r"\s", token["content"]) for token in added_tokens)
    )
    if is_plain_bpe and _merges_match_id_order(
        model, _build_library_tokenizer(definition)
    ):
        specials = {token["id"]: token["content"].encode() for token in added_tokens}
        ordinary = (
            (token_id, token)
            for token, token_id in model["vocab"].items()
            if token_id not in specials
        )
        tokens = {
            token_id: bytes(map(_CHAR_TO_BYTE.get, token))
            for token_id, token in ordinary
        } | specials
        rows = [
            {"id": token_id, "token": tokens[token_id], "special": token_id in specials}
            for token_id in range(len(tokens))
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _merges_match_id_order(model: dict, tokenizer: Tokenizer) -> bool:
    """Check that merging by lowest id matches the merge list: ids strictly increase and each token encodes to itself."""
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    tokenize = tokenizer.model.tokenize
    return ids == sorted(set(ids)) and all(
        len(tokenize(token)) == 1 for token in merged_tokens
    )
