"""Small test corpora. All text is synthetic, including the junk and corrupted samples."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ke di lo mu na pe ri so tu va we zi go hu ja fe ci ño rü".split()
COMMON_WORDS = "the of and to in is was for".split()
# Column names the operators use internally, added to the documents as extra columns to expose name collisions.
CONFLICTING_COLUMNS = "row place digest ids spans span kept node other score positive language weight count start draw".split()


def make_prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng, words = random.Random(seed), ["."]
    for _ in range(n_words):
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(COMMON_WORDS) if rng.random() < 0.3 else synthetic_word
        words.append(
            (word.capitalize() if words[-1].endswith(".") else word)
            + rng.choice([""] * 9 + [",", "."])
        )
    return " ".join(words[1:])


def make_junk_text(seed: int) -> str:
    """Generate low-quality text that is all caps, symbol-heavy or repetitive."""
    words = make_prose(seed, 60).split()
    variants = (
        [word.upper() + "!!" for word in words],
        [word + "###" for word in words],
        sorted(words[:6] * 10),
    )
    return " ".join(variants[seed % 3])


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply ``n_edits`` random character insertions, substitutions or deletions."""
    rng = random.Random(seed)
    for _ in range(n_edits):
        position, (inserted, n_deleted) = rng.randrange(len(text)), rng.choice(
            [("x", 0), ("q", 1), ("", 1)]
        )
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


def edit_distance(pattern: str, text: str, match_substring: bool = False) -> int:
    """Compute the Levenshtein distance to ``text``, or to its closest substring if ``match_substring`` is set."""
    row = [0] * (len(text) + 1) if match_substring else list(range(len(text) + 1))
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if match_substring else row[-1]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a two-partition DataFrame from ``(doc_id, text[, lang])`` rows, adding ``CONFLICTING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


# Null, empty, blank and very long texts; duplicate texts, rows and ids; null ids; and unusual Unicode characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, make_prose(4, 30_000), "en"),
    (5, make_prose(5), "en"),
    (-6, make_prose(5), "de"),
    (7, make_prose(7), "en"),
    (7, make_prose(7), "en"),
    (8, make_prose(8), "en"),
    (8, make_prose(80), "en"),
    (None, make_prose(5), "en"),
    (None, None),
    (9, "a" * 20_000),
    (2**62, "\0İ ß\u00a0Ж\u2028 😀 中文字 e\u0301 \ufeff<|endoftext|>", ""),
]


def texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null id to its text. For duplicate ids, use the text that sorts last."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )
