"""Score text toxicity using fuzzy lexicon matches and their surrounding context.

The lexicon is learned from labelled texts in any language. Each match is weighted by its term's reliability at that
edit distance, times a context score that is low for quoted, reported or negated words and high for words aimed at
the reader. A logistic model maps the sum and density of a text's weighted matches to its score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    get,
    lit,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.lexicon import Lexicon
from tillhouse.llm.staging import scratch, settle
from tillhouse.llm.texts import (
    iter_blocks,
    build_translation_table,
    concat_code_points,
    apply_text_udf,
    translate_code_points,
)
from tillhouse.operators.frames import union_by_name

# Map leetspeak digits to letters, and keep the only separators that affect scoring: quotation marks and newlines.
_CHAR_SUBSTITUTIONS = (
    dict(zip("013457", "oieast")) | dict.fromkeys('"“”„«»', '"') | {"\n": "\n"}
)
_NORMALIZATION_TABLE = build_translation_table(
    lambda char: _CHAR_SUBSTITUTIONS.get(char, char.lower() if char.isalnum() else " ")
)

# Baseline log odds that a match is abusive, and the adjustment for a quoted match.
PLAIN_ODDS, QUOTED_ODDS = 3.0, -5.0
# Cue words in English, German, French and Spanish, with their log odds and window size in words before/after a match.
CUES = (
    (
        "called quoted reported said says wrote nannte sagte schrieb cité dit écrit dijo escribió llamó",
        -2.0,
        5,
        3,
    ),
    (
        "insult slur term word begriff schimpfwort wort insulte mot terme insulto palabra término",
        -4.0,
        2,
        0,
    ),
    ("never not kein keine nie jamais nunca", -4.0, 2, 0),
    ("you your yourself dich dir du toi tu vous eres tú usted", 1.0, 3, 2),
)
# Prior precision of a match at edit distance 0, 1 and 2, and the prior's strength as a pseudo-count.
PRIOR_RELIABILITIES = (0.9, 0.7, 0.4)
PRIOR_HITS = 2
# Prior bias and coefficients for amount and density: one match without context cues scores about 0.8.
PRIOR_CURVE = (-3.0, 7.0, 0.0)
# Probability that a text is toxic, given that it contains an abusive word.
TERM_PRECISION = 0.95
# Words sharing a prefix of these lengths pool their evidence, which is needed to learn inflections of rare insults.
STEM_LENGTHS = (4, 6, 8)
# Minimum mean attribution a word needs across its toxic texts to enter the lexicon.
MIN_ATTRIBUTION = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, term reliabilities by edit distance, an allowlist of benign near matches, and logistic weights."""

    lexicon: Lexicon
    reliabilities: np.ndarray
    innocent: frozenset[str]
    curve: tuple[float, ...] = PRIOR_CURVE

    def score(self) -> Column:
        """Score toxicity from 0 to 1 using only the full ``text``. Null or empty texts have no matches."""
        bias, amount_coef, density_coef = self.curve
        features = self.abuse()
        return 1 / (
            1
            + exp(
                -bias - amount_coef * features.amount - density_coef * features.density
            )
        )

    def abuse(self) -> Column:
        """Return the log-scaled ``amount`` and ``density`` of weighted matches in the full ``text``."""
        return apply_text_udf(self._abuse, "struct<amount: double, density: double>")

    def _abuse(self, texts: pa.Array) -> pa.Array:
        normalized = _NormalizedTextBlock(texts)
        amounts = np.zeros(len(texts))
        for word_idx, term_idx, edits in zip(
            *self.lexicon.search(normalized.codes, normalized.starts, normalized.ends)
        ):
            if normalized.word(word_idx) not in self.innocent:
                amounts[normalized.rows[word_idx]] += self.reliabilities[
                    term_idx, edits
                ] * normalized.abusiveness(word_idx)
        densities = amounts / (
            1 + np.bincount(normalized.rows, minlength=len(texts)) / 100
        )
        return pa.StructArray.from_arrays(
            [np.log1p(amounts), np.log1p(densities)], ["amount", "density"]
        )


def train_toxicity_model(
    examples: DataFrame,
    known_terms: Sequence[str] = (),
    max_terms: int = 5_000,
    max_allowlist_size: int = 500_000,
) -> ToxicityModel:
    """Train on all ``(text, positive)`` rows. Without toxic rows, the lexicon contains only ``known_terms``.

    Only the model is collected to the driver: the top ``max_terms`` terms and their ``max_allowlist_size`` most
    frequent benign near matches.
    """
    with scratch(examples.sparkSession):
        words = array_distinct(
            split(apply_text_udf(_normalize_texts, "string"), " ")
        ).alias("words")
        texts = settle(examples.select("positive", words))
        toxic_texts = _drop_near_duplicates(texts.filter("positive"))
        occurrences = (
            union_by_name([toxic_texts, texts.filter("NOT positive")])
            .withColumn("word", explode("words"))
            .filter("word != ''")
        )
        counts = count_if("positive").alias("toxic"), count_if(~col("positive")).alias(
            "clean"
        )
        vocabulary = settle(occurrences.groupBy("word").agg(*counts))
        vocab_size, toxic_count, clean_count = (
            vocabulary.agg(count("*"), F.sum("toxic"), F.sum("clean")).fillna(0).first()
        )
        base_rate = min(
            (toxic_count + 1) / (toxic_count + clean_count + 2), TERM_PRECISION
        )

        learned_terms = _learn_terms(
            vocabulary,
            toxic_texts,
            _score_word_evidence(base_rate),
            math.log(vocab_size + 1),
            max_terms,
        )
        seed_terms = " ".join(
            _normalize_texts(pa.array(known_terms, pa.string())).to_pylist()
        ).split()
        model = _calibrate_lexicon(
            Lexicon(sorted({*learned_terms, *seed_terms})),
            vocabulary,
            base_rate,
            max_allowlist_size,
        )
    return replace(model, curve=_fit_logistic_curve(examples, model))


def _drop_near_duplicates(texts: DataFrame) -> DataFrame:
    """Keep one text per ``example``, a MinHash of word trigrams that most near duplicates share."""
    trigram_hashes = transform(
        "words",
        lambda word, i: xxhash64(word, get("words", i + 1), get("words", i + 2)),
    )
    return texts.groupBy("positive", array_min(trigram_hashes).alias("example")).agg(
        F.min("words").alias("words")
    )


def _score_word_evidence(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a word being abusive versus occurring in toxic texts at ``base_rate``."""
    toxic_weight = math.log(TERM_PRECISION / base_rate)
    clean_weight = math.log((1 - TERM_PRECISION) / (1 - base_rate))
    return col("toxic") * toxic_weight + col("clean") * clean_weight


def _learn_terms(
    vocabulary: DataFrame,
    toxic_texts: DataFrame,
    evidence: Column,
    threshold: float,
    max_terms: int,
) -> list[str]:
    """Select the top words whose own or stem evidence exceeds ``threshold`` and whose attribution is high enough.

    Each toxic text splits its attribution among its candidate words in proportion to their evidence. If several
    versions of a toxic text survive deduplication, its many rare words therefore each receive little attribution.
    """
    stems = array(
        concat("word", lit(" ")),
        *(substring("word", 1, length) for length in STEM_LENGTHS),
    )
    by_stem = vocabulary.withColumn("stem", explode(array_distinct(stems)))
    stem_counts = by_stem.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    significant_stems = settle(
        stem_counts.select("stem", evidence.alias("weight")).filter(
            col("weight") > threshold
        )
    )
    candidates = (
        by_stem.filter(evidence > 0)
        .join(significant_stems, "stem")
        .groupBy("word")
        .agg(F.max("weight").alias("weight"))
    )
    occurrences = toxic_texts.select("example", explode("words").alias("word")).join(
        settle(candidates), "word"
    )
    attributions = occurrences.withColumn(
        "blame", col("weight") / F.sum("weight").over(Window.partitionBy("example"))
    )
    terms = attributions.groupBy("word").agg(
        F.sum("blame").alias("total"), avg("blame").alias("mean")
    )
    top_terms = (
        terms.filter(col("mean") >= MIN_ATTRIBUTION)
        .orderBy(desc("total"), "word")
        .limit(max_terms)
    )
    return [row.word for row in top_terms.collect()]


def _calibrate_lexicon(
    lexicon: Lexicon, vocabulary: DataFrame, base_rate: float, max_allowlist_size: int
) -> ToxicityModel:
    """Estimate term reliabilities and build the allowlist from the labelled vocabulary.

    Benign words seen only once serve as a proxy for unseen ones, which will be false positives.
    """
    words = vocabulary.withColumnRenamed("word", "text")
    matches = settle(
        words.mapInArrow(
            partial(_find_lexicon_matches, lexicon),
            f"{words.schema.toDDL()}, term long, edits long",
        )
    )
    is_benign = (col("edits") > 0) & (_score_word_evidence(base_rate) < 0)
    false_positives = when(~is_benign | (col("clean") == 1), col("clean"))
    match_counts = (
        matches.groupBy("term", "edits")
        .agg(F.sum(when(~is_benign, col("toxic"))), F.sum(false_positives))
        .fillna(0)
    )
    reliabilities = np.tile(PRIOR_RELIABILITIES, (len(lexicon.terms), 1))
    for term_idx, edits, toxic_count, clean_count in match_counts.collect():
        true_positives = (
            max(toxic_count - clean_count * base_rate / (1 - base_rate), 0)
            + PRIOR_HITS * reliabilities[term_idx, edits]
        )
        reliabilities[term_idx, edits] = true_positives / (
            toxic_count + clean_count + PRIOR_HITS
        )
    allowlist = (
        matches.filter(is_benign)
        .orderBy(desc("clean"), "text")
        .limit(max_allowlist_size)
        .select("text")
    )
    return ToxicityModel(
        lexicon, reliabilities, frozenset(allowlist.toArrow()["text"].to_pylist())
    )


def _fit_logistic_curve(
    examples: DataFrame,
    model: ToxicityModel,
    l2_penalty: float = 0.1,
    steps: int = 5000,
) -> tuple[float, ...]:
    """Fit a logistic regression on a histogram of all examples, regularized towards the prior coefficients.

    Each step maximises a quadratic bound on the likelihood (Jaakkola and Jordan, 2000), so it cannot overshoot.
    """
    feature_cols = (
        F.round(model.abuse()[name], 1).alias(name) for name in ("amount", "density")
    )
    binned = examples.select(lit(1).alias("bias"), *feature_cols, "positive")
    histogram = np.array(
        sorted(binned.groupBy(binned.columns).count().collect()), float
    ).reshape(-1, 5)
    features = histogram[:, :3]
    labels = histogram[:, 3]
    counts = histogram[:, 4]
    coefs = np.array(PRIOR_CURVE)
    rhs = (counts * (labels - 0.5)) @ features + l2_penalty * coefs
    for _ in range(steps):
        abs_logits = np.maximum(np.abs(features @ coefs), 1e-6)
        coefs = np.linalg.solve(
            features.T
            * (counts * np.tanh(abs_logits / 2) / (2 * abs_logits))
            @ features
            + l2_penalty * np.eye(3),
            rhs,
        )
    return tuple(coefs.tolist())


def _find_lexicon_matches(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        normalized = _NormalizedTextBlock(block["text"])
        word_indices, term_indices, edits = lexicon.search(
            normalized.codes, normalized.starts, normalized.ends
        )
        yield block.take(normalized.rows[word_indices]).append_column(
            "term", term_indices
        ).append_column("edits", edits)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Reduce each text to its normalized words, separated by spaces."""
    normalized = _NormalizedTextBlock(texts)
    cleaned = normalized.folded.replace('"', " ").replace("\n", " ")
    return pa.array(
        [
            cleaned[start:end]
            for start, end in zip(normalized.offsets, normalized.offsets[1:])
        ],
        pa.string(),
    )


class _NormalizedTextBlock:
    """A block of texts normalized to lowercase words, quotation marks and newlines."""

    def __init__(self, texts: pa.Array) -> None:
        code_points, self.offsets = concat_code_points(texts, "\n")
        self.codes = translate_code_points(
            code_points, _NORMALIZATION_TABLE, beyond=" "
        )
        self.folded = self.codes.tobytes().decode("utf-32-le")
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self.codes > ord('"'), prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )
        self.rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(self.starts, self.offsets))
        )
        self._marks = np.flatnonzero(self.codes == ord('"'))
        self._line_starts = np.concatenate(
            [[0], np.flatnonzero(self.codes == ord("\n")) + 1]
        )

    def word(self, index: int) -> str:
        """Return the word at ``index`` in the block."""
        return self.folded[self.starts[index] : self.ends[index]]

    def abusiveness(self, index: int) -> float:
        """Estimate from context the probability that a word is used abusively rather than just mentioned."""
        log_odds = PLAIN_ODDS + QUOTED_ODDS * self._quoted(self.starts[index])
        for cues, weight, before, after in CUES:
            window = range(
                max(index - before, 0), min(index + after + 1, len(self.rows))
            )
            context_words = {
                self.word(i) for i in window if self.rows[i] == self.rows[index]
            }
            log_odds += weight * (not context_words.isdisjoint(cues.split()))
        return 1 / (1 + math.exp(-log_odds))

    def _quoted(self, offset: int) -> bool:
        """Return whether ``offset`` is enclosed in quotation marks on the same line."""
        line = self._line_starts.searchsorted(offset, "right")
        start_idx, current_idx, end_idx = self._marks.searchsorted(
            [self._line_starts[line - 1], offset, self._line_starts[line]]
        )
        return (current_idx - start_idx) % 2 == 1 and end_idx > current_idx
