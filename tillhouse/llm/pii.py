"""Detect and redact PII with a weakly supervised span classifier that needs no manual labels.

Patterns generate candidate spans, and regex, checksum, gazetteer and context labelers vote on them.
Expectation-maximisation estimates each labeler's reliability per span kind from vote agreement across the corpus.
The resulting soft labels train a classifier that also uses shape and context features and makes the final decision.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrow_udf,
    col,
    concat,
    explode_outer,
    floor,
    from_json,
    inline,
    left,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    regexp_replace,
    right,
    rtrim,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm.pii_candidates import KINDS, find_candidates
from tillhouse.llm.pii_labelers import LABELERS, apply_labelers
from tillhouse.llm.staging import scratch, settle
from tillhouse.llm.weak_supervision import (
    estimate_reliabilities,
    fit_soft_labels,
    compute_posteriors,
)

# The leading features one-hot encode each labeler's three possible votes per span kind. The rest are hashed.
FEATURES = 2**14
_VOTE_FEATURES = len(KINDS) * len(LABELERS) * 3


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities per span kind and the weights of the classifier trained from them."""

    reliabilities: dict[str, dict[str, float]]
    weights: np.ndarray

    def spans(self) -> Column:
        """Return the PII spans in the full ``text`` as ``(kind, start, end, base)``, sorted by kind and then start.

        Includes all base spans and any other candidates the classifier accepts. Rows are processed independently,
        without a shuffle; null or empty text has no spans.
        """
        weights = from_json(
            lit(json.dumps(self.weights.round(4).tolist())), "array<double>"
        )

        def is_pii(span: Column) -> Column:
            logit = aggregate(
                _feature_indices(span),
                lit(0.0),
                lambda acc, feature: acc + weights[feature],
            )
            return span.base | (logit > 0)

        def add_sort_key(span: Column) -> Column:
            fields = struct(
                *(span[name].alias(name) for name in ("kind", "start", "end", "base"))
            )
            return struct(_kind_index(span).alias("rank"), fields.alias("span"))

        return sort_array(transform(F.filter(find_candidates(), is_pii), add_sort_key))[
            "span"
        ]


def train_span_model(documents: DataFrame, sample_spans: int = 50_000) -> SpanModel:
    """Train a span model on the ``text`` column. With no candidates, the model falls back to majority voting.

    Reliabilities are estimated from all candidates, which Spark aggregates to counts by kind and vote combination.
    The classifier is fitted on at most ``sample_spans`` distinct candidates, sampled in hash order. Candidates on
    which all labelers abstain are used as negative examples.
    """
    span = col("span")
    with scratch(documents.sparkSession):
        candidates = documents.select(find_candidates().alias("spans")).select(
            explode_outer("spans").alias("span")
        )
        example_columns = (
            span.kind.alias("kind"),
            apply_labelers(span).alias("votes"),
            _feature_indices(span).alias("features"),
        )
        examples = settle(candidates.filter(span.isNotNull()).select(*example_columns))
        vote_counts = examples.groupBy("kind", "votes").count().toArrow()
        sample = (
            examples.distinct()
            .orderBy(xxhash64("features"))
            .limit(sample_spans)
            .toArrow()
        )

    reliabilities = {}
    targets = np.zeros(len(sample))
    sample_votes = _to_matrix(sample["votes"])
    for kind in KINDS:
        kind_counts = vote_counts.filter(pc.field("kind") == kind)
        estimates = estimate_reliabilities(
            _to_matrix(kind_counts["votes"]), kind_counts["count"].to_numpy()
        )
        labeled_mask = pc.equal(sample["kind"], kind).to_numpy() & sample_votes.any(
            axis=1
        )
        targets[labeled_mask] = compute_posteriors(
            sample_votes[labeled_mask], estimates
        )
        reliabilities[kind] = dict(zip(LABELERS, estimates.tolist()))
    # Where the sample provides no evidence, the prior weights each vote by its labeler's reliability.
    accuracies = np.array(
        [
            accuracy
            for labelers in reliabilities.values()
            for accuracy in labelers.values()
        ]
    )
    prior = np.pad(
        np.outer(np.log(accuracies / (1 - accuracies)), [-1, 0, 1]).ravel(),
        (0, FEATURES - _VOTE_FEATURES),
    )
    return SpanModel(
        reliabilities, fit_soft_labels(_to_matrix(sample["features"]), targets, prior)
    )


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """

    @arrow_udf("string")
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        has_spans = pc.greater(spans.value_lengths(), 0)
        masked_texts = map(
            _mask_spans,
            texts.filter(has_spans).to_pylist(),
            spans.filter(has_spans).to_pylist(),
        )
        return pc.replace_with_mask(
            texts, has_spans, pa.array(masked_texts, texts.type)
        )

    rows_with_spans = documents.select(
        struct("*").alias("row"), model.spans().alias("spans")
    )
    redacted_row = col("row").withField(
        "text", mask_texts(make_valid_utf8("row.text"), "spans")
    )
    return rows_with_spans.select(inline(array(redacted_row)))


def _feature_indices(span: Column) -> Column:
    """Return the indices of a candidate's vote, shape and context features."""
    shape = span.surface
    for pattern, symbol in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]+", "9")):
        shape = regexp_replace(shape, pattern, symbol)
    features = {
        "kind": span.kind,
        "shape": left(shape, lit(12)),
        "length": floor(log2(length(span.surface)) * 2),
        "opening": left(span.surface, lit(4)),
        "word before": regexp_extract(lower(span.before), r"(\p{L}++)\P{L}*+$", 1),
        "sign before": right(rtrim(span.before), lit(1)),
        "word after": regexp_extract(lower(span.after), r"\p{L}+", 0),
    }
    hashes = (F.hash(span.kind, lit(name), value) for name, value in features.items())
    hashed_indices = array(
        *(
            _VOTE_FEATURES + pmod(feature_hash, lit(FEATURES - _VOTE_FEATURES))
            for feature_hash in hashes
        )
    )
    vote_indices = transform(
        apply_labelers(span),
        lambda vote, labeler: (_kind_index(span) * len(LABELERS) + labeler) * 3
        + vote
        + 1,
    )
    return concat(vote_indices, hashed_indices)


def _kind_index(span: Column) -> Column:
    return (array_position(lit(list(KINDS)), span.kind) - 1).cast("int")


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(list_column)
        .to_numpy()
        .reshape(len(list_column), -1 if len(list_column) else len(LABELERS))
    )


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])
