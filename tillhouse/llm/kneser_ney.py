"""Train a word n-gram model per language with Spark, using interpolated modified Kneser-Ney smoothing.

The formulas follow Chen and Goodman (1998). The result is a table of hashed n-grams with additive weights:
the log probability of a text is the sum of the weights of all its n-grams (Heafield et al., 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, element_at, forall, least, lit, log, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    hash_columns,
    group_by_hash,
    counts_to_offsets,
    concat_ranges,
)
from tillhouse.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    RecordPacker,
    sum_by_hash,
    coalesce_record_arrays,
    concat_records,
)
from tillhouse.llm.staging import scratch, settle
from tillhouse.llm.texts import WordSpans, iter_blocks
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import lookup

# Weights are stored as integer millionths of a nat, so sums do not depend on summation order.
WEIGHT_UNIT = 1e-6
# Discounts for counts of 1, 2 and 3+, used when a language has too few n-grams to estimate its own.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_TEXT_START, _TEXT_END = 0, 1
# ``raw`` counts occurrences. ``adjusted`` counts distinct preceding words, or equals ``raw`` at the highest order.
# ``total`` sums ``adjusted`` over the n-grams one word longer. A row with a null key aggregates ``types`` rare n-grams.
_COUNTS_SCHEMA = "language long, key long, context long, suffix long, raw long, adjusted long, total long, types long"
_PASSTHROUGH_COLUMNS = ("key", "raw", "adjusted", "total")


def ngrams(
    block: pa.RecordBatch, order: int, *, opening: bool = False
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return row indices and language and word columns for the n-grams ending at each word and end-of-text token.

    Texts are padded with start tokens. With ``opening``, each text also gets an n-gram of only start tokens.
    """
    words = WordSpans.of(block["text"])
    offsets = counts_to_offsets(words.counts + order + 1) + order
    tokens = np.full(offsets[-1] - order, _TEXT_START, np.uint32)
    tokens[concat_ranges(offsets[:-1], words.counts)] = words.hashes(lower=False) >> 32
    tokens[offsets[:-1] + words.counts] = _TEXT_END
    counts = words.counts + 1 + opening
    end_positions = concat_ranges(offsets[:-1] - opening, counts)
    rows = np.repeat(np.arange(len(block)), counts)
    languages = block["language"].to_numpy().view(np.uint32)[rows]
    return rows, [
        languages,
        *(tokens[end_positions - lag] for lag in reversed(range(order))),
    ]


def ngram_weights(
    texts: DataFrame, order: int, min_count: int, num_buckets: int, num_passes: int
) -> DataFrame:
    """Compute ``(key, raw, weight)`` from all ``(language, text)`` rows. A key can have two weights, which are additive.

    Every n-gram is counted. Those occurring fewer than ``min_count`` times are pruned and their probability mass
    goes to the shorter context, so the model still sums to one. Start tokens have a ``raw`` count of 0.
    """
    with scratch(texts.sparkSession) as materialize:
        languages, *counts_by_order = _count_ngrams(
            texts, _NgramCounter(order, order, min_count, num_buckets, num_passes)
        )
        lower_order = languages.withColumn("probability", 1 / (col("adjusted") + 1))
        weights = [_quantize_log_weights(lower_order, "key", col("probability"))]
        for counts in counts_by_order:
            lower_order, backoffs = _smooth_counts(counts, lower_order)
            weights += [
                _quantize_log_weights(lower_order, "key", col("gain")),
                _quantize_log_weights(backoffs, "context", col("backoff")),
            ]
        return materialize(union_by_name(weights).where("weight IS NOT NULL"))


def _quantize_log_weights(df: DataFrame, key_col: str, factor: Column) -> DataFrame:
    return df.select(
        col(key_col).alias("key"),
        "raw",
        F.round(log(factor) / WEIGHT_UNIT).cast("int").alias("weight"),
    )


def _smooth_counts(
    counts: DataFrame, lower_order: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return one order's n-grams with their probability and gain over backoff, and their contexts' backoff weights."""
    retained = counts.where("key IS NOT NULL")
    discount = element_at("discounts", least("adjusted", lit(3)).cast("int"))
    discounted = lookup(
        retained.where("adjusted > 0"),
        {"language": settle(_estimate_discounts(counts))},
    )
    discounted = discounted.withColumn("share", col("adjusted") - discount)
    context_totals = discounted.groupBy("context").agg(
        F.sum("share").alias("given"), F.count("*").alias("count")
    )
    contexts = context_totals.join(
        lower_order.select(
            col("key").alias("context"), "raw", col("total").alias("of")
        ),
        "context",
    )
    backoffs = settle(
        contexts.selectExpr(
            "context", "raw", "count", "of", "float(1 - given / of) AS backoff"
        )
    )

    # Materialize the two joins separately so that only one of their shuffles is on disk at a time.
    with_context = lookup(
        discounted,
        {"context": backoffs.drop("raw", "count")},
        uses={"context": backoffs},
    )
    discounted_probs = settle(
        with_context.selectExpr(
            *_PASSTHROUGH_COLUMNS, "suffix", "backoff", "float(share / of) AS own"
        )
    )
    suffixes = lower_order.selectExpr(
        "key AS suffix", "probability AS lower", "adjusted AS count"
    )
    with_suffix = lookup(
        discounted_probs, {"suffix": suffixes.drop("count")}, uses={"suffix": suffixes}
    )
    backoff_prob = col("backoff").cast("double") * col("lower")
    probability = col("own") + backoff_prob
    estimates = probability.cast("float").alias("probability"), (
        probability / backoff_prob
    ).cast("float").alias("gain")
    start_tokens = retained.where("adjusted = 0").select(*_PASSTHROUGH_COLUMNS)
    return (
        settle(
            union_by_name(
                [with_suffix.select(*_PASSTHROUGH_COLUMNS, *estimates), start_tokens]
            )
        ),
        backoffs,
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate each language's three discounts from the number of n-grams with adjusted counts of 1 to 4."""
    count_of_counts = {
        count: F.sum(when(col("adjusted") == count, col("types")))
        for count in range(1, 5)
    }
    ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    estimates = [
        count
        - (count + 1) * ratio * count_of_counts[count + 1] / count_of_counts[count]
        for count in range(1, 4)
    ]
    all_positive = forall(array(*estimates), lambda discount: discount > 0)
    discounts = when(all_positive, array(*estimates)).otherwise(
        lit(list(FALLBACK_DISCOUNTS))
    )
    return counts.groupBy("language").agg(discounts.alias("discounts"))


def _count_ngrams(texts: DataFrame, counter: _NgramCounter) -> list[DataFrame]:
    """Return one ``_COUNTS_SCHEMA`` DataFrame per order, starting at zero.

    Each order is aggregated from the distinct n-grams of the next higher order. Records are pre-aggregated in each
    task and then shuffled by the hash of the whole n-gram, so no word becomes a hot key.
    """
    schema = StructType.fromDDL(f"{_COUNTS_SCHEMA}, turn long, {PACKED_BATCH_SCHEMA}")
    pass_dfs = [
        texts.mapInArrow(partial(counter.from_texts, pass_id), PACKED_BATCH_SCHEMA)
        for pass_id in range(counter.passes)
    ]
    counts = []
    with scratch(texts.sparkSession) as materialize:
        for _ in range(counter.order + 1):
            reducer = partial(counter.summed, to_arrow_schema(schema))
            aggregated = union_by_name(
                [
                    settle(counter.parcels.reduced(pass_df, reducer, schema.toDDL()))
                    for pass_df in pass_dfs
                ]
            )
            counts.append(
                materialize(
                    aggregated.where("turn IS NULL").select(
                        StructType.fromDDL(_COUNTS_SCHEMA).names
                    )
                )
            )
            counter, packed_cols = (
                counter.lower,
                StructType.fromDDL(PACKED_BATCH_SCHEMA).names,
            )
            pass_dfs = [
                aggregated.where(col("turn") == pass_id).select(packed_cols)
                for pass_id in range(counter.passes)
            ]
    return counts[::-1]


@dataclass(frozen=True)
class _NgramCounter:
    """Executor-side logic for counting n-grams of ``size`` words."""

    size: int
    order: int
    min_count: int
    buckets: int
    passes: int

    @property
    def lower(self) -> _NgramCounter:
        """The counter for the next lower order. Order zero has one empty n-gram per language and is never pruned."""
        return (
            replace(self, size=self.size - 1)
            if self.size > 1
            else _NgramCounter(0, self.order, 1, self.buckets, 1)
        )

    @property
    def names(self) -> list[str]:
        """The key fields that identify an n-gram."""
        return ["language", *(f"word_{position}" for position in range(self.size))]

    @property
    def tallies(self) -> list[str]:
        """The count fields to sum."""
        return ["raw"] if self.size == self.order else ["raw", "adjusted", "total"]

    @property
    def parcels(self) -> RecordPacker:
        """The packer that serializes this order's records for the shuffle."""
        return RecordPacker(
            (
                *((name, "u4") for name in self.names),
                *((name, "i8") for name in self.tallies),
            ),
            self.buckets,
        )

    def from_texts(
        self, pass_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield packed, pre-aggregated batches of the n-grams assigned to the given pass."""

        def extract_records(block: pa.RecordBatch) -> np.ndarray:
            _, columns = ngrams(block, self.size)
            indices = np.flatnonzero(self._turns(columns) == pass_id)
            return self._records([column[indices] for column in columns], raw=1)

        return (
            self._packed(self._merged(records))
            for records in coalesce_record_arrays(
                map(extract_records, iter_blocks(batches))
            )
        )

    def summed(
        self, schema: pa.Schema, record_arrays: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate one bucket and yield its counts, then its packed contributions to suffixes and contexts."""
        records = self._merged(next(record_arrays))
        for record_array in record_arrays:
            records = self._merged(concat_records([records, record_array]))
        for batch in (*self._counts(records), *self._passed_down(records)):
            columns = (
                (
                    batch[field.name]
                    if field.name in batch.schema.names
                    else pa.nulls(len(batch))
                )
                for field in schema
            )
            yield pa.record_batch(
                [column.cast(field.type) for column, field in zip(columns, schema)],
                schema=schema,
            )

    def _counts(self, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        is_rare = (records["raw"] < self.min_count) & (records["raw"] > 0)
        bins = (
            records["language"][is_rare].astype(np.int64) * self.min_count
            + self._adjusted(records)[is_rare]
        )
        bins, type_counts = np.unique(bins, return_counts=True)
        yield pa.record_batch(
            {
                "language": bins // self.min_count,
                "adjusted": bins % self.min_count,
                "types": type_counts,
            }
        )

        retained = records.compress(~is_rare)
        language, *words = (retained[name] for name in self.names)
        words_by_key = {"key": words, "context": words[:-1], "suffix": words[1:]}
        keys = {
            name: hash_columns([language, *columns]).view(np.int64)
            for name, columns in words_by_key.items()
        }
        counts = {name: retained[name] for name in ("language", *self.tallies)} | {
            "adjusted": self._adjusted(retained)
        }
        yield pa.record_batch(
            keys | counts | {"types": np.ones(len(retained), np.int64)}
        )

    def _passed_down(self, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not self.size:
            return
        lower = self.lower
        adjusted = self._adjusted(records)
        language, *words = (records[name] for name in self.names)
        suffixes = lower._merged(
            lower._records(
                [language, *words[1:]], raw=records["raw"], adjusted=adjusted > 0
            )
        )
        contexts = lower._merged(
            lower._records([language, *words[:-1]], total=adjusted)
        )
        combined = lower._merged(concat_records([suffixes, contexts]))
        pass_ids = lower._turns([combined[name] for name in lower.names])
        for pass_id in range(lower.passes):
            packed_batch = lower._packed(combined.compress(pass_ids == pass_id))
            yield packed_batch.append_column(
                "turn", np.full(len(packed_batch), pass_id)
            )

    def _adjusted(self, records: np.ndarray) -> np.ndarray:
        return records["raw" if self.size == self.order else "adjusted"]

    def _turns(self, columns: list[np.ndarray]) -> np.ndarray:
        return sum(columns) % self.passes

    def _records(
        self, columns: list[np.ndarray], **counts: np.ndarray | int
    ) -> np.ndarray:
        return self.parcels.records(
            hash_columns(columns), **dict(zip(self.names, columns)), **counts
        )

    def _merged(self, records: np.ndarray) -> np.ndarray:
        """Sum the counts into one record per n-gram."""
        return sum_by_hash(
            records, hash_columns(records[name] for name in self.names), self.tallies
        )

    def _packed(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack records, sorted by language and first word for the best compression."""
        sort_key = (
            records["language"].astype(np.uint64) << 56
            | records[self.names[:2][-1]].astype(np.uint64) << 24
        )
        return self.parcels.pack(records.take(group_by_hash(sort_key)[0]))
