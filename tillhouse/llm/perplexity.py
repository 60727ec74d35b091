"""Score texts with a Kneser-Ney model stored in sorted hash arrays that can scale beyond a single machine.

The most frequent n-grams form a size-bounded table that is sent to every task and serves most lookups, including
all hot keys. The rest of the model is sharded, and the remaining lookups are shuffled to those shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log2, pmod

from tillhouse.llm.arrays import hash_columns, group_by_hash
from tillhouse.llm.documents import total_text_bytes
from tillhouse.llm.kneser_ney import WEIGHT_UNIT, ngram_weights, ngrams
from tillhouse.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    RecordPacker,
    sum_by_hash,
    bucket_count,
    coalesce_record_arrays,
    concat_records,
)
from tillhouse.llm.staging import scratch, settle
from tillhouse.llm.texts import iter_blocks
from tillhouse.operators.frames import union_by_name

# Bytes of input text per n-gram bucket.
BUCKET_BYTES = 2**23
_ENTRY_FIELDS = ("key", "u8"), ("weight", "i4")
# A request looks up a key's weight, multiplied by ``times``. One extra record per text carries its token count and
# the partial sum of weights already resolved (``known``).
_REQUEST_FIELDS = (
    ("key", "u8"),
    ("row", "u8"),
    ("known", "i8"),
    ("times", "i4"),
    ("tokens", "i4"),
)
_RESPONSE_FIELDS = ("row", "u8"), ("weight", "i8"), ("tokens", "i8")


@dataclass(frozen=True)
class NgramWeightTable:
    """Lookup table of n-gram weights, sorted by 64-bit n-gram hash."""

    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, weights: np.ndarray) -> NgramWeightTable:
        """Build a table by sorting the entries and summing the weights of duplicate keys."""
        order, starts, _ = group_by_hash(keys.view(np.uint64))
        return cls(
            keys.view(np.uint64)[order[starts]],
            np.add.reduceat(weights[order], starts, dtype=weights.dtype),
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a found mask and each key's weight (zero if missing). Distinct keys are searched once, in order."""
        found = np.zeros(len(keys), bool)
        weights = np.zeros(len(keys), np.int64)
        if len(self.keys):
            order, starts, sizes = group_by_hash(keys)
            unique_keys = keys[order[starts]]
            indices = np.minimum(
                self.keys.searchsorted(unique_keys), len(self.keys) - 1
            )
            is_match = self.keys[indices] == unique_keys
            found[order], weights[order] = np.repeat(is_match, sizes), np.repeat(
                self.weights[indices] * is_match, sizes
            )
        return found, weights


@dataclass(frozen=True)
class LanguageModel:
    """An in-memory table of the most frequent n-grams, plus one ``(route, keys, weights)`` row per shard of the rest."""

    order: int
    common: NgramWeightTable
    shards: DataFrame
    buckets: int
    passes: int


def train_language_model(
    documents: DataFrame,
    order: int = 2,
    min_count: int = 3,
    max_common: int = 2_000_000,
    passes: int = 3,
) -> LanguageModel:
    """Train a model per ``lang`` (including null) on the full ``text`` of every row. Null text is treated as empty.

    Words are identified by 32-bit hashes. ``max_common`` caps the table sent to each task, at 12 bytes per entry.
    ``passes`` splits the shuffles into that many passes to limit disk usage. Neither affects the scores.
    """
    spark = documents.sparkSession
    num_buckets = bucket_count(
        spark, total_text_bytes(documents) / passes, BUCKET_BYTES
    )
    entry_packer = RecordPacker(_ENTRY_FIELDS, num_buckets)
    with scratch(spark) as keep:
        weights = ngram_weights(
            _select_texts(documents), order, min_count, num_buckets, passes
        )
        # Start tokens have no count but occur in every text, so rank them as most frequent.
        ranked = weights.withColumn(
            "rarity", coalesce(floor(-8 * log2("raw")), lit(-8 * 64))
        )
        histogram = np.array(
            sorted(ranked.groupBy("rarity").count().collect()), int
        ).reshape(-1, 2)
        is_common = col("rarity").isin(
            histogram[histogram[:, 1].cumsum() <= max_common, 0].tolist()
        )
        common = ranked.filter(is_common).select("key", "weight").toArrow()
        rare_batches = (
            ranked.filter(~is_common)
            .select("key", "weight")
            .mapInArrow(partial(_pack_entries, entry_packer), PACKED_BATCH_SCHEMA)
        )
        shards = keep(
            entry_packer.reduced(
                rare_batches, _build_shard, "route long, keys binary, weights binary"
            )
        )
    return LanguageModel(
        order,
        NgramWeightTable.of(*(column.to_numpy() for column in common)),
        shards,
        num_buckets,
        passes,
    )


def log_perplexities(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(row, log_perplexity)`` for ``(row, lang, text)`` input, where ``row`` is a 64-bit hash id.

    The score is the mean negative log-likelihood, in nats, over all words and the end-of-text token. Rows with
    the same id are scored together. A language not seen in training scores 0.
    """
    requests = RecordPacker(_REQUEST_FIELDS, model.buckets)
    responses = RecordPacker(_RESPONSE_FIELDS, model.buckets)

    def score_pass(pass_index: int) -> DataFrame:
        texts = _select_texts(
            documents.filter(pmod("row", lit(model.passes)) == pass_index), "row"
        )
        grouped_requests = requests.by_bucket(
            texts.mapInArrow(
                partial(_build_lookup_requests, requests, model.common, model.order),
                PACKED_BATCH_SCHEMA,
            )
        )
        partial_sums = grouped_requests.cogroup(
            model.shards.groupBy("route")
        ).applyInArrow(
            lambda packed_batches, shard: _lookup_shard_weights(
                requests, responses, packed_batches, shard
            ),
            PACKED_BATCH_SCHEMA,
        )
        return settle(
            responses.reduced(
                partial_sums,
                _aggregate_log_perplexities,
                "row long, log_perplexity double",
            )
        )

    return union_by_name(map(score_pass, range(model.passes)))


def _select_texts(documents: DataFrame, *extra_columns: str) -> DataFrame:
    return documents.select(*extra_columns, F.hash("lang").alias("language"), "text")


def _pack_entries(
    entries: RecordPacker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_records(batch: pa.RecordBatch) -> np.ndarray:
        keys = batch["key"].to_numpy().view(np.uint64)
        return entries.records(keys, key=keys, weight=batch["weight"].to_numpy())

    return map(entries.pack, coalesce_record_arrays(map(to_records, batches)))


def _build_shard(arrivals: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    entries = concat_records(list(arrivals))
    table = NgramWeightTable.of(entries["key"], entries["weight"])
    route = int(entries["bucket"][0])
    yield pa.record_batch(
        {
            "route": [route],
            "keys": [table.keys.tobytes()],
            "weights": [table.weights.tobytes()],
        }
    )


def _build_lookup_requests(
    requests: RecordPacker,
    common: NgramWeightTable,
    order: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the weights of common n-grams locally and build shard lookup requests for the rest."""

    def build_block_requests(block: pa.RecordBatch) -> np.ndarray:
        rows, (languages, *words) = ngrams(block, order, opening=True)
        row_ids = block["row"].to_numpy().view(np.uint64)
        token_counts = np.bincount(rows) - 1
        # The empty n-gram of a text's language counts once for each token.
        empty_ngram_keys = hash_columns([block["language"].to_numpy().view(np.uint32)])
        keys = np.concatenate(
            [
                empty_ngram_keys,
                *(hash_columns([languages, *words[start:]]) for start in range(order)),
            ]
        )
        multipliers = np.concatenate([token_counts, np.ones(order * len(rows), int)])
        rows = np.concatenate([np.arange(len(block)), np.tile(rows, order)])
        found, weights = common.find(keys)
        missing = np.flatnonzero(~found)
        shard_requests = requests.records(
            keys[missing],
            key=keys[missing],
            row=row_ids[rows[missing]],
            times=multipliers[missing],
        )
        partial_sums = np.bincount(rows, weights * multipliers)
        return concat_records(
            [
                shard_requests,
                requests.records(
                    row_ids, row=row_ids, known=partial_sums, tokens=token_counts
                ),
            ]
        )

    return map(
        requests.pack,
        coalesce_record_arrays(map(build_block_requests, iter_blocks(batches))),
    )


def _lookup_shard_weights(
    requests: RecordPacker,
    responses: RecordPacker,
    packed_batches: pa.Table,
    shard: pa.Table,
) -> pa.Table:
    """Return one shard's partial sums per text as packed batches. ``shard`` is empty if its bucket has no n-grams."""
    keys, weights = (b"".join(shard[name].to_pylist()) for name in ("keys", "weights"))
    table = NgramWeightTable(
        np.frombuffer(keys, np.uint64), np.frombuffer(weights, np.int32)
    )
    response_chunks = [responses.records(np.zeros(0, np.uint64))]
    for chunk in requests.unpack(packed_batches.to_batches()):
        chunk["known"] += table.find(chunk["key"])[1] * chunk["times"]
        nonzero = chunk.compress((chunk["known"] != 0) | (chunk["tokens"] > 0))
        response_chunks.append(
            responses.records(
                nonzero["row"],
                row=nonzero["row"],
                weight=nonzero["known"],
                tokens=nonzero["tokens"],
            )
        )
    return pa.Table.from_batches([responses.pack(_sum_by_row(response_chunks))])


def _aggregate_log_perplexities(
    arrivals: Iterator[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    totals = _sum_by_row([_sum_by_row([chunk]) for chunk in arrivals])
    log_perplexity = -WEIGHT_UNIT * totals["weight"] / totals["tokens"]
    yield pa.record_batch(
        {"row": totals["row"].astype(np.int64), "log_perplexity": log_perplexity}
    )


def _sum_by_row(chunks: list[np.ndarray]) -> np.ndarray:
    records = concat_records(chunks)
    return sum_by_hash(records, records["row"], ("weight", "tokens"))
