"""Shuffle large numbers of small records as compressed batches instead of individual rows.

Each task packs a block of records into one batch per destination, and Spark shuffles the packed batches. When
there are so many buckets that each batch would hold only a few records, the shuffle runs in multiple hops, each
splitting the batches at most ``fan_out`` ways: two hops reach 65,536 buckets and three reach 16 million.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tillhouse.llm.arrays import group_by_hash, find_runs, slice_by_weight

PACKED_BATCH_SCHEMA = "route long, size long, fields array<binary>"
_PACKED_BATCH_ARROW_SCHEMA = pa.schema(
    {"route": pa.int64(), "size": pa.int64(), "fields": pa.list_(pa.binary())}
)
# Records are packed and unpacked about this many bytes at a time.
_UNPACKED_BYTES = 2**24


def bucket_count(spark: SparkSession, load: float, capacity: int) -> int:
    """Return a bucket count that keeps an evenly distributed load within ``capacity`` per bucket and uses all cores."""
    return max(math.ceil(load / capacity), spark.sparkContext.defaultParallelism)


def coalesce_record_arrays(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Coalesce small record arrays into arrays large enough to pack efficiently."""
    buffer: list[np.ndarray] = []
    buffered_bytes = 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= _UNPACKED_BYTES:
            combined = concat_records(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffered_bytes:
        yield concat_records(buffer)


def concat_records(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes, which is faster than copying field by field."""
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )


def sum_by_hash(
    records: np.ndarray, hashes: np.ndarray, sum_fields: Iterable[str]
) -> np.ndarray:
    """Return one record per distinct hash, summing the fields in ``sum_fields``."""
    order, starts, _ = group_by_hash(hashes)
    aggregated = records.take(order[starts])
    for name in sum_fields:
        aggregated[name] = np.add.reduceat(records[name][order], starts)
    return aggregated


@dataclass(frozen=True)
class RecordPacker:
    """Hash-partition NumPy records into buckets and pack them. Use unsigned ``fields`` for hashes and text."""

    fields: tuple[tuple, ...]
    buckets: int
    fan_out: int = 256

    def records(self, hashes: np.ndarray, **values: np.ndarray | int) -> np.ndarray:
        """Build records from ``values``, assigning buckets by 64-bit hash. Unspecified fields are zero."""
        records = np.zeros(len(hashes), self._type())
        records["bucket"] = (hashes & np.uint64(2**32 - 1)) * np.uint64(
            self.buckets
        ) >> 32
        for name, value in values.items():
            records[name] = value
        return records

    def pack(self, records: np.ndarray, hop: int = 0) -> pa.RecordBatch:
        """Pack records into ``PACKED_BATCH_SCHEMA`` rows, compressed per field and keeping their order in each row."""
        routes = records["bucket"] // self._strides()[hop]
        order = np.argsort(routes.astype(np.uint16), kind="stable")
        sorted_records = records.take(order)
        routes = routes[order]
        codec = pa.Codec("zstd", 1)
        starts, sizes = find_runs(routes)
        compressed_fields = [
            [
                codec.compress(_byte_shuffle_view(chunk[name]).tobytes(), asbytes=True)
                for name in records.dtype.names
            ]
            for chunk in np.split(sorted_records, starts)[1:]
        ]
        return pa.record_batch(
            [routes[starts].astype(np.int64), sizes, compressed_fields],
            schema=_PACKED_BATCH_ARROW_SCHEMA,
        )

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Unpack ``PACKED_BATCH_SCHEMA`` rows into record arrays of bounded size."""
        record_dtype = self._type()
        codec = pa.Codec("zstd")
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for rows in slice_by_weight(sizes * record_dtype.itemsize, _UNPACKED_BYTES):
                records = np.empty(sizes[rows].sum(), record_dtype)
                for chunk, fields in zip(
                    np.split(records, np.cumsum(sizes[rows])),
                    batch["fields"][rows].to_pylist(),
                ):
                    for name, compressed in zip(record_dtype.names, fields):
                        target = _byte_shuffle_view(chunk[name])
                        target[:] = np.ndarray(
                            target.shape,
                            target.dtype,
                            codec.decompress(compressed, target.nbytes),
                        )
                yield records

    def by_bucket(self, packed_batches: DataFrame) -> GroupedData:
        """Group packed batches so each group holds all records of one bucket, with ``route`` as the bucket id."""
        for hop, stride in enumerate(self._strides()[:-1], 1):
            packed_batches = self._forwarded(packed_batches, hop, stride)
        return packed_batches.groupBy("route")

    def reduced(
        self,
        packed_batches: DataFrame,
        reducer: Callable[[Iterator[np.ndarray]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``reducer`` to each bucket, passing its records as an iterator of chunks."""

        def reduce_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return reducer(self.unpack(batches))

        return self.by_bucket(packed_batches).applyInArrow(reduce_bucket, schema)

    def _forwarded(self, packed_batches: DataFrame, hop: int, stride: int) -> DataFrame:
        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (self.pack(records, hop) for records in self.unpack(batches))

        # Each route covers ``stride`` buckets, so salt it into that many groups.
        salted = packed_batches.withColumn(
            "salt", pmod(xxhash64("fields"), lit(stride))
        )
        return salted.groupBy("route", "salt").applyInArrow(repack, PACKED_BATCH_SCHEMA)

    def _strides(self) -> list[int]:
        """Return the number of buckets per route at each hop."""
        strides = [self.buckets]
        while len(strides) == 1 or strides[-1] > 1:
            strides.append(math.ceil(strides[-1] / self.fan_out))
        return strides[1:]

    def _type(self) -> np.dtype:
        return np.dtype([*self.fields, ("bucket", "u4")], align=True)


def _byte_shuffle_view(values: np.ndarray) -> np.ndarray:
    """Return a view of signed integers grouped by byte position for better compression. Other types are unchanged."""
    return values[:, None].view(np.uint8).T if values.dtype.kind == "i" else values
