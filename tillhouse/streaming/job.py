"""Shared sources, checkpointing and start/resume logic for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.conf import RuntimeConfig
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillhouse.sources.file_order import with_file_metadata
from tillhouse.tables import Table
from tillhouse.workspace import staging_scope

# These jobs accept arbitrarily late data, so state never expires and is stored on disk instead of on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Changelog checkpointing speeds up commits, but only long-running queries compact the changelogs into snapshots.
POLLING_CONF = {
    **STATE_STORE_CONF,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, oldest first, using the table's schema."""
    return _create_stream_reader(spark, files_per_batch).schema(table.ddl).parquet(path)


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of text files recursively from ``path``, with file metadata columns."""
    return with_file_metadata(_create_stream_reader(spark, files_per_batch).text(path))


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def get_distinct_dates(changes: DataFrame) -> list[str]:
    """Collect a batch's distinct ``full_date`` values. Filtering on them avoids scanning every stored date."""
    return [
        day for (day,) in changes.selectExpr("string(full_date)").distinct().collect()
    ]


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch within the context so that multiple actions do not repeat its state updates."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and output tables in one shared ``folder``.

    Restarting a job with the same folder resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Aggregations emit only the groups updated by each batch."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. Must be idempotent, as a batch may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output tables."""

    def start(
        self, stream: DataFrame, every: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or run until caught up if unset.

        Every batch commits all state store ``partitions``, and their number cannot change after the first start.
        It defaults to the session's shuffle partition count, which may be far too high.
        """
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_and_tidy)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )

        conf = stream.sparkSession.conf
        defaults = POLLING_CONF if every else STATE_STORE_CONF
        settings = {
            name: value
            for name, value in defaults.items()
            if conf.get(name, None) is None
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with _temporary_conf(conf, settings):
            return writer.start()

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> None:
        """Process all currently available data, then stop."""
        self.start(stream, partitions=partitions).awaitTermination()

    def _store_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with staging_scope(self.spark):
            self.store(batch, batch_id)


@contextmanager
def _temporary_conf(conf: RuntimeConfig, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings so that a streaming query copies them at startup."""
    original_settings = {name: conf.get(name, None) for name in settings}
    for name, value in settings.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)
