"""Parquet sink tables for streaming jobs, with one folder per micro-batch.

On restart, Spark replays the last uncommitted batch with the same batch ID. The replay overwrites that
batch's folder and reads only earlier batches, so no rows are lost or duplicated. A folder is visible
only once its ``_SUCCESS`` marker exists, so readers never see a partial batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse import workspace
from tillhouse.operators.dedup import keep_latest_per_key
from tillhouse.tables import Table

_BATCH_PARTITION_PREFIX = "batch="


@dataclass(frozen=True)
class AppendTable:
    """An append-only table written in micro-batches."""

    spark: SparkSession
    root: str
    table: Table

    @property
    def folder(self) -> str:
        """The parent folder of the batch partitions."""
        return f"{self.root}/{self.table.name}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting the output of any previous attempt."""
        writer = self.table.writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").parquet(self._batch_folder(batch_id))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._scan(range(self._finished())).drop("batch")

    def _finished(self) -> int:
        """Count the committed batches. Writes are sequential, so only the last batch can be incomplete."""
        names = (
            name
            for name in workspace.list_names(self.spark, self.folder)
            if name.startswith(_BATCH_PARTITION_PREFIX)
        )
        last_batch_id = max(
            (int(name.removeprefix(_BATCH_PARTITION_PREFIX)) for name in names),
            default=0,
        )
        return last_batch_id + workspace.exists(
            self.spark, f"{self._batch_folder(last_batch_id)}/_SUCCESS"
        )

    def _scan(self, batch_ids: range) -> DataFrame:
        table_with_batch = self.table.plus(batch="bigint")
        if not batch_ids:
            return table_with_batch.empty(self.spark)
        reader = self.spark.read.schema(table_with_batch.ddl).option(
            "basePath", self.folder
        )
        return reader.parquet(*map(self._batch_folder, batch_ids))

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.folder}/{_BATCH_PARTITION_PREFIX}{batch_id}"


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A merge-on-read table in which each batch upserts rows by key. Reads return the latest version of each key.

    A batch writes only its changed rows, regardless of table size. Every ``snapshot_every``-th batch writes
    a full snapshot instead, so a read scans at most that many folders. The interval must not change
    for the lifetime of the table.

    Each snapshot expires the batches before the previous snapshot, giving slow readers a full interval to finish.
    Only batches written by this instance are deleted; those from earlier runs are left to storage lifecycle rules.
    """

    keys: Sequence[str]
    snapshot_every: int = 64

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows changed by a batch."""
        if batch_id and batch_id % self.snapshot_every == 0:
            changes = self.table.conform(df).withColumn("batch", lit(batch_id))
            df = self._latest(changes.unionByName(self._versions(batch_id)))
        super().write(df, batch_id)
        self._written.note(self._batch_folder(batch_id))
        previous_snapshot = (batch_id // self.snapshot_every - 1) * self.snapshot_every
        self._written.remove(
            keeping={*map(self._batch_folder, range(previous_snapshot, batch_id + 1))}
        )

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self.before(self._finished())

    def before(self, batch_id: int) -> DataFrame:
        """Read the table as of the start of the given batch. Filters on key columns are pushed down to the scan."""
        return self._latest(self._versions(batch_id))

    @cached_property
    def _written(self) -> workspace.FolderTracker:
        return workspace.FolderTracker(self.spark)

    def _versions(self, batch_id: int) -> DataFrame:
        last_snapshot = (
            max(batch_id - 1, 0) // self.snapshot_every * self.snapshot_every
        )
        return self._scan(range(last_snapshot, batch_id))

    def _latest(self, versions: DataFrame) -> DataFrame:
        return keep_latest_per_key(versions, self.keys, "batch").drop("batch")
