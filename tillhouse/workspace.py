"""Working storage in the cluster's shared folder.

Intermediate results reused by several steps are materialized there as Parquet. Unlike cached data,
they survive executor loss, and Spark plans downstream joins using their actual size.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Collection, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Staged files are read in full, so data-skipping statistics would only slow the write.
STAGING_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

_staging_folders: ContextVar[FolderTracker | None] = ContextVar(
    "staged_in_scope", default=None
)
_working_folders: ContextVar[FolderTracker | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return _track_folder(
        f"{get_shared_folder(spark)}/tillhouse/{prefix}-{uuid.uuid4().hex}",
        _working_folders,
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder and return a DataFrame that reads it back."""
    spark = df.sparkSession
    folder = _track_folder(new_folder_path(spark, "staged"), _staging_folders)
    df.write.options(**STAGING_OPTIONS).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def staging_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """On exit, delete only the folders created by :func:`stage` inside the block."""
    return _cleanup_scope(spark, _staging_folders)


def working_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """On exit, delete every :func:`new_folder_path` folder from the block: staged data, new warehouses and extracts."""
    return _cleanup_scope(spark, _working_folders)


class FolderTracker:
    """Tracks the folders created by this run, so that cleanup never deletes any others."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: set[str] = set()

    def note(self, folder: str) -> None:
        """Register a folder as created by this run."""
        self._folders.add(folder)

    def remove(self, keeping: Collection[str] = ()) -> None:
        """Delete all tracked folders except those in ``keeping``."""
        for folder in self._folders.difference(keeping):
            file_system, path = _resolve_hadoop_path(self._spark, folder)
            file_system.delete(path, True)
            self._folders.discard(folder)


@contextmanager
def _cleanup_scope(
    spark: SparkSession, current: ContextVar[FolderTracker | None]
) -> Iterator[None]:
    tracker = FolderTracker(spark)
    token = current.set(tracker)
    try:
        yield
    finally:
        current.reset(token)
        tracker.remove()


def _track_folder(folder: str, current: ContextVar[FolderTracker | None]) -> str:
    if tracker := current.get():
        tracker.note(folder)
    return folder


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists, on any file system that Spark can read."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in ``folder``, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
