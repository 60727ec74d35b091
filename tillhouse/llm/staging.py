"""Stage the intermediate results of long jobs in the shared folder and free each step's disk space early."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.workspace import stage, staging_scope

_STAGING_SPARK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def settle(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` with zstd compression and have Spark clean up the upstream shuffle files immediately."""
    conf = rows.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _STAGING_SPARK_CONF}
    try:
        for key, value in _STAGING_SPARK_CONF.items():
            conf.set(key, value)
        return stage(rows)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a staging scope that is cleaned up on exit, yielding a function to stage DataFrames that outlive it."""
    outer_context = copy_context()
    with staging_scope(spark):
        yield partial(outer_context.run, settle)
