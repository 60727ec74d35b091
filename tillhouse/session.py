"""Build a SparkSession with the configuration the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results. Configure cluster size, memory and spark.checkpoint.dir on the cluster.
SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tillhouse", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``extra_conf`` overrides the library defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )
