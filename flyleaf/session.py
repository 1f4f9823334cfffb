"""SparkSession setup for the CLI. Library functions accept any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job does not need an isolated class loader, and generated code compiles faster without one.
    "spark.sql.artifact.isolation.enabled": "false",
    # Each row holds an entire book, so the default batch of 4,096 rows could use gigabytes per task.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def build_session(
    app_name: str, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Set the master, memory and shuffle partitions via ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**_DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()
