"""Shared micro-batch utilities for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flyleaf.sources.folders import StoragePath, new_output

# Readers of a stream's table must finish within this many micro-batches, before their version expires.
MAX_RETAINED_VERSIONS = 8


def start(
    stream: DataFrame,
    root: StoragePath,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, checkpointing to ``<root>/checkpoint``.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs indefinitely; otherwise it stops
    after processing all available data. On restart, Spark replays an interrupted batch with the same
    batch ID and rows, so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", str(root / "checkpoint")
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


class BatchTable:
    """An append-only Parquet table with one ``batch=<id>`` partition per micro-batch, each written at most once."""

    def __init__(self, folder: StoragePath, schema: str) -> None:
        self._folder = folder
        self._schema = schema

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless it has already been committed."""
        target = self._folder / f"batch={batch_id}"
        if not target.is_finished():
            with new_output(target.spark, target) as staging_dir:
                df.write.parquet(str(staging_dir))

    def read(self) -> DataFrame:
        return read_parquet_or_empty(self._folder, self._schema).drop("batch")


def read_parquet_or_empty(folder: StoragePath, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    return folder.spark.read.schema(schema).parquet(
        *([str(folder)] if folder.exists() else [])
    )
