"""Streaming aggregation of the prediction log into hourly confusion counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from flyleaf.operators.prediction_log import (
    MASK_COLUMNS,
    SECTION_KEYS,
    pack_predictions,
    unpack_counts,
)
from flyleaf.operators.scaling import broadcast_if_small, materialize
from flyleaf.sources.folders import StoragePath
from flyleaf.sources.versions import Manifest, VersionedStore
from flyleaf.streaming import batches

_HOUR_COLUMNS = ("scored_date", "scored_hour")
_CELL_KEY_COLUMNS = (*_HOUR_COLUMNS, "block_size", "actual", "predicted")
_COUNTS_SCHEMA = "scored_date date, scored_hour int, block_size int, actual int, predicted int, n_blocks bigint"
_SEEN_SCHEMA = (
    "scored_date date, scored_hour int, run_id bigint, block_size int, book_id bigint, actual int, "
    f"word bigint, {', '.join(f'{mask} bigint' for mask in MASK_COLUMNS)}"
)
_WEEK_EXPR = "string(zeroifnull(unix_date(scored_date)) div 7) AS week"


class HourlyConfusionStream:
    """Count distinct scored blocks per hour, block size and confusion matrix cell.

    Rows and their duplicates can arrive arbitrarily late, so no watermark could safely evict them
    from a state store. Deduplication state is kept on disk instead, as bitmasks partitioned by week.
    A duplicate has the same timestamp as its original, so a batch reads only the weeks it affects.
    A week's parts are compacted once there are ``max_parts``, and a running stream deletes the
    folders it wrote once its last ``n_kept`` versions no longer reference them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_parts: int = 32,
        n_kept: int = batches.MAX_RETAINED_VERSIONS,
    ) -> None:
        self._root = StoragePath(spark, root)
        self._versions = VersionedStore(spark, self._root / "counts", n_kept)
        self._max_parts = max_parts

    def _counts(self, manifest: Manifest | None) -> DataFrame:
        paths = [self._versions.path(manifest["counts"])] if manifest else []
        return self._root.spark.read.schema(_COUNTS_SCHEMA).parquet(*paths)

    def _masks(self, parts_by_week: dict[str, list[str]]) -> DataFrame:
        paths = [
            self._versions.path(f"{part}/week={week}")
            for week, parts in parts_by_week.items()
            for part in parts
        ]
        return self._root.spark.read.schema(_SEEN_SCHEMA).parquet(*paths)

    def _without_repeats(
        self, batch_masks: DataFrame, seen_masks: DataFrame
    ) -> DataFrame:
        """Deduplicate by clearing bits set in earlier batches. Only the sections in this batch are shuffled."""
        prior_masks = seen_masks.join(
            broadcast_if_small(batch_masks.select(*SECTION_KEYS).distinct()),
            list(SECTION_KEYS),
            "left_semi",
        )
        combined = batch_masks.withColumn("is_old", lit(False)).unionByName(
            prior_masks.withColumn("is_old", lit(True))
        )
        new_bit_exprs = [
            f"bit_or({mask}) & ~bit_or(IF(is_old, {mask}, 0)) AS {mask}"
            for mask in MASK_COLUMNS
        ]
        return combined.groupBy(*_HOUR_COLUMNS, *SECTION_KEYS, "word").agg(
            *map(expr, new_bit_exprs)
        )

    def _remember(
        self, batch_masks: DataFrame, affected_weeks: dict[str, list[str]]
    ) -> dict[str, list[str]]:
        """Write a batch's masks, compact weeks that reached ``max_parts``, and return each affected week's parts."""
        weeks_to_compact = {
            week: parts
            for week, parts in affected_weeks.items()
            if len(parts) >= self._max_parts
        }
        masks = batch_masks.unionByName(self._masks(weeks_to_compact)).selectExpr(
            "*", _WEEK_EXPR
        )
        folder = self._versions.new_folder()
        masks.hint("rebalance", "week").write.partitionBy("week").parquet(
            self._versions.path(folder)
        )
        return {
            week: [folder] if week in weeks_to_compact else [*parts, folder]
            for week, parts in affected_weeks.items()
        }

    def apply(self, prediction_log: DataFrame, batch_id: int) -> None:
        """Add one micro-batch to the hourly counts, unless it was already committed."""
        manifest = self._versions.latest()
        if manifest and manifest["batch_id"] >= batch_id:
            return
        log_with_hour = prediction_log.selectExpr(
            "*", "to_date(scored_at) AS scored_date", "hour(scored_at) AS scored_hour"
        )
        batch_masks = materialize(pack_predictions(log_with_hour, *_HOUR_COLUMNS))
        parts_by_week = manifest["seen"] if manifest else {}
        affected_weeks = {
            week: parts_by_week.get(week, [])
            for (week,) in batch_masks.selectExpr(_WEEK_EXPR).distinct().collect()
        }

        new_masks = (
            self._without_repeats(batch_masks, self._masks(affected_weeks))
            if manifest
            else batch_masks
        )
        new_counts = unpack_counts(new_masks).select(*_CELL_KEY_COLUMNS, "n_blocks")
        grouped_counts = new_counts.unionByName(self._counts(manifest)).groupBy(
            *_CELL_KEY_COLUMNS
        )
        folder = self._versions.new_folder()
        grouped_counts.agg(F.sum("n_blocks").alias("n_blocks")).write.parquet(
            self._versions.path(folder)
        )
        self._versions.commit(
            manifest,
            counts=folder,
            seen=parts_by_week | self._remember(batch_masks, affected_weeks),
            batch_id=batch_id,
        )

    def start(
        self, prediction_log: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. Without a ``trigger_interval``, it processes the available data and stops."""
        return batches.start(prediction_log, self._root, self.apply, trigger_interval)

    def read(self) -> DataFrame:
        """Return ``(scored_date, scored_hour, block_size, actual, predicted, n_blocks)`` as of the last commit."""
        return self._counts(self._versions.latest())
