"""Maintain a table of boilerplate-stripped stories as book files are added, updated and withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flyleaf.settings import DEFAULT_ARCHIVE, Archive
from flyleaf.sources.book_store import StoryStore
from flyleaf.sources.folders import StoragePath
from flyleaf.streaming import batches


class StoryStream:
    """Merge a stream of book deliveries into the story table.

    The stored table is the only state, and a merge ignores deliveries that are not newer than the
    stored row, so late, duplicate and out-of-order deliveries are all safe. Each batch adds a
    folder, and the table is compacted once it has ``max_folders``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        archive: Archive = DEFAULT_ARCHIVE,
        max_folders: int = 1000,
    ) -> None:
        self._max_folders = max_folders
        self._root = StoragePath(spark, root)
        self.store = StoryStore(spark, self._root / "stories", archive)

    def apply(self, deliveries: DataFrame, _batch_id: int) -> None:
        """Merge one micro-batch of deliveries and compact the table if needed."""
        self.store.merge(deliveries)
        if self.store.n_change_folders() >= self._max_folders:
            self.store.compact()

    def start(
        self, deliveries: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. Without a ``trigger_interval``, it processes the available data and stops."""
        return batches.start(
            deliveries.drop("shelf", "received_at"),
            self._root,
            self.apply,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return ``(path, delivery_id, status, body)`` for every file that has not been withdrawn."""
        return self.store.read().select("path", "delivery_id", "status", "body")
