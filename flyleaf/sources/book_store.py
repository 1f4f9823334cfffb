"""Merge-on-read tables with one current row per path, updated by upserting deliveries.

To avoid rewriting the corpus when only a few books change, a merge appends only the deliveries
that are newer than the stored rows. Each records the version of the row it supersedes, and readers
filter out superseded rows. Withdrawals are stored as tombstones, so an older, late-arriving
delivery cannot restore a deleted file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from flyleaf.operators.scaling import (
    get_max_broadcast_bytes,
    broadcast_bytes,
    broadcast_if_small,
)
from flyleaf.operators.sections import strip_books
from flyleaf.settings import DEFAULT_ARCHIVE, Archive
from flyleaf.sources.folders import StoragePath
from flyleaf.sources.tables import BOOK_FILES, write_texts
from flyleaf.sources.versions import Manifest, VersionedStore, next_version

_CHANGE_SCHEMA = (
    "path string, modified_at timestamp_ntz, delivery_id bigint, withdrawn boolean, "
    "outcome string, version int, replaces int"
)
_NO_CHANGES = {"changes": [], "key_bytes": 0}


def _cast_version_columns(df: DataFrame) -> DataFrame:
    """Cast the version ordering columns to match the read schema."""
    types = {"modified_at": "timestamp_ntz", "delivery_id": "bigint"}
    return df.withColumns(
        {name: col(name).cast(types[name]) for name in df.columns if name in types}
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per path by ``modified_at``, breaking ties by highest ``delivery_id``.

    Partial aggregation deduplicates within each task before the shuffle, so skewed paths are safe.
    """
    delivery = struct(*(name for name in deliveries.columns if name != "path"))
    latest = max_by(delivery, struct("modified_at", "delivery_id")).alias("latest")
    return deliveries.groupBy("path").agg(latest).select("path", "latest.*")


class BookStore:
    """Base class implementing the merge logic. Subclasses define the payload stored for each delivery."""

    payload_schema: str

    def __init__(self, spark: SparkSession, root: str | StoragePath) -> None:
        self.spark = spark
        self._versions = VersionedStore(spark, root)

    def _payload(self, updates: DataFrame) -> DataFrame:
        """Derive the payload columns from the deliveries being applied."""
        return updates

    def _read_changes(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{_CHANGE_SCHEMA}, {self.payload_schema}")
        return reader.parquet(*map(self._versions.path, folders))

    def _key_bytes(self, folder: str) -> int:
        """Return the broadcast size of a folder's keys. Manifests store the total so readers need not compute it."""
        return broadcast_bytes(self._read_changes([folder]).select("path", "version"))

    def _latest_rows(self, manifest: Manifest | None) -> DataFrame:
        """Return the latest row for each path, including tombstones."""
        folders = manifest["changes"] if manifest else []
        rows = changes = self._read_changes(folders)
        has_base = bool(manifest and manifest.get("base"))
        if has_base:
            base_path = (
                manifest["base"]
                if manifest["base_is_linked"]
                else self._versions.path(manifest["base"])
            )
            base_rows = BOOK_FILES.read(self.spark, base_path).selectExpr(
                "*", "false AS withdrawn", "'kept' AS outcome", "1 AS version"
            )
            rows = changes.unionByName(base_rows, allowMissingColumns=True)
        if len(folders) + has_base < 2:
            return rows
        superseded = changes.filter("replaces IS NOT NULL").selectExpr(
            "path", "replaces AS version"
        )
        return rows.join(
            broadcast_if_small(superseded, manifest["key_bytes"]),
            superseded.columns,
            "left_anti",
        )

    def version(self) -> int:
        """Return the latest version number."""
        return self._versions.require_latest()["version"]

    def n_change_folders(self) -> int:
        """Return the number of change folders that a read must scan."""
        return len((self._versions.latest() or _NO_CHANGES)["changes"])

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at ``version`` (the latest by default), excluding withdrawn files.

        ``outcome`` is ``kept`` for a row from the base corpus, ``replaced`` for a delivery whose
        path is in the base corpus, and ``added`` otherwise.
        """
        manifest = (
            self._versions.latest() if version is None else self._versions.at(version)
        )
        return (
            self._latest_rows(manifest)
            .filter("NOT withdrawn")
            .drop("withdrawn", "version", "replaces")
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Apply deliveries as upserts and deletes, ignoring duplicate and stale ones.

        When ``modified_at`` is tied, a delivery takes precedence over a base corpus row. Only the
        key and metadata columns of the stored table are read.
        """
        manifest = self._versions.latest()
        existing = self._latest_rows(manifest).selectExpr(
            "path",
            "struct(modified_at, delivery_id) AS stored_age",
            "outcome AS stored_outcome",
            "version AS replaces",
        )
        updates = (
            get_latest_deliveries(_cast_version_columns(deliveries))
            .join(existing, "path", "left")
            .filter("replaces IS NULL OR struct(modified_at, delivery_id) > stored_age")
            .selectExpr(
                "* EXCEPT (stored_age, stored_outcome)",
                "IF(stored_outcome != 'added', 'replaced', 'added') AS outcome",
                f"{next_version(manifest)} AS version",
            )
        )
        folder = self._versions.new_folder()
        columns = self._read_changes([]).columns
        write_texts(
            self._payload(updates).select(*columns), self._versions.path(folder)
        )
        if key_bytes := self._key_bytes(folder):
            previous = manifest or _NO_CHANGES
            self._versions.commit(
                manifest,
                changes=[*previous["changes"], folder],
                key_bytes=previous["key_bytes"] + key_bytes,
            )

    def compact(self) -> None:
        """Rewrite the table into a single folder so reads no longer need to filter out superseded rows."""
        manifest = self._versions.require_latest()
        folder = self._versions.new_folder()
        rows = self._latest_rows(manifest).withColumn("replaces", lit(None).cast("int"))
        write_texts(rows, self._versions.path(folder))
        self._versions.commit(manifest, base=None, changes=[folder], key_bytes=0)


class CorpusStore(BookStore):
    """Store for the archive's raw books."""

    payload_schema = "shelf string, text string"

    @classmethod
    def create(cls, books: DataFrame, root: str | StoragePath) -> CorpusStore:
        """Create a corpus from a copy of the rows ``(path, shelf, modified_at, text)``."""
        store = cls._new(books.sparkSession, root)
        folder = store._versions.new_folder()
        write_texts(_cast_version_columns(books), store._versions.path(folder))
        store._versions.commit(None, base=folder, base_is_linked=False, **_NO_CHANGES)
        return store

    @classmethod
    def link(
        cls, spark: SparkSession, table_path: str, root: str | StoragePath
    ) -> CorpusStore:
        """Create a corpus that references an existing books table as its read-only base."""
        store = cls._new(spark, root)
        base_path = str(StoragePath(spark, table_path).absolute())
        store._versions.commit(None, base=base_path, base_is_linked=True, **_NO_CHANGES)
        return store

    @classmethod
    def _new(cls, spark: SparkSession, root: str | StoragePath) -> CorpusStore:
        store = cls(spark, root)
        if store._versions.latest():
            raise FileExistsError(f"{root} already holds a corpus")
        return store

    def merge(self, deliveries: DataFrame) -> None:
        """Merge deliveries. The corpus must already exist, so a mistyped path cannot silently create one."""
        self._versions.require_latest()
        super().merge(deliveries)

    def changes(self, since: int, until: int) -> DataFrame:
        """Return the changes between two versions as ``(path, text, sign)``: -1 for removed texts, 1 for added."""
        manifest = self._versions.at(until)
        # Rows are only superseded by later versions, so changes between consecutive versions need no anti join.
        rows = (
            self._read_changes(manifest["changes"])
            if until == since + 1
            else self._latest_rows(manifest)
        )
        changed = rows.filter(f"version > {since}")
        # ``key_bytes`` covers every changed path only until the first compaction.
        can_broadcast = manifest["base"] and manifest[
            "key_bytes"
        ] <= get_max_broadcast_bytes(self.spark)
        paths = broadcast_if_small(
            changed.select("path"), manifest["key_bytes"] if can_broadcast else None
        )
        removed = (
            self.read(since)
            .join(paths, "path", "left_semi")
            .selectExpr("path", "text", "-1 AS sign")
        )
        return removed.unionByName(
            changed.filter("NOT withdrawn").selectExpr("path", "text", "1 AS sign")
        )


class StoryStore(BookStore):
    """Store for each delivered book's status and stripped body. Only applied deliveries are stripped."""

    payload_schema = "status string, body string"

    def __init__(
        self,
        spark: SparkSession,
        root: str | StoragePath,
        archive: Archive = DEFAULT_ARCHIVE,
    ) -> None:
        super().__init__(spark, root)
        self._archive = archive

    def _payload(self, updates: DataFrame) -> DataFrame:
        return strip_books(updates, self._archive)
