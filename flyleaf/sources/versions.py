"""Versioned tables with atomic commits, so readers never see partial updates."""

from __future__ import annotations

import json
import uuid
from collections import deque
from typing import Any

from pyspark.sql import SparkSession

from flyleaf.sources.folders import StoragePath

Manifest = dict[str, Any]


class VersionedStore:
    """A folder of immutable Parquet tables, with numbered manifests listing the tables in each version.

    A writer creates new data folders and then commits by adding the next manifest, a single small
    file. Readers see the previous version until the commit, and a failed writer leaves only
    unreferenced folders. Concurrent writers are not supported.

    Old versions remain readable unless ``n_kept`` is set, in which case the writer deletes the folders
    it created once none of its last ``n_kept`` manifests references them.
    """

    def __init__(
        self, spark: SparkSession, root: str | StoragePath, n_kept: int | None = None
    ) -> None:
        self.spark = spark
        self.root = StoragePath(spark, root)
        self._manifests = self.root / "manifests"
        self._own_folders: set[str] = set()
        self._kept: deque[str] = deque(maxlen=n_kept or 0)

    def _manifest_file(self, version: int) -> StoragePath:
        return self._manifests / f"{version:010d}.json"

    def at(self, version: int) -> Manifest:
        """Return the manifest for a version. Its ``version`` key holds the version number."""
        return json.loads(self._manifest_file(version).read_text())

    def latest(self) -> Manifest | None:
        """Return the highest-numbered manifest, if any. Older manifests may have been pruned."""
        latest_path = self._manifests.last("*.json")
        return json.loads(latest_path.read_text()) if latest_path else None

    def require_latest(self) -> Manifest:
        manifest = self.latest()
        if manifest is None:
            raise FileNotFoundError(f"nothing has been saved in {self.root}")
        return manifest

    def new_folder(self) -> str:
        """Return a unique relative path for a new data folder."""
        folder = f"data/{uuid.uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def path(self, folder: str) -> str:
        """Resolve a data folder against the root. Manifests store relative paths so the root can be moved."""
        return str(self.root / folder)

    def commit(self, previous: Manifest | None, **changes: Any) -> Manifest:
        """Commit the version after ``previous``, carrying over any entries not overridden by ``changes``."""
        manifest = {**(previous or {}), **changes, "version": next_version(previous)}
        temp_path = self._manifests / f"{uuid.uuid4().hex}.draft"
        temp_path.write_text(json.dumps(manifest, indent=2))
        temp_path.move_to(self._manifest_file(manifest["version"]))
        if self._kept.maxlen:
            self._expire(manifest)
        return manifest

    def _expire(self, latest_manifest: Manifest) -> None:
        self._kept.append(json.dumps(latest_manifest))
        for folder in [
            name
            for name in self._own_folders
            if not any(name in text for text in self._kept)
        ]:
            (self.root / folder).remove()
            self._own_folders.remove(folder)


def next_version(previous: Manifest | None) -> int:
    """Return the version number after ``previous``. Versions start at 1."""
    return previous["version"] + 1 if previous else 1
