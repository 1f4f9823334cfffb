"""Path utilities for Hadoop-compatible file systems, and atomic publishing of output folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"


class StoragePath:
    """A file or folder path with the file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str | StoragePath) -> None:
        self.spark = spark
        self.path = str(path)

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        file_system = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return file_system, file_system.makeQualified(path)

    def absolute(self) -> StoragePath:
        """Return the fully qualified path, including the file system scheme."""
        return StoragePath(self.spark, self._resolve()[1].toString())

    def parent(self) -> StoragePath:
        return StoragePath(self.spark, self._resolve()[1].getParent().toString())

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def is_finished(self) -> bool:
        """Return whether this folder contains a ``_SUCCESS`` marker."""
        return (self / SUCCESS_MARKER).exists()

    def last(self, glob: str) -> StoragePath | None:
        """Return the lexicographically last entry in this folder that matches ``glob``, if any."""
        file_system, pattern = (self / glob)._resolve()
        statuses = file_system.globStatus(pattern)
        return (
            self / statuses[len(statuses) - 1].getPath().getName() if statuses else None
        )

    def unread_files(self) -> Iterator[tuple[str, int]]:
        """Yield the path and size of each file in this folder tree or glob that Spark's readers skip.

        Spark skips empty files, as well as files and folders whose names start with ``_`` or ``.``.
        """
        file_system, pattern = self._resolve()
        stack = [(status, False) for status in file_system.globStatus(pattern) or ()]
        while stack:
            status, is_hidden = stack.pop()
            path = status.getPath()
            is_hidden = is_hidden or (
                path.getName().startswith(("_", ".")) and not path.equals(pattern)
            )
            if status.isDirectory():
                stack += [(child, is_hidden) for child in file_system.listStatus(path)]
            elif (
                is_hidden or not status.getLen()
            ) and path.getName() != SUCCESS_MARKER:
                yield path.toString(), status.getLen()

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self} already exists")

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or folder, failing if ``target`` already exists."""
        target.require_absent()
        file_system, source = self._resolve()
        destination = target._resolve()[1]
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(source, destination):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Delete this folder recursively. Use only on folders created by the current job."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def publish_as(self, target: StoragePath) -> None:
        """Add a ``_SUCCESS`` marker if missing and move this folder to ``target``."""
        if not self.is_finished():
            (self / SUCCESS_MARKER).write_text("")
        self.move_to(target)


@contextmanager
def staging_folder(parent: StoragePath) -> Iterator[StoragePath]:
    """Yield a hidden staging path under ``parent`` and delete any remaining contents on exit."""
    staging_root = parent / f".staging-{uuid.uuid4().hex}"
    try:
        yield staging_root / "output"
    finally:
        staging_root.remove()


@contextmanager
def new_output(spark: SparkSession, output: str | StoragePath) -> Iterator[StoragePath]:
    """Yield a staging folder for a job's files and rename it to ``output`` on success.

    Fails fast if ``output`` already exists. A failed job leaves no partial ``output``, so it is
    safe to rerun.
    """
    target = StoragePath(spark, output)
    target.require_absent()
    with staging_folder(target.parent()) as staging_dir:
        yield staging_dir
        staging_dir.publish_as(target)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss.

    It is configured by ``spark.checkpoint.dir``, which may be left unset only in local mode.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir:
        if not current_dir.startswith(
            f"{StoragePath(spark, configured_dir).absolute()}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flyleaf-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
