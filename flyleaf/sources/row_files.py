"""A sink that writes each row to a separate file, byte for byte.

Spark's text writer appends a newline to every row and generates its own file names, so tasks write
these files with PyArrow instead. PyArrow supports local and mounted folders, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    regexp_replace,
    sha2,
    substring,
    substring_index,
)

from flyleaf.sources.folders import StoragePath, staging_folder

_FOLDER_DIGITS = 3
_NAME_DIGITS = 32
_STEM_LENGTH = 64


def build_safe_file_name(path: Column, suffix: str = ".txt") -> Column:
    """Build a sanitized relative file name from ``path``: ``<folder>/<digest>-<stem><suffix>``.

    The digest covers the full path, so paths that differ only in case or special characters get
    distinct names on any file system. Its prefix shards the files across 4,096 folders.
    """
    digest = sha2(path, 256)
    raw_stem = regexp_replace(
        substring_index(path, "/", -1), rf"{re.escape(suffix)}\z", ""
    )
    stem = regexp_replace(substring(raw_stem, 1, _STEM_LENGTH), r"[^\w-]", "_")
    folder, name = (
        substring(digest, 1, n_digits) for n_digits in (_FOLDER_DIGITS, _NAME_DIGITS)
    )
    return format_string("%s/%s-%s%s", folder, name, stem, lit(suffix))


def write_files(
    df: DataFrame, folder: str | StoragePath, index: str | None = None
) -> int:
    """Write each row's ``content`` to its unique relative path ``file`` and return the number of files.

    Strings are encoded as UTF-8. Tasks write each file to a staging folder and then move it into place, so
    visible files are always complete and retried or speculative tasks only overwrite them with identical content.

    No file is written where ``file`` is null. If ``index`` is given, the same pass writes all rows, without
    ``content``, to a Parquet table of that name inside ``folder``.
    """
    target = StoragePath(df.sparkSession, folder).absolute()
    with staging_folder(target) as staging_dir:
        locations = str(target), str(staging_dir)

        def write_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            (file_system, root), (_, temp_dir) = map(open_file_system, locations)
            file_system.create_dir(temp_dir)
            for batch in batches:
                for name, content in zip(batch["file"].to_pylist(), batch["content"]):
                    if name is None:
                        continue
                    if {"", ".", ".."} & set(name.split("/")):
                        raise ValueError(
                            f"{name!r} does not name a file inside the folder"
                        )
                    temp_path = f"{temp_dir}/{uuid.uuid4().hex}"
                    final_path = f"{root}/{name}"
                    with file_system.open_output_stream(temp_path) as file:
                        file.write(content.as_buffer())
                    file_system.create_dir(final_path.rpartition("/")[0])
                    file_system.move(temp_path, final_path)
                yield batch.drop_columns("content")

        def open_file_system(location: str) -> tuple[fs.FileSystem, str]:
            # Hadoop paths are not URL-encoded, so only the scheme and host can be parsed as a URI.
            scheme, host, path = re.fullmatch(
                r"(?s)([^:]+):(?://([^/]*))?(/.*)", location
            ).groups("")
            file_system, base_path = fs.FileSystem.from_uri(
                f"{scheme.replace('s3a', 's3')}://{host}/"
            )
            return file_system, base_path.rstrip("/") + path

        metadata = df.drop("content") if index else df.select("file")
        observation = Observation()
        written = df.select(
            *metadata.columns, col("content").cast("binary")
        ).mapInArrow(write_batches, metadata.schema)
        if not index:
            return written.agg(count("file")).first()[0]
        written.observe(observation, count("file").alias("n_files")).write.parquet(
            str(target / index)
        )
        return observation.get["n_files"]
