"""Readers that load whole text files, one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from flyleaf.sources.folders import StoragePath
from flyleaf.sources.tables import BOOK_FILES, Table


def read_text_files(spark: SparkSession, folder_or_glob: str) -> DataFrame:
    """Read one row ``(path, n_bytes, text)`` per non-empty UTF-8 file in a folder tree or glob.

    Line endings, byte order marks and control characters are preserved. Only invalid UTF-8
    sequences are changed, to U+FFFD. As usual in Spark, names starting with ``_`` or ``.`` are
    treated as hidden and skipped.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder_or_glob)
    )
    text = make_valid_utf8(col("content").cast("string"))
    return files.select("path", col("length").alias("n_bytes"), text.alias("text"))


def read_files(
    spark: SparkSession,
    source: str,
    table: Table = BOOK_FILES,
    source_format: str | None = None,
) -> DataFrame:
    """Read the path and content of each file, from either a Parquet ``table`` or raw text files.

    If ``source_format`` is omitted, a source ending in ``.parquet`` is read as a table. Files that
    Spark skips still get a row so that jobs can report them as rejected: empty files have empty
    content, and non-empty hidden files have null content.
    """
    if source_format is None:
        source_format = "parquet" if source.rstrip("/").endswith(".parquet") else "text"
    content_col = "text" if table is BOOK_FILES else "content"
    if source_format == "parquet":
        return table.read(spark, source).select("path", content_col)
    files = read_text_files(spark, source).select(
        "path", col("text").alias(content_col)
    )
    skipped = [
        (path, None if n_bytes else "")
        for path, n_bytes in StoragePath(spark, source).unread_files()
    ]
    return (
        files.union(spark.createDataFrame(skipped, "path string, content string"))
        if skipped
        else files
    )
