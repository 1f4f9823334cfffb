"""Format, write and parse five-line confusion matrix text reports.

::

    n-gram length: 3
         0     1     2
    0: 98 0 103
    1: 0 3081 558
    2: 22 0 191
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    col,
    expr,
    format_string,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from flyleaf.operators.confusion import CELL_COLUMNS, cell_name, run_columns
from flyleaf.settings import LABELS, require_positive
from flyleaf.sources.folders import StoragePath

# Report layout: the block size, a header of predicted classes, and one row per actual class.
_TITLE_FORMAT = "n-gram length: %d"
_COLUMN_HEADER = "     0     1     2"
_ROW_FORMATS = tuple(f"{actual}: %d %d %d" for actual in LABELS)

_N_LINES = 2 + len(_ROW_FORMATS)


def _format_report_lines() -> Column:
    rows = [
        format_string(fmt, *(cell_name(actual, p) for p in LABELS))
        for actual, fmt in zip(LABELS, _ROW_FORMATS)
    ]
    return array(format_string(_TITLE_FORMAT, "block_size"), lit(_COLUMN_HEADER), *rows)


def build_report_lines(matrices: DataFrame) -> DataFrame:
    """Explode each confusion matrix into report rows ``(line_no, line)``. Requires a ``block_size`` column."""
    return matrices.select(
        *run_columns(matrices),
        posexplode(_format_report_lines()).alias("line_no", "line"),
    )


def write_reports(
    matrices: DataFrame,
    folder: str | StoragePath,
    max_files: int = 1,
    folder_per: str | None = None,
) -> None:
    """Write reports to at most ``max_files`` text files, per ``folder_per`` partition if given.

    Each report is written as a single value, so its lines stay contiguous and in order.
    """
    require_positive("max_files", max_files)
    partition_cols = [folder_per] if folder_per else []
    bucket = pmod(xxhash64("block_size"), lit(max_files))
    n_partitions = matrices.sparkSession.sparkContext.defaultParallelism
    df = (
        matrices.repartition(n_partitions, *partition_cols, bucket)
        if partition_cols
        else matrices.coalesce(max_files)
    )
    sorted_df = df.sortWithinPartitions(*partition_cols, "block_size")
    reports = sorted_df.select(
        *partition_cols, array_join(_format_report_lines(), "\n").alias("report")
    )
    reports.write.partitionBy(*partition_cols).text(str(folder))


def add_reports(
    matrices: DataFrame, root: str | StoragePath, key_cols: Sequence[str]
) -> None:
    """Append one report file per confusion matrix under ``root``, partitioned by ``key_cols``.

    With FileOutputCommitter v2, each task commits its own completed files. Visible files are therefore
    always complete, and a later job never publishes uncommitted output left by a failed one.
    """
    reports = matrices.repartition(*key_cols).select(
        *key_cols, array_join(_format_report_lines(), "\n").alias("report")
    )
    writer = reports.write.option(
        "mapreduce.fileoutputcommitter.algorithm.version", "2"
    )
    writer.partitionBy(*key_cols).mode("append").text(str(root))


def parse_reports(files: DataFrame) -> DataFrame:
    """Parse files ``(path, content)`` into confusion matrices ``(path, problem, block_size, ...)``.

    ``problem`` is null for a valid report; otherwise it holds the validation error and the numeric
    columns are null. Tolerates CRLF line endings, blank lines, padding, any column header, and files
    written with one character per line.
    """
    content = col("content")
    is_char_per_line = content.rlike(r"(?s)\A(?:.\n)*+.?\z")
    text = when(
        is_char_per_line, regexp_replace(content, r"(?s)(.)\n", "$1")
    ).otherwise(content)
    lines = array_remove(
        transform(split(text, "\n"), lambda line: btrim(line, lit(" \r"))), ""
    )

    data_lines = expr(
        f"concat_ws('\\n', get(lines, 0), slice(lines, 3, {len(_ROW_FORMATS)}))"
    )
    pattern = (
        r"\A"
        + r"\n".join([_TITLE_FORMAT, *_ROW_FORMATS]).replace("%d", "[0-9]{1,15}")
        + r"\z"
    )
    parse_error = (
        when(content.isNull(), "no content")
        .when(
            size("lines") != _N_LINES,
            format_string(f"%d lines, not {_N_LINES}", size("lines")),
        )
        .when(~data_lines.rlike(pattern), "malformed title or counts")
    )
    numbers = when(
        col("problem").isNull(), regexp_extract_all(data_lines, lit(" ([0-9]+)"))
    )
    columns = [
        f"bigint(numbers[{i}]) AS {name}"
        for i, name in enumerate(["block_size", *CELL_COLUMNS])
    ]
    return (
        files.withColumn("lines", lines)
        .withColumn("problem", parse_error)
        .withColumn("numbers", numbers)
        .selectExpr("path", "problem", *columns)
    )
