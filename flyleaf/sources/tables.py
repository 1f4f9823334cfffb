"""The archive's Parquet tables, with explicit schemas for batch and streaming reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flyleaf.sources.folders import StoragePath

# Book texts are rarely duplicated, so dictionary encoding does not help. They are also large enough
# that the writer must check the page size much more often than the default of every 100 rows.
_LONG_TEXT_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "4",
    "parquet.page.size.row.check.max": "256",
}


@dataclass(frozen=True)
class Table:
    """The name and schema of an input table."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read this table from a Parquet file, folder or glob."""
        return spark.read.schema(self.schema).parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from ``<data_dir>/<name>.parquet``."""
        return self.read(spark, self.path_in(data_dir))

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a folder of incoming Parquet files, or a single file, as a stream."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if StoragePath(spark, path).is_file():
            # The streaming file source only accepts folders and globs, so wrap the file name in a glob.
            folder, separator, name = path.rpartition("/")
            path = f"{folder}{separator}{{{name}}}"
        return reader.parquet(path)


BOOK_FILES = Table(
    "book_files", "path string, shelf string, modified_at timestamp_ntz, text string"
)
BOOK_DELIVERIES = Table(
    "book_deliveries",
    "delivery_id bigint, path string, shelf string, modified_at timestamp_ntz, "
    "received_at timestamp_ntz, withdrawn boolean, text string",
)
HOLDOUT_KEYS = Table("holdout_keys", "doc_key string, listed_at timestamp_ntz")
PASSAGES = Table(
    "passages", "passage_id bigint, book_id bigint, label int, text string"
)
BLOCK_PREDICTIONS = Table(
    "block_predictions",
    "run_id bigint, block_size int, book_id bigint, actual int, block_idx bigint, "
    "predicted int, scored_at timestamp_ntz",
)
RUN_REPORTS = Table("run_reports", "path string, content string")
LENGTH_DUMPS = Table("length_dumps", "path string, content string")
RUN_REQUESTS = Table(
    "run_requests",
    "request_id bigint, input_glob string, output_dir string, num_output_files string, "
    "block_size string",
)
STOP_WORDS = Table("stop_words", "word string")


def read_parquet_like(
    reference_df: DataFrame, *folders: str | StoragePath
) -> DataFrame:
    """Read Parquet folders using the schema of ``reference_df``."""
    return reference_df.sparkSession.read.schema(reference_df.schema).parquet(
        *map(str, folders)
    )


def write_texts(rows: DataFrame, folder: str | StoragePath, *partition_by: str) -> None:
    """Write a Parquet table with options tuned for rows that contain entire books or sections."""
    writer = rows.write.options(**_LONG_TEXT_OPTIONS).partitionBy(*partition_by)
    writer.parquet(str(folder))
