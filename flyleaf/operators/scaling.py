"""Utilities that keep Spark plans parallel, bounded in size and resilient to executor loss."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from flyleaf.sources.folders import StoragePath, get_checkpoint_dir, staging_folder
from flyleaf.sources.tables import read_parquet_like, write_texts

BROADCAST_SETTING = "spark.flyleaf.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 128 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_ARROW_BYTES = 2 << 20

# Per-row overhead of a broadcast hash table, excluding the values.
ROW_OVERHEAD_BYTES = 64

# Number of buckets that a potentially skewed key or group is split into.
_NUM_SALT_BUCKETS = 256


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def materialize_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and delete its upstream shuffle files without waiting for garbage collection."""
    # Spark reads this setting when the DataFrame is created.
    with _temporary_conf(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        with_cleanup = rows.select("*")
    return materialize(with_cleanup)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each DataFrame created in the ``with`` block once it is stored or collected."""
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        yield


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batches sent to Python to about 2 MB for jobs that run in the ``with`` block.

    The JVM and Python both hold off-heap copies of each batch, which can reach 64 MB by default.
    """
    with _temporary_conf(spark, _ARROW_BYTES_SETTING, str(_SMALL_ARROW_BYTES)):
        yield


def materialize_partitioned(rows: DataFrame, *keys: str) -> DataFrame:
    """Materialize a DataFrame partitioned and sorted by ``keys``, so that later grouping on them needs no shuffle."""
    # A checkpoint preserves partitioning and sort order only if adaptive query execution is disabled.
    with _temporary_conf(rows.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return materialize(
            repartition_for_compute(rows, *keys).sortWithinPartitions(*keys)
        )


@contextmanager
def temporary_table(texts: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Stage a corpus-sized DataFrame in shared storage for the duration of the ``with`` block.

    Unlike a checkpoint, the table supports column and partition pruning, and is deleted immediately
    on exit. Anything derived from it must be materialized inside the block.
    """
    spark = texts.sparkSession
    with staging_folder(StoragePath(spark, get_checkpoint_dir(spark))) as staging_dir:
        write_texts(texts, staging_dir, *partition_by)
        yield read_parquet_like(texts, staging_dir)


def broadcast_bytes(table: DataFrame) -> int:
    """Estimate a table's broadcast size in bytes. Nested values are measured by their JSON length."""

    def column_size_expr(name: str, dtype: str) -> str:
        if dtype in ("string", "binary"):
            return f"zeroifnull(octet_length(`{name}`))"
        return f"zeroifnull(octet_length(to_json(`{name}`)))" if "<" in dtype else "8"

    size_exprs = [column_size_expr(*column) for column in table.dtypes]
    ((size_bytes,),) = table.selectExpr(
        f"sum({ROW_OVERHEAD_BYTES} + 2L * ({' + '.join(size_exprs)}))"
    ).collect()
    return size_bytes or 0


def _fits_broadcast(table: DataFrame, measured_bytes: int | None) -> bool:
    size_bytes = broadcast_bytes(table) if measured_bytes is None else measured_bytes
    return size_bytes <= get_max_broadcast_bytes(table.sparkSession)


def broadcast_if_small(
    table: DataFrame, measured_bytes: int | None = None
) -> DataFrame:
    """Add a broadcast hint if the table fits the size limit; a larger table falls back to a shuffle join.

    Measuring up front, instead of relying on adaptive query execution, avoids shuffling entire books
    on the other side of the join.
    """
    return broadcast(table) if _fits_broadcast(table, measured_bytes) else table


def salt(*columns: str) -> Column:
    """Return a deterministic salt that spreads the rows of one key across buckets by hashing ``columns``."""
    return pmod(xxhash64(*columns), lit(_NUM_SALT_BUCKETS))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    measured_bytes: int | None = None,
) -> DataFrame:
    """Left-join ``rows``, whose join keys may be skewed, to a lookup table with one row per key.

    The table is measured, and broadcast if it fits the size limit. Otherwise the join is salted.
    """
    if _fits_broadcast(table, measured_bytes):
        return rows.join(broadcast(table), list(keys), "left")
    return salted_lookup_join(rows, table, keys, [salt_by])


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Run a salted ``lookup_join`` against a table of any size. This reads ``rows`` twice.

    Each lookup row is replicated only for the salts that occur with its key, so a hot key is spread
    across many tasks while a rare key is not replicated.
    """
    salted = rows.withColumn("_salt", salt(*salt_by))
    replicated = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def repartition_if_small(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores if it would leave most of them idle. Large inputs are unchanged."""
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    n_active_partitions = scan.rdd.getNumPartitions()
    if n_cores // 2 < n_active_partitions <= 4 * n_cores:
        # A file with one huge row group has many splits, but only one is non-empty. This check reads no columns.
        n_active_partitions = scan.select(spark_partition_id()).distinct().count()
    return (
        scan.repartition(n_cores, *keys)
        if n_active_partitions <= n_cores // 2
        else scan
    )


def repartition_for_compute(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition small but compute-heavy rows with an explicit partition count, which prevents coalescing."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n_partitions, *keys)


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter rows while preventing predicate pushdown.

    Catalyst pushes an ordinary filter towards the scan and inlines every expression that it depends
    on. For a condition on a whole book, that would repeat the most expensive step of the job.
    """
    pushdown_barrier = explode(when(condition, array(lit(True))))
    return rows.select("*", pushdown_barrier.alias("_kept")).drop("_kept")


def build_parameter_grid(spark: SparkSession, **values: Sequence[int]) -> DataFrame:
    """Return one row for each combination of the given integer parameter values."""
    struct_exprs = ", ".join(
        f"struct({', '.join(map(str, row))})" for row in product(*values.values())
    )
    return spark.sql(f"SELECT inline(array({struct_exprs})) AS ({', '.join(values)})")


def top_n_per_group(
    rows: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column],
    tiebreaker: str,
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1 in ``place``.

    Ties in ``order_by`` are broken by the unique column ``tiebreaker``, ascending. Each group is first
    salted and reduced to the top rows per bucket, so the final window sees a bounded number of rows per group.
    """
    for partition_keys in ([*group_keys, salt(tiebreaker)], group_keys):
        rank = row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by, tiebreaker)
        )
        rows = rows.withColumn("place", rank).filter(col("place") <= limit)
    return rows
