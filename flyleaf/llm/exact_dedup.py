"""Sort-based exact deduplication that compares full texts. Uses only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    length,
    lit,
    pmod,
    regexp_replace,
    sha2,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from flyleaf.llm.documents import text_or_empty
from flyleaf.operators.scaling import ROW_OVERHEAD_BYTES, materialize

# Spark collects sampled range boundaries on the driver, so the partition key holds only a text prefix
# and a hash. Equal texts match on both and land in the same partition, where they are compared in full.
_SPLITTER_BYTES = 32
_INVERSE_SAMPLE_RATE = 64
_SALTS_PER_RANGE = 4


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group texts that are identical after collapsing each run of whitespace to a single space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id in its group),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Texts are not trimmed.

    The normalised bytes are range-partitioned and sorted, and a group ends where adjacent texts
    differ. Equality is never decided by a hash alone. A group too large for one partition is
    salted, and its subgroups are merged by comparing the full text of their first rows.

    Null and empty texts form one group. Exactly one row per group is kept, even among fully
    duplicated rows. A null id is kept only if its group has no non-null id. Other columns are ignored.
    """
    texts = docs.select(
        "doc_id",
        regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " ").alias("content"),
    )
    texts = texts.withColumn("content", col("content").cast("binary"))
    runs = materialize(_compute_sorted_runs(_salt_skewed_texts(texts)))

    join_keys = ["text_sha256", "slice"]
    joined = runs.join(broadcast(_merge_salted_groups(runs)), join_keys, "left")
    return joined.select(
        "doc_id",
        coalesce("first_id", "run_id").alias("keep_id"),
        coalesce("total", "run_size").alias("group_size"),
        (col("opens_run") & coalesce("opens_group", lit(True))).alias("kept"),
        "text_sha256",
    )


def _salt_skewed_texts(texts: DataFrame) -> DataFrame:
    """Add the range partition keys. The salt, ``slice``, is null unless a text's duplicates would cause skew.

    Sampling only affects load balancing. It yields at most ``2 * n_salts`` salted subgroups, which
    bounds both broadcasts in this module. The salt hashes the id and the input partition, so it also
    spreads rows with duplicate or null ids and is deterministic across task retries.
    """
    n_salts = _SALTS_PER_RANGE * int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    content_hash = xxhash64("content").alias("content_hash")
    sample = texts.sample(fraction=1 / _INVERSE_SAMPLE_RATE, seed=0)
    group_bytes = F.sum(length("content") + ROW_OVERHEAD_BYTES).alias("weight")
    groups = materialize(
        sample.groupBy(content_hash).agg(group_bytes, count("*").alias("n_rows"))
    )
    total_bytes = groups.agg(F.sum("weight")).first()[0] or 1
    salts_per_group = ceil(col("weight") / total_bytes * n_salts).alias("n_slices")
    skewed_keys = (
        groups.filter("n_rows > 1")
        .select("content_hash", salts_per_group)
        .filter("n_slices > 1")
    )

    keyed = texts.select(
        "*", content_hash, substring("content", 1, _SPLITTER_BYTES).alias("opening")
    )
    joined = keyed.join(broadcast(skewed_keys), "content_hash", "left")
    return joined.withColumn(
        "slice", pmod(F.hash("doc_id", spark_partition_id()), col("n_slices"))
    )


def _compute_sorted_runs(salted: DataFrame) -> DataFrame:
    """Add the smallest id and size of each run of equal texts. Only the first row of a salted run keeps its text."""
    partition_keys = ["opening", "content_hash", "slice"]
    run_window = Window.partitionBy(*partition_keys, "content").orderBy(
        asc_nulls_last("doc_id")
    )
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    runs = salted.repartitionByRange(*partition_keys).select(
        "doc_id",
        "slice",
        "content",
        (F.row_number().over(run_window) == 1).alias("opens_run"),
        F.min("doc_id").over(full_run_window).alias("run_id"),
        count("*").over(full_run_window).alias("run_size"),
    )
    content_for_merge = when(
        col("opens_run") & col("slice").isNotNull(), col("content")
    )
    return runs.withColumns(
        {"text_sha256": sha2("content", 256), "content": content_for_merge}
    )


def _merge_salted_groups(runs: DataFrame) -> DataFrame:
    """Return one row per salted run, with the smallest id and total size of its duplicate group."""
    group_window = Window.partitionBy("content")
    row_number = F.row_number().over(
        group_window.orderBy(asc_nulls_last("run_id"), "slice")
    )
    return runs.filter("content IS NOT NULL").select(
        "text_sha256",
        "slice",
        F.min("run_id").over(group_window).alias("first_id"),
        F.sum("run_size").over(group_window).alias("total"),
        (row_number == 1).alias("opens_group"),
    )
