"""Tests for exact deduplication against a dictionary-based reference implementation."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, format_string, lit, spark_partition_id, when

from flyleaf.llm import exact_dedup
from tests.comparing import assert_rows_equal
from tests.llm import made_up


def compute_expected_rows(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            position == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for position, doc_id in enumerate(ids)
    ]


def test_edge_case_rows_match_reference(spark):
    rows = made_up.odd_texts()
    assert_rows_equal(
        exact_dedup.find_exact_duplicates(made_up.corpus(spark, rows)),
        compute_expected_rows(rows),
    )


def test_skewed_duplicate_group_is_spread_across_partitions(spark, configured):
    rows = [
        (i, ["same  text", "same\ttext", "same text", f"text {i % 500}"][i % 4])
        for i in range(6000)
    ]
    rows += [rows[0], (None, "same text")]
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = exact_dedup.find_exact_duplicates(made_up.corpus(spark, rows))
        assert_rows_equal(result_df, compute_expected_rows(rows))
        assert (
            max(
                row["count"]
                for row in result_df.groupBy(spark_partition_id()).count().collect()
            )
            < 3000
        )


@pytest.mark.parametrize("hot_id", [7, None])
def test_duplicates_with_same_id_are_spread_across_partitions(
    spark, configured, hot_id
):
    is_duplicate = col("id") % 4 > 0
    docs_df = spark.range(6000, numPartitions=24).select(
        when(is_duplicate, lit(hot_id)).otherwise(col("id")).alias("doc_id"),
        when(is_duplicate, "same text")
        .otherwise(format_string("text %d", "id"))
        .alias("text"),
    )
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = exact_dedup.find_exact_duplicates(docs_df)
        assert_rows_equal(result_df, compute_expected_rows(docs_df.collect()))
        assert (
            max(
                row["count"]
                for row in result_df.groupBy(spark_partition_id()).count().collect()
            )
            < 3000
        )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda column: lit(0).cast("long"))
    rows = [(i, "a long common opening " * 9 + str(i % 3)) for i in range(60)]
    assert_rows_equal(
        exact_dedup.find_exact_duplicates(made_up.corpus(spark, rows)),
        compute_expected_rows(rows),
    )
