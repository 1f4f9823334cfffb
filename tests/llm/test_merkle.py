"""Tests for Merkle manifests and inclusion proofs against a reference tree built node by node."""

import pytest
from pyspark.sql.functions import col, expr, sha2, spark_partition_id, when

from flyleaf.llm import merkle
from flyleaf.llm.ranking import with_rank
from tests.comparing import assert_rows_equal, table_to_rows
from tests.counting import with_evaluation_counter
from tests.llm import brute_force, made_up


def make_documents(source_sizes):
    """Generate the given number of documents per source, with IDs interleaved across sources."""
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return [
        (i * 37 % 1009 - 9, f"text {i}\n", "en", source, 7)
        for i, source in enumerate(sources)
    ]


def odd_documents():
    # The last two source names would sort in the opposite order in UTF-16.
    source_sizes = {"": 2, "a": 1, "b": 9, "c": 10, "hot": 250, "￿": 4, "\U00010000": 3}
    return [
        *made_up.edge_case_documents(),
        *make_documents(source_sizes),
        *[(None,) * 5] * 4,
        (1, "-", "-", None, None),
    ]


def proof_to_tuples(proof):
    return [(step["left"], step["right"]) for step in proof]


@pytest.mark.parametrize(
    ("rows", "arity", "settings"),
    [
        (odd_documents(), 3, {}),
        (odd_documents(), 7, made_up.NO_BROADCAST_CONF),
        (make_documents({"only": 1}), 3, {}),
        (make_documents({"only": 4}), 2, {}),
        (make_documents(dict.fromkeys("abcd", 1)), 3, {}),
        ([], 3, {}),
    ],
    ids=["odd", "unbroadcast", "one row", "one source", "lone leaves", "empty"],
)
def test_proofs_match_reference_tree(spark, configured, rows, arity, settings):
    expected = [
        (row[0], rank, *rest)
        for rank, (row, *rest) in enumerate(
            brute_force.build_merkle_proofs(rows, arity)
        )
    ]
    docs_df = made_up.corpus(spark, rows, made_up.DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS rank", "2 AS digest", "3 AS payload"
    )
    with configured(settings):
        manifest = merkle.build(docs_df, arity)
        actual = table_to_rows(manifest.proofs().drop("payload"))
    assert_rows_equal(
        [(*row[:-1], proof_to_tuples(row[-1])) for row in actual], expected
    )
    assert manifest.root() == (expected[0][4] if rows else None)


def test_audit_flags_only_modified_rows_and_reads_each_text_once(spark):
    rows = make_documents({"a": 20, "b": 5, None: 1})
    counted_text, read_counter = with_evaluation_counter(spark, "text")
    # Deliberately corrupt some of the received copies.
    docs_df = made_up.corpus(spark, rows, made_up.DOCUMENTS_SCHEMA).selectExpr(
        "*",
        "IF(doc_id % 3 = 0, text || ' ', text) AS copy",
        "IF(doc_id % 4 = 0, NULL, lang) AS copy_lang",
    )
    audited_df = merkle.audit_rows(
        docs_df.withColumn("text", counted_text), {"text": "copy", "lang": "copy_lang"}
    )
    expected = []
    for (i, text, lang, *rest), _, _, _, proof in brute_force.build_merkle_proofs(rows):
        copy_digest = brute_force.leaf_digest(
            (i, text + " " * (i % 3 == 0), lang if i % 4 else None, *rest)
        )
        siblings_digest = brute_force.sha256(
            *(digest for left, right in proof for digest in left + right)
        )
        expected.append(
            (
                i,
                siblings_digest,
                brute_force.compute_root_from_proof(copy_digest, proof),
                bool(i % 3 and i % 4),
            )
        )
    assert_rows_equal(
        audited_df.select(
            "doc_id", merkle.proof_digest(col("proof")), "folded_root", "verified"
        ),
        expected,
    )
    assert read_counter.value == len(rows)


def test_written_manifest_verifies_single_document(spark, tmp_path):
    docs_df = made_up.corpus(
        spark, make_documents({"a": 11, "b": 2}), made_up.DOCUMENTS_SCHEMA
    )
    merkle.build(docs_df).write(str(tmp_path / "manifest"))
    proofs_df, nodes_df = (
        spark.read.parquet(str(tmp_path / "manifest" / name))
        for name in ("proofs", "nodes")
    )
    root_df = (
        docs_df.limit(1)
        .join(proofs_df, "doc_id")
        .select(merkle.root_from_proof(merkle.leaf_digest(), col("proof")))
    )
    assert table_to_rows(root_df) == [((tmp_path / "manifest/ROOT").read_text(),)]
    expected_intervals = [
        (2, 0, 9),
        (2, 9, 11),
        (2, 11, 13),
        (3, 0, 11),
        (3, 11, 13),
        (4, 0, 13),
    ]
    assert_rows_equal(
        nodes_df.filter("level > 1").select("level", "low", "high"), expected_intervals
    )


def test_verify_copy_reports_row_status_and_rejects_forged_proofs(spark, tmp_path):
    def make_corpus(texts):
        return made_up.corpus(
            spark,
            [(i, text, "en", "a", 1) for i, text in texts],
            made_up.DOCUMENTS_SCHEMA,
        )

    unchanged = [(None, None), (1, "long " * 100_000), (2, "twice"), (2, "twice")]
    manifest = merkle.build(
        make_corpus([*unchanged, (3, None), (4, "lost"), (5, "once"), (6, "true")])
    )
    manifest.write(str(tmp_path / "manifest"))
    proofs_df = spark.read.parquet(str(tmp_path / "manifest" / "proofs"))

    # Deliberately tamper with the copy and one proof.
    copy_df = make_corpus(
        [*unchanged, (3, ""), (5, "once"), (5, "once"), (6, "false"), (7, "new")]
    )
    forged_leaf = brute_force.leaf_digest((6, "false", "en", "a", 1))
    forged_df = proofs_df.withColumn(
        "leaf", when(col("doc_id") == 6, forged_leaf).otherwise(col("leaf"))
    )
    expected = [
        (None, 1, 1, 1, "intact"),
        (1, 1, 1, 1, "intact"),
        (2, 2, 2, 2, "intact"),
        (3, 1, 1, 0, "changed"),
        (4, 1, 0, 0, "missing"),
        (5, 1, 2, 1, "changed"),
        (6, 1, 1, 0, "changed"),
        (7, 0, 1, 0, "added"),
    ]
    assert_rows_equal(
        merkle.verify_copy(
            copy_df.selectExpr("*", "1 AS leaf", "2 AS status"),
            forged_df,
            manifest.root(),
        ),
        expected,
    )
    assert_rows_equal(
        merkle.verify_copy(make_corpus([]), proofs_df, manifest.root()).select(
            "status"
        ),
        [("missing",)] * 7,
    )
    assert_rows_equal(merkle.verify_copy(make_corpus([]), proofs_df.limit(0), None), [])
    assert (
        merkle.verify_copy(copy_df, proofs_df, "another root")
        .filter("n_verified > 0")
        .isEmpty()
    )


def test_rows_removed_with_their_proofs_are_reported_as_missing_subtrees(spark):
    rows = [(i, f"text {i}", "en", "a", 1) for i in range(9)] + [
        (None, None, None, "b", None)
    ] * 2
    leaves = list(map(brute_force.leaf_digest, rows))
    manifest = merkle.build(made_up.corpus(spark, rows, made_up.DOCUMENTS_SCHEMA))
    proofs_df = manifest.proofs().selectExpr("*", "1 AS steps", "2 AS place").cache()
    root = manifest.root()

    def collect_missing(remaining_df, trusted_root=root):
        return sorted(
            (list(path), digest)
            for path, digest in merkle.find_missing_subtrees(
                remaining_df, trusted_root
            ).collect()
        )

    assert collect_missing(proofs_df.union(proofs_df)) == []
    partial_df = proofs_df.filter("rank NOT IN (1, 3, 4, 5, 10)")
    expected = [
        ([0, 0, 1], leaves[1]),
        ([0, 1], brute_force.sha256(*leaves[3:6])),
        ([1, 1], leaves[10]),
    ]
    assert collect_missing(partial_df) == expected

    # Deliberately tamper with the proofs: concatenate sibling digests and fill the gaps with forged proofs.
    concat_expr = ", ".join(
        f"array(concat_ws('', step.{side})) AS {side}" for side in ("left", "right")
    )
    concatenated_df = partial_df.withColumn(
        "proof", expr(f"transform(proof, step -> struct({concat_expr}))")
    )
    forged_df = proofs_df.withColumn("leaf", when(col("rank") > 3, sha2("leaf", 256)))
    assert collect_missing(concatenated_df.union(forged_df)) == expected
    assert (
        collect_missing(forged_df)
        == collect_missing(proofs_df.limit(0))
        == [([], root)]
    )
    assert collect_missing(proofs_df.limit(0), None) == []
    proofs_df.unpersist()


def test_rejects_arity_below_two(spark):
    with pytest.raises(ValueError, match="arity"):
        merkle.build(made_up.corpus(spark, [], made_up.DOCUMENTS_SCHEMA), arity=1)


def test_ranks_are_consecutive_and_skewed_value_is_spread_across_partitions(
    spark, configured
):
    values_df = spark.range(4000).selectExpr(
        "IF(id % 10 = 0, nullif(id, 0), 7) AS value"
    )
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = sorted(
            table_to_rows(
                with_rank(values_df, "value").select(
                    "rank", "value", spark_partition_id()
                )
            )
        )
    assert [row[:2] for row in actual] == list(
        enumerate([None, *[7] * 3600, *range(10, 4000, 10)])
    )
    assert len({partition_id for _, value, partition_id in actual if value == 7}) > 2
