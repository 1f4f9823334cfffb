"""Tests for the predefined queries and the pipeline on sample, edge-case and empty tables."""

import hashlib
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from flyleaf.jobs import stages as stage_runner
from flyleaf.llm import queries, queries_sql
from tests.comparing import assert_matches_sql, assert_rows_equal, table_to_rows
from tests.llm import made_up

PER_DOCUMENT_QUERIES = [
    queries.deduplicated_lines,
    queries.encoded_texts,
    queries.counted_tokens,
    queries.quality_scores,
    queries.identified_languages,
    queries.near_duplicate_groups,
    queries.rule_verdicts,
    queries.exact_copies,
    queries.deduplicated_passages,
]


@pytest.mark.parametrize(
    "query", [*PER_DOCUMENT_QUERIES, queries.packed_pieces, corpus_pipeline.run]
)
def test_empty_table_returns_no_rows(spark, empty_corpus, query):
    assert_rows_equal(query(spark, empty_corpus), [])


@pytest.mark.parametrize(
    "query", [queries.quality_scores, queries.identified_languages]
)
def test_classifiers_score_every_edge_case_row(spark, odd_corpus, query):
    rows = query(spark, odd_corpus).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in made_up.odd_texts()
    )
    assert all(0 <= row.score <= 1 and None not in row[1:] for row in rows)


def test_decoded_digests_match_original_texts(spark, odd_corpus):
    expected = [
        (i, hashlib.sha256((text or "").encode()).hexdigest())
        for i, text in made_up.odd_texts()
    ]
    assert_rows_equal(
        queries.encoded_texts(spark, odd_corpus).select("doc_id", "decoded_sha256"),
        expected,
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["exact", "near"],
)
def test_duplicate_queries_match_reference_sql(spark, sample_tables, query, sql):
    assert_matches_sql(query(spark, sample_tables), sql, sample_tables)


@pytest.mark.parametrize(
    ("query", "table", "truth", "prediction", "fold"),
    [
        (queries.quality_scores, "labels", "quality", "predicted", (5, 0)),
        (queries.identified_languages, "documents", "lang", "lang_pred", (4, 2)),
    ],
)
def test_held_out_accuracy(spark, larger_tables, query, table, truth, prediction, fold):
    labels = dict(
        table_to_rows(
            queries.read_table(spark, larger_tables, table).select("doc_id", truth)
        )
    )
    rows = query(spark, larger_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % fold[0] == fold[1])
        for row in rows
    )
    correct = [
        row[prediction] == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) >= 0.97 * len(correct) > 50


@pytest.mark.parametrize(
    ("query", "table", "label", "other", "fold"),
    [
        (queries.quality_scores, "labels", "quality", "1 - quality", "% 5 = 0"),
        (queries.identified_languages, "documents", "lang", "reverse(lang)", "% 4 = 2"),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, sample_tables, tmp_path, query, table, label, other, fold
):
    altered_label = expr(f"IF(crc32(string(doc_id)) {fold}, {other}, {label})")
    for name in ("documents", "labels"):
        df = queries.read_table(spark, sample_tables, name)
        (df.withColumn(label, altered_label) if name == table else df).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_rows_equal(
        query(spark, tmp_path), table_to_rows(query(spark, sample_tables))
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_each_stage_preserves_columns_with_conflicting_names(spark, name):
    docs = made_up.corpus(
        spark, made_up.edge_case_documents(), made_up.DOCUMENTS_SCHEMA
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    if name == "packing":
        assert result.filter("piece = 0").count() == docs.count()
    else:
        assert (
            result.dtypes == docs.dtypes
            and 10
            < len(made_up.check_extra_columns_and_collect(result, "doc_id"))
            < docs.count()
        )


def test_each_pipeline_stage_takes_effect(spark, tmp_path, monkeypatch):
    rng = random.Random(16)
    story, banner, passage, unique_body, unique_prefix = (
        made_up.generate_text(rng, n) for n in (200, 8, 90, 100, 100)
    )
    injected = {
        100: f"{banner}\n{story}",
        101: f"{banner.upper()}!\n{unique_body}",
        102: made_up.apply_random_edits(rng, story, 1)
        .replace(" ", "\n", 30)
        .replace("\n", " ", 29),
        103: f"{made_up.generate_text(rng, 100)} {passage}",
        104: f"{unique_prefix} {passage}",
        105: "4 8 15 16 23 42",
        106: story.replace(" ", "\n", 100).replace("\n", " ", 99),
    }
    documents = made_up.edge_case_documents() + [
        (i, text, "en", "web", len(text)) for i, text in injected.items()
    ]
    stages = []
    original_write = stage_runner.write_texts

    def write_and_capture(docs, path):
        original_write(docs, path)
        stages.append(spark.createDataFrame(spark.read.parquet(path).toArrow()))

    monkeypatch.setattr(stage_runner, "write_texts", write_and_capture)
    corpus_pipeline.main(
        [made_up.write_corpus(tmp_path, documents), str(tmp_path / "sequences")]
    )

    for stage in stages[:4]:
        assert stage.dtypes == queries.read_table(spark, tmp_path).dtypes
        assert stage.filter("text IS NULL OR n_chars != length(text)").isEmpty()
    filtered, line_deduped, doc_deduped, substring_deduped = (
        dict(table_to_rows(stage.select("doc_id", "text"))) for stage in stages[:4]
    )
    assert {i: filtered.get(i) for i in injected} == injected | {105: None}
    assert (
        (line_deduped[100], line_deduped[101]) == (injected[100], unique_body)
        and 12 in filtered
        and 12 not in line_deduped
    )
    assert (
        line_deduped[102] == injected[102].split("\n")[0]
        and line_deduped[106] == injected[106]
    )
    assert 106 not in doc_deduped and stages[2].count() == stages[2].distinct().count()
    assert (
        substring_deduped[103] == injected[103]
        and substring_deduped[104].startswith(unique_prefix)
        and len(substring_deduped[104].split()) <= 125
    )
    assert_rows_equal(
        stages[4].filter("piece = 0").select("doc_id"),
        table_to_rows(stages[3].select("doc_id")),
    )
    lengths = spark.read.parquet(str(tmp_path / "sequences")).selectExpr(
        "sequence_id", "length(ids) div 4"
    )
    assert_rows_equal(
        lengths, table_to_rows(stages[4].groupBy("sequence_id").sum("length"))
    )
