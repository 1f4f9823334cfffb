"""Tests for physical plan properties that affect performance on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, explode, lower, size, spark_partition_id, split

from flyleaf.cli import QUERIES
from flyleaf.operators import lengths, scoring, sections, training
from flyleaf.operators.frequent import count_batch_repeats, find_frequent_candidates
from flyleaf.operators.globs import GlobIndex
from flyleaf.operators.lookup import build_log_likelihood_lookup
from flyleaf.operators.prediction_log import compare_runs
from flyleaf.operators.scaling import (
    BROADCAST_SETTING,
    ROW_OVERHEAD_BYTES,
    broadcast_if_small,
)
from flyleaf.operators.tokens import explode_tokens
from flyleaf.plans import corpus, runs
from flyleaf.settings import SWEEP_BLOCK_SIZES
from flyleaf.sources.folders import get_checkpoint_dir
from flyleaf.sources.tables import BLOCK_PREDICTIONS, BOOK_FILES, PASSAGES
from tests.comparing import assert_rows_equal, table_to_rows
from tests.counting import with_evaluation_counter
from tests.made_up import make_df

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}

# The JVM does not JIT-compile larger methods, and interpreting them is about ten times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def explain(df, mode="simple"):
        df.collect()
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture(scope="module")
def examples(spark, odd_tables):
    return PASSAGES.load(spark, odd_tables).select(
        "passage_id", "label", lower("text").alias("text")
    )


@pytest.mark.parametrize(
    "operator",
    [sections.label_sections, sections.strip_books, sections.section_coverage],
)
def test_section_operators_scan_once_without_shuffle(
    spark, odd_tables, final_plan, operator
):
    plan = final_plan(operator(BOOK_FILES.load(spark, odd_tables)))
    assert (
        plan.count("FileScan"),
        plan.count("regexp_replace"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


def test_length_filter_counts_words_once(spark, odd_tables, final_plan):
    assert (
        final_plan(
            lengths.filter_with_word_count(BOOK_FILES.load(spark, odd_tables))
        ).count("{1,256}")
        == 1
    )


def test_scans_prune_columns_and_push_down_filters(
    spark, configured, odd_tables, final_plan
):
    with configured({"spark.sql.maxMetadataStringLength": 1000}):
        assert "ReadSchema: struct<path:string>" in final_plan(
            corpus.held_out_books(spark, odd_tables)
        )
        plan = final_plan(runs.confusion_matrix(spark, odd_tables))
    assert "In(predicted, [0,1,2])" in plan and "scored_at" not in plan


def test_short_blocks_are_scored_without_shuffle(examples, final_plan):
    plan = final_plan(scoring.classify_blocks(examples, training.fit(examples)))
    assert "ShuffleQueryStage" not in plan and "Aggregate" not in plan


@pytest.mark.parametrize("budget", [1 << 20, 1500])
def test_all_block_sizes_share_one_scan(spark, configured, examples, budget):
    counted_text, read_counter = with_evaluation_counter(spark, "text")
    with configured({BROADCAST_SETTING: budget, **NO_AUTO_BROADCAST_CONF}):
        texts_df = examples.withColumn("text", counted_text)
        blocks_df = scoring.classify_blocks(
            texts_df, training.fit(examples), block_sizes=SWEEP_BLOCK_SIZES
        )
        blocks_df.groupBy("label", "predicted").count().collect()
    assert read_counter.value == examples.count()


def test_long_blocks_are_aggregated_before_shuffle(examples, final_plan):
    plan = final_plan(
        scoring.classify_blocks(examples, training.fit(examples), block_sizes=[15])
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning", plan)) == 1
        and "REPARTITION" not in plan
    )


def test_large_vocabulary_lookup_tokenizes_once_and_avoids_partition_skew(
    spark, configured, examples
):
    skewed_df = spark.range(0, 1000, 1, 8).selectExpr(
        "id", "repeat('flood ', 30) || 'other' || id AS text"
    )
    tokens, tokenize_counter = with_evaluation_counter(
        spark, split("text", " "), "array<string>"
    )
    with configured(
        {
            BROADCAST_SETTING: 1500,
            "spark.sql.adaptive.enabled": "false",
            **NO_AUTO_BROADCAST_CONF,
        }
    ):
        scored_df = build_log_likelihood_lookup(training.fit(examples)).add_to(
            explode_tokens(skewed_df, tokens)
        )
        partition_sizes = [
            row["count"]
            for row in scored_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert tokenize_counter.value == 1000
    assert sum(partition_sizes) == 31_000 and max(partition_sizes) < 31_000 / 3


def test_compare_runs_repartitions_by_run_id_bucket(spark, final_plan):
    log_df = make_df(
        spark,
        BLOCK_PREDICTIONS,
        [(run_id, 3, 7, 1, 0, 1, None) for run_id in range(0, 400_000, 1000)],
    )
    assert re.search(
        r"Exchange hashpartitioning\(.*run_id#\d+L(, | >> )16.*REPARTITION",
        final_plan(compare_runs(log_df)),
    )


@pytest.mark.parametrize(("n_models", "fits"), [(1, True), (10, False)])
def test_broadcast_size_estimate_includes_all_models(
    configured, examples, n_models, fits
):
    models = training.fit(examples, conditions=training.LABEL_CONDITIONS * n_models)
    ten_models_value_bytes = models.n_terms * 10 * 3 * 8
    with configured({BROADCAST_SETTING: ten_models_value_bytes}):
        assert (
            build_log_likelihood_lookup(models, model_column="model").fits_broadcast
            == fits
        )


@pytest.mark.parametrize(("n_keys", "is_broadcast"), [(5, True), (50, False)])
def test_table_is_broadcast_only_below_size_threshold(
    spark, configured, final_plan, n_keys, is_broadcast
):
    with configured(
        {BROADCAST_SETTING: 10 * ROW_OVERHEAD_BYTES, **NO_AUTO_BROADCAST_CONF}
    ):
        joined_df = spark.range(100).join(broadcast_if_small(spark.range(n_keys)), "id")
        assert ("BroadcastHashJoin" in final_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize(
    "name",
    [
        "cross_validate",
        "evaluate_learned_priors",
        "learning_curve",
        "parameter_grid",
        "unseen_terms_and_ties",
    ],
)
def test_widest_scoring_queries_stay_below_jit_method_size_limit(
    spark, odd_tables, final_plan, name
):
    generated_code = final_plan(QUERIES[name](spark, odd_tables), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_unrelated_globs_do_not_increase_candidates_per_path(spark):
    deep_prefix = "d/" * 12
    paths_df = make_df(
        spark,
        "path string",
        [
            ("c/sea/a.txt",),
            ("c/sea/b.md",),
            ("c/top.txt",),
            (deep_prefix + "x",),
            ("",),
        ],
    )
    globs = [
        "c/*/*.txt",
        "c/sea/?.*",
        "c/sea/a.txt",
        "c/*",
        "*/se?/b*",
        deep_prefix + "*",
        deep_prefix[:-2] + "e/*",
        "*",
    ]
    unrelated_globs = [f"c/shelf{i}/*" for i in range(1000)] + [
        f"c/sea/{i}.txt" for i in range(1000)
    ]
    small_index, large_index = (
        GlobIndex.build(
            make_df(spark, "glob string", [(glob,) for glob in glob_list]),
            "glob",
            col("glob"),
        )
        for glob_list in (globs, globs + unrelated_globs)
    )
    candidate_counts = [
        ("c/sea/a.txt", 4),
        ("c/sea/b.md", 3),
        ("c/top.txt", 1),
        (deep_prefix + "x", 2),
        ("", 1),
    ]
    for index in (small_index, large_index):
        assert_rows_equal(
            index.with_candidates(paths_df).select("path", size("candidates")),
            candidate_counts,
        )
    matches = zip(candidate_counts, [(0, 1, 2), (1, 4), (3,), (5,), (7,)])
    expected = [
        (path, globs[i]) for (path, _), glob_indices in matches for i in glob_indices
    ]
    assert_rows_equal(
        large_index.matching(paths_df).select("path", explode("matches")), expected
    )


@pytest.mark.parametrize("min_count", [2, 3, 8, 40])
def test_singletons_are_pruned_before_shuffle_without_losing_frequent_items(
    spark, configured, min_count
):
    # Each of the 400 books has 100 unique items. Item -k occurs in every kth book, so it is spread as evenly as possible.
    shared_items_sql = "filter(sequence(-200, -1), k -> id % k = 0)"
    books_df = spark.range(0, 400, 1, 16).selectExpr(
        "id AS book", f"sequence(100 * id, 100 * id + 99) || {shared_items_sql} AS own"
    )
    occurrences_df = books_df.selectExpr("book", "explode(own) AS item")
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": 250}):
        candidates = {
            item
            for (item,) in table_to_rows(
                find_frequent_candidates(occurrences_df, 400, min_count)
            )
        }
        assert count_batch_repeats(occurrences_df, 40).filter("item >= 0").isEmpty()
    assert {
        -k for k in range(1, 201) if len(range(0, 400, k)) >= min_count
    } <= candidates and max(candidates) < 0


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
