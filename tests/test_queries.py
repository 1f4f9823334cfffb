"""Check each query that can be expressed in SQL against its reference SQL implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flyleaf.operators.scaling import BROADCAST_SETTING
from flyleaf.plans import (
    book_models,
    book_models_sql,
    corpus,
    corpus_sql,
    dumps,
    dumps_sql,
    passages,
    passages_sql,
    runs,
    runs_sql,
    sections,
    sections_sql,
    streams,
    streams_sql,
    variants,
    variants_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    book_models.train_and_evaluate: book_models_sql.HELD_OUT_CONFUSION_SQL,
    book_models.run_requested_evaluations: book_models_sql.RUN_REQUESTED_EVALUATIONS_SQL,
    book_models.block_size_sweep: book_models_sql.BLOCK_SIZE_SWEEP_SQL,
    book_models.train_and_save_model: book_models_sql.TRAIN_AND_SAVE_MODEL_SQL,
    book_models.score_new_books: book_models_sql.SCORE_NEW_BOOKS_SQL,
    book_models.refresh_model: book_models_sql.REFRESH_MODEL_SQL,
    book_models.evaluate_two_class: book_models_sql.EVALUATE_TWO_CLASS_SQL,
    book_models.cross_validate: book_models_sql.CROSS_VALIDATE_SQL,
    book_models.chunk_class_profile: book_models_sql.CHUNK_CLASS_PROFILE_SQL,
    book_models.held_out_confusion: book_models_sql.HELD_OUT_CONFUSION_SQL,
    book_models.learn_markers: book_models_sql.LEARN_MARKERS_SQL,
    book_models.validate_markers: book_models_sql.VALIDATE_MARKERS_SQL,
    book_models.strip_with_learned_markers: book_models_sql.STRIP_WITH_LEARNED_MARKERS_SQL,
    book_models.export_readable_stories: book_models_sql.READABLE_STORIES_SQL,
    book_models.approve_refreshed_model: book_models_sql.APPROVE_REFRESHED_MODEL_SQL,
    book_models.delivery_drift: book_models_sql.DELIVERY_DRIFT_SQL,
    sections.extract_body: sections_sql.EXTRACT_BODY_SQL,
    sections.extract_header: sections_sql.EXTRACT_HEADER_SQL,
    sections.extract_footer: sections_sql.EXTRACT_FOOTER_SQL,
    sections.drop_header: sections_sql.DROP_HEADER_SQL,
    sections.drop_footer: sections_sql.DROP_FOOTER_SQL,
    sections.label_sections: sections_sql.LABEL_SECTIONS_SQL,
    sections.punctuated_header_cuts: sections_sql.PUNCTUATED_HEADER_CUTS_SQL,
    sections.punctuated_footer_cuts: sections_sql.PUNCTUATED_FOOTER_CUTS_SQL,
    sections.section_gaps_overlaps: sections_sql.SECTION_GAPS_OVERLAPS_SQL,
    sections.marker_usage: sections_sql.MARKER_USAGE_SQL,
    sections.shelf_yield: sections_sql.SHELF_YIELD_SQL,
    sections.split_sections: sections_sql.SPLIT_SECTIONS_SQL,
    corpus.merge_deliveries: corpus_sql.MERGE_DELIVERIES_SQL,
    corpus.doc_keys: corpus_sql.DOC_KEYS_SQL,
    corpus.doc_lengths: corpus_sql.DOC_LENGTHS_SQL,
    corpus.length_gate_classify: corpus_sql.LENGTH_GATE_CLASSIFY_SQL,
    corpus.length_gate_sentiment: corpus_sql.LENGTH_GATE_SENTIMENT_SQL,
    corpus.normalize_text: corpus_sql.NORMALIZE_TEXT_SQL,
    corpus.equal_chunks: corpus_sql.EQUAL_CHUNKS_SQL,
    corpus.held_out_books: corpus_sql.HELD_OUT_BOOKS_SQL,
    corpus.train_complement: corpus_sql.TRAIN_COMPLEMENT_SQL,
    corpus.corpus_length_summary: corpus_sql.CORPUS_LENGTH_SUMMARY_SQL,
    corpus.length_histogram: corpus_sql.LENGTH_HISTOGRAM_SQL,
    corpus.length_band_count: corpus_sql.LENGTH_BAND_COUNT_SQL,
    corpus.mean_pages: corpus_sql.MEAN_PAGES_SQL,
    passages.tokenize: passages_sql.TOKENIZE_SQL,
    passages.term_counts: passages_sql.TERM_COUNTS_SQL,
    passages.token_blocks: passages_sql.TOKEN_BLOCKS_SQL,
    passages.held_out_bags: passages_sql.HELD_OUT_BAGS_SQL,
    passages.class_totals: passages_sql.CLASS_TOTALS_SQL,
    passages.class_distributions: passages_sql.CLASS_DISTRIBUTIONS_SQL,
    passages.term_probability: passages_sql.TERM_PROBABILITY_SQL,
    passages.block_posterior: passages_sql.BLOCK_POSTERIOR_SQL,
    passages.classify_blocks: passages_sql.CLASSIFY_BLOCKS_SQL,
    passages.distinctive_terms: passages_sql.DISTINCTIVE_TERMS_SQL,
    passages.unseen_terms_and_ties: passages_sql.UNSEEN_TERMS_AND_TIES_SQL,
    passages.confident_errors: passages_sql.CONFIDENT_ERRORS_SQL,
    passages.posterior_calibration: passages_sql.POSTERIOR_CALIBRATION_SQL,
    passages.boilerplate_threshold_curve: passages_sql.BOILERPLATE_THRESHOLD_CURVE_SQL,
    passages.class_term_counts: passages_sql.CLASS_TERM_COUNTS_SQL,
    passages.block_likelihood: passages_sql.BLOCK_LIKELIHOOD_SQL,
    variants.evaluate_laplace: variants_sql.EVALUATE_LAPLACE_SQL,
    variants.evaluate_stop_words: variants_sql.EVALUATE_STOP_WORDS_SQL,
    variants.evaluate_learned_priors: variants_sql.EVALUATE_LEARNED_PRIORS_SQL,
    variants.parameter_grid: variants_sql.PARAMETER_GRID_SQL,
    variants.learning_curve: variants_sql.LEARNING_CURVE_SQL,
    variants.pruned_model_sweep: variants_sql.PRUNED_MODEL_SWEEP_SQL,
    variants.self_training: variants_sql.SELF_TRAINING_SQL,
    runs.metrics_from_reports: runs_sql.METRICS_FROM_REPORTS_SQL,
    runs.confusion_matrix: runs_sql.CONFUSION_MATRIX_SQL,
    runs.confusion_report: runs_sql.CONFUSION_REPORT_SQL,
    runs.metrics_summary: runs_sql.METRICS_SUMMARY_SQL,
    runs.majority_baseline: runs_sql.MAJORITY_BASELINE_SQL,
    runs.worst_books: runs_sql.WORST_BOOKS_SQL,
    runs.errors_by_position: runs_sql.ERRORS_BY_POSITION_SQL,
    runs.run_comparison: runs_sql.RUN_COMPARISON_SQL,
    runs.report_files: runs_sql.REPORT_FILES_SQL,
    runs.confusion_counts: runs_sql.CONFUSION_COUNTS_SQL,
    runs.accuracy: runs_sql.ACCURACY_SQL,
    runs.class_recall: runs_sql.CLASS_RECALL_SQL,
    runs.class_precision: runs_sql.CLASS_PRECISION_SQL,
    dumps.length_profile: dumps_sql.LENGTH_PROFILE_SQL,
    dumps.length_histogram_bands: dumps_sql.LENGTH_HISTOGRAM_BANDS_SQL,
    streams.stream_strip_deliveries: streams_sql.DELIVERED_STORIES_SQL,
    streams.stream_term_counts: streams_sql.LABELLED_TERM_COUNTS_SQL,
    streams.stream_classify_passages: streams_sql.UNLABELLED_PREDICTIONS_SQL,
    streams.stream_hourly_confusion: streams_sql.HOURLY_CONFUSION_SQL,
}

QUERIES_WITH_JOINS = [
    book_models.approve_refreshed_model,
    book_models.block_size_sweep,
    book_models.chunk_class_profile,
    book_models.cross_validate,
    book_models.delivery_drift,
    book_models.refresh_model,
    book_models.run_requested_evaluations,
    book_models.score_new_books,
    passages.block_posterior,
    passages.term_probability,
    passages.unseen_terms_and_ties,
    sections.split_sections,
    variants.evaluate_laplace,
    variants.evaluate_stop_words,
    variants.parameter_grid,
    variants.self_training,
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since query planning dominates on such small tables."""

    def compare(query, data_dir):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    test_items = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in test_items
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            case: pool.submit(compare, case[0], request.getfixturevalue(case[1]))
            for case in cases
        }


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("query", list(SQL_BY_QUERY))
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()


@pytest.mark.parametrize("query", QUERIES_WITH_JOINS)
def test_query_matches_reference_sql_above_broadcast_threshold(
    spark, configured, odd_tables, query
):
    with configured(
        {BROADCAST_SETTING: 1500, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert_matches_sql(query(spark, odd_tables), SQL_BY_QUERY[query], odd_tables)
