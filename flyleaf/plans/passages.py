"""Queries for each stage of the classifier pipeline, run on the hand-labelled passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flyleaf.functions.text import terms, words
from flyleaf.operators import diagnostics, lookup, scoring, tokens, training
from flyleaf.operators.splits import TrainTestSplit, split_passages
from flyleaf.plans import inputs
from flyleaf.settings import BLOCK_SIZE, MODEL


def _load_train_test_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    return split_passages(inputs.passages(spark, data_dir))


def _classify_held_out_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df, test_df = _load_train_test_split(spark, data_dir)
    return scoring.classify_blocks(test_df, training.fit(train_df))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each passage into words of five or more characters, preserving order and case."""
    text_df = inputs.passages(spark, data_dir).select("passage_id", "text")
    return tokens.explode_tokens(text_df, words(col("text"), MODEL.min_length), "token")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count term frequencies per book across all of its passages."""
    text_df = inputs.passages(spark, data_dir).select("book_id", "text")
    return tokens.count_term_frequencies(text_df, words(col("text"), MODEL.min_length))


def token_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each passage into consecutive, non-overlapping blocks of three tokens."""
    text_df = inputs.passages(spark, data_dir).select("passage_id", "text")
    return tokens.split_into_blocks(
        text_df, words(col("text"), MODEL.min_length), BLOCK_SIZE
    )


def held_out_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bag of words for each block of the held-out passages."""
    bags_df = tokens.count_block_terms(
        _load_train_test_split(spark, data_dir).test, terms(col("text")), BLOCK_SIZE
    )
    return bags_df.selectExpr(
        "passage_id", "block_idx", "term", "actual AS label", "tf"
    )


def class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passage count, token count and vocabulary size of each class in the training set."""
    return training.compute_class_totals(_load_train_test_split(spark, data_dir).train)


def class_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count term frequencies per class in the training set."""
    text_df = _load_train_test_split(spark, data_dir).train.select("label", "text")
    return tokens.count_term_frequencies(text_df, terms(col("text"))).withColumnRenamed(
        "tf", "cnt"
    )


def class_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unsmoothed term distribution of each class in the training set."""
    return training.fit(_load_train_test_split(spark, data_dir).train).distributions()


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most discriminative terms for each class."""
    return training.find_distinctive_terms(
        training.fit(_load_train_test_split(spark, data_dir).train)
    )


def term_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up per-class probabilities for each held-out block's terms, using the floor for unseen terms."""
    train_df, test_df = _load_train_test_split(spark, data_dir)
    bags_df = tokens.count_block_terms(
        test_df.drop("actual"), terms(col("text")), BLOCK_SIZE
    )
    return lookup.build_probability_lookup(training.fit(train_df)).add_to(bags_df)


def block_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-class log-likelihood of each held-out block."""
    return _classify_held_out_blocks(spark, data_dir).select(
        "passage_id", "block_idx", *lookup.SCORE_COLUMNS
    )


def block_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-class log-likelihood and posterior of each held-out block, with a uniform prior."""
    return scoring.with_posteriors(block_likelihood(spark, data_dir))


def classify_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted class of each held-out block."""
    return _classify_held_out_blocks(spark, data_dir).select(
        "passage_id", "block_idx", "actual", "predicted"
    )


def unseen_terms_and_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often predictions fall back on the probability floor or the tie-breaking rule."""
    train_df, test_df = _load_train_test_split(spark, data_dir)
    return diagnostics.unseen_terms_and_ties(test_df, training.fit(train_df))


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out passages misclassified with the highest confidence, for manual review."""
    train_df, test_df = _load_train_test_split(spark, data_dir)
    return diagnostics.confident_errors(test_df, training.fit(train_df))


def posterior_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by comparing predicted confidence with observed accuracy."""
    return diagnostics.calibration(_classify_held_out_blocks(spark, data_dir))


def boilerplate_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade-off between boilerplate removed and story text lost at each confidence threshold."""
    return diagnostics.threshold_curve(_classify_held_out_blocks(spark, data_dir))
