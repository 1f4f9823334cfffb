"""Variants of the baseline classifier, evaluated on the hand-labelled passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flyleaf.operators import experiments
from flyleaf.operators.logistic import classify_with_regression
from flyleaf.operators.self_training import estimate_class_weights
from flyleaf.plans import inputs
from flyleaf.sources.tables import STOP_WORDS


def evaluate_laplace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix using Laplace (add-one) smoothing instead of the fixed probability floor."""
    return experiments.evaluate_add_one_smoothing(inputs.passages(spark, data_dir))


def evaluate_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix using stop-word removal instead of the five-character minimum token length."""
    return experiments.evaluate_stop_word_removal(
        inputs.passages(spark, data_dir), STOP_WORDS.load(spark, data_dir)
    )


def evaluate_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix with stemming, along with the reduction in vocabulary size."""
    return experiments.evaluate_stemming(inputs.passages(spark, data_dir))


def evaluate_learned_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare uniform and learned priors at six block sizes."""
    return experiments.compare_priors(inputs.passages(spark, data_dir))


def parameter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confusion matrix for each combination of four minimum token lengths and four probability floors."""
    return experiments.parameter_grid(inputs.passages(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure model quality by fraction of training books used, to assess whether more labelling would help."""
    return experiments.learning_curve(inputs.passages(spark, data_dir))


def pruned_model_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the loss in model quality when each class is pruned to its most frequent terms."""
    return experiments.evaluate_pruned_models(inputs.passages(spark, data_dir))


def logistic_block_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for each held-out block using logistic regression on term counts."""
    return classify_with_regression(inputs.passages(spark, data_dir))


def self_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each unlabelled passage's header, body and footer weights by self-training on all passages."""
    return estimate_class_weights(inputs.passages(spark, data_dir))
