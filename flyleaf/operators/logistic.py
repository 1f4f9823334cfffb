"""A logistic regression block classifier, used as a baseline for the word distribution model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flyleaf.functions.text import terms
from flyleaf.operators.scaling import build_parameter_grid, materialize
from flyleaf.operators.splits import split_passages
from flyleaf.operators.tokens import split_into_blocks
from flyleaf.settings import BLOCK_SIZE, LABELS, MODEL, ModelSettings

_MAX_ITERATIONS = 2**31 - 1


def fit_regression(
    blocks: DataFrame,
    n_features: int = 1 << 15,
    penalty: float = 0.01,
    tolerance: float = 1e-6,
) -> PipelineModel:
    """Fit a multinomial logistic regression to ``(label, tokens)`` blocks, iterating until convergence.

    Term counts are hashed into ``n_features`` buckets, so the coefficients broadcast on each iteration
    have a fixed size regardless of vocabulary size. Terms whose hashes collide share a weight.
    """
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_features
    )
    regression = LogisticRegression(
        family="multinomial", regParam=penalty, tol=tolerance, maxIter=_MAX_ITERATIONS
    )
    # One empty block per class keeps all three in the model even if a class has no examples.
    empty_blocks = build_parameter_grid(blocks.sparkSession, label=LABELS).selectExpr(
        "label", "array() AS tokens"
    )
    examples = materialize(blocks.select("label", "tokens").unionByName(empty_blocks))
    return Pipeline(stages=[hashing_tf, regression]).fit(examples)


def classify_with_regression(
    passages: DataFrame,
    settings: ModelSettings = MODEL,
    block_size: int = BLOCK_SIZE,
    **fit_options: float,
) -> DataFrame:
    """Fit a model to the training blocks with ``fit_regression`` and classify each held-out block."""
    tokens = terms(col("text"), settings.min_length)
    train, test = (
        split_into_blocks(split, tokens, block_size)
        for split in split_passages(passages, settings.holdout)
    )
    scored = fit_regression(train, **fit_options).transform(test)
    return scored.withColumn(
        "probability", vector_to_array(col("probability"))
    ).selectExpr(
        "passage_id",
        "block_idx",
        "actual",
        "int(prediction) AS predicted",
        *(f"probability[{label}] AS prob_{label}" for label in LABELS),
    )
