"""Learned quality filter: rank documents with a Bradley-Terry model, then apply a quantile cutoff.

A document's raw score (the ``merit`` column) is linear in its text features. The odds that it is
preferred to another document are the exponential of the difference between their raw scores.
"""

from __future__ import annotations

import math
import zlib
from functools import partial
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
)

from flyleaf.llm import batches
from flyleaf.llm.documents import text_or_empty
from flyleaf.operators.scaling import materialize

_MAX_WORD_LENGTH = 16
_LENGTH_SCALES = 2.0 ** np.arange(1, 12)

_PAIRS_PER_ROW = 4
_RIDGE_PENALTY = 1e-4
_TOLERANCE = 1e-12

# The raw score histogram has at most 2 * _MAX_RAW_SCORE * _BINS_PER_SCORE_UNIT + 1 bins.
_MAX_RAW_SCORE = 100
_BINS_PER_SCORE_UNIT = 256

_QUANTILE_GRID = np.arange(1001) / 1000


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    pass_score: float = 0.5,
    rows_per_class: int = 5000,
) -> DataFrame:
    """Rank all documents and flag the lowest for removal. ``labels`` has ``doc_id`` and ``quality`` (0 or 1).

    The ranker is trained on a hash-based sample of at most ``rows_per_class`` labelled documents per
    class, using pairs that prefer label 1 to label 0. The cutoff is the ``drop_share`` quantile of
    all raw scores. If ``drop_share`` is omitted, it is fitted in steps of 0.001 to minimise the
    number of misclassified labelled documents.

    Returns one row per input row: ``doc_id``, ``merit``, ``score``, ``kept`` and ``cut_quantile``.
    ``score`` is a logistic function of the raw score, from 0 to 1, that equals ``pass_score`` at the cutoff.

    Identical texts get identical scores, and null and empty texts are scored like any other. Null,
    conflicting and unmatched labels are ignored. If either class is missing, all raw scores are 0,
    and if no label is 0, the fitted cutoff keeps everything. Other columns are ignored. Scoring is
    linear in text length, and an empty table produces no rows.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    consistent_labels = labels_by_doc.agg(avg("quality").alias("quality")).filter(
        "quality IN (0, 1)"
    )
    labels = materialize(
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )

    weights = fit_pairwise_ranker(
        _sample_pairwise_differences(
            *_sample_training_features(docs, labels, rows_per_class)
        )
    )
    raw_score = batches.map_texts(
        lambda: partial(_compute_raw_scores, weights), "double"
    )
    scored = materialize(docs.select("doc_id", raw_score.alias("merit")))

    n_below, n_positive_below, n_negative_below = _compute_cumulative_counts(
        scored.join(labels, "doc_id", "left")
    )
    if drop_share is None:
        drop_share = _fit_drop_fraction(n_below, n_positive_below, n_negative_below)
    cutoff = (
        float(_find_quantile_edges(n_below, drop_share)) / _BINS_PER_SCORE_UNIT
        - _MAX_RAW_SCORE
    )
    score = 1 / (1 + exp(cutoff - col("merit")) * (1 / pass_score - 1))
    return scored.withColumns(
        {"score": score, "kept": score >= pass_score, "cut_quantile": lit(drop_share)}
    )


def extract_features(text: bytes) -> np.ndarray:
    """Return a text's features, each from 0 to about 1: byte and word-length distributions, repetition and length."""
    words, lines = text.split(), text.split(b"\n")
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    byte_counts = np.bincount(
        np.minimum(np.frombuffer(text, np.uint8), 128), minlength=129
    )
    word_lengths = np.minimum(
        np.fromiter(map(len, words), np.intp, len(words)), _MAX_WORD_LENGTH
    )
    repetition = [
        len(set(words)) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        len(set(lines)) / len(lines),
        len(zlib.compress(text, 1)) / (len(text) + 16),
    ]
    length_counts = np.bincount(word_lengths, minlength=_MAX_WORD_LENGTH + 1)
    ratios = np.concatenate(
        [byte_counts / n_bytes, length_counts / n_words, repetition]
    )
    return np.concatenate([np.sqrt(ratios), np.exp(-len(words) / _LENGTH_SCALES)])


def fit_pairwise_ranker(differences: np.ndarray) -> np.ndarray:
    """Fit weights that minimise the ridge-penalised logistic loss on feature differences (positive minus negative)."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ candidate)).mean()
            + _RIDGE_PENALTY / 2 * candidate @ candidate
        )

    # Newton's method with backtracking line search, which converges because the loss is strongly convex.
    while n_pairs:
        misrank_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = _RIDGE_PENALTY * weights - misrank_prob @ differences / n_pairs
        hessian = (
            (differences.T * (misrank_prob * (1 - misrank_prob)))
            @ differences
            / n_pairs
        )
        step = np.linalg.solve(hessian + _RIDGE_PENALTY * np.eye(n_features), gradient)
        if gradient @ step < _TOLERANCE:
            break
        while loss(weights - step) > loss(weights) - gradient @ step / 4:
            step /= 2
        weights -= step
    return weights


def _extract_batch_features(texts: pa.Array) -> pa.Array:
    return batches.to_list_array(
        [extract_features(text) for text in batches.as_bytes(texts)]
    )


def _compute_raw_scores(weights: np.ndarray, texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            math.fsum(extract_features(text) * weights)
            for text in batches.as_bytes(texts)
        ]
    )


def _sample_training_features(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> list[np.ndarray]:
    """Return the feature matrices of the sampled positive (label 1) and negative (label 0) documents, in hash order."""
    hash_order = [xxhash64("doc_id"), "doc_id"]
    positives, negatives = (
        labels.filter(col("quality") == q).orderBy(*hash_order).limit(rows_per_class)
        for q in (1, 0)
    )
    sample = docs.select("doc_id", "text").join(
        broadcast(positives.unionByName(negatives)), "doc_id"
    )
    texts = sample.groupBy("doc_id", "quality").agg(
        F.max(text_or_empty()).alias("text")
    )
    features = batches.map_texts(
        lambda: _extract_batch_features, "array<double>"
    ).alias("features")
    table = (
        texts.select(hash_order[0].alias("place"), "quality", features)
        .toArrow()
        .sort_by("place")
    )
    matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(extract_features(b"")))
    )
    return [matrix[table["quality"].to_numpy() == quality] for quality in (1, 0)]


def _sample_pairwise_differences(
    positives: np.ndarray, negatives: np.ndarray
) -> np.ndarray:
    """Pair each row with a few rows of the other class, sampled with a fixed seed, and return the differences."""
    if not len(positives) or not len(negatives):
        return positives[:0]
    pair_indices = np.arange(_PAIRS_PER_ROW * max(len(positives), len(negatives)))
    return (
        positives[pair_indices % len(positives)]
        - negatives[np.random.default_rng(0).permutation(pair_indices) % len(negatives)]
    )


def _compute_cumulative_counts(scored: DataFrame) -> np.ndarray:
    """Count the rows below each bin edge of the raw score histogram: in total, with label 1 and with label 0."""
    max_bin = _MAX_RAW_SCORE * _BINS_PER_SCORE_UNIT
    score_bin = greatest(
        least(floor(col("merit") * _BINS_PER_SCORE_UNIT), lit(max_bin)), lit(-max_bin)
    )
    label_counts = [count_if(col("quality") == quality) for quality in (1, 0)]
    histogram = np.zeros((2 * max_bin + 2, 3), np.int64)
    for bin_index, *counts in (
        scored.groupBy(score_bin).agg(count("*"), *label_counts).collect()
    ):
        histogram[bin_index + max_bin + 1] = counts
    return histogram.cumsum(axis=0).T


def _find_quantile_edges(
    n_below: np.ndarray, quantiles: np.ndarray | float
) -> np.ndarray:
    """Return the index of the bin edge closest to each quantile, using the middle edge within a run of empty bins."""
    distinct_counts = np.unique(n_below)
    target_counts = quantiles * n_below[-1]
    nearest = distinct_counts[
        np.searchsorted((distinct_counts[:-1] + distinct_counts[1:]) / 2, target_counts)
    ]
    return (
        n_below.searchsorted(nearest, "left") + n_below.searchsorted(nearest, "right")
    ) // 2


def _fit_drop_fraction(
    n_below: np.ndarray, n_positive_below: np.ndarray, n_negative_below: np.ndarray
) -> float:
    """Return the drop fraction with the fewest misclassifications, breaking ties by the widest margin to a labelled score."""
    if not n_negative_below[-1]:
        return 0.0
    edges = _find_quantile_edges(n_below, _QUANTILE_GRID)
    n_labelled = n_positive_below + n_negative_below
    errors = (n_positive_below - n_negative_below)[edges]
    gap_start, gap_stop = (
        n_labelled.searchsorted(n_labelled[edges], side) for side in ("left", "right")
    )
    best_edge = edges[
        np.lexsort((-np.minimum(edges - gap_start, gap_stop - edges), errors))[0]
    ]
    return float(np.median(_QUANTILE_GRID[edges == best_edge]))
