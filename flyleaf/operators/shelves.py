"""Figures per shelf that also add up to a figure for the whole corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    zeroifnull,
)

from flyleaf.functions.text import lower_case, terms
from flyleaf.settings import MODEL


def rollup_shelves(shelves: DataFrame, *merged: Column) -> DataFrame:
    """Merge one row per shelf into rows of ``scope`` 'shelf' and one of ``scope`` 'all'.

    A rollup would send every input row through the aggregation twice, and would give no total
    for an empty corpus.
    """
    values = [name for name in shelves.columns if name != "shelf"]
    scoped = shelves.selectExpr(
        "stack(2, 'shelf', shelf, 'all', NULL) AS (scope, shelf)", *values
    )
    total = shelves.sparkSession.sql("SELECT 'all' AS scope")
    return (
        scoped.unionByName(total, allowMissingColumns=True)
        .groupBy("scope", "shelf")
        .agg(*merged)
    )


def estimate_vocabulary(
    books: DataFrame, min_length: int = MODEL.min_length, sketch_bits: int = 15
) -> DataFrame:
    """Per shelf and overall, the exact ``n_tokens`` and an estimate ``n_terms`` of the distinct ones.

    Only HyperLogLog sketches are shuffled, never terms. With 15 bits a sketch takes at most 32 kB
    and has a standard error of 0.6%.
    """
    tokens = books.select(
        "shelf", explode_outer(terms(lower_case("text"), min_length)).alias("term")
    )
    shelves = tokens.groupBy("shelf").agg(
        count("term").alias("n_tokens"),
        hll_sketch_agg("term", sketch_bits).alias("sketch"),
    )
    return rollup_shelves(
        shelves,
        zeroifnull(F.sum("n_tokens")).alias("n_tokens"),
        hll_sketch_estimate(hll_union_agg("sketch", True)).alias("n_terms"),
    )
