"""Count how many times a column is evaluated, across all the Spark jobs that an operation triggers."""

from __future__ import annotations

from pyspark import Accumulator
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import udf


def with_evaluation_counter(
    spark: SparkSession, column: Column | str, return_type: str = "string"
) -> tuple[Column, Accumulator]:
    """Wrap a column in an identity UDF and return it with an accumulator that counts its evaluations."""
    n_evaluations = spark.sparkContext.accumulator(0)

    def count_evaluation(value):
        n_evaluations.add(1)
        return value

    return udf(count_evaluation, return_type)(column), n_evaluations
