"""Score blocks and whole texts with fitted word distributions.

Tokens are arranged in token groups: rows of a few consecutive tokens, one per column. A block that
fits in one group is scored by a few hash lookups within its row, with no aggregation and no shuffle.
A longer block is scored by summing its groups.

Unless stated otherwise, the operators expect lowercase texts whose other columns form a unique key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lead,
    monotonically_increasing_id,
    posexplode_outer,
)

from flyleaf.functions.decisions import posteriors, predict
from flyleaf.functions.text import terms
from flyleaf.operators import token_scan
from flyleaf.operators.lookup import (
    SCORE_COLUMNS,
    TermLookup,
    build_log_likelihood_lookup,
)
from flyleaf.operators.scaling import (
    repartition_for_compute,
    materialize,
    small_arrow_batches,
)
from flyleaf.operators.tokens import key_columns
from flyleaf.operators.training import TermCounts
from flyleaf.settings import BLOCK_SIZE, LABELS, MODEL, ModelSettings, require_positive

_MAX_TOKEN_GROUP_WIDTH = 5


def term_columns(width: int) -> list[str]:
    """Return the column names for a group of ``width`` tokens."""
    return [f"term_{i}" for i in range(width)]


def explode_token_groups(
    texts: DataFrame, tokens: Column, width: int, keep_rest: bool = False
) -> DataFrame:
    """Explode texts into ``(pos, term_0, ...)`` rows of ``width`` tokens, where ``pos`` is the first token's index.

    An incomplete last group is dropped, or padded with nulls if ``keep_rest`` is set.
    """
    keys = key_columns(texts)
    last_start = f"size(_tokens) - {1 if keep_rest else width}"
    fields = ", ".join(
        f"get(_tokens, pos + {i}) AS {name}"
        for i, name in enumerate(term_columns(width))
    )
    starts = f"IF({last_start} < 0, NULL, sequence(0, {last_start}, {width}))"
    tokenized = texts.select(*keys, tokens.alias("_tokens"))
    return tokenized.selectExpr(
        *keys, f"inline(transform({starts}, pos -> struct(pos AS pos, {fields})))"
    )


def _choose_token_group_width(block_size: int) -> int:
    require_positive("block_size", block_size)
    return max(
        width
        for width in range(1, _MAX_TOKEN_GROUP_WIDTH + 1)
        if block_size % width == 0
    )


def sum_lookup_values(lookup: TermLookup) -> list[Column]:
    """Return a sum aggregate for each value column of the lookup, keeping the column names."""
    return [expr(f"sum({name}) AS {name}") for name in lookup.per_token]


def score_blocks(
    texts: DataFrame,
    tokens: Column,
    lookup: TermLookup,
    block_sizes: Sequence[int] = (BLOCK_SIZE,),
    is_materialized: bool = False,
) -> DataFrame:
    """Sum the lookup values for each full block, returning one row per text and ``(block_size, block_idx)``.

    Each block size splits a text independently, starting at its first token. The token groups of a long
    block are summed map-side, before any shuffle, and long sizes with the same group width share their
    lookups. Sizes that cannot share lookups scan the texts separately. In that case the texts are computed
    once and reused, unless ``is_materialized`` indicates that they are cheap to rescan.
    """
    keys = key_columns(texts)
    sizes_by_branch: dict[tuple[int, bool], list[int]] = {}
    for size in dict.fromkeys(block_sizes):
        sizes_by_branch.setdefault(
            (_choose_token_group_width(size), size > _MAX_TOKEN_GROUP_WIDTH), []
        ).append(size)

    if len(sizes_by_branch) > 1 and not is_materialized:
        if lookup.fits_broadcast:
            texts = texts.repartition(*keys)
        else:
            texts, tokens = materialize(texts.withColumn("text", tokens)), col("text")

    def score_branch(width: int, sizes: list[int]) -> DataFrame:
        scored = lookup.add_to(
            explode_token_groups(texts, tokens, width),
            term_columns(width),
            keep_terms=False,
        )
        if sizes == [width]:
            block_key_exprs = [
                f"{width} AS block_size",
                f"pos div {width} AS block_idx",
            ]
            return scored.selectExpr(*keys, *block_key_exprs, *lookup.per_token)
        return (
            scored.selectExpr(
                "*", f"stack({len(sizes)}, {', '.join(map(str, sizes))}) AS block_size"
            )
            .groupBy(*keys, "block_size", expr("pos div block_size AS block_idx"))
            .agg(count("*").alias("n_strips"), *sum_lookup_values(lookup))
            .filter(f"n_strips * {width} = block_size")
            .drop("n_strips")
        )

    return reduce(
        DataFrame.unionByName,
        (score_branch(width, sizes) for (width, _), sizes in sizes_by_branch.items()),
    )


def score_texts(texts: DataFrame, tokens: Column, lookup: TermLookup) -> DataFrame:
    """Return one row per text, with ``n_tokens`` and the lookup values summed over all its tokens."""
    keys = key_columns(texts)
    token_rows = texts.select(*keys, posexplode_outer(tokens).alias("pos", "term"))
    return (
        lookup.add_to(token_rows)
        .groupBy(*keys)
        .agg(count("term").alias("n_tokens"), *sum_lookup_values(lookup))
    )


def score_raw_texts(texts: DataFrame, min_length: int, lookup: TermLookup) -> DataFrame:
    """Score mixed-case, corpus-scale texts like ``score_texts``, preserving duplicate rows.

    Tokens are never exploded into rows. Texts are dictionary-encoded in shards, and only the shard
    vocabularies are joined to the lookup, whether or not it is small enough to broadcast.
    """
    fields = ", ".join(
        [
            *(f"`{name}` {dtype}" for name, dtype in texts.drop("text").dtypes),
            "n_tokens long",
        ]
    )
    encoded = texts.withColumn("text", col("text").cast("binary")).mapInArrow(
        lambda batches: token_scan.encode_shards(batches, min_length),
        f"rows array<struct<{fields}>>, codes binary, vocabulary array<string>",
    )
    with small_arrow_batches(texts.sparkSession):
        shards = materialize(encoded.withColumn("shard", monotonically_increasing_id()))
    scored_terms = lookup.add_to(
        shards.selectExpr("shard AS owner", "posexplode(vocabulary) AS (code, term)")
    )
    cogroup_inputs = shards.selectExpr(
        "shard AS owner", "rows", "codes"
    ), scored_terms.drop("term")
    grouped_shards, grouped_terms = (
        repartition_for_compute(df, "owner").groupBy("owner") for df in cogroup_inputs
    )
    schema = ", ".join([fields, *(f"{name} double" for name in lookup.per_token)])
    return grouped_shards.cogroup(grouped_terms).applyInArrow(
        token_scan.sum_shard, schema
    )


def classify_blocks(
    texts: DataFrame,
    model: TermCounts,
    settings: ModelSettings = MODEL,
    block_sizes: Sequence[int] = (BLOCK_SIZE,),
) -> DataFrame:
    """Return ``loglik_0`` to ``loglik_2`` and the ``predicted`` class for each full block, using uniform priors."""
    tokens = terms(col("text"), settings.min_length)
    scored = score_blocks(
        texts, tokens, build_log_likelihood_lookup(model, settings.floor), block_sizes
    )
    return scored.withColumn("predicted", predict(SCORE_COLUMNS, "block_size"))


def with_posteriors(scored: DataFrame) -> DataFrame:
    """Add ``post_0`` to ``post_2``, the three likelihoods normalised to sum to 1."""
    return scored.withColumns(
        {f"post_{c}": p for c, p in zip(LABELS, posteriors(SCORE_COLUMNS))}
    )


def count_predictions(
    predictions: DataFrame, all_keys: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Count the predictions per class, as ``pred_0`` to ``pred_2``, for every key in ``all_keys``."""
    class_counts = [
        expr(f"count_if(predicted = {label}) AS pred_{label}") for label in LABELS
    ]
    combined = predictions.unionByName(all_keys, allowMissingColumns=True)
    return combined.groupBy(*all_keys.columns).agg(*extra_aggs, *class_counts)


def merge_consecutive_blocks(blocks: DataFrame, key: str) -> DataFrame:
    """Merge each text's consecutive blocks of the same class into ``(first_block, n_blocks, predicted)``.

    Window partitions are bounded: each holds the blocks of a single text, which originally fit in one row.
    """
    window = Window.partitionBy(key).orderBy("block_idx")
    next_prediction = lead("predicted").over(window)
    first_block = lag("block_idx", default=-1).over(window) + 1
    return (
        blocks.select(key, "block_idx", "predicted", next_prediction.alias("following"))
        .filter("predicted IS DISTINCT FROM following")
        .withColumn("first_block", first_block)
        .selectExpr(
            key, "first_block", "block_idx - first_block + 1 AS n_blocks", "predicted"
        )
    )
