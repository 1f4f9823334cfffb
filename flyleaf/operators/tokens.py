"""Split texts into rows of tokens, blocks and chunks.

Each operator replaces the ``text`` column and passes all other columns through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, posexplode

from flyleaf.functions.text import words
from flyleaf.settings import CHUNKS_PER_BOOK, require_positive


def key_columns(texts: DataFrame) -> list[str]:
    """Return the names of all columns except ``text``."""
    return [name for name in texts.columns if name != "text"]


def explode_tokens(
    texts: DataFrame, tokens: Column, output_col: str = "term"
) -> DataFrame:
    """Return one row per token, with its position ``pos`` in the text."""
    exploded = texts.select(
        *key_columns(texts), posexplode(tokens).alias("pos", output_col)
    )
    return exploded.withColumn("pos", col("pos").cast("long"))


def count_term_frequencies(texts: DataFrame, tokens: Column) -> DataFrame:
    """Compute the frequency ``tf`` of each ``term``, grouped by the key columns."""
    exploded = texts.select(*key_columns(texts), explode(tokens).alias("term"))
    return exploded.groupBy(*exploded.columns).agg(count("*").alias("tf"))


def split_into_blocks(texts: DataFrame, tokens: Column, block_size: int) -> DataFrame:
    """Return ``(block_idx, tokens)`` for consecutive, non-overlapping blocks, dropping a trailing partial block."""
    require_positive("block_size", block_size)
    keys = key_columns(texts)
    blocks = expr(
        f"CASE WHEN size(tokens) >= {block_size} THEN"
        f" transform(sequence(1, size(tokens) - {block_size} + 1, {block_size}),"
        f" first -> slice(tokens, first, {block_size})) END"
    )
    return (
        texts.select(*keys, tokens.alias("tokens"))
        .select(*keys, posexplode(blocks).alias("block_idx", "tokens"))
        .withColumn("block_idx", col("block_idx").cast("long"))
    )


def count_block_terms(texts: DataFrame, tokens: Column, block_size: int) -> DataFrame:
    """Compute ``(block_idx, term, tf)`` for each distinct term in each block, without a shuffle."""
    keys = [*key_columns(texts), "block_idx"]
    return (
        split_into_blocks(texts, tokens, block_size)
        .selectExpr(*keys, "tokens", "explode(array_distinct(tokens)) AS term")
        .selectExpr(
            *keys, "term", f"{block_size}L - size(array_remove(tokens, term)) AS tf"
        )
    )


def split_into_equal_chunks(
    texts: DataFrame, n_chunks: int = CHUNKS_PER_BOOK
) -> DataFrame:
    """Split each non-null raw text into ``n_chunks`` rows of ``(chunk_idx, n_words, chunk)``.

    Chunk boundaries use integer arithmetic, so no word is dropped and chunk sizes differ by at most one.
    """
    require_positive("n_chunks", n_chunks)
    keys = key_columns(texts)
    start, end = (
        f"({index} * size(words) div {n_chunks})" for index in ("i", "(i + 1)")
    )
    chunks = expr(
        f"CASE WHEN words IS NOT NULL THEN transform(sequence(0L, {n_chunks - 1}L),"
        f" i -> slice(words, int({start}) + 1, int({end} - {start}))) END"
    )
    return (
        texts.select(*keys, words(col("text")).alias("words"))
        .select(*keys, posexplode(chunks).alias("chunk_idx", "words"))
        .selectExpr(
            *keys,
            "chunk_idx",
            "bigint(size(words)) AS n_words",
            "array_join(words, ' ') AS chunk",
        )
    )
