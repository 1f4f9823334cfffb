"""Corpus-level queries over the Parquet tables in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2

from flyleaf.llm import (
    byte_bpe,
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    quality_ranker,
    quality_rules,
    substring_dedup,
    token_counts,
)
from flyleaf.operators.scaling import repartition_if_small


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> Path:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir).select("doc_id", "text"), "doc_id"
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its id. Null ids get -1, meaning no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds, lit(-1))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    deduped_df = line_dedup.remove_repeated_lines(read_table(spark, data_dir))
    return deduped_df.select("doc_id", "n_lines", "n_lines_removed", "text")


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded_df = byte_bpe.round_trip(
        _read_texts(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken")
    )
    return encoded_df.select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def counted_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each text, and flag texts that exceed a 4,096-token context window."""
    counts_df = token_counts.count_tokens(
        _read_texts(spark, data_dir), tokenizer_file("piece_bpe_32k.model")
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a trained quality model, using a pass threshold of 0.3.

    The labels of one of five folds are held out from training.
    """
    is_held_out = _assign_fold(5) == 0
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scored_df = quality_ranker.classify_quality(
        _read_texts(spark, data_dir), train_labels_df, pass_score=0.3
    )
    predicted = col("kept").cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 1,024 tokens and return each chunk's position."""
    chunks_df = packing.tokenise_and_chunk(
        _read_texts(spark, data_dir), tokenizer_file("byte_bpe_50k.json")
    )
    return packing.pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each text. One of four folds is held out from training."""
    is_held_out = _assign_fold(4) == 2
    filters = language_id.fit(read_table(spark, data_dir).filter(~is_held_out))
    predictions_df = language_id.identify_language(
        _read_texts(spark, data_dir), filters
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard_join.find_groups(_read_texts(spark, data_dir))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's statistics, whether it passes the quality rules, and which rules it fails."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results_df = quality_rules.apply_rules(read_table(spark, data_dir))
    return results_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation, and mark the one to keep."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that occur earlier in the corpus, and report the removed spans."""
    deduped_df = substring_dedup.remove_repeats(_read_texts(spark, data_dir))
    return deduped_df.select("doc_id", "n_words_removed", "removed_spans", "text")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match and group near-duplicate embeddings within each label, using a cosine similarity threshold of 0.93."""
    return embedding_dedup.find_groups(read_table(spark, data_dir, "embeddings"))
