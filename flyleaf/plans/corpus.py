"""Queries for the document keys, lengths and plain-text representations of the stored corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from flyleaf.functions.text import normalize
from flyleaf.operators import lengths, shelves, splits, tokens
from flyleaf.plans import inputs
from flyleaf.settings import CLASSIFY_BAND, COMPARE_BAND, PAGE_COUNT_BAND, LengthBand
from flyleaf.sources.book_store import CorpusStore
from flyleaf.sources.folders import new_scratch_path
from flyleaf.sources.tables import BOOK_DELIVERIES, BOOK_FILES, HOLDOUT_KEYS


def _load_keyed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.with_doc_key(BOOK_FILES.load(spark, data_dir).select("path"))


def doc_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's document key and the number of paths that share it."""
    return splits.with_paths_per_key(_load_keyed_paths(spark, data_dir)).select(
        "path", "doc_key", "n_paths"
    )


def held_out_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic 30% test split of the books."""
    return splits.split_books(_load_keyed_paths(spark, data_dir)).test


def train_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all book keys minus the manually maintained test list, counting duplicates as ``EXCEPT ALL`` does."""
    return splits.subtract_keys(
        _load_keyed_paths(spark, data_dir), HOLDOUT_KEYS.load(spark, data_dir)
    )


def doc_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count of each raw file."""
    return lengths.with_word_count(inputs.books(spark, data_dir)).select(
        "path", "n_words"
    )


def _load_books_in_band(
    spark: SparkSession, data_dir: str, band: LengthBand
) -> DataFrame:
    return lengths.filter_with_word_count(inputs.books(spark, data_dir), band).select(
        "path", "n_words", "text"
    )


def length_gate_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books with 17,500 to 300,000 words, the range that the classifier uses."""
    return _load_books_in_band(spark, data_dir, CLASSIFY_BAND)


def length_gate_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books with 35,000 to 150,000 words, which are similar enough in length to compare chunk by chunk."""
    return _load_books_in_band(spark, data_dir, COMPARE_BAND)


def length_band_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books within the classifier's length band."""
    return lengths.filter_by_length(inputs.books(spark, data_dir)).agg(
        count("*").alias("n_in_band")
    )


def mean_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean page count of the books with 30,000 to 150,000 words."""
    return lengths.summarize_lengths(
        _load_books_in_band(spark, data_dir, PAGE_COUNT_BAND)
    ).select("mean_pages")


def corpus_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the file count, number of books of usable length and mean page count, per shelf and overall."""
    return lengths.summarize_by_shelf(
        lengths.with_word_count(inputs.books(spark, data_dir))
    )


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of book lengths with 500 equal-width bins."""
    return lengths.compute_histograms(
        doc_lengths(spark, data_dir), {"all": LengthBand()}
    ).drop("band")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each book and collapse its whitespace and punctuation to single spaces."""
    return inputs.books(spark, data_dir).select(
        "path", normalize(col("text")).alias("normalized")
    )


def equal_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each book into 245 ordered chunks of nearly equal word count."""
    return tokens.split_into_equal_chunks(
        inputs.books(spark, data_dir).select("path", "text")
    )


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens and estimate distinct terms per shelf and overall, to size a model before training."""
    return shelves.estimate_vocabulary(inputs.books(spark, data_dir))


def merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected files into a stored copy of the corpus, delete withdrawn ones and return the result."""
    corpus = CorpusStore.create(
        BOOK_FILES.load(spark, data_dir), new_scratch_path(spark, "corpus")
    )
    corpus.merge(BOOK_DELIVERIES.load(spark, data_dir))
    return corpus.read().select("path", "shelf", "delivery_id", "outcome", "text")
