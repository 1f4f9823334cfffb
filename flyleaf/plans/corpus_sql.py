"""DuckDB reference queries for the results of ``plans.corpus``."""

from flyleaf.plans.shared_sql import (
    DOC_KEY,
    N_WORDS,
    NORMALIZED,
    held_out,
    histogram_query,
)

_KEYS = f"(SELECT path, {DOC_KEY} AS doc_key FROM book_files)"
_LENGTHS = f"(SELECT *, {N_WORDS} AS n_words FROM book_files)"
_N_IN_BAND = "count(*) FILTER (n_words BETWEEN 17500 AND 300000) AS n_in_band"
_MEAN_PAGES = (
    "avg(n_words) FILTER (n_words BETWEEN 30000 AND 150000) / 300 AS mean_pages"
)

DOC_KEYS_SQL = f"SELECT *, count(*) OVER (PARTITION BY doc_key) AS n_paths FROM {_KEYS}"

HELD_OUT_BOOKS_SQL = f"SELECT * FROM {_KEYS} WHERE {held_out('doc_key')}"

TRAIN_COMPLEMENT_SQL = (
    f"SELECT doc_key FROM {_KEYS} EXCEPT ALL SELECT doc_key FROM holdout_keys"
)

DOC_LENGTHS_SQL = f"SELECT path, n_words FROM {_LENGTHS}"

LENGTH_GATE_CLASSIFY_SQL = f"""
SELECT path, n_words, text FROM {_LENGTHS} WHERE n_words BETWEEN 17500 AND 300000"""

LENGTH_GATE_SENTIMENT_SQL = f"""
SELECT path, n_words, text FROM {_LENGTHS} WHERE n_words BETWEEN 35000 AND 150000"""

LENGTH_BAND_COUNT_SQL = f"SELECT {_N_IN_BAND} FROM {_LENGTHS}"

MEAN_PAGES_SQL = f"SELECT {_MEAN_PAGES} FROM {_LENGTHS}"

CORPUS_LENGTH_SUMMARY_SQL = f"""
SELECT CASE WHEN grouping(shelf) = 1 THEN 'all' ELSE 'shelf' END AS scope, shelf,
    count(*) AS n_files, {_N_IN_BAND}, {_MEAN_PAGES}
FROM {_LENGTHS} GROUP BY ROLLUP (shelf)"""

LENGTH_HISTOGRAM_SQL = f"""
WITH lengths AS (SELECT 'all' AS band, n_words FROM {_LENGTHS})
SELECT * EXCLUDE (band) FROM ({histogram_query("lengths")})"""

NORMALIZE_TEXT_SQL = f"SELECT path, {NORMALIZED} AS normalized FROM book_files"

EQUAL_CHUNKS_SQL = r"""
SELECT path, chunk_idx::INT AS chunk_idx, len(piece) AS n_words,
    coalesce(array_to_string(piece, ' '), '') AS chunk
FROM (
    SELECT path, unnest(range(245)) AS chunk_idx,
        unnest([words[i * len(words) // 245 + 1 : (i + 1) * len(words) // 245] FOR i IN range(245)]) AS piece
    FROM (SELECT path, regexp_extract_all(text, '\w+') AS words FROM book_files WHERE text IS NOT NULL))"""

MERGE_DELIVERIES_SQL = """
SELECT path, shelf, delivery_id,
    CASE WHEN delivery_id IS NULL THEN 'kept' WHEN path IN (SELECT path FROM book_files) THEN 'replaced'
        ELSE 'added' END AS outcome, text
FROM (
    FROM (SELECT *, false AS withdrawn FROM book_files UNION ALL BY NAME FROM book_deliveries)
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, delivery_id DESC NULLS LAST) = 1)
WHERE NOT withdrawn"""
