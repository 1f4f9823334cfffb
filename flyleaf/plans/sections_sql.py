"""DuckDB reference queries for ``plans.sections``."""

from flyleaf.plans.shared_sql import (
    ARCHIVE_NAME,
    cuts_cte,
    chars_from_closing_marker,
    chars_from_marker,
    chars_from_archive_name,
    header_matches_cte,
    lowercase_expr,
    section_tokens_cte,
)

_LOWERCASE_FILES_CTE = f"files AS MATERIALIZED (SELECT path, {lowercase_expr('text')} AS t FROM book_files)"


def _chars_from_notice(suffix: str, window: int = 20000) -> str:
    return chars_from_marker(
        "t", "this file should be named ", range(11), suffix, window
    )


EXTRACT_HEADER_SQL = (
    f"WITH {cuts_cte()} SELECT path, header_marker AS marker, header FROM cuts"
)

EXTRACT_FOOTER_SQL = (
    f"WITH {cuts_cte()} SELECT path, footer_marker AS marker, footer FROM cuts"
)

DROP_HEADER_SQL = f"WITH {cuts_cte()} SELECT path, body_start, rest FROM cuts"

DROP_FOOTER_SQL = f"""
WITH {cuts_cte()} SELECT path, closing_chars AS cut_chars, left(t, length(t) - closing_chars) AS kept FROM cuts"""

PUNCTUATED_HEADER_CUTS_SQL = rf"""
WITH {_LOWERCASE_FILES_CTE}, {header_matches_cte("files")},
pieces AS (
    SELECT path, generate_subscripts(list, 1) AS nth, len(list) AS n_pieces, length(unnest(list)) AS size
    FROM (SELECT path, string_split(left(t, 40001), '*') AS list FROM files)),
stars AS (
    SELECT path, (sum(size + 1) OVER (PARTITION BY path ORDER BY nth) - 1)::BIGINT AS start
    FROM pieces WHERE nth < n_pieces),
banners AS (
    SELECT path, start, unnest([-2, NULL, -1]) AS rank, unnest([false, true, true]) AS starts_body,
        start + length(unnest([
            regexp_extract(here, '(?s)^\*end the small print.{{0,30}}\*ver.{{0,10}}\*end\*'),
            regexp_extract(here,
                '(?s)^\*end the small print (for public domain)?.{{0,10}}\*ver.{{0,10}}\*end\*'),
            regexp_extract(here, '(?s)^\*\*\* start .{{0,8}}?{ARCHIVE_NAME} .{{1,70}}\*\*\*')])) AS stop
    FROM (SELECT path, start, substr(t, start + 1, 200) AS here FROM stars JOIN files USING (path))),
matches AS (
    SELECT path, rank, true AS starts_body, start, stop, header_stop FROM phrase_matches
    UNION ALL SELECT path, rank, starts_body, start, stop, stop FROM banners WHERE stop > start)
SELECT path, arg_min(header_stop, rank) AS header_end, arg_max(stop, start) FILTER (starts_body) AS body_start
FROM files LEFT JOIN matches USING (path) GROUP BY path"""

PUNCTUATED_FOOTER_CUTS_SQL = f"""
WITH {_LOWERCASE_FILES_CTE}
SELECT path, size - body_cut AS body_end, size - greatest(body_cut, footer_only, 1) AS footer_start
FROM (
    SELECT path, nullif(length(t), 0) AS size,
        greatest({_chars_from_notice(".txt")}, {_chars_from_notice(".zip")}, {chars_from_closing_marker("t")}) AS body_cut,
        greatest({_chars_from_notice(".txt", 25000)}, {chars_from_archive_name("t")}) AS footer_only
    FROM files)"""

EXTRACT_BODY_SQL = f"WITH {cuts_cte()} SELECT path, doc_key, status, body FROM cuts"

LABEL_SECTIONS_SQL = f"WITH {section_tokens_cte()} SELECT * FROM sections"

SPLIT_SECTIONS_SQL = f"""
WITH {section_tokens_cte()}
SELECT path, label,
    CASE WHEN doc_key IN (SELECT doc_key FROM holdout_keys) THEN 'test' ELSE 'train' END AS split, text
FROM sections"""

SECTION_GAPS_OVERLAPS_SQL = f"""
WITH {cuts_cte()},
sizes AS (
    SELECT path, body_start, length(t) AS n_chars, length(header) AS header_chars,
        length(body) AS body_chars, length(footer) AS footer_chars
    FROM cuts WHERE status = 'ok'),
positions AS (
    SELECT *, (i < header_chars)::INT + (i >= body_start AND i < body_start + body_chars)::INT
        + (i >= n_chars - footer_chars)::INT AS n_sections
    FROM (SELECT *, unnest(range(n_chars)) AS i FROM sizes))
SELECT path, n_chars, header_chars, body_chars, footer_chars,
    count(*) FILTER (n_sections = 0) AS gap_chars, count(*) FILTER (n_sections = 2) AS overlap_chars
FROM positions GROUP BY ALL"""

MARKER_USAGE_SQL = f"""
WITH {cuts_cte()}
SELECT header_marker, footer_marker, count(*) AS n_files, avg(length(header)) AS mean_header_chars,
    max(length(header)) AS max_header_chars, avg(length(footer)) AS mean_footer_chars
FROM cuts WHERE status = 'ok' GROUP BY ALL"""

SHELF_YIELD_SQL = f"""
WITH {cuts_cte()}
SELECT shelf, status, count(*) AS n_files, count(*) / sum(count(*)) OVER (PARTITION BY shelf) AS file_share,
    coalesce(sum(n_words), 0)::BIGINT AS n_words, coalesce(sum(length(body)), 0)::BIGINT AS body_chars
FROM cuts GROUP BY shelf, status"""

FREQUENT_TERMS_SQL = f"""
WITH {section_tokens_cte()}
SELECT label, term, count(*) AS est_cnt, (sum(count(*)) OVER (PARTITION BY label))::BIGINT AS class_tokens
FROM tokens GROUP BY label, term QUALIFY 1000 * est_cnt >= class_tokens"""
