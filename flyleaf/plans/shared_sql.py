"""Pieces of the DuckDB statements that the ``*_sql`` modules hold for testing the queries.

The statements work row by row and character by character, with none of the library's shortcuts,
so that a mistake in one does not repeat itself in the other.
"""

from __future__ import annotations

ARCHIVE_NAME = "project quillmere"
HEADER_PHRASES = (
    "online distributed proofreading team",
    "distributed proofreaders",
    "produced by",
    ARCHIVE_NAME,
    "ebook",
    "etext",
    "text file",
)
CLASSES = "(VALUES (0), (1), (2)) classes(actual)"
BLOCK_SIZES = "(VALUES (3), (5), (10), (15), (20), (25)) sizes(block_size)"
PREDICTION_COUNTS = ", ".join(
    f"count(*) FILTER (predicted = {c}) AS pred_{c}" for c in range(3)
)


def repeat_per_class(template: str) -> str:
    """A select list that repeats the template with ``#`` replaced by each label."""
    return ", ".join(template.replace("#", str(label)) for label in range(3))


def lowercase_expr(text: str) -> str:
    """Unicode lower case, including the two mappings that DuckDB simplifies."""
    dotted = f"replace({text}, chr(304), 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def tokenize_expr(text: str, min_length: int = 5) -> str:
    return f"regexp_extract_all({lowercase_expr(text)}, '[a-z0-9]{{{min_length},}}')"


def held_out(key: str) -> str:
    return f"(md5('123:' || {key}) < '4ccccccd')"


def argmax_expr(score: str = "loglik_#") -> str:
    """The class with the strictly greatest score, or null."""
    a, b, c = (score.replace("#", str(label)) for label in range(3))
    return f"""CASE WHEN {a} > greatest({b}, {c}) + 1e-10 THEN 0
        WHEN {b} > greatest({a}, {c}) + 1e-10 THEN 1 WHEN {c} > greatest({a}, {b}) + 1e-10 THEN 2 END"""


PREDICTED = f"coalesce({argmax_expr()}, 2)"
DOC_KEY = f"replace(replace({lowercase_expr('path')}, 'hdfs://archive.example:8020/corpus/', ''), '.txt', '')"
N_WORDS = r"(len(regexp_extract_all(text, '\w+')) + (text = '' OR regexp_matches(text, '^\W+\w'))::INT)"
NORMALIZED = (
    rf"regexp_replace({lowercase_expr('text')}, '[\t-\r -&(-/:-@\[-`{{-~]+', ' ', 'g')"
)


def header_matches_cte(source: str) -> str:
    """``phrase_matches``: per path and phrase, the start of its last occurrence in the window of ``t``."""
    phrases = ", ".join(
        f"({rank}, '{phrase}')" for rank, phrase in enumerate(HEADER_PHRASES)
    )
    return f"""
phrase_windows AS (
    SELECT path, rank, phrase, left(t, 40000 + length(phrase)) AS head
    FROM {source}, (VALUES {phrases}) phrases(rank, phrase)),
phrase_matches AS (
    SELECT path, rank, phrase, length(head) + 1 - instr(reverse(regexp_replace(head, '[^ -~]', '?', 'g')),
            reverse(phrase)) AS stop,
        stop - length(phrase) AS start,
        CASE WHEN phrase <> '{ARCHIVE_NAME}' THEN stop WHEN starts_with(head, phrase) THEN length(phrase) END
            AS header_stop
    FROM phrase_windows WHERE contains(head, phrase))"""


def chars_from_marker(
    text: str, before: str, gaps: range, after: str, window: int = 20000
) -> str:
    """The characters from the leftmost ``before``, gap, ``after`` that at most ``window`` follow."""
    after_pattern = after.replace(".", r"\.")
    lengths = [
        f"length(regexp_extract(right({text}, {window + len(before) + gap + len(after)}),"
        f" '(?s){before}.{{{gap}}}{after_pattern}.*'))"
        for gap in gaps
    ]
    return f"greatest({', '.join(lengths)})"


def chars_from_closing_marker(text: str) -> str:
    return chars_from_marker(text, "end", range(1, 11), ARCHIVE_NAME)


def chars_from_archive_name(text: str) -> str:
    return chars_from_marker(text, "", range(1), ARCHIVE_NAME)


def cuts_cte(source: str = "book_files") -> str:
    """``cuts``: each file of the source with its normalised text, sections and status."""
    return f"""
files AS MATERIALIZED (
    SELECT *, {DOC_KEY} AS doc_key, {N_WORDS} AS n_words, {NORMALIZED} AS t FROM {source}),
{header_matches_cte("files")},
headers AS (
    SELECT path, arg_min(phrase, rank) FILTER (header_stop IS NOT NULL) AS header_marker,
        arg_min(header_stop, rank) AS header_end, max(stop) AS body_start
    FROM phrase_matches GROUP BY path),
ends AS MATERIALIZED (
    SELECT *, left(t, header_end) AS header, substr(t, body_start + 1) AS rest,
        {chars_from_closing_marker("t")} AS closing_chars, {chars_from_archive_name("t")} AS name_chars
    FROM files LEFT JOIN headers USING (path)),
cuts AS MATERIALIZED (
    SELECT *, left(rest, length(rest) - {chars_from_closing_marker("rest")}) AS story,
        CASE WHEN t <> '' THEN right(t, greatest(closing_chars, name_chars, 1)) END AS footer,
        CASE WHEN closing_chars > name_chars THEN 'closing' WHEN name_chars > 0 THEN 'name'
            WHEN t <> '' THEN 'none' END AS footer_marker,
        CASE WHEN text IS NULL THEN 'no_text' WHEN n_words < 17500 THEN 'too_short'
            WHEN n_words > 300000 THEN 'too_long' WHEN header IS NULL THEN 'no_header'
            WHEN story = '' THEN 'empty_body' ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN story END AS body
    FROM ends)"""


def section_tokens_cte(source: str = "book_files") -> str:
    """``sections`` of the usable files, and their ``tokens``."""
    return f"""{cuts_cte(source)},
sections AS (
    SELECT path, unnest([0, 1, 2]) AS label, doc_key, unnest([header, body, footer]) AS text
    FROM cuts WHERE status = 'ok'),
tokens AS MATERIALIZED (
    SELECT path AS id, doc_key, label, held_out, generate_subscripts(list, 1) - 1 AS pos, unnest(list) AS term
    FROM (SELECT *, {held_out("doc_key")} AS held_out, {tokenize_expr("text")} AS list FROM sections))"""


def passage_tokens_cte(min_length: int = 5, name: str = "tokens") -> str:
    """The tokens of the labelled passages."""
    return f"""
{name} AS MATERIALIZED (
    SELECT passage_id AS id, book_id, label, held_out, generate_subscripts(list, 1) - 1 AS pos,
        unnest(list) AS term
    FROM (SELECT *, {held_out("book_id")} AS held_out, {tokenize_expr("text", min_length)} AS list
        FROM passages WHERE label IN (0, 1, 2)))"""


def model(trains: str = "NOT held_out") -> str:
    """``model``: the word distributions of the tokens that meet a condition."""
    return f"""
model AS MATERIALIZED (
    SELECT label, term, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY label) AS prob
    FROM tokens WHERE {trains} GROUP BY label, term)"""


def scored_tokens_cte(
    tested: str = "tokens WHERE held_out", floor: str = "1e-8", source: str = "model"
) -> str:
    """``scored``: tokens with their probability in each class."""
    joins = " ".join(
        f"LEFT JOIN {source} m{c} ON m{c}.term = t.term AND m{c}.label = {c}"
        for c in range(3)
    )
    return f"""
scored AS (SELECT t.*, {repeat_per_class(f"coalesce(m#.prob, {floor}) AS prob_#")} FROM (FROM {tested}) t {joins})"""


def blocks_cte(sizes: str = "(VALUES (3)) sizes(block_size)") -> str:
    """``blocks``: the full blocks of the scored tokens, with their scores and prediction."""
    return f"""
blocks AS (
    SELECT *, {PREDICTED} AS predicted FROM (
        SELECT id, label AS actual, block_size, pos // block_size AS block_idx,
            {repeat_per_class("sum(ln(prob_#)) AS loglik_#")}
        FROM scored, {sizes} GROUP BY ALL HAVING count(*) = block_size))"""


def metrics_query(runs: str, cells: str, keys: str) -> str:
    """The seven metrics of each of ``runs``, from ``cells`` with ``actual``, ``predicted`` and ``n``."""
    return f"""
SELECT *, ((2000 * n_correct::HUGEINT + n_blocks) // nullif(2 * n_blocks, 0)) / 1000 AS value FROM (
    SELECT {keys}, metric, class_name,
        coalesce(sum(n) FILTER (counts AND actual = predicted), 0)::BIGINT AS n_correct,
        coalesce(sum(n) FILTER (counts), 0)::BIGINT AS n_blocks
    FROM (
        SELECT *, CASE metric WHEN 'recall' THEN actual = c WHEN 'precision' THEN predicted = c
            ELSE true END AS counts
        FROM {runs} LEFT JOIN {cells} USING ({keys}), (VALUES ('accuracy', 'all', NULL),
            ('recall', 'header', 0), ('recall', 'novel', 1), ('recall', 'footer', 2),
            ('precision', 'header', 0), ('precision', 'novel', 1), ('precision', 'footer', 2)
        ) kinds(metric, class_name, c))
    GROUP BY ALL)"""


def histogram_query(banded: str) -> str:
    """The 500-bin histogram of rows ``(band, n_words)``."""
    return f"""
SELECT band, bin, lo + bin * (hi - lo) / 500 AS bin_from, lo + (bin + 1) * (hi - lo) / 500 AS bin_to,
    count(*) AS n_books
FROM (
    SELECT *, CASE WHEN hi = lo THEN 0 ELSE least(499, 500 * (n_words - lo) // (hi - lo)) END::INT AS bin
    FROM (SELECT *, min(n_words) OVER own AS lo, max(n_words) OVER own AS hi
        FROM {banded} WHERE n_words IS NOT NULL WINDOW own AS (PARTITION BY band)))
GROUP BY band, bin, lo, hi"""
