"""DuckDB reference queries for ``plans.runs``."""

from flyleaf.plans.shared_sql import CLASSES, PREDICTION_COUNTS, metrics_query

VALID_LOG_CTES = """
usable AS MATERIALIZED (
    SELECT DISTINCT * FROM block_predictions WHERE actual IN (0, 1, 2) AND predicted IN (0, 1, 2)),
runs AS (SELECT DISTINCT run_id, block_size FROM usable),
cells AS (SELECT run_id, block_size, actual, predicted, count(*) AS n FROM usable GROUP BY ALL)"""

CONFUSION_COUNTS_SQL = (
    f"WITH {VALID_LOG_CTES} SELECT * EXCLUDE (n), n AS n_blocks FROM cells"
)

CONFUSION_MATRIX_SQL = f"""
WITH {VALID_LOG_CTES}
SELECT run_id, block_size, actual, {PREDICTION_COUNTS}
FROM (FROM runs, {CLASSES}) LEFT JOIN usable USING (run_id, block_size, actual) GROUP BY ALL"""

CONFUSION_REPORT_SQL = f"""
WITH matrices AS ({CONFUSION_MATRIX_SQL})
SELECT run_id, block_size, 0 AS line_no, 'n-gram length: ' || block_size AS line FROM matrices
UNION SELECT run_id, block_size, 1, '     0     1     2' FROM matrices
UNION SELECT run_id, block_size, actual + 2, concat_ws(' ', actual || ':', pred_0, pred_1, pred_2)
FROM matrices"""

REPORT_FILES_SQL = f"""
SELECT run_id, string_agg(line || chr(10), '' ORDER BY block_size, line_no) AS text
FROM ({CONFUSION_REPORT_SQL}) GROUP BY run_id"""

METRICS_SUMMARY_SQL = (
    f"WITH {VALID_LOG_CTES} {metrics_query('runs', 'cells', 'run_id, block_size')}"
)

ACCURACY_SQL = f"SELECT * EXCLUDE (metric, class_name) FROM ({METRICS_SUMMARY_SQL}) WHERE metric = 'accuracy'"

CLASS_RECALL_SQL = (
    f"SELECT * EXCLUDE (metric) FROM ({METRICS_SUMMARY_SQL}) WHERE metric = 'recall'"
)

CLASS_PRECISION_SQL = (
    f"SELECT * EXCLUDE (metric) FROM ({METRICS_SUMMARY_SQL}) WHERE metric = 'precision'"
)

MAJORITY_BASELINE_SQL = f"""
WITH {VALID_LOG_CTES},
per_class AS (
    SELECT run_id, block_size, c, count(*) FILTER (actual = c) AS n_actual,
        count(*) FILTER (predicted = c) AS n_predicted,
        count(*) FILTER (actual = c AND predicted = c) AS n_right,
        count(*) FILTER (actual = c AND actual % 2 = predicted % 2) AS n_right_side
    FROM usable, range(3) labels(c) GROUP BY ALL)
SELECT run_id, block_size, sum(n_actual)::BIGINT AS n_blocks, sum(n_right) / n_blocks AS accuracy,
    max(n_actual) / n_blocks AS baseline, avg(n_right / nullif(n_actual, 0)) AS balanced_accuracy,
    avg(2 * n_right / nullif(n_actual + n_predicted, 0)) AS macro_f1,
    sum(n_right_side) / n_blocks AS boilerplate_accuracy
FROM per_class GROUP BY run_id, block_size"""

WORST_BOOKS_SQL = f"""
WITH {VALID_LOG_CTES}
SELECT run_id, block_size, row_number() OVER (run ORDER BY n_wrong DESC, book_id)::INT AS place,
    book_id, n_blocks, n_wrong, n_wrong / sum(n_wrong) OVER run AS error_share
FROM (SELECT run_id, block_size, book_id, count(*) AS n_blocks,
        count(*) FILTER (predicted <> actual) AS n_wrong
    FROM usable GROUP BY ALL)
WHERE n_wrong > 0 WINDOW run AS (PARTITION BY run_id, block_size) QUALIFY place <= 10"""

ERRORS_BY_POSITION_SQL = f"""
WITH {VALID_LOG_CTES}
SELECT block_size, actual, tenth::INT AS tenth, count(*) AS n_blocks,
    count(*) FILTER (predicted <> actual) AS n_wrong, n_wrong / n_blocks AS error_rate
FROM (SELECT *, 10 * (row_number() OVER (section ORDER BY block_idx) - 1) // count(*) OVER section AS tenth
    FROM usable WINDOW section AS (PARTITION BY run_id, block_size, book_id, actual))
GROUP BY block_size, actual, tenth"""

RUN_COMPARISON_SQL = f"""
WITH {VALID_LOG_CTES}
SELECT run_id AS run_a, run_b, block_size,
    count(*) FILTER (predicted = actual AND later = actual) AS both_right,
    count(*) FILTER (predicted = actual AND later <> actual) AS only_a_right,
    count(*) FILTER (predicted <> actual AND later = actual) AS only_b_right,
    count(*) FILTER (predicted <> actual AND later <> actual) AS both_wrong,
    count(*) FILTER (predicted <> later) AS n_changed
FROM (SELECT *, lead(run_id) OVER same AS run_b, lead(predicted) OVER same AS later
    FROM usable WINDOW same AS (PARTITION BY block_size, book_id, actual, block_idx ORDER BY run_id))
WHERE run_b IS NOT NULL GROUP BY run_id, run_b, block_size"""

METRICS_FROM_REPORTS_SQL = rf"""
WITH spelled AS (SELECT path, content, regexp_extract_all(content, '(?s).') AS chars FROM run_reports),
texts AS (
    SELECT path, CASE WHEN len([c FOR c IN chars[2:len(chars):2] IF c <> chr(10)]) = 0
        THEN array_to_string(chars[1:len(chars):2], '') ELSE content END AS text
    FROM spelled),
files AS (
    SELECT path, [line FOR line IN [trim(raw, ' ' || chr(13)) FOR raw IN string_split(text, chr(10))]
        IF line <> ''] AS lines
    FROM texts),
runs AS MATERIALIZED (
    SELECT path, lines, try_cast(lines[1][16:] AS BIGINT) AS block_size FROM files
    WHERE len(lines) = 5 AND regexp_full_match(lines[1], 'n-gram length: [0-9]{{1,15}}')
        AND list_bool_and(
            [regexp_full_match(lines[c + 3], c || ':( [0-9]{{1,15}}){{3}}') FOR c IN range(3)])),
cells AS (
    SELECT path, block_size, actual, predicted,
        string_split(lines[actual + 3], ' ')[predicted + 2]::BIGINT AS n
    FROM runs, {CLASSES}, range(3) guesses(predicted))
SELECT path, metric, class_name, block_size, value FROM ({metrics_query("runs", "cells", "path, block_size")})"""
