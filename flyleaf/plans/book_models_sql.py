"""DuckDB reference queries for the results of ``plans.book_models``."""

from flyleaf.plans.corpus_sql import (
    EQUAL_CHUNKS_SQL,
    LENGTH_GATE_CLASSIFY_SQL,
    MERGE_DELIVERIES_SQL,
)
from flyleaf.plans.shared_sql import (
    CLASSES,
    DOC_KEY,
    N_WORDS,
    NORMALIZED,
    PREDICTED,
    BLOCK_SIZES,
    PREDICTION_COUNTS,
    blocks_cte,
    cuts_cte,
    chars_from_closing_marker,
    held_out,
    metrics_query,
    model,
    passage_tokens_cte,
    repeat_per_class,
    scored_tokens_cte,
    section_tokens_cte,
    tokenize_expr,
)

_FOLD = "('0x' || left(md5('123:' || doc_key), 8))::BIGINT % 5"


def _fold_sql(fold: int) -> str:
    return f"""(
WITH {model(f"{_FOLD} <> {fold}")}, {scored_tokens_cte(f"tokens WHERE {_FOLD} = {fold}")}, {blocks_cte()}
SELECT {fold} AS fold, actual, {PREDICTION_COUNTS} FROM {CLASSES} LEFT JOIN blocks USING (actual) GROUP BY actual)"""


HELD_OUT_CONFUSION_SQL = f"""
WITH {section_tokens_cte()}, {model()}, {scored_tokens_cte()}, {blocks_cte()}
SELECT 3 AS block_size, actual, {PREDICTION_COUNTS} FROM {CLASSES} LEFT JOIN blocks USING (actual) GROUP BY actual"""

BLOCK_SIZE_SWEEP_SQL = f"""
WITH {section_tokens_cte()}, {model()}, {scored_tokens_cte()}, {blocks_cte(BLOCK_SIZES)},
cells AS (SELECT block_size, actual, predicted, count(*) AS n FROM blocks GROUP BY ALL)
{metrics_query(BLOCK_SIZES, "cells", "block_size")}"""

RUN_REQUESTED_EVALUATIONS_SQL = rf"""
WITH {section_tokens_cte()},
requests AS (
    SELECT request_id, try_cast(block_size AS INT) AS size,
        replace(replace(regexp_escape(input_glob), '\*', '[^/]*'), '\?', '[^/]') AS pattern,
        coalesce(input_glob <> '' AND output_dir <> ''
            AND regexp_full_match(num_output_files, '[0-9]{{1,9}}') AND try_cast(num_output_files AS INT) > 0
            AND regexp_full_match(block_size, '[0-9]{{1,9}}') AND size > 0, false) AS valid
    FROM run_requests),
members AS MATERIALIZED (
    SELECT request_id, size, path AS id FROM requests, book_files
    WHERE valid AND regexp_full_match(path, pattern)),
models AS (
    SELECT request_id, term, {repeat_per_class("max(prob) FILTER (label = #) AS prob_#")} FROM (
        SELECT request_id, label, term, count(*) / sum(count(*)) OVER (PARTITION BY request_id, label) AS prob
        FROM members JOIN tokens USING (id) WHERE NOT held_out GROUP BY request_id, label, term)
    GROUP BY ALL),
blocks AS (
    SELECT *, {PREDICTED} AS predicted FROM (
        SELECT request_id, label AS actual, {repeat_per_class("sum(ln(coalesce(prob_#, 1e-8))) AS loglik_#")}
        FROM members JOIN tokens USING (id) LEFT JOIN models USING (request_id, term) WHERE held_out
        GROUP BY request_id, id, label, size, pos // size HAVING count(*) = size))
SELECT request_id, actual, valid,
    {repeat_per_class("CASE WHEN valid THEN count(*) FILTER (predicted = #) END AS pred_#")}
FROM (FROM requests, {CLASSES}) LEFT JOIN blocks USING (request_id, actual)
GROUP BY request_id, actual, valid"""

EVALUATE_TWO_CLASS_SQL = f"""
WITH {section_tokens_cte()},
model AS (
    SELECT label % 2 AS label, term, count(*) / sum(count(*)) OVER (PARTITION BY label % 2) AS prob
    FROM tokens WHERE NOT held_out GROUP BY label % 2, term),
{scored_tokens_cte()}, {blocks_cte(BLOCK_SIZES)},
pooled AS (
    SELECT block_size, actual % 2 AS actual, (loglik_1 > loglik_0 + 1e-10)::INT AS predicted FROM blocks),
matrix AS (
    SELECT block_size, actual, count(*) FILTER (predicted = 0) AS pred_0,
        count(*) FILTER (predicted = 1) AS pred_1, count(*) FILTER (predicted = actual) AS correct
    FROM (FROM {BLOCK_SIZES}, {CLASSES} WHERE actual < 2) LEFT JOIN pooled USING (block_size, actual)
    GROUP BY block_size, actual)
SELECT * EXCLUDE (correct), correct / nullif(pred_0 + pred_1, 0) AS class_recall,
    correct / nullif(CASE actual WHEN 0 THEN sum(pred_0) OVER run ELSE sum(pred_1) OVER run END, 0)
        AS class_precision
FROM matrix WINDOW run AS (PARTITION BY block_size)"""

CROSS_VALIDATE_SQL = f"""
WITH {section_tokens_cte()} SELECT * FROM ({" UNION ALL ".join(map(_fold_sql, range(5)))})"""

TRAIN_AND_SAVE_MODEL_SQL = f"WITH {section_tokens_cte()}, {model()} SELECT * FROM model"

SCORE_NEW_BOOKS_SQL = f"""
WITH {section_tokens_cte()}, {model()},
delivered AS (
    SELECT id, 0 AS label, generate_subscripts(list, 1) - 1 AS pos, unnest(list) AS term
    FROM (SELECT delivery_id AS id, {tokenize_expr("any_value(text)")} AS list
        FROM book_deliveries WHERE NOT withdrawn GROUP BY delivery_id)),
{scored_tokens_cte("delivered")}, {blocks_cte("(VALUES (15)) sizes(block_size)")}
SELECT id AS delivery_id, min(block_idx) AS first_block, count(*) AS n_blocks, predicted
FROM (SELECT *, block_idx - row_number() OVER (PARTITION BY id, predicted ORDER BY block_idx) AS stretch
    FROM blocks)
GROUP BY id, predicted, stretch"""

REFRESH_MODEL_SQL = f"""
WITH earlier AS ({TRAIN_AND_SAVE_MODEL_SQL}),
later AS (WITH {section_tokens_cte(f"({MERGE_DELIVERIES_SQL})")}, {model()} SELECT * FROM model)
SELECT label, term, coalesce(earlier.cnt, 0) AS old_cnt, coalesce(later.cnt, 0) AS new_cnt,
    later.prob AS new_prob
FROM earlier FULL JOIN later USING (label, term) WHERE old_cnt <> new_cnt"""

CHUNK_CLASS_PROFILE_SQL = f"""
WITH {passage_tokens_cte()}, {model("true")},
gated AS (SELECT path FROM ({LENGTH_GATE_CLASSIFY_SQL})),
chunk_tokens AS (
    SELECT path, chunk_idx, unnest({tokenize_expr("chunk")}) AS term
    FROM ({EQUAL_CHUNKS_SQL}) JOIN gated USING (path)),
{scored_tokens_cte("chunk_tokens")},
chunks AS (
    SELECT chunk_idx, {PREDICTED} AS predicted FROM (
        SELECT path, chunk_idx, {repeat_per_class("sum(ln(prob_#)) AS loglik_#")} FROM scored GROUP BY ALL))
SELECT chunk_idx::INT AS chunk_idx, (SELECT count(*) FROM gated) - count(predicted) AS n_blank, {PREDICTION_COUNTS}
FROM range(245) positions(chunk_idx) LEFT JOIN chunks USING (chunk_idx) GROUP BY chunk_idx"""


def _evaluation_sql(model_name: str, source: str) -> str:
    return f"""(
WITH fitted AS (WITH {section_tokens_cte(source)}, {model()} SELECT * FROM model),
{passage_tokens_cte()}, {scored_tokens_cte("tokens", source="fitted")}, {blocks_cte()}
SELECT '{model_name}' AS model, actual, {PREDICTION_COUNTS} FROM {CLASSES} LEFT JOIN blocks USING (actual) GROUP BY actual)"""


APPROVE_REFRESHED_MODEL_SQL = f"""
WITH matrices AS ({_evaluation_sql("old", "book_files")} UNION ALL {_evaluation_sql("new", f"({MERGE_DELIVERIES_SQL})")}),
judged AS MATERIALIZED (
    SELECT *, avg([pred_0, pred_1, pred_2][actual + 1] / nullif(pred_0 + pred_1 + pred_2, 0))
        OVER (PARTITION BY model) AS balanced_accuracy
    FROM matrices)
SELECT *, (model = 'new') = (
    SELECT coalesce(max(balanced_accuracy) FILTER (model = 'new') >= max(balanced_accuracy) - 1e-14, false) FROM judged
) AS in_service FROM judged"""

_WEEKLY_DELIVERIES = """(SELECT DISTINCT delivery_id::VARCHAR AS path, date_trunc('week', received_at)::DATE AS week_start, text
    FROM book_deliveries WHERE NOT withdrawn)"""

DELIVERY_DRIFT_SQL = f"""
WITH fitted AS MATERIALIZED ({TRAIN_AND_SAVE_MODEL_SQL}), {section_tokens_cte(_WEEKLY_DELIVERIES)},
weeks AS (
    SELECT week_start, count(*) AS n_deliveries, count(*) FILTER (status = 'ok') AS n_ok,
        count(*) FILTER (status = 'no_header') AS n_no_header
    FROM cuts GROUP BY week_start),
pooled AS (SELECT week_start, label, term, count(*) AS n FROM tokens JOIN cuts ON id = path GROUP BY ALL),
counts AS (
    SELECT week_start, label, term, coalesce(n, 0) AS n, coalesce(cnt, 0) AS cnt
    FROM pooled FULL JOIN (FROM fitted, weeks) USING (week_start, label, term)),
shares AS (
    SELECT *, n / nullif(sum(n) OVER pool, 0) AS p, cnt / nullif(sum(cnt) OVER pool, 0) AS q,
        n * greatest(sum(cnt) OVER pool, 1) - cnt * sum(n) OVER pool AS rise
    FROM counts WINDOW pool AS (PARTITION BY week_start, label))
SELECT week_start, label, n_deliveries, n_ok, n_no_header, coalesce(sum(n), 0)::BIGINT AS n_tokens,
    coalesce(sum(n) FILTER (cnt = 0), 0)::BIGINT AS n_unseen,
    sum(p * log2(if(p > 0, 2 * p / (p + q), 1)) + q * log2(if(q > 0, 2 * q / (p + q), 1))) / 2 AS divergence,
    coalesce((list(term ORDER BY rise DESC, term) FILTER (rise > 0))[:10], []) AS rising
FROM (FROM weeks, (SELECT actual AS label FROM {CLASSES})) LEFT JOIN shares USING (week_start, label) GROUP BY ALL"""

READABLE_STORIES_SQL = rf"""
WITH {section_tokens_cte()},
model AS (
    SELECT label % 2 AS label, term, count(*) / sum(count(*)) OVER (PARTITION BY label % 2) AS prob
    FROM tokens GROUP BY label % 2, term),
pieces AS (
    SELECT path, generate_subscripts(list, 1) AS nth, unnest(list) AS piece
    FROM (SELECT path, regexp_extract_all(text, '[^\r\n]+|[\r\n]+') AS list FROM book_files)),
numbered AS MATERIALIZED (
    SELECT *, count(*) FILTER (regexp_full_match(piece, '[\r\n]{{2,}}') AND piece <> chr(13) || chr(10))
        OVER (PARTITION BY path ORDER BY nth ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS paragraph
    FROM pieces),
{scored_tokens_cte(f"(SELECT path, paragraph, unnest({tokenize_expr('piece')}) AS term FROM numbered)")},
gains AS (
    SELECT path, cut, sum(gain) AS gain FROM (
        SELECT path, paragraph + 1 AS cut, ln(prob_1 / prob_0) AS gain FROM scored
        UNION ALL SELECT path, paragraph + 1, 0 FROM numbered
        UNION ALL SELECT path, 0, 0 FROM book_files WHERE text IS NOT NULL)
    GROUP BY ALL),
leads AS (SELECT path, cut, sum(gain) OVER (PARTITION BY path ORDER BY cut) AS so_far FROM gains),
best AS (
    SELECT path, a.cut AS story_from, b.cut AS story_to, max(b.cut) OVER book AS n_paragraphs
    FROM leads a JOIN leads b USING (path) WHERE a.cut <= b.cut WINDOW book AS (PARTITION BY path)
    QUALIFY b.so_far - a.so_far >= max(b.so_far - a.so_far) OVER book - 1e-7),
chosen AS (FROM best QUALIFY row_number() OVER (PARTITION BY path ORDER BY story_from, story_to DESC) = 1),
stories AS (
    SELECT path, n_paragraphs, story_from, story_to, coalesce(
        string_agg(piece, '' ORDER BY nth) FILTER (paragraph >= story_from AND paragraph < story_to), '') AS story
    FROM chosen LEFT JOIN numbered USING (path) GROUP BY ALL)
SELECT * FROM (SELECT path FROM book_files) LEFT JOIN stories USING (path)"""


def _marker_selection_ctes(train_condition: str = "true") -> str:
    """Build the CTEs for marker selection.

    ``bodies`` holds the model's predicted boundaries, ``picks`` the markers learned from the books that
    match ``train_condition``, and ``learned_cuts`` the result of applying those markers to all books.
    """
    return f"""
WITH RECURSIVE {passage_tokens_cte()}, {model("true")},
gated AS MATERIALIZED (SELECT path, {NORMALIZED} AS t FROM book_files WHERE {N_WORDS} BETWEEN 17500 AND 300000),
book_tokens AS (
    SELECT path, term, sum(length(term)) OVER (PARTITION BY path ORDER BY nth) AS stop FROM (
        SELECT path, generate_subscripts(list, 1) AS nth, unnest(list) AS term
        FROM (SELECT path, regexp_extract_all(t, '[a-z0-9]+|[^a-z0-9]+') AS list FROM gated))
    QUALIFY regexp_full_match(term, '[a-z0-9]{{5,}}')),
{scored_tokens_cte("(FROM book_tokens UNION ALL SELECT path, '', 0 FROM gated)")},
leads AS (
    SELECT path, stop, lead(stop - length(term)) OVER book AS next_start,
        sum(ln(prob_0 / prob_1)) OVER book AS as_start, sum(ln(prob_1 / prob_2)) OVER book AS as_end
    FROM scored WINDOW book AS (PARTITION BY path ORDER BY stop)),
peaks AS MATERIALIZED (SELECT *, max(as_end) OVER (PARTITION BY path ORDER BY stop DESC) AS peak FROM leads),
starts AS (
    SELECT path, first(next_start ORDER BY stop) AS body_start, first(peak ORDER BY stop) AS best_end
    FROM (FROM peaks QUALIFY as_start + peak >= max(as_start + peak) OVER (PARTITION BY path) - 1e-7) GROUP BY path),
bodies AS MATERIALIZED (
    SELECT path, body_start, max(stop) AS body_end FROM starts JOIN peaks USING (path)
    WHERE as_end >= best_end - 1e-7 GROUP BY ALL HAVING body_start < max(stop)),
words AS (
    SELECT path, word, n_chars, sum(length(word) + 1) OVER (PARTITION BY path ORDER BY nth) - length(word) - 1 AS start
    FROM (SELECT path, n_chars, generate_subscripts(list, 1) AS nth, unnest(list) AS word
        FROM (SELECT path, length(t) AS n_chars, string_split(t, ' ') AS list FROM gated))
    QUALIFY word <> ''),
phrases AS MATERIALIZED (
    SELECT path, n_chars, start, unnest([array_to_string(run[:n], ' ') FOR n IN range(1, len(run) + 1)]) AS phrase
    FROM (SELECT *, list(word) OVER (PARTITION BY path ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
        FROM words)),
judged AS MATERIALIZED (
    SELECT 'header' AS side, path, phrase, abs(max(start) + length(phrase) - body_start) <= 50 AS hit
    FROM phrases JOIN bodies USING (path) WHERE start <= 40000 GROUP BY path, phrase, body_start
    UNION ALL SELECT 'footer', path, phrase, abs(min(start) - body_end) <= 50
    FROM phrases JOIN bodies USING (path) WHERE n_chars - start - length(phrase) <= 20000
    GROUP BY path, phrase, body_end),
learners AS MATERIALIZED (FROM bodies WHERE {train_condition}),
picks(side, place, phrase, n_hits, n_misses, uncut) AS (
    SELECT unnest(['header', 'footer']), 0, '', 0::BIGINT, 0::BIGINT, (SELECT list(path) FROM learners)
    UNION ALL (
        WITH tallies AS (
            SELECT side, phrase, count(*) FILTER (hit) AS hits, count(*) FILTER (NOT hit) AS misses, list(path) AS cut
            FROM (SELECT side, unnest(uncut) AS path FROM picks) JOIN judged USING (side, path) GROUP BY ALL
            HAVING hits - misses >= greatest(2, (SELECT count(*) / 100 FROM learners))
        ), leaders AS (
            FROM tallies QUALIFY row_number() OVER (
                PARTITION BY side ORDER BY misses - hits, len(string_split(phrase, ' ')) DESC, phrase) = 1)
        SELECT side, place + 1, leaders.phrase, hits, misses, [own FOR own IN uncut IF NOT list_contains(cut, own)]
        FROM picks JOIN leaders USING (side))),
learned_cuts AS MATERIALIZED (
    SELECT path, side, phrase, if(side = 'header', start + length(phrase), n_chars - start)::BIGINT AS removed
    FROM phrases JOIN (SELECT side, place, phrase FROM picks) USING (phrase)
    WHERE if(side = 'header', start <= 40000, n_chars - start - length(phrase) <= 20000)
    QUALIFY row_number() OVER (PARTITION BY path, side ORDER BY place, removed DESC) = 1)"""


LEARN_MARKERS_SQL = f"""{_marker_selection_ctes()}
SELECT side, place, phrase, n_hits, n_misses, len(uncut) AS n_uncut FROM picks WHERE place > 0"""

VALIDATE_MARKERS_SQL = f"""{_marker_selection_ctes(f"NOT {held_out(DOC_KEY)}")}, {cuts_cte()},
removals AS (
    SELECT 'learned' AS markers, side, path, removed FROM learned_cuts
    UNION ALL SELECT 'hand_picked', 'header', path, body_start FROM cuts
    UNION ALL SELECT 'hand_picked', 'footer', path, nullif({chars_from_closing_marker("coalesce(rest, t)")}, 0) FROM cuts),
tested AS (
    SELECT path, unnest(['header', 'footer']) AS side, unnest([body_start, length(t) - body_end]) AS margin,
        body_end - body_start AS body_chars
    FROM bodies JOIN gated USING (path) ANTI JOIN learners USING (path))
SELECT markers, side, count(*) FILTER (abs(removed - margin) <= 50) AS n_hits,
    count(*) FILTER (abs(removed - margin) > 50) AS n_misses, count(margin) - count(removed) AS n_uncut,
    coalesce(sum(least(removed - margin, body_chars)) FILTER (removed > margin), 0)::BIGINT AS story_lost,
    coalesce(sum(margin - least(coalesce(removed, 0), margin)), 0)::BIGINT AS boilerplate_kept
FROM (FROM (VALUES ('learned'), ('hand_picked')) kinds(markers), (VALUES ('header'), ('footer')) sides(side))
LEFT JOIN tested USING (side) LEFT JOIN removals USING (markers, side, path) GROUP BY ALL"""

STRIP_WITH_LEARNED_MARKERS_SQL = f"""{_marker_selection_ctes()},
stories AS (
    SELECT path, opening.phrase AS header_marker, closing.phrase AS footer_marker,
        substr(left(t, length(t) - coalesce(closing.removed, 0)), opening.removed + 1) AS story
    FROM gated LEFT JOIN (FROM learned_cuts WHERE side = 'header') opening USING (path)
    LEFT JOIN (FROM learned_cuts WHERE side = 'footer') closing USING (path))
SELECT path, {DOC_KEY} AS doc_key,
    CASE WHEN text IS NULL THEN 'no_text' WHEN {N_WORDS} < 17500 THEN 'too_short'
        WHEN {N_WORDS} > 300000 THEN 'too_long' WHEN story IS NULL THEN 'no_header'
        WHEN story = '' THEN 'empty_body' ELSE 'ok' END AS status,
    header_marker, footer_marker, nullif(story, '') AS body
FROM book_files LEFT JOIN stories USING (path)"""
