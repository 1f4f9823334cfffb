"""DuckDB reference queries for ``plans.passages``."""

from flyleaf.plans.shared_sql import (
    CLASSES,
    blocks_cte,
    held_out,
    model,
    passage_tokens_cte,
    repeat_per_class,
    scored_tokens_cte,
    argmax_expr,
)

_TOKENS = r"""(
    SELECT passage_id, book_id, generate_subscripts(list, 1) - 1 AS pos, unnest(list) AS token
    FROM (SELECT *, regexp_extract_all(text, '\w{5,}') AS list FROM passages))"""
_CLASSIFICATION_CTES = (
    f"{passage_tokens_cte()}, {model()}, {scored_tokens_cte()}, {blocks_cte()}"
)
_FULL_BLOCK_TOKENS = (
    "(FROM scored QUALIFY count(*) OVER (PARTITION BY id, pos // 3) = 3)"
)
_POSTERIORS = f"""(
    SELECT *, {repeat_per_class("exp(loglik_#) / (exp(loglik_0) + exp(loglik_1) + exp(loglik_2)) AS post_#")}
    FROM blocks)"""

TOKENIZE_SQL = f"SELECT passage_id, pos, token FROM {_TOKENS}"

TERM_COUNTS_SQL = (
    f"SELECT book_id, token AS term, count(*) AS tf FROM {_TOKENS} GROUP BY ALL"
)

TOKEN_BLOCKS_SQL = f"""
SELECT passage_id, pos // 3 AS block_idx, list(token ORDER BY pos) AS tokens
FROM {_TOKENS} GROUP BY ALL HAVING count(*) = 3"""

HELD_OUT_BAGS_SQL = f"""
WITH {_CLASSIFICATION_CTES}
SELECT id AS passage_id, pos // 3 AS block_idx, term, label, count(*) AS tf
FROM {_FULL_BLOCK_TOKENS} GROUP BY ALL"""

CLASS_TOTALS_SQL = f"""
WITH {_CLASSIFICATION_CTES}
SELECT actual AS label,
    (SELECT count(*) FROM passages p WHERE p.label = actual AND NOT {held_out("book_id")}) AS n_passages,
    coalesce(sum(cnt), 0)::BIGINT AS n_tokens, count(term) AS n_terms,
    count(*) FILTER (cnt = 1) AS n_singletons
FROM {CLASSES} LEFT JOIN model ON model.label = actual GROUP BY actual"""

CLASS_TERM_COUNTS_SQL = (
    f"WITH {_CLASSIFICATION_CTES} SELECT label, term, cnt FROM model"
)

CLASS_DISTRIBUTIONS_SQL = f"WITH {_CLASSIFICATION_CTES} SELECT * FROM model"

DISTINCTIVE_TERMS_SQL = f"""
WITH {passage_tokens_cte()}, {model()}, {scored_tokens_cte("model")},
ratios AS (
    SELECT *, prob / greatest({repeat_per_class("CASE WHEN label <> # THEN prob_# END")}) AS ratio FROM scored)
SELECT label,
    row_number() OVER (PARTITION BY label ORDER BY printf('%.5e', ratio)::DOUBLE DESC, term)::INT AS place,
    term, cnt, ratio
FROM ratios QUALIFY place <= 50"""

TERM_PROBABILITY_SQL = f"""
WITH {_CLASSIFICATION_CTES}
SELECT id AS passage_id, pos // 3 AS block_idx, term, count(*) AS tf, {repeat_per_class("prob_#")}
FROM {_FULL_BLOCK_TOKENS} GROUP BY ALL"""

BLOCK_LIKELIHOOD_SQL = f"""
WITH {_CLASSIFICATION_CTES} SELECT id AS passage_id, block_idx, {repeat_per_class("loglik_#")} FROM blocks"""

BLOCK_POSTERIOR_SQL = f"""
WITH {_CLASSIFICATION_CTES}
SELECT id AS passage_id, block_idx, {repeat_per_class("loglik_#")}, {repeat_per_class("post_#")} FROM {_POSTERIORS}"""

CLASSIFY_BLOCKS_SQL = f"WITH {_CLASSIFICATION_CTES} SELECT id AS passage_id, block_idx, actual, predicted FROM blocks"

UNSEEN_TERMS_AND_TIES_SQL = f"""
WITH {_CLASSIFICATION_CTES},
triples AS (
    SELECT label AS actual, count(*) AS n, count(*) FILTER (own.cnt IS NULL) AS own_misses,
        count(*) FILTER (term NOT IN (SELECT term FROM model)) AS misses,
        {repeat_per_class("sum(ln(prob_#)) AS loglik_#")}
    FROM scored LEFT JOIN model own USING (label, term) GROUP BY id, label, pos // 3)
SELECT actual, coalesce(sum(n), 0)::BIGINT AS n_tokens, coalesce(sum(own_misses), 0)::BIGINT AS unseen_own,
    coalesce(sum(misses), 0)::BIGINT AS unseen_all, count(*) FILTER (n = 3) AS n_blocks,
    count(*) FILTER (misses = 3) AS blind_blocks,
    count(*) FILTER (n = 3 AND {argmax_expr()} IS NULL) AS tied_blocks
FROM {CLASSES} LEFT JOIN triples USING (actual) GROUP BY actual"""

CONFIDENT_ERRORS_SQL = f"""
WITH {_CLASSIFICATION_CTES},
errors AS (
    SELECT *, {argmax_expr()} AS predicted, scores[predicted + 1] - scores[actual + 1] AS margin FROM (
        SELECT id, label AS actual, count(*) AS n_tokens, {repeat_per_class("sum(ln(prob_#)) AS loglik_#")},
            [{repeat_per_class("loglik_#")}] AS scores
        FROM scored GROUP BY id, label)
    WHERE predicted <> actual)
SELECT actual, predicted,
    row_number() OVER (PARTITION BY actual, predicted ORDER BY round(margin, 3) DESC, id)::INT AS place,
    id AS passage_id, n_tokens, margin
FROM errors QUALIFY place <= 20"""

POSTERIOR_CALIBRATION_SQL = f"""
WITH {_CLASSIFICATION_CTES}
SELECT predicted, least(19, floor(20 * confidence::DECIMAL(7, 6)))::INT AS bin, count(*) AS n_blocks,
    count(*) FILTER (actual = predicted) AS n_correct, avg(confidence) AS mean_confidence
FROM (SELECT *, greatest({repeat_per_class("post_#")}) AS confidence FROM {_POSTERIORS}) GROUP BY ALL"""

BOILERPLATE_THRESHOLD_CURVE_SQL = f"""
WITH {_CLASSIFICATION_CTES}
SELECT threshold::INT AS threshold,
    count(*) FILTER (actual <> 1 AND score >= threshold) AS boilerplate_removed,
    count(*) FILTER (actual <> 1 AND score < threshold) AS boilerplate_kept,
    count(*) FILTER (actual = 1 AND score >= threshold) AS story_removed,
    count(*) FILTER (actual = 1 AND score < threshold) AS story_kept,
    boilerplate_removed / nullif(boilerplate_removed + story_removed, 0) AS removal_precision,
    boilerplate_removed / nullif(boilerplate_removed + boilerplate_kept, 0) AS removal_recall
FROM range(101) thresholds(threshold)
LEFT JOIN (SELECT actual, 100 * (post_0 + post_2)::DECIMAL(7, 6) AS score FROM {_POSTERIORS}) ON true
GROUP BY threshold"""
