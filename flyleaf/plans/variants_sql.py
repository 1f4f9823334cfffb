"""DuckDB SQL equivalents of the queries in ``plans.variants``."""

from flyleaf.plans.shared_sql import (
    CLASSES,
    BLOCK_SIZES,
    PREDICTION_COUNTS,
    blocks_cte,
    lowercase_expr,
    model,
    passage_tokens_cte,
    repeat_per_class,
    scored_tokens_cte,
    tokenize_expr,
    argmax_expr,
)

_CONFUSION_MATRIX = f"{PREDICTION_COUNTS} FROM {CLASSES} LEFT JOIN blocks USING (actual) GROUP BY actual"
_SAMPLE_BUCKET = "('0x' || substr(md5('123:' || book_id), 9, 8))::BIGINT % 100"


def _class_token_count_sql(source: str) -> str:
    return f"(SELECT coalesce(sum(cnt), 0) FROM {source} WHERE label = actual)::BIGINT"


def _grid_point_sql(min_length: int, floor_exp: int) -> str:
    return f"""(
WITH {passage_tokens_cte(min_length)}, {model()}, {scored_tokens_cte(floor=f"1e{floor_exp}")}, {blocks_cte()}
SELECT {min_length} AS min_length, {floor_exp} AS floor_exp, actual, {_CONFUSION_MATRIX})"""


def _learning_curve_point_sql(percent: int) -> str:
    return f"""(
WITH {model(f"NOT held_out AND {_SAMPLE_BUCKET} < {percent}")}, {scored_tokens_cte()}, {blocks_cte()}
SELECT {percent} AS train_percent, actual, {_class_token_count_sql("model")} AS train_tokens, {_CONFUSION_MATRIX})"""


def _pruned_model_sql(max_terms: int) -> str:
    return f"""(
WITH kept AS (
    FROM model QUALIFY row_number() OVER (PARTITION BY label ORDER BY cnt DESC, term) <= {max_terms}),
{scored_tokens_cte(source="kept")}, {blocks_cte()}
SELECT {max_terms} AS max_terms, actual, {_class_token_count_sql("kept")} AS kept_tokens, {_CONFUSION_MATRIX})"""


def _self_training_pass_ctes(number: int) -> str:
    return f"""
counts_{number} AS (
    SELECT term, {repeat_per_class("greatest(sum(w_#) / nullif(sum(sum(w_#)) OVER (), 0), 1e-8) AS prob_#")}
    FROM (SELECT term, {repeat_per_class("(label = #)::DOUBLE AS w_#")} FROM tokens
        UNION ALL SELECT term, {repeat_per_class("w_#")} FROM loose JOIN weights_{number - 1} USING (id, block_idx))
    GROUP BY term),
weights_{number} AS MATERIALIZED (
    SELECT id, block_idx, {repeat_per_class("p_# / (p_0 + p_1 + p_2) AS w_#")} FROM (
        SELECT id, block_idx, {repeat_per_class("product(prob_#) AS p_#")}
        FROM loose JOIN counts_{number} USING (term) GROUP BY ALL))"""


EVALUATE_LAPLACE_SQL = f"""
WITH {passage_tokens_cte()}, {model()},
totals AS (
    SELECT
        {repeat_per_class("greatest(coalesce(sum(cnt) FILTER (label = #), 0) + count(DISTINCT term), 1) AS all_#")}
    FROM model),
counts AS (SELECT term, {repeat_per_class("sum(cnt) FILTER (label = #) AS cnt_#")} FROM model GROUP BY term),
scored AS (
    SELECT *, {repeat_per_class("(coalesce(cnt_#, 0) + 1) / all_# AS prob_#")}
    FROM tokens LEFT JOIN counts USING (term), totals WHERE held_out),
{blocks_cte()}
SELECT actual, {_CONFUSION_MATRIX}"""

EVALUATE_STOP_WORDS_SQL = f"""
WITH {passage_tokens_cte(min_length=1, name="words")},
tokens AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER (PARTITION BY id ORDER BY pos) - 1 AS pos) FROM words
    WHERE term NOT IN (SELECT {lowercase_expr("trim(word, ' ')")} FROM stop_words WHERE word IS NOT NULL)),
{model()}, {scored_tokens_cte()}, {blocks_cte()}
SELECT actual, {_CONFUSION_MATRIX}"""

EVALUATE_LEARNED_PRIORS_SQL = f"""
WITH {passage_tokens_cte()}, {model()}, {scored_tokens_cte()}, {blocks_cte(BLOCK_SIZES)},
priors AS (
    SELECT {repeat_per_class("coalesce(ln(sum(cnt) FILTER (label = #) / sum(cnt)), '-inf'::DOUBLE) AS prior_#")}
    FROM model),
both_ways AS (SELECT *, coalesce({argmax_expr("loglik_# + prior_#")}, 2) AS learned FROM blocks, priors)
SELECT block_size, actual, count(predicted) AS n_blocks, count(*) FILTER (predicted = actual) AS correct_flat,
    count(*) FILTER (learned = actual) AS correct_learned, count(*) FILTER (learned <> predicted) AS n_changed
FROM (FROM {BLOCK_SIZES}, {CLASSES}) LEFT JOIN both_ways USING (block_size, actual) GROUP BY block_size, actual"""

PARAMETER_GRID_SQL = " UNION ALL ".join(
    _grid_point_sql(min_length, floor_exp)
    for min_length in (3, 4, 5, 6)
    for floor_exp in (-6, -8, -10, -12)
)

LEARNING_CURVE_SQL = f"""
WITH {passage_tokens_cte()} SELECT * FROM ({" UNION ALL ".join(map(_learning_curve_point_sql, (1, 5, 10, 25, 50, 100)))})"""

PRUNED_MODEL_SWEEP_SQL = f"""
WITH {passage_tokens_cte()}, {model()}
SELECT * FROM ({" UNION ALL ".join(map(_pruned_model_sql, (100, 1000, 10000, 100000)))})"""

SELF_TRAINING_SQL = f"""
WITH {passage_tokens_cte()},
loose AS MATERIALIZED (
    FROM (SELECT id, (generate_subscripts(list, 1) - 1) // 3 AS block_idx, unnest(list) AS term
        FROM (SELECT passage_id AS id, {tokenize_expr("text")} AS list FROM passages WHERE label IS NULL))
    QUALIFY count(*) OVER (PARTITION BY id, block_idx) = 3),
weights_0 AS (SELECT DISTINCT id, block_idx, {repeat_per_class("0::DOUBLE AS w_#")} FROM loose),
{", ".join(map(_self_training_pass_ctes, range(1, 6)))}
SELECT id AS passage_id, count(*) AS n_blocks, {repeat_per_class("avg(w_#) AS share_#")}
FROM weights_5 GROUP BY id"""
