"""DuckDB reference queries for the final output tables of ``plans.streams``."""

from flyleaf.plans.runs_sql import VALID_LOG_CTES
from flyleaf.plans.shared_sql import (
    PREDICTION_COUNTS,
    blocks_cte,
    cuts_cte,
    model,
    passage_tokens_cte,
    scored_tokens_cte,
    tokenize_expr,
)

DELIVERED_STORIES_SQL = f"""
WITH winners AS (
    FROM book_deliveries
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, delivery_id DESC) = 1),
{cuts_cte("winners")}
SELECT path, delivery_id, status, body FROM cuts WHERE NOT withdrawn"""

LABELLED_TERM_COUNTS_SQL = f"""
WITH {passage_tokens_cte()}
SELECT label, term, count(*) AS cnt, count(DISTINCT id) AS n_passages,
    count(*) / sum(count(*)) OVER (PARTITION BY label) AS prob
FROM tokens GROUP BY label, term"""

UNLABELLED_PREDICTIONS_SQL = f"""
WITH {passage_tokens_cte()}, {model("true")},
unlabelled AS (SELECT passage_id AS id, label, {tokenize_expr("text")} AS list FROM passages WHERE label IS NULL),
loose AS (SELECT id, label, generate_subscripts(list, 1) - 1 AS pos, unnest(list) AS term FROM unlabelled),
{scored_tokens_cte("loose")}, {blocks_cte()}
SELECT id AS passage_id, {PREDICTION_COUNTS} FROM unlabelled LEFT JOIN blocks USING (id) GROUP BY id"""

HOURLY_CONFUSION_SQL = f"""
WITH {VALID_LOG_CTES}
SELECT scored_at::DATE AS scored_date, hour(scored_at)::INT AS scored_hour, block_size, actual, predicted,
    count(*) AS n_blocks
FROM usable GROUP BY ALL"""
