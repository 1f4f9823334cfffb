"""DuckDB reference queries for ``plans.dumps``."""

from flyleaf.plans.shared_sql import histogram_query

DUMPED_LENGTHS_SQL = r"""
SELECT CASE WHEN regexp_full_match(entry, '[0-9]{1,9}') THEN entry::BIGINT END AS n_words
FROM (
    SELECT trim(unnest(string_split(listed, ',')), ' ') AS entry
    FROM (SELECT replace(replace(content, e'\r\n\r\n', ','), e'\r\n', '') AS listed FROM length_dumps))
WHERE entry <> ''"""

LENGTH_PROFILE_SQL = f"""
SELECT count(n_words) AS n_lengths, count(*) - count(n_words) AS n_rejected,
    min(n_words) AS min_words, max(n_words) AS max_words,
    count(*) FILTER (n_words BETWEEN 17500 AND 300000) AS n_in_band,
    avg(n_words) FILTER (n_words BETWEEN 30000 AND 150000) / 300 AS mean_pages
FROM ({DUMPED_LENGTHS_SQL})"""

LENGTH_HISTOGRAM_BANDS_SQL = f"""
WITH banded AS (
    SELECT band, n_words FROM ({DUMPED_LENGTHS_SQL}), (VALUES ('all', -1, 1e9), ('over_500', 500, 1e9),
        ('to_25000', -1, 25000), ('to_20000', -1, 20000), ('over_150000_to_1000000', 150000, 1000000)
    ) bands(band, above, up_to)
    WHERE n_words > above AND n_words <= up_to)
{histogram_query("banded")}"""
