"""DuckDB reference queries for :mod:`starcast.plans.ingest`."""

from starcast.plans.shared_sql import (
    BOTH_FILES,
    DEV_CTE,
    HOLDOUT_CTE,
    IS_VALID_RATING,
    UTC_DAY,
    VALIDATION_STATUS,
)

ROW_VALIDATION_RESULTS = f"WITH {BOTH_FILES} SELECT source, row_id, {VALIDATION_STATUS} AS verdict FROM both_files"

_INTEGER_PATTERN = "(NA|-?[0-9]{1,18})"
_TEXT_PATTERN = '(NA|"(?:[^"]|"")*")'
_RECORD_PATTERN = rf"^{_INTEGER_PATTERN},{_INTEGER_PATTERN},(NA|-?[0-9]+(?:\.[0-9]+)?),{_INTEGER_PATTERN},{_TEXT_PATTERN},{_TEXT_PATTERN}$"

PARSED_LINES = rf"""
WITH trimmed AS (SELECT line_id, regexp_replace(line_text, '\r$', '') AS line FROM rating_lines),
matched AS (
  SELECT *, CASE WHEN regexp_matches(line, '{_RECORD_PATTERN}')
                 THEN regexp_extract(line, '{_RECORD_PATTERN}', ['u', 'i', 'r', 's', 't', 'g']) END AS f
  FROM trimmed),
typed AS (
  SELECT *, nullif(f.u, 'NA')::BIGINT AS user_id, nullif(f.i, 'NA')::BIGINT AS item_id,
         nullif(f.r, 'NA')::DOUBLE AS rating, nullif(f.s, 'NA')::BIGINT AS ts,
         replace(nullif(f.t, 'NA')[2:-2], '""', '"') AS title,
         replace(nullif(f.g, 'NA')[2:-2], '""', '"') AS genres
  FROM matched)
SELECT line_id,
       CASE WHEN coalesce(line, '') = '' THEN 'blank' WHEN starts_with(line, '"user_id"') THEN 'header'
            WHEN f IS NULL THEN 'malformed' WHEN {IS_VALID_RATING} AND genres IS NOT NULL THEN 'valid'
            ELSE 'invalid' END AS verdict,
       user_id, item_id, rating, ts, title, genres
FROM typed"""

TRIPLES = f"""
WITH {DEV_CTE}, {HOLDOUT_CTE},
users AS (
  SELECT user_id, row_number() OVER (ORDER BY user_id)::INT - 1 AS user_index FROM dev GROUP BY 1),
items AS (
  SELECT item_id, row_number() OVER (ORDER BY item_id)::INT - 1 AS item_index FROM dev GROUP BY 1)
SELECT source, row_id, user_index, item_index, rating::FLOAT AS rating
FROM (SELECT 'dev' AS source, * FROM dev UNION ALL SELECT 'holdout', * FROM holdout)
LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)"""

CALENDAR = f"""
SELECT row_id, to_timestamp(ts) AS rated_at, day AS rating_day,
       date_trunc('month', day)::DATE AS month_start, year(day)::INT AS rating_year
FROM (SELECT *, {UTC_DAY} AS day FROM ratings)"""
