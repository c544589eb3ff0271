"""DuckDB reference queries for :mod:`starcast.plans.maintenance`, recomputed from scratch."""

from starcast.plans.shared_sql import DEV_CTE, FEED_CTE

_ALL_RATING_VERSIONS = f"""
WITH {DEV_CTE}, {FEED_CTE},
everything AS (
  SELECT user_id, item_id, rating, ts, day, false AS is_event, row_id AS id, NULL::DATE AS batch
  FROM dev
  UNION ALL
  SELECT user_id, item_id, rating, ts, day, true, event_id, date_trunc('month', received_day)::DATE
  FROM feed)"""

CURRENT_RATINGS = f"""{_ALL_RATING_VERSIONS}
SELECT user_id, item_id, rating, ts,
       CASE WHEN bool_and(is_event) OVER (PARTITION BY user_id, item_id) THEN 'inserted'
            WHEN is_event THEN 'updated' ELSE 'kept' END AS status
FROM everything
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, is_event DESC, id DESC) = 1"""

EFFECT_HISTORY = f"""{_ALL_RATING_VERSIONS},
states AS (
  SELECT *, avg(rating) OVER (PARTITION BY batch_month) AS mu
  FROM (SELECT DISTINCT batch AS batch_month FROM everything WHERE is_event)
  JOIN everything ON NOT is_event OR batch <= batch_month)
SELECT batch_month, item_id, count(*) FILTER (batch = batch_month) AS n_added, count(*) AS n,
       max(mu) AS mu, sum(rating - mu) / (count(*) + 5) AS effect
FROM states GROUP BY 1, 2 HAVING n_added > 0"""

RESTATED_MONTHS = f"""{_ALL_RATING_VERSIONS}
SELECT date_trunc('month', day)::DATE AS month_start, count(*) FILTER (NOT is_event) AS n_before,
       avg(rating) FILTER (NOT is_event) AS mean_before, count(*) AS n_after,
       avg(rating) AS mean_after,
       CASE WHEN bool_and(is_event) THEN 'new' WHEN bool_or(is_event) THEN 'restated'
            ELSE 'unchanged' END AS status
FROM everything GROUP BY 1"""
