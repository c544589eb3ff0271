"""DuckDB reference queries for :mod:`starcast.plans.prepare`."""

from starcast.plans.shared_sql import (
    DEV_CTE,
    PREPARED_CTE,
    PREPARED_HOLDOUT_CTE,
    SPLIT_CTE,
)

PREPARED_ROWS = f"""
WITH {PREPARED_CTE}, {PREPARED_HOLDOUT_CTE}
SELECT source, row_id, user_id, item_id, rating, ts, title, genres
FROM (SELECT 'dev' AS source, * FROM prepared UNION ALL SELECT 'holdout', * FROM prepared_holdout)"""

SPLIT_ASSIGNMENTS = f"""
WITH {SPLIT_CTE} SELECT row_id, user_id, item_id, rating, ts, genres, stratum, side FROM sides"""

K_CORE = f"""
WITH RECURSIVE {DEV_CTE},
pruning AS (
  SELECT DISTINCT user_id, item_id, false AS is_final FROM dev
  UNION ALL
  SELECT user_id, item_id, bool_and(is_dense) OVER ()
  FROM (SELECT *, count(*) OVER (PARTITION BY user_id) >= 10
                  AND count(*) OVER (PARTITION BY item_id) >= 10 AS is_dense
        FROM pruning WHERE NOT is_final)
  QUALIFY is_dense)
SELECT 'user' AS kind, user_id AS entity_id, count(*) AS n_pairs FROM pruning WHERE is_final GROUP BY 2
UNION ALL SELECT 'item', item_id, count(*) FROM pruning WHERE is_final GROUP BY 2"""
