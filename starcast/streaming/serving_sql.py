"""DuckDB reference queries for the final results of :mod:`starcast.streaming.serving`."""

from starcast.plans.shared_sql import (
    DEV_CTE,
    FEED_CTE,
    IS_COLD_START,
    RMSE,
    build_bias_model_ctes,
)

_TERMS = ("item", "user")
_REQUESTS_CTE = "requests AS (SELECT DISTINCT * FROM score_requests)"

REQUEST_PREDICTIONS = f"""
WITH {DEV_CTE}, {_REQUESTS_CTE}, {build_bias_model_ctes("dev", "requests", terms=_TERMS)}
SELECT request_id, user_id, item_id, {IS_COLD_START} AS is_cold, prediction FROM model_scored"""

WEEKLY_ERRORS = f"""
WITH {DEV_CTE}, {FEED_CTE}, {build_bias_model_ctes("dev", "feed", terms=_TERMS)}
SELECT received_day - range::INT AS window_start, count(*) AS n, {RMSE} AS rmse,
       {RMSE} >= 0.8649 AS misses_target
FROM model_scored, range(7) GROUP BY 1"""

REQUEST_OUTCOMES = f"""
WITH {FEED_CTE}, {_REQUESTS_CTE}
SELECT request_id, event_id, user_id, item_id, rating, feed.ts - requests.ts AS wait_seconds
FROM requests JOIN feed USING (user_id, item_id) WHERE wait_seconds BETWEEN 0 AND 604800"""
