"""DuckDB reference queries for the final results of :mod:`starcast.streaming.feed`."""

from starcast.plans.shared_sql import FEED_CTE, VALIDATION_STATUS

INGESTED_EVENTS = f"""
SELECT DISTINCT event_id, user_id, item_id, rating, ts, title, genres, {VALIDATION_STATUS} AS verdict
FROM rating_feed LEFT JOIN movies USING (item_id)"""

LATEST_RATING_MOVIE_MEANS = f"""
WITH {FEED_CTE},
standing AS (
  SELECT * FROM feed
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, event_id DESC) = 1)
SELECT item_id, count(*) AS n_users, avg(rating) AS mean_rating, max(ts) AS last_ts
FROM standing GROUP BY 1"""

DAILY_RATINGS = f"""
WITH {FEED_CTE}
SELECT day AS rating_day, count(*) FILTER (NOT is_late) AS n,
       avg(rating) FILTER (NOT is_late) AS mean_rating, count(*) FILTER (is_late) AS n_late
FROM (SELECT *, epoch_us(received_at) > (ts::HUGEINT + 604800) * 1000000 AS is_late FROM feed)
GROUP BY 1"""

LABEL_STATISTICS = f"""
WITH {FEED_CTE}
SELECT genres, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) / sqrt(count(*)) AS se
FROM feed JOIN movies USING (item_id) WHERE genres IS NOT NULL GROUP BY 1"""
