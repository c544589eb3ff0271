"""DuckDB reference queries for the :mod:`starcast.plans.history` jobs that can be expressed in SQL."""

from starcast.plans.shared_sql import DEV_CTE, FEED_CTE

_KNOWN_RATINGS = f"""{DEV_CTE}, {FEED_CTE},
requests AS (SELECT DISTINCT * FROM score_requests),
known AS (
  SELECT user_id, item_id, rating, ts::HUGEINT * 1000000 AS micros FROM dev
  UNION ALL SELECT user_id, item_id, rating, epoch_us(received_at) FROM feed)"""

USER_SESSIONS = f"""
WITH {DEV_CTE},
paused AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800, true) AS is_start,
         avg(rating) OVER (PARTITION BY user_id) AS usual
  FROM dev),
numbered AS (SELECT *, sum(is_start::INT) OVER (PARTITION BY user_id ORDER BY ts)::INT AS session_no FROM paused)
SELECT user_id, session_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n,
       count(DISTINCT item_id) AS n_movies, avg(rating) AS mean_rating, avg(rating - usual) AS deviation
FROM numbered GROUP BY user_id, session_no"""

REQUEST_FEATURES = f"""
WITH {_KNOWN_RATINGS},
seen AS (
  SELECT request_id, r.user_id, r.item_id, avg(rating) AS mu,
         count(*) FILTER (k.item_id = r.item_id) AS n_item, sum(rating) FILTER (k.item_id = r.item_id) AS item_sum,
         count(*) FILTER (k.user_id = r.user_id) AS n_user, avg(rating) FILTER (k.user_id = r.user_id) AS user_mean
  FROM requests r LEFT JOIN known k ON micros < ts::HUGEINT * 1000000 GROUP BY ALL)
SELECT request_id, user_id, item_id, mu, n_item,
       coalesce((item_sum - n_item * mu) / (n_item + 5), 0) AS item_effect, n_user, user_mean
FROM seen"""

ALREADY_RATED = f"""
WITH {_KNOWN_RATINGS}
SELECT request_id, user_id, item_id, ts, rating AS known_rating, floor(micros / 1000000)::BIGINT AS known_since
FROM requests JOIN known USING (user_id, item_id) WHERE micros < ts::HUGEINT * 1000000
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY known_since DESC, rating DESC) = 1"""
