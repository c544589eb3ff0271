"""DuckDB reference queries for :mod:`starcast.plans.scoring`."""

from starcast.plans.shared_sql import (
    IS_COLD_START,
    PREPARED_CTE,
    PREPARED_HOLDOUT_CTE,
    RMSE,
    TUNED_SE_CTE,
    UTC_DAY,
    WITHIN_TUNED_SE,
    build_bias_model_ctes,
)

TEST_PREDICTIONS = f"""
WITH {TUNED_SE_CTE}, {build_bias_model_ctes("train", "test", keeps_label=WITHIN_TUNED_SE)}
SELECT row_id, user_id, item_id, rating, prediction FROM model_scored"""

HOLDOUT_ERROR = f"""
WITH {TUNED_SE_CTE}, {PREPARED_HOLDOUT_CTE},
{build_bias_model_ctes("prepared", "prepared_holdout", keeps_label=WITHIN_TUNED_SE)}
SELECT (SELECT mu FROM model_mean) AS mu, (SELECT max_se FROM tuned) AS max_se, count(*) AS n,
       count(*) FILTER ({IS_COLD_START}) AS n_cold, {RMSE} AS rmse, {RMSE} < 0.8649 AS meets_target
FROM model_scored"""

FIRST_ROW_ERROR = f"""
WITH {TUNED_SE_CTE}, {PREPARED_HOLDOUT_CTE},
centred AS (SELECT *, rating - avg(rating) OVER () AS r FROM prepared),
items AS (SELECT item_id, sum(r) / (count(*) + 5) AS item_effect FROM centred GROUP BY 1),
users AS (
  SELECT user_id, (sum(r) - count(*) * arg_min(item_effect, row_id)) / (count(*) + 5) AS user_effect
  FROM centred JOIN items USING (item_id) GROUP BY 1),
joined AS (
  SELECT *, item_effect + user_effect AS earlier
  FROM centred JOIN items USING (item_id) JOIN users USING (user_id)),
days AS (
  SELECT day, (sum(r) - count(*) * arg_min(earlier, row_id)) / (count(*) + 5) AS day_effect
  FROM joined GROUP BY 1),
first_day AS (SELECT arg_min(day_effect, row_id) AS shift FROM joined JOIN days USING (day)),
genre_labels AS (
  SELECT genres, stddev_samp(rating) / sqrt(count(*)) AS genres_se,
         (sum(r - shift) - count(*) * arg_min(earlier, row_id)) / (count(*) + 5) AS genres_effect
  FROM joined, first_day GROUP BY 1),
constant AS (
  SELECT (SELECT avg(rating) FROM prepared_holdout) + coalesce(item_effect, 0)
         + coalesce(user_effect, 0) + coalesce(day_effect, 0)
         + CASE WHEN {WITHIN_TUNED_SE} THEN genres_effect ELSE 0 END AS prediction
  FROM (SELECT * FROM prepared_holdout ORDER BY row_id LIMIT 1)
  LEFT JOIN items USING (item_id) LEFT JOIN users USING (user_id)
  LEFT JOIN days USING (day) LEFT JOIN genre_labels USING (genres))
SELECT count(*) AS n, max(prediction) AS prediction, {RMSE} AS rmse FROM prepared_holdout, constant"""

REQUEST_PREDICTIONS = f"""
WITH {PREPARED_CTE},
requests AS (
  SELECT DISTINCT request_id, user_id, item_id, genres, {UTC_DAY} AS day
  FROM score_requests LEFT JOIN movies USING (item_id)),
{build_bias_model_ctes("prepared", "requests", keeps_label="round(genres_se, 9) <= 0.1")}
SELECT request_id, user_id, item_id, {IS_COLD_START} AS is_cold, prediction FROM model_scored"""
