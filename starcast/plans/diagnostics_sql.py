"""DuckDB reference queries for :mod:`starcast.plans.diagnostics`."""

from starcast.plans.shared_sql import (
    DEV_CTE,
    HOLDOUT_CTE,
    IS_COLD_START,
    RMSE,
    build_bias_model_ctes,
)

_SCORED = f"WITH {DEV_CTE}, {HOLDOUT_CTE}, {build_bias_model_ctes('dev', 'holdout')}"

PREDICTION_TERMS = f"""{_SCORED}
SELECT row_id, rating, mu, item_effect, user_effect, day_effect, genres_effect AS genre_effect,
       if({IS_COLD_START}, NULL, prediction) AS prediction,
       if({IS_COLD_START}, NULL, rating - prediction) AS residual
FROM model_scored"""

COLD_START_ERRORS = f"""{_SCORED},
classes AS (SELECT unnest(['warm', 'new_user', 'new_item', 'both_new', 'all']) AS coverage)
SELECT coverage, count(row_id) AS n, count(item_effect + user_effect) AS n_scored, {RMSE} AS rmse,
       if(n = n_scored, rmse, NULL) AS strict_rmse
FROM classes LEFT JOIN model_scored ON coverage IN (
  'all', if(user_effect IS NULL, if(item_effect IS NULL, 'both_new', 'new_user'),
                                 if(item_effect IS NULL, 'new_item', 'warm')))
GROUP BY coverage"""

SEGMENT_ERRORS = f"""{_SCORED}
SELECT dimension, segment, count(*) AS n, avg(rating - prediction) AS mean_error, {RMSE} AS rmse
FROM (SELECT rating, prediction, unnest(['genres', 'year', 'user_rows', 'item_rows']) AS dimension,
             unnest([genres, year(day)::VARCHAR,
                     coalesce(10 ** floor(log10(user_n)), 0)::BIGINT::VARCHAR,
                     coalesce(10 ** floor(log10(item_n)), 0)::BIGINT::VARCHAR]) AS segment
      FROM model_scored)
GROUP BY ALL"""

LARGEST_ERRORS = f"""{_SCORED}
SELECT row_number() OVER (ORDER BY round(abs(rating - prediction), 9) DESC, row_id)::INT AS place,
       row_id, user_id, item_id, title, rating, prediction
FROM model_scored QUALIFY place <= 100"""

CALIBRATION = f"""{_SCORED}
SELECT floor(2 * prediction + 0.5)::INT AS half_stars, count(*) AS n,
       avg(prediction) AS mean_prediction, avg(rating) AS mean_rating, {RMSE} AS rmse,
       sqrt(avg((rating - least(greatest(prediction, 0.5), 5)) ** 2)) AS clipped_rmse
FROM model_scored WHERE prediction IS NOT NULL GROUP BY 1"""
