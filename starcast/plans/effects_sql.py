"""DuckDB reference queries for :mod:`starcast.plans.effects`."""

from starcast.plans.shared_sql import (
    DEV_CTE,
    TUNED_SE_CTE,
    WITHIN_TUNED_SE,
    build_bias_model_ctes,
)

MODEL_TERMS = f"""
WITH {TUNED_SE_CTE}, {build_bias_model_ctes("train", "test")}
SELECT 'mean' AS term, 'all' AS term_key, count(*) AS n, avg(rating) AS effect, NULL::DOUBLE AS se,
       true AS is_kept
FROM train
UNION ALL SELECT 'item', item_id::VARCHAR, item_n, item_effect, NULL, true FROM model_item
UNION ALL SELECT 'user', user_id::VARCHAR, user_n, user_effect, NULL, true FROM model_user
UNION ALL SELECT 'day', day::VARCHAR, day_n, day_effect, NULL, true FROM model_day
UNION ALL SELECT 'genres', genres, genres_n, genres_effect, genres_se, coalesce({WITHIN_TUNED_SE}, false)
FROM model_genres"""

_RAW_AND_SHRUNK = f"""
WITH {DEV_CTE}, {build_bias_model_ctes("dev", "dev", variants="SELECT unnest([0, 5]) AS v", effect="total / (n + v)")}
SELECT {{key}}, {{term}}_n AS n, max({{term}}_effect) FILTER (v = 0) AS raw_effect,
       max({{term}}_effect) FILTER (v = 5) AS shrunk_effect
FROM model_{{term}} GROUP BY ALL"""

MOVIE_EFFECTS = f"""
SELECT item_id, title, n, raw_effect, shrunk_effect
FROM ({_RAW_AND_SHRUNK.format(term="item", key="item_id")}) LEFT JOIN movies USING (item_id)"""

USER_EFFECTS = _RAW_AND_SHRUNK.format(term="user", key="user_id")

DAY_EFFECTS = _RAW_AND_SHRUNK.format(term="day", key="day AS rating_day")

SE_THRESHOLDED_LABEL_EFFECTS = f"""
WITH {DEV_CTE}, {build_bias_model_ctes("dev", "dev")}
SELECT genres, genres_n AS n, genres_effect AS effect, genres_se AS se,
       coalesce(round(genres_se, 9) <= 0.025, false) AS is_kept,
       if(is_kept, genres_effect, 0) AS gated_effect
FROM model_genres"""
