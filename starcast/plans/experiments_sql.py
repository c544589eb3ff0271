"""DuckDB reference queries for :mod:`starcast.plans.experiments`."""

from starcast.plans.shared_sql import (
    DEV_CTE,
    HOLDOUT_CTE,
    IS_COLD_START,
    PREPARED_CTE,
    RMSE,
    SPLIT_CTE,
    STRATIFIED_CTE,
    build_bias_model_ctes,
    build_error_curve_cte,
    steps,
)

_IN_TRAIN = "draw > ceil(stratum_size * v / 100)"
_SPLIT_RATIO_MODELS = build_bias_model_ctes(
    "stratified",
    "stratified",
    variants="SELECT unnest([10, 20, 30]) AS v",
    fits=_IN_TRAIN,
)

SPLIT_RATIO_ERRORS = f"""
WITH {STRATIFIED_CTE}, {_SPLIT_RATIO_MODELS},
errors AS (
  SELECT v, if({_IN_TRAIN}, 'train', if({IS_COLD_START}, 'dropped', 'test')) AS side,
         (rating - prediction) ** 2 AS square
  FROM model_scored)
SELECT v AS test_percent, count(*) FILTER (side = 'train') AS n_train,
       count(*) FILTER (side = 'test') AS n_test, count(*) FILTER (side = 'dropped') AS n_dropped,
       sqrt(avg(square) FILTER (side = 'train')) AS train_rmse,
       sqrt(avg(square) FILTER (side = 'test')) AS test_rmse
FROM model_variants LEFT JOIN errors USING (v) GROUP BY v"""

_YEAR_CUTOFF_MODELS = build_bias_model_ctes(
    "dev",
    "holdout",
    variants="SELECT range::INT AS v FROM range(1994, 2003)",
    fits="year(day) > v",
    scores="year(day) > 2002",
)

YEAR_CUTOFF_ERRORS = f"""
WITH {DEV_CTE}, {HOLDOUT_CTE}, {_YEAR_CUTOFF_MODELS}, {build_error_curve_cte()}
SELECT v AS after_year, coalesce(n_train, 0) AS n_train, n AS n_scored, rmse
FROM model_curve LEFT JOIN model_mean USING (v)"""

_LABEL_THRESHOLD_MODELS = build_bias_model_ctes(
    "(SELECT * FROM recent JOIN sizes USING (genres))",
    "(SELECT * FROM holdout JOIN sizes USING (genres) WHERE ts >= 915148800)",
    variants="SELECT unnest([0, 100, 1000, 10000, 100000]) AS v",
    fits="label_rows > v",
    scores="label_rows > v",
)

LABEL_THRESHOLD_ERRORS = f"""
WITH {PREPARED_CTE}, {HOLDOUT_CTE}, sizes AS (SELECT genres, count(*) AS label_rows FROM recent GROUP BY 1),
{_LABEL_THRESHOLD_MODELS}, {build_error_curve_cte()}
SELECT v AS min_count, (SELECT count(*) FROM sizes WHERE label_rows > v) AS n_labels,
       coalesce(n_train, 0) AS n_train, n AS n_scored, rmse
FROM model_curve LEFT JOIN model_mean USING (v)"""

_BACKTEST_MODELS = build_bias_model_ctes(
    "dev",
    "dev",
    variants="SELECT DISTINCT year(day)::INT AS v FROM dev WHERE year(day) > 1998",
    terms=["item", "user"],
    fits="year(day) < v",
    scores="year(day) = v",
)

BACKTEST_ERRORS = f"""
WITH {DEV_CTE}, {_BACKTEST_MODELS}
SELECT v AS test_year, n_train, count(*) AS n_test, count(*) FILTER ({IS_COLD_START}) AS n_cold,
       {RMSE} AS rmse, sqrt(avg((rating - prediction) ** 2) FILTER (NOT {IS_COLD_START})) AS warm_rmse
FROM model_scored WHERE n_train > 0 GROUP BY ALL"""

_TERM_BIT = (
    "CASE term WHEN 'item' THEN 1 WHEN 'user' THEN 2 WHEN 'day' THEN 4 ELSE 8 END"
)
_ABLATION_MODELS = build_bias_model_ctes(
    "train",
    "test",
    variants=steps(16),
    effect=f"if((v & {_TERM_BIT}) > 0, total / (n + 5), 0)",
)

ABLATION_ERRORS = f"""
WITH {SPLIT_CTE}, {_ABLATION_MODELS}, {build_error_curve_cte()}
SELECT (v & 1) > 0 AS use_item, (v & 2) > 0 AS use_user, (v & 4) > 0 AS use_day,
       (v & 8) > 0 AS use_genres, rmse
FROM model_curve"""

_GRAINS = ("day", "week", "month", "year")
_TIME_GRAIN_MODELS = ", ".join(
    build_bias_model_ctes(
        f"(SELECT * REPLACE (date_trunc('{grain}', day) AS day) FROM train)",
        f"(SELECT * REPLACE (date_trunc('{grain}', day) AS day) FROM test)",
        name=f"per_{grain}",
        terms=["item", "user", "day"],
    )
    for grain in _GRAINS
)

TIME_GRAIN_ERRORS = f"WITH {SPLIT_CTE}, {_TIME_GRAIN_MODELS}" + " UNION ALL ".join(f"""
SELECT '{grain}' AS grain, (SELECT count(*) FROM per_{grain}_day) AS n_periods,
       count(*) - count(day_effect) AS n_unseen, {RMSE} AS rmse
FROM per_{grain}_scored""" for grain in _GRAINS)
