"""DuckDB SQL reference queries for :mod:`starcast.plans.tuning`."""

from starcast.plans.shared_sql import (
    PREPARED_CTE,
    SPLIT_CTE,
    TUNED_SE_CTE,
    WITHIN_TUNED_SE,
    build_bias_model_ctes,
    build_error_curve_cte,
    steps,
)

_LADDER_TERM_CONDITION = """
CASE term WHEN 'item' THEN v >= 1 WHEN 'user' THEN v >= 2 WHEN 'day' THEN v = 3 ELSE v = 4 END"""
_LADDER_MODEL_CTE = build_bias_model_ctes(
    "train",
    "test",
    "ladder",
    steps(5),
    effect=f"if({_LADDER_TERM_CONDITION}, total / n, 0)",
)

LADDER_CTE = f"""{_LADDER_MODEL_CTE}, {build_error_curve_cte("ladder")},
ladder AS (
  SELECT v + 1 AS stage, n, rmse,
         ['Mean Only', 'Movie Effect', 'Movie + User Effect', 'Movie + User + Time Effect',
          'Movie + User + Genres Effect'][v + 1] AS model
  FROM ladder_curve)"""

LADDER_ERRORS = f"WITH {SPLIT_CTE}, {LADDER_CTE} SELECT model, n, rmse FROM ladder"

SE_THRESHOLD_CURVE = f"WITH {TUNED_SE_CTE} SELECT v AS step, v / 10 AS max_se, rmse, is_best FROM gate_curve"

_SHRINKAGE_MODEL_CTE = build_bias_model_ctes(
    "train",
    "test",
    "shrunk",
    steps(101),
    effect="total / (n + v / 10)",
    keeps_label=WITHIN_TUNED_SE,
)

SHRINKAGE_CTE = f"{_SHRINKAGE_MODEL_CTE}, {build_error_curve_cte('shrunk')}"

SHRINKAGE_CURVE = f"""
WITH {TUNED_SE_CTE}, {SHRINKAGE_CTE}
SELECT v AS step, v / 10 AS lam, max_se, rmse, is_best FROM shrunk_curve, tuned"""

_SEPARATE_SHRINKAGE_MODEL_CTE = build_bias_model_ctes(
    "train",
    "test",
    variants=steps(121),
    terms=["item", "user"],
    effect="total / (n + if(term = 'item', v // 11, v % 11))",
)

SEPARATE_SHRINKAGE_GRID = f"""
WITH {SPLIT_CTE}, {_SEPARATE_SHRINKAGE_MODEL_CTE}, {build_error_curve_cte()}
SELECT v // 11 AS item_lam, v % 11 AS user_lam, rmse, is_best FROM model_curve"""

_LASSO_MODEL_CTE = build_bias_model_ctes(
    "train",
    "test",
    variants=steps(21),
    terms=["item", "user"],
    effect="sign(total) * greatest(abs(total) - v / 4, 0) / n",
)

LASSO_CURVE = f"""
WITH {SPLIT_CTE}, {_LASSO_MODEL_CTE}, {build_error_curve_cte()}
SELECT v AS step, v / 4 AS penalty,
       (SELECT count(*) FROM model_item WHERE v = c.v AND abs(item_effect) > 1e-9) AS n_item_effects,
       (SELECT count(*) FROM model_user WHERE v = c.v AND abs(user_effect) > 1e-9) AS n_user_effects,
       rmse
FROM model_curve c"""

_KFOLD_MODEL_CTE = build_bias_model_ctes(
    "folded",
    "folded",
    variants=steps(55),
    effect="total / (n + v // 5)",
    fits="fold != v % 5",
    scores="fold = v % 5",
)

CROSS_VALIDATION = f"""
WITH {PREPARED_CTE},
folded AS (SELECT *, ('0x' || md5('123:' || row_id)[:8])::BIGINT % 5 AS fold FROM prepared),
{_KFOLD_MODEL_CTE}, {build_error_curve_cte()}
SELECT v // 5 AS lam, v % 5 AS fold, n, rmse, avg(rmse) OVER (PARTITION BY v // 5) AS cv_rmse
FROM model_curve WHERE n > 0"""

LEAVE_ONE_OUT_CURVE = f"""
WITH {PREPARED_CTE},
left_out AS (
  SELECT rating, (sum(rating) OVER () - rating) / nullif(count(*) OVER () - 1, 0) AS m,
         sum(rating) OVER movie - rating AS total, count(*) OVER movie - 1 AS others
  FROM prepared WINDOW movie AS (PARTITION BY item_id))
SELECT v AS step, v / 10 AS lam, count(rating) AS n,
       sqrt(avg((rating - m - if(others = 0, 0, (total - others * m) / (others + v / 10))) ** 2)) AS rmse
FROM ({steps(101)}) LEFT JOIN left_out ON true GROUP BY v"""
