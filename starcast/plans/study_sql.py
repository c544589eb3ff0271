"""DuckDB SQL reference queries for :mod:`starcast.plans.study`."""

from starcast.plans.shared_sql import TUNED_SE_CTE
from starcast.plans.tuning_sql import LADDER_CTE, SHRINKAGE_CTE

BIAS_LEADERBOARD = f"""
WITH {TUNED_SE_CTE}, {LADDER_CTE}, {SHRINKAGE_CTE}
SELECT stage, model, rmse, NULL::DOUBLE AS lam, NULL::DOUBLE AS max_se FROM ladder
UNION ALL
SELECT 6, 'Regularised Movie + User + Time + Genre Effects', rmse, v / 10, max_se
FROM shrunk_curve, tuned WHERE is_best"""
