"""A Poisson bootstrap confidence interval for the RMSE, computed in one pass over the scored rows."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.statistics import double

# The Poisson(1) CDF: the probability that a row is sampled at most 0, 1, 2, ... times.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def bootstrap_rmse(
    scored: DataFrame, resamples: int = 200, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Return one row with ``n``, the exact ``rmse``, and the confidence bounds ``rmse_low`` and ``rmse_high``.

    In a resample of a large table, the number of times a row is drawn is Poisson distributed and
    independent of other rows. These counts are derived from a hash of ``row_id``, so tasks need no
    coordination, are deterministic on retry, and shuffle only one partial aggregate per resample.
    """
    uniform = f"xxhash64(row_id, resample, {seed}) / pow(2, 64) + 0.5D"
    cases = [f"WHEN uniform < {double(p)} THEN {k}" for k, p in enumerate(_POISSON_CDF)]
    # Resample 0 is the original sample.
    draws = f"CASE WHEN resample = 0 THEN 1 {' '.join(cases)} ELSE {len(cases)} END"
    rmse_by_resample = (
        scored.selectExpr("row_id", "pow(rating - prediction, 2) AS squared_error")
        .withColumn("resample", F.expr(f"explode(sequence(0, {resamples}))"))
        .withColumn("uniform", F.expr(uniform))
        .withColumn("draws", F.expr(draws))
        .groupBy("resample")
        .agg(
            F.sum("draws").alias("n"),
            F.expr("sqrt(try_divide(sum(draws * squared_error), sum(draws))) AS error"),
        )
    )
    tail_probability = (1 - confidence) / 2
    return rmse_by_resample.selectExpr(
        "coalesce(max(n) FILTER (WHERE resample = 0), 0) AS n",
        "max(error) FILTER (WHERE resample = 0) AS rmse",
        f"percentile(error, {double(tail_probability)}) FILTER (WHERE resample > 0) AS rmse_low",
        f"percentile(error, {double(1 - tail_probability)}) FILTER (WHERE resample > 0) AS rmse_high",
    )
