"""Error analysis for the bias model.

These jobs fit the four effects on all valid development ratings and score all valid holdout ratings,
without the study's year and label filters, so that the hard cases are included. Pass a :class:`ModelConfig`
to override the hyperparameters or load a saved model.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.calendar import utc_year
from starcast.functions.statistics import round_score, double, rmse
from starcast.models.bias import TERM_KEYS, BiasModel, fit_bias
from starcast.operators.bootstrap import bootstrap_rmse
from starcast.operators.reports import compute_summaries
from starcast.settings import MAX_RATING, MIN_RATING, SHRINKAGE
from starcast.sources.inputs import read_valid_ratings

# SQL predicate for each coverage class, based on whether the user and item were seen in training.
COVERAGE_CONDITIONS = {
    "warm": "NOT is_cold",
    "new_user": "user_effect IS NULL AND item_effect IS NOT NULL",
    "new_item": "user_effect IS NOT NULL AND item_effect IS NULL",
    "both_new": "user_effect IS NULL AND item_effect IS NULL",
    "all": "true",
}


@dataclass(frozen=True)
class ModelConfig:
    """Configuration of the bias model to evaluate.

    Attributes:
        lam: Shrinkage (regularisation strength) used when fitting.
        max_se: If set, genre labels with a higher standard error get no effect.
        model_dir: If set, the model is loaded from this directory instead of being fitted.
    """

    lam: float = SHRINKAGE
    max_se: float | None = None
    model_dir: str | None = None


DEFAULT_MODEL_CONFIG = ModelConfig()


def explain_predictions(
    spark: SparkSession, data_dir: str, model: ModelConfig = DEFAULT_MODEL_CONFIG
) -> DataFrame:
    """Decompose each holdout prediction into its terms.

    Unseen keys have a null effect. The prediction is null if the movie or user effect is missing.
    """
    scored = _score_holdout(spark, data_dir, model)
    masked = scored.withColumn("prediction", F.expr("if(is_cold, NULL, prediction)"))
    return masked.selectExpr(
        "row_id",
        "rating",
        "mu",
        "item_effect",
        "user_effect",
        "day_effect",
        "genres_effect AS genre_effect",
        "prediction",
        "rating - prediction AS residual",
    )


def cold_start_rmse(
    spark: SparkSession, data_dir: str, model: ModelConfig = DEFAULT_MODEL_CONFIG
) -> DataFrame:
    """Compute the holdout row count and RMSE for each cold-start coverage class.

    ``strict_rmse`` is null for a class with any cold-start rows, rather than silently skipping them.
    """
    summaries = [
        {
            "coverage": name,
            "n": F.expr(f"count_if({condition})"),
            "n_scored": F.expr(f"count_if({condition} AND NOT is_cold)"),
            "rmse": rmse(where=condition),
        }
        for name, condition in COVERAGE_CONDITIONS.items()
    ]
    errors = compute_summaries(_score_holdout(spark, data_dir, model), summaries)
    return errors.withColumn("strict_rmse", F.expr("if(n_scored = n, rmse, NULL)"))


def error_by_segment(
    spark: SparkSession, data_dir: str, model: ModelConfig = DEFAULT_MODEL_CONFIG
) -> DataFrame:
    """Compute the holdout error by genre label, year, user activity and movie popularity.

    Activity and popularity are training row counts, rounded down to a power of ten.
    """
    segments = {
        "genres": F.col("genres"),
        "year": utc_year("ts").cast("string"),
        "user_rows": _power_of_ten_bucket("user_n"),
        "item_rows": _power_of_ten_bucket("item_n"),
    }
    return (
        _score_holdout(spark, data_dir, model)
        .withColumns(segments)
        .unpivot(["rating", "prediction"], list(segments), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("n"),
            F.expr("avg(rating - prediction) AS mean_error"),
            rmse().alias("rmse"),
        )
    )


def largest_errors(
    spark: SparkSession,
    data_dir: str,
    k: int = 100,
    model: ModelConfig = DEFAULT_MODEL_CONFIG,
) -> DataFrame:
    """Return the ``k`` holdout ratings with the largest absolute error."""
    neg_abs_error = -round_score(F.expr("abs(rating - prediction)"))
    columns = ["row_id", "user_id", "item_id", "title", "rating", "prediction"]
    top_errors = (
        _score_holdout(spark, data_dir, model)
        .select(*columns)
        .orderBy(neg_abs_error, "row_id")
        .limit(k)
    )
    sorted_errors = F.sort_array(F.collect_list(F.struct(neg_abs_error, *columns)))
    ranked = top_errors.select(F.posexplode(sorted_errors).alias("at", "miss"))
    return ranked.selectExpr("at + 1 AS place", *[f"miss.{name}" for name in columns])


def prediction_calibration(
    spark: SparkSession, data_dir: str, model: ModelConfig = DEFAULT_MODEL_CONFIG
) -> DataFrame:
    """Compare predicted and actual ratings per half-star bucket, with RMSE before and after clipping."""
    half_stars = F.expr("int(floor(2 * prediction + 0.5)) AS half_stars")
    clipped = f"least(greatest(prediction, {double(MIN_RATING)}), {double(MAX_RATING)})"
    return (
        _score_holdout(spark, data_dir, model)
        .where("prediction IS NOT NULL")
        .groupBy(half_stars)
        .agg(
            F.count("*").alias("n"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg("rating").alias("mean_rating"),
            rmse().alias("rmse"),
            rmse(clipped).alias("clipped_rmse"),
        )
    )


def bootstrap_rmse_interval(
    spark: SparkSession,
    data_dir: str,
    resamples: int = 200,
    model: ModelConfig = DEFAULT_MODEL_CONFIG,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the holdout RMSE, to check if the target was met by chance."""
    return bootstrap_rmse(_score_holdout(spark, data_dir, model), resamples)


def _score_holdout(
    spark: SparkSession, data_dir: str, choice: ModelConfig
) -> DataFrame:
    if choice.model_dir:
        model = BiasModel.load(spark, choice.model_dir)
    else:
        model = fit_bias(read_valid_ratings(spark, data_dir), choice.lam)
    if choice.max_se is not None:
        model = model.gated(choice.max_se)
    missing_effects = {
        f"{term}_effect": F.expr("double(NULL)")
        for term in TERM_KEYS
        if term not in model.effects
    }
    scored = model.score(read_valid_ratings(spark, data_dir, "holdout"))
    return scored.withColumns({"mu": F.expr(double(model.mu)), **missing_effects})


def _power_of_ten_bucket(count_col: str) -> Column:
    return F.expr(f"coalesce(rpad('1', length(string({count_col})), '0'), '0')")
