"""Sketch-based approximations of aggregates that would need a large shuffle to compute exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.calendar import month_label, utc_month
from starcast.functions.statistics import double
from starcast.functions.vectors import build_vector
from starcast.models.bias import fit_bias
from starcast.operators.distribution import QUARTILES
from starcast.operators.reports import union_with_labels
from starcast.plans.explore import item_mean_rating, user_mean_rating
from starcast.sources.inputs import read_valid_ratings
from starcast.sources.tables import publish
from starcast.sources.workspace import resolve_output_folder

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% tolerance is six standard errors.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def approx_audience_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct user, movie and genre label counts per UTC month, per year and overall (``all``).

    Writes a HyperLogLog sketch per metric and month to ``monthly_sketches``. Yearly and overall counts
    are computed by merging these sketches, without rescanning the ratings.
    """
    # Prefix the label because sketches ignore empty strings, which are valid labels.
    sketch_cols = {
        "users": "user_id",
        "items": "item_id",
        "labels": F.expr("concat('|', genres)"),
    }
    monthly_sketches = (
        read_valid_ratings(spark, data_dir)
        .groupBy(utc_month("ts").alias("month_start"))
        .agg(
            F.count("*").alias("n"),
            *[
                F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in sketch_cols.items()
            ],
        )
    )
    folder = resolve_output_folder(spark, out_dir, "approx_audience_counts")
    periods = F.array(
        month_label("month_start"), F.expr("string(year(month_start))"), F.lit("all")
    )
    return (
        publish(monthly_sketches, f"{folder}/monthly_sketches")
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n").alias("n"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"n_{name}")
                for name in sketch_cols
            ],
        )
    )


def approx_mean_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of the per-user and per-movie mean ratings."""
    probabilities = build_vector(double(percent / 100) for percent in range(1, 100))
    estimates = F.percentile_approx("mean_rating", probabilities, QUANTILE_ACCURACY)

    def compute_percentiles(means_df: DataFrame) -> DataFrame:
        return (
            means_df.agg(F.count("*").alias("n"), estimates.alias("estimates"))
            .select("n", F.posexplode("estimates").alias("at", "mean_rating"))
            .selectExpr("at + 1 AS percentile", "n", "mean_rating")
        )

    user_means = user_mean_rating(spark, data_dir)
    item_means = item_mean_rating(spark, data_dir)
    return union_with_labels(
        "kind",
        {
            "user": compute_percentiles(user_means),
            "item": compute_percentiles(item_means),
        },
    )


def approx_residual_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the residual quartiles of the movie + user bias model for each genre label."""
    ratings = read_valid_ratings(spark, data_dir)
    residual = F.expr("rating - prediction")
    estimates = F.percentile_approx(
        residual, list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return (
        fit_bias(ratings, through="user")
        .score(ratings)
        .groupBy("genres")
        .agg(
            F.count("*").alias("n"),
            *[estimates[i].alias(name) for i, name in enumerate(QUARTILES)],
        )
    )
