"""SVD and PCA of the latent user preferences that simple averages do not capture."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.functions.statistics import count_and_mean
from starcast.models.bias import pair_residuals
from starcast.operators.decomposition import principal_components, truncated_svd
from starcast.plans.prepare import (
    DEFAULT_PREPARATION,
    PreparationConfig,
    PreparedRatings,
)
from starcast.sources.inputs import read_valid_ratings
from starcast.sources.tables import store

COMPONENTS = 5


def residual_svd(spark: SparkSession, data_dir: str, k: int = COMPONENTS) -> DataFrame:
    """Compute the top ``k`` SVD components of the user-by-movie residual matrix, with each movie's loadings.

    Residuals come from the movie and user bias model, and are 0 where a user has not rated a movie.
    """
    residuals = pair_residuals(read_valid_ratings(spark, data_dir))
    return truncated_svd(residuals, "user_id", "item_id", "residual", k)


def genre_taste_pca(
    spark: SparkSession,
    data_dir: str,
    k: int = COMPONENTS,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
) -> DataFrame:
    """Compute the principal components of user preferences for the frequent genre labels.

    A user's preference for a label is their mean rating of it minus their overall mean, or 0 if unrated.
    """
    genre_means = (
        PreparedRatings(spark, data_dir, preparation)
        .dev.groupBy("user_id", "genres")
        .agg(*count_and_mean())
    )
    # Each window partition has at most one row per frequent label.
    user_window = Window.partitionBy("user_id")
    user_mean = F.sum(F.expr("n * mean_rating")).over(user_window) / F.sum("n").over(
        user_window
    )
    preferences = genre_means.select(
        "user_id", "genres", (F.col("mean_rating") - user_mean).alias("taste")
    )
    return principal_components(store(preferences).df, "user_id", "genres", "taste", k)
