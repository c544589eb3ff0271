"""Content-based cold-start model that predicts a movie's mean rating from its genres and decade."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.statistics import double
from starcast.functions.text import release_year, split_genres
from starcast.operators.lookup import lookup
from starcast.sources.model_folder import load_model, save_model
from starcast.sources.tables import Table, store

# Capped because the normal equations, one per genre and decade, are solved on the driver.
MAX_FEATURES = 4096


@dataclass(frozen=True)
class ContentModel:
    """A fitted content model: the mean rating ``mu`` (None without ratings) and a ``weight`` per ``feature``."""

    mu: float | None
    weights: Table

    def priors(self, movies_df: DataFrame) -> DataFrame:
        """Return the ``prior`` per ``item_id``: the mean plus its feature weights. Unseen features contribute 0."""
        weighted_df = lookup(
            movies_df.select("item_id", F.explode(_feature_array()).alias("feature")),
            self.weights,
        )
        return weighted_df.groupBy("item_id").agg(
            F.expr(f"{double(self.mu)} + coalesce(sum(weight), 0) AS prior")
        )

    def save(self, path: str) -> "ContentModel":
        """Write the model to a folder and return the reloaded model."""
        save_model(path, {"mu": self.mu}, {"weights": self.weights})
        return self.load(self.weights.df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ContentModel":
        """Read a model written by :meth:`save`."""
        settings, tables = load_model(spark, path)
        return cls(**settings, **tables)


def fit_content(movies_df: DataFrame, mu: float | None, l2: float) -> ContentModel:
    """Fit a ridge regression of each movie's ``mean_rating`` minus ``mu`` on its features, with penalty ``l2``."""
    residual_sum = F.expr(f"sum(mean_rating - {double(mu)}) AS excess")
    feature_sets_df = store(
        movies_df.groupBy(_feature_array().alias("features")).agg(
            F.count("*").alias("n"), residual_sum
        )
    ).df
    exploded_df = feature_sets_df.withColumn("feature", F.explode("features"))
    if exploded_df.select("feature").distinct().count() > MAX_FEATURES:
        raise ValueError(
            f"The catalogue has more than {MAX_FEATURES} genres and decades"
        )
    sums = (
        exploded_df.withColumn("other", F.explode("features"))
        .groupBy("feature", "other")
        .sum("n", "excess")
        .toArrow()
    )

    features, row_idx = np.unique(np.asarray(sums["feature"]), return_inverse=True)
    col_idx = np.searchsorted(features, np.asarray(sums["other"]))
    gram, residuals = np.zeros((2, len(features), len(features)))
    gram[row_idx, col_idx], residuals[row_idx, col_idx] = np.asarray(
        sums["sum(n)"]
    ), np.asarray(sums["sum(excess)"])
    weights = np.linalg.solve(gram + l2 * np.eye(len(features)), residuals.diagonal())
    table = pa.table({"feature": pa.array(features, pa.string()), "weight": weights})
    return ContentModel(
        mu, store(movies_df.sparkSession.createDataFrame(table), "feature")
    )


def _feature_array() -> Column:
    genres = F.transform(
        F.coalesce(split_genres("genres"), F.array()),
        lambda genre: F.concat(F.lit("genre "), genre),
    )
    decade = F.format_string("decade %d", F.floor(release_year("title") / 10))
    return F.array_sort(F.array_union(genres, F.array(decade)))
