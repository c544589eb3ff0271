"""Exploratory analysis of the development ratings by movie, user, time and genre."""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.calendar import month_label, utc_month, utc_year
from starcast.functions.statistics import count_and_mean, double
from starcast.functions.text import release_year, split_genres
from starcast.operators.distribution import box_statistics, histogram, rating_counts
from starcast.operators.lookup import lookup
from starcast.operators.reports import column_profile, union_with_labels
from starcast.operators.selection import (
    after_year,
    label_statistics,
    filter_frequent_labels,
)
from starcast.operators.smoothing import smooth_monthly
from starcast.session import run_concurrently
from starcast.settings import ITEM_HISTOGRAM_BINS, SHRINKAGE, USER_HISTOGRAM_BINS
from starcast.sources.inputs import read_table, read_valid_ratings
from starcast.sources.tables import publish, store
from starcast.sources.workspace import resolve_output_folder


def item_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per movie."""
    return read_valid_ratings(spark, data_dir).groupBy("item_id").agg(*count_and_mean())


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per user."""
    return read_valid_ratings(spark, data_dir).groupBy("user_id").agg(*count_and_mean())


def monthly_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per UTC month, omitting months without ratings."""
    month = utc_month("ts").alias("month_start")
    return read_valid_ratings(spark, data_dir).groupBy(month).agg(*count_and_mean())


def item_mean_histogram(
    spark: SparkSession, data_dir: str, bins: int = ITEM_HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of per-movie mean ratings."""
    return histogram(item_mean_rating(spark, data_dir), "mean_rating", bins)


def user_mean_histogram(
    spark: SparkSession, data_dir: str, bins: int = USER_HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of per-user mean ratings."""
    return histogram(user_mean_rating(spark, data_dir), "mean_rating", bins)


def monthly_trend_loess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the monthly mean rating with LOESS. Months are not weighted by rating count."""
    monthly_means = monthly_mean_rating(spark, data_dir).drop("n")
    return smooth_monthly(monthly_means, "month_start", "mean_rating")


def distinct_genre_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct genre labels in all recent rows, including invalid ones. Null counts as one label."""
    label_counts = (
        read_table(spark, data_dir, "ratings")
        .where(after_year())
        .groupBy("genres")
        .count()
    )
    return label_counts.selectExpr(
        "coalesce(sum(count), 0) AS n_rows",
        "count(*) AS n_labels",
        "count(*) > count(genres) AS has_null",
    )


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and standard error of recent ratings per genre label, and flag frequent labels."""
    return label_statistics(read_valid_ratings(spark, data_dir).where(after_year())).df


def genre_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count of each frequent label's ratings."""
    counts = store(
        rating_counts(read_valid_ratings(spark, data_dir).where(after_year()), "genres")
    ).df
    return box_statistics(
        filter_frequent_labels(counts, label_statistics(counts, weight="n")), "genres"
    )


def rating_scale_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct user count and share of each rating value per UTC year."""
    grouped = read_valid_ratings(spark, data_dir).groupBy(
        utc_year("ts").alias("rating_year"), "rating"
    )
    counts = store(
        grouped.agg(
            F.count("*").alias("n"), F.count_distinct("user_id").alias("n_users")
        )
    ).df
    yearly_totals = store(
        counts.groupBy("rating_year").agg(F.sum("n").alias("total")), "rating_year"
    )
    return lookup(counts, yearly_totals).selectExpr(
        *counts.columns, "n / total AS share"
    )


def genre_alone_or_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's recent ratings between single-genre and multi-genre labels.

    Ratings are pre-aggregated by movie and label, so each label is split only once per movie.
    """
    recent = read_valid_ratings(spark, data_dir).where(after_year())
    movie_totals = _aggregate_by_movie(recent, "genres").withColumn(
        "singles", split_genres("genres")
    )
    # Use explode_outer: with explode, Spark would infer a filter on the array and evaluate it for every rating.
    exploded = movie_totals.selectExpr(
        "*", "explode_outer(singles) AS genre", "size(singles) = 1 AS is_alone"
    )
    return _summarise_movies(exploded.where("genre IS NOT NULL"), "genre", "is_alone")


def release_year_effect(
    spark: SparkSession, data_dir: str, lam: float = SHRINKAGE
) -> DataFrame:
    """Aggregate ratings by the release year parsed from the movie title (0 if missing).

    ``effect`` is the year's deviation from the global mean after shrinkage.
    """
    movie_totals = _aggregate_by_movie(read_valid_ratings(spark, data_dir), "title")
    means = _summarise_movies(
        movie_totals.withColumn("release_year", release_year("title")), "release_year"
    )
    year_stats = store(means, mu=F.expr("sum(n * mean_rating) / sum(n)"))
    effect = (
        f"n * (mean_rating - {double(year_stats.metrics['mu'])}) / (n + {double(lam)})"
    )
    return year_stats.df.withColumn("effect", F.expr(effect))


def explore_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the tables for all exploratory charts and return the group means.

    All four groupings share one scan of the valid ratings. Writes ``column_profile``, ``movie_histogram``,
    ``user_histogram``, ``monthly_trend``, ``label_count``, ``label_statistics`` and ``label_boxes``.
    """
    folder = resolve_output_folder(spark, out_dir, "explore_ratings")
    movie_means, user_means, monthly_means, counts = _compute_chart_aggregates(
        read_valid_ratings(spark, data_dir)
    )
    label_stats = label_statistics(counts, weight="n")
    table_builders = {
        "column_profile": lambda: column_profile(
            read_table(spark, data_dir, "ratings")
        ),
        "movie_histogram": lambda: histogram(
            movie_means, "mean_rating", ITEM_HISTOGRAM_BINS
        ),
        "user_histogram": lambda: histogram(
            user_means, "mean_rating", USER_HISTOGRAM_BINS
        ),
        "monthly_trend": lambda: smooth_monthly(
            monthly_means, "month_start", "mean_rating"
        ),
        "label_count": lambda: distinct_genre_count(spark, data_dir),
        "label_statistics": lambda: label_stats.df,
        "label_boxes": lambda: box_statistics(
            filter_frequent_labels(counts, label_stats), "genres"
        ),
    }

    def write_table(name: str) -> None:
        publish(table_builders[name](), f"{folder}/{name}")

    run_concurrently(spark, *[partial(write_table, name) for name in table_builders])
    label_means = label_stats.df.withColumnRenamed("genres", "label")
    charts = {
        "movie": movie_means.withColumn("label", F.expr("string(item_id)")),
        "user": user_means.withColumn("label", F.expr("string(user_id)")),
        "month": monthly_means.withColumn("label", month_label("month_start")),
        "genres": label_means,
        "frequent_genres": label_means.where("is_frequent"),
    }
    return union_with_labels(
        "chart",
        {name: df.select("label", "n", "mean_rating") for name, df in charts.items()},
    )


def _compute_chart_aggregates(rows: DataFrame) -> list[DataFrame]:
    """Compute ``n`` and ``mean_rating`` per movie, per user, per month, and per recent label and rating."""
    grouping_sets = [["item_id"], ["user_id"], ["month_start"], ["genres", "rating"]]
    derived_keys = {
        "month_start": utc_month("ts"),
        "genres": F.when(after_year(), F.col("genres")),
    }
    grouped = rows.withColumns(derived_keys).groupingSets(
        grouping_sets, *chain(*grouping_sets)
    )
    aggregates = store(grouped.agg(*count_and_mean())).df
    return [
        aggregates.where(F.isnotnull(keys[0])).select(*keys, "n", "mean_rating")
        for keys in grouping_sets
    ]


def _aggregate_by_movie(rows: DataFrame, text: str) -> DataFrame:
    return rows.groupBy("item_id", text).agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )


def _summarise_movies(sums: DataFrame, *group_cols: str) -> DataFrame:
    return sums.groupBy(*group_cols).agg(
        F.sum("n").alias("n"),
        F.count_distinct("item_id").alias("n_movies"),
        F.expr("sum(total) / sum(n)").alias("mean_rating"),
    )
