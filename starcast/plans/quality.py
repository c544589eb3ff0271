"""Data quality checks for the assumptions that the models rely on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.validity import is_valid
from starcast.operators.lookup import lookup
from starcast.operators.ordering import accumulate_by_rating
from starcast.operators.reports import (
    column_profile,
    union_with_labels,
    compute_summaries,
)
from starcast.operators.selection import USER_ITEM_KEY, after_year
from starcast.plans.prepare import (
    DEFAULT_PREPARATION,
    PreparationConfig,
    PreparedRatings,
)
from starcast.sources.inputs import (
    RATING_FILES,
    read_movie_catalogue,
    read_table,
    read_valid_ratings,
)
from starcast.sources.tables import store

FUNNEL_STAGES = ("raw", "valid", "recent", "frequent")
SPLIT_NAMES = ("train", "test", "dropped", "holdout")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both rating files: data type, missing values and range."""
    source_dfs = {
        source: read_table(spark, data_dir, name)
        for source, name in RATING_FILES.items()
    }
    return union_with_labels(
        "source", {source: column_profile(df) for source, df in source_dfs.items()}
    )


def filter_funnel(
    spark: SparkSession,
    data_dir: str,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
) -> DataFrame:
    """Count the rows, users, movies and labels remaining after each preparation filter, in both files.

    The filters are cumulative, so only the last stage that each user, movie and label passes is
    needed. A single grouping-sets aggregation then replaces twelve distinct counts.
    """
    labels = PreparedRatings(spark, data_dir, preparation).labels.select("is_frequent")
    is_recent = after_year(preparation.after_year)
    last_stage = (
        F.when(~is_valid(), 0)
        .when(~is_recent, 1)
        .when(F.col("is_frequent"), 3)
        .otherwise(2)
    )
    # ``last_stage`` is an index into FUNNEL_STAGES. A copy, ``rows_reach``, is the grouping key for row counts.
    distinct_count_columns = {
        "n_users": "user_id",
        "n_items": "item_id",
        "n_labels": "genres",
    }

    def compute_funnel(df: DataFrame) -> DataFrame:
        keys = [*distinct_count_columns.values(), "rows_reach"]
        groups = (
            lookup(df, labels)
            .withColumns({"reached": last_stage, "rows_reach": last_stage})
            .groupingSets([[key] for key in keys], *keys)
            .agg(F.max("reached").alias("furthest"), F.count("*").alias("n"))
        )
        stage_metrics = [
            {
                "stage": stage,
                "n_rows": F.expr(
                    f"coalesce(sum(n) FILTER (WHERE rows_reach >= {stage_index}), 0)"
                ),
                **{
                    name: F.expr(
                        f"count({key}) FILTER (WHERE furthest >= {stage_index})"
                    )
                    for name, key in distinct_count_columns.items()
                },
            }
            for stage_index, stage in enumerate(FUNNEL_STAGES)
        ]
        return compute_summaries(groups, stage_metrics)

    source_dfs = {
        source: read_table(spark, data_dir, name)
        for source, name in RATING_FILES.items()
    }
    return union_with_labels(
        "source", {source: compute_funnel(df) for source, df in source_dfs.items()}
    )


def split_balance(
    spark: SparkSession,
    data_dir: str,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
) -> DataFrame:
    """Compare the rating distributions of the train, test, dropped and holdout splits.

    ``cumulative_gap`` is a split's empirical CDF at a rating value minus that of the training set.
    """
    prepared = PreparedRatings(spark, data_dir, preparation)
    holdout = prepared.holdout.selectExpr("'holdout' AS side", "rating")
    ratings = prepared.split.with_sides().select("side", "rating").union(holdout)
    # Count into one column per split, then unpivot, so every split has a row for every rating value.
    count_exprs = [
        F.count_if(F.col("side") == split_name).alias(split_name)
        for split_name in SPLIT_NAMES
    ]
    counts = store(
        ratings.groupBy("rating")
        .agg(*count_exprs)
        .unpivot("rating", list(SPLIT_NAMES), "side", "n")
    ).df
    train_cdf = (
        "max(if(side = 'train', n_so_far / n_total, 0)) OVER (PARTITION BY rating)"
    )
    return (
        accumulate_by_rating(counts, "side")
        .where("n_total > 0")
        .withColumn("share", F.expr("n / n_total"))
        .withColumn("cumulative_gap", F.expr(f"n_so_far / n_total - {train_cdf}"))
        .select("side", "rating", "n", "share", "cumulative_gap")
    )


def holdout_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdout ratings whose user-movie pair also appears in the development file.

    These rows make the validation score optimistic. ``is_copy`` flags those whose rating and timestamp also match.
    """
    dev, holdout = (
        read_valid_ratings(spark, data_dir, source) for source in RATING_FILES
    )
    version_key = [*USER_ITEM_KEY, "rating", "ts"]
    overlap_df = lookup(
        dev, store(holdout.select(*USER_ITEM_KEY).distinct(), USER_ITEM_KEY), how="semi"
    )
    version_counts = store(
        overlap_df.groupBy(*version_key).agg(F.count("*").alias("n_copies")),
        version_key,
    )
    pair_counts = store(
        version_counts.df.groupBy(*USER_ITEM_KEY).agg(
            F.sum("n_copies").alias("n_dev_rows")
        ),
        USER_ITEM_KEY,
    )
    leaked_df = lookup(lookup(holdout, pair_counts, how="inner"), version_counts)
    return leaked_df.select(
        "row_id", *USER_ITEM_KEY, "n_dev_rows", F.isnotnull("n_copies").alias("is_copy")
    )


def catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rated movies that are missing from the catalogue or have a different title or genre label there."""
    ratings = read_table(spark, data_dir, "ratings").where("item_id IS NOT NULL")
    variant_counts = store(
        ratings.groupBy("item_id", "title", "genres").agg(F.count("*").alias("n"))
    ).df
    catalogue_entry = F.struct("title", "genres").alias("listed")
    joined_df = lookup(
        variant_counts,
        read_movie_catalogue(spark, data_dir, "title", "genres").select(
            catalogue_entry
        ),
    )

    def build_mismatch_count_sql(column: str) -> str:
        return f"sum(if({column} IS NULL OR {column} <=> listed.{column}, 0, n)) AS n_other_{column}"

    return (
        joined_df.groupBy("item_id")
        .agg(
            F.expr("any(listed IS NOT NULL) AS is_listed"),
            F.sum("n").alias("n_rows"),
            F.count_distinct("genres").alias("n_labels"),
            F.expr(build_mismatch_count_sql("title")),
            F.expr(build_mismatch_count_sql("genres")),
        )
        .where("NOT is_listed OR n_other_title > 0 OR n_other_genres > 0")
    )
