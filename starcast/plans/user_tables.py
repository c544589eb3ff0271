"""Publish the train/test split as catalog tables bucketed by user, and audit the split per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.selection import USER_ITEM_KEY
from starcast.operators.skew import find_hot_keys
from starcast.plans.prepare import (
    DEFAULT_PREPARATION,
    PreparationConfig,
    PreparedRatings,
)
from starcast.session import configured, get_shuffle_partitions
from starcast.sources.catalog import split_by_hot_keys, publish_bucketed
from starcast.sources.tables import publish
from starcast.sources.workspace import resolve_output_folder, scratch_scope

# Lets Spark reuse the user bucketing for joins on (user, movie) instead of shuffling on both keys.
BUCKETED_JOIN_CONFIG = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def publish_user_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefix: str = "ratings",
    buckets: int | None = None,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
) -> DataFrame:
    """Publish the train and test sets as catalog tables bucketed by user, and audit their overlap per user.

    The tables are named ``<prefix>_train`` and ``<prefix>_test``; the prefix may be qualified with a database name.
    A rerun replaces both. ``buckets`` defaults to the number of shuffle partitions. Writes the data files to
    ``tables`` and the result of :func:`audit_users` to ``audit``.
    """
    folder = resolve_output_folder(spark, out_dir, "publish_user_tables")
    table_names = {side: f"{prefix}_{side}" for side in ("train", "test")}
    with scratch_scope(spark):
        ratings = PreparedRatings(spark, data_dir, preparation).split.with_sides()
        hot_keys = find_hot_keys(ratings, ("user_id",))
        for side, name in table_names.items():
            df = ratings.where(F.col("side") == side).drop("side")
            publish_bucketed(
                df,
                name,
                f"{folder}/tables",
                "user_id",
                buckets or get_shuffle_partitions(spark),
                hot_keys,
            )
    with configured(spark, BUCKETED_JOIN_CONFIG):
        return publish(
            audit_users(*map(spark.table, table_names.values())), f"{folder}/audit"
        )


def audit_users(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compare the published train and test tables for each user in the training set.

    Returns row counts, mean ratings, ``n_repeated`` (test rows for a movie the user also rated in train) and
    ``n_backdated`` (test rows older than the user's latest training row). Only rows with hot user keys are shuffled.
    """
    (hot_train, train), (hot_test, test) = split_by_hot_keys(
        train, "row_id"
    ), split_by_hot_keys(test, "row_id")
    # There are at most MAX_HOT_KEYS hot users, so their aggregates are safe to broadcast.
    return _build_user_audit(train, test, "merge").unionByName(
        _build_user_audit(hot_train, hot_test, "broadcast")
    )


def _build_user_audit(
    train: DataFrame, test: DataFrame, join_strategy: str
) -> DataFrame:
    def agg_by(df: DataFrame, keys: tuple[str, ...], *agg_exprs: str) -> DataFrame:
        return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))

    train_stats = agg_by(
        train,
        ("user_id",),
        "count(*) AS n_train",
        "avg(rating) AS train_mean",
        "max(ts) AS last_ts",
    )
    enriched_test = test.join(
        train_stats.select("user_id", "last_ts").hint(join_strategy), "user_id"
    )
    pair_stats = agg_by(
        enriched_test,
        USER_ITEM_KEY,
        "count(*) AS n",
        "sum(rating) AS total",
        "count_if(ts < last_ts) AS n_backdated",
    )
    test_stats = agg_by(
        pair_stats.join(
            agg_by(train, USER_ITEM_KEY, "true AS is_repeated").hint("merge"),
            list(USER_ITEM_KEY),
            "left",
        ),
        ("user_id",),
        "sum(n) AS n_test",
        "sum(total) / sum(n) AS test_mean",
        "sum(n) FILTER (WHERE is_repeated) AS n_repeated",
        "sum(n_backdated) AS n_backdated",
    )
    audit_df = train_stats.join(test_stats.hint(join_strategy), "user_id", "left")
    columns = [
        "user_id",
        "n_train",
        "n_test",
        "train_mean",
        "test_mean",
        "n_repeated",
        "n_backdated",
    ]
    return audit_df.select(*columns).fillna(0, ["n_test", "n_repeated", "n_backdated"])
