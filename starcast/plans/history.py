"""Rating history jobs: change point detection, sessionization and point-in-time request features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.calendar import utc_month
from starcast.functions.statistics import double
from starcast.operators.as_of import join_as_of, totals_as_of
from starcast.operators.change_points import segment_series
from starcast.operators.selection import USER_ITEM_KEY
from starcast.operators.sessions import sessionize
from starcast.settings import (
    ERA_CHANGEPOINT_PENALTY,
    ERA_MIN_MONTHS,
    SESSION_GAP_SECONDS,
    SHRINKAGE,
)
from starcast.sources.inputs import read_table, read_valid_events, read_valid_ratings
from starcast.sources.tables import publish, store
from starcast.sources.workspace import resolve_output_folder, scratch_scope

# Join keys between requests and ratings for each feature scope.
_SCOPE_KEYS = {"all": [], "item": ["item_id"], "user": ["user_id"]}


def rating_eras(
    spark: SparkSession,
    data_dir: str,
    cut_cost: float = ERA_CHANGEPOINT_PENALTY,
    min_months: int = ERA_MIN_MONTHS,
) -> DataFrame:
    """Detect change points in the monthly mean rating, overall and per genre label.

    A change point must reduce the ratings' sum of squared errors by more than ``cut_cost`` and leave at least
    ``min_months`` months with ratings on each side. The overall change points suggest a value for ``--after-year``.
    """
    by_label = read_valid_ratings(spark, data_dir).groupBy(
        "genres", utc_month("ts").alias("month")
    )
    label_totals = by_label.agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    scope_expr = (
        "inline(array(('label' AS scope, genres), ('all' AS scope, 'all' AS genres)))"
    )
    by_scope = label_totals.selectExpr(scope_expr, "month", "n", "total").groupBy(
        "scope", "genres", "month"
    )
    monthly_totals = by_scope.agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return segment_series(monthly_totals, ["scope", "genres"], cut_cost, min_months)


def rating_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's ratings and compute each session's deviation from the user's mean rating.

    A session ends after more than ``gap_seconds`` of inactivity.
    """
    return sessionize(read_valid_ratings(spark, data_dir), gap_seconds)


def request_features_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = SHRINKAGE,
) -> DataFrame:
    """Compute the point-in-time global mean, movie effect and user mean for each request.

    File ratings are available from their ``ts`` and feed events from their arrival time. Only ratings available
    strictly before the request are used, which prevents data leakage in evaluation. Writes ``features``.
    """
    folder = resolve_output_folder(spark, out_dir, "request_features_as_of")
    with scratch_scope(spark):
        history, requests = (
            _load_known_ratings(spark, data_dir),
            read_table(spark, data_dir, "score_requests").distinct(),
        )
        for scope, join_keys in _SCOPE_KEYS.items():
            ratings = history.selectExpr(
                *join_keys, "ts", f"1L AS n_{scope}", f"rating AS sum_{scope}"
            )
            requests = totals_as_of(store(requests).df, ratings, join_keys)
        features = requests.withColumn("mu", F.expr("sum_all / n_all")).selectExpr(
            "request_id",
            *USER_ITEM_KEY,
            "mu",
            "coalesce(n_item, 0) AS n_item",
            f"coalesce((sum_item - n_item * mu) / (n_item + {double(lam)}), 0) AS item_effect",
            "coalesce(n_user, 0) AS n_user",
            "sum_user / n_user AS user_mean",
        )
        return publish(features, f"{folder}/features")


def requests_already_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests for movies the user had already rated, with the latest rating as of the request time.

    These requests need no model and make evaluation metrics optimistic. Ratings become available as in
    :func:`request_features_as_of`; ties within the same second resolve to the highest rating.
    """
    requests = store(
        read_table(spark, data_dir, "score_requests").dropna().distinct()
    ).df
    matched = join_as_of(
        requests, _load_known_ratings(spark, data_dir), USER_ITEM_KEY
    ).where("latest IS NOT NULL")
    return matched.selectExpr(
        *requests.columns, "latest.rating AS known_rating", "latest.ts AS known_since"
    )


def _load_known_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the file ratings and feed events, with ``ts`` as the epoch second each became available."""
    events = read_valid_events(spark, data_dir).select(
        *USER_ITEM_KEY, "rating", F.unix_seconds("received_at").alias("ts")
    )
    return (
        read_valid_ratings(spark, data_dir)
        .select(*events.columns)
        .union(store(events).df)
    )
