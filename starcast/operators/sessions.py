"""Sessionization of each user's ratings by inactivity gap.

Most users need one shuffle and one session window. A user with too many ratings for one task is partitioned into
time slices, each with a lookback of one gap to detect session starts. A rating's session number is the running
count of starts as of its timestamp, so a session can span any number of slices.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.calendar import period
from starcast.operators import as_of
from starcast.operators.lookup import lookup
from starcast.operators.skew import find_hot_keys
from starcast.session import estimate_sort_partitions
from starcast.sources.tables import store


def sessionize(ratings: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate ratings into one row per user and session. A gap of exactly ``gap_seconds`` continues a session.

    Args:
        ratings: A scan or materialized table with non-null ``user_id``, ``item_id``, ``rating`` and ``ts``.
        gap_seconds: The maximum inactivity gap within a session; at least 1.

    Returns:
        ``user_id``, chronological ``session_no`` from 1, ``first_ts``, ``last_ts``, the rating count ``n``, the
        distinct movie count ``n_movies``, ``mean_rating``, and its ``deviation`` from the user's overall mean.
    """
    if gap_seconds < 1:
        raise ValueError(f"The gap must be at least one second, not {gap_seconds}")
    rows = ratings.select("user_id", "item_id", "rating", "ts")
    hot_keys = find_hot_keys(rows, ("user_id",))
    n_partitions = estimate_sort_partitions(rows.sparkSession, rows.count())
    if hot_keys is None:
        sessions = _sessionize_by_user(rows, gap_seconds, n_partitions)
    else:
        hot_df, regular_df = hot_keys.divide(rows)
        sessions = _sessionize_by_user(
            regular_df, gap_seconds, n_partitions
        ).unionByName(_sessionize_by_time_slice(hot_df, gap_seconds))
    metrics = [
        "first_ts",
        "last_ts",
        "n",
        "n_movies",
        "total / n AS mean_rating",
        "total / n - usual AS deviation",
    ]
    return sessions.selectExpr("user_id", "int(session_no) AS session_no", *metrics)


def _sessionize_by_user(
    rows: DataFrame, gap_seconds: int, n_partitions: int
) -> DataFrame:
    grouped = rows.repartition(n_partitions, "user_id").groupBy(
        "user_id", _session_window(gap_seconds)
    )
    sessions = grouped.agg(
        *_session_aggregates(),
        F.size(F.collect_set("item_id")).cast("bigint").alias("n_movies"),
    )
    user_window = Window.partitionBy("user_id")
    window_columns = {
        "session_no": F.row_number().over(user_window.orderBy("first_ts")),
        "usual": F.sum("total").over(user_window) / F.sum("n").over(user_window),
    }
    return sessions.drop("session_window").withColumns(window_columns)


def _sessionize_by_time_slice(rows: DataFrame, gap_seconds: int) -> DataFrame:
    width = max(as_of.SLICE_SECONDS, gap_seconds)
    slice_ids = F.explode(
        F.sequence(period("ts", width), period(f"ts + {gap_seconds}", width))
    ).alias("slice")
    event_times = rows.select("user_id", "ts", slice_ids).distinct()
    slice_sessions = event_times.groupBy(
        "user_id", "slice", _session_window(gap_seconds)
    ).agg(F.min("ts").alias("ts"))
    starts = slice_sessions.where(period("ts", width) == F.col("slice")).selectExpr(
        "user_id", "ts", "1L AS session_no"
    )

    numbered = as_of.totals_as_of(rows, store(starts).df, ["user_id"], inclusive=True)
    sessions = numbered.groupBy("user_id", "session_no").agg(
        *_session_aggregates(), F.count_distinct("item_id").alias("n_movies")
    )
    return lookup(
        store(sessions).df,
        store(rows.groupBy("user_id").agg(F.avg("rating").alias("usual")), "user_id"),
    )


def _session_window(gap_seconds: int) -> Column:
    # Treat seconds as microseconds so that out-of-range epoch values are still valid timestamps.
    return F.session_window(F.timestamp_micros("ts"), f"{gap_seconds} microseconds")


def _session_aggregates() -> list[Column]:
    aggregates = (
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
        "count(*) AS n",
        "sum(rating) AS total",
    )
    return list(map(F.expr, aggregates))
