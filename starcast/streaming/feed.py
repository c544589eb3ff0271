"""Streaming jobs that incrementally update tables from the rating feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.calendar import WEEK_SECONDS, utc_date
from starcast.functions.statistics import (
    mean_from_sums,
    rating_sums,
    standard_error_from_sums,
)
from starcast.functions.validity import is_valid, validation_status
from starcast.operators.lookup import lookup, prune_to_batch_keys
from starcast.operators.selection import USER_ITEM_KEY
from starcast.session import get_shuffle_partitions
from starcast.sources import files
from starcast.sources.incremental import IncrementalTable, sum_by_key
from starcast.sources.inputs import read_movie_catalogue
from starcast.sources.workspace import resolve_output_folder
from starcast.streaming.runner import (
    CATCH_UP,
    Pace,
    once_each,
    read_stream,
    run_batches,
    valid_event_stream,
)
from starcast.streaming.state import build_max_row_changelog

# An event is late if it arrives more than this long after its event time.
LATENESS_THRESHOLD_SECONDS = WEEK_SECONDS
RECEIVED_AT_CEIL_SECONDS = "unix_seconds(received_at + INTERVAL 999999 MICROSECONDS)"
IS_LATE = f"{RECEIVED_AT_CEIL_SECONDS} - {LATENESS_THRESHOLD_SECONDS} > ts"

STATE_KEYS_PER_PARTITION = 256

_EVENT_SCHEMA = (
    "event_id bigint, user_id bigint, item_id bigint, rating double, ts bigint"
)


def stream_ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest deduplicated events, enriched with the movie title, genre label and validation status.

    Appends valid events to ``ratings`` and invalid events to ``rejected``, and returns their union.
    """
    folder = resolve_output_folder(spark, out_dir, "stream_ingest_ratings")
    schema = f"{_EVENT_SCHEMA}, title string, genres string"
    valid_table = IncrementalTable(spark, f"{folder}/ratings", schema)
    rejected_table = IncrementalTable(
        spark, f"{folder}/rejected", f"{schema}, verdict string"
    )

    def process_batch(batch_id: str, events: DataFrame) -> None:
        enriched_df = _join_catalogue(events, data_dir, "title", "genres")
        valid_table.merge(batch_id, enriched_df.where(is_valid()))
        rejected_table.merge(
            batch_id,
            enriched_df.where(~is_valid()).withColumn("verdict", validation_status()),
        )

    feed = read_stream(spark, data_dir, "rating_feed", pace).drop("received_at")
    run_batches(once_each(feed, "event_id"), folder, pace, process_batch)
    return (
        valid_table.read()
        .withColumn("verdict", F.lit("valid"))
        .unionByName(rejected_table.read())
    )


def stream_item_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
    state_keys: int | None = None,
) -> DataFrame:
    """Incrementally update each movie's mean rating, counting only each user's latest rating.

    The latest event per user-item pair is kept in Spark's state store, and only the deltas are merged into
    ``movie_sums``. A duplicate event never replaces the stored row, so seen ids need no tracking. Pairs are hashed
    into ``state_keys`` groups, by default a few hundred per shuffle partition; that number is fixed on the first run.
    """
    folder = resolve_output_folder(spark, out_dir, "stream_item_means")
    requested_groups = state_keys or STATE_KEYS_PER_PARTITION * get_shuffle_partitions(
        spark
    )
    n_groups = files.read_or_create_json(
        spark, f"{folder}/state_keys.json", requested_groups
    )
    movie_sums_table = IncrementalTable(
        spark,
        f"{folder}/movie_sums",
        "item_id bigint, n_users bigint, rating_sum double, last_ts bigint",
        _aggregate_by_movie,
    )

    def process_batch(batch_id: str, changes: DataFrame) -> None:
        deltas = changes.selectExpr(
            "item_id", "sign AS n_users", "sign * rating AS rating_sum", "ts AS last_ts"
        )
        movie_sums_table.merge(batch_id, _aggregate_by_movie(deltas))

    feed = read_stream(spark, data_dir, "rating_feed", pace).where(
        is_valid(labelled=False)
    )
    run_batches(
        build_max_row_changelog(
            feed.select(*USER_ITEM_KEY, "ts", "event_id", "rating"),
            USER_ITEM_KEY,
            n_groups,
        ),
        folder,
        pace,
        process_batch,
    )
    mean = "rating_sum / n_users AS mean_rating"
    return movie_sums_table.read().selectExpr("item_id", "n_users", mean, "last_ts")


def stream_daily_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Incrementally update the rating count and mean per UTC day, backed by ``daily_sums``.

    Events that arrive over a week late are counted separately and appended to ``late_events``. Lateness is
    based on each row's own event time and arrival time, since a watermark would make it depend on other events.
    """
    folder = resolve_output_folder(spark, out_dir, "stream_daily_ratings")
    daily_sums_table = IncrementalTable(
        spark,
        f"{folder}/daily_sums",
        "rating_day date, n bigint, rating_sum double, n_late bigint",
        sum_by_key("rating_day"),
    )
    late_events_table = IncrementalTable(
        spark, f"{folder}/late_events", f"{_EVENT_SCHEMA}, received_at timestamp"
    )

    def process_batch(batch_id: str, events: DataFrame) -> None:
        batch_sums = events.groupBy(utc_date("ts").alias("rating_day")).agg(
            F.expr(f"count_if(NOT {IS_LATE}) AS n"),
            F.expr(f"sum(if({IS_LATE}, 0, rating)) AS rating_sum"),
            F.expr(f"count_if({IS_LATE}) AS n_late"),
        )
        daily_sums_table.merge(batch_id, batch_sums)
        late_events_table.merge(batch_id, events.where(IS_LATE))

    run_batches(valid_event_stream(spark, data_dir, pace), folder, pace, process_batch)
    return daily_sums_table.read().select(
        "rating_day", "n", mean_from_sums().alias("mean_rating"), "n_late"
    )


def stream_genre_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Incrementally update the count, mean rating and standard error per genre label, backed by ``label_sums``."""
    folder = resolve_output_folder(spark, out_dir, "stream_genre_stats")
    label_sums_table = IncrementalTable(
        spark,
        f"{folder}/label_sums",
        "genres string, n bigint, rating_sum double, rating_squares double",
        sum_by_key("genres"),
    )

    def process_batch(batch_id: str, events: DataFrame) -> None:
        labelled_df = _join_catalogue(events, data_dir, "genres").where(
            "genres IS NOT NULL"
        )
        label_sums_table.merge(
            batch_id, labelled_df.groupBy("genres").agg(*rating_sums())
        )

    run_batches(
        valid_event_stream(spark, data_dir, pace, "item_id", "rating"),
        folder,
        pace,
        process_batch,
    )
    mean = mean_from_sums().alias("mean_rating")
    se = standard_error_from_sums().alias("se")
    return label_sums_table.read().select("genres", "n", mean, se)


def _join_catalogue(events: DataFrame, data_dir: str, *columns: str) -> DataFrame:
    """Join catalogue columns onto events, reloading the catalogue for each batch to pick up new movies."""
    return lookup(
        events,
        prune_to_batch_keys(
            read_movie_catalogue(events.sparkSession, data_dir, *columns), events
        ),
    )


def _aggregate_by_movie(changes: DataFrame) -> DataFrame:
    return changes.groupBy("item_id").agg(
        F.sum("n_users").alias("n_users"),
        F.sum("rating_sum").alias("rating_sum"),
        F.max("last_ts").alias("last_ts"),
    )
