"""Detect prediction requests with no subsequent rating, retaining requests in state only while they are open.

A stream-stream outer join emits an unmatched request once the watermark passes it, then evicts it from state.
Only the feed's arrival times advance the watermark. Request and rating event times come from client devices,
so a single incorrect clock could otherwise expire every open request.
"""

from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.calendar import period
from starcast.functions.validity import is_valid
from starcast.operators.selection import USER_ITEM_KEY
from starcast.session import clone_session
from starcast.sources.incremental import IncrementalTable, sum_by_key
from starcast.sources.inputs import SCHEMAS, get_schema_ddl
from starcast.sources.workspace import resolve_output_folder
from starcast.streaming.feed import (
    IS_LATE,
    LATENESS_THRESHOLD_SECONDS,
    RECEIVED_AT_CEIL_SECONDS,
)
from starcast.streaming.runner import Pace, read_stream, run_batches, thinned_out
from starcast.streaming.serving import OUTCOME_WAIT_SECONDS

# The watermark starts at the Unix epoch and drops earlier rows, so timestamps are clamped to +/- this many seconds
# (about 30,000 years) and shifted forward by twice that amount.
_MAX_ABS_EPOCH_SECONDS = 10**12
# The global watermark is the maximum of all watermarks. One with the passive delay never advances, so it only follows.
_MAX_WATERMARK_POLICY_CONFIG = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}
_PASSIVE_WATERMARK_DELAY = f"{4 * _MAX_ABS_EPOCH_SECONDS} seconds"
# Timestamps are whole seconds, so the extra half second ensures that none ever equals the watermark.
_ARRIVAL_WATERMARK_DELAY = f"{LATENESS_THRESHOLD_SECONDS} seconds 500 milliseconds"
_UNLIMITED_FILES = 2**31 - 1

# The watermark advances only between micro-batches, so file and row order within a batch does not matter.
SINGLE_BATCH_PACE = Pace(files_per_batch=_UNLIMITED_FILES)


def stream_unanswered_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = SINGLE_BATCH_PACE,
) -> DataFrame:
    """Append each request with no matching rating in the following week to ``unanswered``, exactly once.

    A rating that arrives over a week after its event time is late: it is excluded from the join and counted in
    ``late_events``. A request therefore expires once the feed's latest arrival time is over two weeks past it, and is
    then evicted from state. Ratings are evicted a week after their event time. Requests with a null field are ignored.

    By default, all pending files are processed in a single batch, so their order does not matter. Across batches,
    files must be ordered by arrival time, which for a request is its ``ts``. A row whose batch lags the feed by over
    a week can no longer be evaluated; the query progress metrics report it as dropped by the watermark.
    """
    folder = resolve_output_folder(spark, out_dir, "stream_unanswered_requests")
    unanswered_table = IncrementalTable(
        spark, f"{folder}/unanswered", get_schema_ddl("score_requests")
    )

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        unanswered_table.merge(
            batch_id,
            batch_df.where("event_id IS NULL").select(*SCHEMAS["score_requests"]),
        )
        get_late_event_count_table(spark, folder).merge(
            batch_id, batch_df.agg(F.count("event_id").alias("n_late"))
        )

    session = clone_session(spark, _MAX_WATERMARK_POLICY_CONFIG)
    events = read_stream(session, data_dir, "rating_feed", pace).where(
        is_valid(labelled=False)
    )
    # Rate-limit only the feed, so that requests never lag behind it while a backlog is processed.
    requests = read_stream(
        session,
        data_dir,
        "score_requests",
        replace(pace, files_per_batch=_UNLIMITED_FILES),
    ).dropna()
    output_df = _find_unanswered_requests(requests, events).unionByName(
        _get_late_event_ids(events), allowMissingColumns=True
    )
    run_batches(output_df, folder, pace, process_batch)
    return unanswered_table.read()


def get_late_event_count_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Return the single-row table in a job's folder that holds the running late event count, ``n_late``."""
    return IncrementalTable(
        spark, f"{folder}/late_events", "n_late bigint", sum_by_key()
    )


def _get_late_event_ids(events: DataFrame) -> DataFrame:
    """Return the deduplicated ids of late events, and define the watermark on the arrival times of all events."""
    timestamps_df = thinned_out(
        events.selectExpr("event_id", "ts", f"{RECEIVED_AT_CEIL_SECONDS} AS received"),
        "event_id",
    )
    watermarked_df = timestamps_df.withColumn(
        "received", _to_shifted_timestamp("received")
    ).withWatermark("received", _ARRIVAL_WATERMARK_DELAY)
    # A filter on any other column would be pushed down below the watermark, so on-time events would not advance it.
    late_events = watermarked_df.where(
        f"bigint(received) - {2 * _MAX_ABS_EPOCH_SECONDS + LATENESS_THRESHOLD_SECONDS} > ts"
    )
    return late_events.dropDuplicates(["event_id", "received"]).select("event_id")


def _find_unanswered_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    time_columns = {
        "week": period("ts", OUTCOME_WAIT_SECONDS),
        "instant": _to_shifted_timestamp("ts"),
    }
    watermarked_df = (
        thinned_out(requests, "request_id")
        .withColumns(time_columns)
        .withWatermark("instant", _PASSIVE_WATERMARK_DELAY)
    )
    unique_requests = watermarked_df.dropDuplicates(["request_id", "instant"]).alias(
        "asked"
    )
    candidate_ratings = (
        _get_candidate_answers(events)
        .withColumn("instant", _to_shifted_timestamp("ts"))
        .withWatermark("instant", _PASSIVE_WATERMARK_DELAY)
        .alias("rated")
    )
    join_conditions = [
        *[f"asked.{name} = rated.{name}" for name in (*USER_ITEM_KEY, "week")],
        f"rated.ts - asked.ts BETWEEN 0 AND {OUTCOME_WAIT_SECONDS}",
        # These two are implied by the condition above, but Spark needs them to bound state retention on each side.
        "rated.instant >= asked.instant",
        f"bigint(rated.instant) <= bigint(asked.instant) + {OUTCOME_WAIT_SECONDS}",
    ]
    joined_df = unique_requests.join(
        candidate_ratings, list(map(F.expr, join_conditions)), "left"
    )
    return joined_df.where("rated.ts IS NULL").select(
        *[f"asked.{name}" for name in requests.columns]
    )


def _get_candidate_answers(events: DataFrame) -> DataFrame:
    """Return on-time ratings, keyed by the ``week`` of the requests they could match.

    For each user-item pair and week, only the latest rating is needed to match that week's requests, and only the
    earliest for the previous week's. Each task emits just those two, to avoid joining against all of a hot key's ratings.
    """

    def aggregate_min_max_ts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(
                [*USER_ITEM_KEY, "week"], use_threads=False
            )
            yield from grouped.aggregate([("ts", "min"), ("ts", "max")]).to_batches()

    on_time_events = events.where(f"NOT {IS_LATE}").select(
        *USER_ITEM_KEY, period("ts", OUTCOME_WAIT_SECONDS).alias("week"), "ts"
    )
    weekly_bounds = on_time_events.mapInArrow(
        aggregate_min_max_ts,
        "user_id bigint, item_id bigint, week bigint, ts_min bigint, ts_max bigint",
    )
    return weekly_bounds.selectExpr(
        *USER_ITEM_KEY,
        "inline(array((week, ts_max AS ts), (week - 1 AS week, ts_min AS ts)))",
    )


def _to_shifted_timestamp(seconds_column: str) -> Column:
    return F.expr(
        f"timestamp_seconds(least(greatest({seconds_column}, -{_MAX_ABS_EPOCH_SECONDS}), {_MAX_ABS_EPOCH_SECONDS}) + {2 * _MAX_ABS_EPOCH_SECONDS})"
    )
