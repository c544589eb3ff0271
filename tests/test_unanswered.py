"""Tests that unanswered requests expire exactly on time, are emitted once, and are evicted from state."""

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from starcast import cli
from starcast.streaming.unanswered import (
    SINGLE_BATCH_PACE,
    get_late_event_count_table,
    stream_unanswered_requests,
)
from starcast.streaming.unanswered_sql import UNANSWERED_REQUESTS
from tests.awkward import WEEK_SECONDS
from tests.support import append_input_file

# Two days before daylight saving time starts in the tests' time zone.
REQUEST_TS = int(datetime(2009, 3, 6, tzinfo=UTC).timestamp())


def make_event(event_id, user_id, ts, received_ts, microseconds=0, rating=3.0):
    return (
        event_id,
        user_id,
        1,
        rating,
        ts,
        datetime.fromtimestamp(received_ts, UTC) + timedelta(microseconds=microseconds),
    )


def get_users_in_state(spark, out_dir, join_side):
    """Return the user IDs in the join's state store for the requests (left) or ratings (right) side."""
    checkpoint_dir = str(out_dir / "checkpoint")
    operators_df = spark.read.format("state-metadata").load(checkpoint_dir)
    join_operator_id = (
        operators_df.where("operatorName = 'symmetricHashJoin'").first().operatorId
    )
    state_df = spark.read.load(
        checkpoint_dir, "statestore", operatorId=join_operator_id, joinSide=join_side
    )
    return {user_id for (user_id,) in state_df.select("value.user_id").collect()}


def test_request_expires_just_after_two_weeks_and_is_evicted_from_state(
    shuffling_spark, tmp_path
):
    def process_events(*events):
        append_input_file(tmp_path, "rating_feed", events)
        unanswered_df = stream_unanswered_requests(
            shuffling_spark, str(tmp_path), out_dir=str(tmp_path)
        )
        return sorted(row.user_id for row in unanswered_df.collect())

    future_ts = REQUEST_TS + 100 * WEEK_SECONDS
    requests = [(user_id, user_id, 1, REQUEST_TS) for user_id in range(1, 7)] + [
        (7, 7, 1, -1),
        (8, 8, 1, 2**62),
        (9, None, 1, 0),
    ]
    append_input_file(tmp_path, "score_requests", requests * 2)
    late_event = make_event(3, 3, REQUEST_TS, REQUEST_TS + WEEK_SECONDS, microseconds=1)
    assert process_events(
        make_event(1, 1, REQUEST_TS, REQUEST_TS + WEEK_SECONDS),
        make_event(2, 2, REQUEST_TS - 1, REQUEST_TS),
        late_event,
        make_event(4, 4, REQUEST_TS + WEEK_SECONDS + 1, REQUEST_TS + 2 * WEEK_SECONDS),
        make_event(5, 10, future_ts, REQUEST_TS),
        make_event(6, 5, REQUEST_TS, future_ts, rating=9.0),
        late_event,
    ) == [7]
    assert get_users_in_state(shuffling_spark, tmp_path, "left") == {
        1,
        2,
        3,
        4,
        5,
        6,
        8,
    }

    boundary_event = make_event(
        7, 6, REQUEST_TS + WEEK_SECONDS, REQUEST_TS + 2 * WEEK_SECONDS
    )
    assert process_events(
        boundary_event,
        make_event(8, 11, 0, REQUEST_TS + 2 * WEEK_SECONDS, microseconds=1),
    ) == [2, 3, 4, 5, 7]
    assert get_users_in_state(shuffling_spark, tmp_path, "left") == {8}
    assert get_users_in_state(shuffling_spark, tmp_path, "right") == {4, 10}

    append_input_file(
        tmp_path,
        "score_requests",
        [(10, 10, 1, future_ts), (12, 12, 1, future_ts), requests[1]],
    )
    assert process_events(
        make_event(9, 13, future_ts + 3 * WEEK_SECONDS, future_ts + 3 * WEEK_SECONDS)
    ) == [2, 3, 4, 5, 7, 12]
    assert get_late_event_count_table(
        shuffling_spark, str(tmp_path)
    ).read().collect() == [(2,)]


@pytest.mark.parametrize(
    "job, pace", [("stream_unanswered_requests", SINGLE_BATCH_PACE)]
)
def test_cli_uses_job_default_for_files_per_batch(job, pace):
    assert (
        cli._build_parser().parse_args([job, "tables"]).files_per_batch
        == pace.files_per_batch
    )
