"""Verify that a hot (user, item, week) join key is split across state partitions with no lost or duplicate matches."""

from datetime import UTC, datetime

import pytest

from starcast.operators import skew
from starcast.streaming.joins import find_backlog_hot_keys
from tests.awkward import WEEK_SECONDS

START_TS = 2040 * WEEK_SECONDS
RECEIVED_AT = datetime(2009, 3, 1, tzinfo=UTC)
# User ID -> (request count, rating count). Covers skew on both sides of the join, on either side, and on neither.
SKEWED_ROW_COUNTS = {1: (100, 150), 2: (200, 2), 3: (2, 200), 4: (3, 3)}


@pytest.fixture(autouse=True)
def small_pieces(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 10)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)


def make_input_batch(first_id, row_counts):
    request_users, rating_users = (
        [user for user, counts in row_counts.items() for _ in range(counts[side])]
        for side in range(2)
    )
    return {
        "score_requests": [
            (n, user, 7, START_TS + n % 50)
            for n, user in enumerate(request_users, first_id)
        ],
        "rating_feed": [
            (n, user, 7, 4.0, START_TS + n % 70, RECEIVED_AT)
            for n, user in enumerate(rating_users, first_id)
        ],
    }


def get_max_partition_shares(spark, stream_dir, join_side):
    """Return the largest fraction of each user's rows in a single state store partition on one side of the join."""
    checkpoint = f"{stream_dir}/checkpoint"
    join_operator = (
        spark.read.format("state-metadata")
        .load(checkpoint)
        .where("operatorName = 'symmetricHashJoin'")
        .first()
    )
    state_df = spark.read.load(
        checkpoint,
        "statestore",
        operatorId=join_operator.operatorId,
        joinSide=join_side,
    )
    partition_sizes = (
        state_df.select("value.user_id", "partition_id")
        .toPandas()
        .value_counts()
        .groupby("user_id")
    )
    return partition_sizes.max() / partition_sizes.sum()


def test_hot_key_detection_ignores_duplicate_events_and_reuses_saved_result(
    spark, tmp_path
):
    def collect_hot_keys(rows):
        backlog_df = spark.createDataFrame(rows, "event_id bigint, user_id bigint")
        return find_backlog_hot_keys(
            backlog_df, ["user_id"], str(tmp_path / "hot.json")
        ).pieces.collect()

    assert collect_hot_keys([(0, 1)] * 50 + [(n, 2**62) for n in range(1, 26)]) == [
        ((2**62,), 3)
    ]
    assert collect_hot_keys([(n, 1) for n in range(50)]) == [((2**62,), 3)]
