"""Verify that streams match batch results regardless of micro-batch boundaries and after a mid-commit failure."""

import time
from itertools import count

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starcast.functions.statistics import rmse
from starcast.sources import files
from starcast.streaming import feed
from tests.awkward import make_edge_case_tables
from tests.support import append_input_file, to_pandas

STREAMING_TABLES = ("rating_feed", "score_requests")


@pytest.fixture
def deliver(tmp_path):
    """Return a function that appends one third of each streaming table to the input directory.

    Rows arrive out of order, with duplicates split across batches.
    """
    tables = make_edge_case_tables()
    for name in tables.keys() - STREAMING_TABLES:
        append_input_file(tmp_path / "in", name, tables[name])

    def append_batch(batch_index):
        for name in STREAMING_TABLES:
            append_input_file(tmp_path / "in", name, tables[name][batch_index::3])
        return str(tmp_path / "in")

    return append_batch


def inject_failure_after_commits(monkeypatch, n_commits):
    """Fail the stream after a batch is committed to a table but before it is recorded in the checkpoint."""
    original_create_marker = files.create_marker
    commit_counter = count(1)

    def commit_then_fail(spark, path):
        original_create_marker(spark, path)
        if next(commit_counter) == n_commits:
            raise InterruptedError

    monkeypatch.setattr(files, "create_marker", commit_then_fail)


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "rating_feed.parquet").mkdir()
    assert feed.stream_daily_ratings(spark, str(tmp_path)).collect() == []


def test_late_events_are_written_to_side_table(spark, awkward_dir, tmp_path):
    daily_stats = to_pandas(
        feed.stream_daily_ratings(spark, awkward_dir, str(tmp_path))
    )
    late_events = to_pandas(spark.read.parquet(str(tmp_path / "late_events" / "0*")))
    assert (
        late_events.event_id.nunique()
        == len(late_events)
        == daily_stats.n_late.sum()
        > 0
    )
