"""Tests for jobs with custom settings, model releases and cold-start estimates for unrated movies."""

from collections import Counter
from datetime import UTC, date, datetime

import numpy as np
import pytest
from starcast.operators.distribution import histogram
from starcast.plans import explore, own_experiment, releases, sketches
from starcast.plans.scoring_sql import HOLDOUT_ERROR
from tests.support import append_input_file, run_sql, to_pandas, write_inputs


def test_default_experiment_matches_reference_holdout_error(spark, awkward_dir):
    actual = (
        own_experiment.run_experiment(spark, awkward_dir, lams=[5])
        .where("stage = 'holdout'")
        .first()
    )
    (expected,) = run_sql(HOLDOUT_ERROR, awkward_dir).to_pylist()
    assert (actual.n_scored, actual.rmse) == (
        expected["n"],
        pytest.approx(expected["rmse"]),
    )


def test_model_version_is_promoted_only_if_error_improves(spark, tmp_path):
    def make_event(month, rating):
        return month, 1, 1, rating, 0, datetime(2009, month, 1, tzinfo=UTC)

    feed = [
        make_event(1, 5.0),
        make_event(1, 5.0),
        make_event(3, 4.5),
        make_event(4, 1.0),
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        ratings=[(1, 1, 1, 1.0, 0, None, "Drama")],
        rating_feed=feed[:3],
    )
    releases.retrain_and_promote(spark, data_dir, str(tmp_path))
    append_input_file(tmp_path / "in", "rating_feed", feed)
    assert sorted(
        map(
            tuple,
            releases.retrain_and_promote(spark, data_dir, str(tmp_path)).collect(),
        )
    ) == [
        (1, date(2009, 3, 1), 2, 1, 0, 1.5, 3.5, True),
        (2, date(2009, 4, 1), 3, 1, 1, 2.5, 2.0, False),
    ]
    assert releases.load_live_model(spark, str(tmp_path)).mu == 3


def test_means_that_differ_only_by_rounding_share_one_bin(spark):
    means_df = spark.range(2).selectExpr("3.7D + id * 5e-16 AS mean")
    assert [(row.bin, row.n) for row in histogram(means_df, "mean", 10).collect()] == [
        (0, 2)
    ]


def test_rating_with_far_future_timestamp_is_counted_once(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        ratings=[(n, n, 1, 3.0, ts, None, "") for n, ts in enumerate([0, 9 * 10**12])],
    )
    assert (
        sum(
            row.n
            for row in explore.explore_ratings(spark, data_dir)
            .where("chart = 'month'")
            .collect()
        )
        == 2
    )
    period_counts = Counter(
        {
            row.period: row.n
            for row in sketches.approx_audience_counts(spark, data_dir).collect()
        }
    )
    assert period_counts == {
        "1970-01": 1,
        "1970": 1,
        "287168-08": 1,
        "287168": 1,
        "all": 2,
    }
