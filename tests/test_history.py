"""Compare as-of joins, sessionization and change points with brute-force references, including on skewed keys."""

import random
from datetime import UTC, date, datetime
from itertools import combinations, groupby, pairwise
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.operators import as_of, skew
from starcast.operators.as_of import join_as_of, totals_as_of
from starcast.operators.change_points import find_change_points
from starcast.operators.reports import constant_rows
from starcast.operators.sessions import sessionize
from starcast.plans.history import rating_eras, request_features_as_of
from starcast.plans.shared_sql import DEV_CTE
from tests.support import (
    get_physical_plan,
    make_ratings_df,
    query_cte,
    to_pandas,
    write_inputs,
)


@pytest.fixture(params=["whole_keys", "sliced_keys"])
def slicing(request, monkeypatch):
    monkeypatch.setattr(as_of, "SLICE_SECONDS", 16)
    if request.param == "sliced_keys":
        monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
        monkeypatch.setattr(skew, "ROWS_PER_PIECE", 100)
    return request.param


def timelines(spark):
    """Generate probes and facts with ties, nulls, duplicates and extreme timestamps, about half for item 417."""
    rng = random.Random(1)

    def make_row(index):
        ts = (
            rng.choice([None, -(2**63), 2**63 - 1])
            if index % 20 == 0
            else rng.randint(-100, 100)
        )
        return rng.choice([417] * 9 + [None, *range(8)]), ts, index

    probes = [make_row(n) for n in range(120)] * 2
    facts = [make_row(n % 90) for n in range(400)]
    schema = "item_id bigint, ts bigint, {} bigint"
    return (
        probes,
        facts,
        *map(
            constant_rows,
            [spark] * 2,
            [probes, facts],
            map(schema.format, ["asker", "value"]),
        ),
    )


@pytest.mark.parametrize(
    ("key", "inclusive"),
    [(["item_id"], False), (["item_id"], True), ([], False)],
    ids=str,
)
def test_as_of_lookups_match_full_scan(shuffling_spark, slicing, key, inclusive):
    probes, facts, probes_df, facts_df = timelines(shuffling_spark)
    facts_df = facts_df.select(*key, "ts", "value")

    def get_facts_as_of(item_id, probe_ts):
        matching_facts = [
            fact
            for fact in facts
            if not key or item_id is not None and fact[0] == item_id
        ]
        return [
            (ts, value)
            for _, ts, value in matching_facts
            if None not in (ts, probe_ts) and ts < probe_ts + inclusive
        ]

    totals = (
        totals_as_of(probes_df, facts_df, key, inclusive).orderBy("asker").collect()
    )
    latest = join_as_of(probes_df, facts_df, key, inclusive).orderBy("asker").collect()
    histories = [
        (probe, get_facts_as_of(*probe[:2]))
        for probe in sorted(probes, key=lambda probe: probe[2])
    ]
    assert totals == [
        (*probe, sum(value for _, value in history) if history else None)
        for probe, history in histories
    ]
    assert latest == [
        (*probe, max(history, default=None)) for probe, history in histories
    ]


def test_hot_key_is_split_across_partitions(shuffling_spark, slicing, monkeypatch):
    original_along_timelines = as_of._along_timelines
    partition_counts = []

    def record_partition_count(*args, **kwargs):
        result_df = original_along_timelines(*args, **kwargs)
        assignments = to_pandas(
            result_df.select("item_id", F.spark_partition_id().alias("task"))
        )
        partition_counts.append(assignments.task[assignments.item_id == 417].nunique())
        return result_df

    monkeypatch.setattr(as_of, "_along_timelines", record_partition_count)
    totals_as_of(*timelines(shuffling_spark)[2:], ["item_id"])
    assert max(partition_counts) == (3 if slicing == "sliced_keys" else 1)


def test_request_features_are_point_in_time_correct(spark, tmp_path):
    def make_event(event_id, rating, received_ts):
        return event_id, 1, 10, rating, 50, datetime.fromtimestamp(received_ts, UTC)

    data_dir = write_inputs(
        tmp_path,
        ratings=[
            (1, 2, 20, 1.0, 99, None, "Drama"),
            (2, 1, 10, 0.5, 100, None, "Drama"),
        ],
        rating_feed=[
            make_event(1, 4.0, 99.999999),
            make_event(1, 4.0, 99.999999),
            make_event(2, 0.5, 100),
        ],
        score_requests=[
            (1, 1, 10, 100),
            (1, 1, 10, 100),
            (2, None, None, 100),
            (3, 1, 10, None),
        ],
    )
    assert sorted(request_features_as_of(spark, data_dir).collect()) == [
        (1, 1, 10, 2.5, 1, (4.0 - 2.5) / 6, 1, 4.0),
        (2, None, None, 2.5, 0, 0.0, 0, None),
        (3, 1, 10, None, 0, 0.0, 0, None),
    ]


@pytest.mark.parametrize("gap", [5, 40])
def test_sessionize_matches_python_reference(shuffling_spark, slicing, gap):
    rng = random.Random(gap)
    rows = [(3, 1, 2.0, 2**62, "Drama")]
    for user, n_ratings in [(1, 400), (2, 150), (3, 30), (4, 1)]:
        deltas = rng.choices(
            [0, 1, gap, gap + 1, 20 * gap], [3, 3, 8, 1, 1], k=n_ratings
        )
        rows += [
            (user, rng.randrange(9), rng.randint(1, 10) / 2, int(ts), "Drama")
            for ts in np.cumsum(deltas) - 500
        ]

    expected = []
    for user, user_rows in groupby(
        sorted(rows, key=lambda row: (row[0], row[3])), lambda row: row[0]
    ):
        _, item_ids, ratings, times, _ = zip(*user_rows, strict=True)
        session_starts = [
            i for i, ts in enumerate(times) if i == 0 or ts - times[i - 1] > gap
        ]
        for session_id, (start, end) in enumerate(
            pairwise([*session_starts, len(times)]), 1
        ):
            counts = (end - start, len(set(item_ids[start:end])))
            mean = fmean(ratings[start:end])
            expected.append(
                (
                    user,
                    session_id,
                    times[start],
                    times[end - 1],
                    *counts,
                    mean,
                    pytest.approx(mean - fmean(ratings)),
                )
            )
    rng.shuffle(rows)
    assert (
        sorted(sessionize(make_ratings_df(shuffling_spark, rows), gap).collect())
        == expected
    )


def test_sessionize_uses_one_shuffle_without_skew(spark):
    plan = get_physical_plan(
        sessionize(make_ratings_df(spark, [(1, 1, 3.0, 0, "Drama")]), 1800)
    )
    assert plan.count(") Exchange") == 1 and "MergingSessions" in plan


def enumerate_segmentations(n_points, min_size):
    """Yield every valid tuple of change points, ordered by count and then by position."""
    yield ()
    for n_change_points in range(1, n_points // min_size):
        for change_points in combinations(
            range(min_size, n_points - min_size + 1), n_change_points
        ):
            if all(end - start >= min_size for start, end in pairwise(change_points)):
                yield change_points


def find_changepoints_brute_force(monthly_ratings, penalty, min_size):
    def compute_cost(change_points):
        segments = [
            np.concatenate(monthly_ratings[start:end])
            for start, end in pairwise([0, *change_points, len(monthly_ratings)])
        ]
        return sum(
            len(segment) * segment.var() for segment in segments
        ) + penalty * len(change_points)

    costs = {
        candidate: compute_cost(candidate)
        for candidate in enumerate_segmentations(len(monthly_ratings), min_size)
    }
    min_cost = min(costs.values())
    return list(
        next(candidate for candidate, cost in costs.items() if cost <= min_cost + 1e-6)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([1.0, 2.0, 3.0]), min_size=1, max_size=2),
        min_size=1,
        max_size=9,
    ),
    st.sampled_from([0, 0.5, 1, 2]),
    st.integers(1, 3),
)
def test_change_points_match_brute_force_including_ties(
    monthly_ratings, penalty, min_size
):
    counts = np.array(list(map(len, monthly_ratings)))
    totals = np.array(list(map(sum, monthly_ratings)))
    assert find_change_points(
        counts, totals, penalty, min_size
    ) == find_changepoints_brute_force(monthly_ratings, penalty, min_size)


def test_rating_eras_match_brute_force_for_every_series(spark, awkward_dir):
    ratings = query_cte(DEV_CTE, "dev", awkward_dir)
    ratings["month"] = [day.replace(day=1) for day in ratings.day]
    series = [
        ("all", "all", ratings),
        *[("label", label, group) for label, group in ratings.groupby("genres")],
    ]
    expected = []
    for scope, label, group in series:
        months, monthly_ratings = zip(
            *[
                (month, values.to_numpy())
                for month, values in group.groupby("month").rating
            ],
            strict=True,
        )
        for era, (start, end) in enumerate(
            pairwise(
                [
                    0,
                    *find_changepoints_brute_force(monthly_ratings, 0.5, 36),
                    len(months),
                ]
            ),
            1,
        ):
            era_ratings = np.concatenate(monthly_ratings[start:end])
            expected.append(
                (
                    scope,
                    label,
                    era,
                    months[start],
                    months[end - 1],
                    len(era_ratings),
                    pytest.approx(era_ratings.mean()),
                )
            )
    assert (
        sorted(rating_eras(spark, awkward_dir, cut_cost=0.5, min_months=36).collect())
        == expected
    )
    assert len(expected) > len(series)


def test_level_shift_starts_new_era_even_for_label_named_all(
    spark, tmp_path, empty_dir
):
    months = [
        datetime(1996 + month // 12, 1 + month % 12, 1, tzinfo=UTC)
        for month in range(60)
    ] * 10
    rows = [
        (n, 1, 1, 4.5 if dt.year < 1999 else 3.0, int(dt.timestamp()), None, "all")
        for n, dt in enumerate(months)
    ]
    eras = [
        (1, date(1996, 1, 1), date(1998, 12, 1), 360, 4.5),
        (2, date(1999, 1, 1), date(2000, 12, 1), 240, 3.0),
    ]
    actual = rating_eras(spark, write_inputs(tmp_path, ratings=rows)).collect()
    assert sorted(actual) == [
        (scope, "all", *era) for scope in ("all", "label") for era in eras
    ]
    assert rating_eras(spark, empty_dir).collect() == []
