"""Tests for ranking, quartiles, histograms, smoothing and report helpers."""

from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.operators import indexing
from starcast.operators.distribution import (
    SortedRatings,
    box_statistics,
    group_quartiles,
    histogram,
    rating_counts,
)
from starcast.operators.indexing import dense_index
from starcast.operators.ordering import number_rows, top_k_per_group
from starcast.operators.reports import constant_rows, mark_best
from tests.support import get_physical_plan, to_pandas

# Half-star ratings, arbitrary in-range floats, and values close enough to fall into the same bucket.
rating_strategy = (
    st.integers(1, 10).map(lambda half_stars: half_stars / 2)
    | st.floats(0.5, 5)
    | st.floats(3, 3.000001)
)


def test_row_numbers_are_contiguous_across_range_partitions(shuffling_spark):
    df = shuffling_spark.range(5000).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 0, id % 50) AS score"
    )
    numbered_pdf = to_pandas(number_rows(df, [F.desc("score"), "id"], "rank").df)
    sorted_pdf = numbered_pdf.sort_values(["score", "id"], ascending=[False, True])
    assert sorted_pdf["rank"].tolist() == list(range(5000))


def test_dense_index_raises_on_overflow(spark, monkeypatch):
    monkeypatch.setattr(indexing, "MAX_INDEXES", 4)
    with pytest.raises(OverflowError, match="5 values of id"):
        dense_index(spark.range(5), ["id"], "index")


def test_top_k_per_group_limits_rows_before_shuffle(spark):
    top_k_df = top_k_per_group(
        spark.range(100).selectExpr("id % 2 AS parity", "id"), "parity", ["id"], 2
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_k_df)
    assert sorted(top_k_df.collect()) == [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(rating_strategy, min_size=1, max_size=40))
def test_quartiles_interpolate_like_numpy(spark, ratings):
    df = constant_rows(
        spark, [("a", rating) for rating in ratings], "genres string, rating double"
    )
    expected = pytest.approx(np.quantile(ratings, [0.25, 0.5, 0.75]), abs=1e-12)
    assert (
        list(group_quartiles(rating_counts(df, "genres"), "genres").first()[1:])
        == expected
    )
    sorted_ratings = SortedRatings(df)
    assert [
        sorted_ratings.quantile(probability) for probability in (0.25, 0.5, 0.75)
    ] == expected
    for threshold in (0, 3.0000005, sorted_ratings.quantile(0.5), 5):
        assert sorted_ratings.count_up_to(threshold) == sum(
            rating <= threshold for rating in ratings
        )


def test_box_plot_whiskers_exclude_outliers(spark):
    ratings = [("a", rating) for rating in (0.5, 3.0, 3.0, 3.5, 3.5, 4.0, 4.0, 5.0)]
    df = constant_rows(spark, ratings, "genres string, rating double")
    box_stats_df = box_statistics(rating_counts(df, "genres"), "genres")
    assert box_stats_df.collect() == [("a", 8, 3.0, 3.5, 4.0, 3.0, 5.0, 1)]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            [1, 1.5, 2, 2.5, 2.6, 4],
            [(1, 0.5, 1.5, 2), (2, 1.5, 2.5, 2), (3, 2.5, 3.5, 1), (4, 3.5, 4.5, 1)],
        ),
        (
            [1, 4],
            [(1, 0.5, 1.5, 1), (2, 1.5, 2.5, 0), (3, 2.5, 3.5, 0), (4, 3.5, 4.5, 1)],
        ),
        ([2.5, 2.5], [(0, 2.5, 2.5, 2)]),
    ],
)
def test_histogram_bins_are_centred_and_right_closed(spark, values, expected):
    df = constant_rows(spark, [(float(value),) for value in values], "x double")
    assert sorted(histogram(df, "x", bins=4).collect()) == expected


def make_quadratic_series(spark, n_months):
    months = [date(2000, month, 1) for month in range(1, n_months + 1)]
    points = [(month, ((month - months[0]).days / 100 - 1) ** 2) for month in months]
    return constant_rows(spark, points, "month date, y double")


@pytest.mark.parametrize(
    ("scores", "best"),
    [
        ([None, 0.8, 0.8], 1),
        ([0.8 + 1e-10, 0.8], 0),
        ([0.9, 0.8], 1),
        ([None, None], 0),
    ],
)
def test_mark_best_selects_first_lowest_score(spark, scores, best):
    curve_df = mark_best(
        constant_rows(spark, list(enumerate(scores)), "step int, rmse double"), "step"
    )
    assert [row.step for row in curve_df.collect() if row.is_best] == [best]
