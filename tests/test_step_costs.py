"""Verify that pipeline steps avoid unnecessary reads, rewrites and shuffles."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from starcast import session
from starcast.models import bias, bias_grid
from starcast.models.bias import fit_bias
from starcast.models.bias_grid import Variant, fit_grid, ridge
from starcast.models.joint_ridge import fit_joint_ridge
from starcast.operators import lookup, skew
from starcast.operators.sessions import sessionize
from starcast.plans.maintenance import merge_rating_feed
from starcast.plans.tuning import backfit_bias_curve
from starcast.sources.incremental import IncrementalTable, sum_by_key
from starcast.sources.tables import store
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    make_ratings_df,
    write_inputs,
)

COUNTS_SCHEMA = "key bigint, n bigint"


@pytest.fixture
def shuffled_by_user(monkeypatch):
    """Return a function listing the input columns of each shuffle on ``user_id`` in the Parquet writes so far."""
    original_write = DataFrameWriter.parquet
    plans = []

    def write_spy(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    pattern = r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(user_id"
    return lambda: [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(pattern, "\n".join(plans))
    ]


def test_incremental_merge_does_not_rewrite_existing_files(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), COUNTS_SCHEMA, sum_by_key("key"))
    previous_files = set()
    for batch_id in range(5):
        table.merge(
            f"batch-{batch_id}",
            spark.range(2, numPartitions=1).selectExpr("id AS key", "1L AS n"),
        )
        current_files = set(table.read().inputFiles())
        assert previous_files < current_files and len(current_files) == batch_id + 1
        previous_files = current_files
    assert dict(table.read().collect()) == {0: 5, 1: 5}


def test_grid_joins_users_once_and_does_not_shuffle_ratings_with_user_sums(
    shuffling_spark, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        bias_grid,
        "store",
        lambda df, *key: plans.append(get_physical_plan(df)) or store(df, *key),
    )
    ratings = store(
        make_ratings_df(
            shuffling_spark,
            [(n % 5, n % 3, 1.0 + n % 4, n * 10**5, "Drama") for n in range(30)],
        )
    )
    fit_grid(ratings.df, [Variant({}, ridge(lam)) for lam in (0, 1, 5)])
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\((\w+)",
        "\n".join(plans),
    )
    rating_shuffles = [
        (columns, key) for columns, key in shuffles if "rating#" in columns
    ]
    assert [key for _, key in rating_shuffles] == ["item_id", "user_id"]
    assert not any("user_id_sums" in columns for columns, _ in rating_shuffles)


def test_wide_grid_does_not_shuffle_bucketed_ratings_by_user(
    shuffling_spark, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        bias_grid,
        "store",
        lambda df, *key: plans.append(get_physical_plan(df)) or store(df, *key),
    )
    ratings = store(
        make_ratings_df(
            shuffling_spark,
            [(n % 5, n % 3, 1.0 + n % 4, n * 10**5, "Drama") for n in range(30)],
        )
    )
    fit_grid(ratings.df, [Variant({}, ridge(step / 10)) for step in range(101)])
    (user_shuffle,) = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(user_id",
        "\n".join(plans),
    )
    assert re.findall(r"(\w+)#", user_shuffle) == ["user_id", "user_id_sums"]
    assert not [
        table
        for table in shuffling_spark.catalog.listTables()
        if table.name.startswith("scratch")
    ]


def test_backfitting_iterations_do_not_shuffle_ratings_by_user(
    shuffling_spark, awkward_dir, shuffled_by_user, monkeypatch
):
    # Disable broadcasting only for the user table, since a shuffle by item would lose the bucketing.
    monkeypatch.setattr(
        lookup,
        "_hash_table_limit",
        lambda table: -1 if table.key == ("user_id",) else 10**9,
    )
    backfit_bias_curve(shuffling_spark, awkward_dir, passes=2)
    assert shuffled_by_user() and not any(
        "day" in columns for columns in shuffled_by_user()
    )


def test_joint_ridge_iterations_do_not_shuffle_ratings_by_user(
    shuffling_spark, shuffled_by_user
):
    fit_joint_ridge(
        make_ratings_df(
            shuffling_spark,
            [(n % 5, n % 3, 1.0 + n % 4, 0, "Drama") for n in range(28)],
        )
    )
    assert shuffled_by_user() and not any(
        "item_id" in columns for columns in shuffled_by_user()
    )


def test_grid_aggregates_by_day_and_label_separately(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(
        bias_grid,
        "store",
        lambda df, *key: tables.append(store(df, *key)) or tables[-1],
    )
    ratings_df = make_ratings_df(
        spark,
        [
            (n % 4, n % 3, 1.0 + n % 4, n % 7 * 10**5, f"Label {n % 5}")
            for n in range(35)
        ],
    )
    fit_grid(ratings_df, [Variant({}, ridge(lam)) for lam in (0, 1, 5)])
    assert [table.n_rows for table in tables if "group_sums" in table.df.columns] == [
        7 + 5
    ]


def test_bias_fit_shuffles_only_key_columns_to_join_user_effects(
    shuffling_spark, shuffled_by_user
):
    fit_bias(
        make_ratings_df(
            shuffling_spark,
            [(n % 5, n % 3, 1.0 + n % 4, n * 10**5, "Drama") for n in range(30)],
        )
    )
    assert [columns for columns in shuffled_by_user() if "day" in columns] == [
        {"user_id", "day", "genres"}
    ]


def test_bias_fit_does_not_shuffle_ratings_of_most_active_users(spark, monkeypatch):
    rows = [
        (n % 3 if n < 90 else n, n % 4, 1.0 + n % 5, n % 7 * 10**5, f"Label {n % 2}")
        for n in range(110)
    ]
    ratings_df = make_ratings_df(spark, [*rows, (None, 1, 2.0, 0, "Label 0")])
    expected = fit_bias(ratings_df)
    original_join = lookup._shuffle_join
    shuffled_counts = []
    monkeypatch.setattr(
        lookup,
        "_shuffle_join",
        lambda df, *args: shuffled_counts.append(df.count())
        or original_join(df, *args),
    )
    monkeypatch.setattr(
        lookup,
        "_hash_table_limit",
        lambda table: 100 if table.key == ("user_id",) else 10**9,
    )
    model = fit_bias(ratings_df)
    assert shuffled_counts == [20]
    for term in bias.TERM_KEYS:
        assert_same_rows(
            model.effects[term].df.toArrow(), expected.effects[term].df.toArrow()
        )


def test_sessionize_scales_sort_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_SORT", 10)
    sessions_df = sessionize(
        make_ratings_df(spark, [(n % 50, n, 3.0, n, "Drama") for n in range(200)]), 60
    )
    assert sessions_df.rdd.getNumPartitions() == 20 and sessions_df.count() == 50


@pytest.mark.parametrize("repeats", [0, 100])
def test_feed_merge_scales_sort_partitions_with_row_count(
    spark, monkeypatch, tmp_path, repeats
):
    monkeypatch.setattr(session, "ROWS_PER_SORT", 20)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 10)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    rows = [(n, min(n, 399), 7, 3.0, n, "Title", "Drama") for n in range(400 + repeats)]
    merged_df = merge_rating_feed(spark, write_inputs(tmp_path, ratings=rows))
    assert len(merged_df.inputFiles()) >= 20
    assert sorted(row.ts for row in merged_df.collect()) == [*range(399), 399 + repeats]
