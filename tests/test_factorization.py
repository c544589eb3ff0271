import re
from contextlib import ExitStack
from dataclasses import replace
from threading import Lock

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starcast.functions.arrays import lengths_to_offsets
from starcast.functions.statistics import rmse
from starcast.models import factor_fitting
from starcast.models.factor_blocks import Cells
from starcast.models.factor_fitting import RatingMatrix, fit_factors
from starcast.models.factorization import FactorSettings
from starcast.plans.shared_sql import DEV_CTE
from starcast.plans.tuning_sql import LADDER_ERRORS
from starcast.session import SHUFFLE_CLEANUP_KEY, short_lived_shuffles
from starcast.sources.inputs import read_valid_ratings
from starcast.sources.tables import store
from tests.support import (
    get_physical_plan,
    make_ratings_df,
    list_shuffle_files,
    query_cte,
    to_pandas,
)


def collect_factor_vectors(model, kind):
    return to_pandas(model.vectors[kind].df).set_index(f"{kind}_id").factors


def solve_ridge_vector(fixed_factors, ratings, l2):
    fixed_factors = np.stack(fixed_factors).astype(float)
    penalty = l2 * len(fixed_factors) * np.eye(fixed_factors.shape[1])
    return np.linalg.solve(
        fixed_factors.T @ fixed_factors + penalty, fixed_factors.T @ ratings
    )


@pytest.fixture(scope="module", params=["planted_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_blocking_and_skew_handling_do_not_change_factors(
    spark, shuffling_spark, planted_dir, monkeypatch
):
    def fit_skewed_ratings(session):
        skew_exprs = {
            "item_id": "if(row_id % 3 = 0, 417, item_id)",
            "user_id": "if(row_id % 4 = 0, -5000000000, user_id)",
        }
        df = read_valid_ratings(session, planted_dir).withColumns(
            {name: F.expr(sql) for name, sql in skew_exprs.items()}
        )
        return to_pandas(
            fit_factors(df, FactorSettings(dims=5, passes=4))
            .listing()
            .orderBy("kind", "entity_id")
        )

    expected = fit_skewed_ratings(spark)
    monkeypatch.setattr(factor_fitting, "HOT_PARTNERS", 40)
    monkeypatch.setattr(factor_fitting, "MAX_BLOCK_CELLS", 1000)
    actual = fit_skewed_ratings(shuffling_spark)
    assert actual.drop(columns="factors").equals(expected.drop(columns="factors"))
    np.testing.assert_allclose(
        np.stack(actual.factors), np.stack(expected.factors), atol=1e-5
    )


def test_fits_hot_item_with_no_ratings_in_its_own_block(spark, monkeypatch):
    monkeypatch.setattr(factor_fitting, "HOT_PARTNERS", 50)
    df = make_ratings_df(spark, [(user, 417, 4.0, 0, "Drama") for user in range(400)])
    assert (
        fit_factors(df, FactorSettings(dims=4, passes=10))
        .score(df)
        .agg(rmse())
        .first()[0]
        < 0.2
    )


def test_batched_fit_matches_standalone_fit_on_same_subset(spark, planted_dir):
    df = read_valid_ratings(spark, planted_dir)
    settings = FactorSettings(dims=3, passes=2)
    batched_df = (
        RatingMatrix.of(df, ["true", "row_id % 3 = 0"])
        .fit(settings)["user"]
        .df.where("fit = 1")
    )
    expected = collect_factor_vectors(
        fit_factors(df.where("row_id % 3 = 0"), settings), "user"
    ).sort_index()
    np.testing.assert_allclose(
        np.stack(to_pandas(batched_df.orderBy("user_id")).factors),
        np.stack(expected),
        atol=1e-5,
    )


def test_fit_converges_with_different_user_and_item_penalties(spark, awkward_dir):
    settings = FactorSettings(dims=3, user_l2=0.01, item_l2=0.1, passes=60)
    model = fit_factors(read_valid_ratings(spark, awkward_dir), settings)
    ratings = query_cte(DEV_CTE, "dev", awkward_dir)
    for kind, other_kind in (("user", "item"), ("item", "user")):
        factors = collect_factor_vectors(model, kind)
        fixed_factors = collect_factor_vectors(model, other_kind)
        assert sorted(factors.index) == sorted(ratings[f"{kind}_id"].unique())
        for entity_id, group in ratings.groupby(f"{kind}_id"):
            expected = solve_ridge_vector(
                fixed_factors[group[f"{other_kind}_id"]],
                group.rating,
                settings.l2(kind),
            )
            np.testing.assert_allclose(factors[entity_id], expected, atol=0.05)


def test_fit_cleans_up_shuffle_files(spark):
    df = make_ratings_df(
        spark, [(n % 50, n % 7, 1.0 + n % 4, 0, "Drama") for n in range(300)]
    )
    files_before = list_shuffle_files(spark)
    fit_factors(df, FactorSettings(dims=2, passes=3))
    assert list_shuffle_files(spark) <= files_before


def test_large_fit_does_not_shuffle_layout_or_store_duplicate_vectors(
    spark, monkeypatch
):
    ratings_df = make_ratings_df(
        spark, [(n % 41, n % 50, 1.0 + n % 4, 0, "Drama") for n in range(2000)]
    )
    monkeypatch.setattr(factor_fitting, "MAX_BLOCK_CELLS", 300)
    monkeypatch.setattr(factor_fitting, "LARGE_CELLS", 1)
    matrix = RatingMatrix.of(ratings_df)
    plans = []
    message_table_sizes = []

    def store_spy(df, *key):
        plans.append(get_physical_plan(df))
        table = store(df, *key)
        message_table_sizes.extend([table.n_bytes] * ("sender" in df.columns))
        return table

    monkeypatch.setattr(factor_fitting, "store", store_spy)
    matrix.fit(FactorSettings(dims=60, passes=3))
    shuffles = [
        re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\n", plan) for plan in plans
    ]
    assert max(map(len, shuffles)) == 2 and "layout" not in str(shuffles)
    assert max(message_table_sizes) < 3 * 50 * 60 * np.float32().nbytes


def test_layout_counts_duplicates_without_shuffling_individual_ratings(
    spark, monkeypatch
):
    df = make_ratings_df(
        spark, [(n % 5, n % 3 * (n < 60), 1.0 + n % 4, 0, "Drama") for n in range(1500)]
    )
    original_write = DataFrameWriter.parquet
    plans = []
    explain_lock = Lock()

    def write_spy(writer, path):
        with explain_lock:
            plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    model = fit_factors(df, FactorSettings(dims=2, passes=1))
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\n", "\n".join(plans))
    assert shuffles and not any(
        "partner#" in s or "user_id#" in s and "item_id#" in s for s in shuffles
    )
    user_factors = collect_factor_vectors(model, "user")
    item_factors = collect_factor_vectors(model, "item")
    for user, group in to_pandas(df).groupby("user_id"):
        np.testing.assert_allclose(
            user_factors[user],
            solve_ridge_vector(item_factors[group.item_id], group.rating, 0.1),
            atol=1e-5,
        )


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    first_context = short_lived_shuffles(spark)
    second_context = short_lived_shuffles(spark)
    with ExitStack() as stack:
        with first_context:
            stack.enter_context(second_context)
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None


def test_design_matrix_padding_is_at_most_25_percent():
    sizes = np.arange(1, 70)
    ones = np.ones((sizes.sum(), 1))
    cells = Cells(lengths_to_offsets(sizes), np.zeros(len(ones), int), ones, ones)
    for batch, design, _ in cells.designs(
        np.ones((1, 1, 2), np.float32), 0, np.arange(len(sizes))
    ):
        assert design.shape[1] <= 1.25 * sizes[batch].min()
        assert design[..., 0].sum(axis=1).tolist() == sizes[batch].tolist()
