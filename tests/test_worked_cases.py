"""Tests for data quality checks and model diagnostics on small tables with hand-computed results."""

import pytest

from starcast.models.bias import fit_bias
from starcast.plans import diagnostics, effects, explore, quality
from starcast.plans.diagnostics import ModelConfig
from starcast.plans.prepare import PreparationConfig
from starcast.sources.inputs import read_valid_ratings
from tests.support import write_inputs

IN_1995 = 800_000_000
IN_2001 = 1_000_000_000
IN_2005 = 1_120_000_000


def add_row_ids(*rows):
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()))


@pytest.fixture(scope="module")
def faulty_dir(tmp_path_factory):
    ratings = add_row_ids(
        (1, 1, 4.0, IN_2001, "A", "Drama"),
        (1, 1, 4.0, IN_2001, "A", "Drama"),
        (2, 2, 3.0, IN_1995, "B", "War"),
        (3, 2, None, IN_2001, "b", "Drama"),
        (4, 3, 2.0, IN_2005, "C", "Noir"),
    )
    holdout = add_row_ids(
        (1, 1, 4.0, IN_2001, "A", "Drama"),
        (2, 2, 5.0, IN_2005, "B", "War"),
        (3, 2, 1.0, IN_2001, "B", "Drama"),
    )
    movies = [(1, "A", "Drama"), (2, "B", "War")]
    return write_inputs(
        tmp_path_factory.mktemp("faulty"),
        ratings=ratings,
        holdout_ratings=holdout,
        movies=movies,
    )


@pytest.fixture(scope="module")
def additive_dir(tmp_path_factory):
    """Write ratings with mean 3.5, movie effects of +/-1, user effects of +/-0.5 and holdout errors of -1, 0, -2, 0.5."""

    def make_drama_ratings(*rows):
        return add_row_ids(*[(*row, IN_2001, None, "Drama") for row in rows])

    ratings = make_drama_ratings((1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 2, 2.0))
    holdout = make_drama_ratings((1, 1, 4.0), (9, 1, 4.5), (2, 9, 1.0), (9, 9, 4.0))
    return write_inputs(
        tmp_path_factory.mktemp("additive"), ratings=ratings, holdout_ratings=holdout
    )


@pytest.fixture(scope="module")
def stored(spark, additive_dir):
    fit_bias(read_valid_ratings(spark, additive_dir), lam=0, through="user").save(
        f"{additive_dir}/model"
    )
    return ModelConfig(model_dir=f"{additive_dir}/model")


def test_filter_funnel_respects_preparation_config(spark, faulty_dir):
    funnel_df = quality.filter_funnel(
        spark,
        faulty_dir,
        PreparationConfig(after_year=1990, label_rows=1, label_percent=100),
    )
    assert collect_sorted_rows(
        funnel_df.where("source = 'dev'"),
        "stage",
        "n_rows",
        "n_users",
        "n_items",
        "n_labels",
    ) == [
        ("frequent", 2, 1, 1, 1),
        ("raw", 5, 4, 3, 3),
        ("recent", 4, 3, 3, 3),
        ("valid", 4, 3, 3, 3),
    ]


def test_holdout_leakage_counts_only_valid_dev_rows(spark, faulty_dir):
    assert collect_sorted_rows(quality.holdout_leakage(spark, faulty_dir)) == [
        (0, 1, 1, 2, True),
        (1, 2, 2, 1, False),
    ]


def test_catalog_mismatches_include_misspelled_and_unlisted_movies(spark, faulty_dir):
    assert collect_sorted_rows(quality.catalog_mismatches(spark, faulty_dir)) == [
        (2, True, 2, 2, 1, 1),
        (3, False, 1, 1, 1, 1),
    ]


def test_split_balance_and_bias_fit_use_saved_split(spark, additive_dir, tmp_path):
    ratings_df = read_valid_ratings(spark, additive_dir)
    for split_name, predicate in {
        "train": "user_id = 1",
        "dropped": "user_id = 2",
        "test": "false",
    }.items():
        ratings_df.where(predicate).selectExpr(
            "*", "0 AS stratum", f"'{split_name}' AS side"
        ).write.parquet(str(tmp_path / split_name))
    config = PreparationConfig(split_dir=str(tmp_path))
    balance_df = quality.split_balance(spark, additive_dir, config).where(
        "side = 'dropped' AND n > 0"
    )
    assert collect_sorted_rows(balance_df, "rating", "share", "cumulative_gap") == [
        (2, 0.5, 0.5),
        (4, 0.5, 0.5),
    ]
    terms_df = effects.fit_bias_model(
        spark, additive_dir, lam=1, max_se=0.5, preparation=config
    )
    assert collect_sorted_rows(
        terms_df.where("term NOT IN ('user', 'day')"),
        "term",
        "term_key",
        "effect",
        "is_kept",
    ) == [
        ("genres", "Drama", 0, False),
        ("item", "1", 0.5, True),
        ("item", "2", -0.5, True),
        ("mean", "all", 4, True),
    ]


def test_unseen_keys_filtered_labels_and_unfitted_terms_have_no_effect(
    spark, additive_dir, stored
):
    assert collect_sorted_rows(
        diagnostics.explain_predictions(
            spark, additive_dir, ModelConfig(lam=0, max_se=0)
        )
    ) == [
        (0, 4.0, 3.5, 1, 0.5, 0, None, 5, -1),
        (1, 4.5, 3.5, 1, None, 0, None, None, None),
        (2, 1.0, 3.5, None, -0.5, 0, None, None, None),
        (3, 4.0, 3.5, None, None, 0, None, None, None),
    ]
    assert (
        collect_sorted_rows(
            diagnostics.explain_predictions(spark, additive_dir, stored), "day_effect"
        )
        == [(None,)] * 4
    )


def test_cold_start_rows_are_reported_separately(spark, additive_dir, stored):
    rmse_df = diagnostics.cold_start_rmse(spark, additive_dir, stored)
    assert collect_sorted_rows(
        rmse_df, "coverage", "n", "n_scored", "rmse", "strict_rmse"
    ) == [
        ("all", 4, 1, pytest.approx((5.25 / 4) ** 0.5), None),
        ("both_new", 1, 0, 0.5, None),
        ("new_item", 1, 0, 2, None),
        ("new_user", 1, 0, 0, None),
        ("warm", 1, 1, 1, 1),
    ]


def test_segment_errors_largest_errors_and_calibration(spark, additive_dir, stored):
    segments_df = diagnostics.error_by_segment(spark, additive_dir, stored)
    assert collect_sorted_rows(
        segments_df, "dimension", "segment", "n", "mean_error"
    ) == [
        ("genres", "Drama", 4, -0.625),
        ("item_rows", "0", 2, -0.75),
        ("item_rows", "1", 2, -0.5),
        ("user_rows", "0", 2, 0.25),
        ("user_rows", "1", 2, -1.5),
        ("year", "2001", 4, -0.625),
    ]
    largest_errors_df = diagnostics.largest_errors(spark, additive_dir, 2, stored)
    assert collect_sorted_rows(largest_errors_df, "place", "row_id", "prediction") == [
        (1, 2, 3),
        (2, 0, 5),
    ]
    calibration_df = diagnostics.prediction_calibration(spark, additive_dir, stored)
    assert collect_sorted_rows(calibration_df, "half_stars", "mean_rating") == [
        (6, 1),
        (7, 4),
        (9, 4.5),
        (10, 4),
    ]


@pytest.fixture(scope="module")
def four_ratings_dir(tmp_path_factory):
    """Write inputs with four valid ratings averaging 3, where movie 1's residuals from the mean sum to 3."""
    ratings = add_row_ids(
        (1, 1, 5.0, IN_2001, "A (1990)", "Drama| war"),
        (2, 1, 4.0, IN_2001, "A (1990) ", "War|Drama"),
        (1, 2, 1.5, IN_2001, "(1990) B", "Drama"),
        (1, 2, 1.5, IN_1995, None, "Drama"),
        (3, 3, float("nan"), IN_2005, "", "Noir"),
    )
    positive_ratings = [(2, 2, 4.0), (2, 9, 5.0), (1, 1, 5.0), (4, 9, 4.0)]
    holdout = add_row_ids(
        *[(*rating, IN_2005, None, "Drama") for rating in positive_ratings]
    )
    movies = [(1, "A", "Drama"), (2, "B", "Drama"), (3, "C", "Noir")]
    return write_inputs(
        tmp_path_factory.mktemp("four"),
        ratings=ratings,
        holdout_ratings=holdout,
        movies=movies,
    )


def test_profile_counts_nan_and_null_as_missing_but_not_empty_strings(
    spark, four_ratings_dir
):
    profile_df = (
        quality.table_profile(spark, four_ratings_dir)
        .where("source = 'dev' AND n_missing > 0")
        .drop("source")
    )
    assert collect_sorted_rows(profile_df) == [
        ("rating", "double", 5, 1, 1.5, 5.0, None, None),
        ("title", "string", 5, 1, None, None, "", "A (1990) "),
    ]


def test_ratings_by_year_single_genre_and_release_year(spark, four_ratings_dir):
    by_year = [
        (1995, 1.5, 1, 1, 1.0),
        *[(2001, rating, 1, 1, 1 / 3) for rating in (1.5, 4.0, 5.0)],
    ]
    by_genre = [
        ("drama", False, 2, 1, 4.5),
        ("drama", True, 1, 1, 1.5),
        ("war", False, 2, 1, 4.5),
    ]
    by_release_year = [(0, 2, 1, 1.5, -3 / 7), (1990, 2, 1, 4.5, 3 / 7)]
    assert (
        collect_sorted_rows(explore.rating_scale_by_year(spark, four_ratings_dir))
        == by_year
    )
    assert (
        collect_sorted_rows(explore.genre_alone_or_combined(spark, four_ratings_dir))
        == by_genre
    )
    assert (
        collect_sorted_rows(explore.release_year_effect(spark, four_ratings_dir))
        == by_release_year
    )
