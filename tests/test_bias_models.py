import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starcast.errors import NotConvergedError
from starcast.functions.statistics import rmse
from starcast.models import bias_grid
from starcast.models.bias import BiasModel, fit_bias
from starcast.models.bias_grid import Variant, fit_grid, lasso, ridge
from starcast.models.bias_tuning import leave_one_out_curve
from starcast.models.first_row import first_row_error, fit_first_row
from starcast.models.joint_ridge import fit_joint_ridge
from starcast.plans.effects import joint_ridge_effects
from starcast.plans.shared_sql import DEV_CTE, SPLIT_CTE
from starcast.plans.tuning import backfit_bias_curve
from tests.support import (
    get_physical_plan,
    make_ratings_df,
    root_mean_square,
    query_cte,
    to_pandas,
)

LABELS = {10: "Comedy", 20: "Comedy|Drama", 30: "Comedy", 40: "Drama|War", 99: "Horror"}

# (user, movie, rating, day)
TRAIN = [
    (1, 10, 4.0, 0),
    (1, 20, 5.0, 0),
    (1, 30, 3.0, 1),
    (2, 10, 3.0, 0),
    (2, 20, 4.5, 1),
    (2, 30, 1.5, 2),
    (3, 10, 3.5, 1),
    (3, 20, 4.0, 2),
    (3, 40, 5.0, 2),
    (4, 30, 1.5, 0),
]
# The last three rows have an unseen day, user and movie, respectively.
SCORED = [
    (4, 10, 2.5, 1),
    (3, 30, 2.0, 0),
    (1, 40, 4.5, 3),
    (9, 20, 4.0, 2),
    (2, 99, 3.0, 1),
]

# Computed with exact fractions for each regularization strength. Effects are in key order; predictions use max_se=0.3.
EXPECTED = {
    0: {
        "item": [0, 1, -1.5, 1.5],
        "user": [0.666667, -0.333333, -0.166667, -0.5],
        "day": [-0.125, 0.277778, -0.111111],
        "genres": [-0.011574, -0.069444, 0.277778],
        "prediction": [3.277778, 1.708333, 5.666667, 4.319444, 3.444444],
    },
    5: {
        "item": [0, 0.375, -0.5625, 0.25],
        "user": [0.210938, -0.164062, 0.171875, -0.239583],
        "day": [-0.036748, 0.058594, -0.030273],
        "genres": [-0.255928, 0.208085, 0.184733],
        "prediction": [3.319010, 3.072627, 3.960938, 4.052811, 3.394531],
    },
}


def make_labelled_ratings_df(spark, rows):
    return make_ratings_df(
        spark,
        [
            (user, movie, rating, 946_684_800 + 86_400 * day, LABELS[movie])
            for user, movie, rating, day in rows
        ],
    )


@pytest.mark.parametrize(
    ("lam", "session"), [(0, "spark"), (5, "spark"), (5, "shuffling_spark")]
)
def test_reloaded_model_has_expected_effects_and_predictions(
    request, tmp_path, lam, session
):
    spark = request.getfixturevalue(session)
    fit_bias(make_labelled_ratings_df(spark, TRAIN), lam).gated(0.3).save(str(tmp_path))
    model = BiasModel.load(spark, str(tmp_path))
    assert (model.mu, model.lam, model.max_se) == (3.5, lam, 0.3)
    for term, table in model.effects.items():
        effects = [row.effect for row in sorted(table.df.collect())]
        assert effects == pytest.approx(EXPECTED[lam][term], abs=1e-6)
    scored_pdf = to_pandas(
        model.score(make_labelled_ratings_df(spark, SCORED))
    ).sort_values("row_id")
    assert scored_pdf.prediction.tolist() == pytest.approx(
        EXPECTED[lam]["prediction"], abs=1e-6
    )
    assert scored_pdf.is_cold.tolist() == [False, False, False, True, True]


def test_scoring_small_tables_avoids_shuffles_and_python_udfs(spark):
    plan = get_physical_plan(
        fit_bias(make_labelled_ratings_df(spark, TRAIN)).score(
            make_labelled_ratings_df(spark, SCORED)
        )
    )
    assert not any(
        operator in plan
        for operator in ("hashpartitioning", "Python", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("lanes", [3, 16])
def test_grid_predictions_match_separate_fits(spark, monkeypatch, lanes):
    monkeypatch.setattr(bias_grid, "MAX_LANES", lanes)
    train_df = make_labelled_ratings_df(spark, TRAIN)
    test_df = make_labelled_ratings_df(spark, SCORED)
    cases = [
        (0, "true", "genres"),
        (2.5, "user_id < 4", "genres"),
        (1, "item_id > 10", "user"),
        (5, "true", "item"),
    ]
    terms = ["item", "user", "day", "genres"]
    variants = [
        Variant({}, ridge(lam, terms[: terms.index(last_term) + 1]), predicate)
        for lam, predicate, last_term in cases
    ]
    grid_pdf = to_pandas(fit_grid(train_df, variants).score(test_df)).sort_values(
        "row_id"
    )
    for variant_id, (lam, predicate, last_term) in enumerate(cases):
        expected_pdf = to_pandas(
            fit_bias(train_df.where(predicate), lam, last_term).score(test_df)
        ).sort_values("row_id")
        np.testing.assert_allclose(
            grid_pdf.prediction[grid_pdf.variant == variant_id], expected_pdf.prediction
        )


def test_lasso_sets_weak_effects_to_zero(spark):
    grid = fit_grid(
        make_labelled_ratings_df(spark, TRAIN), [Variant({}, lasso(1.5, ["item"]))]
    )
    assert [row.effect for row in sorted(grid.effects("item").collect())] == [
        0,
        0.5,
        -1,
        0,
    ]


def test_report_includes_variants_without_rows(spark):
    train_df = make_labelled_ratings_df(spark, TRAIN)
    grid = fit_grid(train_df, [Variant({"name": "nothing"}, ridge(0), fits_on="false")])
    report_df = grid.report(
        grid.score(train_df).where("is_fitted"), n=F.count("*"), rmse=rmse()
    )
    assert report_df.collect() == [("nothing", 0, 0, None)]


def test_leave_one_out_matches_refitting_without_each_row(spark):
    def compute_error(held_out, lam):
        train_rows = [row for row in TRAIN if row is not held_out]
        mean = np.mean([row[2] for row in train_rows])
        movie_residuals = [row[2] - mean for row in train_rows if row[1] == held_out[1]]
        return (
            held_out[2]
            - mean
            - (
                sum(movie_residuals) / (len(movie_residuals) + lam)
                if movie_residuals
                else 0
            )
        )

    curve = sorted(
        leave_one_out_curve(make_labelled_ratings_df(spark, TRAIN), [0, 2.5]).collect()
    )
    expected = [
        root_mean_square([compute_error(row, lam) for row in TRAIN]) for lam in (0, 2.5)
    ]
    assert [point.rmse for point in curve] == pytest.approx(expected)
    assert leave_one_out_curve(
        make_labelled_ratings_df(spark, TRAIN[:1]), [1]
    ).collect() == [(0, 1.0, 1, None)]


def test_first_row_model_has_higher_rmse_than_holdout_mean(spark):
    result = first_row_error(
        fit_first_row(make_labelled_ratings_df(spark, TRAIN)),
        make_labelled_ratings_df(spark, SCORED),
    ).first()
    ratings = np.array([row[2] for row in SCORED])
    assert result.rmse == pytest.approx(root_mean_square(ratings - result.prediction))
    assert result.rmse > ratings.std()


def test_backfitting_matches_pandas_reference(spark, awkward_dir):
    train_pdf, test_pdf = (
        query_cte(SPLIT_CTE, split, awkward_dir) for split in ("train", "test")
    )
    effects = {
        key: pd.Series(dtype=float) for key in ("item_id", "user_id", "day", "genres")
    }

    def compute_residuals(pdf, exclude=None):
        contributions = [
            pdf[key].map(effect).fillna(0)
            for key, effect in effects.items()
            if key != exclude
        ]
        return pdf.rating - train_pdf.rating.mean() - sum(contributions)

    expected = []
    for iteration in (1, 2, 3):
        for key in effects:
            groups = compute_residuals(train_pdf, exclude=key).groupby(train_pdf[key])
            effects[key] = groups.sum() / (groups.size() + 5)
        objective = (compute_residuals(train_pdf) ** 2).sum() + 5 * sum(
            (e**2).sum() for e in effects.values()
        )
        errors = [
            root_mean_square(compute_residuals(split_pdf))
            for split_pdf in (train_pdf, test_pdf)
        ]
        expected.append((iteration, *errors, objective))

    curve = sorted(backfit_bias_curve(spark, awkward_dir, passes=3).collect())
    np.testing.assert_allclose(curve, expected, rtol=1e-9)
    assert curve[0].objective > curve[1].objective > curve[2].objective


def test_joint_ridge_converges_to_closed_form_solution(spark, awkward_dir, tmp_path):
    dev_pdf = query_cte(DEV_CTE, "dev", awkward_dir)
    design_matrix = np.hstack(
        [pd.get_dummies(dev_pdf[key], dtype=float) for key in ("item_id", "user_id")]
    )
    normal_matrix = design_matrix.T @ design_matrix + 5 * np.eye(design_matrix.shape[1])
    rhs = design_matrix.T @ (dev_pdf.rating - dev_pdf.rating.mean())

    effects_pdf = to_pandas(joint_ridge_effects(spark, awkward_dir, str(tmp_path)))
    effects_pdf = effects_pdf.sort_values(["kind", "entity_id"])
    assert effects_pdf.n.tolist() == design_matrix.sum(axis=0).tolist()
    assert (
        np.abs(
            (rhs - normal_matrix @ effects_pdf.effect) / np.diag(normal_matrix)
        ).max()
        < 0.001
    )
    np.testing.assert_allclose(
        effects_pdf.effect, np.linalg.solve(normal_matrix, rhs), atol=0.005
    )
    assert set(BiasModel.load(spark, str(tmp_path / "model")).effects) == {
        "item",
        "user",
    }


def test_joint_ridge_raises_when_not_converged_within_max_steps(spark):
    with pytest.raises(NotConvergedError, match="after 1 steps"):
        fit_joint_ridge(
            make_labelled_ratings_df(spark, TRAIN), tolerance=1e-12, max_steps=1
        )
