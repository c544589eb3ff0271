"""Compare decompositions, sketches and bootstrap intervals with reference calculations."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from starcast.plans.diagnostics import bootstrap_rmse_interval
from starcast.plans.patterns import genre_taste_pca, residual_svd
from starcast.plans.shared_sql import (
    DEV_CTE,
    HOLDOUT_CTE,
    PREPARED_CTE,
    build_bias_model_ctes,
)
from starcast.plans.sketches import (
    approx_audience_counts,
    approx_mean_quantiles,
    approx_residual_quartiles,
)
from tests.support import query_cte, to_pandas


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def residuals(data_dir):
    scored = query_cte(
        f"{DEV_CTE}, {build_bias_model_ctes('dev', 'dev', terms=['item', 'user'])}",
        "model_scored",
        data_dir,
    )
    return scored.assign(residual=scored.rating - scored.prediction)


def assert_near_quantile(estimate, values, quantile, rank_tolerance):
    assert (values < estimate - 1e-6).sum() <= (quantile + rank_tolerance) * len(
        values
    ) + 1
    assert (values <= estimate + 1e-6).sum() >= (quantile - rank_tolerance) * len(
        values
    ) - 1


def test_residual_svd_matches_dense_decomposition(spark, data_dir):
    matrix = (
        residuals(data_dir)
        .pivot_table("residual", "user_id", "item_id", fill_value=0)
        .to_numpy()
    )
    actual = to_pandas(residual_svd(spark, data_dir))
    singular_values = actual.groupby("component").singular_value.first()
    vectors = actual.pivot(
        index="item_id", columns="component", values="loading"
    ).to_numpy()
    np.testing.assert_allclose(
        singular_values,
        np.sqrt(np.linalg.eigvalsh(matrix.T @ matrix)[:-6:-1]),
        rtol=0.005,
    )
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(5), atol=1e-6)
    np.testing.assert_allclose(
        np.linalg.norm(matrix @ vectors, axis=0), singular_values, rtol=1e-6
    )


def test_pca_matches_dense_covariance_eigendecomposition(spark, data_dir):
    ratings = query_cte(PREPARED_CTE, "prepared", data_dir)
    means = ratings.pivot_table("rating", "user_id", "genres")
    covariance = (
        means.sub(ratings.groupby("user_id").rating.mean(), axis=0).fillna(0).cov()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    actual = to_pandas(genre_taste_pca(spark, data_dir))
    assert sorted(actual.component.unique()) == [1, 2, 3, 4, 5]
    for component, component_rows in actual.groupby("component"):
        expected_loadings = eigenvectors[:, -component] * np.sign(
            max(eigenvectors[:, -component], key=abs)
        )
        loadings = component_rows.set_index("genres").loading[covariance.index]
        np.testing.assert_allclose(loadings, expected_loadings, atol=1e-8)
        np.testing.assert_allclose(component_rows.variance, eigenvalues[-component])
        np.testing.assert_allclose(
            component_rows.variance_share, eigenvalues[-component] / eigenvalues.sum()
        )


def test_approx_audience_counts_are_within_five_percent(spark, data_dir):
    ratings = query_cte(DEV_CTE, "dev", data_dir)
    day = ratings.day.astype(str)
    period_ratings = pd.concat(
        [ratings.assign(period=period) for period in (day.str[:7], day.str[:4], "all")]
    )
    actual = to_pandas(approx_audience_counts(spark, data_dir)).set_index("period")
    assert actual.n.to_dict() == period_ratings.period.value_counts().to_dict()
    for metric, column in {
        "n_users": "user_id",
        "n_items": "item_id",
        "n_labels": "genres",
    }.items():
        exact = period_ratings.groupby("period")[column].nunique()
        assert ((actual[metric] - exact).abs()[exact.index] <= 0.05 * exact).all()


def test_approx_mean_quantiles_are_within_rank_tolerance(spark, data_dir):
    ratings = query_cte(DEV_CTE, "dev", data_dir)
    actual = to_pandas(approx_mean_quantiles(spark, data_dir)).sort_values("percentile")
    for kind in ("user", "item"):
        means = ratings.groupby(f"{kind}_id").rating.mean()
        estimates = actual[actual.kind == kind]
        assert estimates.percentile.tolist() == list(range(1, 100))
        assert (
            estimates.mean_rating.is_monotonic_increasing
            and (estimates.n == len(means)).all()
        )
        for row in estimates.itertuples():
            assert_near_quantile(row.mean_rating, means, row.percentile / 100, 0.001)


def test_approx_residual_quartiles_are_within_rank_tolerance(spark, data_dir):
    residuals_by_label = residuals(data_dir).groupby("genres").residual
    actual = to_pandas(approx_residual_quartiles(spark, data_dir)).set_index("genres")
    assert actual.n.to_dict() == residuals_by_label.size().to_dict()
    for label, values in residuals_by_label:
        for column, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert_near_quantile(actual[column][label], values, quantile, 0.01)


def test_bootstrap_interval_matches_normal_approximation(spark, data_dir):
    scored = query_cte(
        f"{DEV_CTE}, {HOLDOUT_CTE}, {build_bias_model_ctes('dev', 'holdout')}",
        "model_scored",
        data_dir,
    )
    squared_errors = (scored.rating - scored.prediction) ** 2
    expected_rmse = np.sqrt(squared_errors.mean())
    standard_error = squared_errors.std() / (
        2 * expected_rmse * np.sqrt(len(squared_errors))
    )
    actual = bootstrap_rmse_interval(spark, data_dir).first()
    assert (actual.n, actual.rmse) == (
        len(squared_errors),
        pytest.approx(expected_rmse),
    )
    assert actual.rmse_low == pytest.approx(
        expected_rmse - 1.96 * standard_error, abs=standard_error
    )
    assert actual.rmse_high == pytest.approx(
        expected_rmse + 1.96 * standard_error, abs=standard_error
    )
