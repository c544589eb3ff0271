"""Tests for matrix factorization with distributed gradient descent."""

from dataclasses import replace

import numpy as np
import pytest

from starcast.functions.statistics import rmse
from starcast.models.factor_fitting import fit_factors
from starcast.models.factorization import FactorSettings
from starcast.sources.inputs import read_valid_ratings
from tests.support import to_pandas

LOW_LEARNING_RATE_SETTINGS = FactorSettings(
    dims=3, user_l2=0.01, passes=2, learning_rate=0.01
)
L1_SETTINGS = FactorSettings(
    dims=3, passes=2, user_l1=0.2, item_l1=0.1, learning_rate=0.1
)


def test_factors_depend_on_seed_but_not_partitioning(spark, awkward_dir):
    def fit_factor_matrix(ratings_df, settings):
        return np.stack(
            to_pandas(
                fit_factors(ratings_df, settings).listing().orderBy("kind", "entity_id")
            ).factors
        )

    ratings_df = read_valid_ratings(spark, awkward_dir)
    settings = replace(L1_SETTINGS, passes=1)
    baseline = fit_factor_matrix(ratings_df, settings)
    np.testing.assert_allclose(
        fit_factor_matrix(ratings_df.repartition(7), settings), baseline, atol=1e-5
    )
    assert not np.allclose(
        fit_factor_matrix(ratings_df, replace(settings, seed=2)), baseline, atol=1e-2
    )
