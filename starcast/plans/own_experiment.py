"""Custom experiments: prepare and split once, run a grid search and validate the best parameters."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.statistics import double
from starcast.models.bias import fit_bias
from starcast.models.bias_tuning import get_best_point, se_limit_curve, shrinkage_curve
from starcast.models.factor_tuning import candidate_grid, cross_validate_factors
from starcast.operators.reports import union_with_labels
from starcast.operators.split import Split
from starcast.plans.factors import publish_tuning
from starcast.plans.prepare import (
    DEFAULT_PREPARATION,
    PreparationConfig,
    prepare_ratings,
)
from starcast.plans.scoring import publish_holdout_scores
from starcast.settings import FACTOR_L2_GRID, SE_THRESHOLD_GRID, SHRINKAGE_GRID
from starcast.sources import files
from starcast.sources.tables import publish
from starcast.sources.workspace import resolve_output_folder


def run_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
    se_limits: Sequence[float] = SE_THRESHOLD_GRID,
    lams: Sequence[float] = SHRINKAGE_GRID,
    dims: Sequence[int] = (),
    l2s: Sequence[float] = FACTOR_L2_GRID,
) -> DataFrame:
    """Tune the standard-error threshold, then the shrinkage, on one split and validate the best pair.

    Writes ``prepared`` and ``split`` once; reruns with the same ``out_dir`` and different grids reuse them.
    Writes both tuning curves, ``best_setting``, and the refitted model with its predictions in ``holdout``.
    If ``dims`` is given, also tunes a matrix factorization on the same training set, into ``factor_tuning``.
    """
    folder = resolve_output_folder(spark, out_dir, "run_experiment")
    split = _materialize_split(spark, data_dir, folder, preparation)
    se_curve = publish(se_limit_curve(split, se_limits), f"{folder}/se_limit_curve")
    lam_curve = publish(
        shrinkage_curve(split, get_best_point(se_curve).max_se, lams),
        f"{folder}/shrinkage_curve",
    )
    best_params = publish(lam_curve.where("is_best"), f"{folder}/best_setting").first()
    model = fit_bias(split.rows, best_params.lam).gated(best_params.max_se)
    holdout_metrics = publish_holdout_scores(
        model, spark.read.parquet(f"{folder}/prepared/holdout"), f"{folder}/holdout"
    )
    if dims:
        publish_tuning(
            cross_validate_factors(split.train, candidate_grid(dims, l2s)),
            f"{folder}/factor_tuning",
        )

    n_train, n_test = (
        spark.read.parquet(f"{folder}/split/{name}").count()
        for name in ("train", "test")
    )
    tuning_exprs = [f"{n_train}L AS n_fit", f"{n_test}L AS n_scored", "rmse", "is_best"]
    holdout_exprs = [
        f"{split.rows.count()}L AS n_fit",
        "n AS n_scored",
        "rmse",
        "true AS is_best",
    ]
    stages = {
        "max_se": se_curve.selectExpr("step", "max_se", "0D AS lam", *tuning_exprs),
        "lam": lam_curve.selectExpr("step", "max_se", "lam", *tuning_exprs),
        "holdout": holdout_metrics.selectExpr(
            "0 AS step", "max_se", f"{double(best_params.lam)} AS lam", *holdout_exprs
        ),
    }
    return union_with_labels("stage", stages)


def run_own_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run :func:`run_experiment` with a later cutoff year, more labels, a larger test fraction and small grids."""
    preparation = PreparationConfig(
        after_year=2000,
        label_rows=50_000,
        label_percent=0.5,
        test_percent=30,
        split_seed=7,
    )
    return run_experiment(
        spark,
        data_dir,
        out_dir,
        preparation,
        se_limits=(0.005, 0.02, 0.05),
        lams=(1, 2, 4, 8, 16),
    )


def _materialize_split(
    spark: SparkSession, data_dir: str, folder: str, preparation: PreparationConfig
) -> Split:
    # The config file is written last, so it also serves as the completion marker for the tables.
    config_path = f"{folder}/preparation.json"
    if not files.exists(spark, config_path):
        prepare_ratings(spark, data_dir, f"{folder}/prepared", preparation)
        preparation.split(
            spark, lambda: spark.read.parquet(f"{folder}/prepared/dev")
        ).save(f"{folder}/split")
        files.write_json(spark, config_path, asdict(preparation))
    if files.read_json(spark, config_path) != asdict(preparation):
        raise ValueError(
            f"The split in {folder} was made with other settings; use a new folder"
        )
    return Split.load(spark, f"{folder}/split")
