"""Bias model comparison and regularisation tuning."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.functions.statistics import rmse
from starcast.models.bias import BiasModel, fit_bias, refit_bias
from starcast.models.bias_grid import Variant, fit_grid, lasso, ridge
from starcast.models.bias_tuning import (
    evaluate_grid,
    evaluate_nested_models,
    leave_one_out_curve,
    se_limit_curve,
    shrinkage_curve,
)
from starcast.operators.reports import mark_best, union_with_labels, union_all
from starcast.operators.split import Split, fitting_rows, fold
from starcast.plans.prepare import (
    DEFAULT_PREPARATION,
    PreparationConfig,
    PreparedRatings,
)
from starcast.session import run_concurrently
from starcast.settings import FOLDS, SE_THRESHOLD_GRID, SHRINKAGE, SHRINKAGE_GRID
from starcast.sources.catalog import materialize_clustered
from starcast.sources.tables import store

INTEGER_SHRINKAGE_GRID = range(11)
LASSO_PENALTIES = tuple(step / 4 for step in range(21))
BACKFIT_PASSES = 10

# Lasso effects with a magnitude at or below this tolerance are treated as zero.
_NEGLIGIBLE_EFFECT = 1e-9


def bias_model_ladder(
    spark: SparkSession,
    data_dir: str,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
) -> DataFrame:
    """Compare the test RMSE of five unregularised bias models of increasing complexity."""
    return evaluate_nested_models(PreparedRatings(spark, data_dir, preparation).split)


def se_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    se_limits: Sequence[float] = SE_THRESHOLD_GRID,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
) -> DataFrame:
    """Tune the standard error threshold above which a genre label's effect is ignored."""
    return se_limit_curve(
        PreparedRatings(spark, data_dir, preparation).split, se_limits
    )


def lambda_sweep(
    spark: SparkSession,
    data_dir: str,
    lams: Sequence[float] = SHRINKAGE_GRID,
    max_se: float | None = None,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
) -> DataFrame:
    """Refit the four-effect model for each shrinkage value and flag the one with the lowest test RMSE."""
    return shrinkage_curve(
        PreparedRatings(spark, data_dir, preparation).split, max_se, lams
    )


def separate_lambda_grid(
    spark: SparkSession,
    data_dir: str,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
) -> DataFrame:
    """Run a grid search over separate shrinkage values for movie and user effects."""
    split = PreparedRatings(spark, data_dir, preparation).split
    variants = [
        Variant(
            {"item_lam": item_lam, "user_lam": user_lam},
            ridge(item_lam, ["item"]) | ridge(user_lam, ["user"]),
        )
        for item_lam, user_lam in product(INTEGER_SHRINKAGE_GRID, repeat=2)
    ]
    grid = fit_grid(split.train, variants)
    return mark_best(evaluate_grid(grid, split), "item_lam", "user_lam")


def lasso_effect_sweep(
    spark: SparkSession,
    data_dir: str,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
) -> DataFrame:
    """Report the test RMSE and the number of non-zero movie and user effects for each lasso penalty."""
    split = PreparedRatings(spark, data_dir, preparation).split
    variants = [
        Variant({"step": step, "penalty": penalty}, lasso(penalty, ["item", "user"]))
        for step, penalty in enumerate(LASSO_PENALTIES)
    ]
    grid = fit_grid(split.train, variants)
    n_nonzero = F.count_if(F.abs("effect") > _NEGLIGIBLE_EFFECT)
    item_counts = grid.report(grid.effects("item"), n_item_effects=n_nonzero)
    user_counts = grid.report(grid.effects("user"), n_user_effects=n_nonzero)
    join_keys = ["step", "penalty"]
    return (
        item_counts.join(user_counts, join_keys)
        .join(evaluate_grid(grid, split), join_keys)
        .drop("n_train")
    )


def kfold_lambda_cv(
    spark: SparkSession,
    data_dir: str,
    folds: int = FOLDS,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
) -> DataFrame:
    """Cross-validate each integer shrinkage value; ``cv_rmse`` is the mean RMSE across folds."""
    ratings = fitting_rows(
        PreparedRatings(spark, data_dir, preparation).dev, fold=fold(folds)
    )
    variants = [
        Variant({"lam": lam, "fold": fold_id}, ridge(lam), fits_on=f"fold != {fold_id}")
        for lam, fold_id in product(INTEGER_SHRINKAGE_GRID, range(folds))
    ]
    grid = fit_grid(ratings, variants)
    held_out = grid.score(
        ratings, F.expr(f"sequence(int(fold), {len(variants) - 1}, {folds})")
    )
    fold_metrics = (
        grid.report(held_out, n=F.count("*"), rmse=rmse())
        .where("n > 0")
        .drop("n_train")
    )
    return fold_metrics.withColumn(
        "cv_rmse", F.avg("rmse").over(Window.partitionBy("lam"))
    )


def leave_one_out_item_model(
    spark: SparkSession,
    data_dir: str,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
) -> DataFrame:
    """Compute the leave-one-out RMSE of the movie-effect model for 101 shrinkage values."""
    return leave_one_out_curve(PreparedRatings(spark, data_dir, preparation).dev)


def backfit_bias_curve(
    spark: SparkSession,
    data_dir: str,
    passes: int = BACKFIT_PASSES,
    lam: float = SHRINKAGE,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
) -> DataFrame:
    """Backfit the four-effect model and report metrics per pass, for comparison with a single-pass fit.

    ``objective`` is the sum of squared training errors plus ``lam`` times the sum of squared effects.
    It never increases between passes.
    """
    ratings = PreparedRatings(spark, data_dir, preparation).split.rows
    # Each pass joins the user effects four times, so cluster the ratings by user once up front.
    split = Split(materialize_clustered(ratings, "user_id", ratings.count()))
    model = fit_bias(split.train, lam)
    metrics = {}
    for pass_num in range(1, passes):
        evaluate = partial(_compute_fit_metrics, model, split)
        refit = partial(refit_bias, model, split.train)
        metrics[pass_num], model = run_concurrently(spark, evaluate, refit)
    return union_with_labels(
        "round_no", metrics | {passes: _compute_fit_metrics(model, split)}
    )


def _compute_fit_metrics(model: BiasModel, split: Split) -> DataFrame:
    effects = union_all(table.df.select("effect") for table in model.effects.values())
    squared_effects = effects.selectExpr("sum(effect * effect)").first()[0] or 0
    squared_errors = F.expr(
        "coalesce(sum(pow(rating - prediction, 2)) FILTER (WHERE NOT is_sampled), 0)"
    )
    metrics = [
        rmse(where="NOT is_sampled").alias("train_rmse"),
        rmse(where="is_sampled AND NOT is_cold").alias("test_rmse"),
        (squared_errors + model.lam * squared_effects).alias("objective"),
    ]
    return store(model.score(split.rows).agg(*metrics)).df
