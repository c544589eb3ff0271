"""Compare bias models on a split and tune their standard-error limit and shrinkage.

Hyperparameters are selected on the test rows, so these errors are validation scores. Use the holdout
for an unbiased estimate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starcast.functions.statistics import round_score, double, rmse
from starcast.models.bias import BiasModel, fit_bias
from starcast.models.bias_grid import BiasGrid, Variant, fit_grid, ridge
from starcast.operators.lookup import lookup
from starcast.operators.reports import mark_best, compute_summaries
from starcast.operators.selection import label_statistics
from starcast.operators.split import Split
from starcast.session import run_concurrently
from starcast.settings import SE_THRESHOLD_GRID, SHRINKAGE, SHRINKAGE_GRID
from starcast.sources.tables import store

# The unregularised models and their terms, in order of increasing complexity.
NESTED_MODELS = {
    "Mean Only": (),
    "Movie Effect": ("item",),
    "Movie + User Effect": ("item", "user"),
    "Movie + User + Time Effect": ("item", "user", "day"),
    "Movie + User + Genres Effect": ("item", "user", "genres"),
}


def evaluate_grid(grid: BiasGrid, split: Split) -> DataFrame:
    """Return the labels and test ``rmse`` of each variant of a grid fitted on the split's training rows."""
    return grid.report(split.score_test(grid), rmse=rmse()).drop("n_train")


def evaluate_nested_models(
    split: Split, models: Sequence[str] = tuple(NESTED_MODELS)
) -> DataFrame:
    """Return the test row count and test RMSE of the named models from ``NESTED_MODELS``."""
    grid = fit_grid(
        split.train,
        [Variant({"model": name}, ridge(0, NESTED_MODELS[name])) for name in models],
    )
    return grid.report(split.score_test(grid), n=F.count("*"), rmse=rmse()).drop(
        "n_train"
    )


def se_limit_curve(
    split: Split, limits: Sequence[float] = SE_THRESHOLD_GRID
) -> DataFrame:
    """Return the test RMSE of the unregularised four-effect model at each standard-error limit.

    The limit only determines whether a label's effect is used, so the model is fitted once for all limits.
    """
    model = fit_bias(split.train, lam=0)
    label_se = model.effects["genres"].select(round_score("se").alias("se"))
    scored_df = lookup(split.score_test(model), label_se)
    prediction_without_genres = "prediction - coalesce(genres_effect, 0)"
    points = [
        {
            "step": step,
            "max_se": float(limit),
            "rmse": rmse(
                f"if(se <= {double(limit)}, prediction, {prediction_without_genres})"
            ),
        }
        for step, limit in enumerate(limits)
    ]
    return mark_best(compute_summaries(scored_df, points), "step")


def shrinkage_curve(
    split: Split, max_se: float | None = None, lams: Sequence[float] = SHRINKAGE_GRID
) -> DataFrame:
    """Return the test RMSE of the four-effect model refitted at each shrinkage value.

    Unless the standard-error limit ``max_se`` is given, it is tuned concurrently with the grid fit.
    """
    variants = [
        Variant({"step": step, "lam": float(lam)}, ridge(lam))
        for step, lam in enumerate(lams)
    ]
    grid, label_stats, limit = run_concurrently(
        split.rows.sparkSession,
        lambda: fit_grid(split.train, variants),
        lambda: label_statistics(split.train),
        lambda: tune_se_limit(split) if max_se is None else max_se,
    )
    errors_df = evaluate_grid(
        grid.only_labels(label_stats.where(round_score("se") <= limit)), split
    )
    return mark_best(
        errors_df.selectExpr("step", "lam", f"{double(limit)} AS max_se", "rmse"),
        "step",
    )


def get_best_point(curve_df: DataFrame) -> Row:
    """Return the row of a tuning curve that is flagged ``is_best``."""
    return curve_df.where("is_best").first()


def tune_se_limit(split: Split) -> float:
    """Return the standard-error limit with the lowest test RMSE."""
    return get_best_point(se_limit_curve(split)).max_se


def fit_tuned_bias(
    split: Split, rows: DataFrame, lam: float = SHRINKAGE, max_se: float | None = None
) -> BiasModel:
    """Fit the four-effect model on ``rows``. The standard-error limit is tuned on ``split`` unless it is given."""
    model, limit = run_concurrently(
        rows.sparkSession,
        lambda: fit_bias(rows, lam),
        lambda: tune_se_limit(split) if max_se is None else max_se,
    )
    return model.gated(limit)


def leave_one_out_curve(
    rows: DataFrame, lams: Sequence[float] = SHRINKAGE_GRID
) -> DataFrame:
    """Compute the exact leave-one-out RMSE of the movie-effect model at each shrinkage value, without refitting.

    Consider a rating ``d`` above the mean of all ``N`` ratings, for a movie with ``n`` ratings whose
    deviations sum to ``D``. Its leave-one-out error is ``a - b / (n - 1 + lam)``, where
    ``a = d * N / (N - 1)`` and ``b = D - d * (N - n) / (N - 1)``. The sums of ``a * a``, ``a * b``
    and ``b * b`` follow from each movie's sums, and movies with the same ``n`` share a divisor.
    """
    moments_df = rows.groupBy("item_id").agg(
        F.count("*").alias("n"),
        F.avg("rating").alias("mean"),
        F.var_pop("rating").alias("variance"),
    )
    movie_stats = store(
        moments_df, total=F.sum("n"), mu=F.expr("sum(n * mean) / sum(n)")
    )
    n_ratings = movie_stats.metrics["total"] or 0
    n_remaining = double(n_ratings - 1 if n_ratings > 1 else None)
    offset = f"(mean - {double(movie_stats.metrics['mu'])})"
    sums_by_count_df = (
        movie_stats.df.selectExpr(
            "n",
            f"pow(n * {offset}, 2) AS sum_squared",
            f"n * (variance + pow({offset}, 2)) AS squares",
            f"{n_ratings} / {n_remaining} AS a_scale",
            f"({n_ratings} - n) / {n_remaining} AS b_scale",
        )
        .groupBy("n")
        .agg(
            F.expr("sum(a_scale * a_scale * squares) AS aa"),
            F.expr("sum(a_scale * (sum_squared - b_scale * squares)) AS ab"),
            F.expr(
                "sum((n - 2 * b_scale) * sum_squared + b_scale * b_scale * squares) AS bb"
            ),
        )
    )
    grid_sql = f"posexplode(array({', '.join(map(double, lams))})) AS (step, lam)"
    errors_df = (
        sums_by_count_df.selectExpr("*", grid_sql)
        .withColumn("weight", F.expr("if(n > 1, 1 / (n - 1 + lam), 0)"))
        .groupBy("step")
        .agg(
            F.expr("sum(aa - 2 * weight * ab + weight * weight * bb) AS squared_error")
        )
    )
    steps_df = rows.sparkSession.range(0, 1, 1, 1).selectExpr(grid_sql)
    return steps_df.join(errors_df, "step", "left").selectExpr(
        "step",
        "lam",
        f"{n_ratings}L AS n",
        f"sqrt(try_divide(abs(squared_error), {n_ratings})) AS rmse",
    )
