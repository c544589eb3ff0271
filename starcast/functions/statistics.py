"""Error metrics and basic statistical expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.settings import TARGET_RMSE, TIE_DECIMALS


def rmse(prediction: str = "prediction", where: str = "true") -> Column:
    """Return an aggregate for the RMSE of ``prediction`` against ``rating`` over the rows matching ``where``.

    The result is null if no rows match or any of them lacks a prediction, since skipping those rows
    would overstate the model's accuracy. Both arguments are SQL expressions.
    """
    squared_error = f"coalesce(pow(rating - ({prediction}), 2), double('NaN'))"
    return F.expr(f"nanvl(sqrt(avg({squared_error}) FILTER (WHERE {where})), NULL)")


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def meets_target_rmse() -> Column:
    """Return whether the ``rmse`` column is below the target RMSE."""
    return F.col("rmse") < TARGET_RMSE


def count_and_mean() -> list[Column]:
    """Return the aggregates ``n`` and ``mean_rating``."""
    return [F.count("*").alias("n"), F.avg("rating").alias("mean_rating")]


def rating_sums(weight: str = "1") -> list[Column]:
    """Return the aggregates ``n``, ``rating_sum`` and ``rating_squares``, which are additive across batches.

    ``weight`` is a SQL expression for the number of identical ratings that a row represents.
    """
    return [
        F.expr(f"sum({weight}) AS n"),
        F.expr(f"sum({weight} * rating) AS rating_sum"),
        F.expr(f"sum({weight} * rating * rating) AS rating_squares"),
    ]


def mean_from_sums() -> Column:
    """Compute the mean rating from the :func:`rating_sums` columns; null if there are no ratings."""
    return F.try_divide("rating_sum", "n")


def standard_error_from_sums() -> Column:
    """Compute the standard error of the mean from the :func:`rating_sums` columns; null for a single rating.

    Variance within floating-point error is treated as zero, so identical ratings give exactly 0.
    """
    sum_sq_dev = "rating_squares - rating_sum * rating_sum / n"
    clamped_sum_sq_dev = f"if({sum_sq_dev} > 1e-13 * rating_squares, {sum_sq_dev}, 0)"
    return F.expr(f"if(n > 1, sqrt({clamped_sum_sq_dev} / (n - 1) / n), NULL)")


def round_score(score: Column | str) -> Column:
    """Round a score for ranking and threshold comparisons."""
    return F.round(score, TIE_DECIMALS)


def double(value: float | None) -> str:
    """Format a number as an exact SQL double literal."""
    return "double(NULL)" if value is None else f"{float(value)!r}D"
