"""Sensitivity experiments on the study's train/test split, filters and model terms."""

from itertools import compress, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.calendar import utc_date, utc_year, year_start
from starcast.functions.statistics import double, rmse
from starcast.models.bias import TERM_KEYS, fit_bias
from starcast.models.bias_grid import MAX_SUBSETS, Variant, fit_grid, ridge
from starcast.models.bias_tuning import evaluate_grid
from starcast.operators.lookup import lookup
from starcast.operators.reports import compute_summaries, union_all
from starcast.operators.selection import after_year, label_statistics
from starcast.operators.split import stratified_samples
from starcast.plans.prepare import (
    DEFAULT_PREPARATION,
    PreparationConfig,
    PreparedRatings,
)
from starcast.settings import CUTOFF_YEAR, SHRINKAGE
from starcast.sources.inputs import RATING_FILES, read_valid_ratings

TEST_PERCENTS = (10, 20, 30)
CUTOFF_YEARS = range(1994, 2003)
LABEL_THRESHOLDS = (0, 100, 1_000, 10_000, 100_000)
# SQL expressions that truncate a date to the start of its period. Weeks start on Monday.
TIME_GRAINS = {
    "day": "day",
    "week": "trunc(day, 'week')",
    "month": "trunc(day, 'month')",
    "year": "trunc(day, 'year')",
}


def split_ratio_sweep(
    spark: SparkSession,
    data_dir: str,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
) -> DataFrame:
    """Compare training and test RMSE at several split ratios to check for overfitting."""
    sample_percents = {f"sampled_at_{percent}": percent for percent in TEST_PERCENTS}
    ratings = stratified_samples(
        PreparedRatings(spark, data_dir, preparation).dev, sample_percents
    )
    variants = [
        Variant({"test_percent": percent}, ridge(), fits_on=f"NOT {sample_col}")
        for sample_col, percent in sample_percents.items()
    ]
    grid = fit_grid(ratings, variants)
    is_test = "NOT is_fitted AND NOT is_cold"
    return grid.report(
        grid.score(ratings),
        n_test=F.count_if(F.expr(is_test)),
        n_dropped=F.count_if("is_cold"),
        train_rmse=rmse(where="is_fitted"),
        test_rmse=rmse(where=is_test),
    )


def year_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how excluding early years from training affects the RMSE.

    Every variant scores the same holdout rows, those after the last cutoff, so the errors are comparable.
    """
    ratings = read_valid_ratings(spark, data_dir).where(after_year(min(CUTOFF_YEARS)))
    holdout = read_valid_ratings(spark, data_dir, "holdout").where(
        after_year(max(CUTOFF_YEARS))
    )
    variants = [
        Variant({"after_year": year}, ridge(), fits_on=f"ts >= {year_start(year + 1)}")
        for year in CUTOFF_YEARS
    ]
    grid = fit_grid(ratings, variants)
    return grid.report(grid.score(holdout), n_scored=F.count("*"), rmse=rmse())


def genre_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retained label and row counts and the RMSE at several label frequency thresholds."""
    dev, holdout = (
        read_valid_ratings(spark, data_dir, name).where(after_year())
        for name in RATING_FILES
    )
    label_counts = label_statistics(dev).select(F.col("n").alias("label_rows"))
    ratings = lookup(dev, label_counts)
    variants = [
        Variant({"min_count": threshold}, ridge(), fits_on=f"label_rows > {threshold}")
        for threshold in LABEL_THRESHOLDS
    ]
    grid = fit_grid(ratings, variants)
    scored = grid.score(lookup(holdout, label_counts)).where("is_fitted")
    summaries = [
        {"min_count": n, "n_labels": F.count_if(F.col("label_rows") > n)}
        for n in LABEL_THRESHOLDS
    ]
    errors = grid.report(scored, n_scored=F.count("*"), rmse=rmse())
    return compute_summaries(label_counts.df, summaries).join(errors, "min_count")


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the movie and user model on each year after the cutoff, training on all earlier years."""
    ratings = read_valid_ratings(spark, data_dir).withColumn(
        "rating_year", utc_year("ts")
    )
    recent_years = (
        ratings.where(f"rating_year > {CUTOFF_YEAR}").select("rating_year").distinct()
    )
    # Fall back to the cutoff year if there are no later years, so that the empty result keeps its schema.
    years = sorted(row.rating_year for row in recent_years.collect()) or [CUTOFF_YEAR]
    year_batches = [
        years[start : start + MAX_SUBSETS]
        for start in range(0, len(years), MAX_SUBSETS)
    ]
    errors = union_all(_backtest(ratings, test_years) for test_years in year_batches)
    return errors.where(f"test_year > {CUTOFF_YEAR} AND n_train > 0")


def effect_ablation(
    spark: SparkSession,
    data_dir: str,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
) -> DataFrame:
    """Compute the test RMSE for every subset of the four effects to measure each effect's contribution."""
    split = PreparedRatings(spark, data_dir, preparation).split
    flag_cols = [f"use_{term}" for term in TERM_KEYS]
    variants = [
        Variant(
            dict(zip(flag_cols, mask, strict=True)),
            ridge(terms=list(compress(TERM_KEYS, mask))),
        )
        for mask in product([False, True], repeat=len(TERM_KEYS))
    ]
    grid = fit_grid(split.train, variants)
    return evaluate_grid(grid, split)


def time_grain_sweep(
    spark: SparkSession,
    data_dir: str,
    lam: float = SHRINKAGE,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
) -> DataFrame:
    """Compute the test RMSE with the time effect fitted per day, week, month or year.

    The time effect is fitted last, so all grains share the same residuals. These are pre-aggregated
    by day, and each grain's effects and errors are derived from the daily sums.
    """
    split = PreparedRatings(spark, data_dir, preparation).split
    scored = (
        fit_bias(split.train, lam, through="user")
        .score(split.rows)
        .where("NOT is_cold")
    )
    sum_exprs = {
        "n_train": "int(NOT is_sampled)",
        "train_sum": "if(is_sampled, 0, rating - prediction)",
        "n_test": "int(is_sampled)",
        "test_sum": "if(is_sampled, rating - prediction, 0)",
        "test_squares": "if(is_sampled, pow(rating - prediction, 2), 0)",
    }
    daily_sums = scored.groupBy(utc_date("ts").alias("day")).agg(
        *[F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()]
    )
    stack_args = [f"'{grain}', {start}" for grain, start in TIME_GRAINS.items()]
    period_stats = (
        daily_sums.selectExpr(
            *sum_exprs,
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (grain, period)",
        )
        .groupBy("grain", "period")
        .agg(*[F.sum(name).alias(name) for name in sum_exprs])
        .withColumn(
            "effect",
            F.expr(f"if(n_train > 0, train_sum / (n_train + {double(lam)}), 0)"),
        )
        .withColumn(
            "squares",
            F.expr("test_squares - effect * (2 * test_sum - n_test * effect)"),
        )
    )

    def build_summary(grain: str) -> dict[str, str | Column]:
        def sum_for_grain(expr: str) -> str:
            return f"coalesce(sum({expr}) FILTER (WHERE grain = '{grain}'), 0)"

        return {
            "grain": grain,
            "n_periods": F.expr(sum_for_grain("int(n_train > 0)")),
            "n_unseen": F.expr(sum_for_grain("if(n_train > 0, 0, n_test)")),
            "rmse": F.expr(
                f"sqrt(try_divide(abs({sum_for_grain('squares')}), {sum_for_grain('n_test')}))"
            ),
        }

    return compute_summaries(period_stats, map(build_summary, TIME_GRAINS))


def _backtest(rows: DataFrame, test_years: list[int]) -> DataFrame:
    variants = [
        Variant(
            {"test_year": year},
            ridge(terms=["item", "user"]),
            fits_on=f"rating_year < {year}",
        )
        for year in test_years
    ]
    grid = fit_grid(rows, variants)
    variant_index = (
        F.array_position(F.lit(test_years), F.col("rating_year")).cast("int") - 1
    )
    return grid.report(
        grid.score(
            rows.where(F.col("rating_year").isin(test_years)), F.array(variant_index)
        ),
        n_test=F.count("*"),
        n_cold=F.count_if("is_cold"),
        rmse=rmse(),
        warm_rmse=rmse(where="NOT is_cold"),
    )
