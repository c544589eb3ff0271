"""The first-row variant of holdout validation, kept to show how misleading it is.

The correct fit offsets each row by its own previously fitted effects. This variant uses the effects of the
group's first row (lowest ``row_id``) instead. It then assigns the first holdout row's prediction, with the
holdout mean as the intercept, to every holdout row. A constant prediction can never beat that mean, so the
error says nothing about model quality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.statistics import double, rating_sums, standard_error_from_sums
from starcast.models.bias import BiasModel, attach_effects, fit_bias, with_day
from starcast.settings import SHRINKAGE
from starcast.sources.tables import store


def fit_first_row(ratings: DataFrame, lam: float = SHRINKAGE) -> BiasModel:
    """Fit the four effects with first-row offsets. Only the movie effect is estimated correctly."""
    movie_model = fit_bias(ratings, lam, through="item")
    mu = movie_model.mu
    effects = dict(movie_model.effects)

    def build_effect_column(offset: str = "offset") -> Column:
        return F.expr(
            f"(rating_sum - n * ({double(mu)} + {offset})) / (n + {double(lam)}) AS effect"
        )

    user_stats = _aggregate_with_first_offset(
        attach_effects(ratings, effects), "item_effect", "user_id"
    )
    effects["user"] = store(
        user_stats.select("user_id", "n", build_effect_column()), "user_id"
    )

    with_effects = with_day(attach_effects(ratings, effects))
    day_genre_stats = store(
        _aggregate_with_first_offset(
            with_effects, "item_effect + user_effect", "day", "genres"
        )
    ).df
    day_effects = _roll_up(day_genre_stats, "day").select(
        "day", "n", build_effect_column(), "first_row"
    )
    effects["day"] = store(day_effects, "day", first=F.min_by("effect", "first_row"))

    genre_effect_column = build_effect_column(
        f"offset + {double(effects['day'].metrics['first'])}"
    )
    se = standard_error_from_sums().alias("se")
    genre_effects = _roll_up(day_genre_stats, "genres").select(
        "genres", "n", genre_effect_column, se
    )
    return BiasModel(mu, lam, effects | {"genres": store(genre_effects, "genres")})


def first_row_error(model: BiasModel, holdout: DataFrame) -> DataFrame:
    """Return one row with the holdout row count, the constant prediction and its RMSE."""
    summary = holdout.agg(
        F.count("*").alias("n"),
        F.avg("rating").alias("mean"),
        F.var_pop("rating").alias("variance"),
        *[
            F.min_by(name, "row_id").alias(name)
            for name in ("user_id", "item_id", "ts", "genres")
        ],
    )
    total_effect = " + ".join(f"coalesce({term}_effect, 0)" for term in model.effects)
    first_row = store(summary).df
    scored = model.for_batch(first_row).score(first_row)
    return scored.selectExpr(
        "n",
        f"mean + {total_effect} AS prediction",
        f"sqrt(variance + pow({total_effect}, 2)) AS rmse",
    )


def _aggregate_with_first_offset(
    ratings: DataFrame, offset: str, *key: str
) -> DataFrame:
    first_row_aggs = [
        F.expr("min(row_id) AS first_row"),
        F.expr(f"min_by({offset}, row_id) AS offset"),
    ]
    return ratings.groupBy(*key).agg(*rating_sums(), *first_row_aggs)


def _roll_up(stats: DataFrame, key: str) -> DataFrame:
    return stats.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in ("n", "rating_sum", "rating_squares")],
        F.min("first_row").alias("first_row"),
        F.min_by("offset", "first_row").alias("offset"),
    )
