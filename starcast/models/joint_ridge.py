"""Joint ridge regression for movie and user effects.

Given the movie effects, the optimal user effects have a closed form. Substituting it leaves a positive
definite system in the movie effects alone, which the conjugate gradient method solves in a few iterations;
alternating between movies and users needs several times as many. Each iteration takes two passes over
the ratings, which are clustered by user once up front. All vectors stay in tables, and their inner
products are computed as metrics while those tables are written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.errors import NotConvergedError
from starcast.functions.statistics import double
from starcast.models.bias import BiasModel, fit_bias
from starcast.operators.lookup import lookup
from starcast.settings import SHRINKAGE
from starcast.sources.catalog import materialize_clustered
from starcast.sources.tables import Table, drop_scratch_tables, store


def fit_joint_ridge(
    ratings: DataFrame,
    lam: float = SHRINKAGE,
    tolerance: float = 0.0009,
    max_steps: int = 200,
) -> BiasModel:
    """Minimize the squared error plus ``lam`` times the squared movie and user effects.

    Raises:
        NotConvergedError: If, after ``max_steps``, any effect is still more than ``tolerance`` from
            its optimal value given the other effects.
    """
    ratings = materialize_clustered(
        ratings.select("row_id", "user_id", "item_id", "rating"),
        "user_id",
        ratings.count(),
    )
    initial_model = fit_bias(ratings, lam, through="user")
    divisor = f"(n + {double(lam)})"
    # ``gap`` is the conjugate gradient residual: the residual sum not yet explained by a movie's effect.
    state = _store_solver_state(
        initial_model.effects["item"].df.join(
            _sum_by_movie(ratings, initial_model.effects["user"]), "item_id"
        ),
        divisor,
        effect="effect",
        gap="-user_sum",
        direction="0D",
    )
    beta, direction_norm_sq = 0.0, 0.0
    steps = 0
    while (state.metrics["error"] or 0) > tolerance:
        if steps == max_steps:
            raise NotConvergedError(
                f"Effects are off by {state.metrics['error']:.2g} after {max_steps} steps"
            )
        steps += 1
        residual_norm_sq = state.metrics["gap_size"]
        direction = F.expr(f"gap / {divisor} + {double(beta)} * direction AS direction")
        direction_norm_sq = residual_norm_sq + beta**2 * direction_norm_sq
        search_state = state.select("n", "effect", "gap", direction)
        user_response = _user_effects(
            lookup(ratings, search_state.select("direction")), "direction", divisor
        )
        step_size = double(
            residual_norm_sq / (direction_norm_sq - user_response.metrics["size"])
        )
        state = _store_solver_state(
            search_state.df.join(_sum_by_movie(ratings, user_response), "item_id"),
            divisor,
            effect=f"effect + {step_size} * direction",
            gap=f"gap - {step_size} * ({divisor} * direction - user_sum)",
            direction="direction",
        )
        drop_scratch_tables(search_state, user_response)
        beta = state.metrics["gap_size"] / residual_norm_sq

    residual = f"rating - {double(initial_model.mu)} - effect"
    user_effects = _user_effects(
        lookup(ratings, state.select("effect")), residual, divisor
    )
    return BiasModel(
        initial_model.mu,
        lam,
        {"item": state.select("n", "effect"), "user": user_effects},
    )


def _store_solver_state(movies: DataFrame, divisor: str, **columns: str) -> Table:
    state = movies.selectExpr(
        "item_id", "n", *[f"{sql} AS {name}" for name, sql in columns.items()]
    )
    return store(
        state,
        "item_id",
        gap_size=F.expr(f"sum(gap * gap / {divisor})"),
        error=F.expr(f"max(abs(gap) / {divisor})"),
    )


def _user_effects(ratings: DataFrame, residual: str, divisor: str) -> Table:
    sums = ratings.groupBy("user_id").agg(
        F.expr("count(*) AS n"), F.expr(f"sum({residual}) AS total")
    )
    effects = sums.selectExpr("user_id", "n", f"total / {divisor} AS effect")
    return store(effects, "user_id", size=F.expr(f"sum(effect * effect * {divisor})"))


def _sum_by_movie(ratings: DataFrame, user_effects: Table) -> DataFrame:
    joined = lookup(ratings, user_effects.select("effect"))
    return joined.groupBy("item_id").agg(F.sum("effect").alias("user_sum"))
