"""The additive bias model: a rating is the overall mean plus movie, user, day and genre effects.

Effects are fitted sequentially. Each is ``sum(residual) / (rows + lam)`` per key, where the
residual is the rating minus the mean and the other effects, and ``lam`` shrinks effects with few
ratings towards zero.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.calendar import epoch_day
from starcast.functions.statistics import round_score, double, standard_error_from_sums
from starcast.operators.lookup import (
    select_broadcast_subset,
    fits_broadcast,
    lookup,
    prune_to_batch_keys,
)
from starcast.settings import SHRINKAGE
from starcast.sources.model_folder import load_model, save_model
from starcast.sources.tables import Table, store, stored_briefly

# The terms in fitting order, mapped to their key columns. ``day`` is the UTC epoch day.
TERM_KEYS = {"item": "item_id", "user": "user_id", "day": "day", "genres": "genres"}

Effects = dict[str, Table]

# Sufficient statistics for a group of ratings, used during fitting.
_SUM_COLUMNS = ("n", "residual", "rating_sum", "rating_squares")


@dataclass(frozen=True)
class BiasModel:
    """A fitted bias model.

    Attributes:
        mu: The mean rating of the training rows; None if there were none.
        lam: The shrinkage it was fitted with.
        effects: Per term, a table of its key, ``n`` and ``effect``. Genre labels also have ``se``, the
            standard error of their mean rating.
        max_se: Labels whose standard error is null or above this get no effect. None keeps all.
    """

    mu: float | None
    lam: float
    effects: Effects
    max_se: float | None = None

    def gated(self, max_se: float) -> BiasModel:
        """Return a copy of the model with a standard-error limit on genre labels."""
        return replace(self, max_se=max_se)

    def keeps_label(self) -> Column:
        """Return a predicate for genre effects that are within the standard-error limit."""
        if self.max_se is None:
            return F.lit(True)
        return F.coalesce(round_score("se") <= self.max_se, F.lit(False))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``, ``is_cold``, and each term's ``<term>_effect`` and ``<term>_n``.

        The effect of an unseen key is null and contributes 0. ``is_cold`` flags rows whose user or
        movie is unseen. Predictions are not clipped to the rating scale.
        """
        effects = dict(self.effects)
        if "genres" in effects:
            effects["genres"] = effects["genres"].where(self.keeps_label())
        if "day" in effects:
            rows = with_day(rows)
        prediction_terms = [
            double(self.mu),
            *[f"coalesce({term}_effect, 0)" for term in effects],
        ]
        cold_conditions = [
            f"{term}_effect IS NULL" for term in ("item", "user") if term in effects
        ]
        return attach_effects(rows, effects).withColumns(
            {
                "is_cold": F.expr(" OR ".join(cold_conditions)),
                "prediction": F.expr(" + ".join(prediction_terms)),
            }
        )

    def for_batch(self, rows: DataFrame) -> BiasModel:
        """Prune the effects to the keys of a small batch, so scoring it avoids shuffling large tables."""
        keyed_df = with_day(rows) if "day" in self.effects else rows
        effects = {
            term: prune_to_batch_keys(table, keyed_df)
            for term, table in self.effects.items()
        }
        return replace(self, effects=effects)

    def save(self, path: str) -> BiasModel:
        """Write the model to a folder and return the reloaded model."""
        save_model(
            path, {"mu": self.mu, "lam": self.lam, "max_se": self.max_se}, self.effects
        )
        return self.load(self.effects["item"].df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BiasModel:
        """Read a model written by :meth:`save`."""
        settings, effects = load_model(spark, path)
        return cls(effects=effects, **settings)


def fit_bias(
    rows: DataFrame, lam: float = SHRINKAGE, through: str = "genres"
) -> BiasModel:
    """Fit the terms in order, stopping after ``through``: ``item``, ``user`` or ``genres``."""
    if through not in ("item", "user", "genres"):
        raise ValueError(
            f"A fit stops after item, user or genres, not after {through!r}"
        )
    item_sums_df = rows.groupBy("item_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    items = store(item_sums_df, "item_id", mu=F.expr("sum(total) / sum(n)"))
    mu = items.metrics["mu"]
    effect = F.expr(f"(total - n * {double(mu)}) / (n + {double(lam)}) AS effect")
    model = BiasModel(mu, lam, {"item": items.select("n", effect)})
    if through == "item":
        return model
    if through == "user":
        return _with_effect(
            model, "user", _subtract_effects(_centre_ratings(rows, mu), model, "item")
        )
    return _fit_remaining_terms(model, _centre_ratings(with_day(rows), mu))


def refit_bias(model: BiasModel, rows: DataFrame) -> BiasModel:
    """Run one backfitting pass, refitting each effect against the latest values of the other three."""
    residuals_df = _centre_ratings(with_day(rows), model.mu)
    model = _with_effect(
        model, "item", _subtract_effects(residuals_df, model, "user", "day", "genres")
    )
    return _fit_remaining_terms(model, residuals_df)


def pair_residuals(rows: DataFrame, lam: float = SHRINKAGE) -> DataFrame:
    """Return the mean ``residual`` of each user-movie pair under the movie and user model."""
    scored_df = fit_bias(rows, lam, through="user").score(rows)
    residual = F.expr("avg(rating - prediction) AS residual")
    return store(scored_df.groupBy("user_id", "item_id").agg(residual)).df


def with_day(rows: DataFrame) -> DataFrame:
    """Add ``day``, the join key of the day effect."""
    return rows.withColumn("day", epoch_day("ts"))


def attach_effects(rows: DataFrame, effects: Effects) -> DataFrame:
    """Look up ``<term>_effect`` and ``<term>_n`` for every term."""
    aliased_tables = [
        table.select(F.expr(f"effect AS {term}_effect"), F.expr(f"n AS {term}_n"))
        for term, table in effects.items()
    ]
    return lookup(rows, *aliased_tables)


def _fit_remaining_terms(model: BiasModel, residuals_df: DataFrame) -> BiasModel:
    """Fit the user, day and genre effects. Joins that need a shuffle are materialized once and reused."""
    is_refit = "user" in model.effects
    with ExitStack() as stack:
        residuals_df = _subtract_effects(residuals_df, model, "item").select(
            "row_id", "user_id", "day", "genres", *_SUM_COLUMNS
        )
        if not fits_broadcast(model.effects["item"]):
            residuals_df = stack.enter_context(stored_briefly(residuals_df))
        model = _with_effect(
            model, "user", _subtract_effects(residuals_df, model, "day", "genres")
        )

        adjustments_df = None
        if fits_broadcast(model.effects["user"]):
            residuals_df = _subtract_effects(residuals_df, model, "user")
        else:
            residuals_df = residuals_df.withColumn(
                "residual", F.expr("if(user_id IS NULL, NULL, residual)")
            )
            # Skip the partial broadcast on refits: repeatedly fitted rows are better bucketed by user once.
            active_users = (
                None
                if is_refit
                else select_broadcast_subset(model.effects["user"], "n")
            )
            adjustments_df = stack.enter_context(
                stored_briefly(
                    _user_residual_adjustments(
                        residuals_df, model.effects["user"], active_users
                    )
                )
            )
        for term, other_term in (("day", "genres"), ("genres", "day")):
            term_residuals_df = _subtract_effects(
                residuals_df, model, other_term
            ).select(term, *_SUM_COLUMNS)
            if adjustments_df is not None:
                term_adjustments_df = adjustments_df.where(
                    F.col("term") == term
                ).select(term, "residual")
                term_residuals_df = term_residuals_df.unionByName(
                    term_adjustments_df, allowMissingColumns=True
                )
            model = _with_effect(model, term, term_residuals_df)
        return model


def _user_residual_adjustments(
    residuals_df: DataFrame, users: Table, active_users: Table | None
) -> DataFrame:
    """Return the user effects' adjustment to the ``residual`` of each day and genre label, tagged by ``term``.

    Only the key columns of the ratings are shuffled, and nothing is aggregated per (day, label) pair.
    ``active_users`` is small enough to broadcast, so those users' ratings are not shuffled at all.
    """
    keys_df = residuals_df.where("residual IS NOT NULL").select(
        "row_id", "user_id", "day", "genres"
    )
    joined_df = lookup(keys_df, (active_users or users).select("effect"))
    if active_users:
        # Join unmatched rows to the full user table. Their first copies have a null effect, so nothing is double-counted.
        joined_df = joined_df.unionByName(
            lookup(
                joined_df.where("effect IS NULL").drop("effect"), users.select("effect")
            )
        )
    grouped = joined_df.groupingSets([["day"], ["genres"]], "day", "genres")
    return grouped.agg(
        F.expr("if(grouping(day) = 0, 'day', 'genres') AS term"),
        F.expr("-sum(effect) AS residual"),
    )


def _centre_ratings(rows: DataFrame, mu: float | None) -> DataFrame:
    """Add the sufficient statistics of each rating, with its deviation from the mean as the residual."""
    exprs = ("1", f"rating - {double(mu)}", "rating", "rating * rating")
    return rows.selectExpr(
        "*",
        *[f"{sql} AS {name}" for name, sql in zip(_SUM_COLUMNS, exprs, strict=True)],
    )


def _sum_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in _SUM_COLUMNS]
    )


def _subtract_effects(df: DataFrame, model: BiasModel, *terms: str) -> DataFrame:
    """Subtract the effects of ``terms`` from the residuals, skipping terms that are not fitted yet."""
    fitted = {term: model.effects[term] for term in terms if term in model.effects}
    residual_sql = " - ".join(["residual", *[f"n * {term}_effect" for term in fitted]])
    return (
        attach_effects(df, fitted).withColumn("residual", F.expr(residual_sql))
        if fitted
        else df
    )


def _with_effect(model: BiasModel, term: str, residuals_df: DataFrame) -> BiasModel:
    key = TERM_KEYS[term]
    columns = ["n", F.expr(f"residual / (n + {double(model.lam)}) AS effect")]
    if term == "genres":
        columns.append(standard_error_from_sums().alias("se"))
    table = store(_sum_by(residuals_df, key).select(key, *columns), key)
    return replace(model, effects=model.effects | {term: table})
