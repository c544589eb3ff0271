"""Jobs that fit the bias model and publish its effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.calendar import day_to_date
from starcast.functions.statistics import double
from starcast.models.bias import TERM_KEYS, BiasModel, fit_bias
from starcast.models.bias_grid import Variant, fit_grid, ridge
from starcast.models.bias_tuning import fit_tuned_bias
from starcast.models.joint_ridge import fit_joint_ridge
from starcast.operators.reports import union_by_kind, union_with_labels
from starcast.plans.prepare import (
    DEFAULT_PREPARATION,
    PreparationConfig,
    PreparedRatings,
)
from starcast.settings import SHRINKAGE
from starcast.sources.inputs import read_table, read_valid_ratings
from starcast.sources.workspace import resolve_output_folder

# Maximum standard error for a label to be considered reliable in the published genre effects.
DEFAULT_MAX_SE = 0.025


def fit_bias_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = SHRINKAGE,
    max_se: float | None = None,
    preparation: PreparationConfig = DEFAULT_PREPARATION,
) -> DataFrame:
    """Fit the regularised four-effect model on the training set and return all its terms.

    Writes ``model``, which :meth:`BiasModel.load` reads. Labels whose standard error exceeds
    ``max_se`` are included with ``is_kept`` set to false. ``max_se`` is tuned if not provided.
    """
    split = PreparedRatings(spark, data_dir, preparation).split
    folder = resolve_output_folder(spark, out_dir, "fit_bias_model")
    return _list_terms(
        fit_tuned_bias(split, split.train, lam, max_se).save(f"{folder}/model")
    )


def item_effect_table(
    spark: SparkSession, data_dir: str, lam: float = SHRINKAGE
) -> DataFrame:
    """Compute each movie's deviation from the global mean, before and after shrinkage."""
    effects = (
        fit_bias(read_valid_ratings(spark, data_dir), lam=0, through="item")
        .effects["item"]
        .df
    )
    return effects.join(
        read_table(spark, data_dir, "movies"), "item_id", "left"
    ).selectExpr(
        "item_id",
        "title",
        "n",
        "effect AS raw_effect",
        f"effect * n / (n + {double(lam)}) AS shrunk_effect",
    )


def user_effect_table(
    spark: SparkSession, data_dir: str, lam: float = SHRINKAGE
) -> DataFrame:
    """Compute each user's effect, controlling for movie effects, before and after shrinkage."""
    return _fit_raw_and_shrunk_effects(
        read_valid_ratings(spark, data_dir), ["item", "user"], lam
    )


def day_effect_series(
    spark: SparkSession, data_dir: str, lam: float = SHRINKAGE
) -> DataFrame:
    """Compute each UTC day's effect, controlling for movie and user effects, before and after shrinkage."""
    effects = _fit_raw_and_shrunk_effects(
        read_valid_ratings(spark, data_dir), ["item", "user", "day"], lam
    )
    return effects.select(
        day_to_date(F.col("day")).alias("rating_day"), *effects.columns[1:]
    )


def genre_effect_gate(
    spark: SparkSession,
    data_dir: str,
    max_se: float = DEFAULT_MAX_SE,
    lam: float = SHRINKAGE,
) -> DataFrame:
    """Compute genre label effects, controlling for movie, user and day, and apply the ``max_se`` threshold."""
    model = fit_bias(read_valid_ratings(spark, data_dir), lam).gated(max_se)
    label_effects = model.effects["genres"].df.withColumn(
        "is_kept", model.keeps_label()
    )
    return label_effects.withColumn("gated_effect", F.expr("if(is_kept, effect, 0)"))


def joint_ridge_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = SHRINKAGE,
) -> DataFrame:
    """Fit movie and user effects jointly, so that the result does not depend on the fitting order.

    Writes them as a bias model to ``model``.
    """
    model = fit_joint_ridge(read_valid_ratings(spark, data_dir), lam)
    saved_model = model.save(
        f"{resolve_output_folder(spark, out_dir, 'joint_ridge_effects')}/model"
    )
    return union_by_kind(
        {kind: table.df for kind, table in saved_model.effects.items()}
    )


def _fit_raw_and_shrunk_effects(
    rows: DataFrame, terms: list[str], lam: float
) -> DataFrame:
    """Fit ``terms`` with and without shrinkage and return the effects of the last term."""
    grid = fit_grid(
        rows, [Variant({}, ridge(0, terms)), Variant({}, ridge(lam, terms))]
    )
    effects = grid.effects(terms[-1])
    return effects.groupBy(TERM_KEYS[terms[-1]]).agg(
        F.max("n").alias("n"),
        F.min_by("effect", "variant").alias("raw_effect"),
        F.max_by("effect", "variant").alias("shrunk_effect"),
    )


def _list_terms(model: BiasModel) -> DataFrame:
    item, user, day, genres = (model.effects[term].df for term in TERM_KEYS)
    mean = item.selectExpr("coalesce(sum(n), 0) AS n", f"{double(model.mu)} AS effect")
    term_sources = {
        "mean": (mean, F.lit("all")),
        "item": (item, F.col("item_id")),
        "user": (user, F.col("user_id")),
        "day": (day, day_to_date(F.col("day"))),
    }
    default_cols = [F.expr("double(NULL) AS se"), F.expr("true AS is_kept")]
    terms = {
        term: df.select(
            key.cast("string").alias("term_key"), "n", "effect", *default_cols
        )
        for term, (df, key) in term_sources.items()
    }
    label_effects = genres.withColumnRenamed("genres", "term_key").withColumn(
        "is_kept", model.keeps_label()
    )
    return union_with_labels("term", terms | {"genres": label_effects})
