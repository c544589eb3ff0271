"""Retrain the movie and user bias model from the feed, promoting a version only if it improves RMSE."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.calendar import utc_month
from starcast.functions.statistics import rmse
from starcast.models.bias import BiasModel, fit_bias
from starcast.operators.reports import constant_rows
from starcast.sources.incremental import IncrementalTable
from starcast.sources.inputs import read_valid_events, read_valid_ratings
from starcast.sources.model_folder import has_model
from starcast.sources.tables import store
from starcast.sources.workspace import resolve_output_folder, scratch_scope

MIN_IMPROVEMENT = 0.005

_RATING_COLUMNS = ("user_id", "item_id", "rating")
_DECISION_SCHEMA = (
    "version int, test_month date, n_fit bigint, n_scored bigint, live_version int, "
    "candidate_rmse double, live_rmse double, is_promoted boolean"
)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_improvement: float = MIN_IMPROVEMENT,
) -> DataFrame:
    """Train a candidate for each month of the feed, and promote it if it beats the live model on that month.

    Version 0 is trained on the development file only; later versions add the months before their test month.
    Writes all ``versions`` and the ``decisions`` table, and returns the latter. Decisions are never re-evaluated,
    so run this only once a month is complete. :func:`load_live_model` loads the live version.
    """
    folder = resolve_output_folder(spark, out_dir, "retrain_and_promote")
    decisions = _decisions_table(spark, folder)
    ratings = read_valid_ratings(spark, data_dir).select(*_RATING_COLUMNS)
    if not has_model(spark, f"{folder}/versions/0"):
        fit_bias(ratings, through="user").save(f"{folder}/versions/0")
    arrival_month = utc_month(F.unix_seconds("received_at")).alias("month")
    events = store(
        read_valid_events(spark, data_dir)
        .select(*_RATING_COLUMNS, arrival_month)
        .sortWithinPartitions("month")
    ).df
    months = sorted(month for (month,) in events.select("month").distinct().collect())

    for version, month in list(enumerate(months))[len(decisions.batches()) + 1 :]:
        with scratch_scope(spark):
            train_df = ratings.union(
                events.where(F.col("month") < month).select(*_RATING_COLUMNS)
            )
            test_df = events.where(F.col("month") == month)
            models = fit_bias(train_df, through="user").save(
                f"{folder}/versions/{version}"
            ), load_live_model(spark, folder)
            candidate_rmse, live_rmse = (
                model.score(test_df).agg(rmse()).first()[0] for model in models
            )
            is_promoted = (
                live_rmse is None
                or candidate_rmse is not None
                and live_rmse - candidate_rmse > min_improvement
            )
            decision = (
                version,
                month,
                train_df.count(),
                test_df.count(),
                _get_live_version(decisions),
                candidate_rmse,
                live_rmse,
                is_promoted,
            )
            decisions.merge(
                f"version-{version}", constant_rows(spark, [decision], _DECISION_SCHEMA)
            )
    return decisions.read()


def load_live_model(spark: SparkSession, folder: str) -> BiasModel:
    """Load the latest promoted version. A decision is recorded only after its model is fully saved."""
    return BiasModel.load(
        spark, f"{folder}/versions/{_get_live_version(_decisions_table(spark, folder))}"
    )


def _decisions_table(spark: SparkSession, folder: str) -> IncrementalTable:
    return IncrementalTable(spark, f"{folder}/decisions", _DECISION_SCHEMA)


def _get_live_version(decisions: IncrementalTable) -> int:
    return decisions.read().where("is_promoted").agg(F.max("version")).first()[0] or 0
