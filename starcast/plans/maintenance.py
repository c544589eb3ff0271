"""Incremental maintenance of stored tables from the rating feed.

Each job does an initial load from the development file, then applies the feed in batches. A rerun
with the same ``out_dir`` processes only new events.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.calendar import utc_month
from starcast.functions.statistics import double
from starcast.operators.lookup import lookup
from starcast.operators.reports import constant_rows
from starcast.operators.selection import USER_ITEM_KEY
from starcast.operators.skew import find_hot_keys
from starcast.session import estimate_sort_partitions
from starcast.settings import SHRINKAGE
from starcast.sources.incremental import IncrementalTable, sum_by_key
from starcast.sources.inputs import (
    get_schema_ddl,
    read_valid_events,
    read_valid_ratings,
)
from starcast.sources.tables import publish, store
from starcast.sources.workspace import resolve_output_folder

_FILE_BATCH = "ratings"


@dataclass(frozen=True)
class FeedBatch:
    """Feed events that arrived in the same UTC month and were first ingested by the same run."""

    name: str
    month: date
    events: DataFrame


def merge_rating_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into ``current_ratings``, which holds the latest rating per user and movie.

    The latest ``ts`` wins regardless of arrival order. Ties prefer feed events over file rows, then
    the highest id. ``status`` indicates whether the feed inserted a pair, updated it or left it unchanged.
    """
    folder = resolve_output_folder(spark, out_dir, "merge_rating_feed")
    table = IncrementalTable(
        spark,
        f"{folder}/current_ratings",
        "user_id bigint, item_id bigint, ts bigint, is_event boolean, version_id bigint, "
        "rating double, is_in_file boolean",
        _deduplicate_versions,
    )

    def build_versions(rows: DataFrame, id_column: str, is_event: bool) -> DataFrame:
        version_exprs = [f"{is_event} AS is_event", f"{id_column} AS version_id"]
        versions = rows.selectExpr(
            *USER_ITEM_KEY,
            "ts",
            *version_exprs,
            "rating",
            f"{not is_event} AS is_in_file",
        )
        return (
            _get_latest_versions(versions)
            if is_event
            else _deduplicate_versions(versions)
        )

    table.merge(
        _FILE_BATCH,
        build_versions(read_valid_ratings(spark, data_dir), "row_id", is_event=False),
    )
    for batch in pending_batches(read_valid_events(spark, data_dir), table, folder):
        table.merge(batch.name, build_versions(batch.events, "event_id", is_event=True))
    status_expr = "CASE WHEN NOT is_in_file THEN 'inserted' WHEN is_event THEN 'updated' ELSE 'kept' END"
    return table.read().selectExpr(
        *USER_ITEM_KEY, "rating", "ts", f"{status_expr} AS status"
    )


def refresh_item_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = SHRINKAGE,
) -> DataFrame:
    """Refresh the global mean and movie effects from each movie's stored rating count and sum.

    Maintains ``movie_sums`` by arrival month and derives two tables from it alone: the final ``effects``
    of all movies, and ``history``, a month-end snapshot of the movies rated in each month. Returns
    ``history``. Events ingested by a later run restate their own month and all subsequent months.
    """
    folder = resolve_output_folder(spark, out_dir, "refresh_item_effects")
    key = ["batch_month", "item_id"]
    schema = "batch_month date, item_id bigint, n bigint, total double"
    state = IncrementalTable(spark, f"{folder}/movie_sums", schema, sum_by_key(*key))

    def aggregate_batch(rows: DataFrame, month: date | None) -> DataFrame:
        return _count_and_sum(rows, "item_id").withColumn(
            "batch_month", F.lit(month).cast("date")
        )

    state.merge(_FILE_BATCH, aggregate_batch(read_valid_ratings(spark, data_dir), None))
    for batch in pending_batches(read_valid_events(spark, data_dir), state, folder):
        state.merge(batch.name, aggregate_batch(batch.events, batch.month))

    sums = store(state.read(), mu=F.expr("sum(total) / sum(n)"))
    effect_expr = f"(total - n * mu) / (n + {double(lam)}) AS effect"
    item_totals = sum_by_key("item_id")(sums.df.drop("batch_month")).withColumn(
        "mu", F.expr(double(sums.metrics["mu"]))
    )
    publish(
        item_totals.selectExpr("item_id", "n", "mu", effect_expr), f"{folder}/effects"
    )

    # The number of months bounds both the collect and each movie's window. The file's sums have a null month and sort first.
    running_means, n, total = [], 0, 0.0
    for row in (
        sum_by_key("batch_month")(sums.df.drop("item_id"))
        .orderBy("batch_month")
        .collect()
    ):
        n, total = n + row.n, total + row.total
        running_means.append((row.batch_month, total / n))
    means_by_month = store(
        constant_rows(spark, running_means, "batch_month date, mu double"),
        "batch_month",
    )
    running_sums = [
        f"sum({name}) OVER (PARTITION BY item_id ORDER BY batch_month) AS {name}"
        for name in ("n", "total")
    ]
    history = lookup(
        sums.df.selectExpr(*key, "n AS n_added", *running_sums),
        means_by_month,
        how="inner",
    )
    return publish(
        history.selectExpr(*key, "n_added", "n", "mu", effect_expr), f"{folder}/history"
    )


def backfill_monthly_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill ``monthly_summary`` for every month with ratings in the feed, however late they arrive.

    Returns each month's count and mean before and after applying the feed.
    """
    folder = resolve_output_folder(spark, out_dir, "backfill_monthly_summary")
    table = IncrementalTable(
        spark,
        f"{folder}/monthly_summary",
        "month_start date, n bigint, total double, file_n bigint, file_total double",
        sum_by_key("month_start"),
    )

    def aggregate_by_month(rows: DataFrame) -> DataFrame:
        return _count_and_sum(
            rows.withColumn("month_start", utc_month("ts")), "month_start"
        )

    file_totals = aggregate_by_month(read_valid_ratings(spark, data_dir))
    table.merge(
        _FILE_BATCH, file_totals.selectExpr("*", "n AS file_n", "total AS file_total")
    )
    for batch in pending_batches(read_valid_events(spark, data_dir), table, folder):
        table.merge(
            batch.name,
            aggregate_by_month(batch.events).selectExpr(
                "*", "0L AS file_n", "0D AS file_total"
            ),
        )
    return table.read().selectExpr(
        "month_start",
        "file_n AS n_before",
        "try_divide(file_total, file_n) AS mean_before",
        "n AS n_after",
        "total / n AS mean_after",
        "CASE file_n WHEN 0 THEN 'new' WHEN n THEN 'unchanged' ELSE 'restated' END AS status",
    )


def pending_batches(
    events: DataFrame, table: IncrementalTable, folder: str
) -> list[FeedBatch]:
    """Return the feed batches not yet applied to ``table``, oldest first.

    New events are first appended to ``feed_journal``, which permanently assigns them to a batch.
    Each event is therefore applied exactly once, even with duplicate, late or out-of-order delivery,
    or after an interrupted run.
    """
    journal = IncrementalTable(
        events.sparkSession,
        f"{folder}/feed_journal",
        f"{get_schema_ddl('rating_feed')}, run int, batch_month date",
    )
    run_id = len(journal.batches())
    new_events = events.join(journal.read(), "event_id", "anti") if run_id else events
    arrival_month = utc_month(F.unix_seconds("received_at"))
    new_entries = new_events.withColumns(
        {"run": F.lit(run_id), "batch_month": arrival_month}
    )
    # Cluster by month so that reading one batch can skip the rest of the journal.
    journal.merge(
        f"run-{run_id}",
        new_entries.hint("rebalance", "batch_month").sortWithinPartitions(
            "batch_month"
        ),
    )

    journal_df = journal.read()
    applied_batches = table.batches()
    batches = [
        FeedBatch(
            f"run-{run}-{month}",
            month,
            journal_df.where(f"run = {run} AND batch_month = '{month}'"),
        )
        for run, month in sorted(
            journal_df.select("run", "batch_month").distinct().collect()
        )
    ]
    return [batch for batch in batches if batch.name not in applied_batches]


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Apply :func:`_get_latest_versions` to a full table, handling skewed keys.

    The aggregation is sort-based and duplicate keys are rare, so rows are first repartitioned, with the
    partition count sized to the row count. Only hot keys are aggregated map-side before the shuffle.
    """
    num_partitions = estimate_sort_partitions(versions.sparkSession, versions.count())
    hot_keys = find_hot_keys(versions, tuple(USER_ITEM_KEY))
    if hot_keys is None:
        return _get_latest_versions(
            versions.repartition(num_partitions, *USER_ITEM_KEY)
        )
    hot_df, remaining_df = hot_keys.divide(versions)
    return _get_latest_versions(
        remaining_df.repartition(num_partitions, *USER_ITEM_KEY)
    ).union(_get_latest_versions(hot_df))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_version = F.max(F.struct("ts", "is_event", "version_id", "rating")).alias(
        "winner"
    )
    latest_df = versions.groupBy(*USER_ITEM_KEY).agg(
        latest_version, F.bool_or("is_in_file").alias("is_in_file")
    )
    return latest_df.select(*USER_ITEM_KEY, "winner.*", "is_in_file")


def _count_and_sum(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
