"""As-of (point-in-time) joins and running totals without a range join.

Both tables have a ``ts`` in whole seconds: the lookup time for *probes*, and the time of availability for *facts*.
The two are unioned and sorted per key, and a running window aggregates the facts preceding each probe. Hot keys and
unkeyed tables are partitioned into time slices instead. Each slice starts with the aggregate of all earlier slices
and has at most two rows per second, so task size does not depend on the key's row count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.calendar import period
from starcast.operators.lookup import lookup
from starcast.operators.skew import find_hot_keys
from starcast.sources.tables import store

SLICE_SECONDS = 2**18

# An aggregate function that ignores nulls and gives the same result when applied to its own partial aggregates.
Aggregator = Callable[[str], Column]


def totals_as_of(
    probes: DataFrame, facts: DataFrame, key: Sequence[str], inclusive: bool = False
) -> DataFrame:
    """Add to each probe the sum of each value column over the facts with the same key and an earlier ``ts``.

    The sums are null if no facts match. A null key or ``ts`` never matches. Both inputs are read more than
    once, so they should be scans or stored tables.

    Args:
        key: The join key columns; empty for totals over all facts.
        inclusive: Whether to include facts with the same ``ts`` as the probe.
    """
    return _aggregate_as_of(probes, facts, list(key), F.sum, inclusive)


def join_as_of(
    probes: DataFrame, facts: DataFrame, key: Sequence[str], inclusive: bool = False
) -> DataFrame:
    """Join each probe to the most recent earlier fact with the same key, as a ``latest`` struct (null if none).

    The struct holds ``ts`` followed by the other non-key columns, whose greatest values break ties.
    Otherwise this behaves like :func:`totals_as_of`.
    """
    latest = F.struct("ts", *_value_columns(facts, key)).alias("latest")
    return _aggregate_as_of(
        probes, facts.select(*key, "ts", latest), list(key), F.max, inclusive
    )


def _aggregate_as_of(
    probes: DataFrame,
    facts: DataFrame,
    key: list[str],
    fold: Aggregator,
    inclusive: bool,
) -> DataFrame:
    if conflicting_columns := set(probes.columns) & set(_value_columns(facts, key)):
        raise ValueError(
            f"The probes have the columns {sorted(conflicting_columns)} already"
        )
    facts = facts.dropna(subset=[*key, "ts"])
    if not key:
        return _aggregate_by_time_slice(probes, facts, key, fold, inclusive)
    hot_keys = find_hot_keys(facts.select(*key).union(probes.select(*key)), tuple(key))
    if hot_keys is None:
        return _along_timelines(probes, facts, key, fold, inclusive)
    (hot_probes, probes), (hot_facts, facts) = hot_keys.divide(probes), hot_keys.divide(
        facts
    )
    hot_results = _aggregate_by_time_slice(hot_probes, hot_facts, key, fold, inclusive)
    return _along_timelines(probes, facts, key, fold, inclusive).unionByName(
        hot_results
    )


def _along_timelines(
    probes: DataFrame,
    facts: DataFrame,
    key: list[str],
    fold: Aggregator,
    inclusive: bool,
) -> DataFrame:
    """Compute as-of aggregates with a running window, processing each key in a single task.

    Facts with a null ``ts`` sort before all probes with a non-null ``ts``.
    """
    is_probe = F.isnotnull("_probe")
    ordered_window = Window.partitionBy(*key).orderBy(
        "ts", is_probe if inclusive else ~is_probe
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timeline = probes.select(*key, "ts", F.struct("*").alias("_probe")).unionByName(
        facts, allowMissingColumns=True
    )
    aggregated = timeline.select(
        "_probe",
        *[
            fold(name).over(running_window).alias(name)
            for name in _value_columns(facts, key)
        ],
    )
    return aggregated.where(is_probe).select("_probe.*", *_value_columns(facts, key))


def _aggregate_by_time_slice(
    probes: DataFrame,
    facts: DataFrame,
    key: list[str],
    fold: Aggregator,
    inclusive: bool,
) -> DataFrame:
    value_columns = _value_columns(facts, key)
    slice_key = [*key, "_slice"]
    agg_exprs = [fold(name).alias(name) for name in value_columns]
    facts = facts.withColumn("_slice", period("ts", SLICE_SECONDS))
    probe_times = store(
        probes.select(*key, "ts")
        .dropna()
        .distinct()
        .withColumn("_slice", period("ts", SLICE_SECONDS))
    ).df

    # Aggregate the earlier slices with a small as-of lookup, using the slice number as the timestamp.
    slice_columns = [*key, F.col("_slice").alias("ts")]
    per_slice = facts.groupBy(*slice_columns).agg(*agg_exprs)
    prior_aggs = _along_timelines(
        probe_times.select(*slice_columns).distinct(),
        per_slice,
        key,
        fold,
        inclusive=False,
    )
    initial_values = store(prior_aggs.withColumnRenamed("ts", "_slice"), slice_key)

    per_second = (
        lookup(facts, initial_values.select(), how="semi")
        .groupBy(*slice_key, "ts")
        .agg(*agg_exprs)
    )
    slice_facts = per_second.unionByName(initial_values.df, allowMissingColumns=True)
    results = store(
        _along_timelines(probe_times, slice_facts, slice_key, fold, inclusive).drop(
            "_slice"
        ),
        [*key, "ts"],
    )
    return lookup(probes, results).select(*probes.columns, *value_columns)


def _value_columns(facts: DataFrame, key: Sequence[str]) -> list[str]:
    return [name for name in facts.columns if name not in (*key, "ts")]
