"""Ranks and running totals that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.reports import constant_rows
from starcast.sources.tables import Table, store

# Number of slices per star used to partition running totals over the rating scale.
_SLICES_PER_STAR = 1024


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their one-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so no task receives a large group in full.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", rank).where(f"place <= {k}")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> Table:
    """Assign consecutive zero-based row numbers in the total order defined by ``order_by``.

    Each range partition is sorted and numbered independently, then offset by the row count of the
    preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_range": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    materialized = store(sorted_df.withColumns(id_columns), last_range=F.max("_range"))
    if not materialized.metrics["last_range"]:
        return replace(materialized, df=materialized.df.drop("_range"))

    # Safe to collect: there is one row per shuffle partition, regardless of input size.
    range_stats = sorted(
        materialized.df.groupBy("_range").agg(F.count("*"), F.min(output_col)).collect()
    )
    ends = accumulate(n for _, n, _ in range_stats)
    offsets = [
        (range_id, end - n - min_id)
        for (range_id, n, min_id), end in zip(range_stats, ends, strict=True)
    ]
    offsets_df = constant_rows(df.sparkSession, offsets, "_range int, _shift bigint")
    joined = materialized.df.join(F.broadcast(offsets_df), "_range")
    numbered = joined.withColumn(output_col, F.expr(f"{output_col} + _shift")).drop(
        "_range", "_shift"
    )
    return replace(materialized, df=numbered)


def accumulate_by_rating(counts: DataFrame, group_col: str) -> DataFrame:
    """Add the running total ``n_so_far`` and group total ``n_total`` to counts ``n`` per group and rating.

    Ratings are not limited to half stars, so a group may have any number of rows. Running totals are
    computed within narrow rating slices, and only the few thousand slice totals are summed across the group.
    """
    sliced = counts.withColumn("_slice", F.floor(F.col("rating") * _SLICES_PER_STAR))
    slice_offsets = (
        sliced.groupBy(group_col, "_slice")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            group_col,
            "_slice",
            f"sum(n) OVER (PARTITION BY {group_col} ORDER BY _slice) - n AS _before",
            f"sum(n) OVER (PARTITION BY {group_col}) AS n_total",
        )
    )
    running_total = f"_before + sum(n) OVER (PARTITION BY {group_col}, _slice ORDER BY rating) AS n_so_far"
    return sliced.join(slice_offsets, [group_col, "_slice"]).selectExpr(
        *counts.columns, running_total, "n_total"
    )
