"""Many-to-one joins that handle skewed join keys."""

import re
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.skew import HotKeys, find_hot_keys
from starcast.session import get_shuffle_partitions
from starcast.sources.tables import Table, measure_table, store

# Spark applies its broadcast threshold to compressed file sizes, while tables are measured uncompressed.
_COMPRESSION_RATIO = 4


def lookup(rows: DataFrame, *tables: Table, how: str = "left") -> DataFrame:
    """Join each table to ``rows`` on the table's key.

    A table is broadcast if its measured size allows it. Otherwise it is shuffle-joined, with hot
    keys salted across tasks. Detecting hot keys takes an extra pass over ``rows``, so it should
    be a scan or a materialized table.

    Args:
        rows: The many side of the join.
        tables: The lookup tables, each unique on its key.
        how: ``left``, ``inner``, ``semi`` or ``anti``.
    """
    joined = rows
    # Join broadcast tables last to avoid shuffling their columns.
    for table in sorted(tables, key=fits_broadcast):
        if fits_broadcast(table):
            joined = joined.join(F.broadcast(table.df), list(table.key), how)
        else:
            joined = _shuffle_join(joined, table, find_hot_keys(rows, table.key), how)
    return joined


def select_broadcast_subset(table: Table, usage_col: str) -> Table | None:
    """Return the top rows by positive ``usage_col`` that fit in a broadcast, or None if there are none."""
    log_bucket = F.floor(F.log2(usage_col) * 4)
    subset, n_rows = None, 0
    for bucket, count in sorted(
        table.df.where(F.col(usage_col) > 0).groupBy(log_bucket).count().collect(),
        reverse=True,
    ):
        n_rows += count
        n_bytes = table.n_bytes * n_rows // table.n_rows
        if n_bytes <= _hash_table_limit(table):
            subset = replace(
                table.where(log_bucket >= bucket), n_rows=n_rows, n_bytes=n_bytes
            )
    return subset


def filter_keys(table: Table, condition: Column | str) -> Table:
    """Return the keys of rows matching ``condition``, remeasured in case they now fit in a broadcast."""
    matching_keys = table.where(condition).select()
    return (
        matching_keys
        if fits_broadcast(matching_keys)
        else measure_table(matching_keys.df, matching_keys.key)
    )


def prune_to_batch_keys(table: Table, rows: DataFrame) -> Table:
    """Filter a large table to the keys of a small batch, so that it is scanned rather than shuffled."""
    if fits_broadcast(table):
        return table
    batch_keys = store(rows.select(*table.key).distinct(), table.key)
    return store(lookup(table.df, batch_keys, how="semi"), table.key)


def fits_broadcast(table: Table) -> bool:
    """Whether a table's uncompressed size is within four times ``spark.sql.autoBroadcastJoinThreshold``."""
    return table.n_bytes <= _hash_table_limit(table)


def _hash_table_limit(table: Table) -> int:
    threshold = table.df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    size, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return (
        _COMPRESSION_RATIO
        * int(size)
        * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
    )


def _shuffle_join(
    rows: DataFrame, table: Table, hot: HotKeys | None, how: str
) -> DataFrame:
    # A shuffle hash join avoids sorting the rows, but only a sort-merge join can spill to disk.
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    strategy = (
        "shuffle_hash"
        if table.n_bytes <= n_partitions * _hash_table_limit(table)
        else "merge"
    )
    if hot is None:
        return rows.join(table.df.hint(strategy), list(table.key), how)
    replicated_df = hot.copy(table.df).hint(strategy)
    return hot.salt(rows).join(replicated_df, [*table.key, "_salt"], how).drop("_salt")
