"""Per-key aggregates computed in the partition that uses them, instead of being stored and joined back.

Joining two large tables in sequence shuffles the rows twice, the second time with the first table's columns. Here
the rows are partitioned into *blocks* by key once, before any join widens them. Each lookup row is replicated once
to every block that needs it, and a key's total is computed and used within its block, so it is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.lookup import fits_broadcast, lookup, prune_to_batch_keys
from starcast.operators.reports import union_all
from starcast.operators.skew import HotKeys, find_hot_keys
from starcast.sources.tables import Table, store

# Approximate per-block limits on fact rows and aggregated values. More blocks mean more replication.
FACTS_PER_BLOCK = 2_500_000
VALUES_PER_BLOCK = 6_000_000
# Use a shuffle hash join up to this lookup size per block. Above it, use a sort-merge join, which can spill.
MAX_HASHED_BYTES = 160_000_000

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class BlockTotals:
    """An aggregate per ``key`` over ``facts`` joined with ``partners``.

    Attributes:
        facts: The rows to aggregate. They are re-read on each use, so they should be a scan or a stored table.
        key: The grouping column.
        partners: A lookup table joined to the facts before aggregation.
        total: A function that groups the joined rows by the given columns and returns those columns followed by
            one aggregate column.
        n_blocks: The number of partitions the keys are distributed across.
    """

    facts: DataFrame
    key: str
    partners: Table
    total: Callable[[DataFrame, list[str]], DataFrame]
    n_blocks: int

    def attach(self, rows: DataFrame, *tables: Table) -> DataFrame:
        """Left join ``tables`` to ``rows`` and add each key's total, or null if the key has no facts."""
        inputs = [rows] if rows is self.facts else [rows, self.facts]
        hot_keys = find_hot_keys(
            union_all(df.select(self.key) for df in inputs), (self.key,)
        )
        blocked_dfs = [self._seated(df, hot_keys) for df in inputs]
        # Rows and facts share the same replicated partners table, so Spark shuffles it only once.
        join_partners = self._joiner(self.partners, blocked_dfs)
        totals = self.total(
            join_partners(self._dealt(blocked_dfs[-1])), [self.key, _BLOCK_COLUMN]
        )
        joined = self._dealt(blocked_dfs[0])
        for table in tables:
            joined = (
                join_partners
                if table is self.partners
                else self._joiner(table, blocked_dfs[:1])
            )(joined)
        joined = joined.join(
            totals.hint("shuffle_hash"), [self.key, _BLOCK_COLUMN], "left"
        ).drop(_BLOCK_COLUMN)
        if hot_keys is None:
            return joined
        total_col = totals.columns[-1]
        hot_totals = F.broadcast(self._of_hot_keys(hot_keys).toDF(self.key, "_whole"))
        return (
            joined.join(hot_totals, self.key, "left")
            .withColumn(total_col, F.coalesce("_whole", total_col))
            .drop("_whole")
        )

    @property
    def df(self) -> DataFrame:
        """A DataFrame with the total for each key."""
        hot_keys = find_hot_keys(self.facts, (self.key,))
        blocked_df = self._seated(self.facts, hot_keys)
        totals = self.total(
            self._joiner(self.partners, [blocked_df])(self._dealt(blocked_df)),
            [self.key, _BLOCK_COLUMN],
        ).drop(_BLOCK_COLUMN)
        return (
            hot_keys.divide(totals)[1].unionByName(self._of_hot_keys(hot_keys))
            if hot_keys
            else totals
        )

    def _seated(self, rows: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
        """Assign a block id to each row, salting hot keys across several blocks."""
        salted = hot_keys.salt(rows) if hot_keys else rows.withColumn("_salt", F.lit(0))
        key = F.col(self.key).cast(self.facts.schema[self.key].dataType)
        return salted.withColumn(
            _BLOCK_COLUMN, F.pmod(F.xxhash64(key, "_salt"), self.n_blocks).cast("int")
        ).drop("_salt")

    def _dealt(self, blocked_df: DataFrame) -> DataFrame:
        return blocked_df.repartitionById(self.n_blocks, _BLOCK_COLUMN)

    def _joiner(
        self, table: Table, blocked_dfs: list[DataFrame]
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that left joins ``table`` to any of ``blocked_dfs``, preserving the block partitioning."""
        join_key = list(table.key)
        if fits_broadcast(table):
            return lambda df: df.join(F.broadcast(table.df), join_key, "left")
        block_keys = store(
            union_all(
                df.select(*join_key, _BLOCK_COLUMN) for df in blocked_dfs
            ).distinct()
        )
        block_bytes = (
            block_keys.n_rows * table.n_bytes / max(table.n_rows, 1) / self.n_blocks
        )
        strategy = "shuffle_hash" if block_bytes <= MAX_HASHED_BYTES else "merge"
        replicated = self._dealt(
            block_keys.df.join(table.df.hint("merge"), join_key)
        ).hint(strategy)
        return lambda df: df.join(replicated, [*join_key, _BLOCK_COLUMN], "left")

    def _of_hot_keys(self, hot_keys: HotKeys) -> DataFrame:
        """Compute the full totals for hot keys, whose facts span multiple blocks."""
        hot_facts = store(hot_keys.divide(self.facts)[0]).df
        return store(
            self.total(
                lookup(hot_facts, prune_to_batch_keys(self.partners, hot_facts)),
                [self.key],
            ),
            self.key,
        ).df


def estimate_block_count(facts: DataFrame, key: str, width: int) -> int:
    """Estimate the block count for totals of ``width`` values per key, rounded up to a multiple of the core count."""
    n_facts, n_keys = facts.agg(F.count("*"), F.approx_count_distinct(key)).first()
    cores = facts.sparkSession.sparkContext.defaultParallelism
    return cores * math.ceil(
        max(n_facts / FACTS_PER_BLOCK, n_keys * width / VALUES_PER_BLOCK, 1) / cores
    )
