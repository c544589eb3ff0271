"""A sparse matrix ``A`` partitioned into row blocks, for repeatedly multiplying vectors by ``A'A``.

The cells are shuffled into blocks once. Each multiplication sends a column's vector once to every block containing
that column, then aggregates the blocks' partial sums. Intermediate per-row results are never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.parcels import pack_arrays, unpack
from starcast.functions.vectors import from_matrix, build_vector
from starcast.operators.lookup import lookup
from starcast.sources.catalog import (
    find_bucket_keys,
    get_max_buckets,
    materialize_copartitioned,
)
from starcast.sources.tables import Table, store

# Use all cores if each block can have the minimum cell count. The average block size never exceeds the maximum.
MIN_BLOCK_CELLS = 100_000
MAX_BLOCK_CELLS = 5_000_000


@dataclass(frozen=True)
class RowBlockMatrix:
    """A matrix partitioned for multiplication. A task processes one block at a time, and rows never span blocks.

    Attributes:
        layouts: The serialized cells of each ``block``, with rows and columns indexed in ascending order.
        routes: A routing table from each column ``key`` to every ``block`` containing it.
        n_tasks: The number of tasks the blocks are distributed across.
    """

    layouts: Table
    routes: Table
    n_tasks: int

    @classmethod
    def of(
        cls, cells: DataFrame, row_key: str, column_key: str, value_col: str
    ) -> RowBlockMatrix:
        """Build a matrix from the cells without nulls. ``cells`` is read three times, so it should be materialized."""

        def pack_block(block: pa.Table) -> pa.Table:
            row_idx, col_idx = (
                pd.factorize(np.asarray(block[name]), sort=True)[0]
                for name in ("row", "key")
            )
            order = np.argsort(row_idx)
            layout = pack_arrays(
                row_idx[order], col_idx[order], np.asarray(block["value"])[order]
            )
            return pa.table({"block": block["block"][:1], "layout": [layout]})

        spark = cells.sparkSession
        valid_df = cells.selectExpr(
            f"{row_key} AS row", f"{column_key} AS key", f"double({value_col}) AS value"
        ).dropna()
        n_cores = spark.sparkContext.defaultParallelism
        n_cells = valid_df.count()
        n_blocks = max(
            min(n_cores, n_cells // MIN_BLOCK_CELLS), n_cells // MAX_BLOCK_CELLS + 1
        )
        if n_blocks > n_cores:
            n_blocks = math.ceil(n_blocks / n_cores) * n_cores
        n_tasks = min(n_blocks, get_max_buckets(spark))
        block_ids = F.lit(find_bucket_keys(spark, n_blocks) if n_blocks > 1 else [0])
        bucketed_df = valid_df.withColumn(
            "block", F.get(block_ids, F.pmod(F.xxhash64("row"), n_blocks).cast("int"))
        )
        blocks = (
            bucketed_df.repartition(n_tasks, "block")
            .groupBy("block")
            .applyInArrow(pack_block, "block int, layout binary")
        )
        layouts = (
            materialize_copartitioned(blocks, "block", n_tasks)
            if n_tasks > 1
            else store(blocks, "block")
        )
        return cls(
            layouts, store(bucketed_df.select("key", "block").distinct()), n_tasks
        )

    def multiply(
        self, vectors: Table, width: int, is_exact: bool = True
    ) -> tuple[Table, np.ndarray]:
        """Compute ``A'A V`` and ``V'A'A V``, where ``vectors`` holds ``V`` as one ``vector`` per column of ``A``.

        If ``is_exact`` is false and there are multiple tasks, values are shuffled in single precision. Sums are
        always accumulated in double precision.
        """
        sql_type, dtype = (
            ("double", np.float64)
            if is_exact or self.n_tasks == 1
            else ("float", np.float32)
        )

        def multiply_block(block: pa.Table) -> pa.Table:
            row_idx, col_idx, values = unpack(block["layout"].drop_null()[0].as_py())
            block_vectors = block.select(["key", "vector"]).drop_null()
            keys = block_vectors["key"].combine_chunks()
            values = values.view(float)
            order = np.argsort(np.asarray(keys))
            sums = np.asarray(
                block_vectors["vector"].combine_chunks().flatten()
            ).reshape(-1, width)[order]
            projection = np.empty((width, row_idx[-1] + 1))
            for j in range(width):
                projection[j] = np.bincount(
                    row_idx, values * sums[:, j].astype(float)[col_idx]
                )
                sums[:, j] = np.bincount(col_idx, values * projection[j][row_idx])
            # Shuffle the Gram matrix with the sums, adding its rounding residuals as extra rows to retain precision.
            gram = projection @ projection.T
            gram_parts = np.concatenate(
                [gram.astype(dtype), (gram - gram.astype(dtype)).astype(dtype)]
            )
            product_data = {"key": keys.take(order), "vector": from_matrix(sums)}
            gram_data = {
                "vector": from_matrix(gram_parts),
                "place": np.tile(np.arange(width, dtype=np.int32), 2),
            }
            return pa.concat_tables(
                [pa.table(product_data), pa.table(gram_data)], promote_options="default"
            )

        (key_col,) = vectors.key
        cast_vectors = vectors.select(
            F.col("vector").cast(f"array<{sql_type}>").alias("vector")
        )
        routed_df = lookup(
            self.routes.df.withColumnRenamed("key", key_col), cast_vectors
        ).withColumnRenamed(key_col, "key")
        if self.n_tasks == 1:
            block_inputs = self.layouts.df.unionByName(routed_df, True).repartition(1)
        else:
            block_inputs = self.layouts.df.unionByName(
                routed_df.repartition(self.n_tasks, "block"), True
            )
        schema = f"key {routed_df.schema['key'].dataType.simpleString()}, vector array<{sql_type}>, place int"
        # Column keys are unique within a block, so map-side aggregation would only widen the values to doubles.
        partial_sums = (
            block_inputs.groupBy("block")
            .applyInArrow(multiply_block, schema)
            .repartition("key", "place")
        )
        vector_sum = build_vector(f"sum(vector[{j}])" for j in range(width)).alias(
            "vector"
        )
        totals = store(
            partial_sums.groupBy(F.col("key").alias(key_col), "place").agg(vector_sum),
            key_col,
        )
        gram = np.zeros((width, width))
        for row in totals.df.where("place IS NOT NULL").collect():
            gram[row.place] = row.vector
        return totals.where("place IS NULL").select("vector"), gram
