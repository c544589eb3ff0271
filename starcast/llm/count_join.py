"""Join hashed keys, such as document n-grams, to their corpus-wide counts.

1. Pack rows into size-bounded blocks and materialize them, so that retries see the same blocks.
2. Explode each block into one row per distinct key, with block-local counts.
3. Partition those rows by key, aggregate them into the count table, and join them back to it.
4. Cogroup each block with the counts of keys it shares with other blocks. For other keys, local counts are the totals.

Pre-aggregating to one row per key per block avoids hot keys and keeps the cost per key constant at any scale.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.arrays import (
    list_sums,
    slices_by_size,
    run_offsets,
    stable_argsort,
)
from starcast.llm.words import release_unused_memory
from starcast.operators.reports import union_all
from starcast.session import short_lived_shuffles, get_shuffle_partitions
from starcast.sources.tables import Table, store, materialize_result

# Approximate number of keys a Python worker holds in memory at once.
KEYS_PER_GROUP = 800_000
# Use a shuffle hash join up to this many rows per partition. Above that, use a sort-merge join, which can spill.
MAX_HASHED_KEYS = 2_000_000

KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
BlockFinalizer = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


@dataclass(frozen=True)
class CountSpec:
    """Defines which keys to count and how to build the output from their totals.

    Attributes:
        keys_of: Returns a block's keys as deterministic, uniformly distributed unsigned 64-bit hashes, and a
            matrix of increments with one row per key and one column per counter.
        finish: Builds a block's output from its rows and a matrix of totals with the same shape as the increments.
        schema: The output schema of ``finish``.
        n_counters: The number of counters per key.
        passes: The number of hash ranges to split the keys into. Each range rescans the blocks, but
            only one range's shuffle data is on disk at a time.
    """

    keys_of: KeyExtractor
    finish: BlockFinalizer
    schema: str
    n_counters: int = 1
    passes: int = 1


def exchange_rows(blocks: Table, counting: CountSpec) -> DataFrame:
    """Count and join keys by shuffling them as individual rows, and return the output of all blocks."""
    counter_cols = [f"n_{i}" for i in range(counting.n_counters)]
    exploded_schema = ", ".join(
        [
            "key bigint, block bigint, place int",
            *[f"{name} bigint" for name in counter_cols],
        ]
    )
    n_partitions = get_shuffle_partitions(blocks.df.sparkSession) * counting.passes
    join_hint = (
        "shuffle_hash"
        if (blocks.metrics["n_keys"] or 0) <= MAX_HASHED_KEYS * n_partitions
        else "merge"
    )

    def compute_external_counts(hash_range: int) -> DataFrame:
        keys_df = blocks.df.mapInArrow(
            partial(_explode_block_keys, counting, hash_range), exploded_schema
        ).repartition("key")
        # Reference every column on both sides of the join so that Spark reuses a single shuffle exchange.
        agg_exprs = F.expr("count(block, place) AS n_blocks"), *[
            F.sum(name).alias(f"all_{name}") for name in counter_cols
        ]
        totals_df = keys_df.groupBy("key").agg(*agg_exprs).where("n_blocks > 1")
        joined_df = keys_df.join(totals_df.hint(join_hint), "key")
        return store(
            joined_df.selectExpr(
                "block",
                "place",
                *[f"all_{name} - {name} AS {name}" for name in counter_cols],
            )
        ).df

    def finalize_block(block: pa.Table, external_counts: pa.Table) -> pa.Table:
        batch = unpack_block(block["rows"][0])
        result = counting.finish(
            batch,
            _compute_totals(
                *counting.keys_of(batch),
                external_counts["place"],
                external_counts.select(counter_cols),
            ),
        )
        release_unused_memory()
        return pa.Table.from_batches([result])

    external_counts_df = union_all(map(compute_external_counts, range(counting.passes)))
    return (
        blocks.df.groupBy("block")
        .cogroup(external_counts_df.groupBy("block"))
        .applyInArrow(finalize_block, counting.schema)
    )


def join_counts(
    rows: DataFrame,
    n_keys: Column,
    counting: CountSpec,
    exchange: Callable[..., DataFrame] = exchange_rows,
) -> Table:
    """Count keys across all ``rows`` and finalize each block of rows with the totals for its keys.

    ``n_keys`` estimates the number of keys per row. Like ``exchange``, it affects execution but not the result.
    """

    def build_result() -> DataFrame:
        packed_df = rows.withColumn("_n_keys", n_keys + 1).mapInArrow(
            _pack_blocks, "n_keys bigint, rows binary"
        )
        blocks = store(
            packed_df.withColumn("block", F.monotonically_increasing_id()),
            n_keys=F.sum("n_keys"),
        )
        return exchange(blocks, counting)

    with short_lived_shuffles(rows.sparkSession):
        return materialize_result(rows.sparkSession, build_result)


def unpack_block(rows: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a stored block into a record batch."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(rows.as_py(), options=options).read_next_batch()


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        n_keys = np.asarray(batch["_n_keys"])
        rows = batch.drop_columns("_n_keys")
        for block_slice in slices_by_size(n_keys, KEYS_PER_GROUP):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write_batch(rows[block_slice])
            yield pa.record_batch(
                {
                    "n_keys": [n_keys[block_slice].sum()],
                    "rows": [sink.getvalue().to_pybytes()],
                }
            )


def _explode_block_keys(
    counting: CountSpec, hash_range: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per block and distinct key in the hash range. ``place`` is the index of its first occurrence."""
    for batch in batches:
        for block_id, rows in zip(
            batch["block"].to_pylist(), batch["rows"], strict=True
        ):
            keys, counts = counting.keys_of(unpack_block(rows))
            in_range_indices = np.flatnonzero(
                (keys >> 32) * counting.passes >> 32 == hash_range
            )
            sorted_indices = in_range_indices[stable_argsort(keys[in_range_indices])]
            group_offsets = run_offsets(keys[sorted_indices])
            first_indices, local_counts = sorted_indices[group_offsets[:-1]].astype(
                np.int32
            ), list_sums(counts[sorted_indices].astype(np.int64), group_offsets)
            columns = {
                "key": keys[first_indices].view(np.int64),
                "block": np.full(len(first_indices), block_id),
                "place": first_indices,
            }
            yield pa.record_batch(
                columns
                | {f"n_{i}": values.copy() for i, values in enumerate(local_counts.T)}
            )
    release_unused_memory()


def _compute_totals(
    keys: np.ndarray,
    counts: np.ndarray,
    first_indices: pa.ChunkedArray,
    external_counts: pa.Table,
) -> np.ndarray:
    """Sum block-local counts and counts from other blocks, returning the totals for each key in input order."""
    totals = counts.astype(np.int64)
    totals[np.asarray(first_indices)] += np.column_stack(external_counts.columns)
    order = stable_argsort(keys)
    group_offsets = run_offsets(keys[order])
    totals[order] = np.repeat(
        list_sums(totals[order], group_offsets), np.diff(group_offsets), axis=0
    )
    return totals
