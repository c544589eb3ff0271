"""Convert a stream of versioned rows to a changelog, keeping each key's current row in Spark's state store."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starcast.functions.arrays import run_offsets

_NUMPY_TYPES = {"int": "<i4", "bigint": "<i8", "float": "<f4", "double": "<f8"}


def build_max_row_changelog(
    stream: DataFrame, key: Sequence[str], n_groups: int
) -> DataFrame:
    """Track the maximum row per key, in lexicographic order, and emit a changelog of those rows.

    A new maximum is emitted with ``sign`` 1 and the row it replaces is retracted with -1, so a signed sum over the
    changelog equals a sum over the current rows. Stale rows and duplicates are ignored, however late they arrive.

    Args:
        stream: A streaming DataFrame with only non-null numeric columns.
        key: The columns that identify an entity across versions.
        n_groups: The number of state groups to hash keys into, because Spark makes one Python call per group
            that a batch touches. It must not change for the lifetime of the checkpoint.
    """
    sort_columns = [*key, *[name for name in stream.columns if name not in key]]
    dtype = np.dtype(
        [(name, _NUMPY_TYPES[spark_type]) for name, spark_type in stream.dtypes]
    )

    def to_records(batch: pa.RecordBatch | pd.DataFrame) -> np.ndarray:
        return np.asarray(
            np.rec.fromarrays([np.asarray(batch[name]) for name in dtype.names], dtype),
            dtype,
        )

    def argmax_by_key(rows: np.ndarray) -> np.ndarray:
        """Return the index of each key's maximum row, breaking ties by last occurrence."""
        sort_indices = np.lexsort([rows[name] for name in reversed(sort_columns)])
        return sort_indices[
            run_offsets(*[rows[name][sort_indices] for name in key])[1:] - 1
        ]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(argmax_by_key(to_records(batch)))

    def update_state(
        _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        new_rows = np.empty(0, dtype)
        for frame in frames:
            new_rows = np.concatenate([new_rows, to_records(frame)])
            new_rows = new_rows[argmax_by_key(new_rows)]
        rows = np.concatenate(
            [new_rows, np.frombuffer(state.get[0] if state.exists else b"", dtype)]
        )
        max_indices = argmax_by_key(rows)
        sign = np.bincount(max_indices, minlength=len(rows)) - (
            np.arange(len(rows)) >= len(new_rows)
        )
        if sign.any():
            state.update((rows[max_indices].tobytes(),))
            yield pd.DataFrame(
                {name: rows[name][sign != 0] for name in dtype.names}
                | {"sign": sign[sign != 0]}
            )

    # Pre-aggregate before the shuffle so that a hot key's versions cannot overload a single task.
    reduced_df = stream.mapInArrow(pre_aggregate, stream.schema)
    grouped = reduced_df.withColumn(
        "_group", F.pmod(F.xxhash64(*key), F.lit(n_groups))
    ).groupBy("_group")
    output_schema = f"{stream.schema.toDDL()}, sign bigint"
    return grouped.applyInPandasWithState(
        update_state,
        output_schema,
        "rows binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
