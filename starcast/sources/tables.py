"""Parquet tables whose size and metrics are collected on write.

Writing an intermediate result to shared storage truncates its lineage, lets later steps reuse it and
protects it against executor loss. Observing the write provides the size statistics that determine the
join strategy, and any aggregates the caller needs, without an extra Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass, field, replace
from functools import partial
from threading import Thread
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    StringType,
    StructType,
)

from starcast.session import run_concurrently
from starcast.sources.files import TemporaryFolder, replacing
from starcast.sources.workspace import create_scratch_folder, scratch_scope

Key = str | Sequence[str]

OBSERVATION_WAIT_SECONDS = 60

_WORD_BYTES = 8


@dataclass(frozen=True)
class Table:
    """A DataFrame that is cheap to re-read, along with its size statistics.

    Attributes:
        df: The underlying DataFrame.
        key: The unique key columns; empty if the table is never used in a lookup.
        n_rows: The measured row count; an upper bound after :meth:`where`.
        n_bytes: The measured uncompressed size in bytes.
        metrics: Additional aggregates collected on write.
        folder: The scratch folder holding the data, if it was written by :func:`store`.
    """

    df: DataFrame
    key: tuple[str, ...]
    n_rows: int
    n_bytes: int
    metrics: dict[str, Any] = field(default_factory=dict)
    folder: TemporaryFolder | None = None

    def select(self, *values: Column | str) -> Table:
        """Select the key columns and ``values``, which must not be wider than the measured columns."""
        return replace(self, df=self.df.select(*self.key, *values))

    def where(self, condition: Column | str) -> Table:
        """Filter rows by ``condition``."""
        return replace(self, df=self.df.where(condition))

    def keyed_by(self, key: Key) -> Table:
        """Return the same table with a different lookup key, which must also be unique."""
        return replace(self, key=_as_tuple(key))


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite a job's output table and return a DataFrame that reads the written files."""
    with replacing(df.sparkSession, path) as target:
        df.write.partitionBy(*partition_by).parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Publish several tables concurrently, each under its own name in ``folder``."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(publish, df, f"{folder}/{name}") for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def store(
    df: DataFrame, key: Key = (), partition_by: Sequence[str] = (), **metrics: Column
) -> Table:
    """Materialize ``df`` as a scratch table, collecting its size and the ``metrics`` aggregates.

    Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    path = f"{folder.path}/rows"
    observation = Observation()
    aggregates = [
        *_size_aggregates(df.schema),
        *[value.alias(name) for name, value in metrics.items()],
    ]
    writer = df.observe(observation, *aggregates).write.partitionBy(*partition_by)
    # Values in a keyed table rarely repeat, so dictionary encoding is wasted work.
    writer.option("parquet.enable.dictionary", not key).parquet(path)
    stored_df = spark.read.schema(df.schema).parquet(path)
    stats = (
        _await_observation(observation) or stored_df.agg(*aggregates).first().asDict()
    )
    return Table(
        stored_df,
        _as_tuple(key),
        stats.pop("_rows"),
        stats.pop("_bytes"),
        stats,
        folder,
    )


def drop_scratch_tables(*tables: Table) -> None:
    """Delete scratch tables that are no longer needed. Non-scratch tables are ignored."""
    for table in tables:
        if table.folder:
            table.folder.remove()


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], key: Key = ()
) -> Table:
    """Materialize the result of ``build`` and delete the intermediate scratch tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(store, build(), key)


@contextmanager
def stored_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` as a scratch table that is deleted when the context exits."""
    table = store(df)
    try:
        yield table.df
    finally:
        drop_scratch_tables(table)


def measure_table(df: DataFrame, key: Key) -> Table:
    """Compute the row count and byte size of an already materialized table."""
    n_rows, n_bytes = df.agg(*_size_aggregates(df.schema)).first()
    return Table(df, _as_tuple(key), n_rows, n_bytes)


def _await_observation(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics, or an empty dict on timeout, as Spark can drop listener events under load."""
    metrics = {}
    waiter = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    waiter.start()
    waiter.join(OBSERVATION_WAIT_SECONDS)
    return dict(metrics)


def _size_aggregates(schema: StructType) -> list[Column]:
    size_exprs = [f"{_estimate_fixed_bytes(schema)}L"]
    for column in schema:
        if isinstance(column.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{column.name}`), 0)")
        elif isinstance(column.dataType, ArrayType):
            element_type = column.dataType.elementType
            element_bytes = (
                4
                if isinstance(element_type, FloatType)
                else _estimate_fixed_bytes(element_type)
            )
            size_exprs.append(
                f"{element_bytes}L * coalesce(array_size(`{column.name}`), 0)"
            )
    return [
        F.expr("count(*) AS _rows"),
        F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0) AS _bytes"),
    ]


def _estimate_fixed_bytes(kind: DataType) -> int:
    """Estimate a type's fixed size as one 8-byte word, plus the size of each field for a struct."""
    fields = kind.fields if isinstance(kind, StructType) else []
    return _WORD_BYTES + sum(
        _estimate_fixed_bytes(struct_field.dataType) for struct_field in fields
    )


def _as_tuple(key: Key) -> tuple[str, ...]:
    return (key,) if isinstance(key, str) else tuple(key)
