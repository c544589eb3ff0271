"""An append-only Parquet table built from named batches."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.sources import files

CombineFn = Callable[[DataFrame], DataFrame]
FilterFn = Callable[[DataFrame], DataFrame]


class IncrementalTable:
    """An append-only table with atomic, exactly-once batch commits.

    Each batch is written to its own folder, so write cost is independent of table size. A batch becomes
    visible only once its marker exists in ``_committed``; a failure before that leaves the table
    unchanged. Batches whose name is already committed are skipped. Existing data is never rewritten.

    Args:
        spark: The session used to read the table.
        path: The table's root folder.
        schema: The table schema as a DDL string.
        combine: A function that reduces rows to one per key, such as :func:`sum_by_key` or
            :func:`max_by_key`. Its result must not depend on batching or row order. If omitted,
            batches are simply appended.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: CombineFn | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._combine = combine

    def batches(self) -> set[str]:
        """Return the names of all committed batches."""
        return {batch_dir.split("-", 2)[-1] for batch_dir in self._parts()}

    def merge(self, batch_name: str, df: DataFrame) -> None:
        """Append a batch unless ``batch_name`` is already committed. ``df`` must have at most one row per key."""
        if batch_name not in self.batches():
            batch_dir = f"{len(self._parts()):09d}-{uuid4().hex[:8]}-{batch_name}"
            df.write.parquet(f"{self._path}/{batch_dir}")
            files.create_marker(self._spark, f"{self._path}/_committed/{batch_dir}")

    def read(self, key_filter: FilterFn | None = None) -> DataFrame:
        """Read the table as of the latest committed batch.

        ``key_filter`` is applied before the batches are combined, to avoid shuffling rows for
        keys that are not needed.
        """
        batch_paths = [f"{self._path}/{batch_dir}" for batch_dir in self._parts()]
        if not batch_paths:
            return self._spark.createDataFrame([], self._schema)
        df = self._spark.read.schema(self._schema).parquet(*batch_paths)
        if key_filter:
            df = key_filter(df)
        return self._combine(df) if self._combine and len(batch_paths) > 1 else df

    def _parts(self) -> list[str]:
        return files.list_names(self._spark, f"{self._path}/_committed")


def sum_by_key(*keys: str) -> CombineFn:
    """Return a combine function that groups by ``keys`` and sums all non-key columns."""

    def combine(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*sums)

    return combine


def max_by_key(*keys: str) -> CombineFn:
    """Return a combine function that keeps the maximum row per key, comparing non-key columns in order."""

    def combine(df: DataFrame) -> DataFrame:
        value_struct = F.struct(*[name for name in df.columns if name not in keys])
        return (
            df.groupBy(*keys)
            .agg(F.max(value_struct).alias("winner"))
            .select(*keys, "winner.*")
        )

    return combine
