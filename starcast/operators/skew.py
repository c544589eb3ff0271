"""Hot key detection and salting to spread skewed data across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is split into salt buckets of about this size.
ROWS_PER_PIECE = 50_000
MAX_SALT_BUCKETS = 100_000
# Hot keys are detected from a sample. Only the most frequent are kept, to bound the broadcast size;
# a key excluded by this limit holds under 1/MAX_HOT_KEYS of the rows and stays in one bucket.
SAMPLE_FRACTION = 0.002
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of ``key`` and the number of salt buckets for each."""

    key: Sequence[str]
    pieces: DataFrame

    def salt(self, rows: DataFrame) -> DataFrame:
        """Add ``_salt``, the row's salt bucket within its key.

        The salt is a hash of the row's ids rather than a random number, so task retries are deterministic.
        """
        id_columns = [
            name
            for name in rows.columns
            if name.endswith("_id") and name not in self.key
        ]
        salt = F.pmod(F.xxhash64(*id_columns or rows.columns), "_pieces")
        return self._with_pieces(rows).withColumn("_salt", salt).drop("_pieces")

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per ``_salt`` value of its key."""
        salts = F.expr("explode(sequence(0L, _pieces - 1))")
        return self._with_pieces(table).withColumn("_salt", salts).drop("_pieces")

    def divide(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with hot keys and the rest."""
        with_bucket_counts = self._with_pieces(rows)
        return with_bucket_counts.where("_pieces > 1").drop(
            "_pieces"
        ), with_bucket_counts.where("_pieces = 1").drop("_pieces")

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_hot.{name}")) for name in self.key
        ]
        return (
            df.join(F.broadcast(self.pieces), join_condition, "left")
            .drop("_hot")
            .fillna(1, "_pieces")
        )


@lru_cache(maxsize=16)
def find_hot_keys(rows: DataFrame, key: tuple[str, ...]) -> HotKeys | None:
    """Return the keys of ``rows`` that need salting, including null keys, or None if there are none.

    Sampling affects only partitioning, never query results. Hot keys are cached per DataFrame
    because model fitting joins the same rows many times.
    """
    n_buckets = F.ceil(F.count("*") / (SAMPLE_FRACTION * ROWS_PER_PIECE))
    hot_keys_df = (
        rows.select(*key)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(*key)
        .agg(F.least(n_buckets, F.lit(MAX_SALT_BUCKETS)).alias("_pieces"))
        .where("_pieces > 1")
        .orderBy(F.desc("_pieces"))
        .limit(MAX_HOT_KEYS)
        .select(F.struct(*key).alias("_hot"), "_pieces")
    )
    collected = hot_keys_df.toArrow()
    return (
        HotKeys(key, rows.sparkSession.createDataFrame(collected, hot_keys_df.schema))
        if len(collected)
        else None
    )


def cluster_by(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, salting hot keys across multiple partitions."""
    hot_keys = find_hot_keys(rows, (key,))
    return (
        hot_keys.salt(rows).repartition(key, "_salt").drop("_salt")
        if hot_keys
        else rows.repartition(key)
    )


def salted_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, salting the hot keys of ``rows``. Both sides may contain duplicate keys.

    Detecting hot keys takes an extra pass over ``rows``, so it should be a scan or a materialized table.
    """
    hot_keys = find_hot_keys(rows, (key,))
    if hot_keys is None:
        return rows.join(other, key)
    return hot_keys.salt(rows).join(hot_keys.copy(other), [key, "_salt"]).drop("_salt")
