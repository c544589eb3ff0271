"""Bucketed tables that Spark can join and aggregate on the bucket key without a shuffle."""

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.skew import HotKeys, cluster_by, find_hot_keys
from starcast.session import get_shuffle_partitions
from starcast.sources.files import qualify_path
from starcast.sources.tables import Table, measure_table, store
from starcast.sources.workspace import create_scratch_folder

# Partition column that isolates rows with hot keys.
HOT_KEY_COLUMN = "is_hot_key"
# Target rows per scratch table bucket. The bucket count is clamped between the core and shuffle partition counts.
ROWS_PER_BUCKET = 250_000

_CANDIDATE_KEYS_PER_BUCKET = 40


def materialize_bucketed(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Materialize ``df`` (about ``n_rows`` rows) as a scratch table bucketed by ``key``. Assumes no hot keys."""
    spark = df.sparkSession
    max_buckets = min(get_shuffle_partitions(spark), get_max_buckets(spark))
    n_buckets = min(
        max(spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_BUCKET),
        max_buckets,
    )
    return _write_buckets(
        df.repartition(n_buckets, key),
        key,
        n_buckets,
        create_scratch_folder(spark).path,
    )


def materialize_copartitioned(df: DataFrame, key: str, n_buckets: int) -> Table:
    """Materialize ``df`` as a scratch table that can be combined with co-partitioned data without a shuffle.

    The other DataFrame must be repartitioned by ``key`` into ``n_buckets`` partitions.
    """
    folder = create_scratch_folder(df.sparkSession)
    # A union only preserves bucketing if the bucket column has no table qualifier, so rename it on read.
    bucketed_df = _write_buckets(
        df.withColumnRenamed(key, "_key"), "_key", n_buckets, folder.path
    )
    return replace(
        measure_table(bucketed_df.withColumnRenamed("_key", key), key), folder=folder
    )


def find_bucket_keys(spark: SparkSession, n_buckets: int) -> list[int]:
    """Return one integer key per bucket, sorted. Consecutive integers would collide and leave some buckets empty."""
    candidates = spark.range(
        0, _CANDIDATE_KEYS_PER_BUCKET * n_buckets, numPartitions=1
    ).selectExpr("int(id) AS key")
    return sorted(
        key
        for _, key in candidates.groupBy(F.pmod(F.hash("key"), n_buckets))
        .agg(F.min("key"))
        .collect()
    )


def get_max_buckets(spark: SparkSession) -> int:
    """Return the session's maximum number of buckets per table."""
    return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))


def materialize_clustered(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Materialize ``df`` (about ``n_rows`` rows) clustered by ``key``.

    Downstream joins and aggregations on ``key`` do not reshuffle it, unless a hot key had to be split.
    """
    return (
        store(cluster_by(df, key)).df
        if find_hot_keys(df, (key,))
        else materialize_bucketed(df, key, n_rows)
    )


def publish_bucketed(
    df: DataFrame,
    name: str,
    folder: str,
    key: str,
    n_buckets: int,
    hot_keys: HotKeys | None,
) -> None:
    """Create or replace the catalog table ``name`` from ``df``, bucketed and sorted by ``key``.

    Each bucket is read by one task, so a hot key would cause skew. Rows matching ``hot_keys`` therefore go to their
    own partition, which :func:`split_by_hot_keys` reads separately. Data is staged in a new subfolder of ``folder``,
    so an existing table stays queryable until the write completes. Its catalog entry is then dropped, but its files
    are retained.
    """
    spark = df.sparkSession
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} is a view or a managed table, and replacing it would destroy it; use another name"
        )
    hot_df, regular_df = hot_keys.divide(df) if hot_keys else (df.limit(0), df)
    # Align partitions with buckets to write one file per bucket. Hot-key rows are written without a shuffle.
    repartitioned_df = regular_df.repartition(n_buckets, key).withColumn(
        HOT_KEY_COLUMN, F.lit(False)
    )
    output_df = repartitioned_df.unionByName(
        hot_df.withColumn(HOT_KEY_COLUMN, F.lit(True))
    )

    staging_name = f"{name}_{uuid4().hex}"
    writer = (
        output_df.write.partitionBy(HOT_KEY_COLUMN).bucketBy(n_buckets, key).sortBy(key)
    )
    writer.saveAsTable(
        staging_name,
        format="parquet",
        path=qualify_path(spark, f"{folder}/{staging_name}"),
    )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
    spark.sql(
        "ALTER TABLE IDENTIFIER(:version) RENAME TO IDENTIFIER(:name)",
        {"version": staging_name, "name": name},
    )


def split_by_hot_keys(df: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Split a :func:`publish_bucketed` table into hot-key rows, repartitioned by ``id_col``, and the bucketed rest."""
    return df.where(HOT_KEY_COLUMN).repartition(id_col), df.where(
        ~F.col(HOT_KEY_COLUMN)
    )


def _write_buckets(df: DataFrame, key: str, n_buckets: int, folder: str) -> DataFrame:
    spark = df.sparkSession
    name = f"scratch_{uuid4().hex}"
    df.write.bucketBy(n_buckets, key).saveAsTable(
        name, format="parquet", path=qualify_path(spark, f"{folder}/rows")
    )
    try:
        return spark.table(name)
    finally:
        # The DataFrame retains the bucketing metadata, so the catalog entry can be dropped.
        spark.sql(f"DROP TABLE {name}")
