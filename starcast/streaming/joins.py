"""Salted stream-stream joins that spread the state and join work for skewed keys across tasks.

Rows with a hot key on one side are salted into buckets, and the other side's matching rows are replicated to every
bucket. A key that is hot on both sides gets two salts, so each pair of rows matches on exactly one salt combination.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.skew import HotKeys, find_hot_keys
from starcast.sources import files


def find_backlog_hot_keys(
    backlog: DataFrame, join_key: Sequence[str], path: str
) -> HotKeys | None:
    """Return the keys with too many distinct rows in a stream's initial backlog, or None if there are none.

    Join state cannot be repartitioned, so the result is persisted to ``path`` and reused by all later runs.
    """
    spark = backlog.sparkSession
    join_key = tuple(join_key)
    detected_keys = (
        [] if files.exists(spark, path) else _collect_hot_keys(backlog, join_key)
    )
    if not (persisted_keys := files.read_or_create_json(spark, path, detected_keys)):
        return None
    schema = backlog.select(
        F.struct(*join_key).alias("_hot"), F.lit(1).cast("bigint").alias("_pieces")
    ).schema
    return HotKeys(join_key, spark.createDataFrame(persisted_keys, schema))


def join_with_salting(
    left: DataFrame,
    right: DataFrame,
    join_key: Sequence[str],
    hot_left: HotKeys | None,
    hot_right: HotKeys | None,
) -> DataFrame:
    """Inner join two streams or tables on ``join_key``, salting each side's hot keys by row id."""
    salt_columns = []
    if hot_left:
        salt_columns.append("_left_piece")
        left, right = _salt_and_replicate(hot_left, left, right, salt_columns[-1])
    if hot_right:
        salt_columns.append("_right_piece")
        right, left = _salt_and_replicate(hot_right, right, left, salt_columns[-1])
    return left.join(right, [*join_key, *salt_columns]).drop(*salt_columns)


def _salt_and_replicate(
    hot_keys: HotKeys, skewed_df: DataFrame, other_df: DataFrame, salt_column: str
) -> tuple[DataFrame, DataFrame]:
    return hot_keys.salt(skewed_df).withColumnRenamed(
        "_salt", salt_column
    ), hot_keys.copy(other_df).withColumnRenamed("_salt", salt_column)


def _collect_hot_keys(df: DataFrame, join_key: tuple[str, ...]) -> list:
    # Duplicate deliveries never reach the join, so recount candidate hot keys after deduplication.
    candidates = find_hot_keys(df, join_key)
    hot_keys = candidates and find_hot_keys(
        candidates.divide(df)[0].distinct(), join_key
    )
    return hot_keys.pieces.collect() if hot_keys else []
