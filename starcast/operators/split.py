"""Deterministic train/test splits and cross-validation folds.

Each row's sampling key is a seeded hash of its ``row_id``, so the result does not depend on how the
input is ordered or partitioned. A stratum's sample consists of its rows with the lowest keys. Rather
than sorting a stratum, the split finds its cutoff key and compares every row against it,
so the ratings are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.functions.statistics import double
from starcast.operators.distribution import QUARTILES, SortedRatings
from starcast.operators.lookup import lookup
from starcast.operators.reports import union_all
from starcast.session import run_concurrently
from starcast.settings import FOLDS, SPLIT_SEED, TEST_PERCENT
from starcast.sources.tables import Table, publish_all, store

MODEL_COLUMNS = ("row_id", "user_id", "item_id", "rating", "ts", "genres")
SPLIT_NAMES = ("train", "test", "dropped")

# The initial cutoff search covers this many standard deviations around the expected position.
# That band holds on the order of sqrt(n) rows and misses the cutoff once in 500 million splits.
BAND_DEVIATIONS = 6.0

_HASH_RANGE = 2**32


class Model(Protocol):
    """A model that scores rows and flags those with an unknown user or movie as ``is_cold``."""

    def score(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with the model's columns added."""


@dataclass(frozen=True)
class Split:
    """Ratings with their ``stratum`` and whether they are sampled for testing (``is_sampled``)."""

    rows: DataFrame

    @cached_property
    def train(self) -> DataFrame:
        """The rows that were not sampled."""
        return self.rows.where("NOT is_sampled").selectExpr(*MODEL_COLUMNS)

    @cached_property
    def sampled(self) -> DataFrame:
        """The sampled rows, including those whose user or movie is missing from the training set."""
        return self.rows.where("is_sampled").selectExpr(*MODEL_COLUMNS)

    def score_test(self, model: Model) -> DataFrame:
        """Score the test rows with a model fitted on :attr:`train`.

        The model covers exactly the users and movies in the training set, so its ``is_cold`` flag
        filters out cold-start rows without additional joins.
        """
        return model.score(self.sampled).where("NOT is_cold")

    def with_sides(self) -> DataFrame:
        """Label each row's split in ``side``: ``train``, ``test``, or ``dropped`` for ids unseen in training."""

        def get_train_ids(key: str) -> Table:
            return store(
                self.train.selectExpr(key, f"true AS {key}_seen").distinct(), key
            )

        jobs = [partial(get_train_ids, key) for key in ("user_id", "item_id")]
        sampled = lookup(
            self.rows.where("is_sampled"),
            *run_concurrently(self.rows.sparkSession, *jobs),
        )
        columns = [*MODEL_COLUMNS, "stratum"]
        split_expr = "if(user_id_seen AND item_id_seen, 'test', 'dropped') AS side"
        train = self.rows.where("NOT is_sampled").selectExpr(
            *columns, "'train' AS side"
        )
        return train.unionByName(store(sampled.selectExpr(*columns, split_expr)).df)

    def save(self, folder: str) -> DataFrame:
        """Write the output of :meth:`with_sides` as one table per split and return the rows read back."""
        rows = self.with_sides()
        splits = {name: rows.where(F.col("side") == name) for name in SPLIT_NAMES}
        return union_all(publish_all(splits, folder).values())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Split:
        """Read a split written by :meth:`save`."""
        rows = spark.read.parquet(*[f"{folder}/{name}" for name in SPLIT_NAMES])
        return cls(rows.withColumn("is_sampled", F.col("side") != "train").drop("side"))


def stratified_split(
    rows: DataFrame, percent: int = TEST_PERCENT, seed: int = SPLIT_SEED
) -> Split:
    """Sample exactly ``percent`` of each rating quartile, rounded up, for testing."""
    return Split(stratified_samples(rows, {"is_sampled": percent}, seed))


def stratified_samples(
    rows: DataFrame, percents: Mapping[str, int], seed: int = SPLIT_SEED
) -> DataFrame:
    """Return :func:`fitting_rows` with a ``stratum`` column and a membership flag per named sample.

    Smaller samples are subsets of larger ones.
    """
    if not all(0 < percent < 100 for percent in percents.values()):
        raise ValueError("A sample must take between 1 and 99 percent of the rows")
    hashed_df = fitting_rows(rows, draw=_hash_prefix(seed))
    stratum, sizes = _compute_strata(hashed_df)
    hashed_df = hashed_df.withColumn("stratum", stratum)
    cutoffs = _find_sample_cutoffs(hashed_df, sizes, set(percents.values()), seed)

    def is_sampled(percent: int) -> Column:
        stratum_cutoffs = [
            cutoffs.get((percent, index), (0, 0)) for index in range(len(sizes))
        ]
        cutoff_prefix, cutoff_id = (
            F.get(F.lit(list(values)), "stratum")
            for values in zip(*stratum_cutoffs, strict=True)
        )
        tie_breaker = _sampling_key(F.col("row_id"), seed) <= _sampling_key(
            cutoff_id.cast("bigint"), seed
        )
        return F.when(F.col("draw") == cutoff_prefix, tie_breaker).otherwise(
            F.col("draw") < cutoff_prefix
        )

    flags = {name: is_sampled(percent) for name, percent in percents.items()}
    return hashed_df.withColumns(flags).drop("draw")


def fold(n_folds: int = FOLDS, seed: int = SPLIT_SEED) -> Column:
    """Return each row's zero-based cross-validation fold."""
    return (_hash_prefix(seed) % n_folds).cast("int")


def fitting_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Materialize the model inputs, so that ``extra_columns`` are not recomputed on each training pass."""
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    return store(rows.select(*MODEL_COLUMNS, *aliased_columns)).df


def _digest(row_id: Column, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), row_id))


def _sampling_key(row_id: Column, seed: int) -> Column:
    return F.struct(_digest(row_id, seed).alias("digest"), row_id.alias("row_id"))


def _hash_prefix(seed: int) -> Column:
    """Return the first 32 bits of a row's hash, which are cheap to store and resolve nearly every comparison."""
    return F.conv(F.substring(_digest(F.col("row_id"), seed), 1, 8), 16, 10).cast(
        "bigint"
    )


def _compute_strata(rows: DataFrame) -> tuple[Column, list[int]]:
    """Return the stratum expression (the number of quartile boundaries below the rating) and stratum sizes."""
    ratings = SortedRatings(rows)
    if not ratings:
        return F.lit(0), [0]
    boundaries = sorted(
        {ratings.quantile(probability) for probability in QUARTILES.values()}
        - {ratings.quantile(0)}
    )
    stratum = F.expr(
        " + ".join(f"int(rating > {double(value)})" for value in boundaries) or "0"
    )
    cumulative_counts = [0, *map(ratings.count_up_to, boundaries), len(ratings)]
    return stratum, [end - start for start, end in pairwise(cumulative_counts)]


def _find_sample_cutoffs(
    hashed_df: DataFrame, sizes: list[int], percents: set[int], seed: int
) -> dict[tuple[int, int], tuple[int, int]]:
    """Find the hash prefix and ``row_id`` of the last sampled row for each percent and non-empty stratum.

    Hashes are uniformly distributed, so the cutoff lies in a narrow band. Rows below the band are only
    counted and rows within it are ranked. If the band misses a cutoff, it is widened, up to the whole stratum.
    """
    n_expected = len(percents) * sum(size > 0 for size in sizes)
    sampling_window = Window.partitionBy("percent", "stratum").orderBy(
        _sampling_key(F.col("row_id"), seed)
    )
    max_stratum_size = max(sizes)
    for n_stddevs in (BAND_DEVIATIONS, 16 * BAND_DEVIATIONS, max_stratum_size):
        bands = ", ".join(
            f"array({', '.join(_cutoff_bounds_sql(size, percent, n_stddevs) for percent in percents)})"
            for size in sizes
        )
        cutoffs_df = (
            hashed_df.selectExpr("*", f"inline(array({bands})[stratum])")
            .where("draw <= high")
            .withColumn("row_id", F.expr("if(draw >= low, row_id, NULL)"))
            .groupBy("percent", "stratum", "sample_size", "row_id")
            .agg(F.count("*").alias("n"), F.max("draw").alias("draw"))
            .withColumn("so_far", F.sum("n").over(sampling_window))
            .where(
                "sample_size BETWEEN so_far - n + 1 AND so_far AND row_id IS NOT NULL"
            )
        )
        cutoffs = {
            (row.percent, row.stratum): (row.draw, row.row_id)
            for row in cutoffs_df.collect()
        }
        if len(cutoffs) == n_expected:
            return cutoffs
    raise ValueError("Every row to be split needs a row_id")


def _cutoff_bounds_sql(size: int, percent: int, n_stddevs: float) -> str:
    fraction = percent / 100
    margin = min(
        n_stddevs * (math.sqrt(fraction * (1 - fraction) * size) + 1) / max(size, 1), 1
    )
    fields = {
        "percent": percent,
        "sample_size": -(-size * percent // 100),
        "low": int((fraction - margin) * _HASH_RANGE),
        "high": int((fraction + margin) * _HASH_RANGE),
    }
    return (
        f"struct({', '.join(f'{value}L AS {name}' for name, value in fields.items())})"
    )
