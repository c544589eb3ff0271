"""Exact quartiles, box plot statistics and histograms."""

import math
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.statistics import double
from starcast.operators.lookup import lookup
from starcast.operators.ordering import accumulate_by_rating
from starcast.settings import MAX_RATING, MIN_RATING
from starcast.sources.tables import store

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5

# Keeps a value on a bin's upper edge in that bin despite floating-point error.
_BIN_EDGE_TOLERANCE = 1e-9
# Relative tolerance: means of equal ratings can differ this much from floating-point error alone.
_ROUNDING_TOLERANCE = 1e-10

_NUM_SLICES = 4096


def rating_counts(rows: DataFrame, group_col: str) -> DataFrame:
    """Count the rows per group and rating value as ``n``."""
    return rows.groupBy(group_col, "rating").agg(F.count("*").alias("n"))


def group_quartiles(counts: DataFrame, group_col: str) -> DataFrame:
    """Compute exact, linearly interpolated quartiles per group from :func:`rating_counts`.

    Unlike ``percentile``, this does not buffer a group's values in memory.
    """
    quartiles = []
    for name, probability in QUARTILES.items():
        position = f"(n_total - 1) * {double(probability)}"
        lower = f"min(rating) FILTER (WHERE n_so_far > floor({position}))"
        upper = f"min(rating) FILTER (WHERE n_so_far > ceil({position}))"
        quartiles.append(
            F.expr(f"{lower} + max({position} % 1) * ({upper} - {lower}) AS {name}")
        )
    return accumulate_by_rating(counts, group_col).groupBy(group_col).agg(*quartiles)


class SortedRatings:
    """Order statistics of a table's ratings, computed without sorting the table.

    One pass counts the ratings in a fixed number of equal-width slices. A slice with one distinct
    value needs no further scan, which is always the case for half-star ratings. Other slices are
    subdivided recursively on demand.
    """

    def __init__(
        self, rows: DataFrame, low: float = MIN_RATING, high: float = MAX_RATING
    ):
        self._rows = rows
        in_range_df = rows.where(F.col("rating").between(low, high))
        slices = in_range_df.groupBy(
            F.floor((F.col("rating") - low) / (high - low) * _NUM_SLICES)
        )
        slice_stats = sorted(
            slices.agg(F.min("rating"), F.max("rating"), F.count("*")).collect()
        )
        self._ranges = [
            (slice_min, slice_max) for _, slice_min, slice_max, _ in slice_stats
        ]
        self._starts = list(accumulate((n for *_, n in slice_stats), initial=0))
        self._finer: dict[int, SortedRatings] = {}

    def __len__(self) -> int:
        return self._starts[-1]

    def quantile(self, probability: float) -> float:
        """Return the linearly interpolated quantile."""
        position = (len(self) - 1) * probability
        lower = self._at(math.floor(position))
        upper = self._at(math.ceil(position))
        return lower + position % 1 * (upper - lower)

    def count_up_to(self, rating: float) -> int:
        """Count the ratings less than or equal to ``rating``."""
        index = bisect_right(self._ranges, rating, key=lambda bounds: bounds[1])
        splits_slice = index < len(self._ranges) and self._ranges[index][0] <= rating
        return self._starts[index] + (
            self._inside(index).count_up_to(rating) if splits_slice else 0
        )

    def _at(self, position: int) -> float:
        index = bisect_right(self._starts, position) - 1
        slice_min, slice_max = self._ranges[index]
        return (
            slice_min
            if slice_min == slice_max
            else self._inside(index)._at(position - self._starts[index])
        )

    def _inside(self, index: int) -> "SortedRatings":
        if index not in self._finer:
            self._finer[index] = SortedRatings(self._rows, *self._ranges[index])
        return self._finer[index]


def box_statistics(counts: DataFrame, key: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per ``key`` from materialized :func:`rating_counts`."""
    quartiles = store(group_quartiles(counts, key), key)
    fence_offset = f"{double(IQR_MULTIPLIER)} * (q3 - q1)"
    within_fences = f"rating BETWEEN q1 - {fence_offset} AND q3 + {fence_offset}"
    return (
        lookup(counts, quartiles)
        .groupBy(key)
        .agg(
            F.sum("n").alias("n"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.expr(f"min(rating) FILTER (WHERE {within_fences})").alias("whisker_low"),
            F.expr(f"max(rating) FILTER (WHERE {within_fences})").alias("whisker_high"),
            F.expr(f"sum(if({within_fences}, 0, n))").alias("n_outliers"),
        )
    )


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Compute a column's histogram as ``bin``, ``lower_edge``, ``upper_edge`` and ``n``.

    The bin width is the value range divided by ``bins - 1``. Bins are centred on multiples of the
    width and closed on the right, and empty bins between the minimum and maximum are included. If
    all values are equal, the result is a single zero-width bin.
    """
    values = store(df.select(column).dropna(), low=F.min(column), high=F.max(column))
    low = values.metrics["low"]
    high = values.metrics["high"]
    if low == high or bins == 1 or math.isclose(low, high, rel_tol=_ROUNDING_TOLERANCE):
        return values.df.groupBy(F.lit(0).cast("bigint").alias("bin")).agg(
            F.min(column).alias("lower_edge"),
            F.max(column).alias("upper_edge"),
            F.count("*").alias("n"),
        )

    width = (high - low) / (bins - 1)
    first_bin, last_bin = (
        math.ceil(value / width - 0.5 - _BIN_EDGE_TOLERANCE) for value in (low, high)
    )
    all_bins = df.sparkSession.range(first_bin, last_bin + 1, 1, 1).selectExpr(
        "id AS bin", "0 AS n"
    )
    binned_df = values.df.select(
        F.ceil(F.col(column) / width - 0.5 - _BIN_EDGE_TOLERANCE), F.lit(1)
    )
    return (
        all_bins.union(binned_df)
        .groupBy("bin")
        .agg(
            ((F.col("bin") - 0.5) * width).alias("lower_edge"),
            ((F.col("bin") + 0.5) * width).alias("upper_edge"),
            F.sum("n").alias("n"),
        )
    )
