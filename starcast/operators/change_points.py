"""Exact change point detection that splits monthly series into segments (eras) with different mean ratings.

The ratings are first aggregated to a count and a sum per series and month. A UDTF then processes one series at a
time, which stays small at one row per month, and finds its change points by dynamic programming (Jackson et al.,
"An Algorithm for Optimal Partitioning of Data on an Interval").
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Segmentations within this tolerance of the minimum cost are treated as ties.
TIE_TOLERANCE = 1e-6

# Months are passed as epoch days because Python's date range is much smaller than Spark's.
_SEGMENT_SCHEMA = (
    "era int, first_month int, last_month int, n bigint, mean_rating double"
)


def segment_series(
    monthly_stats: DataFrame, series_key: Sequence[str], penalty: float, min_months: int
) -> DataFrame:
    """Segment each series to minimize the within-segment squared error plus a penalty per change point.

    Args:
        monthly_stats: The rating count ``n`` and sum ``total`` per series and ``month``. Months without
            ratings are absent and do not count towards a segment's length.
        series_key: The columns that identify a series.
        penalty: The cost added to the sum of squared errors for each change point.
        min_months: The minimum segment length. A series shorter than twice this is a single segment.

    Returns:
        The ``series_key`` columns, ``era`` (numbered chronologically from 1), ``first_month``, ``last_month``,
        ``n`` and ``mean_rating``.
    """
    if min_months < 1 or not 0 <= penalty < np.inf:
        raise ValueError(
            f"An era needs a month or more and a cut a cost of 0 or more, not {min_months} and {penalty}"
        )

    @F.udtf(
        returnType=StructType(
            [
                *monthly_stats.select(*series_key).schema,
                *StructType.fromDDL(_SEGMENT_SCHEMA),
            ]
        )
    )
    class SeriesSegmenter:
        def __init__(self) -> None:
            self.rows: list[Row] = []

        def eval(self, row: Row) -> None:
            self.rows.append(row)

        def terminate(self) -> Iterator[tuple]:
            *key_columns, days, counts, totals = zip(*self.rows, strict=True)
            bounds = [
                0,
                *find_change_points(
                    np.array(counts), np.array(totals), penalty, min_months
                ),
                len(days),
            ]
            for era, (start, end) in enumerate(pairwise(bounds), 1):
                n = sum(counts[start:end])
                yield *[col[0] for col in key_columns], era, days[start], days[
                    end - 1
                ], n, sum(totals[start:end]) / n

    table = monthly_stats.select(
        *series_key, F.unix_date("month").alias("day"), "n", "total"
    ).asTable()
    segments = SeriesSegmenter(table.partitionBy(*series_key).orderBy("day"))
    return segments.withColumns(
        {name: F.date_from_unix_date(name) for name in ("first_month", "last_month")}
    )


def find_change_points(
    counts: np.ndarray, totals: np.ndarray, penalty: float, min_length: int
) -> list[int]:
    """Return the indices where new segments start, breaking ties by fewest and then earliest change points."""
    size = len(counts)
    if size < 2 * min_length:
        return []
    cum_counts = np.cumulative_sum(counts, include_initial=True)
    cum_residuals = np.cumulative_sum(
        totals - counts * (totals.sum() / counts.sum()), include_initial=True
    )
    starts = range(size - min_length + 1)

    def compute_costs_by_end(start: int, suffix_costs: np.ndarray) -> np.ndarray:
        """Return the cost of a segment from ``start`` to each possible end, plus ``suffix_costs`` at that end.

        Costs omit the squared error around the series mean, which is the same for every segmentation.
        """
        ends = slice(start + min_length, None)
        explained = (cum_residuals[ends] - cum_residuals[start]) ** 2 / (
            cum_counts[ends] - cum_counts[start]
        )
        return penalty - explained + suffix_costs[ends]

    terminal_costs = np.append(np.full(size, np.inf), 0)
    min_costs = terminal_costs.copy()
    for start in reversed(starts):
        min_costs[start] = compute_costs_by_end(start, min_costs).min()

    # Compute the minimum suffix costs with exactly 0, 1, 2, ... segments, until the total ties with the optimum.
    costs_by_segment_count = [terminal_costs]
    while costs_by_segment_count[-1][0] > min_costs[0] + TIE_TOLERANCE:
        costs = [
            compute_costs_by_end(start, costs_by_segment_count[-1]).min()
            for start in starts
        ]
        costs_by_segment_count.append(np.append(costs, np.full(min_length, np.inf)))

    bounds = [0]
    slack = min_costs[0] + TIE_TOLERANCE - costs_by_segment_count[-1][0]
    for suffix_costs in reversed(costs_by_segment_count[1:-1]):
        costs = compute_costs_by_end(bounds[-1], suffix_costs)
        excess_costs = costs - costs.min()
        earliest = int(np.argmax(excess_costs <= slack))
        slack -= excess_costs[earliest]
        bounds.append(bounds[-1] + min_length + earliest)
    return bounds[1:]
