"""Filters that select the ratings to model: recent years, frequent genre labels and the k-core."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.calendar import year_start
from starcast.functions.statistics import (
    mean_from_sums,
    rating_sums,
    standard_error_from_sums,
)
from starcast.operators.lookup import filter_keys, lookup
from starcast.settings import CUTOFF_YEAR, FREQUENT_LABEL_PERCENT, FREQUENT_LABEL_ROWS
from starcast.sources.tables import Table, drop_scratch_tables, store

USER_ITEM_KEY = ("user_id", "item_id")


def after_year(year: int = CUTOFF_YEAR) -> Column:
    """Return a range predicate for ratings after the UTC ``year`` that can be pushed down to the scan."""
    return F.col("ts") >= year_start(year + 1)


def label_statistics(
    rows: DataFrame,
    min_rows: int = FREQUENT_LABEL_ROWS,
    min_percent: int = FREQUENT_LABEL_PERCENT,
    weight: str = "1",
) -> Table:
    """Compute ``n``, ``mean_rating``, standard error ``se`` and ``is_frequent`` per genre label.

    A label is frequent if it has more than ``min_rows`` ratings or more than ``min_percent`` of
    all ratings. The percentage threshold keeps the rule useful on small inputs. For pre-aggregated
    input, ``weight`` names the count column.
    """
    sums = rows.groupBy("genres").agg(*rating_sums(weight))
    labels = store(sums, "genres", total=F.sum("n"))
    total = labels.metrics["total"] or 0
    return labels.select(
        "n",
        mean_from_sums().alias("mean_rating"),
        standard_error_from_sums().alias("se"),
        F.expr(f"n > {min_rows} OR n * 100 > {total * min_percent}").alias(
            "is_frequent"
        ),
    )


def filter_frequent_labels(rows: DataFrame, label_stats: Table) -> DataFrame:
    """Keep the rows whose label is frequent according to :func:`label_statistics`."""
    filtered_df = lookup(rows, filter_keys(label_stats, "is_frequent"), how="semi")
    return filtered_df.selectExpr(*rows.columns)


def find_k_core(rows: DataFrame, min_degree: int) -> tuple[Table, Table]:
    """Return the users and movies of the largest subgraph in which each has at least ``min_degree`` neighbours.

    Low-degree users and movies are pruned alternately until none remain, with no iteration limit. Each
    iteration only decrements the degrees of the newly pruned nodes' neighbours, so it reads the edge table once.
    That table is compacted whenever half of its edges are pruned. Both results hold the degree in ``n_pairs``.
    """
    is_sparse = F.col("n_pairs") < min_degree
    edges = store(rows.select(*USER_ITEM_KEY).distinct())

    def store_degrees(degrees: DataFrame, key: str) -> Table:
        return store(
            degrees, key, n_sparse=F.count_if(is_sparse), n_left=F.sum("n_pairs")
        )

    nodes, neighbours = (
        store_degrees(edges.df.groupBy(key).agg(F.count("*").alias("n_pairs")), key)
        for key in USER_ITEM_KEY
    )
    while True:
        (key,) = neighbours.key
        decrements = (
            lookup(edges.df, filter_keys(nodes, is_sparse), how="semi")
            .groupBy(key)
            .count()
        )
        remaining = neighbours.df.join(decrements, key, "left").selectExpr(
            key, "n_pairs - coalesce(count, 0) AS n_pairs"
        )
        updated_neighbours = store_degrees(remaining, key)
        drop_scratch_tables(neighbours)
        nodes, neighbours = updated_neighbours, nodes.where(~is_sparse)
        if not nodes.metrics["n_sparse"]:
            return (nodes, neighbours) if key == "user_id" else (neighbours, nodes)
        if 2 * nodes.metrics["n_left"] <= edges.n_rows:
            stale_edges, edges = edges, store(
                lookup(edges.df, nodes.select(), neighbours.select(), how="semi")
            )
            drop_scratch_tables(stale_edges)
