"""Helpers for small result tables: single-pass summaries, unions and best-score selection."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from starcast.functions.statistics import double
from starcast.settings import TIE_DECIMALS


def compute_summaries(
    df: DataFrame, summary_specs: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Compute one row per summary spec in a single pass over ``df``, even if it is empty.

    Each spec maps output column names to aggregates or constants.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in spec.items()])
        for spec in summary_specs
    ]
    return df.agg(F.array(*structs).alias("records")).select(F.inline("records"))


def constant_rows(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid launching Python tasks."""
    struct_type = StructType.fromDDL(schema)
    column_values = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(column_values), struct_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_labels(
    label_col: str, dfs_by_label: Mapping[Any, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending each one's label as ``label_col``."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def union_by_kind(dfs_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Union user and item DataFrames, renaming ``<kind>_id`` to ``entity_id``."""
    renamed = {
        kind: df.withColumnRenamed(f"{kind}_id", "entity_id")
        for kind, df in dfs_by_kind.items()
    }
    return union_with_labels("kind", renamed)


def mark_best(
    trials: DataFrame,
    *tie_breakers: str,
    score: str = "rmse",
    tolerance: float = 10**-TIE_DECIMALS,
) -> DataFrame:
    """Add ``is_best`` to tuning results with one row per parameter setting.

    The flag marks the lowest score. If scores tie within ``tolerance`` or are all null, it marks the
    first candidate in ascending order of the ``tie_breakers`` columns.
    """
    sort_columns = [
        *tie_breakers,
        *[name for name in trials.columns if name not in tie_breakers],
    ]
    points = F.sort_array(F.collect_list(F.struct(*sort_columns))).alias("points")
    is_lowest = f"transform(points.{score}, x -> x <= lowest + {double(tolerance)})"
    return (
        trials.agg(points, F.min(score).alias("lowest"))
        .selectExpr(
            "points", f"greatest(array_position({is_lowest}, true) - 1, 0) AS best"
        )
        .selectExpr("best", "posexplode(points) AS (at, point)")
        .selectExpr(
            *[f"point.{name}" for name in trials.columns], "at = best AS is_best"
        )
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, null or NaN count, and the min and max of its other values."""
    return compute_summaries(df, [_profile_aggregates(field) for field in df.schema])


def _profile_aggregates(field: StructField) -> dict[str, Any]:
    numeric_value = F.lit(None).cast("double")
    text_value = F.lit(None).cast("string")
    if isinstance(field.dataType, NumericType):
        value = numeric_value = F.nanvl(F.col(field.name).cast("double"), numeric_value)
    else:
        value = text_value = F.col(field.name).cast("string")
    return {
        "column_name": field.name,
        "data_type": field.dataType.simpleString(),
        "n_rows": F.count("*"),
        "n_missing": F.count_if(F.isnull(value)),
        "min_number": F.min(numeric_value),
        "max_number": F.max(numeric_value),
        "min_text": F.min(text_value),
        "max_text": F.max(text_value),
    }
