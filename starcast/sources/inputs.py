"""Schemas and readers for the input tables.

Each table is stored as a Parquet file or folder at ``<data_dir>/<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.errors import SchemaError
from starcast.functions.validity import is_valid
from starcast.sources.tables import Table, measure_table

_RATING_COLUMNS = {
    "row_id": "bigint",
    "user_id": "bigint",
    "item_id": "bigint",
    "rating": "double",
    "ts": "bigint",
    "title": "string",
    "genres": "string",
}

SCHEMAS = {
    "ratings": _RATING_COLUMNS,
    "holdout_ratings": _RATING_COLUMNS,
    "movies": {"item_id": "bigint", "title": "string", "genres": "string"},
    "rating_feed": {
        "event_id": "bigint",
        "user_id": "bigint",
        "item_id": "bigint",
        "rating": "double",
        "ts": "bigint",
        "received_at": "timestamp",
    },
    "score_requests": {
        "request_id": "bigint",
        "user_id": "bigint",
        "item_id": "bigint",
        "ts": "bigint",
    },
    "rating_lines": {"line_id": "bigint", "line_text": "string"},
}

# Maps each value of the ``source`` output column to its ratings table.
RATING_FILES = {"dev": "ratings", "holdout": "holdout_ratings"}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def get_schema_ddl(name: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())


def check_schema(df: DataFrame, name: str) -> None:
    """Raise a :class:`SchemaError` listing any declared columns that are missing or have the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in SCHEMAS[name].items()
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise SchemaError(f"Table {name}: {'; '.join(errors)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of an input table.

    The schema is validated after reading, because passing it to the reader would fill missing columns with nulls.
    """
    df = spark.read.parquet(get_table_path(data_dir, name))
    check_schema(df, name)
    return df.selectExpr(*SCHEMAS[name])


def read_valid_ratings(
    spark: SparkSession, data_dir: str, source: str = "dev"
) -> DataFrame:
    """Read the valid ratings from the development or holdout table, without deduplicating them."""
    return read_table(spark, data_dir, RATING_FILES[source]).where(is_valid())


def read_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid events from the rating feed, deduplicating redelivered events."""
    return (
        read_table(spark, data_dir, "rating_feed")
        .where(is_valid(labelled=False))
        .distinct()
    )


def read_movie_catalogue(spark: SparkSession, data_dir: str, *columns: str) -> Table:
    """Read the given movie catalogue columns as a lookup table keyed by ``item_id``."""
    return measure_table(
        read_table(spark, data_dir, "movies").select("item_id", *columns), "item_id"
    )
