"""Validation rules for ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.settings import MAX_RATING, MIN_RATING

# Required columns in validation order, mapped to the status reported for a null value.
REQUIRED_COLUMNS = {
    "user_id": "null_user",
    "item_id": "null_item",
    "rating": "null_rating",
    "ts": "null_ts",
    "genres": "null_genres",
}

# Spark orders NaN above every number, so it fails the upper bound check.
_RATING_IN_RANGE = f"rating BETWEEN {MIN_RATING}D AND {MAX_RATING}D"


def is_valid(labelled: bool = True) -> Column:
    """Return a predicate for valid rows, as a plain conjunction that Spark can push down to a Parquet scan.

    Feed events have no genre label; validate them with ``labelled=False``.
    """
    not_null_checks = [
        f"{name} IS NOT NULL"
        for name in REQUIRED_COLUMNS
        if labelled or name != "genres"
    ]
    return F.expr(" AND ".join([*not_null_checks, _RATING_IN_RANGE]))


def validation_status() -> Column:
    """Return the first validation rule that a row fails, or ``valid``."""
    null_reasons = [
        F.when(F.isnull(name), reason) for name, reason in REQUIRED_COLUMNS.items()
    ]
    return F.coalesce(
        *null_reasons, F.when(F.expr(_RATING_IN_RANGE), "valid").otherwise("bad_rating")
    )
