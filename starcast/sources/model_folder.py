"""Model persistence: one Parquet table per component, plus a ``model.json`` manifest with the settings."""

from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starcast.sources import files
from starcast.sources.tables import Table, publish_all

_MANIFEST = "model.json"


def save_model(path: str, settings: dict[str, Any], tables: dict[str, Table]) -> None:
    """Save a model, replacing any existing one. The manifest is written last and acts as the commit marker."""
    spark = next(iter(tables.values())).df.sparkSession
    table_metadata = {
        name: {
            "key": table.key,
            "n_rows": table.n_rows,
            "n_bytes": table.n_bytes,
            "schema": table.df.schema.jsonValue(),
        }
        for name, table in tables.items()
    }
    with files.replacing(spark, path) as target:
        publish_all({name: table.df for name, table in tables.items()}, target)
        files.write_json(
            spark,
            f"{target}/{_MANIFEST}",
            {"settings": settings, "tables": table_metadata},
        )


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a complete model is stored at ``path``."""
    return files.exists(spark, f"{path}/{_MANIFEST}")


def load_model(
    spark: SparkSession, path: str
) -> tuple[dict[str, Any], dict[str, Table]]:
    """Load the settings and tables written by :func:`save_model`."""
    if not has_model(spark, path):
        raise FileNotFoundError(f"No complete model is stored at {path}")
    manifest = files.read_json(spark, f"{path}/{_MANIFEST}")
    tables = {}
    for name, entry in manifest["tables"].items():
        df = spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            f"{path}/{name}"
        )
        tables[name] = Table(df, tuple(entry["key"]), entry["n_rows"], entry["n_bytes"])
    return manifest["settings"], tables
