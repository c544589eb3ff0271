"""Helpers for building small input tables and comparing results."""

from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starcast.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of the input table ``table_name``."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table_name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_input_file(
    folder: Path, table_name: str, rows: pa.Table | Iterable[Sequence]
) -> None:
    """Append a Parquet part file to the input table ``table_name``."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    )
    # Write to a temporary file and rename it atomically so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_inputs(folder: Path, **tables: pa.Table | Iterable[Sequence]) -> str:
    """Write all input tables and return the data directory. Tables not provided are written empty."""
    for name in SCHEMAS:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def make_ratings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (user, movie, rating, time, label) rows, with sequential row IDs and null titles."""
    indexed_rows = [(row_id, *row[:4], None, row[4]) for row_id, row in enumerate(rows)]
    return spark.createDataFrame(make_arrow_table("ratings", indexed_rows))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect a Spark DataFrame into pandas via Arrow."""
    return df.toArrow().to_pandas()


def query_cte(definitions: str, cte_name: str, data_dir: str) -> pd.DataFrame:
    """Evaluate the CTE ``definitions`` in DuckDB and return the rows of ``cte_name``."""
    return run_sql(f"WITH {definitions} SELECT * FROM {cte_name}", data_dir).to_pandas()


def root_mean_square(errors: Iterable[float]) -> float:
    """Return the root mean square of in-memory values."""
    return float(np.sqrt(np.mean(np.square(errors))))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the paths of a local session's on-disk shuffle data files."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order; floats may differ by ``tolerance``."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = [
        name for name, dtype in _get_column_types(actual) if pa.types.is_floating(dtype)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), f"{name} differs"
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name} differ"
        np.testing.assert_allclose(
            actual[name], expected[name], tolerance, tolerance, err_msg=name
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(column.name, column.type) for column in table.schema]
