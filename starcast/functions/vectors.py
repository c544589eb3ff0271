"""Vector operations on array columns, and conversions to and from NumPy inside tasks."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def build_vector(exprs: Iterable[str]) -> Column:
    """Build an array column from SQL expressions or aggregates.

    Unlike ``zip_with`` and ``aggregate``, explicit per-element expressions support codegen.
    They also allow partial aggregation of vector sums before a shuffle.
    """
    return F.expr(f"array({', '.join(exprs)})")


def dot(left: str, right: str, dims: int) -> Column:
    """Compute the dot product of two vector columns in double precision; null if either is null."""
    return F.expr(
        " + ".join(f"double({left}[{k}]) * {right}[{k}]" for k in range(dims))
    )


def l2_norm(vector: str, dims: int) -> Column:
    """Compute the Euclidean norm of a vector column."""
    return F.sqrt(dot(vector, vector, dims))


def multiply_by_matrix(vector: str, matrix: np.ndarray) -> Column:
    """Multiply a row vector by a small constant matrix."""

    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return from_matrix(to_matrix(vectors) @ matrix)

    return multiply(vector)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def pack_rows(values: np.ndarray) -> pa.BinaryArray:
    """Serialize each row of an array as float32 bytes, which Spark transfers much faster than a list."""
    data = np.ascontiguousarray(values, np.float32)
    offsets = np.arange(len(data) + 1, dtype=np.int32) * data[:1].nbytes
    return pa.Array.from_buffers(
        pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def unpack_rows(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialize a non-empty column produced by :func:`pack_rows` into a writable matrix."""
    return np.frombuffer(bytearray().join(packed.to_pylist()), np.float32).reshape(
        len(packed), -1
    )
