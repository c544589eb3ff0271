"""Dense 32-bit indexes for 64-bit ids, as required by sparse-matrix libraries."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.errors import TooManyIdsError
from starcast.operators.ordering import number_rows
from starcast.sources.tables import Table

MAX_INDEXES = 2**31


def dense_index(ids: DataFrame, key: Sequence[str], name: str) -> Table:
    """Assign consecutive zero-based indexes to rows that are unique on ``key``, in ascending key order.

    Raises:
        TooManyIdsError: If the index would overflow 32 bits. Distinct ids never share an index.
    """
    numbered = number_rows(ids, key, name)
    if numbered.n_rows > MAX_INDEXES:
        raise TooManyIdsError(
            f"{numbered.n_rows} values of {key[0]} do not fit a 32-bit index"
        )
    indexed_df = numbered.df.withColumn(name, F.col(name).cast("int"))
    return replace(numbered, df=indexed_df).keyed_by(key)
