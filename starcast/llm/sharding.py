"""Stratified sharding: every shard, and every contiguous slice of one, has the same source mix as the corpus.

The rows of each source are shuffled by a seeded hash and ranked. Row r of a source with n rows gets the
fractional rank (r + u) / n, where u in [0, 1) is drawn once per source so that small sources do not all
cluster in the middle. All rows are ordered by fractional rank and split into equally sized shards.

The global position of a source's r-th row depends only on row counts. The ordering is therefore computed on a
narrow table, texts are shuffled once, and neither a source nor the corpus is ever sorted in a single task.
Everything runs as Spark SQL.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.corpus import null_safe_key
from starcast.session import get_shuffle_partitions
from starcast.sources.tables import publish, store

# Each source, and then the global order, is split into ranges that are sorted independently. There are enough
# ranges to balance the partitions and keep each range below this many rows. This does not affect the results.
ROWS_PER_RANGE = 100_000
RANGES_PER_PARTITION = 8
# Keeps the broadcast of per-range row counts within 16 MB. Past this limit, the ranges get larger instead.
MAX_RANGES = 1_000_000

_HASH_BITS = 53


def assign_shards(
    docs: DataFrame, n_shards: int, source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and its position within the shard (``slot``), both zero-based and contiguous.

    Shard sizes differ by at most one row; with fewer rows than shards, some are empty. Nulls in
    ``source_col`` form their own stratum. Rows with null ids or texts are also assigned, duplicate rows each
    get a slot, and existing ``shard`` or ``slot`` columns are replaced. The result depends only on the rows and
    the seed, not on their order or partitioning. ``docs`` is read more than once.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, not {n_shards}")
    n_rows = max(docs.count(), 1)
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_ranges = min(
        max(RANGES_PER_PARTITION * n_partitions, n_rows // ROWS_PER_RANGE), MAX_RANGES
    )
    sort_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _HASH_BITS
    )
    non_text_cols = [
        F.col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    hashed = docs.select(
        null_safe_key(source_col).alias("stratum"),
        sort_hash.alias("draw"),
        F.xxhash64(F.to_json(F.struct(*non_text_cols))).alias("tie_break"),
        F.struct("*").alias("row"),
    ).withColumn("hash_range", F.expr(f"draw DIV {2**_HASH_BITS // n_ranges + 1}"))

    def repartition_by_hash_range(df: DataFrame) -> DataFrame:
        # A row's scaled hash approximates its fractional rank, so a task with adjacent ranges writes to few shards.
        with_partition_id = df.selectExpr(
            "*", f"int(hash_range * {n_partitions} DIV {n_ranges}) AS part"
        )
        return with_partition_id.repartitionById(n_partitions, "part")

    range_counts = store(
        hashed.groupBy("stratum", "hash_range").agg(F.count("*").alias("n"))
    ).df
    range_key = ["part", "stratum", "hash_range"]
    assigned = (
        repartition_by_hash_range(hashed)
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(*range_key).orderBy("draw", "tie_break")
            ),
        )
        .join(
            repartition_by_hash_range(
                _global_positions(range_counts, n_ranges, seed)
            ).hint("merge"),
            range_key,
        )
        .selectExpr("row", "element_at(positions, rank) AS position")
        .selectExpr("*", f"position * {n_shards} DIV {n_rows} AS shard")
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    shard_start = F.expr(f"(shard * {n_rows} + {n_shards - 1}) DIV {n_shards}")
    return assigned.select(
        *passthrough_cols,
        F.col("shard").cast("int"),
        (F.col("position") - shard_start).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the rows partitioned by shard, with each file sorted by slot, and return the data as read back."""
    return publish(
        sharded.sortWithinPartitions("shard", "slot"), path, partition_by=["shard"]
    )


def _global_positions(range_counts: DataFrame, n_ranges: int, seed: int) -> DataFrame:
    """Return the sorted global ``positions`` of the ``n`` rows in each stratum and hash range."""
    stratum_offset = f"shiftrightunsigned(xxhash64({seed}, stratum), {64 - _HASH_BITS}) / {2**_HASH_BITS}"
    fractional_ranks = (
        range_counts.selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY stratum ORDER BY hash_range) AS n_so_far",
            "sum(n) OVER (PARTITION BY stratum) AS n_stratum",
        )
        # The window puts all of a source's ranges in one partition, so redistribute them before exploding.
        .repartition(
            get_shuffle_partitions(range_counts.sparkSession), "stratum", "hash_range"
        )
        .selectExpr("*", "explode(sequence(n_so_far - n, n_so_far - 1)) AS rank")
        .selectExpr(
            "stratum",
            "hash_range",
            f"(rank + {stratum_offset}) / n_stratum AS fraction",
        )
        .withColumn("band", F.floor(F.col("fraction") * n_ranges))
    )
    # There are at most n_ranges + 1 bands, which bounds the size of this unpartitioned window and its broadcast.
    band_offsets = (
        fractional_ranks.groupBy("band")
        .count()
        .selectExpr("band", "sum(count) OVER (ORDER BY band) - count AS before")
    )
    position = "before + row_number() OVER (PARTITION BY band ORDER BY fraction, stratum) - 1 AS position"
    return (
        fractional_ranks.join(F.broadcast(band_offsets), "band")
        .selectExpr("stratum", "hash_range", position)
        .groupBy("stratum", "hash_range")
        .agg(F.sort_array(F.collect_list("position")).alias("positions"))
    )
