"""Corpus table readers, row keys, and size-bounded sampling for model fitting."""

from collections import Counter, defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.sources.inputs import get_table_path

# Composite key: rows that match on these columns have the same ID and text.
ROW_KEY = ["id_key", "text_key"]

# Per-row overhead counted toward the sample size, in addition to the text.
_ROW_BYTES = 64
_BUCKETS_PER_DOUBLING = 64


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations`` with all its columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def row_key() -> list[Column]:
    """Return the non-null column expressions for :data:`ROW_KEY`. Null IDs sort last.

    Duplicate texts have different IDs, so joining on this key spreads them across tasks and avoids skew.
    """
    null_id_sentinel = F.lit(2**63 - 1)
    return [
        F.coalesce("doc_id", null_id_sentinel).alias("id_key"),
        F.xxhash64("text").alias("text_key"),
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the row key and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*row_key(), F.struct("*").alias("row"))


def null_safe_key(column: str) -> Column:
    """Encode a column as a non-null string join key, so that nulls match each other."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of a text, or 0 if it is null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def sample_texts(
    docs: DataFrame, labels: DataFrame | None, max_bytes: int, seed: int = 0
) -> DataFrame:
    """Draw a seeded sample of whole texts, limited to ``max_bytes`` per class.

    IDs are hashed into buckets, each about 1% wider than the previous one, so roughly 4,000 buckets suit a corpus
    of any size. One pass computes the bucket sizes, then buckets are selected in order if they still fit the budget.

    Args:
        docs: The documents to sample. Those with null or empty text are excluded.
        labels: One row per eligible ``doc_id``, with a low-cardinality numeric ``label``.
            If None, all documents get the label 0.

    Returns:
        A DataFrame with ``label`` and ``text`` columns.
    """

    def add_labels(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("label", F.lit(0))
            if labels is None
            else df.join(labels, "doc_id")
        )

    id_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 2) + 1
    bucket = F.floor(F.log2(id_hash) * _BUCKETS_PER_DOUBLING).alias("lot")
    texts_df = docs.where(text_bytes() > 0).select("doc_id", bucket, "text")
    sizes_df = add_labels(
        texts_df.select("doc_id", "lot", (text_bytes() + _ROW_BYTES).alias("size"))
    )

    used_bytes = Counter()
    selected_buckets = defaultdict(list)
    for label, bucket_id, size in sorted(
        sizes_df.groupBy("label", "lot").sum("size").collect()
    ):
        if used_bytes[label] + size <= max_bytes:
            used_bytes[label] += size
            selected_buckets[label].append(bucket_id)
    sample_filter = " OR ".join(
        f"label = {label} AND {_bucket_filter_sql(bucket_ids)}"
        for label, bucket_ids in selected_buckets.items()
    )
    if labels is None:
        return (
            add_labels(texts_df).where(sample_filter or "false").select("label", "text")
        )
    bucket_filter = _bucket_filter_sql(
        bucket_id
        for bucket_ids in selected_buckets.values()
        for bucket_id in bucket_ids
    )
    # Each sampled ID uses at least _ROW_BYTES of its class's budget, which bounds the broadcast size.
    sampled_ids_df = (
        sizes_df.where(bucket_filter)
        .where(sample_filter or "false")
        .select("doc_id", "label")
        .distinct()
    )
    return texts_df.join(F.broadcast(sampled_ids_df), "doc_id").select("label", "text")


def _bucket_filter_sql(bucket_ids: Iterable[int]) -> str:
    return f"lot IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
