"""Group near-duplicate embeddings by cosine similarity using random-hyperplane LSH.

A signature has one bit per random hyperplane, indicating which side the vector lies on (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms"). Vectors with the same label and the same signature in any
hash table are candidate pairs, which are then verified by exact cosine similarity.

Identical vectors are deduplicated before hashing. Large buckets are split into blocks (``strip``), and each
pair of blocks is compared in one matrix multiplication. A pair is counted only in the first table where it
collides. Candidate pairs are never shuffled: each task emits a neighbor count per vector and a spanning forest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.arrays import run_offsets, rebatch_by_group
from starcast.functions.vectors import from_matrix, to_matrix
from starcast.llm.components import (
    connected_components,
    spanning_edges,
    with_component_min,
)
from starcast.operators.lookup import lookup
from starcast.session import short_lived_shuffles
from starcast.sources.tables import store, materialize_result


@dataclass(frozen=True)
class LshSettings:
    """Similarity threshold and tuning parameters for locality-sensitive hashing.

    Attributes:
        min_cosine: Minimum cosine similarity for two vectors to match.
        recall: Probability of finding a pair exactly at the threshold. More similar pairs have higher recall.
        bits: Hyperplanes per table, at most 32. With 24, a billion unrelated vectors average 60 per bucket.
        strip: Approximate number of vectors per block when a bucket is split for matrix multiplication.
        seed: Random seed for the hyperplanes.
    """

    min_cosine: float = 0.98
    recall: float = 0.99
    bits: int = 24
    strip: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine < 1
            and 0 < self.recall < 1
            and 0 < self.bits <= 32
            and self.strip > 0
        ):
            raise ValueError(f"A setting is out of range: {self}")

    @property
    def n_tables(self) -> int:
        """Number of hash tables needed to reach the target recall."""
        collision_prob = (1 - math.acos(self.min_cosine) / math.pi) ** self.bits
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))


DEFAULT_SETTINGS = LshSettings()


def group_similar_vectors(
    vectors: DataFrame, settings: LshSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match vectors within each ``label`` by cosine similarity and group them into connected components.

    Similarity is computed in double precision. A row has no matches if its label is null, or its
    ``embedding`` is null, all zeros, or contains a null or non-finite value. Vectors of different dimensions
    never match. Duplicate rows match each other. Only ``vec_id``, ``label`` and ``embedding`` are read. Empty
    input produces empty output.

    Returns:
        One row per input row with ``vec_id``, ``n_links`` (the number of other rows it matches),
        ``component_id`` (the smallest id in its component) and ``kept`` (whether it has that id).
    """
    with short_lived_shuffles(vectors.sparkSession):
        return materialize_result(
            vectors.sparkSession, partial(_compute_groups, vectors, settings)
        ).df


def _compute_groups(vectors: DataFrame, settings: LshSettings) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    # Two 64-bit hashes form a 128-bit deduplication key, making collisions negligible.
    digests = {
        f"digest_{seed}": F.xxhash64(F.lit(seed), "label", "embedding")
        for seed in (1, 2)
    }
    input_df = vectors.select("vec_id", "label", "embedding")
    valid_df = input_df.where(is_valid).withColumns(digests)
    first_value_aggs = [F.first(name).alias(name) for name in ("label", "embedding")]
    deduped_df = valid_df.groupBy(*digests).agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first"), *first_value_aggs
    )
    hashed_df = deduped_df.withColumn("signatures", _lsh_signatures(settings))
    distinct_df = store(
        hashed_df.withColumn("node", F.monotonically_increasing_id()), "node"
    ).df

    tile_keys = ["bucket", "left", "right"]
    bucketed_df = (
        distinct_df.select("node", "copies", "embedding", "signatures")
        .join(_assign_buckets(distinct_df, settings.strip), "node")
        .select("node", "copies", "embedding", "signatures", F.inline("seats"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_strips") - 1)))
        .withColumns(
            {"left": F.least("strip", "other"), "right": F.greatest("strip", "other")}
        )
    )
    tiles_df = bucketed_df.repartition(*tile_keys).sortWithinPartitions(*tile_keys)
    matches_df = store(
        tiles_df.mapInArrow(
            partial(_verify_candidates, settings),
            "node long, n_found long, reaches long",
        )
    ).df

    components = connected_components(matches_df.select("node", "reaches"))
    nodes_df = with_component_min(
        distinct_df.select("node", *digests, "copies", "first"), components, "first"
    )
    match_counts_df = nodes_df.join(
        matches_df.groupBy("node").agg(F.sum("n_found").alias("n_found")),
        "node",
        "left",
    )
    groups_df = match_counts_df.selectExpr(
        *digests,
        "copies - 1 + coalesce(n_found, 0) AS n_links",
        "least AS component_id",
    )
    assigned_df = lookup(
        valid_df.select("vec_id", *digests), store(groups_df, list(digests))
    ).drop(*digests)
    invalid_df = input_df.where(~is_valid.eqNullSafe(True)).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return assigned_df.unionByName(invalid_df).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def _lsh_signatures(settings: LshSettings) -> Column:
    """Compute one LSH signature per table, with the vector's dimension encoded in the high 32 bits."""

    @F.arrow_udf("array<bigint>")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        lengths = np.asarray(pc.list_value_length(vectors))
        signatures = np.empty((len(vectors), settings.n_tables), np.int64)
        for dims in np.unique(lengths).tolist():
            hyperplanes = np.random.default_rng(settings.seed).normal(
                size=(dims, settings.n_tables * settings.bits)
            )
            is_positive = (
                _rescale_vectors(vectors.filter(lengths == dims)) @ hyperplanes > 0
            )
            sign_bits = is_positive.reshape(-1, settings.n_tables, settings.bits)
            signatures[lengths == dims] = (
                sign_bits @ (1 << np.arange(settings.bits)) | dims << 32
            )
        return from_matrix(signatures)

    return compute_signatures("embedding")


def _assign_buckets(distinct_df: DataFrame, block_size: int) -> DataFrame:
    """Collect each vector's (table, bucket, block count, block index) into ``seats``, skipping singleton buckets."""
    bucket_keys = ["label", "table", "signature"]
    signatures_df = distinct_df.select(
        "node", "label", F.posexplode("signatures").alias("table", "signature")
    )
    collisions_df = signatures_df.groupBy(*bucket_keys).count().where("count > 1")
    buckets_df = collisions_df.selectExpr(
        *bucket_keys,
        "monotonically_increasing_id() AS bucket",
        f"ceil(count / {block_size}) AS n_strips",
    )
    assignment = F.struct(
        "table",
        "bucket",
        "n_strips",
        F.pmod(F.xxhash64("node"), "n_strips").alias("strip"),
    )
    return (
        lookup(signatures_df, store(buckets_df, bucket_keys), how="inner")
        .groupBy("node")
        .agg(F.collect_list(assignment).alias("seats"))
    )


def _verify_candidates(
    settings: LshSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "bucket", "left", "right"):
        node, copies, table, bucket, block, left, right = (
            np.asarray(batch[name])
            for name in ("node", "copies", "table", "bucket", "strip", "left", "right")
        )
        signatures = np.asarray(pc.list_flatten(batch["signatures"])).reshape(
            len(batch), -1
        )
        n_matches = np.zeros(len(batch), np.int64)
        root_indices = np.arange(len(batch))
        for start, end in pairwise(run_offsets(bucket, left, right)):
            rows, columns = (
                start + np.flatnonzero(block[start:end] == side[start])
                for side in (left, right)
            )
            is_new_pair = (rows[:, None] < columns) | (left[start] < right[start])
            for prior_signatures in signatures.T[: table[start]]:
                is_new_pair &= prior_signatures[rows, None] != prior_signatures[columns]
                if not is_new_pair.any():
                    break
            if not is_new_pair.any():
                continue
            vectors = _rescale_vectors(batch["embedding"][start:end])
            a = vectors[rows - start]
            b = vectors[columns - start]
            cosines = (
                a
                @ b.T
                / np.sqrt(np.outer(np.sum(a * a, axis=1), np.sum(b * b, axis=1)))
            )
            is_match = is_new_pair & (cosines >= settings.min_cosine)
            n_matches[rows] += is_match @ copies[columns]
            n_matches[columns] += copies[rows] @ is_match
            match_rows, match_columns = np.nonzero(is_match)
            matched_indices, matched_roots = spanning_edges(
                rows[match_rows], columns[match_columns]
            )
            root_indices[matched_indices] = matched_roots
        yield pa.record_batch(
            {"node": node, "n_found": n_matches, "reaches": node[root_indices]}
        ).filter(n_matches > 0)


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Scale each vector by a power of two, which is lossless, so that squaring its values cannot overflow."""
    matrix = to_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
