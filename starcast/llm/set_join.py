"""Connected components of an exact Jaccard similarity join, without comparing all pairs within a component.

:mod:`starcast.llm.set_segments` guarantees that each of two similar sets finds the other in a bucket that
it probes. A cluster of near-duplicates shares buckets, so that filter alone would still yield all its pairs.
However, pairs that are already connected cannot change the components. Each set is therefore first compared
with the *leader* (most typical bucket member) that occurs most often in the buckets it probes, which connects
most of a cluster. All candidate pairs across components are then verified, probing from the smaller component.

These pairs are never materialized as rows. Similar sets are grouped into *tiles* of bounded size, where they
form the build side (``host``). A probe-side set (``guest``) is sent once to each tile that indexes one of its
buckets, and skips the rest of a component after the first match. Skewed tiles are replicated, and their
probe rows are distributed across the replicas.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.arrays import to_list_array, list_sums, lengths_to_offsets
from starcast.llm.components import connected_components, with_root
from starcast.llm.count_join import CountSpec, join_counts
from starcast.llm.set_segments import Segments
from starcast.llm.sieve import bloom_prefilter
from starcast.llm.words import flatten_to_bytes
from starcast.operators.lookup import lookup
from starcast.operators.skew import salted_join
from starcast.sources.tables import Table, drop_scratch_tables, store, stored_briefly

# Approximate number of build-side elements that a verification task holds in memory. The probe side is streamed.
BUILD_ELEMENTS_PER_TILE = 500_000
# Approximate number of probe-side elements per tile replica, so replication adds at most 25% to the shuffle.
PROBE_ELEMENTS_PER_TILE = 2_000_000
# Approximate limit on the number of sets on each side of a tile replica, however small the sets are.
SETS_PER_TILE = 1_000

_SIGNATURES_PER_ELEMENT = 3
_EDGES_PER_BATCH = 10_000


def find_similar_components(sets: DataFrame, percent: int) -> Table:
    """Return the ``root`` of each ``node`` connected to a smaller node by similarities of at least ``percent``.

    Args:
        sets: A materialized table with a unique ``node``, its ``size`` and its ``elements``: one or more sorted
            unsigned 64-bit hashes, packed as bytes.
    """
    schema = "node bigint, size bigint, typicality float, probes array<bigint>, listings array<bigint>"
    count_spec = CountSpec(
        partial(_compute_signatures, percent),
        partial(_allocate, percent),
        schema,
        n_counters=2,
        passes=2,
    )
    allocated = join_counts(sets, F.col("size") * _SIGNATURES_PER_ELEMENT, count_spec)
    probes = store(allocated.df.select("node", F.explode("probes").alias("bucket"))).df
    all_postings = allocated.df.select(
        "node", "size", "typicality", F.explode("listings").alias("bucket")
    )
    probed_buckets = store(probes.select("bucket").distinct(), "bucket")
    postings = store(
        lookup(
            bloom_prefilter(all_postings, probed_buckets), probed_buckets, how="semi"
        )
    ).df
    drop_scratch_tables(allocated, probed_buckets)

    leader = F.max_by("node", "typicality").alias("leader")
    leaders = store(
        postings.groupBy("bucket").agg(leader, F.count("*").alias("crowd")), "bucket"
    )
    leader_hits = (
        lookup(probes, leaders.select("leader"), how="inner")
        .where("node != leader")
        .groupBy("node", "leader")
    )
    pairs = store(
        leader_hits.count()
        .groupBy("node")
        .agg(F.max_by("leader", "count").alias("leader"))
    ).df
    # Give each set its own tile, with the set as the only build row and its leader as the probe row.
    build_df = pairs.selectExpr(
        "node AS tile", "node", "1L AS weight", "node AS root", "0L AS bucket"
    ).distinct()
    probe_df = pairs.selectExpr(
        "node AS tile",
        "leader AS node",
        "0L AS weight",
        "leader AS root",
        "0L AS bucket",
    )
    roots = connected_components(_verify_candidates(build_df, probe_df, sets, percent))

    assignments = _assign_tiles(lookup(postings, leaders, how="inner"), roots)
    rank = F.struct("weight", "root")
    build_df = store(
        lookup(
            postings.select("bucket", "node"),
            assignments.select("weight", "root", "tile"),
        )
    ).df
    max_ranks = store(
        build_df.groupBy("bucket").agg(F.max(rank).alias("top")), "bucket"
    )
    # A set that is not indexed in any probed bucket has no match, since a similar set would have probed one.
    with stored_briefly(
        lookup(probes, assignments.select("size", "weight", "root"), how="inner")
    ) as ranked:
        # A bucket's top-ranked component has nothing to probe, so drop it before the join fans out to every tile.
        active_probes = store(
            lookup(ranked, max_ranks, how="inner")
            .where(rank < F.col("top"))
            .drop("top")
        )
    if not active_probes.n_rows:
        return roots
    tile_max_ranks = build_df.groupBy("bucket", "tile").agg(F.max(rank).alias("top"))
    probe_df = store(
        salted_join(active_probes.df, tile_max_ranks, "bucket").where(
            rank < F.col("top")
        )
    ).df
    probed_tiles = store(
        probe_df.select("bucket", "tile").distinct(), ["bucket", "tile"]
    )
    edges = store(
        _verify_candidates(
            *_split_skewed_tiles(lookup(build_df, probed_tiles, how="semi"), probe_df),
            sets,
            percent,
        )
    )
    return connected_components(roots.df.union(edges.df)) if edges.n_rows else roots


def _assign_tiles(postings: DataFrame, roots: Table) -> Table:
    """Return each indexed set's component ``root``, component size in indexed sets (``weight``) and build ``tile``.

    Sets share tiles if the leaders of their largest buckets are connected, so a large bucket is
    spread over as few tiles as can hold it.
    """
    leaders = (
        postings.groupBy("node", "size")
        .agg(F.max_by("leader", "crowd"))
        .toDF("member", "size", "node")
    )
    leader_roots = store(
        with_root(leaders, roots).selectExpr("member AS node", "size", "root AS family")
    ).df
    members = store(with_root(leader_roots, roots)).df
    weights = store(members.groupBy("root").agg(F.count("*").alias("weight")), "root")
    tile_counts = members.groupBy("family").agg(
        _required_partitions(BUILD_ELEMENTS_PER_TILE).alias("n_tiles")
    )
    tile = F.xxhash64("family", F.pmod(F.xxhash64("node"), "n_tiles")).alias("tile")
    joined = lookup(members, weights, store(tile_counts, "family"))
    return store(joined.select("node", "size", "weight", "root", tile), "node")


def _split_skewed_tiles(
    build_df: DataFrame, probe_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt tiles whose probe side is too large for one task: replicate the build rows and split the probe rows."""
    distinct_probes = probe_df.select("tile", "node", "size").distinct()
    replica_counts = distinct_probes.groupBy("tile").agg(
        _required_partitions(PROBE_ELEMENTS_PER_TILE).alias("n_copies")
    )
    skewed = store(replica_counts.where("n_copies > 1"), "tile")
    if not skewed.n_rows:
        return build_df, probe_df
    n_copies = F.coalesce("n_copies", F.lit(1))
    replicated = lookup(store(build_df).df, skewed).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_copies - 1))
    )
    salted = lookup(probe_df, skewed).withColumn(
        "copy", F.pmod(F.xxhash64("tile", "node"), n_copies)
    )
    salted_tile = F.xxhash64("tile", "copy")
    return replicated.withColumn("tile", salted_tile), salted.withColumn(
        "tile", salted_tile
    )


def _required_partitions(max_elements: int) -> Column:
    """Return an aggregate for the number of partitions needed to stay within the element and set limits."""
    return F.ceil(
        F.greatest(F.sum("size") / max_elements, F.count("*") / SETS_PER_TILE)
    )


def _verify_candidates(
    build_df: DataFrame, probe_df: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return edges between the roots of probe sets and similar, higher-ranked build sets sharing a tile and bucket."""
    key_cols = ["tile", "node", "weight", "root"]
    combined = build_df.select(*key_cols, "bucket", F.lit(False)).union(
        probe_df.select(*key_cols, "bucket", F.lit(True))
    )
    grouped = combined.toDF(*key_cols, "bucket", "is_guest").groupBy(
        *key_cols, "is_guest"
    )
    tile_members = store(grouped.agg(F.collect_list("bucket").alias("buckets"))).df
    # The join key is skewed because a cluster's leader appears in the tile of every member.
    rows = salted_join(tile_members, sets.select("node", "elements"), "node")
    partitioned = rows.repartition("tile").sortWithinPartitions("tile", "is_guest")
    return partitioned.mapInArrow(
        partial(_compare, percent), "host bigint, guest bigint"
    )


def _compare(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_edges() -> Iterator[tuple[int, int]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (_, is_probe_side), group in groupby(rows, itemgetter("tile", "is_guest")):
            if not is_probe_side:
                tile_index = _TileIndex(list(group))
                continue
            for probe in group:
                yield from (
                    (root, probe["root"])
                    for root in tile_index.linked_roots(probe, percent)
                )

    for edges in batched(iter_edges(), _EDGES_PER_BATCH):
        yield pa.record_batch(list(np.array(edges, np.int64).T), ["host", "guest"])


class _TileIndex:
    """Inverted index from bucket to the build-side sets of one tile."""

    def __init__(self, build_rows: list[dict]):
        self.sets = [np.frombuffer(row["elements"], np.uint64) for row in build_rows]
        self.sizes = np.array([len(elements) for elements in self.sets])
        self.weights, self.roots = np.array(
            [(row["weight"], row["root"]) for row in build_rows]
        ).T
        postings = defaultdict(list)
        for i, row in enumerate(build_rows):
            for bucket in row["buckets"]:
                postings[bucket].append(i)
        self.listed = {
            bucket: np.array(indices) for bucket, indices in postings.items()
        }

    def linked_roots(self, probe: dict, percent: int) -> Iterator[int]:
        """Yield the roots of higher-ranked components that contain a set similar to ``probe``."""
        probe_set = np.frombuffer(probe["elements"], np.uint64)
        is_candidate = np.zeros(len(self.sets), bool)
        for bucket in probe["buckets"]:
            is_candidate[self.listed[bucket]] = True
        is_candidate &= (self.weights > probe["weight"]) | (
            self.weights == probe["weight"]
        ) & (self.roots > probe["root"])
        is_candidate &= 100 * np.minimum(
            self.sizes, len(probe_set)
        ) >= percent * np.maximum(self.sizes, len(probe_set))
        batch_size = 1
        while is_candidate.any():
            batch_size *= 4
            candidates = np.flatnonzero(is_candidate)[:batch_size]
            is_candidate[candidates] = False
            sizes = self.sizes[candidates]
            elements = np.concatenate([self.sets[i] for i in candidates])
            is_shared = (
                np.take(probe_set, np.searchsorted(probe_set, elements), mode="clip")
                == elements
            )
            overlap = list_sums(is_shared, lengths_to_offsets(sizes))
            for root in set(
                self.roots[
                    candidates[
                        100 * overlap >= percent * (len(probe_set) + sizes - overlap)
                    ]
                ].tolist()
            ):
                is_candidate &= self.roots != root
                yield root


def _build_segments(sets: pa.RecordBatch, percent: int) -> Segments:
    data, bounds = flatten_to_bytes(sets["elements"])
    return Segments.of(data.view(np.uint64), bounds // 8, percent)


def _compute_signatures(
    percent: int, sets: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    return _build_segments(sets, percent).signatures()


def _allocate(percent: int, sets: pa.RecordBatch, totals: np.ndarray) -> pa.RecordBatch:
    """Compute each set's typicality and buckets. Sets with no bucket to probe cannot match and are dropped."""
    segments = _build_segments(sets, percent)
    probes, postings = (
        to_list_array(*selected, len(sets)) for selected in segments.buckets(totals)
    )
    columns = {
        "typicality": segments.typicality(totals),
        "probes": probes,
        "listings": postings,
    }
    allocated = pa.record_batch({"node": sets["node"], "size": sets["size"]} | columns)
    return allocated.filter(pc.greater(pc.list_value_length(probes), 0))
