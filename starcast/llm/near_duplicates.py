"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles, without sketches.

Shingles are 64-bit hashes, and documents with identical shingle sets share one representative. A set cannot match
any other if too many of its shingles are unique to it. Counting only the shingles at the low end of the hash
range is enough to prune most sets this way. All remaining candidates go through the similarity join in
:mod:`starcast.llm.set_join`, so pruning saves work without changing the result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.arrays import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    is_run_start,
)
from starcast.llm.components import with_component_min
from starcast.llm.corpus import ROW_KEY, to_keyed_rows, row_key
from starcast.llm.set_join import find_similar_components
from starcast.llm.sieve import bloom_filter_join, bloom_join
from starcast.llm.words import to_binary_array, chunk_batches, ngram_hashes, split_words
from starcast.operators.lookup import filter_keys, lookup
from starcast.operators.reports import union_all
from starcast.session import short_lived_shuffles
from starcast.sources.tables import (
    Table,
    drop_scratch_tables,
    store,
    materialize_result,
)

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

# The counted fraction of the hash range is this multiple of the fraction of a set that a match may be missing.
_COUNTED_MARGIN = 1.5
# Only one pass's shuffle is on disk at a time.
_COUNTING_PASSES = 2
# Shingle hashes are truncated to 48 bits for counting. A collision only makes a shingle look shared, which can add
# candidates to the exact join but never remove any. At 100 TB of text, one shingle in fifteen collides.
_UNCOUNTED_BITS = 16


def group_near_duplicates(
    docs: DataFrame,
    percent: int = MIN_SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Link documents with a Jaccard similarity of at least ``percent`` and group them into connected components.

    Texts are tokenized on ASCII whitespace with ASCII letters lowercased. A text shorter than ``shingle_words``
    forms a single shingle. Null texts and texts without words have no shingles and match nothing. Columns other
    than ``doc_id`` and ``text`` are ignored, and empty input produces no groups. Each text is processed in
    memory, using about 20 bytes per input byte.

    Returns:
        One row per input row, including duplicates: ``doc_id``, ``n_shingles`` (distinct shingle count),
        ``component_id`` (the group's minimum id, null only if all its ids are), ``is_first`` (true for the group's
        first row by id and text, and its duplicates), and the columns of :data:`starcast.llm.corpus.ROW_KEY`.
    """
    if not 0 < percent <= 100:
        raise ValueError(
            f"The similarity must be above 0 and at most 100 percent, not {percent}"
        )
    with short_lived_shuffles(docs.sparkSession):
        return materialize_result(
            docs.sparkSession, partial(_compute_groups, docs, percent, shingle_words)
        ).df


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = MIN_SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep one row per group from :func:`group_near_duplicates`, preserving all columns."""
    groups = group_near_duplicates(docs, percent, shingle_words).where("n_shingles > 0")
    duplicate_keys = (
        groups.groupBy(*ROW_KEY, "is_first")
        .count()
        .where("NOT is_first OR count > 1")
        .drop("count")
    )
    duplicate_keys = store(duplicate_keys, ROW_KEY, n_repeated=F.count_if("is_first"))
    rows = to_keyed_rows(docs)
    deduplicated = bloom_filter_join(rows, duplicate_keys, "anti")
    if duplicate_keys.metrics["n_repeated"]:
        deduplicated = deduplicated.union(
            bloom_join(
                rows, filter_keys(duplicate_keys, "is_first"), "semi"
            ).dropDuplicates(ROW_KEY)
        )
    return deduplicated.select("row.*")


def _compute_groups(docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint"), *row_key(), "text")
    schema = "doc_id bigint, id_key bigint, text_key bigint, size bigint, digest binary, lowest array<bigint>"
    summaries = texts.mapInArrow(
        partial(_summarize_shingle_sets, shingle_words, percent), schema
    )
    summary_table = store(
        summaries.withColumn("node", F.monotonically_increasing_id()), "node"
    )
    rows = store(summary_table.df.drop("lowest"), "node").df
    doc_key = F.struct(*ROW_KEY, "doc_id")
    non_empty_rows = rows.where("size > 0")

    dedup_aggs = (
        F.min(doc_key).alias("first"),
        F.min("node").alias("node"),
        (F.count("*") > 1).alias("is_repeated"),
    )
    distinct_rows = non_empty_rows.groupBy("digest", "size", *ROW_KEY).agg(*dedup_aggs)
    first_per_set = distinct_rows.groupBy("digest", "size").agg(
        F.min(F.struct("first", "node", "is_repeated")).alias("best")
    )
    representatives = store(first_per_set.select("digest", "size", "best.*"), "node").df
    duplicate_nodes = store(
        non_empty_rows.select("node").join(representatives, "node", "anti"), "node"
    )
    candidates = _filter_candidate_sets(
        representatives,
        bloom_filter_join(
            summary_table.df.select("node", "lowest"), duplicate_nodes, "anti"
        ),
        percent,
    )
    drop_scratch_tables(summary_table)

    candidate_texts = bloom_filter_join(texts.drop("doc_id"), candidates, "semi")
    distinct_texts = (
        candidate_texts.dropDuplicates(ROW_KEY)
        if candidates.metrics["n_repeated"]
        else candidate_texts
    )
    shingled = distinct_texts.mapInArrow(
        partial(_build_shingle_set_batches, shingle_words),
        "id_key long, text_key long, size long, elements binary",
    )
    sets = store(
        shingled.withColumn("node", F.monotonically_increasing_id()), "node"
    ).df
    roots = find_similar_components(sets.drop(*ROW_KEY), percent)

    set_keys = representatives.select("digest", "first", "first.*")
    component_mins = with_component_min(
        set_keys.join(sets.select(*ROW_KEY, "node"), ROW_KEY), roots, "first"
    ).select("digest", "least")
    group_labels = set_keys.join(component_mins, "digest", "left").select(
        "digest", F.coalesce("least", "first").alias("least")
    )
    labeled_rows = lookup(non_empty_rows, store(group_labels, "digest"))
    return labeled_rows.unionByName(
        rows.where("size = 0").withColumn("least", doc_key)
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("least.doc_id").alias("component_id"),
        (F.col("least") == doc_key).alias("is_first"),
        *ROW_KEY,
    )


def _filter_candidate_sets(
    representatives: DataFrame, counted: DataFrame, percent: int
) -> Table:
    """Prune distinct sets known to have too many unique shingles to match another, and return the rest."""
    shingles = counted.select("node", F.explode("lowest").alias("shingle"))

    def count_unique_shingles(pass_idx: int) -> DataFrame:
        by_shingle = shingles.where(
            F.col("shingle") % _COUNTING_PASSES == pass_idx
        ).groupBy("shingle")
        frequencies = by_shingle.agg(
            F.count("*").alias("n_holders"), F.min("node").alias("node")
        )
        return store(frequencies.where("n_holders = 1").groupBy("node").count()).df

    unique_counts = (
        union_all(map(count_unique_shingles, range(_COUNTING_PASSES)))
        .groupBy("node")
        .agg(F.sum("count").alias("n_own"))
    )
    candidates = representatives.join(unique_counts, "node", "left").where(
        f"100 * (size - ifnull(n_own, 0)) >= {percent} * size"
    )
    candidate_keys = candidates.select("first.*", "is_repeated").drop("doc_id")
    return store(candidate_keys, ROW_KEY, n_repeated=F.count_if("is_repeated"))


def _shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a flat array with offsets."""
    words = split_words(texts)
    counts = np.maximum(words.counts - n + 1, np.minimum(words.counts, 1))
    shingles = ngram_hashes(words.hashes(), words.offsets, n)[-1][
        concat_ranges(words.offsets[1:] - counts, counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = is_run_start(shingles, parent_indices(counts))
    return shingles[is_first_occurrence], lengths_to_offsets(
        list_sums(is_first_occurrence, offsets)
    )


def _summarize_shingle_sets(
    n: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each text with the size and digest of its shingle set, plus the shingles counted for pruning."""
    max_hash = int(min(_COUNTED_MARGIN * (101 - percent) / 100, 1) * 2**64) - 1
    for batch in chunk_batches(batches):
        shingles, offsets = _shingle_sets(batch["text"], n)
        is_counted = shingles <= max_hash
        counted_offsets = lengths_to_offsets(list_sums(is_counted, offsets)).astype(
            np.int32
        )
        columns = {
            "size": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "lowest": pa.ListArray.from_arrays(
                counted_offsets,
                (shingles[is_counted] >> _UNCOUNTED_BITS).view(np.int64),
            ),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", *ROW_KEY)} | columns
        )


def _build_shingle_set_batches(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        shingles, offsets = _shingle_sets(batch["text"], n)
        columns = {
            "size": np.diff(offsets),
            "elements": to_binary_array(shingles.view(np.uint8), 8 * offsets),
        }
        yield pa.record_batch({name: batch[name] for name in ROW_KEY} | columns)
