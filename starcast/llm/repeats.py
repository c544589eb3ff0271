"""Exact substring deduplication: find and remove every fixed-length substring that is repeated in a corpus.

Repeated substrings are the suffixes that share a bucket once the suffix array is sorted to that depth. A
corpus-wide suffix array would take eight bytes per input byte, so partial arrays are built for candidates only:

1. A *window* is the substring of that length at a given position. Its *anchor* is the minimum hash of its
   q-grams (a minimizer), so equal windows fall in the same bucket. Consecutive windows usually share an
   anchor and are grouped into a *segment*.
2. A segment that is alone in its bucket contains no repeat unless it is periodic, so periodic segments count
   twice. Duplicate segments, identified by 64-bit hashes of both anchor and content, are marked as repeats
   in full and reduced to one representative.
3. The remaining segments are partitioned by bucket, and :mod:`starcast.llm.bucket_refinement` sorts their
   suffixes.
4. A bucket that is too large for one task is split by repeating these steps on its segments with longer
   q-grams. At the last level the q-gram is the whole window, so each bucket holds one distinct substring.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    slices_by_size,
    concat_ranges,
    run_offsets,
    rebatch_by_group,
)
from starcast.llm.bucket_refinement import sort_suffixes
from starcast.llm.corpus import ROW_KEY, to_keyed_rows, row_key, text_bytes
from starcast.llm.sieve import bloom_join, bloom_prefilter
from starcast.llm.words import (
    CHUNK_BYTES,
    to_binary_array,
    sliding_uint64_windows,
    flatten_to_bytes,
    chunk_batches,
    release_unused_memory,
)
from starcast.operators.lookup import lookup
from starcast.operators.reports import union_all
from starcast.session import short_lived_shuffles
from starcast.sources.tables import (
    Table,
    drop_scratch_tables,
    store,
    materialize_result,
)

MIN_REPEAT_BYTES = 200
# Buckets with more distinct segments than this are split further.
MAX_BUCKET_SEGMENTS = 4096

# Batch sizes for hashing and sorting, chosen to fit in the CPU cache.
_HASH_BATCH_BYTES = 2**15
_SORT_BATCH_BYTES = 2**17
# Identifies a chunk, the text searched at one level: a whole document, or a segment starting at an offset.
_CHUNK_KEY = [*ROW_KEY, "offset"]
_CHUNK_KEY_SCHEMA = "id_key bigint, text_key bigint, offset int"


def find_repeats(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    max_bucket: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Add a ``spans`` column with the maximal byte ranges covered by repeated ``length``-byte substrings.

    The other occurrence may be in the same text or in a duplicate row. Occurrences may overlap but never cross
    a document boundary. All of them are reported, including the first. Each span has a zero-based ``start``
    and an exclusive ``end``, in UTF-8 bytes. Null, empty and short texts have no spans. An existing ``spans``
    column is replaced, and empty input gives empty output. Several full copies of a text are held in memory.
    ``max_bucket`` only affects how the work is partitioned.
    """
    if length < 1:
        raise ValueError(f"A repeat must be at least one byte long, not {length}")
    with short_lived_shuffles(docs.sparkSession):
        spans = materialize_result(
            docs.sparkSession,
            partial(_find_repeat_spans, docs, length, max_bucket),
            ROW_KEY,
        )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != "spans"
    ]
    joined = bloom_join(to_keyed_rows(docs), spans, "left")
    return joined.select(
        *passthrough_cols, F.coalesce("spans", F.array()).alias("spans")
    )


def bytes_outside_spans(
    text: Column | str, spans: Column | str, whole_characters: bool = False
) -> Column:
    """Concatenate the bytes of ``text`` that are not covered by any span. Null text gives empty bytes.

    With ``whole_characters``, partially covered characters are also removed, so the result is valid UTF-8.
    """

    @F.arrow_udf("binary")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        data, bounds = flatten_to_bytes(texts)
        base = bounds[np.asarray(pc.list_parent_indices(span_lists))]
        starts, ends = (
            base + np.asarray(edge) for edge in pc.list_flatten(span_lists).flatten()
        )
        for _ in range(3 if whole_characters else 0):
            starts -= data[starts] & 0xC0 == 0x80
            ends += np.take(data, ends, mode="wrap") & 0xC0 == 0x80
        starts[1:] = np.maximum(starts[1:], ends[:-1])
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        n_removed = list_sums(
            ends - starts,
            lengths_to_offsets(np.asarray(pc.list_value_length(span_lists))),
        )
        return to_binary_array(data[keep_mask], bounds - lengths_to_offsets(n_removed))

    # Mark as nondeterministic so Spark doesn't evaluate the UDF twice when its result is both filtered and selected.
    return remove_spans.asNondeterministic()(text, spans)


def remove_repeats(docs: DataFrame, length: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove the ``spans`` of :func:`find_repeats` from ``text`` at character boundaries, preserving nulls."""
    cleaned_text = bytes_outside_spans("text", "spans", whole_characters=True).cast(
        "string"
    )
    return find_repeats(docs, length).withColumn(
        "text", F.when(F.col("text").isNotNull(), cleaned_text)
    )


def _find_repeat_spans(docs: DataFrame, length: int, max_bucket: int) -> DataFrame:
    """Return the ``spans`` of each row key that has at least one repeat."""
    full_text_cols = F.lit(0).alias("offset"), F.col("text").cast("binary").alias(
        "data"
    )
    chunks = docs.where(text_bytes() >= length).select(*row_key(), *full_text_cols)
    repeat_dfs = []
    for q in sorted({max(length // 3, 1), length - length // 12, length}):
        duplicates, segments = _deduplicate_segments(chunks, length, q)
        is_oversized = (F.col("bucket_size") > max_bucket) & F.lit(q < length)
        buckets = (
            segments.df.where(~is_oversized)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        repeat_dfs += [
            duplicates,
            buckets.mapInArrow(
                partial(_refine_buckets, length), f"{_CHUNK_KEY_SCHEMA}, size int"
            ),
        ]
        if (segments.metrics["largest"] or 0) <= max_bucket:
            break
        chunks = segments.df.where(is_oversized).select(*_CHUNK_KEY, "data")
    ranges = (
        union_all(repeat_dfs)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("offset", "size")).alias("covers"))
    )
    return ranges.mapInArrow(
        _merge_spans,
        "id_key bigint, text_key bigint, spans array<struct<start: int, end: int>>",
    )


def _deduplicate_segments(
    chunks: DataFrame, length: int, q: int
) -> tuple[DataFrame, Table]:
    """Return the byte ranges of duplicate segments, and the bytes of distinct segments that share a bucket."""
    schema = f"{_CHUNK_KEY_SCHEMA}, start int, size int, anchor bigint, content bigint, weight tinyint"
    all_segments = store(
        chunks.mapInArrow(partial(_split_into_segments, length, q), schema)
    )
    shared_buckets = store(
        _find_shared_buckets(all_segments.df).select("anchor"), "anchor"
    )
    candidates = store(
        lookup(
            bloom_prefilter(all_segments.df, shared_buckets), shared_buckets, how="semi"
        )
    ).df
    drop_scratch_tables(all_segments, shared_buckets)

    first_aggs = [
        F.first(name).alias(name) for name in (*_CHUNK_KEY, "start", "size", "weight")
    ]
    key = ["anchor", "content"]
    distinct = store(
        candidates.groupBy(*key).agg(F.count("*").alias("copies"), *first_aggs), key
    )
    duplicates = lookup(candidates, distinct.where("copies > 1").select(), how="semi")

    segments_by_chunk = (
        lookup(
            distinct.df, store(_find_shared_buckets(distinct.df), "anchor"), how="inner"
        )
        .groupBy(*_CHUNK_KEY)
        .agg(
            F.collect_list(F.struct("start", "size", "anchor", "bucket_size")).alias(
                "wanted"
            )
        )
    )
    matched_chunks = bloom_join(chunks, store(segments_by_chunk, _CHUNK_KEY), "inner")
    extracted = matched_chunks.mapInArrow(
        _extract_segment_bytes,
        f"{_CHUNK_KEY_SCHEMA}, anchor long, bucket_size long, data binary",
    )
    duplicate_ranges = duplicates.selectExpr(
        *ROW_KEY, "offset + start AS offset", "size"
    )
    return duplicate_ranges, store(extracted, largest=F.max("bucket_size"))


def _find_shared_buckets(segments: DataFrame) -> DataFrame:
    return (
        segments.groupBy("anchor")
        .agg(F.sum("weight").alias("bucket_size"))
        .where("bucket_size > 1")
    )


def _split_into_segments(
    length: int, q: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # One q-gram anchors at most this many windows. Periodic text keeps its anchor longer, so it is also split here.
    max_windows = length - q + 1
    for batch in chunk_batches(
        batches, "data", min(CHUNK_BYTES, max_windows * _SORT_BATCH_BYTES)
    ):
        data, bounds = flatten_to_bytes(batch["data"])
        changes, anchors = _find_anchor_changes(data, length, q)
        past_last_window = bounds[1:] - length + 1
        splits = np.unique(np.concatenate([changes, bounds[:-1], past_last_window]))
        chunk_idx = np.searchsorted(bounds, splits[:-1], "right") - 1
        n_segments = np.where(
            splits[:-1] < past_last_window[chunk_idx],
            -(-np.diff(splits) // max_windows),
            0,
        )
        run_idx = parent_indices(n_segments)
        starts = splits[run_idx] + max_windows * concat_ranges(0, n_segments)
        ends = np.minimum(starts + max_windows, splits[run_idx + 1]) + length - 1

        raw = data.tobytes()
        texts = [
            raw[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        content_hashes = list(map(xxhash.xxh3_64_intdigest, texts))
        # If a segment has two equal windows, the bytes common to all its windows occur in it a second time.
        is_periodic = [
            text.rfind(text[-length:length]) > len(text) - length for text in texts
        ]
        columns = {
            "start": (starts - bounds[chunk_idx[run_idx]]).astype(np.int32),
            "size": (ends - starts).astype(np.int32),
            "anchor": anchors[np.searchsorted(changes, starts, "right") - 1].view(
                np.int64
            ),
            "content": np.array(content_hashes, np.uint64).view(np.int64),
            "weight": np.array(is_periodic, np.int8) + 1,
        }
        yield pa.record_batch(
            {name: batch[name].take(chunk_idx[run_idx]) for name in _CHUNK_KEY}
            | columns
        )


def _find_anchor_changes(
    data: np.ndarray, length: int, q: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and the new anchor at each."""
    changes, anchors = [], []
    for start in range(0, len(data) - length + 1, _HASH_BATCH_BYTES):
        overlap = min(start, 1)
        block = data[start - overlap : start + _HASH_BATCH_BYTES + length - 1]
        width = min(8, q)
        hashes = (
            sliding_uint64_windows(block)[: len(block) - width + 1]
            & (1 << 8 * width) - 1
        ) * GOLDEN_RATIO_64
        while width < q:
            step = min(width, q - width)
            hashes ^= hashes >> 29
            hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
            width = width + step
        while width < length:
            step = min(width - q + 1, length - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        run_starts = run_offsets(hashes)[overlap:-1]
        changes.append(run_starts + start - overlap)
        anchors.append(hashes[run_starts])
    return np.concatenate(changes), np.concatenate(anchors)


def _extract_segment_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    last_key = None
    for batch in chunk_batches(batches, "data"):
        chunk_idx = np.asarray(pc.list_parent_indices(batch["wanted"]))
        starts, sizes, anchors, bucket_sizes = pc.list_flatten(
            batch["wanted"]
        ).flatten()
        texts = batch["data"].to_pylist()
        ranges = zip(
            chunk_idx.tolist(), starts.to_pylist(), sizes.to_pylist(), strict=True
        )
        columns = {
            "offset": pc.add(batch["offset"].take(chunk_idx), starts),
            "anchor": anchors,
            "bucket_size": bucket_sizes,
            "data": pa.array(
                [texts[i][start : start + size] for i, start, size in ranges],
                pa.binary(),
            ),
        }
        # Duplicate rows are adjacent in the join output, so keep only the segments of the first.
        keys = list(zip(*batch.select(_CHUNK_KEY).to_pydict().values(), strict=True))
        is_first = np.array(
            [
                key != prev_key
                for key, prev_key in zip(keys, [last_key, *keys], strict=False)
            ]
        )
        last_key = keys[-1]
        yield pa.record_batch(
            {name: batch[name].take(chunk_idx) for name in ROW_KEY} | columns
        ).filter(is_first[chunk_idx])


def _refine_buckets(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "anchor"):
        bucket_offsets = run_offsets(np.asarray(batch["anchor"]))
        for bucket_slice in slices_by_size(
            list_sums(np.asarray(pc.binary_length(batch["data"])), bucket_offsets),
            _SORT_BATCH_BYTES,
        ):
            yield _find_repeated_windows(
                batch[
                    bucket_offsets[bucket_slice.start] : bucket_offsets[
                        bucket_slice.stop
                    ]
                ],
                length,
            )
        release_unused_memory()


def _find_repeated_windows(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the byte range of each run of consecutive windows that occur more than once in ``segments``."""
    data, bounds = flatten_to_bytes(segments["data"])
    segment_idx = parent_indices(np.diff(bounds))
    _, repeated = sort_suffixes(
        data, bounds[1:][segment_idx] - np.arange(len(data)), length
    )
    repeated.sort()
    runs = run_offsets(repeated - np.arange(len(repeated)), segment_idx[repeated])
    starts = repeated[runs[:-1]]
    chunk_keys = segments.select(_CHUNK_KEY).take(segment_idx[starts])
    offsets = np.asarray(chunk_keys["offset"]) + starts - bounds[segment_idx[starts]]
    columns = {
        "offset": offsets.astype(np.int32),
        "size": (np.diff(runs) + length - 1).astype(np.int32),
    }
    return pa.record_batch({name: chunk_keys[name] for name in ROW_KEY} | columns)


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent byte ranges within each text."""
    for batch in batches:
        # Pack the row index into the high bits so that all texts can be merged in a single pass.
        row_prefix = (
            np.asarray(pc.list_parent_indices(batch["covers"])).astype(np.int64) << 32
        )
        offsets, sizes = map(np.asarray, pc.list_flatten(batch["covers"]).flatten())
        starts = np.sort(row_prefix + offsets)
        ends = np.sort(row_prefix + offsets + sizes)
        is_gap = starts[1:] > ends[:-1]
        starts = starts[np.append(True, is_gap)]
        ends = ends[np.append(is_gap, True)]
        spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        yield batch.select(ROW_KEY).append_column(
            "spans", to_list_array(spans, starts >> 32, len(batch))
        )
