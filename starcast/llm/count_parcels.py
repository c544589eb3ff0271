"""Batched variant of :mod:`starcast.llm.count_join` for several keys per word, where one row per key is too costly.

Each block sends one request, a sorted and compressed batch of keys (a parcel), to each hash range. Each range
aggregates its requests into its partition of the count table and responds with the totals in request order. The numbers
of blocks and ranges both grow with the corpus, so requests shrink. The join falls back to a row-based shuffle before
they become so small that rows are cheaper.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from starcast.functions.arrays import list_sums, run_offsets, stable_argsort
from starcast.llm import count_join
from starcast.llm.count_join import CountSpec, KeyExtractor, exchange_rows, unpack_block
from starcast.operators.reports import union_all
from starcast.session import get_shuffle_partitions
from starcast.sources.tables import Table, store

# Maximum number of requests per block. At this limit, each holds only a few dozen keys.
MAX_RANGES = 2**15

_REQUEST_SCHEMA = "hash_range bigint, block bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "hash_range bigint, block bigint, counts binary"


def exchange_parcels(blocks: Table, counting: CountSpec) -> DataFrame:
    """Count and join keys by shuffling them in compressed batches.

    Equivalent to :func:`starcast.llm.count_join.exchange_rows`, and falls back to it if batches would be too small.
    """
    required_ranges = (blocks.metrics["n_keys"] or 0) // count_join.KEYS_PER_GROUP
    if required_ranges > MAX_RANGES:
        return exchange_rows(blocks, counting)
    n_ranges = min(
        max(get_shuffle_partitions(blocks.df.sparkSession), required_ranges), MAX_RANGES
    )
    passes = counting.passes
    ranges_by_pass = [
        range(n_ranges * i // passes, n_ranges * (i + 1) // passes)
        for i in range(passes)
    ]
    request_dfs = [
        blocks.df.mapInArrow(
            partial(_build_count_requests, counting.keys_of, n_ranges, pass_ranges),
            _REQUEST_SCHEMA,
        )
        for pass_ranges in ranges_by_pass
    ]
    responses_df = union_all(
        store(
            df.groupBy("hash_range").applyInArrow(
                _build_count_responses, _RESPONSE_SCHEMA
            )
        ).df
        for df in request_dfs
    )

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        batch = unpack_block(block["rows"][0])
        return pa.Table.from_batches(
            [
                counting.finish(
                    batch, _compute_totals(*counting.keys_of(batch), responses)
                )
            ]
        )

    return (
        blocks.df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(finalize_block, counting.schema)
    )


def _build_count_requests(
    keys_of: KeyExtractor,
    n_ranges: int,
    served: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def assign_hash_ranges(keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * n_ranges >> 32).view(np.int64)

    for batch in batches:
        for block_id, rows in zip(
            batch["block"].to_pylist(), batch["rows"], strict=True
        ):
            keys, counts = keys_of(unpack_block(rows))
            range_ids = assign_hash_ranges(keys)
            in_range_indices = np.flatnonzero(
                (served.start <= range_ids) & (range_ids < served.stop)
            )
            order, group_offsets = _group(keys[in_range_indices])
            keys, counts = keys[in_range_indices[order[group_offsets[:-1]]]], list_sums(
                counts[in_range_indices[order]].astype(np.int64), group_offsets
            )
            range_ids = assign_hash_ranges(keys)
            range_offsets = run_offsets(range_ids)
            range_slices = [slice(start, end) for start, end in pairwise(range_offsets)]
            if range_slices:
                key_deltas = [
                    np.diff(keys[range_slice], prepend=np.uint64(0))
                    for range_slice in range_slices
                ]
                columns = {
                    "hash_range": range_ids[range_offsets[:-1]],
                    "block": np.full(len(range_slices), block_id),
                    "keys": [_compress(deltas) for deltas in key_deltas],
                    "counts": [
                        _compress(counts[range_slice]) for range_slice in range_slices
                    ],
                }
                yield pa.record_batch(columns)


def _build_count_responses(parcels: pa.Table) -> pa.Table:
    keys = [
        np.cumsum(_decompress(deltas).view(np.uint64))
        for deltas in parcels["keys"].to_pylist()
    ]
    order, group_offsets = _group(np.concatenate(keys))
    counts = np.concatenate(
        [_decompress(part) for part in parcels["counts"].to_pylist()]
    ).reshape(len(order), -1)
    totals = list_sums(counts[order], group_offsets)
    responses = np.split(
        _expand_to_occurrences(totals, order, group_offsets),
        np.cumsum([len(part) for part in keys[:-1]], dtype=int),
    )
    compressed = pa.array([_compress(response) for response in responses])
    return parcels.select(["hash_range", "block"]).append_column("counts", compressed)


def _compute_totals(
    keys: np.ndarray, counts: np.ndarray, responses: pa.Table
) -> np.ndarray:
    parts = [
        _decompress(part)
        for part in responses.sort_by("hash_range")["counts"].to_pylist()
    ]
    totals = np.concatenate([np.empty(0, np.int64), *parts]).reshape(
        -1, counts.shape[1]
    )
    return _expand_to_occurrences(totals, *_group(keys))


def _group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and the offsets of each run of equal keys in sorted order."""
    order = stable_argsort(keys)
    return order, run_offsets(keys[order])


def _expand_to_occurrences(
    values: np.ndarray, order: np.ndarray, group_offsets: np.ndarray
) -> np.ndarray:
    """Expand one value per distinct key to one per occurrence, in the original key order."""
    expanded = np.empty((len(order), values.shape[1]), values.dtype)
    expanded[order] = np.repeat(values, np.diff(group_offsets), axis=0)
    return expanded


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers. Grouping bytes by significance makes the high bytes compress well."""
    return zstandard.compress(
        values.ravel().view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), np.int64)
