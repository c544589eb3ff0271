"""Shared NumPy helpers for tasks: flattened ragged arrays, sorted runs and hashing."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each list in a flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list. The elements may be vectors."""
    is_nonempty = offsets[:-1] < offsets[1:]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=0)
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def to_list_array(
    values: np.ndarray | pa.Array, list_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Build an Arrow list array from values and the index of each value's parent list."""
    offsets = lengths_to_offsets(np.bincount(list_indices, minlength=n_lists)).astype(
        np.int32
    )
    elements = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(
        offsets, elements.take(np.argsort(list_indices, kind="stable"))
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total size, excluding each slice's last element, is below ``limit``."""
    return [
        slice(start, end)
        for start, end in pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit))
    ]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key_cols`` so that no group spans batches. Group sizes must be bounded."""
    buffered = []
    for batch in batches:
        combined = pa.concat_batches([*buffered, batch])
        last_group_start = run_offsets(
            *[np.asarray(combined[name]) for name in key_cols]
        )[-2]
        if last_group_start:
            yield combined[:last_group_start]
        buffered = [combined[last_group_start:]]
    yield from buffered


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that all but the last have at least ``min_rows`` rows."""
    buffered, n_buffered_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= min_rows:
            yield pa.concat_batches(buffered)
            buffered, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.concat_batches(buffered)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort unsigned 64-bit keys; fastest when their high bits distinguish them.

    Sorting values is several times faster than an argsort, so the indices are packed into the low bits.
    """
    index_bits = len(keys).bit_length()
    packed = keys >> index_bits << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    presorted = keys[order]
    return (
        order[np.argsort(presorted, kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )
