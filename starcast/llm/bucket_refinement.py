"""Depth-limited suffix sorting by bucket-pointer refinement.

Based on Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction": suffixes are
bucketed by their first q bytes, and each has a pointer to its bucket's position in the suffix array. A bucket
whose suffixes share a d-byte prefix is refined by sorting on the pointers at offset d. The pointers are
updated in place, so each refinement doubles the sorted prefix length. All buckets at the same depth are
refined in a single sort, and singleton buckets need no further refinement.
"""

import numpy as np

from starcast.functions.arrays import run_offsets, stable_argsort
from starcast.llm.words import sliding_uint64_windows

QGRAM_LENGTH = 5


def sort_suffixes(
    data: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of several strings by their first ``depth`` bytes.

    Args:
        data: The concatenated bytes of the strings.
        suffix_lengths: The number of bytes from each position to the end of its string.
        depth: The number of leading bytes to compare.

    Returns:
        A bucket pointer per position, and the positions that still share a bucket. For suffixes of at least
        ``depth`` bytes, pointer order matches prefix order. Shorter suffixes are never reported as sharing a bucket.
    """
    prefix_len = min(QGRAM_LENGTH, depth)
    pointer_bits = len(data).bit_length()
    pointers = np.zeros(len(data), np.uint64)
    suffixes = np.flatnonzero(suffix_lengths >= prefix_len)
    keys = (
        sliding_uint64_windows(data)[suffixes].byteswap()
        >> 64 - 8 * prefix_len
        << 64 - 8 * prefix_len
    )
    while True:
        order = stable_argsort(keys)
        suffixes = suffixes[order]
        old_pointers = pointers[suffixes]
        bucket_offsets = run_offsets(old_pointers)
        subbucket_offsets = run_offsets(keys[order])
        sizes = np.diff(subbucket_offsets)
        shift = np.repeat(subbucket_offsets[:-1], sizes) - np.repeat(
            bucket_offsets[:-1], np.diff(bucket_offsets)
        )
        pointers[suffixes] = old_pointers + shift.view(np.uint64)
        suffixes = suffixes[np.repeat(sizes > 1, sizes)]
        if prefix_len == depth:
            return pointers, suffixes
        offset = min(prefix_len, depth - prefix_len)
        prefix_len += offset
        suffixes = suffixes[suffix_lengths[suffixes] >= prefix_len]
        keys = (
            pointers[suffixes] << 64 - pointer_bits
            | pointers[suffixes + offset] << 64 - 2 * pointer_bits
        )
