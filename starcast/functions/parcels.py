"""Parcels: arrays for one destination packed into a binary value, which shuffles much faster than a row per number."""

from collections.abc import Iterable
from io import BytesIO

import numpy as np
import pyarrow as pa


def pack_arrays(*columns: np.ndarray) -> bytes:
    """Serialize arrays of 64-bit numbers, compressing each byte plane separately and omitting all-zero high planes."""
    uint_columns = [np.ascontiguousarray(column).view(np.uint64) for column in columns]
    byte_widths = [
        -(-int(column.max(initial=0)).bit_length() // 8) for column in uint_columns
    ]
    planes = [
        pa.compress(column.view(np.uint8)[byte::8].copy(), "zstd", asbytes=True)
        for column, width in zip(uint_columns, byte_widths, strict=True)
        for byte in range(width)
    ]
    header = np.array(
        [len(uint_columns), *map(len, uint_columns), *byte_widths, *map(len, planes)],
        np.int32,
    )
    return b"".join([header.tobytes(), *planes])


def unpack(parcel: bytes) -> list[np.ndarray]:
    """Deserialize the output of :func:`pack_arrays`, reinterpreting the values as signed 64-bit integers."""
    stream = BytesIO(parcel)

    def read_ints(n: int) -> list[int]:
        return np.frombuffer(stream.read(4 * n), np.int32).tolist()

    columns = [np.zeros(length, np.int64) for length in read_ints(*read_ints(1))]
    byte_widths = read_ints(len(columns))
    plane_sizes = iter(read_ints(sum(byte_widths)))
    for column, width in zip(columns, byte_widths, strict=True):
        for byte in range(width):
            plane = pa.decompress(
                stream.read(next(plane_sizes)), len(column), "zstd", asbytes=True
            )
            column.view(np.uint8)[byte::8] = np.frombuffer(plane, np.uint8)
    return columns


def unpack_and_concat(parcels: Iterable[bytes]) -> list[np.ndarray]:
    """Unpack parcels with the same layout and concatenate their corresponding arrays."""
    return [np.concatenate(parts) for parts in zip(*map(unpack, parcels), strict=True)]


def assign_hash_ranges(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Assign each unsigned 64-bit hash to one of ``n_ranges`` equal-width ranges."""
    return ((hashes >> 32) * n_ranges >> 32).view(np.int64)
