"""Vectorized tokenization and word and n-gram hashing for batches of texts."""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.functions.arrays import (
    GOLDEN_RATIO_64,
    list_sums,
    mix64,
    lengths_to_offsets,
    parent_indices,
    slices_by_size,
    concat_ranges,
)

# Texts are processed in chunks of this many bytes to bound task memory. A longer text is not split.
CHUNK_BYTES = 2**21

_SPACE = ord(" ")
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# (min prefix, max prefix, byte length) for the Latin-1, general and CJK punctuation blocks of Unicode,
# where the prefix is a character's first two UTF-8 bytes.
_MULTIBYTE_PUNCTUATION = ((0xC2A0, 0xC2BF, 2), (0xE280, 0xE281, 3), (0xE380, 0xE380, 3))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored as flat arrays.

    Attributes:
        data: Concatenated UTF-8 bytes of the normalized texts.
        starts: Byte offset of each word in ``data``.
        lengths: Byte length of each word.
        offsets: Index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def text_of_word(self) -> np.ndarray:
        """The index of the text containing each word."""
        return parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        windows = sliding_uint64_windows(self.data)
        starts = self.starts
        lengths = self.lengths
        hashes = mix64(
            mix64(windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64)
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tail_blocks)
        block_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = (
            windows[starts[word_idx] + block_offsets]
            & _PREFIX_MASKS[np.minimum(lengths[word_idx] - block_offsets, 8)]
        )
        hashes[long_word_idx] += list_sums(
            mix64(mix64(tail_blocks) + block_offsets.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(n_tail_blocks),
        )
        return hashes


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing A to Z. Null texts yield no words."""
    data, byte_offsets = flatten_to_bytes(texts)
    data = _normalize_bytes(data, string.whitespace)
    return split_by_mask(data, byte_offsets, data != _SPACE)


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Lowercase texts and split them on whitespace and punctuation. Null texts yield no terms."""
    data, byte_offsets = flatten_to_bytes(pc.utf8_lower(texts))
    data = _normalize_bytes(data, string.whitespace + string.punctuation).copy()
    lead_byte_idx = np.flatnonzero(data[:-1] >= 0xC2)
    prefixes = data[lead_byte_idx].astype(np.uint16) << 8 | data[lead_byte_idx + 1]
    for min_prefix, max_prefix, length in _MULTIBYTE_PUNCTUATION:
        data[
            lead_byte_idx[(min_prefix <= prefixes) & (prefixes <= max_prefix), None]
            + np.arange(length)
        ] = _SPACE
    return split_by_mask(data, byte_offsets, data != _SPACE)


def split_by_mask(
    data: np.ndarray, byte_offsets: np.ndarray, is_word_byte: np.ndarray
) -> TokenizedTexts:
    """Tokenize the output of :func:`flatten_to_bytes` into runs of bytes where ``is_word_byte`` is true."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
    return TokenizedTexts(
        data, starts, ends - starts, np.searchsorted(starts, byte_offsets)
    )


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, order: int
) -> list[np.ndarray]:
    """Hash the n-gram ending at each word, for n from 1 to ``order``.

    Each text is left-padded with start markers.
    """
    hashes_by_order = [hashes]
    for n in range(1, order):
        hashes_by_order.append(
            mix64(
                lag_values(hashes_by_order[-1], offsets, start_marker_hash(n))
                * GOLDEN_RATIO_64
                + hashes
            )
        )
    return hashes_by_order


def start_marker_hash(n: int) -> int:
    """Return the hash of ``n`` start markers, the context of a text's first word. ``n=0`` is the empty context."""
    return (n + 1) * GOLDEN_RATIO_64 % 2**64


def lag_values(values: np.ndarray, offsets: np.ndarray, fill_value: int) -> np.ndarray:
    """Return the previous word's value for each word, or ``fill_value`` at the start of a text."""
    shifted = np.roll(values, 1)
    shifted[offsets[offsets < len(values)]] = fill_value
    return shifted


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their boundary offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, byte_offsets, data = filled.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``limit`` bytes in ``column``."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slices_by_size(_byte_lengths(batch[column]), limit)
        )
    release_unused_memory()


def map_in_chunks(
    function: Callable[[pa.Array], pa.Array], texts: pa.Array, limit: int = CHUNK_BYTES
) -> pa.Array:
    """Apply ``function`` to chunks of about ``limit`` bytes. It must return one value per text."""
    values = pa.concat_arrays(
        [
            function(texts[row_slice])
            for row_slice in slices_by_size(_byte_lengths(texts), limit)
        ]
    )
    release_unused_memory()
    return values


def release_unused_memory() -> None:
    """Return unused memory to the OS.

    Python workers are reused across tasks, and the Arrow and NumPy allocators would each retain their peak usage.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.binary_length(texts).fill_null(0))


def _normalize_bytes(data: np.ndarray, separators: str) -> np.ndarray:
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return np.frombuffer(
        data.tobytes().translate(
            bytes.maketrans(from_chars.encode(), to_chars.encode())
        ),
        np.uint8,
    )
