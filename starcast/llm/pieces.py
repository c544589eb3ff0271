"""Encode texts as SentencePiece ids with the ``tokenizers`` library, and decode ids back to text.

No piece can span a byte pair that never occurs inside a vocabulary piece. Texts are split at every such pair
into fragments, mostly words, and each task encodes each distinct fragment once, using multiple threads. The
result is validated against the ``sentencepiece`` library's encoding of the full raw text.
"""

import os
import re
from array import array
from collections.abc import Iterator
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starcast.functions.arrays import list_sums, lengths_to_offsets
from starcast.llm.piece_model import WHITESPACE_MARKER, PieceType, PieceModel
from starcast.llm.words import (
    TokenizedTexts,
    to_binary_array,
    map_in_chunks,
    flatten_to_bytes,
    lag_values,
    release_unused_memory,
)
from starcast.sources.files import read_bytes

THREADS = 2
# A task resets its fragment cache once it exceeds this many entries.
REMEMBERED_FRAGMENTS = 250_000

# Hash table size of the fragment cache. A fragment evicted by a collision is re-encoded.
_SLOTS = 2**20
# Tokenizer results are large objects, and its allocator never releases their memory.
_FRAGMENTS_PER_CALL = 1024
# Encode in chunks, since memory usage is many times the input size.
_ENCODED_BYTES = 2**18
_ID_BYTES = 4
_ENCODED_SCHEMA = "struct<token_ids: array<int>, parity: boolean, round_trip: boolean>"
_UNDECODABLE = re.compile("[\udc80-\udcff]")


def load_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a ``.model`` file from any file system. It is serialized with tasks, so executors need no local copy."""
    return PieceModel.parse(read_bytes(spark, path))


def encode_documents(
    docs: DataFrame, model: PieceModel, n_threads: int = THREADS
) -> DataFrame:
    """Tokenize each full text, adding ``token_ids``, ``n_tokens`` and two validation columns.

    ``parity`` is true if the ``sentencepiece`` library produces the same ids for the full text with the original model.
    ``round_trip`` is true if the ids decode back to the text. It is false if the model's normaliser changes
    the text or the text contains the whitespace marker. Empty text yields no ids, and null text yields null in all four
    columns. Existing columns with these names are overwritten. No BOS or EOS token is added, and control piece
    names are treated as plain text. Rows are encoded independently, including duplicates, and empty input returns
    no rows. Each text is loaded fully into memory, and the parity check needs many times its size.
    """

    @F.arrow_udf(_ENCODED_SCHEMA)
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ.setdefault("RAYON_NUM_THREADS", str(n_threads))
        release_unused_memory()
        encoder = _Encoder(model, n_threads)
        return (
            map_in_chunks(encoder.encode, texts, _ENCODED_BYTES) for texts in batches
        )

    encoded = encode_batches(F.make_valid_utf8("text"))
    columns = {name: encoded[name] for name in ("token_ids", "parity", "round_trip")}
    return docs.withColumns(columns).withColumn("n_tokens", F.array_size("token_ids"))


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Returns null for null input.

    Control pieces are dropped, each invalid UTF-8 byte becomes U+FFFD, and null or out-of-range ids
    are treated as the unknown piece.
    """

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Decoder(model).decode, batches)

    return decode_batches(token_ids)


class _Encoder:
    """Per-task text encoder backed by a fragment cache."""

    def __init__(self, model: PieceModel, n_threads: int):
        self.normalizer = model.normalizer()
        self.tokenizer = model.tokenizer()
        self.decoder = _Decoder(model)
        self.original = SentencePieceProcessor(
            model_proto=model.serialized, num_threads=n_threads
        )
        self.unknown_id = model.unknown_id
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece, surface in zip(
            model.pieces, self.decoder.surfaces.to_pylist(), strict=False
        ):
            if piece.kind in (PieceType.NORMAL, PieceType.USER_DEFINED):
                for byte_pair in zip(surface, surface[1:], strict=False):
                    can_split[byte_pair] = False
        self.can_cut = can_split.ravel()
        self.memory = _FragmentCache()

    def encode(self, texts: pa.Array) -> pa.StructArray:
        raw_texts = texts.fill_null("").to_pylist()
        normalized = [
            self.normalizer.normalize_str(text).replace(WHITESPACE_MARKER, " ")
            for text in raw_texts
        ]
        data, text_offsets = flatten_to_bytes(pa.array(normalized, pa.string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        fragments = (
            to_binary_array(data, fragment_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        cache_indices = self._places(fragments.dictionary)[
            np.asarray(fragments.indices)
        ]

        first_fragments = np.searchsorted(fragment_offsets, text_offsets)
        packed_ids, packed_offsets = flatten_to_bytes(
            self.memory.ids.take(cache_indices)
        )
        ids, offsets = (
            packed_ids.view(np.int32),
            packed_offsets[first_fragments] // _ID_BYTES,
        )
        is_unknown = ids == self.unknown_id
        if is_unknown.any():
            # Collapse consecutive unknown pieces into one, even across fragment boundaries.
            keep_mask = ~(is_unknown & lag_values(is_unknown, offsets, False))
            ids, offsets = ids[keep_mask], lengths_to_offsets(
                list_sums(keep_mask, offsets)
            )
        id_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids, mask=texts.is_null()
        )
        comparisons = zip(
            pairwise(offsets), self.original.encode(raw_texts), strict=True
        )
        parity = [
            ids[start:end].tolist() == expected
            for (start, end), expected in comparisons
        ]
        columns = [
            id_lists,
            pa.array(parity),
            pc.equal(self.decoder.decode(id_lists), texts),
        ]
        return pa.StructArray.from_arrays(
            columns, ["token_ids", "parity", "round_trip"], mask=texts.is_null()
        )

    def _places(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct fragments, encoding and caching any misses."""
        if len(self.memory.ids) > REMEMBERED_FRAGMENTS:
            self.memory = _FragmentCache()
        cache_indices, misses = self.memory.enter(fragments)
        for batch in map(list, batched(misses.to_pylist(), _FRAGMENTS_PER_CALL)):
            ids = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            packed_ids = np.fromiter(chain.from_iterable(ids), np.int32).view(np.uint8)
            self.memory.ids.extend(
                packed_ids, lengths_to_offsets(list(map(len, ids))) * _ID_BYTES
            )
        return cache_indices


class _FragmentCache:
    """Per-task fragment cache. Insertion cost depends on the input size, not the cache size.

    Attributes:
        ids: Packed token ids per fragment. The encoder appends the ids of cache misses in the order returned.
    """

    def __init__(self):
        self.ids = _BinaryColumnBuffer()
        self._fragments = _BinaryColumnBuffer()
        self._place_of_slot = np.zeros(_SLOTS, np.int32)

    def enter(self, fragments: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Look up or insert distinct, non-empty fragments. Returns their cache indices and the cache misses."""
        data, offsets = flatten_to_bytes(fragments)
        slots = (
            TokenizedTexts(
                data,
                offsets[:-1],
                np.diff(offsets),
                lengths_to_offsets([len(fragments)]),
            ).hashes()
            % _SLOTS
        )
        indices = self._place_of_slot[slots]
        is_miss = np.asarray(
            pc.not_equal(self._fragments.take(indices), fragments.view(pa.binary()))
        )
        misses = fragments.filter(is_miss)
        indices[is_miss] = self._place_of_slot[slots[is_miss]] = len(
            self._fragments
        ) + np.arange(len(misses))
        self._fragments.extend(*flatten_to_bytes(misses))
        return indices, misses


class _BinaryColumnBuffer:
    """Append-only column of byte strings, initialised with one empty entry."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def extend(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self._bounds.extend((len(self._data) + offsets[1:]).tolist())
        self._data.extend(data.tobytes())

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


class _Decoder:
    """Decodes lists of token ids by concatenating the bytes of their pieces."""

    def __init__(self, model: PieceModel):
        self.n_pieces = len(model.pieces)
        self.unknown_id = model.unknown_id
        inner_surfaces = model.surfaces()
        strip_leading_space = model.adds_prefix or model.squeezes_spaces
        leading_surfaces = [
            (
                surface[1:]
                if strip_leading_space and piece.text.startswith(WHITESPACE_MARKER)
                else surface
            )
            for piece, surface in zip(model.pieces, inner_surfaces, strict=True)
        ]
        # Each piece has a second surface form, used at the start of a text.
        self.surfaces = pa.array(inner_surfaces + leading_surfaces, pa.binary())
        self.begins_text = np.array(
            [
                bool(surface)
                for surface in (
                    leading_surfaces if model.squeezes_spaces else inner_surfaces
                )
            ]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        lengths = np.asarray(pc.list_value_length(id_lists).fill_null(0))
        offsets = lengths_to_offsets(lengths)
        ids = np.array(pc.list_flatten(id_lists).fill_null(-1))
        ids[(ids < 0) | (ids >= self.n_pieces)] = self.unknown_id
        positions = offsets[:-1][lengths > 0]
        ends = offsets[1:][lengths > 0]
        while len(positions):
            should_advance = ~self.begins_text[ids[positions]] & (positions + 1 < ends)
            ids[positions] += self.n_pieces
            positions = positions[should_advance] + 1
            ends = ends[should_advance]
        data, byte_offsets = flatten_to_bytes(self.surfaces.take(ids))
        texts = [
            _decode_utf8(raw)
            for raw in to_binary_array(data, byte_offsets[offsets]).to_pylist()
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _UNDECODABLE.sub("�", raw.decode(errors="surrogateescape"))
