"""Reading a SentencePiece model file, and rebuilding the model for the ``tokenizers`` library."""

import struct
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers

# The character that represents a space inside pieces.
WHITESPACE_MARKER = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema, grouped by message.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADDS_PREFIX = 3
_SQUEEZES_SPACES = 4
_ESCAPES_SPACES = 5
_UNIGRAM, _BPE = 1, 2

# Protobuf wire types, and the byte sizes of the fixed-width ones.
_VARINT, _DELIMITED = 0, 2
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}


class PieceType(IntEnum):
    """Piece types, with values matching the SentencePiece protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE SentencePiece model.

    Attributes:
        serialized: Raw bytes of the model file.
        pieces: The vocabulary, indexed by piece id.
        is_unigram: True for unigram segmentation (maximising the total score), False for BPE merges.
        byte_fallback: Whether unknown characters are encoded as byte pieces instead of the unknown piece.
        unknown_surface: The text that the unknown piece decodes to.
        character_map: Precompiled character normalisation rules; empty if there are none.
        adds_prefix: Whether a space is prepended to each text.
        squeezes_spaces: Whether repeated spaces are collapsed and leading and trailing spaces are trimmed.
    """

    serialized: bytes
    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a serialized model. Raises ``ValueError`` if the model cannot be converted."""
        fields = _parse_protobuf_fields(serialized)
        trainer_spec, normalizer_spec = (
            dict(
                _parse_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        algorithm = trainer_spec.get(_ALGORITHM, _UNIGRAM)
        if algorithm not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models are supported")
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPES_SPACES, True
        ):
            raise ValueError(
                "Only models that mark the beginnings of words are supported"
            )
        entries = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        return cls(
            serialized,
            [_parse_piece(entry) for entry in entries],
            algorithm == _UNIGRAM,
            bool(trainer_spec.get(_BYTE_FALLBACK)),
            trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            normalizer_spec.get(_CHARACTER_MAP, b""),
            bool(normalizer_spec.get(_ADDS_PREFIX, True)),
            bool(normalizer_spec.get(_SQUEEZES_SPACES, True)),
        )

    @property
    def unknown_id(self) -> int:
        """The id of the piece used for out-of-vocabulary characters."""
        return next(
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == PieceType.UNKNOWN
        )

    def normalizer(self) -> normalizers.Normalizer:
        """Build the normaliser applied to a full text before tokenization. It does not escape spaces."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(
                normalizers.Replace(
                    Regex(rf"\A +|(?<= ) +|[ {WHITESPACE_MARKER}]+\z"), ""
                )
            )
        if self.adds_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalised text. It replaces spaces with the whitespace marker before segmenting."""
        if self.is_unigram:
            # Prefix special pieces with a space so they never match: the input has no spaces left at that point.
            matchable_types = (PieceType.NORMAL, PieceType.USER_DEFINED, PieceType.BYTE)
            vocab = [
                (text if kind in matchable_types else f" {text}", score)
                for text, score, kind in self.pieces
            ]
            model = models.Unigram(vocab, self.unknown_id, self.byte_fallback)
        else:
            model = models.BPE(
                {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
                self._merges(),
                unk_token=self.pieces[self.unknown_id].text,
                fuse_unk=True,
                byte_fallback=self.byte_fallback,
                cache_capacity=0,
            )
        tokenizer = Tokenizer(model)
        tokenizer.normalizer = normalizers.Replace(" ", WHITESPACE_MARKER)
        user_defined = [
            piece.text for piece in self.pieces if piece.kind == PieceType.USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(text, normalized=True) for text in user_defined]
        )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the surface form (decoded bytes) of each piece."""

        def decode_piece(piece: Piece) -> bytes:
            if piece.kind == PieceType.BYTE:
                return bytes([int(piece.text.strip("<>"), 16)])
            special_surfaces = {
                PieceType.CONTROL: "",
                PieceType.UNKNOWN: self.unknown_surface,
            }
            return special_surfaces.get(
                piece.kind, piece.text.replace(WHITESPACE_MARKER, " ")
            ).encode()

        return [decode_piece(piece) for piece in self.pieces]

    def _merges(self) -> list[tuple[str, str]]:
        """Return the BPE merges: all pairs of pieces that form another piece, highest score first.

        SentencePiece breaks ties leftmost first, so repeated characters merge from the start of the run.
        Preferring the longer left piece reproduces this.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        merges = [
            (-score, -split_pos, text[:split_pos], text[split_pos:])
            for text, score in scores.items()
            for split_pos in range(1, len(text))
            if text[:split_pos] in scores and text[split_pos:] in scores
        ]
        return [(left, right) for _, _, left, right in sorted(merges)]


def _parse_piece(entry: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", entry.get(_SCORE, bytes(4)))
    return Piece(entry[_TEXT].decode(), score, entry.get(_KIND, PieceType.NORMAL.value))


def _parse_protobuf_fields(message: bytes) -> list[tuple[int, int | bytes]]:
    """Parse a protobuf message into ``(field number, value)`` pairs."""
    fields, pos = [], 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == _DELIMITED
                else (_FIXED_WIRE_TYPE_SIZES.get(wire_type), pos)
            )
            if size is None or pos + size > len(message):
                raise ValueError("This is not a SentencePiece model")
            value, pos = message[pos : pos + size], pos + size
        fields.append((field_number, value))
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[pos : pos + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, pos + i + 1
    raise ValueError("This is not a SentencePiece model")
