"""Parse a SentencePiece model file and rebuild its tokenizer with the tokenizers library."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import AddedToken, Tokenizer, models

SPACE_MARKER = "▁"
"""The character that represents a space within a piece."""

# Field numbers and enum values from the model's protobuf schema.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary, ordered by token id, and its text normalisation settings."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    collapse_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a serialized model, raising ``ValueError`` if it is corrupt or uses unsupported settings."""
        model = _parse_fields(serialized)
        trainer, normalizer, denormalizer = (
            _parse_singular_fields(b"".join(model[field_number]))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if not model[_PIECES] or model_type not in (_UNIGRAM, _BPE):
            raise ValueError("not a unigram or BPE SentencePiece model")
        if (
            trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, 1)
            or denormalizer.get(_CHARACTER_MAP)
        ):
            raise ValueError(
                "models with trailing markers, unescaped spaces or denormalisation are not supported"
            )
        return cls(
            pieces=[
                _parse_piece(_parse_singular_fields(entry)) for entry in model[_PIECES]
            ],
            is_unigram=model_type == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK, 0)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
            collapse_spaces=bool(normalizer.get(_COLLAPSE_SPACES, 1)),
        )

    @property
    def keeps_words_apart(self) -> bool:
        """True if no piece crosses a word boundary into the following space."""
        return not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def segmenter(self) -> Tokenizer:
        """Build a tokenizer that produces this model's token ids for normalised text with spaces replaced by markers.

        A literal space can be used to delimit inputs and is assigned the first id after the vocabulary.
        """
        unk_id = [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)
        # Input must never match a reserved piece, so prefix those with two literal spaces, which no input contains.
        reserved_types = (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
        tokens = [
            f"  {piece.text}" if piece.kind in reserved_types else piece.text
            for piece in self.pieces
        ] + [" "]
        if self.is_unigram:
            model = models.Unigram(
                list(zip(tokens, [*self._unigram_scores(), 0.0])),
                unk_id,
                self.byte_fallback,
            )
        else:
            vocab = {token: token_id for token_id, token in enumerate(tokens)}
            unk_options = {
                "unk_token": tokens[unk_id],
                "fuse_unk": True,
                "byte_fallback": self.byte_fallback,
            }
            # Disable the library's cache: concatenated inputs do not repeat, so it would waste memory on every thread.
            model = models.BPE(vocab, self._merges(), cache_capacity=0, **unk_options)
        tokenizer = Tokenizer(model)
        user_defined = [
            piece.text for piece in self.pieces if piece.kind == PieceType.USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(text, normalized=False) for text in user_defined]
        )
        return tokenizer

    def _unigram_scores(self) -> list[float]:
        """Return the piece scores, with each byte piece scored below any other segmentation of its literal text."""
        min_score = min(piece.score for piece in self.pieces)
        return [
            (
                len(piece.text) * min_score - 1
                if piece.kind == PieceType.BYTE
                else piece.score
            )
            for piece in self.pieces
        ]

    def _merges(self) -> list[tuple[str, str]]:
        """Return all BPE merges of two pieces into a third, ordered by descending score.

        SentencePiece breaks ties by merging the leftmost pair, which is the one with the longer left piece.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        splits = (
            (text[:split_index], text[split_index:])
            for text in scores
            for split_index in range(1, len(text))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        return sorted(
            merges, key=lambda merge: (-scores["".join(merge)], -len(merge[0]))
        )


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(
        fields[_PIECE_TEXT].decode(),
        score,
        PieceType(fields.get(_PIECE_KIND, PieceType.NORMAL)),
    )


def _parse_singular_fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message, keeping the last value of each field."""
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(message).items()
    }


def _parse_fields(message: bytes) -> defaultdict[int, list[int | bytes]]:
    """Parse a protobuf message into lists of values by field number: integers for varints, otherwise bytes."""
    fields, position = defaultdict(list), 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), position)
            )
            if size is None or position + size > len(message):
                raise ValueError("the model file is damaged")
            value = message[position : position + size]
            position = position + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, position + index + 1
    raise ValueError("the model file is damaged")
