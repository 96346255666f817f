"""Parse a SentencePiece model file, which is a single Protocol Buffers message."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

SPACE_MARK = "▁"

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BYTE_PAIR_ALGORITHM = 2


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Merges with higher scores are applied first."""

    text: str
    score: float
    kind: PieceType


class PieceModel(NamedTuple):
    """The vocabulary by id, whether to prepend a space, and the unknown token's decoded text."""

    pieces: list[Piece]
    adds_space: bool = True
    unknown_surface: str = " ⁇ "


def parse_model(content: bytes) -> PieceModel:
    """Parse a BPE model that uses byte fallback and does not normalise its input.

    Other models raise ``ValueError``, since they would silently produce incorrect token ids.
    """
    model_fields = list(_fields(content))
    trainer, normaliser, denormaliser = (
        dict(_fields(dict(model_fields).get(spec_field, b"")))
        for spec_field in (_TRAINER, _NORMALISER, _DENORMALISER)
    )
    pieces = [
        _parse_piece(dict(_fields(value)))
        for number, value in model_fields
        if number == _PIECE
    ]
    piece_types = {piece.kind for piece in pieces}
    unsupported = {
        "another algorithm than byte pairs": trainer.get(_ALGORITHM)
        != _BYTE_PAIR_ALGORITHM,
        "no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
        "a character map": normaliser.get(_CHARACTER_MAP)
        or denormaliser.get(_CHARACTER_MAP),
        "squeezed spaces": normaliser.get(_SQUEEZE_SPACES, True),
        "unescaped spaces": not normaliser.get(_ESCAPE_SPACES, True),
        "user-defined or unused pieces": piece_types
        & {PieceType.USER_DEFINED, PieceType.UNUSED},
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"cannot use a model with {', '.join(found)}")
    model = PieceModel(pieces, bool(normaliser.get(_DUMMY_PREFIX, True)))
    if _UNKNOWN_SURFACE in trainer:
        return model._replace(unknown_surface=trainer[_UNKNOWN_SURFACE].decode())
    return model


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs. Varints are decoded; other values are raw bytes."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value |= (message[pos] & 0x7F) << shift
        shift, pos = shift + 7, pos + 1
    return value | message[pos] << shift, pos + 1
