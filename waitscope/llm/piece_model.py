"""Parse SentencePiece model files from their protobuf wire format."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Piece types, model types and field numbers of the public SentencePiece model format.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
_UNIGRAM, _BPE = 1, 2
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the model."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and model settings needed for encoding and decoding."""

    pieces: list[Piece]
    is_bpe: bool
    dummy_prefix: bool
    collapse_spaces: bool


def parse_model(model_bytes: bytes) -> PieceModel:
    """Parse a unigram or BPE model. Raise `ValueError` if exact encoding is not supported."""
    fields = list(_iter_fields(model_bytes))
    sections = dict(fields)
    trainer, normalizer = (
        dict(_iter_fields(sections.get(n, b""))) for n in (_TRAINER, _NORMALIZER)
    )
    pieces = [
        _parse_piece(dict(_iter_fields(body)))
        for field_number, body in fields
        if field_number == _PIECES
    ]
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    unsupported_checks = {
        "is neither unigram nor BPE": model_type not in (_UNIGRAM, _BPE),
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "puts spaces at the end of pieces": trainer.get(_SPACE_AS_SUFFIX),
        "does not escape spaces": not normalizer.get(_ESCAPE_SPACES, 1),
        "has a character map": normalizer.get(_CHARACTER_MAP),
        "has user-defined or unused pieces": {USER_DEFINED, UNUSED}
        & {p.kind for p in pieces},
    }
    if reasons := [reason for reason, applies in unsupported_checks.items() if applies]:
        raise ValueError(f"Unsupported SentencePiece model: it {' and '.join(reasons)}")
    return PieceModel(
        pieces,
        is_bpe=model_type == _BPE,
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
        collapse_spaces=bool(normalizer.get(_COLLAPSE_SPACES, 1)),
    )


def _parse_piece(fields: dict) -> Piece:
    [score] = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(fields[_TEXT].decode(), score, fields.get(_TYPE, NORMAL))


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each field's number and value: an integer for varints, otherwise the raw bytes."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size = {1: 8, 5: 4}.get(wire_type)
            if size is None:
                size, position = _read_varint(message, position)
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
