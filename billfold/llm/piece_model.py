"""Parses the parts of a SentencePiece model file needed for encoding and decoding."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE = "▁"

# Enum values and field numbers from the model file's protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_SPELLING, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_DUMMY_PREFIX = 3


@dataclass(frozen=True)
class PieceModel:
    """The text, score and type of each piece, indexed by id, and the tokenizer settings."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    algorithm: int
    adds_space: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized unigram or BPE model.

        Raises ValueError for other model types, user-defined or unused pieces, and models that
        treat whitespace as a suffix.
        """
        fields = list(_fields(content))
        entries = [
            dict(_fields(value)) for number, value in fields if number == _PIECES
        ]
        trainer = dict(
            _fields(b"".join(value for number, value in fields if number == _TRAINER))
        )
        normalizer = dict(_fields(dict(fields).get(_NORMALIZER, b"")))
        model = cls(
            tuple(entry[_SPELLING].decode() for entry in entries),
            tuple(
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ),
            tuple(entry.get(_TYPE, NORMAL) for entry in entries),
            trainer.get(_MODEL_TYPE, UNIGRAM),
            bool(normalizer.get(_DUMMY_PREFIX, True)),
        )
        is_plain = set(model.types) <= {NORMAL, UNKNOWN, CONTROL, BYTE}
        if (
            model.algorithm not in (UNIGRAM, BPE)
            or not is_plain
            or trainer.get(_SPACE_AS_SUFFIX)
        ):
            raise ValueError("Only plain unigram and BPE models are supported")
        return model

    def ids_of_type(self, piece_type: int) -> dict[str, int]:
        return {
            self.pieces[i]: i
            for i, type_ in enumerate(self.types)
            if type_ == piece_type
        }

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that a piece id decodes to."""
        piece = self.pieces[piece_id]
        type_ = self.types[piece_id]
        if type_ == BYTE:
            return bytes([int(piece[1:-1], 16)])
        return (
            {UNKNOWN: " ⁇ ", CONTROL: ""}.get(type_, piece.replace(SPACE, " ")).encode()
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
