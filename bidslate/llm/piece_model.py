"""Parser for SentencePiece model files: pieces, scores and normalisation rules."""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

SPACE_SYMBOL = "▁"

_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. In `text`, `SPACE_SYMBOL` is replaced with a plain space."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. A piece's id is its index in `pieces`."""

    pieces: list[Piece]
    is_bpe: bool
    unknown_surface: bytes
    rewrites: dict[str, str]
    adds_leading_space: bool
    squeezes_spaces: bool

    def ids_of(self, kind: PieceType) -> dict[str, int]:
        return {
            piece.text: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == kind
        }

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a unigram or BPE model. The integer keys are field numbers from the SentencePiece protobuf schema."""
        model_fields = defaultdict(list)
        for field_number, value in _fields(content):
            model_fields[field_number].append(value)
        pieces = [
            Piece(
                fields[1].decode().replace(SPACE_SYMBOL, " "),
                struct.unpack("<f", fields.get(2, bytes(4)))[0],
                PieceType(fields.get(3, PieceType.NORMAL)),
            )
            for fields in (dict(_fields(piece)) for piece in model_fields[1])
        ]
        trainer, normaliser, denormaliser = (
            dict(_fields(b"".join(model_fields[field_number])))
            for field_number in (2, 3, 5)
        )
        unsupported = {
            "word or character segmentation": trainer.get(3, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "user-defined or unused pieces": any(
                piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED)
                for piece in pieces
            ),
            "spaces as suffixes or left unmarked": trainer.get(24, 0)
            or not normaliser.get(5, 1),
            "denormalisation rules": denormaliser.get(2),
        }
        if found := [feature for feature, is_used in unsupported.items() if is_used]:
            raise ValueError(f"models with {', '.join(found)} are not supported")
        return cls(
            pieces,
            is_bpe=trainer.get(3) == _BPE,
            unknown_surface=trainer.get(44, " ⁇ ".encode()),
            rewrites=dict(_parse_charsmap(normaliser.get(2, b""))),
            adds_leading_space=bool(normaliser.get(3, 1)),
            squeezes_spaces=bool(normaliser.get(4, 1)),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _parse_charsmap(charsmap: bytes) -> Iterator[tuple[str, str]]:
    """Yield the rules in a precompiled character map, a double-array trie whose leaves point into a string pool."""
    if not charsmap:
        return
    (trie_size,) = struct.unpack_from("<I", charsmap)
    units = struct.unpack_from(f"<{trie_size // 4}I", charsmap, 4)
    string_pool = charsmap[4 + trie_size :]
    children = defaultdict(list)
    for node, unit in enumerate(units):
        if unit & 0xFF and not unit >> 31:
            children[node ^ (unit & 0xFF)].append(node)
    stack = [(0, b"")]
    while stack:
        node, key = stack.pop()
        unit = units[node]
        base = node ^ ((unit >> 10) << (8 if unit & 0x200 else 0))
        if unit & 0x100:
            start = units[base] & 0x7FFFFFFF
            yield key.decode(), string_pool[
                start : string_pool.index(0, start)
            ].decode()
        stack.extend((child, key + bytes([child ^ base])) for child in children[base])
