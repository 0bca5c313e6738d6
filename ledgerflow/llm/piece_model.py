"""Parse SentencePiece `.model` files, which are serialized protobuf messages."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARK = "▁"
# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. `pieces`, `scores` and `kinds` are indexed by piece id."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_leading_space: bool = True
    squeezes_spaces: bool = False
    unknown_surface: str = " ⁇ "

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        """Parse a unigram or BPE model. Raises `ValueError` for unsupported features to avoid incorrect encoding."""
        entries = [
            dict(_fields(value))
            for field_number, value in _fields(data)
            if field_number == 1
        ]
        model_fields = dict(_fields(data))
        trainer, normalizer = (
            dict(_fields(model_fields.get(field_number, b"")))
            for field_number in (2, 3)
        )
        kinds = [entry.get(3, NORMAL) for entry in entries]
        unsupported = {
            "word or character models": trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE),
            "Unicode normalisation rules": normalizer.get(2),
            "spaces kept unmarked or as suffixes": trainer.get(24)
            or not normalizer.get(5, True),
            "user-defined or unused pieces": USER_DEFINED in kinds or UNUSED in kinds,
            "models without an unknown piece": UNKNOWN not in kinds,
        }
        if detected := [feature for feature, is_used in unsupported.items() if is_used]:
            raise ValueError(f"not supported: {', '.join(detected)}")
        return cls(
            pieces=[entry[1].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=kinds,
            is_bpe=trainer.get(3) == BPE,
            adds_leading_space=bool(normalizer.get(3, True)),
            squeezes_spaces=bool(normalizer.get(4, True)),
            unknown_surface=(
                trainer[44].decode() if 44 in trainer else cls.unknown_surface
            ),
        )

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that the piece decodes to."""
        piece = self.pieces[piece_id]
        kind = self.kinds[piece_id]
        if kind == BYTE:
            return bytes([int(piece[1:-1], 16)])
        return (
            {CONTROL: "", UNKNOWN: self.unknown_surface}
            .get(kind, piece.replace(SPACE_MARK, " "))
            .encode()
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size
