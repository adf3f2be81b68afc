"""Reads the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

SPACE_MARK = "▁"

# Protobuf field numbers used in the model file, and the enum value of the BPE model type.
MODEL_PIECE, MODEL_TRAINER, MODEL_NORMALISER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
(
    TRAINER_MODEL_TYPE,
    TRAINER_SPACE_AS_SUFFIX,
    TRAINER_BYTE_FALLBACK,
    TRAINER_UNKNOWN_SURFACE,
) = (3, 24, 35, 44)
(
    NORMALISER_RULES,
    NORMALISER_DUMMY_PREFIX,
    NORMALISER_SQUEEZE_SPACES,
    NORMALISER_MARK_SPACES,
) = (2, 3, 4, 5)
MERGE_MODEL_TYPE = 2


class PieceType(IntEnum):
    """The type of a SentencePiece vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary indexed by piece id. Pieces use a plain space in place of the file's ``SPACE_MARK``."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    dummy_prefix: bool = True
    unknown_surface: str = " ⁇ "

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a model file from the local filesystem of the machine that submits the job.

        Raises:
            ValueError: If the model is not lossless BPE with byte fallback, as used by language models.
        """
        fields = list(_fields(Path(path).read_bytes()))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == MODEL_PIECE
        ]
        trainer, normaliser = (
            dict(_fields(dict(fields).get(spec_field, b"")))
            for spec_field in (MODEL_TRAINER, MODEL_NORMALISER)
        )
        piece_types = tuple(
            entry.get(PIECE_KIND, PieceType.NORMAL.value) for entry in entries
        )
        unsupported_features = {
            "is not of the merge type": trainer.get(TRAINER_MODEL_TYPE)
            != MERGE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(TRAINER_BYTE_FALLBACK),
            "puts spaces after words": trainer.get(TRAINER_SPACE_AS_SUFFIX),
            "rewrites characters": normaliser.get(NORMALISER_RULES),
            "drops repeated spaces": normaliser.get(NORMALISER_SQUEEZE_SPACES, True),
            "leaves spaces unmarked": not normaliser.get(NORMALISER_MARK_SPACES, True),
            "has user-defined or unused pieces": {
                PieceType.USER_DEFINED,
                PieceType.UNUSED,
            }
            & set(piece_types),
        }
        if errors := [
            reason for reason, present in unsupported_features.items() if present
        ]:
            raise ValueError(f"Cannot use the model {path}: it {' and '.join(errors)}.")
        return cls(
            tuple(
                entry[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ),
            tuple(
                struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
                for entry in entries
            ),
            piece_types,
            bool(normaliser.get(NORMALISER_DUMMY_PREFIX, True)),
            trainer.get(TRAINER_UNKNOWN_SURFACE, cls.unknown_surface.encode()).decode(),
        )

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        """Return a piece-to-id mapping for all pieces of the given type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == piece_type
        }

    def byte_ids(self) -> list[int]:
        """Return the piece id of each of the 256 byte values."""
        ids = self.ids_of(PieceType.BYTE)
        return [ids[f"<0x{byte:02X}>"] for byte in range(256)]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            position += size
            yield field_number, message[position - size : position]
