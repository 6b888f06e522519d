"""Read SentencePiece models from their protobuf files."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_SYMBOL = "▁"
# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed by token ID.

    In ``pieces``, ``SPACE_SYMBOL`` is replaced with a regular space. ``normalizer`` holds the
    serialized model if it has normalization rules or trims whitespace, and is None otherwise.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    adds_space: bool
    marks_word_ends: bool
    normalizer: bytes | None

    def text_ids(self) -> dict[str, int]:
        """Map each ``NORMAL`` piece to its token ID."""
        return {
            piece: i for i, piece in enumerate(self.pieces) if self.kinds[i] == NORMAL
        }

    def surfaces(self) -> list[bytes]:
        """Return the bytes that each token ID decodes to."""
        special = {UNKNOWN: " ⁇ ", CONTROL: ""}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special.get(kind, piece).encode()
            )
            for piece, kind in zip(self.pieces, self.kinds, strict=True)
        ]


def read_model(path: str | Path | None = None) -> PieceModel:
    """Read the model at ``path``, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    entries = []
    trainer_spec = {}
    normalizer_spec = {}
    for field_number, message in _iter_protobuf_fields(content):
        if field_number == 1:
            entries.append(dict(_iter_protobuf_fields(message)))
        elif field_number in (2, 3):
            (trainer_spec if field_number == 2 else normalizer_spec).update(
                _iter_protobuf_fields(message)
            )
    precompiled_charsmap = normalizer_spec.get(2, b"")
    trims_whitespace = normalizer_spec.get(4, 1)
    return PieceModel(
        pieces=[entry[1].decode().replace(SPACE_SYMBOL, " ") for entry in entries],
        scores=[struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries],
        kinds=[entry.get(3, NORMAL) for entry in entries],
        algorithm=trainer_spec.get(3, UNIGRAM),
        adds_space=bool(normalizer_spec.get(3, 1)),
        marks_word_ends=bool(trainer_spec.get(24, 0)),
        normalizer=content if precompiled_charsmap or trims_whitespace else None,
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            length = {1: 8, 5: 4}.get(tag & 7)
            if length is None:
                length, position = _read_varint(message, position)
            value = message[position : position + length]
            position = position + length
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
