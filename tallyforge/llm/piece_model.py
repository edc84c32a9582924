"""Parse a SentencePiece BPE model: its pieces, their scores, and the settings that affect token ids."""

import struct
from collections.abc import Iterator
from typing import NamedTuple, Self

# Protobuf field numbers and enum values used in the model file.
PIECES = 1
TRAINER = 2
NORMALISER = 3
DENORMALISER = 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
MERGE_TYPE = 2


class PieceModel(NamedTuple):
    """The text, score and type of each token id, the dummy prefix flag, and the surface form of the unknown token."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    adds_prefix: bool
    unknown_surface: bytes

    @classmethod
    def parse(cls, serialized: bytes) -> Self:
        """Parse a serialized model. Raises ValueError for unsupported settings that would change the token ids."""
        entries = []
        specs = {TRAINER: {}, NORMALISER: {}, DENORMALISER: {}}
        for field_number, value in _fields(serialized):
            if field_number == PIECES:
                piece = dict(_fields(value))
                (score,) = struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))
                entries.append(
                    (piece[PIECE_TEXT].decode(), score, piece.get(PIECE_KIND, NORMAL))
                )
            elif field_number in specs:
                specs[field_number].update(_fields(value))
        trainer, normaliser, denormaliser = specs.values()
        requirements = {
            "be of the merge type": trainer.get(MODEL_TYPE) == MERGE_TYPE,
            "fall back on bytes": trainer.get(BYTE_FALLBACK),
            "have no rewriting rules": not (
                normaliser.get(CHARACTER_MAP) or denormaliser.get(CHARACTER_MAP)
            ),
            "keep all spaces": not normaliser.get(SQUEEZE_SPACES, True),
            "mark spaces before words": normaliser.get(ESCAPE_SPACES, True)
            and not trainer.get(SPACE_AS_SUFFIX),
            "have no user-defined or unused pieces": {kind for *_, kind in entries}
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the model must {' and '.join(unmet)}")
        unknown_surface = trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode())
        return cls(
            *zip(*entries), bool(normaliser.get(DUMMY_PREFIX, True)), unknown_surface
        )


def disable_dummy_prefix(serialized: bytes) -> bytes:
    """Return the model with its dummy prefix (the leading space added to each text) disabled.

    Appending the field is enough, because a later protobuf value overrides an earlier one.
    """
    return serialized + bytes([NORMALISER << 3 | 2, 2, DUMMY_PREFIX << 3, False])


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
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 127) << 7 * i
        if byte < 128:
            return value, offset + i + 1
    raise ValueError("not a SentencePiece model")
