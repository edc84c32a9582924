r"""Vectorized pre-tokenization for byte-level tokenizers: find the word boundaries in a batch of UTF-8 text.

Words are the matches of `'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyforge.llm.arrays import build_binary_array

OTHER, LETTER, NUMBER, SPACE = range(4)

# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# English contraction suffixes that are treated as separate words.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries before each byte and after the last. Words never cross `text_offsets`."""
    classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    last_spaces = np.flatnonzero(
        (classes[:-1] == SPACE) & is_boundary[1:-1] & ~is_text_boundary[1:-1]
    )
    is_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation := data[last_spaces] >> 6 == 0b10).any():
        last_spaces -= is_continuation
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        starts = apostrophes
        for offset in range(1, len(suffix)):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[data[starts + offset] == suffix[offset]]
        is_boundary[starts + 1], is_boundary[starts + len(suffix)] = False, True
    return is_boundary


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    ascii_classes = _classify_characters(pa.array(map(chr, range(128)))).tobytes()
    classes = np.frombuffer(
        bytearray(data).translate(ascii_classes + bytes(128)), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    offsets = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    classes[non_ascii] = _classify_characters(
        build_binary_array(data[non_ascii], offsets).cast(pa.string())
    ).repeat(np.diff(offsets))
    return classes


def _classify_characters(characters: pa.StringArray) -> np.ndarray:
    spaces = pa.array(map(chr, WHITE_SPACE))
    masks = (
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.is_in(characters, spaces),
    )
    return np.select(
        [np.asarray(mask) for mask in masks], [LETTER, NUMBER, SPACE], OTHER
    ).astype(np.uint8)
