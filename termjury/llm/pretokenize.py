"""Pre-tokenization: split texts into the words within which BPE merges are applied."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from termjury.llm.words import sizes_to_offsets

# Pre-tokenization pattern used by the public 50,000-token byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
_WHITESPACE_CLASS = 1


def split_words(texts: pa.Array, pattern: str) -> pa.ListArray:
    """Return the matches of ``pattern`` in each text, as bytes."""
    if pattern != SPLIT_PATTERN:
        matches_per_text = (regex.finditer(pattern, text) for text in texts.to_pylist())
        return pa.array(
            [[match[0] for match in matches] for matches in matches_per_text],
            pa.list_(pa.binary()),
        )
    texts = pa.concat_arrays([texts.cast(pa.string())])
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    buffer = texts.buffers()[2]
    word_offsets = _find_token_boundaries(
        np.frombuffer(buffer, np.uint8, text_offsets[-1]), text_offsets
    ).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(word_offsets) - 1, [None, pa.py_buffer(word_offsets), buffer]
    )
    return pa.ListArray.from_arrays(word_offsets.searchsorted(text_offsets), words)


def _find_token_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of ``SPLIT_PATTERN`` match boundaries, vectorized over all bytes."""
    char_classes = _classify_bytes(data)
    is_text_end = np.zeros(len(data) + 1, bool)
    is_text_end[text_offsets] = True
    is_boundary = is_text_end.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word; a plain space becomes the word's prefix.
    word_starts = (
        np.flatnonzero(
            (char_classes[:-1] == _WHITESPACE_CLASS)
            & is_boundary[1:-1]
            & ~is_text_end[1:-1]
        )
        + 1
    )
    prev_char_starts = word_starts - 1
    for _ in range(2):
        prev_char_starts -= data[prev_char_starts] & 0xC0 == 0x80
    is_boundary[word_starts] = data[prev_char_starts] != ord(" ")
    is_boundary[prev_char_starts] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_text_end[positions + offset]]
            positions = positions[data[positions + offset] == letter]
        is_boundary[positions + 1], is_boundary[positions + 1 + len(suffix)] = (
            False,
            True,
        )
    return np.flatnonzero(is_boundary)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the ``_CHAR_CLASS_PATTERN`` group that its character matches."""

    def classify(code_points: np.ndarray) -> np.ndarray:
        return np.array(
            [
                _CHAR_CLASS_PATTERN.match(chr(code_point)).lastindex
                for code_point in code_points
            ],
            np.uint8,
        )

    char_classes = np.frombuffer(
        bytearray(data).translate(classify(np.arange(256)).tobytes()), np.uint8
    )
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    char_classes[non_ascii_indices] = np.repeat(
        classify(unique_code_points)[inverse],
        2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
    )
    return char_classes
