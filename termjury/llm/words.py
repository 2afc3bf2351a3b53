"""Vectorized 64-bit hashing of words and word n-grams over batches of texts.

All functions operate on the bytes of an Arrow column, so no Python object is created per word.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
_IS_WORD_CHARACTER = np.array(
    [unicodedata.category(chr(c))[0] in "LMN" for c in range(0x10000)]
)


@dataclass(frozen=True)
class Hashes:
    """Flattened hashes of a batch of texts; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def of(self, text_index: int) -> np.ndarray:
        """Return the hashes of one text."""
        return self.values[self.bounds[text_index] : self.bounds[text_index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The number of hashes per text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each hash."""
        return np.repeat(np.arange(len(self)), self.sizes)


@dataclass(frozen=True)
class Words(Hashes):
    """Word hashes, with each word's byte offset and length in the UTF-8 buffer ``data``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def random_uint64(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudorandom 64-bit values, reproducible across machines and NumPy versions."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA + np.uint64(seed)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def places(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment, given the segment sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and hash the tokens without normalization."""
    data, text_offsets = _to_padded_bytes(texts)
    return _hash_tokens(
        data, text_offsets, (data != ord(" ")) & ~_between(data, "\t", "\r")
    )


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Hash lowercased alphanumeric tokens, treating punctuation and symbols as separators."""
    data, text_offsets = _to_padded_bytes(pc.utf8_lower(texts))
    is_token_byte = _between(data, "a", "z") | _between(data, "0", "9") | (data >= 0x80)
    # Look up two- and three-byte UTF-8 characters; longer ones are treated as letters.
    lead_indices = np.flatnonzero(_between(data, "\xc0", "\xef"))
    byte1, byte2, byte3 = (
        data[lead_indices + offset].astype(np.int32) for offset in range(3)
    )
    is_three_byte = byte1 >= 0xE0
    code_points = (byte1 & 0x1F) << 6 | byte2 & 0x3F
    code_points = np.where(is_three_byte, code_points << 6 | byte3 & 0x3F, code_points)
    is_separator = ~_IS_WORD_CHARACTER[code_points]
    lead_indices, is_three_byte = (
        lead_indices[is_separator],
        is_three_byte[is_separator],
    )
    is_token_byte[
        np.concatenate(
            [lead_indices, lead_indices + 1, lead_indices[is_three_byte] + 2]
        )
    ] = False
    return _hash_tokens(data, text_offsets, is_token_byte)


def shingles(words: Hashes, width: int) -> Hashes:
    """Hash each window of ``width`` words. Shorter texts, even empty ones, give one shingle."""
    pad_sizes = np.maximum(width - words.sizes, 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_sizes), 0)
    n_windows = max(len(padded) - width + 1, 0)
    window_hashes = padded[:n_windows].copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[offset : offset + n_windows]
    sizes = words.sizes + pad_sizes
    within_text = np.ones(n_windows, bool)
    within_text[(sizes_to_offsets(sizes)[1:-1, None] - np.arange(1, width)).ravel()] = (
        False
    )
    return Hashes(
        mix64(window_hashes[within_text] + GOLDEN_GAMMA),
        sizes_to_offsets(sizes - width + 1),
    )


def text_shingles(texts: pa.Array, width: int) -> Hashes:
    """Return shingles of lowercased, whitespace-delimited words for comparing texts."""
    return shingles(tokenize_whitespace(pc.utf8_lower(texts)), width)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def _to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the text offsets.

    The buffer is padded with one space before each text and eight after the last.
    """
    prefixed = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), " "
    )
    text_offsets = sizes_to_offsets(pc.binary_length(prefixed).to_numpy())
    data = np.full(text_offsets[-1] + 8, ord(" "), np.uint8)
    if len(prefixed):
        data[:-8] = np.frombuffer(prefixed.buffers()[2], np.uint8, text_offsets[-1])
    return data, text_offsets


def _hash_tokens(
    data: np.ndarray, text_offsets: np.ndarray, is_token_byte: np.ndarray
) -> Words:
    edges = np.flatnonzero(is_token_byte[1:] != is_token_byte[:-1])
    starts = edges[::2] + 1
    lengths = edges[1::2] - edges[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
            + remaining.view("u8") * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_indices] - 1) >> 3
    word_indices = np.repeat(long_word_indices, n_extra_chunks)
    chunk_offsets = 8 * places(n_extra_chunks) + 8
    chunk_hashes = hash_chunks(
        starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
    )
    np.add.at(hashes, word_indices, chunk_hashes)
    return Words(hashes, np.searchsorted(starts, text_offsets), data, starts, lengths)
