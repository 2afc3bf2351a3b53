"""Latent semantic analysis of a corpus by distributed randomised SVD (Halko et al., 2011).

The TF-IDF matrix A has one row per passage and one column per hashed term. It is never
materialized: each pass over the corpus accumulates a fixed-size matrix product with it.
"""

import functools
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termjury.llm.batches import Batches, portions, sum_arrays, select_texts
from termjury.llm.words import (
    Hashes,
    mix64,
    places,
    tokenize_alphanumeric,
    random_uint64,
)

# A passage is a 16-word window. Search uses overlapping windows with a stride of 8 words.
STRIDE = 8
PASSAGE_WORDS = 2 * STRIDE

# Number of nonzero (1 or -1) entries per passage in the random test matrix.
_TEST_ENTRIES = 3
_PASSAGE_BATCH_SIZE = 1_024


class Passages:
    """Passages for a batch of texts. A short text has one passage; a text with no words has none.

    ``halves`` holds the word hashes in zero-padded rows of length ``STRIDE``. Passage ``i`` covers
    rows ``first[i]`` and ``first[i] + 1``, starting at word ``start[i]`` of text ``text[i]``. Words
    are deduplicated within each row to damp term frequencies; otherwise texts that repeat one word
    would skew the latent space.
    """

    def __init__(self, words: Hashes, overlapping: bool = True) -> None:
        step = 1 if overlapping else 2
        extra_passages = -(
            -np.maximum(words.sizes - PASSAGE_WORDS, 0) // (step * STRIDE)
        )
        n_passages = np.where(words.sizes > 0, 1 + extra_passages, 0)
        n_rows = np.where(words.sizes > 0, 2 + extra_passages * step, 0)
        padding = np.repeat(words.bounds[1:], n_rows * STRIDE - words.sizes)
        self.halves = np.sort(np.insert(words.values, padding, 0).reshape(-1, STRIDE))
        self.halves[:, 1:] *= self.halves[:, 1:] != self.halves[:, :-1]
        self.text = np.repeat(np.arange(len(words)), n_passages)
        self.start = places(n_passages) * step * STRIDE
        self.first = (np.cumsum(n_rows) - n_rows)[self.text] + self.start // STRIDE

    def __len__(self) -> int:
        return len(self.first)

    def joined(self, halves: np.ndarray) -> np.ndarray:
        """Concatenate adjacent rows of an array laid out like ``halves``, one pair per passage."""
        return np.hstack([halves[:-1], halves[1:]]).take(self.first, axis=0)

    def holding(self, text_idx: int, word_idx: int) -> int:
        """Return the index of the text's last passage that starts at or before ``word_idx``."""
        first, end = self.text.searchsorted([text_idx, text_idx + 1])
        return first + self.start[first:end].searchsorted(word_idx, "right") - 1

    def project(self, table: "TermVectors") -> Iterator[tuple[int, np.ndarray]]:
        """Sum each passage's term vectors, yielding batches of ``(passage offset, vectors)``."""
        terms = np.ascontiguousarray(
            hash_to_term_index(self.halves, len(table.levels)).T
        )
        for offset in range(0, len(self), _PASSAGE_BATCH_SIZE):
            first = self.first[offset : offset + _PASSAGE_BATCH_SIZE]
            # Accumulate one word of each half at a time to keep the sums in the CPU cache.
            rows = (
                table.levels.take(term_ids, axis=0)
                for term_ids in terms[:, first[0] : first[-1] + 2]
            )
            sums = functools.reduce(operator.iadd, rows)
            yield offset, (sums[:-1] + sums[1:]).take(
                first - first[0], axis=0
            ) * table.unit


class TermVectors:
    """Term vectors quantized to int16 with scale ``unit``, so that they fit in the CPU cache."""

    def __init__(self, vectors: np.ndarray) -> None:
        max_level = np.iinfo(np.int16).max // PASSAGE_WORDS
        self.unit = np.float32(np.abs(vectors).max(initial=1e-20) / max_level)
        self.levels = np.rint(vectors / self.unit).astype(np.int16, order="C")


@dataclass(frozen=True)
class LatentSpace:
    """Passage-level IDF weights, and the leading right singular vectors and singular values."""

    idf: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray

    def term_vectors(self) -> TermVectors:
        """Return the contribution of one occurrence of each term to a passage's latent vector.

        The fold-in projection divides by the singular values so that a text's language does not
        dominate its topic. The divisor has a floor to avoid over-amplifying components supported
        by only a few passages.
        """
        min_scale = 2 * PASSAGE_WORDS**0.5 * self.idf.max()
        scale = np.maximum(self.singular_values, min_scale).astype(np.float32)
        return TermVectors(self.idf[:, None] * self.basis / scale)


def hash_to_term_index(words: np.ndarray, n_terms: int) -> np.ndarray:
    """Map word hashes to column indices. Column 0 is reserved for padding and has zero weight."""
    return ((words >> np.uint64(32)).view(np.int64) * (n_terms - 1) >> 32) + (
        words != 0
    )


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, clamped to a small positive minimum."""
    return np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)


def fit_latent_space(
    docs: DataFrame, *, rank: int = 112, oversampling: int = 16, n_terms: int = 2**14
) -> LatentSpace:
    """Fit a latent space to all passages of the ``text`` column in two passes.

    The first pass counts the passages containing each term and multiplies the term frequencies by
    a sparse random matrix. Weighted by IDF, that product gives an approximate basis Q for A's row
    space. The second pass accumulates the Gram matrix (AQ)^T (AQ), whose eigenvectors rotate Q
    into the singular vectors.

    Null texts and texts with no words are ignored, and duplicate rows count each time. A small
    corpus yields fewer than ``rank`` dimensions, or none if it has no words.
    """
    texts = select_texts(docs)
    sketch_dim = rank + oversampling

    def count_and_sketch(batches: Batches) -> np.ndarray:
        # Term counts for each column and sign of the random matrix.
        counts = np.zeros((2 * sketch_dim, n_terms), np.int32)
        frequencies = np.zeros(n_terms, np.int64)
        for batch in portions(batches):
            passages = _non_overlapping_passages(batch)
            terms = np.sort(
                passages.joined(
                    hash_to_term_index(passages.halves, n_terms).astype(np.int32)
                )
            )
            seeds = _passage_seeds(passages, batch["doc_id"])
            for salt in random_uint64(_TEST_ENTRIES):
                buckets = (mix64(seeds + salt) % np.uint64(2 * sketch_dim)).astype(
                    np.uint16
                )
                order = buckets.argsort(kind="stable")
                flat_indices = terms.take(order, axis=0) + buckets[
                    order, None
                ] * np.int64(n_terms)
                np.add.at(counts.ravel(), flat_indices.ravel(), np.int32(1))
            terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
            frequencies[1:] += np.bincount(terms.ravel(), minlength=n_terms)[1:]
            frequencies[0] += len(passages)
        return np.vstack(
            [frequencies, counts[:sketch_dim] - counts[sketch_dim:]], dtype=np.float32
        )

    sums = sum_arrays(texts, count_and_sketch, (1 + sketch_dim, n_terms), np.float32)
    idf = np.log1p(sums[0, 0] / np.maximum(sums[0], 1))
    idf[0] = 0
    sketch = (idf * sums[1:]).T
    sketch_basis, singular_values, _ = np.linalg.svd(
        sketch.astype(float), full_matrices=False
    )
    sketch_basis = sketch_basis[:, singular_values > 1e-6 * singular_values[0]].astype(
        np.float32
    )
    table = TermVectors(idf[:, None] * sketch_basis)
    shape = (sketch_basis.shape[1],) * 2

    def compute_gram_matrix(batches: Batches) -> np.ndarray:
        gram = np.zeros(shape)
        for batch in portions(batches):
            for _, vectors in _non_overlapping_passages(batch).project(table):
                gram += vectors.T @ vectors
        return gram

    gram = sum_arrays(texts.select("text"), compute_gram_matrix, shape, np.float64)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvalues = eigenvalues[::-1][:rank]
    eigenvectors = eigenvectors[:, ::-1][:, :rank]
    basis = (sketch_basis @ eigenvectors).astype(np.float32)
    return LatentSpace(idf, basis, np.sqrt(np.maximum(eigenvalues, 0)))


def _non_overlapping_passages(batch: pa.RecordBatch) -> Passages:
    """Split texts into non-overlapping passages, so that every word is covered exactly once."""
    return Passages(tokenize_alphanumeric(batch["text"]), overlapping=False)


def _passage_seeds(passages: Passages, doc_ids: pa.Array) -> np.ndarray:
    """Hash each passage's document id, position and words, independently of input partitioning.

    Duplicate passages need independent random draws: n identical draws would have weight n in the
    sketch instead of sqrt(n).
    """
    ids = doc_ids.fill_null(0).to_numpy().view(np.uint64)
    position_hashes = mix64(
        mix64(ids)[passages.text] + passages.start.astype(np.uint64)
    )
    half_hashes = passages.joined(passages.halves @ random_uint64(STRIDE)[:, None])
    return mix64(position_hashes + half_hashes[:, 0]) + half_hashes[:, 1]
