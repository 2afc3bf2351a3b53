"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum
per bin. Empty bins are filled from other bins by optimal densification (Shrivastava, 2017). Only
the lowest bits of each value are stored, and the estimator corrects for the resulting collisions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bit_count,
    greatest,
    lit,
    lower,
    lpad,
    nvl2,
    shiftrightunsigned,
    transform,
    zip_with,
)

from termjury.functions.common import null_to_empty
from termjury.llm.batches import portions
from termjury.llm.words import Hashes, mix64, random_uint64, text_shingles

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins`` values, ``bits`` bits each, from ``width``-word shingles.

    With the defaults, a fingerprint is 128 bytes and the standard error is at most about 0.03.
    """

    bins: int = 256
    bits: int = 4
    width: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.bins < 1 or self.bins * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins * bits a multiple of 64."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text, packed into an array of longs.

        It depends only on the words, ignoring case and whitespace. A text shorter than ``width``
        words forms a single shingle. Null, empty and blank texts have the same fingerprint.
        """
        probes = self._probe_order()

        @arrow_udf("array<long>")
        def one_permutation_minhash(texts: pa.Array) -> pa.Array:
            packed = [
                self._pack(
                    self._minima(text_shingles(batch["text"], self.width), probes)
                )
                for batch in portions([pa.record_batch({"text": texts})])
            ]
            offsets = np.arange(len(texts) + 1) * (self.bins * self.bits // 64)
            return pa.ListArray.from_arrays(offsets, np.concatenate(packed))

        return one_permutation_minhash(null_to_empty(text))

    def likeness(self, first: Column | str, second: Column | str) -> Column:
        """Return the estimated Jaccard similarity in [0, 1], or null if either input is null."""
        low_bit_mask = np.uint64(sum(1 << bit for bit in range(0, 64, self.bits))).view(
            np.int64
        )

        def count_mismatches(left: Column, right: Column) -> Column:
            diff_bits = left.bitwiseXOR(right)
            for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
                diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, shift))
            return bit_count(diff_bits.bitwiseAND(int(low_bit_mask)))

        counts = zip_with(first, second, count_mismatches)
        mismatches = aggregate(counts, lit(0), lambda total, count: total + count)
        # Correct for collisions: different shingles match with probability 1 / 2 ** bits.
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return nvl2(estimate, greatest(estimate, lit(0.0)), lit(None))

    def _minima(self, shingles: Hashes, probes: np.ndarray) -> np.ndarray:
        bin_ids = ((shingles.values >> np.uint64(32)).view(np.int64) * self.bins) >> 32
        minima = np.full((len(shingles), self.bins), _EMPTY_BIN)
        np.minimum.at(
            minima.ravel(), shingles.owners * self.bins + bin_ids, shingles.values
        )
        is_filled = minima != _EMPTY_BIN
        for row in np.flatnonzero(~is_filled.all(axis=1)):
            minima[row] = minima[row, probes[is_filled[row]].min(axis=0) % self.bins]
        return minima

    def _probe_order(self) -> np.ndarray:
        """Build the probe table used for densification.

        Each bin probes itself first, then the other bins in its own random order. Entry
        ``[source, bin]`` is ``rank * bins + source``, where ``rank`` is the position of ``source``
        in that order. The minimum over non-empty sources therefore identifies the first one probed.
        """
        sort_keys = random_uint64(self.bins**2).reshape(self.bins, self.bins)
        np.fill_diagonal(sort_keys, 0)
        ranks = sort_keys.argsort(axis=0).argsort(axis=0)
        order = ranks * self.bins + np.arange(self.bins)[:, None]
        return order.astype(np.min_scalar_type(self.bins**2 - 1))

    def _pack(self, minima: np.ndarray) -> np.ndarray:
        # Rehash with a per-bin salt so that values copied by densification collide independently.
        low_bits = mix64(minima + random_uint64(self.bins)) & np.uint64(
            2**self.bits - 1
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return (low_bits.reshape(-1, len(shifts)) << shifts).sum(axis=1).view(np.int64)


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    digits = transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0"))
    return lower(array_join(digits, ""))
