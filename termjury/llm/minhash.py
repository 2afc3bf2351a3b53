"""MinHash signatures and Bayesian pruning of candidate pairs.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, 2012): signatures are compared incrementally,
and a pair is pruned once its similarity is below the threshold with high probability.
"""

import itertools
import math

import numpy as np
import pyarrow as pa

from termjury.llm.words import Hashes, random_uint64

VALUES_PER_BAND = 5
VALUES_PER_STEP = 24

# MinHash values are truncated to one byte, so different shingles collide with this probability.
_COLLISION_PROBABILITY = 1 / 256


class BayesianMinHash:
    """Computes MinHash signatures and prunes candidate pairs for a similarity threshold.

    The number of bands is chosen so that a pair at ``threshold`` shares no band with probability
    below ``tolerance``. The same tolerance is the posterior cutoff for pruning a pair.
    """

    def __init__(self, threshold: float, tolerance: float) -> None:
        if not (0.5 <= threshold <= 1 and 0 < tolerance < 1):
            raise ValueError(
                "threshold must be from 0.5 to 1, and tolerance between 0 and 1."
            )
        self.threshold = threshold
        band_mismatch_prob = max(1 - threshold**VALUES_PER_BAND, tolerance)
        self.bands = math.ceil(math.log(tolerance) / math.log(band_mismatch_prob))
        self.length = self.bands * VALUES_PER_BAND
        step_bounds = [*range(0, self.length, VALUES_PER_STEP), self.length]
        self.steps = [
            (start, stop, int(np.argmax(posterior(stop, threshold) >= tolerance)))
            for start, stop in itertools.pairwise(step_bounds)
        ]

    def signatures(self, shingles: Hashes) -> np.ndarray:
        """Compute one signature row of ``length`` bytes for each text."""
        values = shingles.values.astype(np.uint32) | np.uint32(1)
        multipliers = random_uint64(self.length).astype(np.uint32) | np.uint32(1)
        minima = [
            np.minimum.reduceat(values * m, shingles.bounds[:-1]) for m in multipliers
        ]
        return (np.stack(minima, axis=1) * multipliers[0] >> np.uint32(24)).astype(
            np.uint8
        )

    def unpack(self, column: pa.Array) -> np.ndarray:
        """Deserialize a binary signature column into rows of ``length`` bytes."""
        return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
            -1, self.length
        )

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the first matching band for each pair of band key rows, or -1 if none match."""
        is_match = left == right
        return np.where(is_match.any(axis=1), is_match.argmax(axis=1), -1)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Pack each band's values into a single integer key."""
        return signatures.reshape(-1, self.bands, VALUES_PER_BAND) @ 256 ** np.arange(
            VALUES_PER_BAND
        )

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``(left, right)`` row index pairs that may still reach the threshold."""
        matches = np.zeros(len(left), np.int64)
        for start, stop, min_matches in self.steps:
            values = signatures[:, start:stop]
            matches += (values[left] == values[right]).sum(axis=1)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right


def posterior(n_compared: int, threshold: float) -> np.ndarray:
    """Return P(similarity >= threshold) for 0 to ``n_compared`` matches, under a uniform prior."""
    similarity = (np.arange(2_000) + 0.5) / 2_000
    match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
    matches = np.arange(n_compared + 1)[:, None]
    log_likelihood = matches * np.log(match_prob) + (n_compared - matches) * np.log1p(
        -match_prob
    )
    density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    return density[:, similarity >= threshold].sum(axis=1) / density.sum(axis=1)
