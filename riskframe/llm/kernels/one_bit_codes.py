"""One-bit vector quantization with a random rotation and an error bound (Gao and Long, 2024).

Each vector's residual from the centroid is randomly rotated, and only its sign bits are stored,
along with two factors: ``scale`` makes the inner product estimate unbiased, and ``spread`` bounds
its standard deviation for a unit-norm query.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ESTIMATES_PER_BATCH = 1 << 21
# Relative rounding errors of the single-precision estimate and of the double-precision centroid.
SINGLE_ROUNDING, DOUBLE_ROUNDING = 1e-5, 1e-12


class QuantizedVectors(NamedTuple):
    bits: np.ndarray
    scale: np.ndarray
    spread: np.ndarray


class Quantizer(NamedTuple):
    """One-bit quantizer. ``rotation`` has orthonormal rows; it pads to the code length and rotates."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, n_bits: int, seed: int) -> Quantizer:
        gaussian = np.random.default_rng(seed).standard_normal((n_bits, len(centre)))
        return cls(centre, np.linalg.qr(gaussian).Q.T.astype(np.float32))

    def encode(self, vectors: np.ndarray) -> QuantizedVectors:
        n_bits = self.rotation.shape[1]
        rotated, norms = self._turned(vectors - self.centre)
        # The cosine between a unit vector and its sign vector is at least 1 / sqrt(n_bits).
        cosines = (np.abs(rotated).sum(axis=1, dtype=float) / n_bits**0.5).clip(
            n_bits**-0.5, 1
        )
        spread = norms * np.sqrt((1 / cosines**2 - 1) / (n_bits - 1))
        return QuantizedVectors(
            np.packbits(rotated > 0, axis=1), norms / cosines / n_bits**0.5, spread
        )

    def estimates(
        self, codes: QuantizedVectors, queries: np.ndarray, confidence: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's estimated inner products with all codes, and their error bounds."""
        signs = np.unpackbits(codes.bits, axis=1).astype(np.float32) * 2 - 1
        rounding_error = (
            SINGLE_ROUNDING * codes.scale
            + DOUBLE_ROUNDING * np.linalg.norm(self.centre)
        )
        error_bounds = confidence * codes.spread + rounding_error
        batch_size = max(ESTIMATES_PER_BATCH // len(signs), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            rotated, norms = self._turned(batch)
            for products, norm, centroid_product in zip(
                rotated @ signs.T, norms, batch @ self.centre
            ):
                yield centroid_product + norm * codes.scale * products, norm * error_bounds

    def _turned(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / np.where(norms > 0, norms, 1)[:, None]
        return unit_vectors.astype(np.float32) @ self.rotation, norms


def rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    estimates: np.ndarray,
    error_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact inner products of the top ``k`` vectors.

    The top ``k`` by estimate are scored first. Any other vector is scored only if its upper bound
    is at least the minimum of those scores. Ties are broken by lowest index.
    """

    def compute_exact_scores(indices: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this gives equal vectors exactly equal scores.
        return (vectors[indices] * query).sum(axis=1)

    k = min(k, len(vectors))
    threshold = compute_exact_scores(
        approx_top_k := np.argpartition(estimates, -k)[-k:]
    ).min()
    is_candidate = estimates + error_bounds >= threshold
    is_candidate[approx_top_k] = True
    scores = compute_exact_scores(indices := np.flatnonzero(is_candidate))
    shortlist = np.flatnonzero(scores >= threshold)
    top_k = shortlist[np.argsort(-scores[shortlist], kind="stable")[:k]]
    return indices[top_k], scores[top_k]
