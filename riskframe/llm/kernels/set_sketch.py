"""SetSketch (Ertl, 2021): a sketch that is both mergeable and locality-sensitive.

Each element draws an exponential variate for every register. A register stores the minimum over the
set, quantized to a power of ``BASE``. The probability that two sets collide in a register is at
least their Jaccard similarity. The register-wise maximum of two sketches is the sketch of the union.
"""

from __future__ import annotations

import numpy as np

from riskframe.llm.kernels.ragged import Ragged
from riskframe.llm.kernels.words import GOLDEN_GAMMA, mix64

N_REGISTERS = 256
REGISTER_TYPE = np.dtype("<u2")
BASE = 1.001
RATE = 20.0
POINTS_PER_BATCH = 1 << 16

# Serialized sketch layout: the registers, followed by the exact cardinality of the set.
SKETCH_DTYPE = np.dtype([("registers", REGISTER_TYPE, N_REGISTERS), ("size", "<i8")])


def compute_sketches(sets: Ragged) -> np.ndarray:
    """Return one ``SKETCH_DTYPE`` record per set of 64-bit hashes.

    Each element generates ascending, exponentially spaced points, each assigned to a random
    register. It stops once it cannot lower any minimum, which happens immediately in a large set.
    """
    minima = np.full((sets.n_rows, N_REGISTERS), np.inf)
    seeds = sets.values
    set_ids = sets.owners()
    last_points = np.zeros(len(sets.values))
    n_drawn = 0
    while len(seeds):
        n_points = min(max(POINTS_PER_BATCH // len(seeds), 1), N_REGISTERS)
        counters = np.arange(n_drawn + 1, n_drawn + n_points + 1, dtype=np.uint64)
        bits = mix64(seeds + counters[:, None] * GOLDEN_GAMMA)
        points = -np.log(((bits >> 11).view(np.int64) + 0.5) * 2.0**-53)
        for row in points:
            last_points = np.add(row, last_points, out=row)
        register_indices = set_ids * N_REGISTERS + (
            bits.view(np.int64) & (N_REGISTERS - 1)
        )
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
        active = np.flatnonzero(last_points < minima.max(axis=1)[set_ids])
        seeds = seeds[active]
        set_ids = set_ids[active]
        last_points = last_points[active]
        n_drawn += n_points
    levels = np.floor(1 - np.log(minima / (N_REGISTERS * RATE)) / np.log(BASE))
    sketches = np.empty(sets.n_rows, SKETCH_DTYPE)
    sketches["registers"] = levels.clip(0, np.iinfo(REGISTER_TYPE).max)
    sketches["size"] = sets.sizes
    return sketches


class JointLikelihood:
    """Likelihood function of the Jaccard similarity between one sketch and each of several others.

    Let ``u`` and ``v`` be the two set sizes as fractions of their sum. A register of the first
    sketch is higher with probability ``u - vJ``, lower with ``v - uJ`` and equal with ``J``.
    Quantization changes these probabilities by less than ``BASE - 1``.
    """

    def __init__(self, sketch: np.void, others: np.ndarray):
        self._higher = np.count_nonzero(
            sketch["registers"] > others["registers"], axis=1
        )
        self._lower = np.count_nonzero(
            sketch["registers"] < others["registers"], axis=1
        )
        self._equal = N_REGISTERS - self._higher - self._lower
        self._u = sketch["size"] / (sketch["size"] + others["size"])
        self._v = 1 - self._u

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        outcomes = (
            (self._higher, self._u - self._v * similarity),
            (self._lower, self._v - self._u * similarity),
            (self._equal, similarity),
        )
        return sum(count * np.log(np.maximum(prob, 1e-12)) for count, prob in outcomes)

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood similarity, which is the smaller root of a quadratic."""
        u, v, n_equal = self._u, self._v, self._equal
        linear_coef = u**2 * (n_equal + self._lower) + v**2 * (n_equal + self._higher)
        sqrt_discriminant = np.sqrt(
            np.maximum(linear_coef**2 - 4 * N_REGISTERS * n_equal * (u * v) ** 2, 0)
        )
        return (linear_coef - sqrt_discriminant) / (2 * N_REGISTERS * u * v)
