"""Near-duplicate predicates: an approximate filter on sketches, then an exact check on full sets.

Each factory takes the payloads of a few hundred documents and returns a predicate that tests which
candidates are similar to a given document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from riskframe.llm.kernels.graphs import LinkPredicate
from riskframe.llm.kernels.ragged import Ragged
from riskframe.llm.kernels.set_sketch import SKETCH_DTYPE, JointLikelihood

# Gives a false negative rate of about one in ten million for pairs at the similarity threshold.
MAX_LOG_LIKELIHOOD_RATIO = 13.5


def sketch_similarity_predicate(sketches: pa.Array, percent: int) -> LinkPredicate:
    """Build a predicate that prunes pairs by set size and a likelihood-ratio test on registers."""
    records = Ragged.from_binary(sketches, SKETCH_DTYPE).values
    sizes, threshold = records["size"], percent / 100

    def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        likelihood = JointLikelihood(records[query], records[candidates])
        estimate = np.minimum(likelihood.estimate(), threshold)
        log_ratio = likelihood.log_at(estimate) - likelihood.log_at(threshold)
        size_mask = _passes_size_filter(sizes[query], sizes[candidates], percent)
        return size_mask & (log_ratio <= MAX_LOG_LIKELIHOOD_RATIO)

    return is_similar


def exact_similarity_predicate(shingle_sets: pa.Array, percent: int) -> LinkPredicate:
    """Build a predicate that accepts pairs whose Jaccard similarity is at least ``percent / 100``."""
    hashes = Ragged.from_binary(shingle_sets, np.uint64)
    vocabulary, codes = np.unique(hashes.values, return_inverse=True)
    sets = Ragged(codes, hashes.bounds)
    sizes = hashes.sizes

    def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        mask = _passes_size_filter(sizes[query], sizes[candidates], percent)
        candidate_sets = sets.take(candidates[mask])
        in_query = np.zeros(len(vocabulary), bool)
        in_query[sets.row(query)] = True
        n_shared = candidate_sets.reduce(in_query[candidate_sets.values])
        mask[mask] = 100 * n_shared >= percent * (
            sizes[query] + candidate_sets.sizes - n_shared
        )
        return mask

    return is_similar


def _passes_size_filter(
    size: int, candidate_sizes: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * np.minimum(size, candidate_sizes) >= percent * np.maximum(
        size, candidate_sizes
    )
