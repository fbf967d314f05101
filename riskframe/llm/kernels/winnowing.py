"""Word-level document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskframe.llm.kernels.ragged import Ragged, sizes_to_bounds, concat_ranges
from riskframe.llm.kernels.words import mix64, shingles


class Fingerprints(NamedTuple):
    """Hashes of the selected k-grams, each with its row index and starting word position."""

    hashes: np.ndarray
    rows: np.ndarray
    places: np.ndarray

    def take(self, indices: np.ndarray) -> Fingerprints:
        return Fingerprints(*(column[indices] for column in self))


def guarantee_thresholds(n_words: np.ndarray, window: int) -> np.ndarray:
    """Return each text's guarantee threshold.

    This is ``window`` or, for shorter texts, the word count rounded down to a power of two. Rounding
    limits the distinct thresholds, as each needs a winnowing pass over the other side of the join.
    """
    return np.where(
        n_words >= window, window, (1 << np.frexp(n_words)[1].astype(int)) // 2
    )


def winnow(words: Ragged, guarantee: int) -> Fingerprints:
    """Select the minimum k-gram hash in each window of ``guarantee`` words, rightmost on ties.

    Selection depends only on the words in the window, so two texts that share a window also share
    a fingerprint at the same offset within it.
    """
    k = (guarantee + 1) // 2
    kgrams = shingles(words, k)
    window_size = guarantee - k + 1
    n_windows = max(len(kgrams.values) - window_size + 1, 0)
    min_hashes = kgrams.values[:n_windows]
    offsets = np.zeros(n_windows, np.int16)
    for offset in range(1, window_size):
        candidates = kgrams.values[offset : offset + n_windows]
        np.maximum(offsets, (candidates <= min_hashes) * np.int16(offset), out=offsets)
        min_hashes = np.minimum(min_hashes, candidates)
    starts = concat_ranges(
        kgrams.bounds[:-1], np.maximum(kgrams.sizes - window_size + 1, 0)
    )
    is_selected = np.zeros(len(kgrams.values), bool)
    is_selected[starts + offsets[starts]] = True
    selected = kgrams.where(is_selected)
    hashes = mix64(selected.values + np.uint64(guarantee)).view(np.int64)
    rows = selected.owners()
    return Fingerprints(hashes, rows, np.flatnonzero(is_selected) - kgrams.bounds[rows])


def with_context(
    words: Ragged, batches: list[Fingerprints], window: int
) -> pa.ListArray:
    """Return each text's fingerprints with up to ``window - 1`` words of context on either side.

    Context is relative to the fingerprint's first word: ``before`` holds the preceding words in
    reverse order, and ``onward`` holds that word and the ones that follow.
    """
    empty = Fingerprints(*[np.empty(0, np.int64)] * 3)
    fingerprints = Fingerprints(*map(np.concatenate, zip(empty, *batches)))
    hashes, rows, positions = fingerprints.take(
        fingerprints.rows.argsort(kind="stable")
    )
    starts = words.bounds[rows] + positions
    n_before = np.minimum(positions, window - 1)
    n_onward = np.minimum(words.bounds[rows + 1] - starts, window)
    values = words.values.view(np.int64)
    fields = {
        "fingerprint": hashes,
        "place": positions,
        "before": Ragged(
            values[-concat_ranges(1 - starts, n_before)], sizes_to_bounds(n_before)
        ).to_lists(),
        "onward": Ragged(
            values[concat_ranges(starts, n_onward)], sizes_to_bounds(n_onward)
        ).to_lists(),
    }
    bounds = rows.searchsorted(np.arange(words.n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, pa.record_batch(fields).to_struct_array())
