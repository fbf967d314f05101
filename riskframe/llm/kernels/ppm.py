"""Prediction by partial matching over bytes, with escape method C and exclusion (Moffat, 1990).

Each context tree node is a byte string packed into an integer: a sentinel 1 bit, then the bytes in
big-endian order. Dropping the last byte of an n-gram gives its context; the empty context is 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskframe.llm.kernels.ragged import Ragged

MAX_ORDER = 6
N_SYMBOLS = 256


def extract_ngrams(texts: Ragged, order: int) -> Ragged:
    """Pack each byte with the preceding ``order`` bytes, left-padding with 0xFF (unused in UTF-8)."""
    windows = np.ndarray(
        len(texts.values), ">i8", bytes(7) + texts.values.tobytes(), strides=1
    )
    ngrams = windows.astype(np.int64)
    for position in range(order):
        ngrams[texts.bounds[:-1][texts.sizes > position] + position] |= -1 << 8 * (
            position + 1
        )
    return Ragged(suffixes(ngrams, order), texts.bounds)


def suffixes(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Truncate each n-gram to its last byte plus ``order`` bytes of context."""
    sentinel = 1 << 8 * (order + 1)
    return ngrams & (sentinel - 1) | sentinel


class ContextTree(NamedTuple):
    """Static PPM model for one language, with the code length in bits of each n-gram and escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build a tree from counts. ``ngrams`` must be sorted ascending and include all suffixes."""
        contexts, starts, n_symbols = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        totals = np.add.reduceat(counts, starts) + n_symbols
        probs = counts / np.repeat(totals, n_symbols)
        # After an escape, the context's symbols are excluded at the next lower order. The bits
        # saved depend only on the context, so they are subtracted from the escape cost.
        backoff_probs = np.full(len(ngrams), 1 / N_SYMBOLS)
        for order in range(1, MAX_ORDER + 1):
            order_mask = ngrams >> 8 * (order + 1) == 1
            backoff_probs[order_mask] = probs[
                ngrams.searchsorted(suffixes(ngrams[order_mask], order - 1))
            ]
        remaining_mass = np.maximum(
            1 - np.add.reduceat(backoff_probs, starts), np.finfo(float).eps
        )
        return cls(
            ngrams,
            -np.log2(probs),
            contexts,
            -np.log2(n_symbols / totals / remaining_mass),
        )

    def bits(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length of each n-gram's last byte, escaping to lower orders if unseen."""
        total_bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for context_length in range(order, -1, -1):
            truncated = suffixes(ngrams[pending], context_length)
            indices, ngram_found = _lookup_keys(self.grams, truncated)
            total_bits[pending[ngram_found]] += self.gram_bits[indices]
            pending = pending[~ngram_found]
            indices, context_found = _lookup_keys(
                self.contexts, truncated[~ngram_found] >> 8
            )
            total_bits[pending[context_found]] += self.escape_bits[indices]
        total_bits[pending] += np.log2(N_SYMBOLS)
        return total_bits


def code_lengths(texts: Ragged, trees: list[ContextTree], order: int) -> np.ndarray:
    """Return the code length in bits of each text (row) under each tree (column)."""
    ngrams = extract_ngrams(texts, order)
    encoded = pa.array(ngrams.values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    return np.column_stack(
        [ngrams.reduce(tree.bits(distinct, order)[indices]) for tree in trees]
    )


def _lookup_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in the sorted ``keys``, and a mask of the queries found."""
    indices = keys.searchsorted(queries)
    found = keys.take(indices, mode="clip") == queries
    return indices[found], found
