"""Tokenize a batch of UTF-8 texts and compute 64-bit hashes of its words and shingles."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np

from riskframe.llm.kernels.ragged import Ragged, sizes_to_bounds, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a character class to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Words(NamedTuple):
    """Word hashes for each text, with each word's start and end byte offsets in the batch."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def byte_class_mask(data: np.ndarray, class_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a ``byte_class``."""
    return np.frombuffer(data.tobytes().translate(class_table), bool)


def find_words(texts: Ragged, word_class: bytes) -> Words:
    """Find and hash the maximal runs of bytes in ``word_class``. Hashes ignore ASCII case."""
    in_word = byte_class_mask(texts.values, word_class)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = _hash_spans(texts.values.tobytes().lower(), starts, ends)
    return Words(Ragged(hashes, starts.searchsorted(texts.bounds)), starts, ends)


def shingles(words: Ragged, width: int, whole_if_short: bool = False) -> Ragged:
    """Hash every window of ``width`` consecutive words, in order.

    A text with fewer than ``width`` words has no shingles, unless ``whole_if_short`` is set, in
    which case any words it has form a single shingle.
    """
    padded = np.insert(words.values, np.repeat(words.bounds[1:], width - 1), 0)
    n_windows = max(len(padded) - width + 1, 0)
    hashes = padded[:n_windows].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + n_windows]
    counts = np.maximum(
        words.sizes - width + 1, np.minimum(words.sizes, int(whole_if_short))
    )
    row_starts = words.bounds[:-1] + (width - 1) * np.arange(words.n_rows)
    return Ragged(
        mix64(hashes[concat_ranges(row_starts, counts)]), sizes_to_bounds(counts)
    )


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)

    def read_chunks(offsets: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] & LOW_BYTE_MASKS[np.minimum(limits - offsets, 8)]

    sizes = ends - starts
    hashes = mix64(read_chunks(starts, ends) - sizes.view(np.uint64) * GOLDEN_GAMMA)
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_chunks)
    chunk_idx = concat_ranges(1, n_extra_chunks)
    extra_chunks = read_chunks(starts[span_idx] + 8 * chunk_idx, ends[span_idx])
    np.add.at(
        hashes, span_idx, mix64(extra_chunks + chunk_idx.view(np.uint64) * GOLDEN_GAMMA)
    )
    return hashes
