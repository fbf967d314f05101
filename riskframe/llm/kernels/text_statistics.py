"""Document-level text quality statistics for any language with whitespace-delimited words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from riskframe.llm.kernels.ragged import Ragged, sizes_to_bounds, concat_ranges
from riskframe.llm.kernels.words import (
    NOT_SPACE,
    byte_class,
    find_words,
    byte_class_mask,
    shingles,
)

WINDOW_WORDS = 100
CHARACTER_START = byte_class(rb"[^\x80-\xBF]")
NOT_LINE_END = byte_class(rb"[^\r\n]")
SENTENCE_END = byte_class(rb"[.!?\"]")
CHARACTER_SHARES = {
    "capital_share": byte_class(rb"[A-Z]"),
    "digit_share": byte_class(rb"[0-9]"),
    "punctuation_share": byte_class(rb"[.,;:'\"()-]"),
    "symbol_share": byte_class(rb"[!?#$%&*+/<=>@\[\\\]^_`{|}~]"),
}
STATISTIC_NAMES = (
    "n_words",
    "bytes_per_word",
    "words_per_line",
    "repeated_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "finished_line_share",
    *CHARACTER_SHARES,
)


def text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Compute the statistics in ``STATISTIC_NAMES`` order. All are 0 for a null or empty text."""
    data = Ragged.from_binary(texts)
    words = find_words(data, NOT_SPACE)
    lines = find_words(data, NOT_LINE_END)
    n_words = words.hashes.sizes
    n_lines = lines.hashes.sizes
    n_characters = data.reduce(byte_class_mask(data.values, CHARACTER_START))
    ends_sentence = byte_class_mask(data.values[lines.ends - 1], SENTENCE_END)
    stats = {
        "n_words": n_words.astype(float),
        "bytes_per_word": _ratio(
            words.hashes.reduce(words.ends - words.starts), n_words
        ),
        "words_per_line": _ratio(n_words, n_lines),
        "repeated_word_share": _ratio(_local_repetition(words.hashes), n_words),
        "top_word_share": _ratio(_max_frequency(words.hashes), n_words),
        "stutter_share": _ratio(
            words.hashes.reduce(~words.hashes.run_starts()), n_words
        ),
        "repeated_trigram_share": _duplicate_fraction(shingles(words.hashes, 3)),
        "repeated_line_share": _duplicate_fraction(lines.hashes),
        "finished_line_share": _ratio(lines.hashes.reduce(ends_sentence), n_lines),
    }
    for name, char_class in CHARACTER_SHARES.items():
        stats[name] = _ratio(
            data.reduce(byte_class_mask(data.values, char_class)), n_characters
        )
    return [stats[name] for name in STATISTIC_NAMES]


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_fraction(items: Ragged) -> np.ndarray:
    return _ratio(items.sizes - items.distinct().sizes, items.sizes)


def _local_repetition(words: Ragged) -> np.ndarray:
    """Count duplicates within fixed-size windows, since any long text repeats most of its words."""
    n_windows = -(-words.sizes // WINDOW_WORDS)
    starts = np.repeat(words.bounds[:-1], n_windows) + WINDOW_WORDS * concat_ranges(
        0, n_windows
    )
    windows = Ragged(words.values, np.append(starts, len(words.values)))
    duplicate_counts = Ragged(
        windows.sizes - windows.distinct().sizes, sizes_to_bounds(n_windows)
    )
    return duplicate_counts.reduce(duplicate_counts.values)


def _max_frequency(items: Ragged) -> np.ndarray:
    starts = np.flatnonzero(items.sorted().run_starts())
    counts = Ragged(
        np.diff(starts, append=len(items.values)), starts.searchsorted(items.bounds)
    )
    return counts.reduce(counts.values, np.maximum)
