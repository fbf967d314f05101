"""Simple-8b encoding of unsigned integers (Anh and Moffat, 2010).

Each 64-bit word has a selector in its top 4 bits, which gives the count and bit width of the values
packed from bit 0 upwards. Words never span blocks of ``BLOCK_VALUES`` values, so blocks can be
encoded in parallel and decoded independently. The all-ones word is an escape code that refers to
the next entry in a separate list of values too large to store inline in 60 bits.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from riskframe.llm.kernels.ragged import sizes_to_bounds

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
BLOCK_VALUES = 1024
ESCAPE_VALUE = np.uint64(2**60 - 1)
ESCAPE_WORD = np.uint64(2**64 - 1)
WORD_TYPE = np.dtype("<u8")


class EncodedBlocks(NamedTuple):
    """Encoded values, where block ``i`` is ``words[block_offsets[i]:block_offsets[i + 1]]``."""

    words: np.ndarray
    block_offsets: np.ndarray
    escapes: np.ndarray


def encode(values: np.ndarray) -> EncodedBlocks:
    """Encode the values by greedily packing as many as fit into each word."""
    values = values.astype(np.uint64)
    inline = np.minimum(values, ESCAPE_VALUE)
    best_selectors = _densest_selectors(inline)
    block_bounds = np.append(np.arange(0, len(values), BLOCK_VALUES), len(values))
    starts = _word_starts(best_selectors, block_bounds)
    selectors = best_selectors[starts]
    words = selectors.astype(WORD_TYPE) << 60
    for selector in np.unique(selectors):
        indices = np.flatnonzero(selectors == selector)
        slots, shifts = _layout(selector)
        words[indices] |= np.bitwise_or.reduce(
            inline[starts[indices] + slots] << shifts
        )
    return EncodedBlocks(
        words, starts.searchsorted(block_bounds), values[values >= ESCAPE_VALUE]
    )


def decode(
    encoded: EncodedBlocks, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Decode the values in ``[start, end)``, unpacking only the blocks that contain them."""
    start_block, offset = divmod(start, BLOCK_VALUES)
    end_block = -1 if end is None else -(-end // BLOCK_VALUES)
    start_word, end_word = encoded.block_offsets[[start_block, end_block]]
    words = encoded.words[start_word:end_word]
    selectors = (words >> 60).astype(np.uint8)
    bounds = sizes_to_bounds(COUNTS[selectors])
    values = np.empty(bounds[-1], np.uint64)
    for selector in np.unique(selectors):
        indices = np.flatnonzero(selectors == selector)
        slots, shifts = _layout(selector)
        values[bounds[indices] + slots] = (words[indices] >> shifts) & np.uint64(
            2 ** WIDTHS[selector] - 1
        )
    if len(encoded.escapes):
        escape_indices = bounds[:-1][words == ESCAPE_WORD]
        escape_offset = np.count_nonzero(encoded.words[:start_word] == ESCAPE_WORD)
        values[escape_indices] = encoded.escapes[
            escape_offset : escape_offset + len(escape_indices)
        ]
    return values[offset:] if end is None else values[offset : offset + end - start]


def _layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    slots = np.arange(COUNTS[selector])[:, None]
    return slots, (slots * WIDTHS[selector]).astype(np.uint64)


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most values within the block."""
    n_blocks = -(-len(values) // BLOCK_VALUES)
    max_widths = np.full(n_blocks * BLOCK_VALUES, 255, np.uint8)
    max_widths[: len(values)] = np.frexp(values.view(np.int64))[1]
    max_widths = max_widths.reshape(n_blocks, BLOCK_VALUES)
    selectors = np.full(max_widths.shape, len(COUNTS) - 1, np.uint8)
    # If a selector fits, all sparser ones fit too, so it is enough to count those that do.
    for prev_count, count in pairwise(COUNTS[::-1].tolist()):
        max_widths = np.maximum(
            max_widths[:, : prev_count - count], max_widths[:, count - prev_count :]
        )
        selectors[:, : max_widths.shape[1]] -= max_widths <= 60 // count
    return selectors.ravel()[: len(values)]


def _word_starts(selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, advancing all blocks one word per iteration."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        active = positions < ends
        positions, ends = positions[active], ends[active]
    return np.flatnonzero(is_start)
