"""Search for short templates in long texts using MinHash LSH over sliding windows.

A template *matches* a span of text that is at most 25% longer than the template and contains enough
of its distinct shingles. Templates are grouped by length. Each group uses windows two strides wide,
so every such span is fully contained in some window. This gives a lower bound on the Jaccard
similarity between a matching template and that window, which determines the number of bands.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskframe.llm.kernels.ragged import Ragged, sizes_to_bounds, concat_ranges
from riskframe.llm.kernels.words import (
    ALPHANUMERIC,
    GOLDEN_GAMMA,
    Words,
    find_words,
    mix64,
    shingles,
)

SHINGLE_WORDS = 2
ROWS_PER_BAND = 2
MAX_SPAN_RATIO = 1.25
SHINGLES_PER_BATCH = 256


class Template(NamedTuple):
    """A template's distinct shingles. A match has ``needed`` of them within a span of ``reach``."""

    license: str
    shingles: np.ndarray
    needed: int
    reach: int

    @property
    def stride(self) -> int:
        return 1 << (self.reach - 1).bit_length()


class Match(NamedTuple):
    """A span from shingle ``first`` to ``last`` (inclusive) with ``n_shared`` template shingles."""

    template: Template
    n_shared: int
    first: int
    last: int


def bands_needed(similarity: float, miss_probability: float) -> int:
    """Return the number of bands needed to meet ``miss_probability`` at this Jaccard similarity."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**ROWS_PER_BAND))
    )


class TemplateIndex:
    """LSH index of ``(license, text)`` templates, with their shingles for exact verification."""

    def __init__(
        self,
        license_texts: Sequence[tuple[str, str]],
        percent: int,
        miss_probability: float,
    ):
        texts = Ragged.from_binary(
            pa.array([text for _, text in license_texts], pa.string())
        )
        shingle_hashes = shingles(_tokenize(texts).hashes, SHINGLE_WORDS)
        by_stride = defaultdict(list)
        for row, (name, text) in enumerate(license_texts):
            distinct = np.unique(shingle_hashes.row(row))
            if not len(distinct):
                raise ValueError(
                    f"the wording {text!r} has fewer than {SHINGLE_WORDS} words"
                )
            max_span = math.ceil(MAX_SPAN_RATIO * len(shingle_hashes.row(row)))
            template = Template(
                name, distinct, -(-percent * len(distinct) // 100), max_span
            )
            by_stride[template.stride].append(template)
        self._groups = [
            _BandTable(group, miss_probability) for group in by_stride.values()
        ]

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return each text's matches ordered by position, with offsets in code points."""
        data = Ragged.from_binary(texts)
        words = _tokenize(data)
        shingle_hashes = shingles(words.hashes, SHINGLE_WORDS)
        matches = defaultdict(list)
        for group in self._groups:
            for row, template in group.retrieve(shingle_hashes):
                matches[row].extend(_verify_matches(template, shingle_hashes.row(row)))
        results = [[] for _ in texts]
        for row, candidates in matches.items():
            char_offsets = sizes_to_bounds(data.row(row) & 0xC0 != 0x80)
            for template, n_shared, first, last in _resolve_overlaps(candidates):
                start = words.starts[words.hashes.bounds[row] + first]
                end = words.ends[words.hashes.bounds[row] + last + SHINGLE_WORDS - 1]
                notice = {
                    "license": template.license,
                    "containment": n_shared / len(template.shingles),
                    "start": char_offsets[start - data.bounds[row]],
                    "end": char_offsets[end - data.bounds[row]],
                }
                results[row].append(notice)
        return results


class _BandTable:
    """Lookup table from LSH band key to template, for templates with the same stride."""

    def __init__(self, templates: list[Template], miss_probability: float):
        self._templates = templates
        self._stride = templates[0].stride
        min_similarity = min(
            t.needed / (2 * self._stride + len(t.shingles) - t.needed)
            for t in templates
        )
        n_hashes = ROWS_PER_BAND * bands_needed(min_similarity, miss_probability)
        self._multipliers = mix64(
            np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ) | np.uint64(1)
        keys = np.stack([self._band_keys(template.shingles) for template in templates])
        order = keys.argsort(axis=None)
        self._keys = keys.ravel()[order]
        self._owners = order // keys.shape[1]
        all_shingles = np.concatenate([template.shingles for template in templates])
        self._shift = 64 - (256 * len(all_shingles)).bit_length()
        self._may_be_known = np.zeros(1 << 64 - self._shift, bool)
        self._may_be_known[all_shingles >> self._shift] = True

    def retrieve(self, shingle_hashes: Ragged) -> list[tuple[int, Template]]:
        """Return candidate ``(row, template)`` pairs that share a band key in at least one window."""
        pairs = set()
        for row, start, end in self._windows(shingle_hashes):
            keys = np.sort(self._band_keys(shingle_hashes.values[start:end]))
            starts = self._keys.searchsorted(keys)
            ends = self._keys.searchsorted(keys, "right")
            template_ids = np.unique(self._owners[concat_ranges(starts, ends - starts)])
            pairs.update((row, template_id) for template_id in template_ids.tolist())
        return [
            (row, self._templates[template_id]) for row, template_id in sorted(pairs)
        ]

    def _windows(self, shingle_hashes: Ragged) -> list[list[int]]:
        """Return ``[row, start, end]`` windows, pruning those with too few template shingles."""
        n_windows = -(-shingle_hashes.sizes // self._stride)
        rows = np.repeat(np.arange(shingle_hashes.n_rows), n_windows)
        starts = shingle_hashes.bounds[rows] + self._stride * concat_ranges(
            0, n_windows
        )
        ends = np.minimum(starts + 2 * self._stride, shingle_hashes.bounds[rows + 1])
        cum_hits = sizes_to_bounds(
            self._may_be_known[(shingle_hashes.values >> self._shift).view(np.int64)]
        )
        is_candidate = cum_hits[ends] - cum_hits[starts] >= min(
            t.needed for t in self._templates
        )
        return np.column_stack(
            [column[is_candidate] for column in (rows, starts, ends)]
        ).tolist()

    def _band_keys(self, window: np.ndarray) -> np.ndarray:
        starts = range(0, len(window), SHINGLES_PER_BATCH)
        batches = (
            window[start : start + SHINGLES_PER_BATCH, None] * self._multipliers
            for start in starts
        )
        signature = np.min([batch.min(axis=0) for batch in batches], axis=0)
        return mix64(signature).reshape(ROWS_PER_BAND, -1).sum(axis=0)


def _tokenize(texts: Ragged) -> Words:
    """Extract alphanumeric words, also splitting on no-break spaces, typographic quotes and dashes."""
    data = texts.values.copy()
    # In UTF-8, Latin-1 symbols take two bytes (lead 0xC2) and general punctuation three (lead 0xE2).
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        positions = np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes)
        data[positions[positions < len(data)]] = ord(" ")
    return find_words(Ragged(data, texts.bounds), ALPHANUMERIC)


def _verify_matches(template: Template, text_shingles: np.ndarray) -> Iterator[Match]:
    """Yield matches by exactly counting distinct template shingles in the span starting at each hit."""
    codes = template.shingles.searchsorted(text_shingles)
    positions = np.flatnonzero(
        template.shingles.take(codes, mode="clip") == text_shingles
    )
    ends = positions.searchsorted(positions + template.reach)
    for start in np.flatnonzero(ends - np.arange(len(positions)) >= template.needed):
        span_hits = positions[start : ends[start]]
        shared, first_indices = np.unique(codes[span_hits], return_index=True)
        if len(shared) >= template.needed:
            last = span_hits.item(first_indices.max())
            # Extend the match, since a template may end with repeats of earlier shingles.
            while last + 1 in span_hits:
                last += 1
            yield Match(template, len(shared), span_hits.item(0), last)


def _resolve_overlaps(candidates: list[Match]) -> list[Match]:
    """Greedily select non-overlapping matches, ranked by shared minus missing shingles."""

    def sort_key(match: Match) -> tuple:
        n_missing = len(match.template.shingles) - match.n_shared
        length_diff = abs(
            MAX_SPAN_RATIO * (match.last - match.first + 1) - match.template.reach
        )
        return n_missing - match.n_shared, length_diff, match.template.license

    covered, selected = set(), []
    for match in sorted(candidates, key=sort_key):
        span = range(match.first, match.last + 1)
        if covered.isdisjoint(span):
            covered.update(span)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)
