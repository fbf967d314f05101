"""Text tokenization with a word-level cache, so the tokenizer runs only on cache misses."""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Token, Tokenizer

from riskframe.llm.kernels.ragged import Ragged
from riskframe.llm.kernels.words import byte_class, byte_class_mask

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 96 << 20
BYTES_PER_ENTRY = 120

# The two common pre-tokenizers for byte-level vocabularies, and the normalizers used with them.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE_KEEPING = [{**_BYTE_LEVEL, "use_regex": True}]
SPACE_DROPPING = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORDS},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]
LOWERCASE = {"type": "Lowercase"}
LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    LOWERCASE,
]
# Byte-level vocabularies map printable bytes to themselves and the rest to code points from 256 up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_CHARACTERS = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n)
    for n in range(256)
)
# Latin and Cyrillic letters that are unchanged by NFC and lowercase to a single character.
PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ]+")

LETTER = byte_class(rb"[A-Za-z]")
PUNCTUATION = byte_class(rb"[!-/:;=?@]")


class Encoder:
    """Encodes texts exactly as a ``tokenizers`` definition does, and appends an end-of-text id.

    Texts are split only where the definition's pre-tokenizer is guaranteed to split, and each
    segment's ids are stored in a size-bounded cache. Texts are not split for unrecognized definitions.
    """

    def __init__(self, definition: str, end_id: int):
        self.definition, self.end_id = definition, end_id
        self._spelling = _detect_word_preprocessor(json.loads(definition))
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Nulls are treated as empty strings."""
        data = Ragged.from_binary(texts)
        is_boundary = (
            _find_word_boundaries(data.values)
            if self._spelling
            else np.zeros(len(data.values) + 1, bool)
        )
        is_boundary[data.bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        ids = self._look_up(Ragged(data.values, word_bounds).to_binary())
        bounds = ids.bounds[word_bounds.searchsorted(data.bounds)]
        terminated_ids = np.insert(ids.values, bounds[1:], self.end_id)
        return Ragged(terminated_ids, bounds + np.arange(len(bounds)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _tokenize(self) -> Callable[[str], list[Token]]:
        return self._tokenizer.model.tokenize

    def _look_up(self, words: pa.Array) -> Ragged:
        if self._cached_bytes > CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._cache.get, distinct), object, len(distinct))
        cache_misses = np.flatnonzero(np.equal(ids, None))
        ids[cache_misses] = np.fromiter(
            map(self._learn, distinct[cache_misses]), object, len(cache_misses)
        )
        ids_by_word = Ragged.from_binary(pa.array(ids, pa.binary()), ID_TYPE)
        return ids_by_word.take(encoded.indices.to_numpy())

    def _learn(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._spelling and PLAIN_WORD.fullmatch(text):
            # Fast path: this is always a single pre-token, and calling the model directly is 4x as fast.
            ids = [token.id for token in self._tokenize(self._spelling.of(text))]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = self._cache[word] = array("I", ids).tobytes()
        self._cached_bytes += len(word) + len(packed) + BYTES_PER_ENTRY
        return packed


class _WordPreprocessor(NamedTuple):
    """Reproduces a tokenizer's normalization and pre-tokenization for a plain word."""

    keeps_space: bool
    keeps_case: bool

    def of(self, word: str) -> str:
        word = word if self.keeps_space else word.lstrip()
        word = word if self.keeps_case else word.lower()
        return codecs.charmap_decode(word.encode(), "strict", BYTE_CHARACTERS)[0]


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points.

    These are a space or newline after a visible character, punctuation after a letter, and a letter
    that starts a line when the previous line ends in a visible character.
    """
    ends_visible = data > ord(" ")
    # All non-ASCII whitespace takes two bytes (lead 0xC2) or three (lead 0xE1, 0xE2 or 0xE3).
    ends_visible[1:] &= data[:-1] != 0xC2
    ends_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_newline = data == ord("\n")
    is_letter = byte_class_mask(data, LETTER)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & (is_newline | (data == ord(" ")))[1:]
    is_boundary[1:-1] |= is_letter[:-1] & byte_class_mask(data, PUNCTUATION)[1:]
    is_boundary[2:-1] |= ends_visible[:-2] & is_newline[1:-1] & is_letter[2:]
    return is_boundary


def _detect_word_preprocessor(definition: dict) -> _WordPreprocessor | None:
    """Return the tokenizer's word preprocessor, or None if splitting into words may be unsafe.

    Splitting is safe only if no token can span a ``_find_word_boundaries`` split point or depend on
    context across one.
    """

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return step.get(sequence_key, [step]) if step else []

    def is_split_safe(token: dict) -> bool:
        is_context_sensitive = any(
            map(token.get, ["lstrip", "rstrip", "single_word", "normalized"])
        )
        has_boundary = _find_word_boundaries(
            np.frombuffer(f"a{token['content']}".encode(), np.uint8)
        ).any()
        return not (
            is_context_sensitive
            or has_boundary
            or PLAIN_WORD.fullmatch(token["content"])
        )

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    is_supported = (
        pre_tokenizers in (SPACE_KEEPING, SPACE_DROPPING)
        and all(step in LOCAL_NORMALIZERS for step in normalizers)
        and all(map(is_split_safe, definition.get("added_tokens", [])))
        and not (definition.get("truncation") or definition.get("padding"))
    )
    return (
        _WordPreprocessor(pre_tokenizers == SPACE_KEEPING, LOWERCASE not in normalizers)
        if is_supported
        else None
    )
