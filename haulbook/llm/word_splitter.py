r"""Vectorized byte-level pre-tokenization: find the word boundaries for a batch of texts.

The boundaries match those of the standard GPT-2 pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from haulbook.llm.batches import concat_ranges

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# One example per character class: letter, digit and other symbol. A character that the
# pre-tokenizer groups with none of them is whitespace.
_CHAR_CLASS_EXAMPLES = "a1!"
_WHITESPACE = len(_CHAR_CLASS_EXAMPLES)


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[str]
) -> np.ndarray:
    """Return the word offsets of valid UTF-8 texts, treating each special token as one word."""
    special_starts, special_ends = _find_special_spans(data, offsets, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 3, bool)
    is_hard_boundary[np.concatenate([offsets, special_starts, special_ends])] = True

    char_classes, char_sizes = _classify_bytes(data)
    is_boundary = np.zeros(len(data) + 3, bool)
    is_boundary[1 : len(data)] = char_classes[1:] != char_classes[:-1]
    # The last whitespace character before a word is split off, or joins the word if it is a space.
    last_whitespace = np.flatnonzero(
        (char_classes == _WHITESPACE) & is_boundary[1:-2] & ~is_hard_boundary[1:-2]
    )
    is_boundary[last_whitespace + 1 - char_sizes[last_whitespace]] = True
    is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    is_boundary |= is_hard_boundary

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-3])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for shift, byte in enumerate(suffix, 1):
            matches = matches[
                ~is_hard_boundary[matches + shift]
                & (data.take(matches + shift, mode="clip") == byte)
            ]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    is_boundary[
        concat_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False
    return np.flatnonzero(is_boundary)


def _find_special_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[str]
) -> np.ndarray:
    longest_first = sorted(
        (token.encode() for token in special_tokens), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, longest_first)))
    raw = data.tobytes()
    text_spans = (
        pairwise(offsets.tolist()) if special_tokens and pattern.search(raw) else ()
    )
    spans = [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(raw, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _classify_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the class and UTF-8 length of the character that each byte belongs to."""
    char_classes = _classify_chars(np.arange(0x100)).take(data)
    sizes = np.ones(len(data), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    chars = np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4")
    widths = np.searchsorted((0, 0x80, 0x800, 0x10000), chars, "right")
    unique_chars, inverse = np.unique_inverse(chars)
    char_classes[non_ascii] = np.repeat(_classify_chars(unique_chars)[inverse], widths)
    sizes[non_ascii] = np.repeat(widths, widths)
    return char_classes, sizes


def _classify_chars(chars: np.ndarray) -> np.ndarray:
    """Classify code points with ``tokenizers``, since Unicode versions disagree on new letters."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(char: str) -> int:
        matches = (
            n
            for n, example in enumerate(_CHAR_CLASS_EXAMPLES)
            if len(split(example + char)) == 1
        )
        return next(matches, _WHITESPACE)

    return np.array([classify(chr(char)) for char in chars.tolist()], np.uint8)
