"""Case-insensitive word tokenization and hashing. A word is a run of Unicode letters, digits and marks."""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa

from clickmill.llm.arrays import (
    mix64,
    lengths_to_offsets,
    batch_slices,
    hash_powers,
    decode_strings,
)

# Hash texts in batches that fit in the CPU cache.
_GROUP_CHARACTERS = 2**17
_BASIC_PLANE = 2**16
_SPACE = re.compile(r"\s")


@cache
def _build_lowercase_table(size: int) -> np.ndarray:
    """Map each code point below ``size`` to its lowercase code point, or to 0 for word separators."""
    characters = map(chr, range(size))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LNM" else 0
            for c in characters
        ),
        np.uint64,
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_group(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = code_points(" " + " ".join(texts))
    letters = _build_lowercase_table(
        _BASIC_PLANE if codes.max() < _BASIC_PLANE else sys.maxunicode + 1
    ).take(codes)
    in_word = letters != 0
    word_starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
    powers, inverse_powers = hash_powers(len(letters))
    hashes = mix64(
        np.add.reduceat(letters * powers, word_starts) * inverse_powers[word_starts]
    )
    return hashes, np.diff(
        np.searchsorted(
            word_starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
    )


def _split_at_word_boundaries(text: str) -> list[str]:
    """Split text into chunks at whitespace to bound the memory used for hashing."""
    chunks, start = [], 0
    while space := _SPACE.search(text, start + _GROUP_CHARACTERS):
        chunks.append(text[start : space.start()])
        start = space.start()
    return [*chunks, text[start:]]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and each text's offsets into it. Requires at least one text."""
    text_chunks = list(map(_split_at_word_boundaries, decode_strings(texts)))
    chunks = list(chain.from_iterable(text_chunks))
    batches = batch_slices(
        np.array([len(chunk) + 1 for chunk in chunks]), _GROUP_CHARACTERS
    )
    hashes, counts = zip(*(_hash_group(chunks[batch]) for batch in batches))
    return (
        np.concatenate(hashes),
        lengths_to_offsets(np.concatenate(counts))[
            lengths_to_offsets(list(map(len, text_chunks)))
        ],
    )
