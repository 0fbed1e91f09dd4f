"""Batch text encoders for byte-level BPE vocabularies that cache the token ids of each distinct word."""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clickmill.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    batch_slices,
    decode_strings,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_REMEMBERED_BYTES = 12 * 1024**2
_BYTES_PER_CALL = 4 * 1024


def _byte_mask(values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of adjacent byte pairs that the byte-level split pattern separates in any context.

    A boundary occurs where whitespace follows non-whitespace, and where a symbol follows a letter or digit.
    """
    is_space = _byte_mask(b" \t\n\v\f\r")
    may_end_space = _byte_mask(
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    )
    is_alnum = _byte_mask(code for code in range(128) if chr(code).isalnum())
    return np.outer(~may_end_space, is_space) | np.outer(
        is_alnum, _byte_mask(range(128)) & ~is_alnum
    )


_BOUNDARY_TABLE = _build_boundary_table().ravel()


class CachedWordEncoder(ABC):
    """Base encoder that splits texts at guaranteed token boundaries and encodes only uncached words."""

    vocabulary_size: int
    splits_words = True

    def __init__(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        self._uses = np.zeros(0, np.int64)

    @abstractmethod
    def encode_each(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text, without special tokens."""

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any new words."""
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = dict_array.dictionary[num_cached:]
        cache_indices = dict_array.indices[num_cached:].to_numpy()
        chunks = batch_slices(pc.binary_length(new_words).to_numpy(), _BYTES_PER_CALL)
        ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self.encode_each(decode_strings(new_words[chunk]))
                    for chunk in chunks
                ),
            ]
        )
        use_counts = np.bincount(cache_indices, minlength=len(ids)) + np.pad(
            self._uses, (0, len(new_words))
        )
        self._words, self._ids, self._uses = dict_array.dictionary, ids, use_counts
        return cache_indices

    def _forget_rare_words(self) -> None:
        if self._words.nbytes > _REMEMBERED_BYTES:
            frequency_order = np.argsort(-self._uses)
            sizes = pc.binary_length(self._words).to_numpy()[frequency_order] + 8
            indices = np.sort(
                frequency_order[np.cumsum(sizes) <= 0.7 * _REMEMBERED_BYTES]
            )
            self._words, self._ids, self._uses = (
                self._words.take(indices),
                self._ids.take(indices),
                self._uses[indices],
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null or empty text produces an empty list."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_words:
            is_boundary[1:-1] = _BOUNDARY_TABLE.take(
                (data[:-1].astype(np.uint16) << 8) | data[1:]
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        cache_indices = self._numbers_of(
            pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        )
        ids = self._ids.take(cache_indices)
        self._forget_rare_words()
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )


class HuggingFaceEncoder(CachedWordEncoder):
    """Encoder for a Hugging Face ``tokenizer.json``. Special token strings are encoded as ordinary text."""

    def __init__(self, tokenizer_json: bytes):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self.splits_words = (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and all(token["special"] for token in config.get("added_tokens", []))
        )
        # Byte-level token strings have one character per byte.
        self._token_bytes = np.array(
            [
                len(self._tokenizer.id_to_token(n) or "")
                for n in range(self.vocabulary_size)
            ]
        )

    def encode_each(self, texts: list[str]) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        if self.splits_words:
            # Encoding one pre-tokenized sequence is much faster than encoding each word as a separate text.
            ids = np.array(encode([texts], is_pretokenized=True)[0].ids, np.int32)
            token_starts = lengths_to_offsets(self._token_bytes[ids])
            word_starts = flatten_bytes(pa.array(texts))[1]
            if token_starts[-1] == word_starts[-1]:
                return pa.ListArray.from_arrays(
                    np.searchsorted(token_starts, word_starts), ids
                )
        return pa.array([encoding.ids for encoding in encode(texts)], TOKEN_IDS_TYPE)


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``name`` in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def _get_encoder(kind: type[CachedWordEncoder], vocabulary: bytes) -> CachedWordEncoder:
    return kind(vocabulary)


def broadcast_encoder(
    spark: SparkSession, kind: type[CachedWordEncoder], path: str
) -> Callable[[], CachedWordEncoder]:
    """Broadcast a vocabulary file (a few MB) and return a function that tasks call to get their worker's encoder."""
    vocabulary = spark.sparkContext.broadcast(Path(path).read_bytes())
    return lambda: _get_encoder(kind, vocabulary.value)
