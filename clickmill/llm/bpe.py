"""Byte-level BPE encoding by longest-match backtracking instead of a merge loop over the text.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*,
meaning that the pair's bytes on their own encode to the same two tokens. Every prefix of a text therefore
has exactly one such sequence, so a search that only appends compatible tokens reaches each position at
most once and runs in time linear in the text length.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split
from pyspark.sql import functions as F

from clickmill.llm import corpus
from clickmill.llm.encoders import (
    TOKEN_IDS_TYPE,
    CachedWordEncoder,
    broadcast_encoder,
    vocabulary_path,
)
from clickmill.llm.runtime import map_batches

# Pre-tokenization pattern for byte-level vocabularies. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_PAIR_CACHE_SIZE = 2**18
_NONE = -1


class BacktrackingEncoder(CachedWordEncoder):
    """BPE encoder for a tiktoken rank file, which has one ``<token in base64> <rank>`` entry per line.

    Tokens are stored as Latin-1 strings, one character per byte, because the automaton matches strings.
    """

    def __init__(self, rank_file: bytes):
        super().__init__()
        entries = map(bytes.split, filter(None, rank_file.splitlines()))
        self._ranks = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in entries
        }
        if not all(chr(byte) in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self.vocabulary_size = max(self._tokens) + 1
        token_strings = map(self._tokens.get, range(self.vocabulary_size))
        self._bytes = pa.array(
            [token and token.encode("latin-1") for token in token_strings], pa.binary()
        )
        self._shorter = {
            rank: self._longest_proper_prefix(token)
            for token, rank in self._ranks.items()
        }
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._automaton.add_word(token, (len(token) - 1, rank))
        self._automaton.make_automaton()
        # This regex engine's letter and digit classes match tiktoken's. Python's use other Unicode versions.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._merges_keep_apart)

    def _longest_proper_prefix(self, token: str) -> int:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks), _NONE
        )

    def _merges_keep_apart(self, left: int, right: int) -> bool:
        """Return whether merging the two tokens' bytes, lowest rank first, produces the same two tokens."""
        expected = [self._tokens[left], self._tokens[right]]
        parts = list("".join(expected))
        while len(parts) > 1:
            ranks = [
                self._ranks.get(first + second, math.inf)
                for first, second in pairwise(parts)
            ]
            min_rank = min(ranks)
            if min_rank == math.inf:
                break
            pos = ranks.index(min_rank)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts == expected

    def _encode_piece(self, piece: str) -> list[int]:
        if piece in self._ranks:
            return [self._ranks[piece]]
        # Matches are ordered by end position, so the last match for each start position is the longest.
        longest_match = [_NONE] * (len(piece) + 1)
        for end, (end_offset, token) in self._automaton.iter(piece):
            longest_match[end - end_offset] = token
        tokens, pos, candidate = [], 0, longest_match[0]
        while pos < len(piece):
            if candidate == _NONE:
                rejected_token = tokens.pop()
                pos -= len(self._tokens[rejected_token])
                candidate = self._shorter[rejected_token]
            elif not tokens or self._compatible(tokens[-1], candidate):
                tokens.append(candidate)
                pos += len(self._tokens[candidate])
                candidate = longest_match[pos]
            else:
                candidate = self._shorter[candidate]
        return tokens

    def _encode_text(self, text: str) -> list[int]:
        pieces = (match.encode().decode("latin-1") for match, _ in self._split(text))
        return [token for piece in pieces for token in self._encode_piece(piece)]

    def encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(list(map(self._encode_text, texts)), TOKEN_IDS_TYPE)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.values
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.vocabulary_size)
        )
        tokens = pa.ListArray.from_arrays(
            ids.offsets, self._bytes.take(pc.if_else(in_range, flat_ids, None))
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)


def encode_documents(
    docs: DataFrame, ranks_path: str, *, decoded: bool = False
) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids)`` for every row, including duplicates. Null or empty text has no ids.

    If ``decoded`` is true, also decode the ids in the same pass and add the bytes as a ``decoded`` column.
    No shuffle is required.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, BacktrackingEncoder, ranks_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            ids = get_encoder().encode(batch["text"])
            yield [
                batch["doc_id"],
                ids.value_lengths(),
                ids,
                *([get_encoder().decode(ids)] if decoded else []),
            ]

    schema = "doc_id long, n_tokens long, ids array<int>" + (
        ", decoded binary" if decoded else ""
    )
    return map_batches(
        docs.select(corpus.doc_id(), corpus.text()), encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` to ``(doc_id, decoded)``. The decoded bytes are null for null or unknown ids."""
    get_encoder = broadcast_encoder(
        encoded_df.sparkSession, BacktrackingEncoder, ranks_path
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            [batch["doc_id"], get_encoder().decode(batch["ids"])] for batch in batches
        )

    ids_df = encoded_df.select(
        corpus.doc_id(), F.col("ids").cast("array<int>").alias("ids")
    )
    return map_batches(ids_df, decode_batches, "doc_id long, decoded binary")


def run_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of its token ids and decoded bytes."""
    docs = corpus.read_table(spark, data_dir, "documents")
    return encode_documents(
        docs, vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir), decoded=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
