"""Order MinHash fingerprints, whose similarity decreases as the edit distance between two texts grows.

Plain MinHash treats a text as a set, so it cannot distinguish reordered or repeated passages from the original.
Order MinHash tags each k-mer with its occurrence number. Each fingerprint slot selects the few smallest k-mers
under that slot's permutation and hashes them in text order. See Marçais et al.,
"Locality-sensitive hashing for the edit distance" (2019).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm import corpus
from clickmill.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    random_odd_integers,
    decode_strings,
)
from clickmill.llm.runtime import prepare_workers
from clickmill.llm.words import code_points

SLOT_DIGITS = 4

_PADDING = 0x110000
_CELLS_PER_BATCH = 2**17
_HALF_BITS = np.uint64(32)


@dataclass(frozen=True)
class OrderMinHash:
    """Hashes ``slots`` tuples of ``tuple_size`` k-mers, each ``k`` code points long, into a fingerprint.

    Fingerprints are comparable only if they were computed with the same settings.
    """

    k: int = 6
    tuple_size: int = 2
    slots: int = 64
    seed: int = 1

    @cached_property
    def multipliers(self) -> np.ndarray:
        """One odd multiplier per slot. Multiplying by an odd number permutes the 32-bit integers."""
        return random_odd_integers(self.seed, self.slots).astype(np.uint32)[:, None]

    def numbered_kmers(self, text: str) -> np.ndarray:
        """Return a 32-bit hash of each k-mer and its zero-based occurrence number, in text order.

        Both ends are padded so that even an empty text has enough k-mers for a tuple.
        """
        pad_width = max(self.k - 1, self.tuple_size)
        codes = np.full(len(text) + 2 * pad_width, _PADDING, np.uint64)
        codes[pad_width:-pad_width] = code_points(text)
        num_kmers = len(codes) - self.k + 1
        kmers = np.zeros(num_kmers, np.uint64)
        for offset in range(self.k):
            kmers += codes[offset : offset + num_kmers]
            kmers *= GOLDEN_GAMMA
        positions = np.arange(num_kmers, dtype=np.uint64)
        sorted_keys = np.sort((kmers >> _HALF_BITS << _HALF_BITS) | positions)
        group_starts = positions.copy()
        group_starts[1:] *= (sorted_keys[1:] ^ sorted_keys[:-1]) >> _HALF_BITS != 0
        kmers[sorted_keys.astype(np.uint32)] += positions - np.maximum.accumulate(
            group_starts
        )
        return mix64(kmers).astype(np.uint32)

    def of_text(self, text: str) -> str:
        """Return the fingerprint as a hex string with ``SLOT_DIGITS`` digits per slot."""
        kmers = self.numbered_kmers(text)
        selected_indices = np.empty((self.slots, self.tuple_size), np.intp)
        batch_size = max(1, _CELLS_PER_BATCH // len(kmers))
        for batch_start in range(0, self.slots, batch_size):
            permuted = self.multipliers[batch_start : batch_start + batch_size] * kmers
            for rank in range(self.tuple_size):
                selected_indices[batch_start : batch_start + batch_size, rank] = (
                    min_indices
                ) = permuted.argmin(axis=1)
                permuted[np.arange(len(permuted)), min_indices] = 2**32 - 1
        slot_hashes = np.zeros(self.slots, np.uint64)
        for kmer_hashes in kmers[np.sort(selected_indices, axis=1)].T:
            slot_hashes = (slot_hashes + kmer_hashes) * GOLDEN_GAMMA
        return mix64(slot_hashes).astype(">u2").tobytes().hex()

    def of(self, text: Column | str) -> Column:
        """Compute the fingerprint of each value in a string column. Null is treated as an empty string."""
        prepare_workers(SparkSession.active())

        def order_minhash(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.of_text(value) for value in decode_strings(texts)], pa.string()
            )

        return F.arrow_udf(order_minhash, "string")(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots in two fingerprints: 1 for identical texts, near 0 for unrelated ones."""

    def split_slots(fingerprint: Column | str) -> Column:
        return F.regexp_extract_all(fingerprint, F.lit(f".{{{SLOT_DIGITS}}}"), 0)

    matching_slots = F.filter(
        F.zip_with(split_slots(left), split_slots(right), lambda a, b: a == b),
        lambda x: x,
    )
    return F.array_size(matching_slots) * SLOT_DIGITS / F.length(left)


def fingerprint_documents(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for every row, including duplicates. No shuffle is required."""
    return docs.select(corpus.doc_id(), minhash.of(corpus.text()).alias("fingerprint"))
