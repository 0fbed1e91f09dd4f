"""Weighted MinHash over word shingles: shingling, consistent weighted sampling and set comparison."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from clickmill.llm.arrays import GOLDEN_GAMMA, mix64, random_odd_integers, run_starts
from clickmill.llm.words import word_hashes

_TABLE_BITS = 12
_SHINGLES_PER_BATCH = 512


def shingle_counts(
    texts: pa.Array, shingle_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct shingle hashes in ascending order, along with their counts.

    A text with fewer than ``shingle_size`` words produces one shingle; a text with no words produces none.
    """
    words, offsets = word_hashes(texts)
    factors = random_odd_integers(0, shingle_size)
    num_shingles = max(len(words) - shingle_size + 1, 0)
    shingles = sum(
        words[i : i + num_shingles] * factor for i, factor in enumerate(factors)
    )
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if stop - start >= shingle_size:
            text_shingles = np.sort(shingles[start : stop - shingle_size + 1])
        else:
            text_shingles = np.cumsum(words[start:stop] * factors[: stop - start])[-1:]
        run_offsets = run_starts(text_shingles)
        yield text_shingles[run_offsets], np.append(
            run_offsets[1:], len(text_shingles)
        )[: len(run_offsets)] - run_offsets


@cache
def _variates(samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables of r, ln c and beta, indexed by shingle hash. r, c ~ Gamma(2, 1) and beta ~ U(0, 1)."""
    bits = random_odd_integers(1, 5 * samples << _TABLE_BITS).reshape(
        5, -1, samples
    ) >> np.uint64(12)
    uniform = (bits + 0.5) / 2**52
    r = -np.log(uniform[0] * uniform[1])
    c = -np.log(uniform[2] * uniform[3])
    return (
        r.astype(np.float32),
        np.log(c).astype(np.float32),
        uniform[4].astype(np.float32),
    )


def consistent_samples(
    shingles: np.ndarray, weights: np.ndarray, samples: int
) -> np.ndarray:
    """Compute a MinHash signature whose per-hash collision probability is the weighted Jaccard similarity.

    Implements Ioffe's "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
    """
    columns = np.arange(samples)
    min_ln_a = np.full(samples, np.inf, np.float32)
    signature = np.zeros(samples, np.uint64)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        batch = slice(start, start + _SHINGLES_PER_BATCH)
        index_bits = mix64(shingles[batch]).view(np.int64)
        r, ln_c, beta = (
            table.take((index_bits >> i * _TABLE_BITS) & (2**_TABLE_BITS - 1), axis=0)
            for i, table in enumerate(_variates(samples))
        )
        t = np.floor(np.log(weights[batch], dtype=np.float32)[:, None] / r + beta)
        ln_a = ln_c - r * (t - beta + 1)
        rows = ln_a.argmin(axis=0)
        is_min = ln_a[rows, columns] < min_ln_a
        min_ln_a[is_min] = ln_a[rows, columns][is_min]
        signature[is_min] = (
            shingles[batch][rows]
            + t[rows, columns].astype(np.int64).view(np.uint64) * GOLDEN_GAMMA
        )[is_min]
    return signature


def band_keys(samples: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of the signature to a bucket key. Keys differ across bands."""
    return (
        (mix64(samples) * random_odd_integers(2, len(samples)))
        .reshape(num_bands, -1)
        .sum(axis=1)
        .view(np.int64)
    )


def intersection_weight(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Sum the smaller weight of each shingle in both sets. ``shingles`` must be non-empty and sorted ascending."""
    indices = np.minimum(np.searchsorted(shingles, other_shingles), len(shingles) - 1)
    return np.minimum(weights[indices], other_weights).sum(
        dtype=np.float64, where=shingles[indices] == other_shingles
    )
