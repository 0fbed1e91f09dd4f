"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
GOLDEN_GAMMA = np.uint64(_BASE)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def random_odd_integers(seed: int, count: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are reproducible across machines and NumPy versions."""
    return mix64(
        mix64(np.full(count, seed, np.uint64))
        + np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ) | np.uint64(1)


@lru_cache(maxsize=2)
def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(size, base, np.uint64))
        for base in (_BASE, pow(_BASE, -1, 2**64))
    )


def hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return successive powers of the base modulo 2**64, and their inverses, for polynomial substring hashes."""
    powers, inverse_powers = _power_tables(max(2**20, 1 << count.bit_length()))
    return powers[:count], inverse_powers[:count]


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def decode_strings(values: pa.Array) -> list[str]:
    """Decode an Arrow array to Python strings, replacing invalid UTF-8 with U+FFFD."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [(value or b"").decode(errors="replace") for value in encoded]


def batch_slices(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive batches that exceed ``target_size`` by at most one item."""
    starts = run_starts(lengths_to_offsets(lengths)[:-1] // target_size).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(lengths)]))


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_column_batches(
    rows: Iterable[tuple], target_bytes: int = 4 * 1024**2
) -> Iterator[list[list]]:
    """Group rows into columnar batches of about ``target_bytes`` each."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += 256 + sum(
            memoryview(value).nbytes
            for value in row
            if isinstance(value, (bytes, np.ndarray))
        )
        if buffered_bytes >= target_bytes:
            yield list(map(list, zip(*buffered_rows)))
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield list(map(list, zip(*buffered_rows)))
