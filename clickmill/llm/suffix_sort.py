"""Two-stage suffix sorting of one block of bytes, based on Itoh and Tanaka (1999).

A suffix is *S-type* if it is smaller than the suffix one byte later, and *L-type* otherwise. Only S-type suffixes
are sorted by comparison. Within each first-byte bucket, L-type suffixes come first and follow the order of
their successors, so their order can be induced in a single scan over the buckets.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clickmill.llm.arrays import run_starts

_BYTES_PER_BATCH = 2**19


def _prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return a zero-padded view of the first ``depth`` bytes of every suffix."""
    return sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)


def _is_s_type(text: np.ndarray) -> np.ndarray:
    starts = run_starts(text)
    is_s_run = np.append(text[starts[:-1]] < text[starts[1:]], False)
    return np.repeat(is_s_run, np.diff(starts, append=len(text)))


def _bucket_by_first_byte(
    text: np.ndarray, suffixes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group suffixes into ``(first_byte, suffixes)`` buckets, preserving input order within each bucket."""
    suffixes = suffixes[np.argsort(text[suffixes], kind="stable")]
    first_bytes = text[suffixes]
    starts = run_starts(first_bytes)
    spans = pairwise([*starts.tolist(), len(suffixes)])
    return zip(
        first_bytes[starts].tolist(), (suffixes[start:stop] for start, stop in spans)
    )


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all non-empty suffixes, sorted by their first ``depth`` bytes."""
    is_s_type = _is_s_type(text)
    prefixes = _prefixes(text, depth)
    s_buckets = {
        byte: suffixes[
            np.argsort(prefixes[suffixes].view(f"V{depth}")[:, 0], kind="stable")
        ]
        for byte, suffixes in _bucket_by_first_byte(text, np.flatnonzero(is_s_type))
    }

    sorted_runs = []
    l_queues = {byte: deque() for byte in np.flatnonzero(np.bincount(text)).tolist()}
    l_queues[text[-1]].append(np.array([len(text) - 1]))
    follows_l_type = np.concatenate([[False], ~is_s_type[:-1]])

    def emit_and_induce(suffixes: np.ndarray) -> None:
        sorted_runs.append(suffixes)
        for byte, induced in _bucket_by_first_byte(
            text, suffixes[follows_l_type[suffixes]] - 1
        ):
            l_queues[byte].append(induced)

    for byte, queue in l_queues.items():
        while queue:
            emit_and_induce(
                np.concatenate([queue.popleft() for _ in range(len(queue))])
            )
        if byte in s_buckets:
            emit_and_induce(s_buckets[byte])
    return np.concatenate(sorted_runs)


def adjacent_lcp(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent pair in ``suffixes``, capped at ``depth``."""
    prefixes = _prefixes(text, depth)
    batch_size = max(1, _BYTES_PER_BATCH // depth)
    lcp = np.minimum(len(text) - np.maximum(suffixes[:-1], suffixes[1:]), depth)
    for start in range(0, len(lcp), batch_size):
        rows = prefixes[suffixes[start : start + batch_size + 1]]
        mismatches = rows[:-1] != rows[1:]
        first_mismatch = mismatches.argmax(axis=1)
        batch_lcp = lcp[start : start + batch_size]
        np.minimum(
            batch_lcp,
            first_mismatch,
            out=batch_lcp,
            where=mismatches[np.arange(len(first_mismatch)), first_mismatch],
        )
    return lcp
