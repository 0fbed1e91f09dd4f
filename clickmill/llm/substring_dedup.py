"""Exact substring deduplication using many small suffix arrays.

A *window* is a substring of ``length`` bytes in a document. Its *anchor* (minimizer) is the smallest hash among
its shorter substrings, so equal windows have equal anchors. Consecutive windows usually share an anchor and
form a *segment*. Only segment digests are shuffled to determine which bytes need suffix sorting:

- A segment with a unique anchor shares no window with any other segment.
- Identical segments are all marked as duplicates, and only one representative is processed further.
- Distinct segments with the same anchor are grouped into a block, whose suffix array finds their shared windows.
- An anchor with too many distinct segments for one block is split by re-anchoring its windows on longer
  substrings, up to the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.llm import corpus
from clickmill.llm.arrays import (
    GOLDEN_GAMMA,
    to_column_batches,
    lengths_to_offsets,
    hash_powers,
    concat_ranges,
    rows_of,
    run_starts,
)
from clickmill.llm.runtime import Scratch, map_batches, estimate_partition_count, store
from clickmill.llm.suffix_sort import adjacent_lcp, suffix_array
from clickmill.operators.joins import salted_lookup_join, union_all

# A chunk is a slice of a document starting at byte ``base``. Windows are identified by their document offset.
_CHUNK_KEY = [*corpus.KEY_COLUMNS, "base"]
_WINDOW_COLUMNS = [*corpus.KEY_COLUMNS, "start", "stop"]
_SEGMENT_DTYPE = np.dtype(
    {
        "names": [*_CHUNK_KEY, "start", "stop", "anchor", "recurs", "high", "low"],
        "formats": ["i8", "i8", "i4", "i4", "i4", "i8", "?", "i8", "i8"],
    }
)
_SEGMENT_SCHEMA = """doc long, tag long, base int, start int, stop int, anchor long, recurs boolean,
    high long, low long, is_settled boolean, has_copy boolean"""

# Anchor length as a fraction of the window length, per level.
_ANCHOR_SHARES = (0.16, 0.88, 1.0)
_SEGMENT_WINDOWS = 1024
_SEGMENTS_PER_BATCH = 2**19
_SCAN_BYTES = 2**16
_POSITION_BITS = np.uint64(24)
_SORT_BYTES = 2**18
_TASK_BYTES = 8 * 1024**2


def _find_anchor_positions(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the new anchor hash at each."""
    powers, inverse_powers = hash_powers(len(data))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers, out=prefix_sums[1:])
    hashes = (
        prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
    ) * inverse_powers[: len(data) - anchor_length + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= GOLDEN_GAMMA
    minimizers = (hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    n_candidates = length - anchor_length + 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    change_points = run_starts(minimizers)
    return (
        change_points,
        hashes[minimizers[change_points] % (np.uint64(1) << _POSITION_BITS)],
    )


def split_into_segments(
    data: np.ndarray, length: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(starts, stops, anchors, recurs)`` arrays for a chunk's segments.

    ``recurs`` flags segments that contain their anchor more than once and so may contain a repeated window.
    """
    for base in range(0, len(data) - length + 1, _SCAN_BYTES):
        scan_data = data[base : base + _SCAN_BYTES + length - 1]
        change_points, anchors = _find_anchor_positions(
            scan_data, length, anchor_length
        )
        is_start = np.ones(len(change_points), bool)
        is_start[1:] = (anchors[1:] != anchors[:-1]) | (
            np.diff(change_points // _SEGMENT_WINDOWS) > 0
        )
        start_indices = np.flatnonzero(is_start)
        starts = change_points[start_indices]
        stops = np.append(starts[1:], len(scan_data) - length + 1)
        yield base + starts, base + stops, anchors[start_indices].view(
            np.int64
        ), np.append(~is_start[1:], False)[start_indices]


def _segment_tables(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[np.ndarray]:
    """Yield the segments of a partition's chunks as bounded-size arrays of ``_SEGMENT_DTYPE``."""
    buffer, n_buffered = [], 0
    for *chunk_key, data in rows_of(batches):
        view = memoryview(data)
        for starts, stops, anchors, recurs in split_into_segments(
            np.frombuffer(data, np.uint8), length, anchor_length
        ):
            bounds = zip(starts.tolist(), (stops + length - 1).tolist())
            digests = np.frombuffer(
                b"".join(
                    [xxhash.xxh3_128_digest(view[start:stop]) for start, stop in bounds]
                ),
                np.int64,
            )
            columns = (
                *chunk_key,
                chunk_key[-1] + starts,
                chunk_key[-1] + stops,
                anchors,
                recurs,
                digests[::2],
                digests[1::2],
            )
            segments = np.empty(len(starts), _SEGMENT_DTYPE)
            for name, values in zip(_SEGMENT_DTYPE.names, columns):
                segments[name] = values
            buffer.append(segments.tobytes())
            n_buffered += len(starts)
            if n_buffered >= _SEGMENTS_PER_BATCH:
                yield np.frombuffer(b"".join(buffer), _SEGMENT_DTYPE)
                buffer, n_buffered = [], 0
    if buffer:
        yield np.frombuffer(b"".join(buffer), _SEGMENT_DTYPE)


def _build_segments(chunks: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Return all segments, flagging exact duplicates (``is_copied``) and one representative per digest (``stands_in``).

    Duplicates are first resolved map-side to limit skew, so only one copy per task is shuffled by digest alone.
    """

    def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for table in _segment_tables(batches, length, anchor_length):
            order = np.lexsort((table["low"], table["high"]))
            matches_next = np.logical_and(
                *(np.diff(table[field][order]) == 0 for field in ("high", "low"))
            )
            is_local_duplicate, has_local_duplicate = np.zeros((2, len(table)), bool)
            is_local_duplicate[order[1:][matches_next]] = has_local_duplicate[
                order[:-1][matches_next]
            ] = True
            yield [
                *(table[name].copy() for name in _SEGMENT_DTYPE.names),
                is_local_duplicate,
                has_local_duplicate,
            ]

    segments = map_batches(
        chunks.select(*_CHUNK_KEY, "data"), find_segments, _SEGMENT_SCHEMA
    )
    salt = F.when(F.col("is_settled"), F.xxhash64(*_WINDOW_COLUMNS))
    digest_window = Window.partitionBy("high", "low", salt).orderBy(*_WINDOW_COLUMNS)
    is_first, is_last = (
        offset_fn("start").over(digest_window).isNull() for offset_fn in (F.lag, F.lead)
    )
    return segments.select(
        *_SEGMENT_DTYPE.names[:-2],
        (F.col("is_settled") | F.col("has_copy") | ~is_first | ~is_last).alias(
            "is_copied"
        ),
        (is_first & ~F.col("is_settled")).alias("stands_in"),
    )


def _extract_excerpts(chunks: DataFrame, segments: DataFrame, length: int) -> DataFrame:
    """Extract the segments' bytes as new chunks, merging adjacent segments assigned to the same block."""

    def slice_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        def iter_excerpts() -> Iterator[tuple]:
            # Duplicate rows are adjacent after the join and sort, so groupby deduplicates them.
            for (doc, tag, base, data, spans), _ in groupby(rows_of(batches)):
                for block, group in groupby(spans, itemgetter("block")):
                    for start, stop in merge_spans(
                        [(span["start"], span["stop"]) for span in group]
                    ):
                        yield doc, tag, start, data[
                            start - base : stop - base + length - 1
                        ], block

        return to_column_batches(iter_excerpts())

    chunk_spans = segments.groupBy(*_CHUNK_KEY).agg(
        F.expr("sort_array(collect_list(struct(block, start, stop))) AS requests")
    )
    joined = (
        chunks.select(*_CHUNK_KEY, "data")
        .join(chunk_spans, _CHUNK_KEY)
        .sortWithinPartitions(*_CHUNK_KEY)
    )
    return map_batches(
        joined, slice_chunks, "doc long, tag long, base int, data binary, block long"
    )


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged


def find_duplicate_windows(
    chunks: list[bytes], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(chunk_indices, starts, stops)`` for the runs of windows that occur more than once.

    Each chunk must be at least ``length`` bytes long.
    """
    text = np.frombuffer(b"".join(chunks), np.uint8)
    offsets = lengths_to_offsets([len(chunk) for chunk in chunks])
    window_to_chunk = np.full(len(text), -1, np.int32)
    window_counts = np.diff(offsets) - length + 1
    window_to_chunk[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        np.arange(len(chunks)), window_counts
    )

    suffixes = suffix_array(text, length)
    windows = suffixes[window_to_chunk[suffixes] >= 0]
    matches_next = adjacent_lcp(text, windows, length) == length
    duplicate_to_chunk = np.full(len(text) + 1, -1, np.int32)
    for positions in (windows[:-1][matches_next], windows[1:][matches_next]):
        duplicate_to_chunk[positions] = window_to_chunk[positions]
    bounds = run_starts(duplicate_to_chunk)
    runs = np.flatnonzero(duplicate_to_chunk[bounds] >= 0)
    chunk_indices = duplicate_to_chunk[bounds[runs]]
    return (
        chunk_indices,
        bounds[runs] - offsets[chunk_indices],
        bounds[runs + 1] - offsets[chunk_indices],
    )


def _find_block_duplicates(excerpts: DataFrame, length: int) -> DataFrame:
    """Find duplicate windows within each block. Small blocks share a suffix array, which loses no matches."""

    def batch_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        buffer, buffered_bytes = [], 0
        for _, rows in groupby(rows_of(batches), itemgetter(-1)):
            block = set(rows)
            buffer += block
            buffered_bytes += sum(len(row[3]) for row in block)
            if buffered_bytes >= _SORT_BYTES:
                yield buffer
                buffer, buffered_bytes = [], 0
        if buffer:
            yield buffer

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows in batch_blocks(batches):
            docs, tags, bases, chunks, _ = zip(*rows)
            chunk_indices, starts, stops = find_duplicate_windows(chunks, length)
            docs, tags, bases = (
                np.array(column)[chunk_indices] for column in (docs, tags, bases)
            )
            yield [docs, tags, bases + starts, bases + stops]

    (total_bytes,) = excerpts.agg(F.sum(F.length("data"))).first()
    blocks = excerpts.repartition(
        estimate_partition_count(excerpts.sparkSession, total_bytes or 0, _TASK_BYTES),
        "block",
    )
    return map_batches(
        blocks.sortWithinPartitions("block"),
        find_duplicates,
        "doc long, tag long, start int, stop int",
    )


def _split_level(
    chunks: DataFrame,
    length: int,
    anchor_length: int,
    block_segments: int,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return the windows of exact-duplicate segments and the excerpts to suffix-sort for one anchor length.

    An excerpt has a null ``block`` if its anchor has too many distinct segments for one block.
    """
    segments = scratch.store(_build_segments(chunks, length, anchor_length))
    distinct_segments = segments.filter("stands_in")

    # Anchors that first occur close together share a block, so a long duplicate is sorted as one excerpt.
    block_id = F.expr(
        f"xxhash64(home.doc, home.tag, home.start DIV {8 * (length - anchor_length + 1)})"
    )
    fits_in_block = F.lit(anchor_length == length) | (
        F.col("variants") <= block_segments
    )
    blocks = (
        distinct_segments.groupBy("anchor")
        .agg(
            F.count("*").alias("variants"),
            F.expr("any(recurs) AS recurs"),
            F.min(F.struct(*_WINDOW_COLUMNS)).alias("home"),
        )
        .filter("variants > 1 OR recurs")
        .select("anchor", F.when(fits_in_block, block_id).alias("block"))
    )
    candidates = salted_lookup_join(
        distinct_segments.select(*_CHUNK_KEY, "start", "stop", "anchor"),
        blocks,
        "anchor",
    )
    return segments.filter("is_copied").select(_WINDOW_COLUMNS), scratch.store(
        _extract_excerpts(chunks, candidates, length)
    )


def _find_repeated_windows(
    chunks: DataFrame, length: int, block_segments: int
) -> DataFrame:
    """Return the unordered runs of duplicate ``windows`` per document key, omitting documents with none."""
    duplicate_dfs, excerpt_dfs = [], []
    with Scratch() as scratch:
        for anchor_length in sorted(
            {max(1, round(fraction * length)) for fraction in _ANCHOR_SHARES}
        ):
            duplicates, excerpts = _split_level(
                chunks, length, anchor_length, block_segments, scratch
            )
            duplicate_dfs.append(duplicates)
            excerpt_dfs.append(excerpts.filter("block IS NOT NULL"))
            overflow = excerpts.filter("block IS NULL")
            if overflow.isEmpty():
                break
            chunks = overflow.dropDuplicates(_CHUNK_KEY)
        windows = union_all(
            [*duplicate_dfs, _find_block_duplicates(union_all(excerpt_dfs), length)]
        )
        return store(
            windows.groupBy(*corpus.KEY_COLUMNS).agg(
                F.expr("collect_set(array(start, stop)) AS windows")
            )
        )


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, block_segments: int = 128
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` per row, with the removed UTF-8 byte spans and the remaining bytes.

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs at another position in any
    document, so no occurrence is retained. Substrings may overlap, never cross documents, and are matched against
    the original input. Duplicate rows match each other. ``kept`` is binary because a span can end mid-character.
    ``block_segments`` bounds the size of a suffix array and does not affect the result.
    """
    if not 1 <= length <= _SCAN_BYTES:
        raise ValueError(f"length must be from 1 to {_SCAN_BYTES}")
    texts = docs.select(
        *corpus.key(), corpus.doc_id(), corpus.text().cast("binary").alias("data")
    )
    duplicates = _find_repeated_windows(
        texts.withColumn("base", F.lit(0)), length, block_segments
    )

    def remove_spans(
        doc_id: int | None, data: bytes, windows: list[list[int]] | None
    ) -> tuple:
        spans = merge_spans(
            [(start, stop + length - 1) for start, stop in windows or []]
        )
        bounds = [0, *(offset for span in spans for offset in span), len(data)]
        return (
            doc_id,
            len(data),
            spans,
            b"".join(
                data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
            ),
        )

    def deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return to_column_batches(remove_spans(*row) for row in rows_of(batches))

    joined = texts.join(duplicates, corpus.KEY_COLUMNS, "left").select(
        "doc_id", "data", "windows"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start int, stop int>>, kept binary"
    return map_batches(joined, deduplicate_batches, schema)


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document counts and a digest of the remaining bytes."""
    return remove_repeated_substrings(
        corpus.read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
