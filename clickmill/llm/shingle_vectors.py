"""Build TF-IDF word shingle vectors and LSH bands for the distinct texts in a corpus.

Document frequencies are exact. Texts are grouped into *blocks*, and each block pre-aggregates its shingle counts
before they are shuffled, as packed arrays, for final aggregation. Only shingles found in two or more texts are
sent back to the blocks. Even a shingle shared by a third of the texts therefore costs only one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.llm import corpus
from clickmill.llm.arrays import to_column_batches, flatten_bytes, rows_of, run_starts
from clickmill.llm.runtime import Scratch, map_batches, estimate_partition_count
from clickmill.llm.weighted_minhash import band_keys, consistent_samples, shingle_counts

VECTOR_SCHEMA = "node binary, rarity double, total double, size int, shingles binary, weights binary, bands array<long>"

_COUNT_SCHEMA = "part int, block binary, shingles binary, counts binary"
_TEXT_BYTES_PER_PARTITION = 8 * 1024**2


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts are near-duplicates if their shingles of ``shingle_words`` words have a weighted Jaccard similarity
    of at least ``threshold``. Texts with similarity s become a candidate pair with probability
    1 - (1 - s**rows)**bands, which is 0.9993 at the threshold with the default settings.

    A shingle's weight is its count in the text times its inverse document frequency,
    ``idf_floor + ln(n / df) / ln(n)`` for n distinct texts. The floor prevents the shingles shared by a very large
    near-duplicate cluster from being outweighed by the few words in which its members differ.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    rows: int = 6
    idf_floor: float = 1.0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.idf_floor > 0):
            raise ValueError(
                "threshold must be above 0 and at most 1, and idf_floor above 0"
            )

    def idf(self, frequencies: np.ndarray, num_texts: int) -> np.ndarray:
        return self.idf_floor + np.log(num_texts / frequencies) / math.log(
            max(num_texts, 2)
        )

    def is_reached(
        self, intersection: np.ndarray | float, union: np.ndarray | float
    ) -> np.ndarray | bool:
        """Check whether the weighted Jaccard similarity meets the threshold.

        A small tolerance keeps floating-point summation order from affecting pairs exactly at the threshold.
        """
        return intersection >= (self.threshold - 1e-9) * union


def node() -> Column:
    """Return a 128-bit content hash that identifies the text."""
    return F.unhex(F.substring(F.sha2(corpus.text(), 256), 1, 32)).alias("node")


def _build_text_blocks(docs: DataFrame) -> DataFrame:
    """Deduplicate the texts and make each Arrow batch a block, identified by the hash of its first text."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for nodes, texts in (batch.columns for batch in batches):
            yield [
                pa.repeat(nodes[0], len(nodes)),
                nodes,
                texts,
                pc.binary_length(texts),
            ]

    distinct_texts = docs.select(node(), corpus.text()).dropDuplicates(["node"])
    return map_batches(
        distinct_texts,
        pack_blocks,
        "block binary, node binary, text string, n_bytes long",
    )


def _count_block_shingles(
    blocks: DataFrame, num_partitions: int, similarity: SimilarityConfig
) -> DataFrame:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            block_starts = run_starts(
                batch["block"].dictionary_encode().indices.to_numpy()
            )
            for start, stop in pairwise([*block_starts, batch.num_rows]):
                counts_per_text = shingle_counts(
                    batch["text"][start:stop], similarity.shingle_words
                )
                shingles, counts = np.unique(
                    np.concatenate(
                        [text_shingles for text_shingles, _ in counts_per_text]
                    ),
                    return_counts=True,
                )
                partition_ids = (shingles >> np.uint64(32)) * np.uint64(
                    num_partitions
                ) >> np.uint64(32)
                block_id, counts = batch["block"][start].as_py(), counts.astype(
                    np.uint32
                )
                yield from to_column_batches(
                    (
                        int(partition_ids[low]),
                        block_id,
                        shingles[low:high].tobytes(),
                        counts[low:high].tobytes(),
                    )
                    for low, high in pairwise(
                        [*run_starts(partition_ids), len(partition_ids)]
                    )
                )

    return map_batches(blocks.select("block", "text"), count_shingles, _COUNT_SCHEMA)


def _total_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield, for each block, the document frequencies of its shingles that occur in more than one text."""
    buffered_batches = list(batches)
    if not buffered_batches:
        return
    shingles, counts = (
        np.concatenate(
            [flatten_bytes(batch[name])[0] for batch in buffered_batches]
        ).view(dtype)
        for name, dtype in (("shingles", np.uint64), ("counts", np.uint32))
    )
    order = np.argsort(shingles)
    group_starts = run_starts(shingles[order])
    frequencies = np.empty(len(shingles), np.int64)
    totals = np.add.reduceat(counts[order], group_starts, dtype=np.int64)
    frequencies[order] = np.repeat(totals, np.diff(group_starts, append=len(order)))

    def iter_block_frequencies() -> Iterator[tuple]:
        start = 0
        for _, block_id, shingle_bytes, _ in rows_of(buffered_batches):
            shared_indices = start + np.flatnonzero(
                frequencies[start : start + len(shingle_bytes) // 8] > 1
            )
            start += len(shingle_bytes) // 8
            if len(shared_indices):
                yield block_id, shingles[shared_indices].tobytes(), frequencies[
                    shared_indices
                ].tobytes()

    yield from to_column_batches(iter_block_frequencies())


def _build_block_vectors(
    block: pa.Table,
    block_frequencies: pa.Table,
    num_texts: int,
    similarity: SimilarityConfig,
) -> Iterator[tuple]:
    shared_shingles, frequencies = (
        np.frombuffer(b"".join(block_frequencies[name].to_pylist()), dtype)
        for name, dtype in (("shingles", np.uint64), ("frequencies", np.int64))
    )
    order = np.argsort(shared_shingles)
    shared_shingles = shared_shingles[order]
    frequencies = frequencies[order]
    counts_per_text = (
        shingle_counts(block["text"].combine_chunks(), similarity.shingle_words)
        if len(shared_shingles)
        else ()
    )
    for text_node, (shingles, counts) in zip(
        block["node"].to_pylist(), counts_per_text
    ):
        indices = np.minimum(
            np.searchsorted(shared_shingles, shingles), len(shared_shingles) - 1
        )
        is_shared = shared_shingles[indices] == shingles
        if not is_shared.any():
            continue
        idf = similarity.idf(np.where(is_shared, frequencies[indices], 1), num_texts)
        weights = (counts * idf).astype(np.float32)
        total_weight = weights.sum(dtype=np.float64)
        shared_weights = weights[is_shared]
        if similarity.is_reached(shared_weights.sum(dtype=np.float64), total_weight):
            signature = consistent_samples(
                shingles, weights, similarity.bands * similarity.rows
            )
            bands = band_keys(signature, similarity.bands)
            yield text_node, idf.mean(), total_weight, len(shared_weights), shingles[
                is_shared
            ].tobytes(), shared_weights.tobytes(), bands


def build_shingle_vectors(
    docs: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return a ``VECTOR_SCHEMA`` row for each distinct text that could have a near-duplicate, stored in ``scratch``.

    A text is pruned if too much of its ``total`` weight comes from shingles unique to it. Unique shingles are also
    excluded from ``shingles``, ``weights`` and ``size``. ``rarity`` is the mean IDF, which is lowest for the most
    representative member of a group.
    """
    blocks = scratch.store(_build_text_blocks(docs))
    num_texts, total_bytes = blocks.selectExpr(
        "count(*)", "coalesce(sum(n_bytes), 0)"
    ).first()
    num_partitions = estimate_partition_count(
        docs.sparkSession, total_bytes, _TEXT_BYTES_PER_PARTITION
    )
    counts = _count_block_shingles(blocks, num_partitions, similarity).repartitionById(
        num_partitions, "part"
    )
    frequencies = scratch.store(
        map_batches(
            counts, _total_counts, "block binary, shingles binary, frequencies binary"
        )
    )
    schema = to_arrow_schema(StructType.fromDDL(VECTOR_SCHEMA))

    def vectorize_block(block: pa.Table, block_frequencies: pa.Table) -> pa.Table:
        column_batches = to_column_batches(
            _build_block_vectors(block, block_frequencies, num_texts, similarity)
        )
        return pa.Table.from_batches(
            [pa.record_batch(columns, schema=schema) for columns in column_batches],
            schema,
        )

    grouped_texts, grouped_frequencies = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (blocks, frequencies)
    )
    vectors = scratch.store(
        grouped_texts.cogroup(grouped_frequencies).applyInArrow(
            vectorize_block, VECTOR_SCHEMA
        )
    )
    scratch.drop(blocks, frequencies)
    return vectors
