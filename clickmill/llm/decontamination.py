"""Detect documents that contain an exact or approximate copy of a benchmark item.

Texts are compared word by word, ignoring case, punctuation and whitespace. The benchmark is broadcast
as an :class:`~clickmill.llm.edit_index.EditIndex`, so the search does not shuffle document text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm import corpus
from clickmill.llm.arrays import batch_slices
from clickmill.llm.edit_index import EditIndex, EditTolerance
from clickmill.llm.runtime import Scratch, map_batches, store
from clickmill.llm.words import word_hashes
from clickmill.operators.joins import union_all

_MATCH_SCHEMA = "doc long, tag long, item_id long, edits int"
_WORDS_PER_BATCH = 2**17
_ITEM_OVERHEAD_BYTES = 256


def _search_benchmark_items(
    texts: DataFrame, items: pa.Table, tolerance: EditTolerance, scratch: Scratch
) -> DataFrame:
    index = EditIndex(*word_hashes(items["text"].combine_chunks()), tolerance)
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (index, items["item_id"].combine_chunks())
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        index, item_ids = broadcast_index.value
        for batch in batches:
            words, offsets = word_hashes(batch["text"])
            for chunk in batch_slices(np.diff(offsets), _WORDS_PER_BATCH):
                bounds = offsets[chunk.start : chunk.stop + 1]
                for row_indices, item_indices, edits in index.search(
                    words[bounds[0] : bounds[-1]], bounds - bounds[0]
                ):
                    if len(row_indices):
                        keys = batch.select(corpus.KEY_COLUMNS).take(
                            row_indices + chunk.start
                        )
                        yield [*keys.columns, item_ids.take(item_indices), edits]

    matches = scratch.store(map_batches(texts, search_batches, _MATCH_SCHEMA))
    broadcast_index.unpersist()
    return matches


def _find_document_matches(
    docs: DataFrame, benchmark: DataFrame, tolerance: EditTolerance, block_bytes: int
) -> DataFrame:
    """Return the matched item ids and the minimum edit distance for each contaminated document key."""
    texts = docs.select(*corpus.key(), corpus.text())
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), corpus.text()
    ).distinct()
    (total_bytes,) = items.agg(
        F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)
    ).first()
    num_blocks = math.ceil((total_bytes or 0) / block_bytes)
    match_dfs = [docs.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)]
    with Scratch() as scratch:
        for block_id in range(num_blocks):
            block = items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
            ).toArrow()
            if block.num_rows:
                match_dfs.append(
                    _search_benchmark_items(
                        texts, block.sort_by("text"), tolerance, scratch
                    )
                )
        item_ids = "transform(array_sort(collect_set(struct(item_id))), item -> item.item_id) AS item_ids"
        return store(
            union_all(match_dfs)
            .groupBy(*corpus.KEY_COLUMNS)
            .agg(F.expr(item_ids), F.min("edits").alias("fewest_edits"))
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    block_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_ids, fewest_edits)`` for every row, including duplicates.

    ``benchmark`` has columns ``(item_id, text)``. A document is contaminated if any passage matches a whole item
    within ``tolerance``. Every match is verified exactly, and items with no words never match. The benchmark is
    indexed and broadcast in blocks of about ``block_bytes``, with one pass over the documents per block.
    """
    matches = _find_document_matches(docs, benchmark, tolerance, block_bytes)
    return (
        docs.select(*corpus.key(), corpus.doc_id())
        .join(matches, corpus.KEY_COLUMNS, "left")
        .selectExpr(
            "doc_id",
            "item_ids IS NOT NULL AS contaminated",
            "coalesce(array_size(item_ids), 0) AS n_items",
            "coalesce(item_ids, array()) AS item_ids",
            "fewest_edits",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    block_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all input columns."""
    contaminated_keys = _find_document_matches(
        docs, benchmark, tolerance, block_bytes
    ).select(corpus.KEY_COLUMNS)
    candidates_df, clean_df = corpus.split_by_candidate_keys(
        corpus.to_keyed_rows(docs), contaminated_keys
    )
    return clean_df.union(
        candidates_df.join(contaminated_keys, corpus.KEY_COLUMNS, "left_anti")
    ).select("row.*")


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for contamination against all benchmark items."""
    return find_contamination(
        *(
            corpus.read_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
