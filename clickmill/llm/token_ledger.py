"""Incrementally maintained token totals by source, language and tokenizer version.

Every change is a signed delta: an insert adds a document's counts, a delete subtracts them, and an update
does both. Totals are additive, so a commit only processes the batch and the small totals table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm import corpus
from clickmill.llm.bpe import BacktrackingEncoder
from clickmill.llm.encoders import HuggingFaceEncoder, broadcast_encoder
from clickmill.llm.runtime import map_batches
from clickmill.operators.joins import union_all
from clickmill.sources.folders import Folder, WorkFolder

GROUP_COLUMNS = ["source", "lang", "tokenizer"]
MEASURE_COLUMNS = ["n_docs", "n_bytes", "n_tokens"]

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_bytes long, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Return the vocabulary file's name and content hash prefix, so editing the file changes the version."""
    return (
        f"{Path(path).name}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:12]}"
    )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``(doc_id, source, lang, n_bytes, n_tokens, tokenizer)`` for every row, including duplicates.

    The vocabulary is a Hugging Face tokenizers ``.json`` file or a BPE ranks file. Empty text has 0 tokens.
    """
    encoder_cls = (
        HuggingFaceEncoder if tokenizer_path.endswith(".json") else BacktrackingEncoder
    )
    get_encoder = broadcast_encoder(docs.sparkSession, encoder_cls, tokenizer_path)

    def count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for *metadata, texts in (batch.columns for batch in batches):
            yield [
                *metadata,
                pc.binary_length(texts),
                get_encoder().encode(texts).value_lengths(),
            ]

    texts = docs.select(
        corpus.doc_id(),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        corpus.text(),
    )
    counts = map_batches(
        texts,
        count_batch_tokens,
        "doc_id long, source string, lang string, n_bytes long, n_tokens long",
    )
    return counts.withColumn("tokenizer", F.lit(tokenizer_version(tokenizer_path)))


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    measure_exprs = (
        f"{sign}L * coalesce({name}, 0) AS {name}" for name in ("n_bytes", "n_tokens")
    )
    return counts.selectExpr(*GROUP_COLUMNS, f"{sign}L AS n_docs", *measure_exprs)


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that add these documents to the totals. Null counts are treated as 0."""
    return _signed_deltas(counts, +1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that remove these documents from the totals, given the counts they were inserted with."""
    return _signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace ``before`` with ``after``. Source, language and tokenizer may also change."""
    return delete_deltas(before).unionByName(insert_deltas(after))


class TokenLedger:
    """Token totals stored in a folder, with one numbered version per committed batch. Single writer only.

    Each version is staged under a hidden name and then renamed. Its name includes the hash of the batch id,
    so one rename atomically publishes the totals and records the batch: a crash leaves either both or neither.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder).create()

    def totals(self) -> DataFrame:
        """Return the latest totals per group, including null keys. Groups whose totals are all 0 are omitted.

        Deleting documents that were never inserted leaves negative totals, which a later insert offsets.
        """
        versions = self._folder.names()
        if not versions:
            return self._spark.createDataFrame([], _TOTALS_SCHEMA).limit(0)
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self._folder.path}/{versions[-1]}/totals"
        )

    def commit(self, batch_id: str | int, *deltas: DataFrame) -> bool:
        """Apply the deltas idempotently. Return True if applied, or False if ``batch_id`` was already committed."""
        batch_hash = hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]
        versions = self._folder.names()
        if any(version.endswith(batch_hash) for version in versions):
            return False
        current = self.totals()
        updated = (
            union_all([current, *deltas])
            .groupBy(*GROUP_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in MEASURE_COLUMNS))
        )
        staging = WorkFolder(self._spark, self._folder.path, "_draft")
        updated.filter(" OR ".join(f"{name} != 0" for name in MEASURE_COLUMNS)).to(
            current.schema
        ).write.parquet(f"{staging.path}/totals")
        if self._folder.names() != versions:
            staging.discard()
            raise RuntimeError(
                f"another writer has committed to {self._folder.path}; commit the batch again"
            )
        staging.keep_as(self._folder.child(f"{len(versions) + 1:010d}-{batch_hash}"))
        return True

    def rollup(self) -> DataFrame:
        """Return totals and subtotals per tokenizer. ``level`` distinguishes subtotal nulls from null group keys."""
        level_expr = "element_at(array('source and lang', 'source', 'lang', 'all'), CAST(grouping_id() AS int) + 1) AS level"
        grouping_sets = [
            ["tokenizer", *dimensions]
            for dimensions in (["source", "lang"], ["source"], ["lang"], [])
        ]
        grouped = self.totals().groupingSets(
            grouping_sets, "tokenizer", "source", "lang"
        )
        return grouped.agg(
            F.expr(level_expr), *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
        )
