"""Turn raw documents into token ids: filter by quality, deduplicate, decontaminate, then tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the ``documents``,
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns. Null, empty and
duplicate rows are handled as documented by each stage's operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.llm.bpe import MULTILINGUAL_RANKS, encode_documents
from clickmill.llm.corpus import read_table
from clickmill.llm.decontamination import drop_contaminated
from clickmill.llm.encoders import vocabulary_path
from clickmill.llm.line_dedup import drop_repeated_lines
from clickmill.llm.near_dedup import (
    drop_near_duplicates_by_original_text,
    drop_near_duplicates,
)
from clickmill.llm.quality import fit_labels, filter_by_quality, read_training_labels
from clickmill.llm.runtime import Scratch, store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a ranking model on the quality labels and drop documents that score below its threshold."""
    return filter_by_quality(
        docs, fit_labels(docs, read_training_labels(spark, sf_dir))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of duplicate line sequences of any length, and drop documents this leaves empty."""
    return drop_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    After line deduplication a duplicate no longer resembles its original, so the raw texts are compared too.
    """
    return drop_near_duplicates(
        drop_near_duplicates_by_original_text(
            docs, read_table(spark, sf_dir, "documents")
        )
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that quote a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 of their decoded bytes, which match the input text."""
    encoded = encode_documents(docs, vocabulary_path(MULTILINGUAL_RANKS), decoded=True)
    return encoded.selectExpr(
        "doc_id", "n_tokens", "ids", "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is materialized as Parquet and read back by the next stage."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with Scratch() as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.drop(*previous_outputs)
            previous_outputs = [docs]
        return store(final_stage(spark, docs, sf_dir))
