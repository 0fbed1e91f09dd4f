"""Helpers for reading corpus tables and building the key that identifies each document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.sources.folders import Folder

# ``doc`` is the non-null document id, and ``tag`` distinguishes different texts that share an id.
KEY_COLUMNS = ["doc", "tag"]
MAX_DOC_ID = 2**63 - 1

_ROW_GROUP_BYTES = 128 * 1024**2
_MIN_TASK_BYTES = 1024**2
_BITMAP_WORDS = 2**21


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning a single small file so it is processed in parallel."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if len(df.inputFiles()) != 1:
        return df
    size_bytes = Folder(spark, path).size()
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(num_partitions, df.columns[0])
        if num_partitions > 1 and size_bytes < _ROW_GROUP_BYTES
        else df
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def key() -> list[Column]:
    """Return the ``KEY_COLUMNS`` expressions. They depend only on the row, so are stable across passes and retries."""
    return [
        F.coalesce(doc_id(), F.lit(MAX_DOC_ID)).alias("doc"),
        F.xxhash64(text(), F.col("doc_id").isNull()).alias("tag"),
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the key and pack all input columns into a ``row`` struct to avoid collisions with operator columns."""
    return docs.select(*key(), F.struct("*").alias("row"))


def split_by_candidate_keys(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split keyed rows into candidate matches for ``keys`` and definite non-matches, without shuffling the rows.

    Only the candidates then need to be joined. The keys are hashed into a broadcast bitmap of at most
    ``_BITMAP_WORDS`` rows. False positives increase as the bitmap fills, but there are no false negatives.
    """
    key_hash = f"xxhash64({', '.join(KEY_COLUMNS)})"
    word = F.expr(f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS})")
    mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = keys.groupBy(word.alias("word")).agg(F.expr(f"bit_or({mask}) AS bits"))
    joined_df = rows.withColumn("word", word).join(F.broadcast(bitmap), "word", "left")
    is_candidate = F.expr(f"coalesce(bits, 0) & {mask} != 0")
    return joined_df.filter(is_candidate).select(rows.columns), joined_df.filter(
        ~is_candidate
    ).select(rows.columns)
