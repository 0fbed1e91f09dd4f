"""Key index for streaming deduplication, with a cost that scales with the micro-batch rather than the history.

Keys are counted in Spark's state store, which hash-partitions them, keeps them compacted on the executors
and supports point lookups. State never expires, and keys are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.model import EventKind
from clickmill.operators.joins import anti_join_stored, union_all
from clickmill.sources.folders import WorkFolder, staged
from clickmill.sources.tables import Table
from clickmill.sources.warehouse import Warehouse
from clickmill.streaming.job import StreamJob


def read_stored_key_stream(
    job: StreamJob, warehouse: Warehouse, table: Table
) -> DataFrame:
    """Register the job as the table's writer and return a stream of the keys inserted by previous writers."""
    ownership_token = warehouse.take_over(table, job.id)
    snapshots_dir = job.checkpoints.child(f"stored-keys/{table.name}").create()
    keys_df = warehouse.read(table).select(*table.key)
    if not snapshots_dir.child(ownership_token).exists():
        staging_dir = WorkFolder(job.spark, job.checkpoints.path, "_draft")
        keys_df.write.parquet(f"{staging_dir.path}/data")
        staging_dir.keep_as(snapshots_dir.child(ownership_token))
    reader = job.spark.readStream.schema(keys_df.schema).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(snapshots_dir.path).withColumn("stored", F.lit(True))


def start_stateful_query(
    job: StreamJob,
    query_name: str,
    messages_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    write_batch: Callable[[DataFrame, DataFrame, int], None],
) -> None:
    """Start a query that passes each micro-batch's messages, updated running aggregates and ID to ``write_batch``."""
    shuffled_df = messages_df.select(F.struct("*").alias("message")).repartition(
        F.col("message.log_offset")
    )
    # Spark cannot prune columns through a lambda, so both branches reuse one shuffle and decode a message once.
    flattened_df = shuffled_df.select(
        F.inline(F.transform(F.array("message"), lambda message: message))
    )
    combined_df = union_all(
        [shuffled_df, aggregate(flattened_df).select(F.struct("*").alias("state"))]
    )

    def split_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as staged_df:
            write_batch(
                *(
                    staged_df.filter(f"{column} IS NOT NULL").select(f"{column}.*")
                    for column in ("message", "state")
                ),
                batch_id,
            )

    job.start(query_name, combined_df, split_and_write)


@dataclass(frozen=True)
class KeyIndex:
    """Finds the first message for each key not in ``table``, among messages matching the ``claim`` predicate."""

    job: StreamJob
    warehouse: Warehouse
    table: Table
    claim: Column

    def start(
        self,
        query_name: str,
        kind: EventKind,
        messages_df: DataFrame,
        write_batch: Callable[[KeyIndexBatch], None],
    ) -> None:
        """Call ``write_batch`` on each micro-batch. The callback must insert the new keys into the table."""
        (key,) = self.table.key

        def write_without_counts(batch_df: DataFrame, batch_id: int) -> None:
            with staged(batch_df) as staged_df:
                write_batch(KeyIndexBatch(self, batch_id, staged_df, None))

        def count_keys(df: DataFrame) -> DataFrame:
            keys_df = union_all(
                [
                    df.filter(self.claim).select(key),
                    read_stored_key_stream(self.job, self.warehouse, self.table),
                ]
            )
            counts_df = keys_df.groupBy(key).agg(
                F.count("*").alias("ever"), F.count("stored").alias("stored")
            )
            return counts_df.filter("stored = 0").drop("stored")

        def write_with_counts(
            batch_df: DataFrame, counts_df: DataFrame, batch_id: int
        ) -> None:
            write_batch(
                KeyIndexBatch(
                    self,
                    batch_id,
                    batch_df,
                    None if self.job.is_redone(query_name, batch_id) else counts_df,
                )
            )

        # Skip the index for a single-batch source, since it only helps from the second micro-batch onwards.
        if self.job.source.is_one_batch(kind):
            self.warehouse.take_over(self.table, self.job.id)
            self.job.start(query_name, messages_df, write_without_counts)
        else:
            start_stateful_query(
                self.job, query_name, messages_df, count_keys, write_with_counts
            )


@dataclass(frozen=True)
class KeyIndexBatch:
    """A :class:`KeyIndex` micro-batch. Without ``counts`` (e.g. after a crash), lookups fall back to the table."""

    index: KeyIndex
    batch_id: int
    messages: DataFrame
    counts: DataFrame | None

    def first_offsets(self, max_rows: int) -> DataFrame:
        """Return the first ``log_offset`` of each new key. ``max_rows`` is an upper bound on the candidate count."""
        table = self.index.table
        candidates_df = self.messages.filter(self.index.claim).select(
            *table.key, "log_offset"
        )
        if self.counts is None:
            return anti_join_stored(
                candidates_df,
                self.index.warehouse.read(table),
                table.key,
                max_rows,
                first_by=["log_offset"],
            )
        grouped = union_all([candidates_df, self.counts]).groupBy(*table.key)
        offsets_df = grouped.agg(
            F.min("log_offset").alias("log_offset"),
            F.expr("count(log_offset) = max(ever) AS is_new"),
        )
        return offsets_df.filter("is_new")
