"""Sessionize the live click stream.

Session intervals only ever grow and merge, so each micro-batch merges its clicks with the open intervals
and, if some clicks are late, with the stored intervals that they may extend or bridge.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.times import DAY, to_micros
from clickmill.model import CLICKS
from clickmill.operators.joins import semi_join_stored, union_all
from clickmill.plans.sessions import (
    SESSION_GAP,
    merge_session_intervals,
    build_session_intervals,
)
from clickmill.sources.messages import accepted
from clickmill.sources.tables import SESSION_WINDOWS
from clickmill.sources.warehouse import Warehouse, get_affected_partitions
from clickmill.streaming.job import StreamJob
from clickmill.streaming.journal import Snapshots
from clickmill.streaming.settling import ARRIVAL, Turn, settling


def _read_reopened_intervals(
    warehouse: Warehouse, micro_batch: Turn, gap: timedelta
) -> DataFrame:
    """Read the stored intervals of sessions with late clicks, starting at the earliest one a late click could affect."""
    cutoff_micros = micro_batch.entry.oldest - 2 * to_micros(gap)
    recent_intervals = warehouse.read(SESSION_WINDOWS).filter(
        f"event_date >= date_from_unix_date({cutoff_micros // to_micros(DAY)}) AND last_at >= timestamp_micros({cutoff_micros})"
    )
    return semi_join_stored(
        recent_intervals,
        micro_batch.entry.rows.filter(micro_batch.is_past("first_at")),
        ["session_id"],
        micro_batch.entry.size,
    )


def _apply_session_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Delete withdrawn intervals from the table and upsert closed ones. This operation is idempotent."""
    if partition_dates := get_affected_partitions(SESSION_WINDOWS, changes):
        stored = warehouse.read(SESSION_WINDOWS).filter(
            F.col("event_date").isin(partition_dates)
        )
        unchanged = stored.join(changes, list(SESSION_WINDOWS.key), "left_anti")
        warehouse.replace(
            SESSION_WINDOWS,
            union_all([unchanged, changes.filter("status = 'closed'")]),
            partition_dates,
        )


def start_session_windows(
    job: StreamJob, warehouse: Warehouse, gap: timedelta = SESSION_GAP
) -> None:
    """Write each session interval once it has been idle for longer than ``gap``. Late clicks update the stored row."""
    query_name = "session-windows"
    snapshots = Snapshots(job.checkpoints.child(f"snapshots/{query_name}"))

    def process_batch(micro_batch: Turn) -> None:
        new_intervals = micro_batch.entry.rows.withColumnRenamed(ARRIVAL, "last_at")

        def update_state(previous_state: DataFrame) -> DataFrame:
            has_late_clicks = (
                micro_batch.number
                and not new_intervals.filter(micro_batch.is_past("first_at")).isEmpty()
            )
            withdrawn = (
                [
                    _read_reopened_intervals(warehouse, micro_batch, gap).withColumn(
                        "status", F.lit("withdrawn")
                    )
                ]
                if has_late_clicks
                else []
            )
            merged_intervals = merge_session_intervals(
                union_all(
                    [
                        new_intervals,
                        previous_state.filter("status = 'open'"),
                        *withdrawn,
                    ]
                ),
                gap,
            )
            status = F.when(
                F.unix_micros("last_at") + to_micros(gap) < micro_batch.now, "closed"
            ).otherwise("open")
            return union_all(
                [merged_intervals.withColumn("status", status), *withdrawn]
            )

        changes = snapshots.advance(
            micro_batch.number, f"{SESSION_WINDOWS.schema}, status string", update_state
        )
        if changes.filter("status = 'withdrawn'").isEmpty():
            warehouse.insert_new(SESSION_WINDOWS, changes.filter("status = 'closed'"))
        else:
            _apply_session_changes(warehouse, changes.filter("status != 'open'"))

    clicks = accepted(job.messages(CLICKS), CLICKS).select(
        F.col(ARRIVAL).alias("ts"), "session_id", "event_type"
    )
    write_batch = settling(
        job,
        query_name,
        lambda batch_df: build_session_intervals(batch_df, gap).withColumnRenamed(
            "last_at", ARRIVAL
        ),
        process_batch,
    )
    job.start_clocked(query_name, clicks, write_batch)


def run_stream_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the click stream with a 30-minute inactivity gap and return the session windows."""
    warehouse = Warehouse.temporary(spark)
    with StreamJob.replay(spark, data_dir) as job:
        start_session_windows(job, warehouse)
    return warehouse.read(SESSION_WINDOWS).drop("event_date")
