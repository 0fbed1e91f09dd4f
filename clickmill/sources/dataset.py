"""Read an export of the event tables and topic archives from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from clickmill.model import (
    CLICKS,
    CONVERSIONS,
    FRAME_SCHEMA,
    FRAUD_CASE_SCHEMA,
    MESSAGE_SCHEMA,
    REGISTRATIONS,
    SITE_SCHEMA,
    EventKind,
)
from clickmill.sources.folders import Folder

# Default reference time ("now") for reports over an export.
EXPORT_TIME = datetime(2025, 4, 15, 18, tzinfo=timezone.utc)

_ROW_GROUP_BYTES = 128 * 1024**2
_MIN_TASK_BYTES = 128 * 1024


class EventTables(Protocol):
    """Report inputs: the three event tables and the sites table, from an export or a warehouse."""

    def events(self, kind: EventKind) -> DataFrame: ...

    @property
    def sites(self) -> DataFrame: ...

    @property
    def clicks(self) -> DataFrame:
        return self.events(CLICKS)

    @property
    def registrations(self) -> DataFrame:
        return self.events(REGISTRATIONS)

    @property
    def conversions(self) -> DataFrame:
        return self.events(CONVERSIONS)


@dataclass(frozen=True)
class Dataset(EventTables):
    """Reads ``<folder>/<table>.parquet``, either a file or a folder, using the declared schemas.

    A small table may be a single row group, which Spark reads in one task. Messages are expensive to decode, so
    small archives are repartitioned across cores first. ``spread`` does the same for the event tables.
    """

    spark: SparkSession
    folder: str
    spread: bool = False

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def _dealt_out(self, df: DataFrame, name: str) -> DataFrame:
        size_bytes = Folder(self.spark, f"{self.folder}/{name}.parquet").size()
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
        )
        return (
            df.repartition(num_tasks, df.columns[0])
            if num_tasks > 1 and size_bytes < _ROW_GROUP_BYTES
            else df
        )

    def events(self, kind: EventKind) -> DataFrame:
        events = self._read(kind.table, kind.schema)
        return self._dealt_out(events, kind.table) if self.spread else events

    @property
    def sites(self) -> DataFrame:
        return self._read("websites", SITE_SCHEMA)

    @property
    def site_feed(self) -> DataFrame:
        return self._read("website_feed", f"line_no bigint, {SITE_SCHEMA}")

    @property
    def click_frames(self) -> DataFrame:
        return self._read("clickstream_avro", FRAME_SCHEMA)

    @property
    def fraud_cases(self) -> DataFrame:
        return self._read("fraud_cases", FRAUD_CASE_SCHEMA)

    def messages(self, kind: EventKind) -> DataFrame:
        return self._dealt_out(self._read(kind.archive, MESSAGE_SCHEMA), kind.archive)

    def count_messages(self, kind: EventKind) -> int:
        return self._read(kind.archive, MESSAGE_SCHEMA).count()

    def stream(self, kind: EventKind) -> DataFrame:
        """Stream the topic archive as one micro-batch. Use ``ArchiveReplay`` to split a large archive into several."""
        # The file source accepts a folder or a glob, but not a single file; the braces make the path a glob.
        pattern = f"{self.folder}/{{{kind.archive}.parquet}}"
        return self._dealt_out(
            self.spark.readStream.schema(MESSAGE_SCHEMA).parquet(pattern), kind.archive
        )
