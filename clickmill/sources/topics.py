"""Topic sources and sinks, backed by Kafka or by Parquet folders.

A message has ``log_offset``, ``received_at``, ``message_key`` and ``payload``. A record to publish has
``topic``, ``message_key`` and ``payload``, and optionally a ``partition_no`` and the ``log_offset`` of
its source message.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.model import MESSAGE_SCHEMA, EventKind
from clickmill.operators.joins import union_all
from clickmill.session import default_settings
from clickmill.sources.folders import Folder, WorkFolder, work_folder

MAX_KAFKA_PARTITIONS = 4096

# With one open file per topic and partition, a task does not have to buffer and sort all its records before writing.
# Each open file buffers one row group, so these two settings bound task memory. Spark sorts only above the file limit.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
_ROW_GROUP_BYTES = 8 * 1024**2


class TopicSource(Protocol):
    def stream(self, kind: EventKind) -> DataFrame:
        """Return a stream of messages from the topic for ``kind``."""

    def is_one_batch(self, kind: EventKind) -> bool:
        """Return whether the stream is known to end after its first micro-batch."""
        return False


class TopicSink(Protocol):
    def publish(self, records: DataFrame, segment_id: str) -> None:
        """Append records to their topics. ``segment_id`` identifies the write and must be stable across retries."""


def rejected_topic(topic: str) -> str:
    """Return the name of the dead-letter topic for ``topic``."""
    return f"{topic}-rejected"


@dataclass(frozen=True)
class FolderTopics(TopicSource):
    """Topics stored as Parquet folders, ``<root>/<topic>/<segment_id>/[partition=<n>/]``.

    Each segment is committed by a rename, at most once, so micro-batch retries are idempotent.
    This requires a file system with atomic folder renames. ``options`` are passed to Spark's file source, where
    ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` limits the micro-batch size.
    """

    spark: SparkSession
    root: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def temporary(cls, spark: SparkSession) -> FolderTopics:
        """Create empty topics in a temporary folder that is deleted on exit."""
        return cls(spark, work_folder(spark, "topics").path)

    def _folder(self, topic: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{topic}").create()

    def stream(self, kind: EventKind) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(
            recursiveFileLookup=True, **self.options
        )
        return reader.parquet(self._folder(kind.topic).path)

    def read(self, *topics: str, payload_type: str = "string") -> DataFrame:
        """Read all records published to the topics so far."""
        schema = f"log_offset bigint, message_key string, partition_no int, payload {payload_type}"
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return union_all(
            reader.parquet(self._folder(topic).path).select(
                F.lit(topic).alias("topic"), "*"
            )
            for topic in topics
        )

    def publish(self, records: DataFrame, segment_id: str) -> None:
        partition_cols = ["topic"]
        if "partition_no" in records.columns:
            records = records.withColumn("partition", F.col("partition_no"))
            partition_cols.append("partition")
        staging = WorkFolder(self.spark, self.root, "_staging")
        output_dir = staging.child("records")
        with default_settings(records.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            records.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
                *partition_cols
            ).parquet(output_dir.path)
        for name in output_dir.names():
            target = self._folder(name.removeprefix("topic=")).child(segment_id)
            if not target.exists():
                output_dir.child(name).move_to(target)
        staging.discard()


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka rows to messages. Offsets are per partition, so ``log_offset`` also encodes the partition."""
    return df.select(
        (F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "log_offset"
        ),
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema."""
    partition_exprs = (
        ["partition_no AS partition"] if "partition_no" in records.columns else []
    )
    return records.selectExpr(
        "topic", "message_key AS key", "payload AS value", *partition_exprs
    )


@dataclass(frozen=True)
class KafkaTopics(TopicSource):
    """Kafka topics accessed through the ``spark-sql-kafka`` connector. Publishing is at-least-once.

    ``options``, such as credentials, are passed to the connector. A job without a checkpoint starts from
    ``start_offsets``: ``earliest``, ``latest`` or the connector's offsets JSON. Each micro-batch reads at most
    ``batch_limit`` messages.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    start_offsets: str = "latest"
    batch_limit: int | None = None

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def reader_options(self, kind: EventKind) -> dict[str, str]:
        return {
            "subscribe": kind.topic,
            "startingOffsets": self._start_of(kind.topic),
            # Topics are keyed by site. Splitting partitions into offset ranges spreads a hot key across all cores.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **(
                {"maxOffsetsPerTrigger": str(self.batch_limit)}
                if self.batch_limit
                else {}
            ),
            **self._options(),
        }

    def _start_of(self, topic: str) -> str:
        """Return the starting offsets for ``topic`` only, as the connector rejects offsets for unsubscribed topics."""
        if not self.start_offsets.lstrip().startswith("{"):
            return self.start_offsets
        offsets = json.loads(self.start_offsets)
        return json.dumps({topic: offsets[topic]}) if topic in offsets else "latest"

    def stream(self, kind: EventKind) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.reader_options(kind))
            .load()
        )

    def publish(self, records: DataFrame, segment_id: str) -> None:
        to_kafka(records).write.format("kafka").options(**self._options()).save()
