"""A group of streaming queries that share a source, a trigger and a checkpoint directory."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import EPOCH, MINUTE, format_duration, to_micros
from clickmill.model import CLICKS, EventKind
from clickmill.session import default_settings
from clickmill.sources.dataset import Dataset
from clickmill.sources.folders import Folder, work_folder
from clickmill.sources.replay import ArchiveReplay
from clickmill.sources.topics import TopicSink, TopicSource

END_OF_TIME = datetime(9999, 1, 1, tzinfo=timezone.utc)

# A foreachBatch callback taking a micro-batch and its ID. The last batch is retried after a crash.
BatchWriter = Callable[[DataFrame, int], None]

_STATE_SETTINGS = {
    # State holds every key ever seen, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """Context manager for streaming queries. Start them inside the ``with`` block; exiting awaits termination.

    With an ``interval``, queries run until :meth:`request_stop`. Without one, they process the available data
    and stop. In both cases, a new job with the same ``checkpoints`` directory resumes where this one stopped.

    Windows use arrival time and are emitted ``delay`` after they end. Late messages still trigger
    corrections. ``close`` marks the input topics as bounded, so the final windows are flushed as well.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: TopicSource,
        checkpoints: str,
        interval: timedelta | None = None,
        delay: timedelta = MINUTE,
        close: bool = False,
    ):
        self.spark = spark
        self.source = source
        self.checkpoints = Folder(spark, checkpoints)
        self.interval = interval
        self.delay = delay
        self.close = close
        self.queries: list[StreamingQuery] = []
        self._stop_requested = False
        self._interrupted: set[tuple[str, str]] = set()
        self._closers: list[Callable[[], None]] = []
        self._finishers: list[Callable[[], None]] = []
        id_dir = self.checkpoints.child("id").create()
        if not id_dir.names():
            id_dir.child(uuid4().hex[:12]).create()
        self.id = id_dir.names()[0]

    @classmethod
    def replay(cls, spark: SparkSession, data_dir: str) -> StreamJob:
        """Create a job that replays the archived topics once, in full."""
        checkpoints = work_folder(spark, "checkpoints").path
        return cls(
            spark,
            ArchiveReplay(Dataset(spark, data_dir), f"{checkpoints}/replay"),
            checkpoints,
            close=True,
        )

    def messages(self, kind: EventKind) -> DataFrame:
        return self.source.stream(kind)

    def advance_clock(self, timestamp: datetime) -> None:
        """Mark the input as complete up to ``timestamp``, which closes windows on idle topics."""
        tick_df = self.spark.range(1, numPartitions=1).select(F.lit(True).alias("tick"))
        tick_df.write.mode("append").parquet(
            self.checkpoints.child(f"ticks/{to_micros(timestamp - EPOCH)}").path
        )

    def declared_times(self) -> list[int]:
        """Return the timestamps passed to :meth:`advance_clock`, in epoch microseconds."""
        return [int(name) for name in self.checkpoints.child("ticks").create().names()]

    def delivery(self, query_name: str, batch_id: int) -> str:
        """Return an idempotency key for a query's micro-batch that is stable across retries."""
        return f"{query_name}-{self.id}-{batch_id:010d}"

    def is_redone(self, query_name: str, batch_id: int) -> bool:
        """Return whether a previous run started this micro-batch and may have left partial output."""
        return (query_name, str(batch_id)) in self._interrupted

    def start(
        self, query_name: str, stream_df: DataFrame, write_batch: BatchWriter
    ) -> None:
        """Start a query that calls ``write_batch`` on each micro-batch. Aggregations emit only updated groups."""
        checkpoint_dir = self.checkpoints.child(f"queries/{query_name}")
        started, committed = (
            log.names() if log.exists() else []
            for log in map(checkpoint_dir.child, ("offsets", "commits"))
        )
        self._interrupted |= {
            (query_name, batch_id) for batch_id in started if batch_id not in committed
        }

        trigger = (
            {"processingTime": format_duration(self.interval)}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.queryName(f"{query_name}-{self.id}")
            .outputMode("update")
            .foreachBatch(write_batch)
        )
        # Each state partition adds overhead to every micro-batch. Local mode cannot scale out, so it needs few.
        sc = self.spark.sparkContext
        local_settings = {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
        with default_settings(
            self.spark,
            _STATE_SETTINGS | (local_settings if sc.master.startswith("local") else {}),
        ):
            self.queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir.path)
            )

    def start_clocked(
        self, query_name: str, clicks_df: DataFrame, write_batch: BatchWriter
    ) -> None:
        """Call :meth:`start` on clicks, with an extra, possibly empty, micro-batch whenever the clock advances."""
        tick_reader = self.spark.readStream.schema("tick boolean").option(
            "recursiveFileLookup", True
        )
        stream_df = clicks_df.unionByName(
            tick_reader.parquet(self.checkpoints.child("ticks").create().path), True
        )

        def start_query() -> None:
            self.start(
                query_name,
                stream_df,
                lambda df, batch_id: write_batch(
                    df.filter("tick IS NULL").drop("tick"), batch_id
                ),
            )

        if self.close and self.source.is_one_batch(CLICKS):
            self.advance_clock(END_OF_TIME)
        elif self.close:
            self._closers.append(start_query)
        start_query()

    def publish(
        self, query_name: str, records_df: DataFrame, topics: TopicSink
    ) -> None:
        """Publish a stream of records."""
        self.start(
            query_name,
            records_df,
            lambda df, batch_id: topics.publish(
                df, self.delivery(query_name, batch_id)
            ),
        )

    def at_end(self, callback: Callable[[], None]) -> None:
        """Register ``callback`` to run after the ``with`` block exits successfully."""
        self._finishers.append(callback)

    def request_stop(self) -> None:
        """Request a graceful shutdown. Safe to call from a signal handler or another thread."""
        self._stop_requested = True

    def stop(self, timeout: timedelta = MINUTE) -> None:
        """Wait up to ``timeout`` for in-flight micro-batches, then stop. Unfinished ones are retried on restart."""
        deadline = time.monotonic() + timeout.total_seconds()
        for query in self.queries:
            while (
                query.isActive
                and query.status["isTriggerActive"]
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            query.stop()

    def _wait(self) -> None:
        # Poll every query on each iteration so that any failure is raised promptly.
        while not self._stop_requested and not all(
            [query.awaitTermination(1) for query in self.queries]
        ):
            pass

    def __enter__(self) -> StreamJob:
        self.queries, self._closers, self._finishers = [], [], []
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        try:
            if exc_type is not None:
                return
            self._wait()
            if self._closers and not self._stop_requested:
                self.advance_clock(END_OF_TIME)
                for start_query in self._closers:
                    start_query()
                self._wait()
        finally:
            self.stop()
        for callback in self._finishers:
            callback()
