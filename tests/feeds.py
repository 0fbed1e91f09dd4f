"""Test harness for sending incremental input to streaming jobs and simulating crashes."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickmill.model import EVENT_KINDS, MESSAGE_SCHEMA
from clickmill.operators.joins import union_all
from clickmill.sources.dataset import Dataset
from clickmill.sources.topics import FolderTopics
from clickmill.streaming.job import StreamJob
from tests.builders import frame


class CrashingJob(StreamJob):
    """A job whose queries fail after writing their first micro-batch, but before Spark commits it."""

    def start(self, name, stream_df, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("simulated crash")

        super().start(name, stream_df, write_and_crash)


class StreamHarness:
    """Publishes test input to topics incrementally and runs jobs on them with a shared checkpoint."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.checkpoints = str(base_dir / "checkpoints")
        self.topics = FolderTopics(spark, str(base_dir / "topics"))
        self.segments = 0

    def deliver(self, records):
        self.segments += 1
        self.topics.publish(records, f"input-{self.segments}")

    def send(self, kind, *messages):
        self.deliver(
            frame(self.spark, messages, MESSAGE_SCHEMA).withColumn(
                "topic", F.lit(kind.topic)
            )
        )

    def job(self, **options):
        return StreamJob(self.spark, self.topics, self.checkpoints, **options)

    def run(self, start, *targets, **options):
        with self.job(**options) as job:
            start(job, *targets)

    def replay(self, data_dir, start, *targets, column="log_offset", cuts=(100, 500)):
        """Replay the archives in three chunks, restarting after each and simulating one crash on the second.

        In the edge-case archives, arrival times are independent of offsets, so most messages arrive late.
        """
        dataset = Dataset(self.spark, data_dir)
        archive = union_all(
            dataset.messages(kind).withColumn("topic", F.lit(kind.topic))
            for kind in EVENT_KINDS
        )
        chunk_col = sum(
            (F.col(column) >= F.lit(boundary)).cast("int") for boundary in cuts
        )
        for chunk_index in range(3):
            self.deliver(archive.filter(chunk_col == chunk_index))
            if chunk_index == 1:
                with pytest.raises(StreamingQueryException, match="simulated crash"):
                    with CrashingJob(self.spark, self.topics, self.checkpoints) as job:
                        start(job, *targets)
            self.run(start, *targets, close=chunk_index == 2)
