"""Replay an export's topic archives as streams, in offset order and in micro-batches of bounded size."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame

from clickmill.model import MESSAGE_SCHEMA, EventKind
from clickmill.sources.dataset import Dataset
from clickmill.sources.folders import Folder, WorkFolder
from clickmill.sources.topics import TopicSource

# Config key for the maximum number of messages per replay micro-batch.
BATCH_LIMIT_SETTING = "spark.clickmill.replayBatchLimit"
DEFAULT_BATCH_LIMIT = 20_000_000

_MIN_FILE_ROWS = 10_000


class ArchiveReplay(TopicSource):
    """A topic source that replays archived messages.

    Archive files are unordered, so an archive larger than one batch is first sorted and copied into ``folder``.
    The copy is written once. Retain it for as long as the checkpoints of the job that reads it.
    """

    def __init__(self, data: Dataset, folder: str, batch_limit: int | None = None):
        self.data = data
        self.folder = Folder(data.spark, folder)
        self.batch_limit = batch_limit or int(
            data.spark.conf.get(BATCH_LIMIT_SETTING, str(DEFAULT_BATCH_LIMIT))
        )
        self._sizes: dict[EventKind, int] = {}

    def _size(self, kind: EventKind) -> int:
        if kind not in self._sizes:
            self._sizes[kind] = self.data.count_messages(kind)
        return self._sizes[kind]

    def is_one_batch(self, kind: EventKind) -> bool:
        """Return whether the archive is replayed as a single micro-batch.

        The choice is persisted on first use, because a checkpoint tracks either the original files or the sorted copy.
        """
        if self.folder.child(kind.topic).exists():
            return False
        marker = self.folder.child(f"{kind.topic}-is-one-batch")
        if not marker.exists() and self._size(kind) <= self.batch_limit:
            marker.create()
        return marker.exists()

    def _sorted_copy(self, kind: EventKind, rows_per_file: int) -> None:
        staging = WorkFolder(self.data.spark, self.folder.path, "_staging")
        sorted_dir = staging.child(str(rows_per_file))
        # Range partitions are uneven. 10% headroom keeps most of them from producing a second, tiny file.
        num_files = math.ceil(1.1 * self._size(kind) / rows_per_file)
        df = self.data.messages(kind).repartitionByRange(num_files, "log_offset")
        df.sortWithinPartitions("log_offset").write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(sorted_dir.path)
        # The file source processes files in order of modification time.
        for i, name in enumerate(
            sorted(
                sorted_dir.names(),
                key=lambda name: (int(re.search(r"\d+", name)[0]), name),
            )
        ):
            sorted_dir.child(name).set_modified(1000 * (i + 1))
        staging.keep_as(self.folder.child(kind.topic))

    def stream(self, kind: EventKind) -> DataFrame:
        if self.is_one_batch(kind):
            return self.data.stream(kind)
        spark = self.data.spark
        topic_dir = self.folder.child(kind.topic)
        if not topic_dir.exists():
            rows_per_core = self.batch_limit // spark.sparkContext.defaultParallelism
            self._sorted_copy(
                kind, min(self.batch_limit, max(rows_per_core, _MIN_FILE_ROWS))
            )
        (rows_per_file,) = topic_dir.names()
        options = {
            "maxFilesPerTrigger": max(1, self.batch_limit // int(rows_per_file)),
            "maxFileAge": "36500d",
        }
        return (
            spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**options)
            .parquet(topic_dir.child(rows_per_file).path)
        )
