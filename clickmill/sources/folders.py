"""Folder operations on any Hadoop-compatible file system, and temporary working folders."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on any file system that Spark can write to. Exposes no delete operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Qualify the path, because the catalog would resolve a relative one against its own directory.
        self._path = self._files.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def create(self) -> Folder:
        self._files.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding the hidden entries that Spark ignores."""
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def write(self, name: str, content: bytes) -> str:
        """Write a small file and return its path. The file must not already exist."""
        file = self.child(name)
        stream = self._files.create(file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return file.path

    def set_modified(self, mtime_ms: int) -> None:
        self._files.setTimes(self._path, mtime_ms, -1)

    def move_to(self, target: Folder) -> None:
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class WorkFolder(Folder):
    """A randomly named temporary folder under ``parent``, deleted by :meth:`discard` or on exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def keep_as(self, target: Folder) -> None:
        """Move the folder to a permanent path that must not exist yet. :meth:`discard` can still delete it."""
        if target.exists():
            raise FileExistsError(target.path)
        self.move_to(target)
        self._files.cancelDeleteOnExit(self._path)
        self.path, self._path = target.path, target._path

    def discard(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def work_folder(spark: SparkSession, prefix: str) -> WorkFolder:
    """A working folder that every executor can reach, below the session's ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickmill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return WorkFolder(spark, checkpoint_dir, prefix)


def stored_in(folder: Folder, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet under ``folder`` and read them back."""
    path = f"{folder.path}/data"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage to truncate lineage and survive executor loss."""
    return stored_in(work_folder(rows.sparkSession, "rows"), rows)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the block exits. Intended for long-running jobs."""
    folder = work_folder(rows.sparkSession, "rows")
    try:
        yield stored_in(folder, rows)
    finally:
        folder.discard()
