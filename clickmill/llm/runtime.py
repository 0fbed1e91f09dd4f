"""Running the operators on a cluster: shipping their code, sizing their work and storing their steps."""

from __future__ import annotations

import ctypes
import io
import math
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.session import default_settings
from clickmill.sources.folders import WorkFolder, materialize, stored_in, work_folder

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024**2

# Once a step is stored, nothing reads its shuffle files again.
_STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_ship_lock = Lock()
_shipped_apps: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Let the executors' Python import this library, and keep its batches small unless the user sized them."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_apps:
            return
        package = Path(__file__).parents[1]
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zipped:
            for source in sorted(package.rglob("*.py")):
                zipped.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        spark.sparkContext.addPyFile(
            work_folder(spark, "code").write(
                f"{package.name}-code.zip", archive.getvalue()
            )
        )
        _shipped_apps.add(spark.sparkContext.applicationId)


def _release_memory() -> None:
    """A worker outlives its task, and its allocators would keep the task's peak from the executor's JVM."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for work that yields the columns of ``schema`` in order, as Arrow or NumPy arrays or lists."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def as_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in map(list, work(batch for batch in batches if batch.num_rows)):
            if columns:
                yield pa.record_batch(columns, schema=arrow_schema)
        _release_memory()

    as_batches.__name__ = work.__name__
    return rows.mapInArrow(as_batches, schema)


def estimate_partition_count(spark: SparkSession, size: int, each: int) -> int:
    """Enough partitions for none to hold much over ``each`` of ``size``, and at least the session's number."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / each)
    )


def store(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` into the shared folder, where they outlive lost executors and last for the run."""
    with default_settings(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows)


class Scratch:
    """Steps stored like :func:`store`, but only until they are dropped or the ``with`` block ends."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, WorkFolder] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *failure: object) -> None:
        self.drop(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        folder = work_folder(rows.sparkSession, "step")
        with default_settings(rows.sparkSession, _STEP_SETTINGS):
            stored = stored_in(folder, rows)
        self._folders[stored] = folder
        return stored

    def drop(self, *steps: DataFrame) -> None:
        for step in steps:
            self._folders.pop(step).discard()
