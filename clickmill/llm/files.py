"""Direct file I/O from Spark tasks on any shared file system that PyArrow supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from clickmill.sources.folders import Folder


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its full path. Raise ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path).create()
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    return folder.path


def open_file(path: str) -> pa.NativeFile:
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename on success, so failed or retried tasks publish no partial file."""
    filesystem, resolved_path = _resolve_filesystem(path)
    folder, _, name = resolved_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1024**2
    ) as stream:
        yield stream
    filesystem.move(temp_path, resolved_path)
