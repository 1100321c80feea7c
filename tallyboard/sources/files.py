"""File utilities for shared storage, used for outputs that Spark's table writers cannot produce."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]+):(?://([^/]*))?(.*)", re.DOTALL)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that Spark and task code resolve it to the same location."""
    path = os.fspath(path).rstrip("/")
    if _URI.match(path):
        return path
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def get_io_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for file I/O: one to four per core.

    Shuffle size does not reflect the cost of this work, so AQE must not coalesce these partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    return min(
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores), 4 * cores
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _URI.match(uri).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + path


def exists(uri: str) -> bool:
    """Return whether a file or directory exists at ``uri``."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_entries(uri: str, *, recursive: bool = False) -> dict[str, fs.FileInfo]:
    """Return directory entries keyed by relative path, or an empty dict if ``uri`` is not a directory."""
    filesystem, path = _resolve_filesystem(uri)
    if filesystem.get_file_info(path).type != fs.FileType.Directory:
        return {}
    entries = filesystem.get_file_info(fs.FileSelector(path, recursive=recursive))
    return {posixpath.relpath(entry.path, path): entry for entry in entries}


def list_files(uri: str) -> list[str]:
    """Return the sorted file names in a directory, non-recursively."""
    return sorted(name for name, entry in list_entries(uri).items() if entry.is_file)


def list_partitions(uri: str, keys: Sequence[str]) -> list[str]:
    """Return the relative partition directories of a table partitioned by ``keys``, without listing their files."""
    partitions = [""]
    for key in keys:
        children = (
            (parent, name)
            for parent in partitions
            for name in list_entries(posixpath.join(uri, parent))
        )
        partitions = [
            posixpath.join(parent, name)
            for parent, name in children
            if name.startswith(f"{key}=")
        ]
    return partitions


def open_input_stream(uri: str) -> pa.NativeFile:
    """Open an input stream that reads a file's raw bytes without decompression."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_stream(path, compression=None)


def read_bytes(uri: str) -> bytes:
    """Read an entire file as bytes."""
    with open_input_stream(uri) as stream:
        return stream.read()


def writing(uri: str) -> pa.NativeFile:
    """Open an output stream to a new file, creating parent directories if needed."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 16)


def new_staging_path(uri: str) -> str:
    """Return a hidden staging path in the same directory as ``uri``, unique to this write attempt."""
    return f"{posixpath.dirname(uri)}/.draft-{uuid.uuid4().hex}"


def put_in_place(draft: str, uri: str) -> None:
    """Commit the completed staging file ``draft`` by renaming it to ``uri``."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.move(
        posixpath.join(posixpath.dirname(path), posixpath.basename(draft)), path
    )


@contextmanager
def replacing(uri: str) -> Iterator[pa.NativeFile]:
    """Open an output stream that replaces ``uri`` only after the write succeeds.

    Each attempt writes to its own hidden staging file, so a failed, retried or speculative task never leaves a
    partial file at the final path.
    """
    staging_uri = new_staging_path(uri)
    try:
        with writing(staging_uri) as stream:
            yield stream
        put_in_place(staging_uri, uri)
    except BaseException:
        filesystem, path = _resolve_filesystem(staging_uri)
        with suppress(OSError):
            filesystem.delete_file(path)
        raise


def write_bytes(uri: str, content: bytes) -> None:
    """Atomically create or overwrite a file."""
    with replacing(uri) as stream:
        stream.write(content)
