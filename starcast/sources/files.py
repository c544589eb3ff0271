"""Helpers for folders, marker files and small JSON files on any Hadoop-compatible file system."""

import json
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class TemporaryFolder:
    """A uniquely named temporary folder under ``parent``, deleted when Spark exits unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never observe a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` on success, or ``path`` itself if it does not exist.

    Existing output stays readable until the write completes. It is then archived in a sibling
    ``_replaced`` folder, because a job never deletes data it did not create in the same run. If the
    staged output cannot be moved into place, the previous output is restored. ``path`` is only left
    missing if the process is killed between the two renames; the complete new output is then in ``_pending``.
    """
    if not exists(spark, path):
        yield path
        return
    folder, name = posixpath.split(path.rstrip("/"))
    version = f"{name}-{uuid4().hex}"
    staging_path = posixpath.join(folder, "_pending", version)
    yield staging_path
    backup_path = posixpath.join(folder, "_replaced", version)
    _move(spark, path, backup_path)
    try:
        _move(spark, staging_path, path)
    finally:
        if not exists(spark, path):
            _move(spark, backup_path, path)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write ``value`` to a new JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))


def read_or_create_json(spark: SparkSession, path: str, value: Any) -> Any:
    """Read a JSON file, first creating it with ``value`` if it does not exist."""
    if not exists(spark, path):
        temp_path = f"{path}.{uuid4().hex}"
        write_json(spark, temp_path, value)
        _move(spark, temp_path, path)
    return read_json(spark, path)


def check_resume_settings(spark: SparkSession, path: str, settings: Any) -> None:
    """Save the settings of a resumable run, and raise ``ValueError`` if it is resumed with different ones."""
    if (saved := read_or_create_json(spark, path, settings)) != json.loads(
        json.dumps(settings)
    ):
        raise ValueError(
            f"The run in {posixpath.dirname(path)} began with other settings, {saved}; use a new folder"
        )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
