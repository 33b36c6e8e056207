"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether a path is a regular file."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def has_data(spark: SparkSession, location: str) -> bool:
    """Return whether a path is a file or non-empty directory, ignoring uncommitted Spark output."""
    fs, path = _get_fs_and_path(spark, location)
    entries = fs.listStatus(path) if fs.exists(path) else []
    return any(entry.getPath().getName() != "_temporary" for entry in entries)


def contains_any_file(spark: SparkSession, folder: str, uris: Iterable[str]) -> bool:
    """Return whether any of the fully qualified file URIs is under `folder`, at any depth."""
    fs, path = _get_fs_and_path(spark, folder)
    base_uri = urlsplit(fs.makeQualified(path).toUri().toString())
    return any(
        uri[:2] == base_uri[:2]
        and unquote(uri.path).startswith(f"{unquote(base_uri.path)}/")
        for uri in map(urlsplit, uris)
    )


def file_size(spark: SparkSession, location: str) -> int:
    """Return the file size in bytes, or 0 if the path is not a file."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getFileStatus(path).getLen() if fs.isFile(path) else 0


def write_file(spark: SparkSession, location: str, content: bytes = b"") -> None:
    """Create or overwrite a small file."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(content)


class UniqueDirectory:
    """A uniquely named directory that can be deleted without affecting other data."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"

    def qualified_path(self) -> str:
        """Return the fully qualified path, for readers that resolve relative paths differently."""
        fs, path = _get_fs_and_path(self._spark, self.path)
        return fs.makeQualified(path).toString()

    def move_parts(self, folder: str) -> None:
        """Move this directory's part files to another directory on the same file system."""
        fs, part_glob = _get_fs_and_path(self._spark, f"{self.path}/part-*")
        for status in fs.globStatus(part_glob):
            _, target = _get_fs_and_path(
                self._spark, f"{folder}/{status.getPath().getName()}"
            )
            if not fs.rename(status.getPath(), target):
                raise OSError(
                    f"could not move {status.getPath().toString()} to {folder}"
                )

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, path = _get_fs_and_path(self._spark, self.path)
        fs.delete(path, True)


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
