"""Path and metadata-file helpers for any Hadoop file system. Spark handles all bulk data I/O."""

import json
import re
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

_owned_directories: set[str] = set()


class FileStatus(NamedTuple):
    """A file's relative path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_uri_path(spark: SparkSession, path: str) -> str:
    """Return the URI-encoded authority (host or bucket) and path, as they appear in file URIs."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return f"{uri.getRawAuthority() or ''}{uri.getRawPath()}".rstrip("/")


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    return qualify_path(spark, first) == qualify_path(spark, second)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``root``."""
    fs, glob = _get_fs_and_path(spark, f"{escape_glob(root)}/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(glob) or ())
    depth = pattern.count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def list_files(spark: SparkSession, root: str, folder: str = "") -> list[FileStatus]:
    """Recursively list files under ``root/folder``, skipping those Spark treats as hidden."""
    fs, glob = _get_fs_and_path(spark, f"{escape_glob(f'{root}/{folder}')}/[!_.]*")
    files = []
    for status in fs.globStatus(glob) or ():
        path = f"{folder}/{status.getPath().getName()}".lstrip("/")
        if status.isDirectory():
            files += list_files(spark, root, path)
        else:
            files.append(
                FileStatus(path, status.getLen(), status.getModificationTime())
            )
    return files


def get_directory_size(spark: SparkSession, folder: str) -> int:
    """Return the total size of a directory in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    fs, target = _get_fs_and_path(spark, path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(_get_fs_and_path(spark, draft)[1], target):
        raise FileExistsError(path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def allocate_unique_directory(parent: str, prefix: str) -> str:
    """Return a unique directory path, registered as owned by this run and safe to delete."""
    path = f"{parent}/{prefix}{uuid.uuid4().hex}"
    _owned_directories.add(path)
    return path


def delete_owned_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Delete paths this run owns through ``allocate_unique_directory`` and return the rest.

    This is the only place the library deletes files, so no argument or setting can make it destroy
    data that existed before the run.
    """
    skipped_paths = []
    for path in paths:
        segments = path.split("/")
        prefixes = ("/".join(segments[: depth + 1]) for depth in range(len(segments)))
        if ".." in segments or _owned_directories.isdisjoint(prefixes):
            skipped_paths.append(path)
        else:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
    return skipped_paths


class CommitLog:
    """A directory of versioned JSON records. The latest describes a dataset's current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._version = 0

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def version(self) -> int:
        """Return the latest version, or 0 if the log is empty.

        Uses exponential search, since a streaming job writes too many records to list.
        """
        version, step = self._version, 1
        while step:
            if exists(self._spark, self._path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._version = version
        return version

    def read(self, version: int) -> dict:
        """Read the record for a version. Version 0 is an empty dict."""
        if version == 0:
            return {}
        fs, path = _get_fs_and_path(self._spark, self._path(version))
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write(self, version: int, record: dict) -> None:
        """Commit a record atomically. Raises ``FileExistsError`` on a concurrent write conflict."""
        staging_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        write_bytes(self._spark, staging_path, json.dumps(record).encode())
        publish(self._spark, staging_path, self._path(version))
