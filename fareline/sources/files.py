"""File system utilities for listing, renaming and small-file I/O via the Hadoop FileSystem API."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import SparkSession

# Success markers and checksum files that writers create next to the data files.
_METADATA_FILE_SUFFIXES = ("/_SUCCESS", ".crc")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _parent_path(path: str) -> str:
    return posixpath.dirname(path.rstrip("/")) or "."


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on the local file system."""
    return _get_fs_and_path(spark, path)[0].getUri().getScheme() == "file"


def list_visible_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    return sorted(_iter_visible_names(spark, folder))


def is_empty(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder is missing or has no visible entries."""
    return not any(_iter_visible_names(spark, folder))


def _iter_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        yield from (name for name in names if not name.startswith(("_", ".")))


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List hidden files in a folder and its visible subfolders, excluding metadata files."""
    fs, _ = _get_fs_and_path(spark, folder)

    def glob_status(pattern: str):
        return fs.globStatus(_get_fs_and_path(spark, pattern)[1]) or ()

    hidden_paths, dir_glob = [], folder.rstrip("/")
    while glob_status(dir_glob):
        hidden_paths += [
            status.getPath().toString()
            for status in glob_status(f"{dir_glob}/[_.]*")
            if status.isFile()
        ]
        dir_glob += "/[^_.]*"
    return [path for path in hidden_paths if not path.endswith(_METADATA_FILE_SUFFIXES)]


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new path."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        hadoop_conf,
    )


def ensure_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder with a single rename. The target must not exist."""
    ensure_folder(spark, _parent_path(target))
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


class CreatedPath:
    """A file or folder that this process created and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._file_system, self._location = _get_fs_and_path(spark, path)

    def remove(self) -> None:
        """Delete the path recursively."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the path when the session's JVM exits."""
        self._file_system.deleteOnExit(self._location)


def make_staging_path(path: str) -> str:
    """Return a unique hidden sibling of ``path``, so that both are on the same file system."""
    return f"{_parent_path(path)}/_draft-{uuid.uuid4().hex}"


def create_if_absent(
    spark: SparkSession, path: str, write_fn: Callable[[str], bool]
) -> CreatedPath | None:
    """Create ``path`` atomically, unless it already exists.

    ``write_fn`` writes to a hidden staging path and returns whether to commit the output. This
    makes retries of an interrupted step idempotent.
    """
    staging_path = make_staging_path(path)
    try:
        if not write_fn(staging_path) or exists(spark, path):
            return None
        move(spark, staging_path, path)
        return CreatedPath(spark, path)
    finally:
        CreatedPath(spark, staging_path).remove()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))


def write_json_if_absent(
    spark: SparkSession, path: str, value: Any
) -> CreatedPath | None:
    """Write a small value as JSON, unless the file exists."""

    def write(staging_path: str) -> bool:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        _write_and_close(fs.create(hadoop_path), json.dumps(value))
        return True

    return create_if_absent(spark, path, write)


def append_line(spark: SparkSession, path: str, line: str) -> None:
    """Append a line to a small text file, creating the file if needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if is_local(spark, path):
        # Hadoop's checksummed LocalFileSystem does not support append.
        fs = fs.getRawFileSystem()
    existing_text = read_text(spark, path) if fs.exists(hadoop_path) else ""
    new_text = (
        ("\n" if existing_text and not existing_text.endswith("\n") else "")
        + line
        + "\n"
    )
    if existing_text and fs.hasPathCapability(
        hadoop_path, "fs.capability.paths.append"
    ):
        _write_and_close(fs.append(hadoop_path), new_text)
    else:
        _write_and_close(fs.create(hadoop_path), existing_text + new_text)


def _write_and_close(stream, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()
