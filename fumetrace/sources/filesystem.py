"""File operations missing from the DataFrame API, built on Hadoop FileSystem to support any cluster storage."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

STAGING_FOLDER = "_staging"
SUPERSEDED_FOLDER = "_superseded"

_temporary_folders: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if the folder does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(path)]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def resolve_store_and_path(spark: SparkSession, location: str) -> tuple[str, str]:
    """Return a location's file system URI, such as `hdfs://cluster`, and its absolute path."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    uri = filesystem.makeQualified(path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}", uri.getPath()


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file, failing if it already exists."""
    filesystem, path = _resolve_hadoop_path(spark, file)
    filesystem.create(path, False).close()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under `parent`. Only that folder is deleted when Spark exits."""
    folder = f"{parent.rstrip('/')}/fumetrace-{uuid4().hex}"
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    _temporary_folders.add(folder)
    return folder


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by `make_temporary_folder` in this process. Raise ValueError for any other path."""
    if folder not in _temporary_folders:
        raise ValueError(f"{folder} is not a temporary folder of this application")
    _temporary_folders.remove(folder)
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.delete(path, True)
    filesystem.cancelDeleteOnExit(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    filesystem, target_path = _resolve_hadoop_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def publish(
    spark: SparkSession, folder: str, name: str, write_fn: Callable[[str], None]
) -> str:
    """Call `write_fn` with a staging path, move the output to `<folder>/<name>`, and return the final path.

    A failed write leaves any existing output untouched. A successful write moves the previous output
    to `_superseded`, where it is retained because published results must remain traceable.
    """
    versioned_name = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    staging_path = f"{folder}/{STAGING_FOLDER}/{versioned_name}"
    target = f"{folder}/{name}"
    write_fn(staging_path)
    filesystem, target_path = _resolve_hadoop_path(spark, target)
    if filesystem.exists(target_path):
        move(spark, target, f"{folder}/{SUPERSEDED_FOLDER}/{versioned_name}")
    move(spark, staging_path, target)
    return target
