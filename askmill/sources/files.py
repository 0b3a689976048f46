"""File system operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of the files at the location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def write_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Populate the folder with ``write``, unless a previous run already did, and return its path.

    Files go to a sibling staging folder that is renamed on success, so a crash never leaves partial output in place.
    """
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        staging_path = f"{path.getParent().toString() or '.'}/_{path.getName()}-{uuid.uuid4().hex[:12]}"
        write(staging_path)
        touch(spark, f"{staging_path}/_SUCCESS")
        file_system.rename(resolve_hadoop_path(spark, staging_path)[1], path)
    if not exists(spark, f"{folder}/_SUCCESS"):
        raise ValueError(
            f"{folder} holds no finished result; name a folder that does not exist yet"
        )
    return folder


def list_matching_names(
    spark: SparkSession, parent: str, pattern: str
) -> Iterator[str]:
    """List the names in ``parent`` that match a glob pattern, in descending order."""
    return (path.getName() for path in _matches(spark, f"{parent}/{pattern}"))


def finished_folders(spark: SparkSession, parent: str) -> Iterator[str]:
    """List the names of the folders in ``parent`` that have a ``_SUCCESS`` marker, in descending order."""
    return (
        marker.getParent().getName()
        for marker in _matches(spark, f"{parent}/*/_SUCCESS")
    )


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for the location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _matches(spark: SparkSession, pattern: str) -> Iterator:
    """Yield glob matches in descending order. Hadoop sorts them, so they can be fetched lazily from the JVM."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return (status.getPath() for status in reversed(file_system.globStatus(path) or ()))
