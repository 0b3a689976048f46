"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from askmill.session import fallback_settings
from askmill.sources.files import resolve_hadoop_path, write_once

# A DataFrame holds its own file listing. Spark's cache would retain it long after the DataFrame and files are gone.
_NO_LISTING_CACHE_SETTINGS = {"spark.sql.hive.filesourcePartitionFileCacheSize": "0"}
# Scratch folders allocated by this process and not yet deleted. Cleanup never deletes anything else.
_owned_folders: set[str] = set()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session falls back on a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="askmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root and register it for cleanup."""
    folder = (
        f"{get_scratch_root(spark).rstrip('/')}/askmill-{purpose}-{uuid.uuid4().hex}"
    )
    _owned_folders.add(folder)
    return folder


@contextmanager
def tidy_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Consume their data before the block ends."""
    existing_folders = set(_owned_folders)
    try:
        yield
    finally:
        for folder in _owned_folders - existing_folders:
            _remove_owned_folder(spark, folder)


def save(frame: DataFrame, folder: str, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` as Parquet and read it back. The folder must not already exist."""
    frame.write.parquet(folder)
    spark = spark or frame.sparkSession
    with fallback_settings(spark, _NO_LISTING_CACHE_SETTINGS):
        return spark.read.schema(frame.schema).parquet(folder)


def save_once(frame: DataFrame, folder: str) -> DataFrame:
    """Like :func:`save`, but reuse the output if a previous run completed it."""
    spark = frame.sparkSession
    return spark.read.schema(frame.schema).parquet(
        write_once(spark, folder, frame.write.parquet)
    )


class Checkpoint:
    """A DataFrame materialized in scratch storage and read back as ``frame``.

    Like ``DataFrame.checkpoint``, this truncates the lineage. It also gives the optimizer accurate size
    statistics and lets iterative algorithms free the storage of earlier iterations. As a context manager,
    it yields the DataFrame and deletes its files on exit.
    """

    def __init__(self, frame: DataFrame, spark: SparkSession | None = None):
        self._spark = spark or frame.sparkSession
        self._folder = new_scratch_path(self._spark, "checkpoint")
        self.frame = save(frame, self._folder, self._spark)

    def advance(self, frame: DataFrame) -> None:
        """Replace the checkpointed data with ``frame``, which may be derived from the current checkpoint."""
        next_checkpoint = Checkpoint(frame, self._spark)
        self.discard()
        self._folder, self.frame = next_checkpoint._folder, next_checkpoint.frame

    def discard(self) -> None:
        """Delete the checkpoint files."""
        _remove_owned_folder(self._spark, self._folder)

    def __enter__(self) -> DataFrame:
        return self.frame

    def __exit__(self, *_) -> None:
        self.discard()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lost partitions are recomputed from its lineage."""
    frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frame
    finally:
        frame.unpersist()


def _remove_owned_folder(spark: SparkSession, folder: str) -> None:
    if folder in _owned_folders:
        file_system, path = resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)
        _owned_folders.discard(folder)
