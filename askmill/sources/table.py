"""Parquet tables with appends and upserts that are safe across crashes and retries.

Each write goes to a new numbered folder and is committed once Spark adds its ``_SUCCESS`` marker. Nothing is
overwritten, so readers never see a partial write, and the cost of an upsert depends only on its own rows. Upserts
are applied to older rows at read time (merge-on-read). A table supports only one writer at a time.

Commit folders are grouped into volumes, which are listed lazily, newest first. A long history of superseded commits
therefore slows neither reads nor writes.
"""

import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import dropwhile, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    substring_index,
)
from pyspark.sql.types import IntegralType, StructType

from askmill.operators.skew import find_hot_keys, salted_join
from askmill.sources.files import (
    exists,
    finished_folders,
    list_matching_names,
    size_in_bytes,
    touch,
)

# Every COMPACT_AFTER commits, a keyed table is compacted if the newer commits reach a threshold fraction of the base
# commit's size. This bounds write amplification. _MAX_LIVE_WRITES caps the number of folders that a read lists.
COMPACT_AFTER = 32
_COMPACTION_THRESHOLD = 0.25
_MAX_LIVE_WRITES = 1_024
WRITES_PER_VOLUME = 128
# Maximum number of key ranges that a lookup pushes down to the Parquet reader.
_MAX_KEY_RANGES = 64


def id_range_partition(column: str) -> Column:
    """Map ID ranges to at most 1,024 partitions. Recent posts, which change most often, fall into only a few."""
    return pmod(shiftright(col(column), 22), lit(1024))


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str
    folder: str


class Table:
    """A merge-on-read Parquet table at ``path``.

    ``key`` lists the columns that :meth:`upsert` matches on, using null-safe equality. ``section`` is a
    low-cardinality integer expression on the key. Rows are partitioned by it, so that :meth:`lookup` can
    prune most partitions.

    A write may have a ``label`` of letters, digits and hyphens, which acts as an idempotency key. A second
    write with the same label is a no-op, so retries are safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str] = (),
        section: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self._section = (
            None if section is None else coalesce(section.cast("int"), lit(-1))
        )

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return any(self._newest_first())

    def has(self, label: str) -> bool:
        """Return whether a write with this label was committed, even if its folder has since been deleted."""
        last_commit = next(self._newest_first(), None)
        return last_commit is not None and (
            last_commit.label == label or exists(self.spark, self._receipt(label))
        )

    def next_label(self, prefix: str) -> str:
        """Return the next unused label for a table whose labels are ``<prefix>-1``, ``<prefix>-2`` and so on."""
        numbers = (
            int(commit.label.removeprefix(f"{prefix}-"))
            for commit in self._newest_first()
            if commit.label
        )
        number = next(numbers, 0) + 1
        while self.has(f"{prefix}-{number}"):
            number += 1
        return f"{prefix}-{number}"

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first. This lists the table's entire history."""
        return [commit.label for commit in self._newest_first() if commit.label][::-1]

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows without checking for existing keys. Missing columns are filled with nulls."""
        self._write(rows, "append", label)

    def upsert(
        self, rows: DataFrame, label: str = "", remove: Column | None = None
    ) -> None:
        """Replace all rows for each key in ``rows``, or delete them where ``remove`` is true. Pass one row per key."""
        self._write(rows, "upsert", label, remove)

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Replace the table's entire contents with ``rows``."""
        self._write(rows, "replace", label)

    def read(self, before: str = "") -> DataFrame:
        """Read the latest snapshot, or the one preceding the commit labelled ``before`` if that commit exists."""
        return self._overlay(self._live_writes(before), self._scan)

    def written(self, label: str) -> DataFrame:
        """Return the rows written by the commit with this label."""
        matching_commits = (
            commit for commit in self._newest_first() if commit.label == label
        )
        return self._scan(list(islice(matching_commits, 1))).select(self.schema.names)

    def lookup(
        self, keys: DataFrame, before: str = "", within: Column | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return only rows matching ``keys``, whose columns must be a prefix of the table key.

        Files are sorted by key, so only the Parquet pages near the keys are read. ``within`` is an additional
        filter. If it matches a row, it must also match every update of that row.
        """
        commits, scan_filter = self._live_writes(before), (
            lit(True) if within is None else within
        )
        if commits and self._section is not None:
            scan_filter &= self._near(keys)

        def scan_matches(commits_to_scan: list[_Commit]) -> DataFrame:
            rows = self._scan(commits_to_scan).filter(scan_filter)
            hot_keys = find_hot_keys(rows, *keys.columns)
            return salted_join(
                rows, keys.distinct(), hot_keys, "left_semi", nulls_match=True
            )

        return self._overlay(commits, scan_matches)

    def superseded(self) -> list[str]:
        """Return the commit folders that reads no longer use. Archiving or deleting them is up to the table's owner."""
        commits = list(self._newest_first())
        return [
            commit.folder
            for commit in reversed(commits[len(_get_live_commits(commits)) :])
        ]

    def _near(self, keys: DataFrame) -> Column:
        """Build a predicate covering all of ``keys``, for partition pruning and key range pushdown."""
        key_col = col(self.key[0])
        stats = (
            keys.groupBy(self._section)
            .agg(F.min(key_col), F.max(key_col), bool_or(key_col.isNull()))
            .collect()
        )
        partition_filter = col("section").isin([partition for partition, *_ in stats])
        if not isinstance(self.schema[self.key[0]].dataType, IntegralType):
            return partition_filter
        distinct_keys = (
            keys.select(key_col).dropna().distinct().take(_MAX_KEY_RANGES + 1)
        )
        ranges = [(value, value) for (value,) in distinct_keys]
        if len(distinct_keys) > _MAX_KEY_RANGES:
            ranges = _coalesce_ranges(
                [(low, high) for _, low, high, _ in stats if low is not None]
            )
        null_match = key_col.isNull() & lit(any(has_null for *_, has_null in stats))
        return partition_filter & reduce(
            operator.or_,
            (key_col.between(low, high) for low, high in ranges),
            null_match,
        )

    def _live_writes(self, before: str = "") -> list[_Commit]:
        commits = self._newest_first()
        if before and self.has(before):
            commits = islice(
                dropwhile(lambda commit: commit.label != before, commits), 1, None
            )
        return _get_live_commits(commits)

    def _overlay(
        self, commits: list[_Commit], scan: Callable[[list[_Commit]], DataFrame]
    ) -> DataFrame:
        """Merge commits into a snapshot: the latest upsert per key, plus base rows that no later upsert replaced."""
        columns = self.schema.names
        base_commits = [commit for commit in commits if commit.kind != "upsert"]
        upsert_commits = [commit for commit in commits if commit.kind == "upsert"]
        if not upsert_commits:
            return (
                scan(base_commits).select(columns)
                if base_commits
                else self.spark.range(0).select(self._conform([]))
            )

        latest_updates = updates = scan(upsert_commits)
        if len(upsert_commits) > 1:
            value_columns = [name for name in updates.columns if name not in self.key]
            latest_values = max_by(struct(*value_columns), "write").alias("newest")
            latest_updates = (
                updates.groupBy(self.key)
                .agg(latest_values)
                .select(*self.key, "newest.*")
            )
        upserted_rows = latest_updates.filter(~col("removed")).select(columns)
        if not base_commits:
            return upserted_rows

        base_rows = scan(base_commits)
        latest_versions = updates.groupBy(self.key).agg(
            F.max("write").alias("updated_in")
        )
        joined = salted_join(
            base_rows,
            latest_versions,
            find_hot_keys(base_rows, *self.key),
            "left",
            nulls_match=True,
        )
        unchanged_rows = joined.filter(
            col("updated_in").isNull() | (col("updated_in") < col("write"))
        )
        return unchanged_rows.select(columns).unionByName(upserted_rows)

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("removed", "boolean")
            .add("write", "string")
        )
        reader = self.spark.read.schema(schema.add("section", "integer")).option(
            "basePath", self.path
        )
        rows = reader.parquet(*(commit.folder for commit in commits)).drop("volume")
        return rows.withColumn("write", substring_index("write", ".", 1).cast("int"))

    def _write(
        self, rows: DataFrame, kind: str, label: str, remove: Column | None = None
    ) -> None:
        if label and self.has(label):
            return
        if (
            kind != "replace"
            and self.key
            and self._is_due_for_compaction(self._live_writes())
        ):
            self.replace(self.read())
        last_commit = next(self._newest_first(), None)
        if last_commit and last_commit.label:
            touch(self.spark, self._receipt(last_commit.label))

        is_tombstone = lit(False) if remove is None else coalesce(remove, lit(False))
        rows = rows.select(*self._conform(rows.columns), is_tombstone.alias("removed"))
        if self._section is None:
            writer = rows.write
        else:
            rows = rows.withColumn("section", self._section).hint(
                "rebalance", "section"
            )
            writer = rows.sortWithinPartitions("section", *self.key).write.partitionBy(
                "section"
            )
        version = last_commit.number + 1 if last_commit else 1
        volume_path = f"{self.path}/volume={version // WRITES_PER_VOLUME:07d}"
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(
            f"{volume_path}/write={version:09d}.{kind}.{label}.{uuid.uuid4().hex[:12]}"
        )

    def _is_due_for_compaction(self, live_commits: list[_Commit]) -> bool:
        if not live_commits or len(live_commits) % COMPACT_AFTER:
            return False
        base_size, *delta_sizes = (
            size_in_bytes(self.spark, commit.folder) for commit in live_commits
        )
        return (
            sum(delta_sizes) >= _COMPACTION_THRESHOLD * base_size
            or len(live_commits) >= _MAX_LIVE_WRITES
        )

    def _conform(self, input_columns: list[str]) -> list[Column]:
        return [
            (col(field.name) if field.name in input_columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in self.schema
        ]

    def _receipt(self, label: str) -> str:
        """Return the path of a labelled commit's empty marker file, which is created before any later write starts."""
        return f"{self.path}/_labels/{label}"

    def _newest_first(self) -> Iterator[_Commit]:
        for volume in list_matching_names(self.spark, self.path, "*=*"):
            if volume.startswith("write="):
                raise ValueError(
                    f"{self.path} has no volumes yet; move its folders write=* into volume=0000000"
                )
            for name in finished_folders(self.spark, f"{self.path}/{volume}"):
                version, kind, label, _ = name.removeprefix("write=").split(".")
                yield _Commit(int(version), kind, label, f"{self.path}/{volume}/{name}")


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge neighbouring ranges into at most ``_MAX_KEY_RANGES`` ranges that cover the input."""
    ranges, step = sorted(ranges), 1 + len(ranges) // _MAX_KEY_RANGES
    return [
        (ranges[i][0], max(high for _, high in ranges[i : i + step]))
        for i in range(0, len(ranges), step)
    ]


def _get_live_commits(commits_newest_first: Iterable[_Commit]) -> list[_Commit]:
    """Return the commits that make up the snapshot, from the latest ``replace`` onward, oldest first."""
    live_commits = []
    for commit in commits_newest_first:
        live_commits.append(commit)
        if commit.kind == "replace":
            break
    return live_commits[::-1]
