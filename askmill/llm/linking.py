"""Cluster similar members within groups of any size without enumerating all pairs.

Each group is split into chunks, and its *pivot* is replicated to every chunk. Within a chunk, clusters are built by
graph traversal, testing only against unvisited members, so even a very large group of similar members costs about one
comparison per member. Only members outside the pivot's cluster are then compared across chunks, one chunk pair at a
time. This keeps the result exact while limiting each *cell* (unit of work) to two chunks.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from askmill.llm.arrays import flatten_list_array, row_indices, run_bounds
from askmill.llm.steps import lookup_join, materialize

CHUNK_MEMBERS = 256
CHUNK_VALUES = 500_000

# Builds a predicate over row pairs from flattened values, row bounds and cell IDs. Each call to the predicate has at
# most one distinct left row per cell, paired only with rows from the same cell.
PairPredicateFactory = Callable[
    [np.ndarray, np.ndarray, np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def cluster_groups(
    members: DataFrame, contents: DataFrame, make_predicate: PairPredicateFactory
) -> DataFrame:
    """Return ``leader, id`` rows for clusters of two or more members, where ``leader`` is a representative member.

    ``members`` has columns ``group, id, size, rank``; the member with the lowest rank is its group's pivot.
    ``contents`` maps each ``id`` to a ``values`` array of length ``size``. Any two members of a group that satisfy the
    predicate share a cluster, and each cluster is connected by such pairs. Clusters may overlap, and the output may
    contain duplicate rows.
    """
    groups = members.groupBy("group").agg(
        min_by("id", struct("rank", "id")).alias("pivot"),
        _count_chunks(lit(True)).alias("chunks"),
        F.count("*").alias("count"),
    )
    groups = materialize(groups.filter("count > 1"))
    is_pivot = col("id") == col("pivot")
    cell_ids = when(is_pivot, _index_range(col("chunks"))).otherwise(
        array(_assign_chunk("chunks"))
    )
    chunked = lookup_join(members, groups, "group", counts=groups).withColumns(
        {"anchored": is_pivot, "split": col("chunks") > 1, "cell": explode(cell_ids)}
    )
    first_pass = materialize(_cluster_cells(chunked, contents, make_predicate))
    clusters = first_pass.filter("clustered").select("leader", "id")

    split_members = (
        first_pass.filter("split")
        .withColumn("anchored", col("leader") == col("pivot"))
        .drop("leader", "clustered")
    )
    if split_members.filter("NOT anchored").isEmpty():
        return clusters
    second_pass = _cluster_cells(
        _assign_to_cells(materialize(split_members.distinct())),
        contents,
        make_predicate,
    )
    return clusters.union(
        materialize(
            second_pass.filter("clustered AND NOT anchored")
            .select("leader", "id")
            .distinct()
        )
    )


def _assign_to_cells(members: DataFrame) -> DataFrame:
    """Replicate members into cells that pair each unanchored chunk with every other chunk in its group."""
    anchored = col("anchored")
    chunk_counts = (
        _count_chunks(~anchored).alias("loose"),
        _count_chunks(anchored).alias("firm"),
    )
    counts = materialize(
        members.groupBy("group").agg(*chunk_counts, F.count("*").alias("count"))
    )
    chunk_id = when(anchored, col("loose") + _assign_chunk("firm")).otherwise(
        _assign_chunk("loose")
    )
    other_chunk_ids = _index_range(
        when(anchored, col("loose")).otherwise(col("loose") + col("firm"))
    )
    replicated = lookup_join(
        members, counts.filter("loose > 0"), "group", counts=counts
    ).withColumn("other", explode(other_chunk_ids))
    cell_id = shiftleft(least(chunk_id, "other"), 32) + greatest(chunk_id, "other")
    return replicated.filter(chunk_id != col("other")).withColumns(
        {"cell": cell_id, "split": lit(False)}
    )


def _count_chunks(condition: Column) -> Column:
    num_values = F.sum(when(condition, col("size")).otherwise(0))
    return greatest(
        ceil(count_if(condition) / CHUNK_MEMBERS), ceil(num_values / CHUNK_VALUES)
    )


def _assign_chunk(num_chunks_col: str) -> Column:
    return pmod(xxhash64("id"), col(num_chunks_col))


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _cluster_cells(
    assignments: DataFrame, contents: DataFrame, make_predicate: PairPredicateFactory
) -> DataFrame:
    """Cluster each cell and assign every member a ``leader``. Singletons are returned only for ``split`` groups."""
    passthrough = assignments.select(
        "group", "id", "size", "rank", "pivot", "anchored", "split"
    )

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, cell_ids in _rebatch_by_cell(batches):
            anchored = np.asarray(rows["anchored"])
            ids = np.asarray(rows["id"])
            roots = _grow_clusters(
                cell_ids,
                anchored,
                make_predicate(*flatten_list_array(rows["values"]), cell_ids),
            )
            clustered = np.bincount(roots)[roots] > 1
            leaders = np.where(anchored[roots], np.asarray(rows["pivot"]), ids[roots])
            result = rows.drop_columns(["cell", "values"])
            result = result.append_column("leader", pa.array(leaders)).append_column(
                "clustered", pa.array(clustered)
            )
            yield result.filter(clustered | np.asarray(rows["split"]))

    with_values = assignments.join(contents, "id").select(
        *passthrough.columns, "cell", "values"
    )
    ordered = with_values.repartition("group", "cell").sortWithinPartitions(
        "group", "cell", "rank", "id"
    )
    return ordered.mapInArrow(
        cluster_partition,
        f"{passthrough.schema.toNullable().toDDL()}, leader long, clustered boolean",
    )


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows to a bounded size without splitting cells, yielding each batch with its local cell IDs."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        bounds = np.union1d(
            run_bounds(np.asarray(rows["group"])), run_bounds(np.asarray(rows["cell"]))
        )
        value_offsets = np.asarray(rows["values"].offsets)[bounds[:-2]]
        for start, end in pairwise(run_bounds(value_offsets // CHUNK_VALUES)):
            yield rows[bounds[start] : bounds[end]], row_indices(
                bounds[start : end + 1]
            )
        remainder = rows[bounds[-2] :]
    if remainder is not None:
        yield remainder, np.zeros(len(remainder), np.int64)


def _grow_clusters(
    cell_ids: np.ndarray, anchored: np.ndarray, is_similar: Callable
) -> np.ndarray:
    """Return the index of each row's traversal root. Anchored rows are already known to share a cluster.

    Each iteration pops one pending row per cell, preferring a visited one, and compares it with that cell's
    unvisited rows.
    """
    roots = np.arange(len(cell_ids))
    visited = anchored.copy()
    pending = np.arange(len(cell_ids))
    while len(pending):
        bounds = run_bounds(cell_ids[pending])
        priority = np.where(visited[pending], 0, len(pending)) + np.arange(len(pending))
        selected = np.minimum.reduceat(priority, bounds[:-1]) % len(pending)
        visited[pending[selected]] = True
        unvisited = ~visited[pending]
        left = np.repeat(pending[selected], np.diff(bounds))[unvisited]
        right = pending[unvisited]
        if not len(right):
            break
        is_match = is_similar(left, right)
        roots[right[is_match]], visited[right[is_match]] = roots[left[is_match]], True
        still_pending = np.repeat(
            np.logical_or.reduceat(~visited[pending], bounds[:-1]), np.diff(bounds)
        )
        still_pending[selected] = False
        pending = pending[still_pending]
    return roots
