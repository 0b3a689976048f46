"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Plain label propagation lets a hub's label dominate the graph. Modularity penalizes community size, so a vertex
only joins a community to which it has more edges than expected by chance.

Vertices are partitioned into blocks with a bounded number of edges. In each sweep, a block sends its vertices'
communities to their neighbours as candidates, batched into one row per destination block. Hubs are replicated to every
block: their edges are partitioned by the other endpoint, and their incoming candidates by community.
"""

import math
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from askmill.operators.graph import flatten_levels, merge_vertices
from askmill.operators.skew import find_hot_keys, salted_join
from askmill.session import get_shuffle_partitions
from askmill.sources.scratch import Checkpoint

_VERTEX_SKIP_MODULUS = 5
_MIN_EDGES_PER_TASK = 400_000
_EDGES_PER_BLOCK = 500_000
# Assign several blocks to each task to limit skew from uneven hash partitioning.
_BLOCKS_PER_TASK = 4
_ALL_BLOCKS = -1
_EDGE_DTYPE = np.dtype(
    [("source", "i8"), ("target", "i8"), ("weight", "f8"), ("home", "i8")]
)
_CANDIDATE_DTYPE = np.dtype(
    [("vertex", "i8"), ("group", "i8"), ("volume", "f8"), ("weight", "f8")]
)
_PACKED_BLOCK_SCHEMA = "block long, records binary"
_CANDIDATE_MOVES_SCHEMA = "vertex long, strength double, current long, gain double, stays boolean, group long, volume double, fit double"


def find_communities(edges: DataFrame, tolerance: float) -> DataFrame:
    """Return ``vertex, group`` community assignments for a materialized graph with integer vertex ids.

    ``edges`` has one ``source, target, weight`` row per edge and direction.

    Vertices move between communities, and the communities then become the vertices of the next level, where they
    can merge. Both phases repeat while modularity improves by more than ``tolerance``. A final refinement pass moves
    individual vertices again, correcting assignments made while the communities were still small.
    """
    total_weight = edges.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return edges.selectExpr("source AS vertex", "source AS group").distinct()

    def compute_strengths(graph: DataFrame) -> DataFrame:
        return graph.groupBy(col("source").alias("vertex")).agg(
            F.sum("weight").alias("strength")
        )

    def run_sweeps(
        graph: DataFrame, initial_state: DataFrame, first_sweep: int
    ) -> tuple[Checkpoint, float]:
        """Return the best assignment found and its modularity gain. Each sweep scores its input assignment."""
        with _Blocks(graph.filter("source != target")) as blocks, Checkpoint(
            initial_state
        ) as state:
            best, scores = None, []
            for sweep in count(first_sweep):
                updated = Checkpoint(
                    _reassign_vertices(blocks, state, total_weight, sweep)
                )
                scores.append(updated.frame.agg(F.sum("fit")).first()[0] / total_weight)
                best, obsolete = (
                    (updated, best) if scores[-1] == max(scores) else (best, updated)
                )
                if obsolete:
                    obsolete.discard()
                if len(scores) > 1 and scores[-1] - scores[-2] <= tolerance:
                    best.advance(
                        best.frame.select("vertex", col("current").alias("group"))
                    )
                    return best, max(scores) - scores[0]
                state = updated.frame.select("vertex", "strength", "group")

    graph, levels = edges, []
    while True:
        level, gain = run_sweeps(
            graph,
            compute_strengths(graph).withColumn("group", col("vertex")),
            first_sweep=0,
        )
        levels.append(level)
        if gain <= tolerance:
            return run_sweeps(
                edges,
                compute_strengths(edges).join(flatten_levels(levels), "vertex"),
                first_sweep=1,
            )[0].frame
        merged = merge_vertices(graph, level.frame, find_hot_keys(graph, "source"))
        graph = Checkpoint(
            merged.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
        ).frame


class _Blocks:
    """Edge blocks that are packed and partitioned once, then reused across sweeps."""

    def __init__(self, edges: DataFrame):
        num_edges = edges.count()
        self._tasks = min(
            get_shuffle_partitions(edges.sparkSession),
            1 + num_edges // _MIN_EDGES_PER_TASK,
        )
        self._count = max(
            _BLOCKS_PER_TASK * self._tasks, math.ceil(num_edges / _EDGES_PER_BLOCK)
        )
        self.hubs = find_hot_keys(edges, "source")
        # The edge list is symmetric, so reversing every edge yields the same graph.
        reversed_edges = edges.select(
            "target", "source", "weight", self._home(lit(_ALL_BLOCKS))
        ).toDF(*_EDGE_DTYPE.names)
        block_edges = reversed_edges.withColumn(
            "block", self._home(self._block_of("target"))
        )
        self._edges = self._by_block(
            block_edges.groupBy("block").applyInArrow(_pack_edges, _PACKED_BLOCK_SCHEMA)
        )

    def best_options(self, members: DataFrame, total_weight: float) -> DataFrame:
        """Return the best community for each ``vertex, strength, group, volume`` row. Hubs get one result per block."""
        hub_blocks = when(self.hubs.is_hot, sequence(lit(0), lit(self._count - 1)))
        block_members = members.withColumnRenamed("vertex", "source").select(
            explode(hub_blocks.otherwise(array(self._block_of("source")))).alias(
                "block"
            ),
            self.hubs.is_hot.alias("is_hub"),
            *(col(name).cast("long") for name in ("source", "group")),
            *(col(name).cast("double") for name in ("strength", "volume")),
        )
        block_members, num_blocks = self._by_block(block_members), self._count

        def cogroup_with_members(packed: DataFrame):
            return packed.groupBy("block").cogroup(
                block_members.toDF(*block_members.columns).groupBy("block")
            )

        messages = cogroup_with_members(self._edges).applyInArrow(
            partial(_build_community_messages, blocks=num_blocks), _PACKED_BLOCK_SCHEMA
        )
        select_best = partial(
            _select_best_communities,
            blocks=num_blocks,
            total_weight=float(total_weight),
        )
        return cogroup_with_members(self._by_block(messages)).applyInArrow(
            select_best, _CANDIDATE_MOVES_SCHEMA
        )

    def _block_of(self, vertex_col: str) -> Column:
        return pmod(xxhash64(col(vertex_col).cast("long")), lit(self._count))

    def _home(self, hub_block: Column) -> Column:
        return when(self.hubs.is_hot, hub_block).otherwise(self._block_of("source"))

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._tasks, "block").sortWithinPartitions("block")

    def __enter__(self) -> "_Blocks":
        self._edges.persist()
        return self

    def __exit__(self, *_) -> None:
        self._edges.unpersist()


def _reassign_vertices(
    blocks: _Blocks, state: DataFrame, total_weight: float, sweep: int
) -> DataFrame:
    """Move vertices to the neighbouring community with the highest modularity gain.

    Moving all vertices at once would make neighbours oscillate, so each sweep skips a different subset. In sweep 0,
    when all communities are singletons, a vertex only joins one of higher strength. ``fit`` is the vertex's
    contribution to modularity in ``current``, its community before the move.
    """
    volumes = state.groupBy("group").agg(F.sum("strength").alias("volume"))
    candidates = blocks.best_options(
        salted_join(state, volumes, find_hot_keys(state, "group")), total_weight
    )
    id_type = state.schema["vertex"].dataType
    candidates = candidates.withColumns(
        {name: col(name).cast(id_type) for name in ("vertex", "current", "group")}
    )
    vertex_cols = ["vertex", "strength", "current"]
    best = candidates.select(
        *vertex_cols, struct("gain", "stays", "group", "volume").alias("best"), "fit"
    )
    if blocks.hubs:
        best = best.groupBy(vertex_cols).agg(
            F.max("best").alias("best"), F.sum("fit").alias("fit")
        )

    can_move = pmod(xxhash64("vertex", lit(sweep)), lit(_VERTEX_SKIP_MODULUS)) != 0
    if sweep == 0:
        can_move &= struct("best.volume", "best.group") > struct("strength", "vertex")
    new_group = when(can_move, col("best.group")).otherwise(col("current"))
    return best.select("vertex", "strength", new_group.alias("group"), "current", "fit")


def _pack_edges(edges: pa.Table) -> pa.Table:
    edges = edges.sort_by("source")
    records = np.rec.fromarrays(
        [np.asarray(edges[name]) for name in _EDGE_DTYPE.names], _EDGE_DTYPE
    )
    chunks = np.array_split(records, math.ceil(records.nbytes / (1 << 18)))
    return pa.table(
        {
            "block": edges["block"][: len(chunks)],
            "records": [chunk.tobytes() for chunk in chunks],
        }
    )


def _build_community_messages(
    packed: pa.Table, members: pa.Table, *, blocks: int
) -> pa.Table:
    """Build messages carrying each edge's source community to its target, packed into one row per destination block."""
    edges, members = _unpack_records(packed, _EDGE_DTYPE), members.sort_by("source")
    source_idx = np.searchsorted(np.asarray(members["source"]), edges["source"])
    groups, volumes = (
        np.asarray(members[name])[source_idx] for name in ("group", "volume")
    )
    dest_blocks = np.where(
        edges["home"] == _ALL_BLOCKS, _hash_to_blocks(groups, blocks), edges["home"]
    )
    order = np.argsort(dest_blocks.astype(np.min_scalar_type(blocks)), kind="stable")
    messages = np.rec.fromarrays(
        [
            column[order]
            for column in (edges["target"], groups, volumes, edges["weight"])
        ],
        _CANDIDATE_DTYPE,
    )
    run_starts = _find_run_starts(dest_blocks[order])
    payload = messages.tobytes()
    records = [
        payload[start:end]
        for start, end in pairwise(
            [*(run_starts * _CANDIDATE_DTYPE.itemsize), len(payload)]
        )
    ]
    return pa.table(
        {
            "block": dest_blocks[order[run_starts]],
            "records": pa.array(records, pa.binary()),
        }
    )


def _select_best_communities(
    packed: pa.Table, members: pa.Table, *, blocks: int, total_weight: float
) -> pa.Table:
    """Select each vertex's highest-gain community. Ties go to its current community, then to the highest group id."""
    members = members.sort_by("source")
    member_cols = ("source", "strength", "group", "volume", "is_hub", "block")
    vertices, strengths, current, volumes, is_hub, block = (
        np.asarray(members[name]) for name in member_cols
    )
    current_candidates = np.rec.fromarrays(
        [vertices, current, volumes, np.zeros(len(vertices))], _CANDIDATE_DTYPE
    )
    current_candidates, messages = current_candidates[
        ~is_hub | (_hash_to_blocks(current, blocks) == block)
    ], _unpack_records(packed, _CANDIDATE_DTYPE)
    vertex, group, volume, weight = (
        np.concatenate((messages[name], current_candidates[name]))
        for name in _CANDIDATE_DTYPE.names
    )

    vertex_idx = np.asarray(pc.index_in(vertex, pa.array(vertices)), np.int64)
    candidate_key = vertex_idx * len(group) + np.unique(group, return_inverse=True)[1]
    order = np.argsort(candidate_key)
    run_starts = _find_run_starts(candidate_key[order])
    weight = np.add.reduceat(weight[order], run_starts)
    vertex_idx, group, volume = (
        column[order[run_starts]] for column in (vertex_idx, group, volume)
    )

    is_current = group == current[vertex_idx]
    strength = strengths[vertex_idx]
    gain = weight - strength * ((volume - is_current * strength) / total_weight)
    run_starts = _find_run_starts(vertex_idx)
    is_max_gain = gain == np.repeat(
        np.maximum.reduceat(gain, run_starts), np.diff(run_starts, append=len(gain))
    )
    priority = np.where(is_max_gain, np.arange(len(gain)) + is_current * len(gain), -1)
    best_idx = np.maximum.reduceat(priority, run_starts) % len(gain)
    return pa.table(
        {
            "vertex": vertices[vertex_idx[best_idx]],
            "strength": strength[best_idx],
            "current": current[vertex_idx[best_idx]],
            "gain": gain[best_idx],
            "stays": is_current[best_idx],
            "group": group[best_idx],
            "volume": volume[best_idx],
            "fit": np.add.reduceat(gain * is_current, run_starts),
        }
    )


def _unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packed["records"].to_pylist()), dtype)


def _hash_to_blocks(groups: np.ndarray, blocks: int) -> np.ndarray:
    """Map each group to a block using a multiplicative hash."""
    return (
        groups.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    ).view(np.int64) % blocks


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))
