"""Iterative graph algorithms on a ``source, target`` edge list.

Each iteration's state is checkpointed to shared storage, so a lost executor costs at most one iteration and
query plans stay short. Messages to the same vertex are aggregated before the shuffle, and a hub's outgoing
edges are salted across many tasks.
"""

from collections import Counter
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from askmill.operators.skew import SALT_COLUMN, HotKeys, find_hot_keys, salted_join
from askmill.session import get_shuffle_partitions
from askmill.sources.scratch import Checkpoint

# Smaller partitions do not justify the overhead of a separate task in every iteration.
_MIN_EDGES_PER_TASK = 20_000


class Adjacency:
    """Materialized edges, partitioned and sorted once so that iterations shuffle only vertex messages.

    ``vertex_attrs`` holds static columns for each ``vertex``, which are joined to its outgoing edges.
    """

    def __init__(self, edges: DataFrame, vertex_attrs: DataFrame | None = None):
        self.hubs = find_hot_keys(edges, "source")
        self._key = ["source", SALT_COLUMN] if self.hubs else ["source"]
        self._edges = self.hubs.spread(edges) if self.hubs else edges
        if vertex_attrs is not None:
            self._edges = self.send(vertex_attrs)
        num_partitions = min(
            get_shuffle_partitions(edges.sparkSession),
            2 + edges.count() // _MIN_EDGES_PER_TASK,
        )
        self._edges = self._edges.repartition(
            num_partitions, *self._key
        ).sortWithinPartitions(*self._key)

    def send(self, messages: DataFrame) -> DataFrame:
        """Join each row of ``messages`` to the outgoing edges of its ``vertex``.

        Messages are shuffled to the edge partitions. A broadcast join would collect all of them in every iteration.
        """
        messages = messages.withColumnRenamed("vertex", "source")
        return self._edges.join(
            (self.hubs.replicate(messages) if self.hubs else messages).hint("merge"),
            self._key,
        )

    def __enter__(self) -> "Adjacency":
        self._edges.persist()
        return self

    def __exit__(self, *_) -> None:
        self._edges.unpersist()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the undirected graph, with each distinct edge once in each direction."""
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(
        inline(array(struct("source", "target"), reversed_edge))
    ).distinct()


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return ``vertex, rank, incoming`` after a fixed number of PageRank iterations on distinct directed edges.

    In each iteration, a ``damping`` fraction of a vertex's rank propagates along its outgoing edges. The remainder,
    including the entire rank of dangling vertices, is redistributed uniformly to all vertices (teleportation).

    Teleported mass propagates exactly like the initial uniform distribution. The loop therefore tracks only that one
    random walk and needs no global sum, and the ranks are a weighted sum of the walk's steps.
    """
    with Checkpoint(edges) as edges:
        endpoints = edges.select(
            posexplode(array("source", "target")).alias("is_target", "vertex")
        )
        degrees = Checkpoint(
            endpoints.groupBy("vertex").agg(
                F.sum(1 - col("is_target")).alias("outgoing"),
                F.sum("is_target").alias("incoming"),
            )
        ).frame
        transition_weights = degrees.filter("outgoing > 0").select(
            col("vertex").alias("source"), (damping / col("outgoing")).alias("share")
        )
        steps = [degrees.select("vertex", lit(1.0).alias("mass"), "incoming")]
        with Adjacency(edges, transition_weights) as adjacency:
            for _ in range(iterations):
                messages = adjacency.send(steps[-1]).groupBy(
                    col("target").alias("vertex")
                )
                steps.append(
                    Checkpoint(
                        messages.agg(F.sum(col("mass") * col("share")).alias("mass"))
                    ).frame
                )

    indexed_steps = (
        step.withColumn("step", lit(step_idx)) for step_idx, step in enumerate(steps)
    )
    walk = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), indexed_steps
    )
    mass_by_step = Counter(dict(walk.groupBy("step").sum("mass").collect()))
    # Entry i is the mass teleported to each vertex i iterations ago, chosen to restore the total rank to 1.
    teleport_mass: list[float] = []
    for _ in steps:
        propagated_mass = sum(
            mass * mass_by_step[lag] for lag, mass in enumerate(teleport_mass, start=1)
        )
        teleport_mass.insert(0, (1 - propagated_mass) / max(mass_by_step[0], 1))
    rank = F.sum(col("mass") * lit(teleport_mass)[col("step")])
    return walk.groupBy("vertex").agg(
        rank.alias("rank"), F.max("incoming").alias("incoming")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``vertex, group`` for the output of :func:`symmetrize_edges`; ``group`` is a vertex of the component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each vertex is labeled with the lowest-hash vertex
    within two hops, which contracts a hub and all its neighbours at once, and the labels become the vertices of a
    smaller graph. The expected number of levels is logarithmic in the number of vertices, regardless of the
    graph's diameter.
    """
    return flatten_levels(_build_contraction_levels(edges))


def partition_components(edges: DataFrame, max_size: int) -> DataFrame:
    """Split connected components into subgraphs of at most ``max_size`` vertices, returning ``vertex, piece``.

    ``piece`` is a hash of the vertex's component, or of its largest contracted group within the size limit.
    """
    levels = _build_contraction_levels(edges)
    subgraphs = Checkpoint(
        levels[0].frame.selectExpr(
            "vertex", "vertex AS name", "xxhash64(vertex) AS piece"
        )
    )
    for level_idx, level in enumerate(levels):
        parent_groups = level.frame.select(col("vertex").alias("name"), "group")
        with_groups = salted_join(
            subgraphs.frame, parent_groups, find_hot_keys(subgraphs.frame, "name")
        )
        with_sizes = salted_join(
            with_groups,
            with_groups.groupBy("group").count(),
            find_hot_keys(with_groups, "group"),
        )
        subgraph_id = when(
            col("count") <= max_size, xxhash64("group", lit(level_idx))
        ).otherwise(col("piece"))
        subgraphs.advance(
            with_sizes.select(
                "vertex", col("group").alias("name"), subgraph_id.alias("piece")
            )
        )
        level.discard()
    return subgraphs.frame.select("vertex", "piece")


def _build_contraction_levels(edges: DataFrame) -> list[Checkpoint]:
    graph = Checkpoint(edges)
    levels: list[Checkpoint] = []

    def propagate_labels(labeled_edges: DataFrame) -> DataFrame:
        """Send each edge's ``group`` to both endpoints and keep the lowest-hash label per vertex."""
        messages = labeled_edges.select(
            explode(array("source", "target")).alias("vertex"), "group"
        )
        return messages.groupBy("vertex").agg(
            min_by("group", xxhash64("group", lit(len(levels)))).alias("group")
        )

    while not levels or not graph.frame.isEmpty():
        hubs = find_hot_keys(graph.frame, "source")
        one_hop_labels = propagate_labels(
            graph.frame.withColumn("group", col("source"))
        ).toDF("source", "group")
        levels.append(
            Checkpoint(propagate_labels(salted_join(graph.frame, one_hop_labels, hubs)))
        )
        graph.advance(
            merge_vertices(graph.frame, levels[-1].frame, hubs)
            .filter("source != target")
            .distinct()
        )
    graph.discard()
    return levels


def merge_vertices(edges: DataFrame, groups: DataFrame, hubs: HotKeys) -> DataFrame:
    """Relabel both endpoints of each edge in an undirected graph from ``vertex`` to ``group``."""
    labels = groups.select(col("vertex").alias("source"), "group")
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    # Each pass relabels the source and reverses the edge, so two passes relabel both endpoints.
    for _ in range(2):
        edges = (
            salted_join(edges, labels, hubs)
            .select("target", "group", *other_cols)
            .toDF("source", "target", *other_cols)
        )
    return edges


def flatten_levels(levels: list[Checkpoint]) -> DataFrame:
    """Map each first-level vertex to its final group, where each level's groups are the next level's vertices.

    Levels are processed from last to first, so that the large first level is joined only once.
    """
    parent_level = levels[-1]
    for level in reversed(levels[:-1]):
        parent_groups = parent_level.frame.select("vertex", "group").toDF(
            "group", "upper"
        )
        joined = salted_join(
            level.frame, parent_groups, find_hot_keys(level.frame, "group"), "left"
        )
        level.advance(
            joined.select("vertex", coalesce("upper", "group").alias("group"))
        )
        parent_level.discard()
        parent_level = level
    return parent_level.frame.select("vertex", "group")


def relabel_groups(groups: DataFrame) -> DataFrame:
    """Relabel each ``group`` with its minimum ``vertex`` id, and add its ``size``."""
    group_stats = groups.groupBy("group").agg(
        F.min("vertex").alias("lowest"), count("*").alias("size")
    )
    joined = salted_join(groups, group_stats, find_hot_keys(groups, "group"))
    return joined.select("vertex", col("lowest").alias("group"), "size")
