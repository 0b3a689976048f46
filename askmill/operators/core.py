"""The k-core of a graph: its largest subgraph in which every vertex has at least k neighbours."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, lit, pmod

from askmill.operators.graph import Adjacency, partition_components, merge_vertices
from askmill.operators.skew import find_hot_keys
from askmill.session import get_shuffle_partitions
from askmill.sources.scratch import Checkpoint

# Most graphs converge in fewer peeling waves. The rest have long removal cascades that are worth propagating locally.
_WAVES_PER_PHASE = 10
_VERTICES_PER_PIECE = 200_000


def k_core(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return ``vertex, core_degree, degree`` for the k-core. Requires integer vertex ids and symmetric edges.

    Each peeling iteration (wave) removes the vertices below ``min_degree`` and decrements their neighbours' degrees,
    until none is below the threshold. The edges of removed vertices are dropped after each phase of waves. From the
    second phase on, every wave first propagates removals locally within connected subgraphs.
    """
    graph = Checkpoint(edges)
    degrees = graph.frame.groupBy(col("source").alias("vertex")).agg(
        count("*").alias("core_degree")
    )
    state = Checkpoint(degrees.withColumn("degree", col("core_degree")))
    below_min_degree = col("core_degree") < min_degree
    subgraphs = None
    while True:
        with Adjacency(graph.frame) as adjacency:
            for _ in range(_WAVES_PER_PHASE):
                if state.frame.where(below_min_degree).isEmpty():
                    return state.frame
                if subgraphs is not None:
                    state.advance(
                        _propagate_removals(subgraphs, state.frame, min_degree)
                    )
                state.advance(
                    adjacency.send(state.frame.where(below_min_degree).select("vertex"))
                    .select(col("target").alias("vertex"), lit(-1).alias("core_degree"))
                    .unionByName(
                        state.frame.where(~below_min_degree), allowMissingColumns=True
                    )
                    .groupBy("vertex")
                    .agg(
                        F.sum("core_degree").alias("core_degree"),
                        F.max("degree").alias("degree"),
                    )
                    .where(col("degree").isNotNull())
                )
        graph.advance(_filter_edges_by_vertices(graph.frame, state.frame))
        subgraphs = _partition_adjacency_lists(
            _filter_edges_by_vertices(
                graph.frame, state.frame.where(col("core_degree") <= 2 * min_degree)
            )
        )


def _filter_edges_by_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in ``vertices``."""
    return merge_vertices(
        edges,
        vertices.withColumn("group", col("vertex")),
        find_hot_keys(edges, "source"),
    )


def _partition_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return ``vertex, neighbours, task`` for a low-degree graph, co-locating connected subgraphs of bounded size."""
    with Checkpoint(edges) as edges:
        subgraphs = partition_components(edges, _VERTICES_PER_PIECE)
        num_tasks = (
            get_shuffle_partitions(edges.sparkSession)
            + subgraphs.count() // _VERTICES_PER_PIECE
        )
        adjacency = edges.groupBy(col("source").alias("vertex")).agg(
            collect_list("target").alias("neighbours")
        )
        task_assignments = subgraphs.select(
            "vertex", pmod("piece", lit(num_tasks)).alias("task")
        )
        return Checkpoint(adjacency.join(task_assignments, "vertex")).frame


def _propagate_removals(
    subgraphs: DataFrame, state: DataFrame, min_degree: int
) -> DataFrame:
    """Set ``core_degree`` to 0 for vertices that are guaranteed to be removed in a later wave.

    A chain of cascading removals would otherwise take one wave per vertex. Each task peels its own vertices locally,
    assuming that all others remain, so it never removes a core vertex. Later waves handle the remaining removals.
    """

    def peel_partition(pdf: pd.DataFrame) -> pd.DataFrame:
        degree = dict(zip(pdf.vertex, pdf.core_degree))
        neighbours = dict(zip(pdf.vertex, pdf.neighbours))
        to_remove = [vertex for vertex in degree if degree[vertex] < min_degree]
        # The list is a work queue and intentionally grows during iteration.
        for vertex in to_remove:
            for neighbour in filter(degree.__contains__, neighbours[vertex]):
                degree[neighbour] -= 1
                if degree[neighbour] == min_degree - 1:
                    to_remove.append(neighbour)
        return pd.DataFrame({"vertex": to_remove, "left": 0})

    removals = (
        subgraphs.join(state, "vertex")
        .groupBy("task")
        .applyInPandas(peel_partition, "vertex bigint, left bigint")
    )
    joined = state.join(removals, "vertex", "left")
    return joined.withColumn("core_degree", coalesce("left", "core_degree")).drop(
        "left"
    )
