"""Compare one community detection sweep with a per-vertex reference computation."""

import random
from collections import Counter
from itertools import combinations

import pytest

from askmill.operators import communities
from askmill.sources.scratch import Checkpoint
from tests.support import session_settings


def count_shuffled_rows(node):
    node_rows = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return node_rows + sum(
        count_shuffled_rows(node.children().apply(n))
        for n in range(node.children().size())
    )


@pytest.mark.usefixtures("as_if_large")
def test_sweep_finds_best_moves_without_shuffling_every_edge(spark):
    rng = random.Random(0)
    adjacency = {vertex: {} for vertex in range(-50, 150)}
    for source, target in combinations(adjacency, 2):
        if source < -48 or rng.random() < 0.15:
            adjacency[source][target] = adjacency[target][source] = rng.choice(
                [1, 1, 2]
            )
    groups = {vertex: vertex % 70 - 30 for vertex in adjacency}
    strengths = {vertex: sum(weights.values()) for vertex, weights in adjacency.items()}
    volumes = Counter()
    for vertex, strength in strengths.items():
        volumes[groups[vertex]] += strength
    edges = [
        (vertex, *edge) for vertex in adjacency for edge in adjacency[vertex].items()
    ]
    graph = Checkpoint(
        spark.createDataFrame(edges, "source int, target int, weight long")
    ).frame
    state = spark.createDataFrame(
        [(v, strengths[v], groups[v]) for v in adjacency],
        "vertex int, strength long, group int",
    )

    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with session_settings(spark, settings), communities._Blocks(graph) as blocks:
        moves = communities._reassign_vertices(
            blocks, Checkpoint(state.coalesce(1)).frame, volumes.total(), sweep=1
        )
        moves = moves.selectExpr(
            "vertex", "group", "fit", "pmod(xxhash64(vertex, 1), 5) = 0 AS rests"
        )
        actual = moves.collect()
    assert blocks.hubs and sorted(row.vertex for row in actual) == list(adjacency)
    assert (
        count_shuffled_rows(moves._jdf.queryExecution().executedPlan()) < len(edges) / 4
    )
    for vertex, assigned, fit, is_skipped in actual:
        current, group_weights = groups[vertex], Counter({groups[vertex]: 0})
        for target, weight in adjacency[vertex].items():
            group_weights[groups[target]] += weight
        other_volumes = volumes - Counter({current: strengths[vertex]})
        gains = {
            g: group_weights[g]
            - strengths[vertex] * (other_volumes[g] / volumes.total())
            for g in group_weights
        }
        assert fit == gains[current]
        assert assigned == (
            current
            if is_skipped
            else max(gains, key=lambda g: (gains[g], g == current, g))
        )
