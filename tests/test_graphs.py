"""Test graph algorithms on difficult topologies: long paths, cycles, removal cascades and hubs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from askmill import Forum
from askmill.jobs.network import user_communities, user_core_members
from askmill.operators import core
from askmill.operators.communities import find_communities
from askmill.operators.graph import (
    Adjacency,
    symmetrize_edges,
    connected_components,
    relabel_groups,
    page_rank,
)
from askmill.operators.pointers import resolve_pointer_chains
from askmill.plans.network import help_links
from askmill.sources.scratch import Checkpoint
from tests.support import (
    make_answer,
    assert_matches_definition,
    assert_rows,
    get_physical_plan,
    make_question,
    collect_rows,
    write_forum,
)


def make_edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "source int, target int").coalesce(2)


def test_connected_components_on_long_paths(spark):
    paths = [(vertex, vertex + 1) for vertex in range(199) if vertex != 149]
    components = relabel_groups(
        connected_components(symmetrize_edges(make_edges_df(spark, paths)))
    )
    assert_rows(
        components,
        [
            (vertex, 0, 150) if vertex < 150 else (vertex, 150, 50)
            for vertex in range(200)
        ],
    )


def test_k_core_peeling_cascades_along_tail(spark):
    triangle_with_tail = [(0, 1), (1, 2), (2, 0), (2, 3), (3, 4), (4, 5), (5, 6)]
    members = core.k_core(symmetrize_edges(make_edges_df(spark, triangle_with_tail)), 2)
    assert_rows(members, [(0, 2, 2), (1, 2, 2), (2, 2, 3)])


@pytest.mark.usefixtures("as_if_large")
def test_k_core_long_cascade_with_random_ids_propagates_within_and_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(core, "_VERTICES_PER_PIECE", 2500)
    ids = [0, *random.Random(0).sample(range(1, 2**31), 3000)]
    band = [pair for step in (1, 2, 3) for pair in zip(ids, ids[step:])]
    clique = list(combinations(range(-5, 1), 2))
    members = core.k_core(symmetrize_edges(make_edges_df(spark, band + clique)), 5)
    assert members.dtypes[0] == ("vertex", "int")
    assert_rows(members, [(vertex, 5, 5) for vertex in range(-5, 0)] + [(0, 5, 8)])


def test_cascading_removal_preserves_core_vertices(spark, sample, monkeypatch):
    monkeypatch.setattr(core, "_WAVES_PER_PHASE", 1)
    assert (
        assert_matches_definition(
            user_core_members(spark, sample), "user_core_members", sample
        )
        > 0
    )


def test_page_rank_redistributes_dangling_vertex_rank(spark):
    ranks = page_rank(make_edges_df(spark, [(1, 2)]), iterations=2, damping=0.5)
    assert_rows(ranks, [(1, 0.40625, 0), (2, 0.59375, 1)])


def test_vertex_values_join_to_edges_without_broadcast(spark):
    edges = Checkpoint(make_edges_df(spark, [(1, 2), (1, 3), (2, 3)])).frame
    values = Checkpoint(
        spark.createDataFrame([(1, 0.5), (2, 0.25)], "vertex int, mass double")
    ).frame
    with Adjacency(edges) as adjacency:
        messages = adjacency.send(values)
        assert sorted(messages.collect()) == [(1, 2, 0.5), (1, 3, 0.5), (2, 3, 0.25)]
        assert "Broadcast" not in get_physical_plan(messages)


def test_resolve_pointer_chains_handles_long_chains_and_cycles(spark):
    chain = [(node, node + 1) for node in range(300)]
    cycles = [(1000, 1000), (2000, 2001), (2001, 2002), (2002, 2001)]
    expected = [(*pair, 300, 300 - pair[0]) for pair in chain] + [
        (*pair, None, None) for pair in cycles
    ]
    assert_rows(resolve_pointer_chains(make_edges_df(spark, chain + cycles)), expected)


@pytest.mark.usefixtures("as_if_large")
def test_detects_planted_communities_despite_hub(spark, tmp_path):
    rng = random.Random(1)
    clusters = [range(start, start + 15) for start in (100, 200, 300, 400)]
    edges = [
        pair
        for cluster in clusters
        for pair in combinations(cluster, 2)
        if rng.random() < 0.7
    ]
    edges += [(user, 999) for cluster in clusters for user in cluster]
    dirty_questions = [
        make_question(None, "100"),
        make_question(-1, "NA"),
        make_question(-2, "200"),
        make_question(-2, "200"),
    ]
    dirty_answers = [
        make_answer(1, None, "300"),
        make_answer(2, -1, "300"),
        make_answer(3, -2, " 200 "),
        make_answer(None, 0, None),
    ]
    folder = write_forum(
        tmp_path,
        questions=[
            make_question(post_id, str(asker))
            for post_id, (asker, _) in enumerate(edges)
        ]
        + dirty_questions,
        answers=[
            make_answer(post_id, post_id, str(answerer))
            for post_id, (_, answerer) in enumerate(edges)
        ]
        + dirty_answers,
    )
    actual = {
        user: rest for user, *rest in collect_rows(user_communities(spark, folder))
    }
    assert [{actual[user][0] for user in cluster} for cluster in clusters] == [
        {100},
        {200},
        {300},
        {400},
    ]
    assert actual[999][1:] == [16, 60, 0.25]


def modularity(edge_weights, community):
    volumes, internal_weight = Counter(), 0
    for (user, neighbour), weight in edge_weights.items():
        volumes[community[user]] += weight
        internal_weight += weight * (community[user] == community[neighbour])
    return internal_weight / volumes.total() - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )


def sequential_louvain(edge_weights):
    """Return each vertex's community, moving one vertex at a time until no move or merge improves modularity."""
    adjacency = defaultdict(Counter)
    for (vertex, neighbour), weight in edge_weights.items():
        adjacency[vertex][neighbour] = weight
    community = {vertex: vertex for vertex in adjacency}
    volumes = Counter(
        {vertex: weights.total() for vertex, weights in adjacency.items()}
    )
    total, previous = volumes.total(), None
    while community != previous:
        previous = dict(community)
        for vertex, weights in adjacency.items():
            strength, group_weights = weights.total(), Counter({community[vertex]: 0})
            for neighbour, weight in weights.items():
                group_weights[community[neighbour]] += weight * (neighbour != vertex)
            volumes[community[vertex]] -= strength
            community[vertex] = max(
                group_weights,
                key=lambda g: group_weights[g] * total - strength * volumes[g],
            )
            volumes[community[vertex]] += strength
    if len(set(community.values())) == len(community):
        return community
    merged_weights = Counter()
    for (vertex, neighbour), weight in edge_weights.items():
        merged_weights[community[vertex], community[neighbour]] += weight
    parent_community = sequential_louvain(merged_weights)
    return {vertex: parent_community[group] for vertex, group in community.items()}


def test_large_sparse_communities_merge_until_convergence(spark):
    rng, edge_weights = random.Random(0), Counter()
    for user in (user for user in range(8000) for _ in range(4)):
        neighbour = (
            rng.randrange(user % 4, 8000, 4)
            if rng.random() < 0.97
            else rng.randrange(8000)
        )
        if neighbour != user:
            edge_weights.update([(user, neighbour), (neighbour, user)])
    edges = spark.createDataFrame(
        [(*edge, n) for edge, n in edge_weights.items()],
        "source int, target int, weight long",
    )
    actual = dict(
        collect_rows(
            find_communities(Checkpoint(edges.coalesce(2)).frame, tolerance=0.003)
        )
    )
    assert modularity(edge_weights, actual) > 0.95 * modularity(
        edge_weights, {user: user % 4 for user in range(8000)}
    )


def test_sample_modularity_is_close_to_sequential_louvain(spark, sample):
    forum = Forum(spark, sample)
    edge_weights = Counter()
    for asker, answerer, question_count in sorted(
        collect_rows(help_links(forum.questions(), forum.answers()))
    ):
        edge_weights.update(
            {(asker, answerer): question_count, (answerer, asker): question_count}
        )
    actual = collect_rows(
        user_communities(spark, sample).select("user_id", "community_id")
    )
    assert sorted(user for user, _ in actual) == sorted(
        {user for user, _ in edge_weights}
    )
    assert modularity(edge_weights, dict(actual)) > 0.93 * modularity(
        edge_weights, sequential_louvain(edge_weights)
    )
