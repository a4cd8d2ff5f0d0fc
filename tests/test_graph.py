"""Test connected components and shortest paths against a reference breadth-first search."""

import random
from itertools import pairwise

import pytest

from tests.compare import assert_rows_equal
from tests.helpers import make_df
from viewlake.operators import graph
from viewlake.operators.graph import connected_components, shortest_path_lengths


def reference_bfs(start, edges):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in {
            b if a == node else a for a, b in edges if node in (a, b)
        } - set(distances):
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def reference_components(edges):
    components = {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in components:
            components |= dict.fromkeys(reference_bfs(node, edges), node)
    return components.items()


@pytest.mark.parametrize("task_links", [0, 300, graph.TASK_LINKS])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, monkeypatch, task_links
):
    monkeypatch.setattr(graph, "TASK_LINKS", task_links)
    rng = random.Random(1)
    edges = [*pairwise(range(200)), *pairwise(rng.sample(range(200, 400), 200))]
    edges += [(599, spoke) for spoke in range(400, 599)]
    edges += [tuple(rng.sample(range(600, 800), 2)) for _ in range(110)]
    noisy_edges = [*edges, *edges[:9], (5, 5), (None, 7)]
    assert_rows_equal(
        connected_components(make_df(spark, "a int, b int", noisy_edges)),
        reference_components(edges),
    )


def test_connected_components_with_broadcast_disabled(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(graph, "TASK_LINKS", 10)
    edges = [(50, spoke) for spoke in range(1, 50)] + [(60, 61), (61, 62)]
    assert_rows_equal(
        connected_components(make_df(spark, "a int, b int", edges)),
        reference_components(edges),
    )


def test_shortest_paths_traverse_shared_groups(spark):
    rng = random.Random(2)
    memberships = [
        (node, f"chain{node + offset}") for node in range(6) for offset in (0, 1)
    ]
    memberships += [(rng.randrange(4, 60), f"g{rng.randrange(25)}") for _ in range(70)]
    distances = reference_bfs(0, memberships)
    expected = [
        (node, distance // 2)
        for node, distance in distances.items()
        if isinstance(node, int)
    ]
    start_df = make_df(spark, "node int", [(0,)])
    assert_rows_equal(
        shortest_path_lengths(
            start_df, make_df(spark, "node int, group string", memberships)
        ),
        expected,
    )
