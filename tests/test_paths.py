"""Test triangle counts and shortest paths against brute-force results."""

import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmine.operators.links import Links
from reelmine.operators.paths import find_shortest_paths
from reelmine.operators.triangles import count_triangles
from tests.helpers import EDGES_SCHEMA, rows
from tests.test_graph import build_adjacency_matrix, varied_graph


def breadth_first_search(edges, origin):
    adjacency, visited, frontier = defaultdict(list), {origin: (0, None)}, [origin]
    for src, dst in edges:
        adjacency[src].append(dst)
    while frontier:
        reached = {
            dst: (visited[src][0] + 1, src)
            for src in sorted(frontier, reverse=True)
            for dst in adjacency[src]
        }
        frontier = reached.keys() - visited.keys()
        visited = reached | visited
    return [(origin, node, *path_info) for node, path_info in sorted(visited.items())]


@pytest.mark.usefixtures("hot_keys")
def test_triangle_counts_match_cubed_adjacency_matrix(frame):
    edges = [*varied_graph(), *itertools.permutations(range(55, 62), 2)]
    nodes, matrix = build_adjacency_matrix(edges)
    undirected = ((matrix + matrix.T > 0) & ~np.eye(len(nodes), dtype=bool)).astype(int)
    degrees = undirected.sum(axis=1)
    counts = np.diag(undirected @ undirected @ undirected) // 2
    coefficients = counts / np.maximum(degrees * (degrees - 1) / 2, 1)
    assert rows(count_triangles(frame(edges, EDGES_SCHEMA))) == list(
        zip(nodes, degrees, counts, coefficients)
    )


def test_triangle_count_does_not_enumerate_hub_neighbour_pairs(spark, traffic):
    fan_edges = spark.range(50_000).select(
        F.col("id").alias("src"), F.explode(F.array(F.lit(-1), F.col("id") + 1))
    )
    actual, io_metrics = traffic(
        lambda: rows(count_triangles(fan_edges.toDF("src", "dst")).filter("node < 2"))
    )
    assert [row[:3] for row in actual] == [(-1, 50_000, 49_999), (0, 2, 1), (1, 3, 2)]
    assert io_metrics.rows_shuffled < 20 * 50_000


def test_shortest_paths_through_long_chains_and_ladders_take_few_hops(
    frame, monkeypatch
):
    hop_counter = itertools.count()
    original_carry = Links.carry

    def counting_carry(*args):
        assert next(hop_counter) < 80
        return original_carry(*args)

    monkeypatch.setattr(Links, "carry", counting_carry)
    ladder = [(node, node + step) for node in range(3_000, 4_000) for step in (1, 2)]
    edges = [*varied_graph(), *itertools.pairwise([5, *range(1_000, 3_001)]), *ladder]
    origins = [-7, 0, 150, 4_001]
    expected = [
        row for origin in origins for row in breadth_first_search(edges, origin)
    ]
    assert rows(find_shortest_paths(frame(edges, EDGES_SCHEMA), origins)) == expected


def test_shortest_paths_do_not_rescan_edges_for_every_join(
    spark, traffic, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("reelmine.operators.skew.HOT_KEY_ROWS", 1_000)
    complete_graph = spark.range(150 * 150).selectExpr("id DIV 150 src", "id % 150 dst")
    actual, io_metrics = traffic(lambda: rows(find_shortest_paths(complete_graph, [0])))
    assert actual == [(0, 0, 0, None), *((0, node, 1, 0) for node in range(1, 150))]
    assert io_metrics.rows_read < 8 * 150 * 150


@pytest.mark.usefixtures("hot_keys")
def test_shortest_paths_through_hubs_ignore_duplicate_edges_self_loops_and_null_endpoints(
    frame,
):
    edges = [
        *((0, node) for node in range(1, 30)),
        *((node, 30) for node in range(1, 31)),
        (30, 31),
    ] * 2
    actual = find_shortest_paths(
        frame([*edges, (None, 1), (2, None), (None, None)], EDGES_SCHEMA), [0, 30, 99]
    )
    assert rows(actual) == breadth_first_search(edges, 0) + breadth_first_search(
        edges, 30
    )


def test_empty_graph_has_no_triangles_or_paths(frame):
    assert (
        rows(count_triangles(frame([], EDGES_SCHEMA)))
        == rows(find_shortest_paths(frame([], EDGES_SCHEMA), []))
        == []
    )
