"""Link communities, against planted groups and the sequential Louvain method."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmine.kernels.moves import hash_ids
from reelmine.operators.communities import detect_communities
from tests.helpers import EDGES_SCHEMA, rows


def merged(weights, community):
    coarse = Counter()
    for (src, dst), weight in weights.items():
        coarse[community[src], community[dst]] += weight
    return coarse


def modularity(coarse):
    volumes = Counter(src for src, _ in coarse.elements())
    return sum(
        coarse[node, node] / coarse.total() - (volume / coarse.total()) ** 2
        for node, volume in volumes.items()
    )


def sequential_louvain(weights):
    degrees = Counter(src for src, _ in weights.elements())
    neighbours = defaultdict(dict)
    total = weights.total()
    for (src, dst), weight in weights.items():
        neighbours[src][dst] = weight * (src != dst)
    community = {node: node for node in sorted(degrees)}
    volumes = degrees.copy()
    before = None
    while community != before:
        before = dict(community)
        for node, own in before.items():
            volumes[own] -= degrees[node]
            ties = Counter({own: 0})
            for other, weight in neighbours[node].items():
                ties[community[other]] += weight
            community[node] = max(
                ties, key=lambda one: ties[one] * total - volumes[one] * degrees[node]
            )
            volumes[community[node]] += degrees[node]
    return (
        weights
        if len(set(community.values())) == len(community)
        else sequential_louvain(merged(weights, community))
    )


def test_cliques_in_one_connected_piece_are_told_apart(frame):
    cliques = [
        edge
        for first in (0, 10, 20)
        for edge in itertools.combinations(range(first, first + 5), 2)
    ]
    edges = [*cliques, (1, 0), (0, 10), (10, 20), (-1, -1), (30, 31)]
    degrees = {0: 5, 10: 6, 20: 5}
    expected = [
        (node, degrees.get(node, 4), first, 5)
        for first in (0, 10, 20)
        for node in range(first, first + 5)
    ]
    assert rows(detect_communities(frame(edges, EDGES_SCHEMA))) == [
        (-1, 0, -1, 1),
        *expected,
        (30, 1, 30, 2),
        (31, 1, 30, 2),
    ]


def test_a_graph_without_links(frame):
    assert rows(detect_communities(frame([(1, 1)], EDGES_SCHEMA))) == [(1, 0, 1, 1)]


def test_steps_shuffle_nodes_but_no_links(frame, traffic):
    edges = [
        edge
        for first in range(0, 300, 100)
        for edge in itertools.combinations(range(first, first + 100), 2)
    ]
    found, moved = traffic(
        lambda: rows(detect_communities(frame(edges, EDGES_SCHEMA), tolerance=0))
    )
    assert found == [(node, 99, node - node % 100, 100) for node in range(300)]
    # Each direction of a link moves once to lose its repeats, and once into its block.
    assert moved.rows_shuffled < 2.5 * 2 * len(edges)


def test_hubs_and_small_blocks_leave_the_communities_as_they_are(frame, monkeypatch):
    draw = np.random.default_rng(0)
    inside = draw.integers(10, size=(150, 2)) + 10 * draw.integers(4, size=(150, 1))
    edges = frame(
        [*inside.tolist(), *((-(2**63), node) for node in range(100))], EDGES_SCHEMA
    )
    whole = rows(detect_communities(edges, tolerance=0.1))
    monkeypatch.setattr("reelmine.operators.skew.HOT_KEY_ROWS", 5)
    monkeypatch.setattr("reelmine.operators.communities.LINKS_PER_BLOCK", 100)
    monkeypatch.setattr("reelmine.kernels.moves.LINKS_PER_PAGE", 20)
    assert rows(detect_communities(edges, tolerance=0.1)) == whole


def test_tasks_and_shuffles_agree_on_the_hash_of_a_node(frame):
    ids = [-(2**63), -1, 0, 1, 2**40, 2**63 - 1]
    in_sql = rows(frame(zip(ids), "node bigint").withColumn("hash", F.xxhash64("node")))
    assert in_sql == list(zip(ids, hash_ids(np.array(ids)).tolist()))
