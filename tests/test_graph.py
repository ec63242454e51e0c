"""Test PageRank and graph connectivity against hand-computed and brute-force results."""

import itertools
import math
import random
import re
from pathlib import Path

import numpy as np
import pytest

from reelmine.jobs.ranking import run_or_resume_pagerank, remove_dead_ends, save_ranks
from reelmine.jobs.result import JobResult
from reelmine.operators import connectivity, pagerank
from reelmine.operators.links import Links, count_edges
from reelmine.operators.skew import Salting
from reelmine.sources.tables import Table
from tests.helpers import (
    EDGES_SCHEMA,
    snapshot_file_mtimes,
    physical_plan,
    rows,
    run,
    write_text_file,
    read_folder_lines,
)


def varied_graph():
    """Build a random graph with a hub, a long cycle, a long chain, a spider trap, a self-loop and parallel edges."""
    rng = random.Random(5)
    core = [(rng.randrange(60), rng.randrange(70)) for _ in range(110)]
    hub = [(0, node) for node in range(1, 60)]
    cycle = rng.sample(range(100, 220), 120)
    chain = rng.sample(range(300, 420), 120)
    paths = [
        *itertools.pairwise([*cycle, cycle[0]]),
        *itertools.pairwise([cycle[0], *chain]),
    ]
    return [*core, *hub, *paths, (3, 500), (500, 501), (501, 500), (501, 500), (-7, -7)]


def branching_dead_ends():
    """Build a random DAG with varying path lengths to its sinks, plus one disconnected cycle."""
    rng = random.Random(6)
    edges = [
        (node, node + rng.randint(1, 40))
        for node in range(300)
        for _ in range(rng.randrange(4))
    ]
    return [*edges, (-1, -2), (-2, -1)]


def build_adjacency_matrix(edges):
    nodes = sorted({node for edge in edges for node in edge})
    matrix = np.zeros((len(nodes), len(nodes)))
    np.add.at(matrix, tuple(np.searchsorted(nodes, edges).T), 1)
    return np.array(nodes), matrix


def compute_reachability(matrix):
    reachable = (matrix + np.eye(len(matrix))) > 0
    for _ in range(len(matrix).bit_length()):
        reachable = reachable.astype(float) @ reachable > 0
    return reachable


def compute_stationary_ranks(edges, damping):
    nodes, matrix = build_adjacency_matrix(edges)
    matrix[matrix.sum(axis=1) == 0] = 1
    transitions = (matrix / matrix.sum(axis=1, keepdims=True)).T
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes.tolist(), ranks))


def strip_cached_subplans(plan):
    """Remove the subtrees under each InMemoryRelation from a plan string, since they run only once."""
    kept_lines, cache_depth = [], math.inf
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if depth <= cache_depth:
            cache_depth = depth if "InMemoryRelation" in line else math.inf
            kept_lines.append(line)
    return "\n".join(kept_lines)


def read_saved_ranks(folder):
    return {
        int(node): float(rank)
        for node, rank in (line.split(",") for line in read_folder_lines(folder))
    }


@pytest.mark.parametrize(
    ("edges", "degrees", "first", "second"),
    [
        (
            ["1 2", "1 3", "2 3", "3 1"],
            ["1,2", "2,1", "3,1"],
            [1 / 3, 0.2, 7 / 15],
            [0.44, 0.2, 0.36],
        ),
        (
            ["1 2", "1 2", "1 3", "2 1"],
            ["1,3", "2,1"],
            [0.5, 11 / 30, 7 / 30],
            [59 / 150, 11 / 30, 7 / 30],
        ),
        (
            ["3 1", "1 2", "2 1"],
            ["1,1", "2,1", "3,1"],
            [0.6, 1 / 3],
            [29 / 75, 41 / 75],
        ),
    ],
    ids=[
        "strongly connected",
        "parallel edges and a dead end",
        "a source without in-edges",
    ],
)
def test_pagerank_writes_every_iteration(
    tmp_path, output, edges, degrees, first, second
):
    edge_file = write_text_file(
        tmp_path / "edges.txt", "# made up for the test", *edges
    )
    metrics = run("pagerank", edges=edge_file, output=output, damping=0.8, iterations=2)
    assert sorted(read_folder_lines(output / 0)) == degrees
    assert read_saved_ranks(output / 1) == pytest.approx(dict(enumerate(first, 1)))
    assert read_saved_ranks(output / 2) == pytest.approx(dict(enumerate(second, 1)))
    assert metrics == {"edges_accepted": len(edges), "edges_rejected": 1}


def test_pagerank_resumes_after_partially_written_iteration(tmp_path, output):
    edge_file = write_text_file(tmp_path / "edges.txt", "3 1", "1 2", "2 1")
    run("pagerank", edges=edge_file, output=output, damping=0.8, iterations=1)
    mtimes_before = snapshot_file_mtimes(output / 1)
    write_text_file(Path(output.path, "2", "part-00000"), "1,0.")
    run(
        "pagerank",
        edges=edge_file,
        output=output,
        damping=0.8,
        iterations=2,
        resume=True,
    )
    assert read_saved_ranks(output / 2) == pytest.approx({1: 29 / 75, 2: 41 / 75})
    assert snapshot_file_mtimes(output / 1) == mtimes_before


def test_iteration_adds_one_shuffle_and_does_not_reshuffle_edges(frame):
    with pagerank.RankGraph(
        count_edges(frame(varied_graph(), EDGES_SCHEMA)), 0.8
    ) as graph:
        second_ranks = graph.step(graph.step(None))
        plans = physical_plan(second_ranks), physical_plan(graph.step(second_ranks))
    assert [strip_cached_subplans(plan).count("Exchange") for plan in plans] == [2, 3]


def test_saving_iteration_uses_one_shuffle_and_no_text_scan(frame, output, on_write):
    def inspect_cached_plan(df):
        plan = physical_plan(df).partition("InMemoryRelation")[2]
        return strip_cached_subplans(plan).count("Exchange"), "FileScan text" in plan

    with pagerank.RankGraph(
        count_edges(frame(varied_graph(), EDGES_SCHEMA)), 0.8
    ) as graph:
        plan_stats = on_write(
            lambda df: (
                strip_cached_subplans(physical_plan(df)).count("Exchange"),
                *inspect_cached_plan(df),
            )
        )
        save_ranks(graph, output, iterations=4)
        assert re.search("InMemoryTableScan .*out_degree", physical_plan(graph.rows))
    assert plan_stats == [(0, 1, False)] * 5


@pytest.mark.usefixtures("hot_keys")
def test_salting_hub_preserves_ranks(frame):
    edges = [*varied_graph(), *((0, node) for node in range(1_000, 1_500))]
    nodes, matrix = build_adjacency_matrix(edges)
    out_degrees = matrix.sum(axis=1)
    n_sources = np.count_nonzero(out_degrees)
    expected = (out_degrees > 0) / n_sources
    for _ in range(3):
        expected = 0.2 / n_sources + 0.8 * matrix.T @ (
            expected / np.maximum(out_degrees, 1)
        )
    with pagerank.RankGraph(count_edges(frame(edges, EDGES_SCHEMA)), 0.8) as graph:
        assert graph.rows.filter("src = 0").select("_salt").distinct().count() > 1
        ranks = dict(graph.run(3).collect())
    has_in_edges = matrix.sum(axis=0) > 0
    assert ranks == pytest.approx(
        dict(zip(nodes[has_in_edges].tolist(), expected[has_in_edges]))
    )


@pytest.mark.parametrize("has_hub", [False, True])
def test_resumed_pagerank_does_not_reload_or_shuffle_edges(
    request, frame, output, has_hub
):
    if has_hub:
        request.getfixturevalue("hot_keys")
    edges = JobResult(
        count_edges(
            frame([*varied_graph(), *((0, node) for node in range(900))], EDGES_SCHEMA)
        ),
        {"lines": 7},
    )
    run_or_resume_pagerank(lambda: edges, output, 0.8, iterations=1)
    resumed = run_or_resume_pagerank(pytest.fail, output, 0.8, iterations=3)
    assert dict(resumed.rows.collect()) == pytest.approx(
        dict(pagerank.pagerank(edges.rows, 0.8, 3).collect())
    )
    assert resumed.figures == edges.figures
    with pagerank.RankGraph(output / "_layout", 0.8) as graph:
        assert "Exchange" not in physical_plan(graph.rows)
        assert (
            strip_cached_subplans(physical_plan(graph.step(resumed.rows))).count(
                "Exchange hash"
            )
            == 2
        )
        assert ("_salt" in graph.rows.columns) == has_hub


def test_later_iterations_process_only_edges_of_unconverged_nodes(frame, traffic):
    dead_end_edges = [
        (node, 1_000 + (7 * node + step) % 3_000)
        for node in range(1_000)
        for step in range(3)
    ]
    edges = [*dead_end_edges, (0, -1), (-1, -2), (-2, -1)]
    result, io_metrics = traffic(
        lambda: pagerank.compute_converged_ranks(
            count_edges(frame(edges, EDGES_SCHEMA)), 0.8, tolerance=0.01
        )
    )
    assert dict(result.ranks.collect()) == pytest.approx(
        compute_stationary_ranks(edges, 0.8), rel=0.01
    )
    assert result.iterations > 20
    assert io_metrics.rows_shuffled < 0.75 * result.iterations * len(edges)


def test_converged_ranks_are_within_tolerance(frame):
    result = pagerank.compute_converged_ranks(
        count_edges(frame(varied_graph(), EDGES_SCHEMA)), 0.8, tolerance=0.001
    )
    ranks = dict(result.ranks.collect())
    assert ranks == pytest.approx(
        compute_stationary_ranks(varied_graph(), 0.8), rel=0.001
    )
    assert sum(ranks.values()) == pytest.approx(1)
    assert 0 < result.last_change < 0.001


def test_approximate_top_ranks_are_close_to_exact_ranks(frame):
    approximate = pagerank.compute_converged_ranks(
        count_edges(frame(varied_graph(), EDGES_SCHEMA)), 0.8, tolerance=0.1
    )
    top_rows = sorted(
        pagerank.get_top_ranked(approximate.ranks, 20).collect(),
        key=lambda row: (-row.rank, row.node),
    )
    exact = compute_stationary_ranks(varied_graph(), 0.8)
    assert [row.place for row in top_rows] == list(range(1, 21))
    assert [row.rank for row in top_rows] == pytest.approx(
        [exact[row.node] for row in top_rows], rel=0.1
    )
    assert min(exact[row.node] for row in top_rows) >= 0.8 * sorted(exact.values())[-20]
    assert {
        node for node in exact if exact[node] > 1.25 * sorted(exact.values())[-20]
    } <= {row.node for row in top_rows}


def test_connected_components_match_brute_force(frame):
    nodes, matrix = build_adjacency_matrix(varied_graph())
    expected = [
        (node, nodes[mask].min(), mask.sum())
        for node, mask in zip(nodes, compute_reachability(matrix + matrix.T))
    ]
    assert (
        rows(
            connectivity.find_connected_components(frame(varied_graph(), EDGES_SCHEMA))
        )
        == expected
    )


def test_spider_traps_match_brute_force(frame):
    nodes, matrix = build_adjacency_matrix(varied_graph())
    reachable = compute_reachability(matrix)
    expected = [
        (
            node,
            nodes[mask].min(),
            mask.sum(),
            matrix[mask][:, mask].any() and not matrix[mask][:, ~mask].any(),
        )
        for node, mask in zip(nodes, reachable & reachable.T)
    ]
    assert (
        rows(connectivity.find_spider_traps(frame(varied_graph(), EDGES_SCHEMA)))
        == expected
    )


def test_scc_of_long_chain_into_long_cycle_takes_few_hops(frame, monkeypatch):
    hop_counter = itertools.count()
    original_carry = Links.carry

    def counting_carry(*args):
        assert next(hop_counter) < 100
        return original_carry(*args)

    monkeypatch.setattr(Links, "carry", counting_carry)
    edges = [*itertools.pairwise(range(-500, 500)), (499, 0)]
    expected = [
        (node, 0, 500) if node >= 0 else (node, node, 1) for node in range(-500, 500)
    ]
    assert (
        rows(
            connectivity.find_strongly_connected_components(frame(edges, EDGES_SCHEMA))
        )
        == expected
    )


def peel_layers(edges):
    """Remove dead ends iteratively and return each removed node's layer and the remaining edges."""
    nodes = {node for edge in edges for node in edge}
    layers = {}
    for layer in itertools.count(1):
        dead_ends = nodes - layers.keys() - {src for src, _ in edges}
        if not dead_ends:
            return layers, edges
        layers.update(dict.fromkeys(dead_ends, layer))
        edges = [edge for edge in edges if edge[1] not in dead_ends]


@pytest.mark.parametrize("graph", [varied_graph, branching_dead_ends])
def test_dead_end_layers_match_iterative_removal(frame, output, graph):
    layers, remaining = peel_layers(graph())
    assert (
        dict(remove_dead_ends(frame(graph(), EDGES_SCHEMA), output).rows.collect())
        == layers
    )
    assert rows(Table(output).read()) == sorted(remaining)


def test_dead_end_layers_of_2000_node_ladders_take_under_100_writes(frame, on_write):
    skip_ladder = [(node, node + step) for node in range(2_000) for step in (1, 2)]
    two_rail_ladder = [
        (node, node + step)
        for node in range(3_000, 5_000)
        for step in (1, 2)
        if step == 2 or node % 2
    ]
    edges = [
        *skip_ladder,
        *two_rail_ladder,
        (-1, -2),
        (-1, -3),
        (-2, -3),
        (-3, -2),
        (-3, 0),
    ]
    writes = on_write(lambda df: 1)
    assert (
        dict(connectivity.dead_end_layers(frame(edges, EDGES_SCHEMA)).collect())
        == peel_layers(edges)[0]
    )
    assert len(writes) < 100


def test_pruning_redundant_paths_keeps_both_edges_into_cycle(frame):
    paths = [(1, 2, 1), (1, 3, 1), (2, 3, 1), (3, 2, 1), (7, 8, 1), (8, 9, 1)]
    paths_df = frame([*paths, (7, 9, 2)], f"{EDGES_SCHEMA}, length bigint")
    assert (
        rows(connectivity._prune_redundant_paths(paths_df, Salting("dst", None)))
        == paths
    )


def test_cyclic_core_is_not_rewritten_for_each_dead_end_layer(frame, on_write):
    rng = random.Random(7)
    core = [
        (node, rng.randrange(100, 2_100))
        for node in range(100, 2_100)
        for _ in range(5)
    ]
    ladder = [
        (node, node + step) for node in range(14) for step in (1, 2) if node + step < 14
    ]
    rows_per_write = on_write(lambda df: df.count())
    layers = connectivity.dead_end_layers(
        frame([*core, *ladder, (100, 0)], EDGES_SCHEMA)
    )
    assert rows(layers) == [(node, 14 - node) for node in range(14)]
    assert sum(n_rows > len(core) / 2 for n_rows in rows_per_write) <= 3


@pytest.mark.usefixtures("hot_keys")
def test_merge_target_search_spreads_hub_rows_across_partitions(
    spark, setting, on_write
):
    setting("spark.sql.adaptive.enabled", "false")
    star = spark.range(1, 2_000).selectExpr("0L src", "id dst")
    partition_sizes = on_write(
        lambda df: rows(
            df.selectExpr("spark_partition_id() task").groupBy("task").count()
        )
    )
    labels = connectivity._find_merge_targets(star, attempt=0)
    assert max(n for _, n in partition_sizes[-1]) < 1_000
    assert [n for _, n in rows(labels.groupBy("label").count())] == [2_000]
