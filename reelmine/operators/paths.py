"""Shortest paths from a small set of origins along the edges ``(src, dst)``.

All origins are searched at once. Each node has one distance column per origin and propagates to its targets only when
a distance decreases. A search that is slow to converge is traversing long, low-degree chains. It then adds shortcut
edges (*jumps*) that span 2, 4, 8, ... edges there, so a chain of n nodes takes O(log n) iterations.
A jump has the length of a real path, so it never changes a distance.
"""

import itertools
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.operators.connectivity import label_endpoints
from reelmine.operators.links import (
    Links,
    compute_degrees,
    build_hub_salting,
    nodes,
    aggregate_by_target,
)
from reelmine.operators.ranking import top_n_per_group
from reelmine.operators.skew import lookup_join
from reelmine.session import limit_rows_per_task
from reelmine.sources.scratch import Checkpoints, materialize, materialize_with_count

_HOPS_PER_CHECKPOINT = 5
_HOPS_PER_SEARCH = 20
_DOUBLINGS_PER_SEARCH = 5
# Maximum out-degree of a node that gets jumps, and the number of jumps of each length kept per node.
_JUMPS_PER_NODE = 4
# Bounds memory use: a task holds two values per origin for every target of its edges.
_ARCS_PER_TASK = 750_000


def find_shortest_paths(edges: DataFrame, origins: Sequence[int]) -> DataFrame:
    """Return ``(origin, node, hops, previous_node)`` for every node reachable from each of the distinct ``origins``.

    ``previous_node`` is the smallest immediate predecessor of ``node`` on a shortest path, or null at the origin.
    """
    if not origins:
        return edges.sparkSession.createDataFrame(
            [], "origin bigint, node bigint, hops int, previous_node bigint"
        )
    edges = limit_rows_per_task(edges)
    # A zero-length self-loop carries each node's distances into the next iteration.
    self_loops = nodes(edges).select("node", "node", F.lit(0))
    links = edges.filter(F.col("src") != F.col("dst")).select(
        "src", "dst", F.lit(1).cast("bigint").alias("length")
    )
    base_edges, n_base_edges = materialize_with_count(
        links.distinct().union(self_loops)
    )
    # Every join below needs the degrees to identify hub nodes, so compute them once.
    node_degrees = materialize(compute_degrees(base_edges))
    distances = _compute_distances(base_edges, n_base_edges, node_degrees, origins)

    def get_hops_if_shortest(src_hops: Column, dst_hops: Column) -> Column:
        return F.when(
            F.when(F.col("length") == 0, dst_hops == 0).otherwise(
                src_hops + 1 == dst_hops
            ),
            dst_hops.cast("int"),
        )

    hops_per_origin = F.posexplode(
        F.zip_with("src_label", "dst_label", get_hops_if_shortest)
    ).alias("index", "hops")
    origin = F.array(*(F.lit(node).cast("bigint") for node in origins))[F.col("index")]
    return (
        label_endpoints(base_edges, distances, node_degrees)
        .select("src", "dst", hops_per_origin)
        .filter(F.col("hops").isNotNull())
        .groupBy(origin.alias("origin"), F.col("dst").alias("node"), "hops")
        .agg(F.min(F.when(F.col("hops") > 0, F.col("src"))).alias("previous_node"))
    )


def _compute_distances(
    base_edges: DataFrame,
    n_base_edges: int,
    node_degrees: DataFrame,
    origins: Sequence[int],
) -> DataFrame:
    """Return every reachable ``node`` with an array of its distances in hops from each origin."""
    node = F.col("dst")
    checkpoints = Checkpoints(base_edges.sparkSession)
    initial_hops = {
        f"hops_{index}": F.when(node == origin, F.col("length"))
        for index, origin in enumerate(origins)
    }
    distances = base_edges.filter((F.col("length") == 0) & node.isin(list(origins)))
    distances = distances.withColumns(initial_hops).select(
        node.alias("node"), *initial_hops, F.lit(True).alias("moved")
    )
    edges = base_edges
    n_edges = n_base_edges
    jumps = None
    while True:
        # Only low-degree nodes get jumps, so the hubs remain those of the base edges.
        with Links(edges, n_edges, _ARCS_PER_TASK, node_degrees) as links:
            distances, has_converged = _relax_distances(
                links, distances, list(initial_hops), checkpoints
            )
        if has_converged:
            return distances.select("node", F.array(*initial_hops))
        if jumps is None:
            jumps = _filter_low_degree_links(base_edges, node_degrees)
        for _ in range(_DOUBLINGS_PER_SEARCH):
            jumps, n_jumps = materialize_with_count(_double_jumps(jumps))
            edges = edges.unionByName(jumps)
            n_edges = n_edges + n_jumps


def _relax_distances(
    links: Links, distances: DataFrame, columns: list[str], checkpoints: Checkpoints
) -> tuple[DataFrame, bool]:
    """Relax the distances in ``columns`` for up to ``_HOPS_PER_SEARCH`` iterations. Also return whether they converged."""
    is_self_loop = F.col("length") == 0
    min_hops = {name: F.min(F.col(name) + F.col("length")) for name in columns}
    has_decreased = (
        ~min_hops[name].eqNullSafe(F.min(F.when(is_self_loop, F.col(name))))
        for name in columns
    )
    has_changed = reduce(operator.or_, has_decreased)
    for iteration in itertools.count(1):
        distances = aggregate_by_target(
            links.carry(distances).filter(F.col("moved") | is_self_loop),
            **min_hops,
            moved=has_changed,
        )
        if iteration % _HOPS_PER_CHECKPOINT == 0:
            distances, metrics = checkpoints.save_measured(
                distances, n_moved=F.count_if("moved")
            )
            if not metrics["n_moved"] or iteration >= _HOPS_PER_SEARCH:
                return distances, not metrics["n_moved"]


def _filter_low_degree_links(edges: DataFrame, node_degrees: DataFrame) -> DataFrame:
    # Subtract 1 from the out-degree to exclude each node's self-loop.
    low_degree_nodes = node_degrees.filter(
        (F.col("out_degree") - 1).between(1, _JUMPS_PER_NODE)
    ).select(F.col("node").alias("src"))
    return lookup_join(
        edges.filter(F.col("length") > 0),
        low_degree_nodes,
        "src",
        "left_semi",
        build_hub_salting(node_degrees, "src"),
    )


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Build jumps of twice the length, keeping those formed by the fewest paths since they tend to reach farthest."""
    successors = jumps.groupBy(F.col("src").alias("dst")).agg(
        F.collect_list("dst").alias("ends")
    )
    paths = lookup_join(jumps, successors, "dst").select(
        "src", F.explode("ends"), 2 * F.col("length")
    )
    grouped = (
        paths.toDF("src", "dst", "length")
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst", "length")
    )
    return top_n_per_group(
        grouped.count(), ["src"], ["count", "dst"], _JUMPS_PER_NODE
    ).select("src", "dst", "length")
