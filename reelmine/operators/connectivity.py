"""Find the structures that distort ranks in a ``(src, dst)`` graph: disconnected components, spider traps, dead ends.

Each algorithm compresses paths as it runs, so an unbranched chain or cycle of n nodes takes O(log n) iterations
rather than O(n).
"""

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.operators.links import Links, build_hub_salting, nodes, reverse_edges
from reelmine.operators.ranking import top_n_per_group
from reelmine.operators.skew import Salting, lookup_join
from reelmine.sources.scratch import (
    Checkpoints,
    materialize,
    materialize_with_count,
    new_scratch_location,
    save_measured,
)

_HOPS_PER_CHECKPOINT = 5
_HOPS_PER_SEARCH = 25
_STEPS_PER_MERGE = 5
_TRIM_RATIO_THRESHOLD = 0.8
# Dead ends unresolved after this many iterations count as deep, and their low out-degree nodes are bypassed too.
_SHALLOW_STEPS = 4
_LOW_OUT_DEGREE_THRESHOLD = 8
# Path lengths keep doubling along a cycle, where they are meaningless. Cap them to prevent overflow.
_INFINITE_LENGTH = 1 << 32


def _hash_priority(node_col: str, attempt: int) -> Column:
    """Return a pseudorandom node priority seeded by ``attempt``. The hash is collision-free on 64-bit values."""
    return F.xxhash64(F.lit(attempt), F.col(node_col))


def label_endpoints(
    edges: DataFrame, labels: DataFrame, node_degrees: DataFrame | None = None
) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` from ``(node, label)``, dropping edges with an unlabelled endpoint.

    Detecting hot keys takes one pass over the edges per endpoint, unless ``node_degrees`` is provided.
    """
    labelled = edges
    for endpoint in ("src", "dst"):
        probe = (
            edges if node_degrees is None else build_hub_salting(node_degrees, endpoint)
        )
        labelled = lookup_join(
            labelled, labels.toDF(endpoint, f"{endpoint}_label"), endpoint, probe=probe
        )
    return labelled


def assign_component_ids(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Identify each group in ``(node, label)`` by its smallest node ID. Unlabelled nodes become singletons."""
    groups = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("n_nodes")
    )
    return (
        nodes(edges)
        .join(lookup_join(labels, groups, "label"), "node", "left")
        .select(
            "node",
            F.coalesce("component", "node").alias("component"),
            F.coalesce("n_nodes", F.lit(1)).alias("n_nodes"),
        )
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return weakly connected components as ``(node, component, n_nodes)``, identified by their smallest node ID.

    As in Boruvka's algorithm, every node merges with one neighbour, here the first in a random order.
    Each iteration shrinks the graph by a constant factor, so the total cost is only a few passes.
    """
    checkpoints = Checkpoints(edges.sparkSession)
    remaining_edges = edges.select("src", "dst")
    merges = []
    for attempt in itertools.count():
        merges.append(_find_merge_targets(remaining_edges, attempt))
        contracted = label_endpoints(remaining_edges, merges[-1]).filter(
            F.col("src_label") != F.col("dst_label")
        )
        endpoints = F.least("src_label", "dst_label"), F.greatest(
            "src_label", "dst_label"
        )
        remaining_edges, n_edges = checkpoints.save_counted(
            contracted.select(*endpoints).toDF("src", "dst").distinct()
        )
        if not n_edges:
            break

    labels = merges.pop()
    while merges:
        resolved = lookup_join(
            merges.pop(), labels.toDF("label", "final"), "label", "left"
        )
        labels = checkpoints.save(
            resolved.select("node", F.coalesce("final", "label").alias("label"))
        )
    return assign_component_ids(edges, labels)


def _find_merge_targets(edges: DataFrame, attempt: int) -> DataFrame:
    """Return ``(node, label)`` by following minimum-priority neighbours from each node for a few hops.

    Such a walk soon alternates between two nodes, so the label is whichever of its last two nodes has the smaller
    priority. Walks are extended at the start, by prepending a node to its neighbour's walk. Every join therefore has
    the same hot keys, which are detected only once.
    """
    neighbours = edges.unionByName(reverse_edges(edges)).filter(
        F.col("src") != F.col("dst")
    )
    min_neighbour = F.min_by("dst", _hash_priority("dst", attempt))
    pointers, n_pointers = materialize_with_count(
        neighbours.groupBy("src").agg(min_neighbour).toDF("node", "via")
    )
    salting = Salting.for_facts(pointers, "via", n_pointers)
    walks = pointers.select(
        "node", F.col("node").alias("src"), F.col("via").alias("dst")
    )
    for _ in range(_STEPS_PER_MERGE - 1):
        neighbour_walks = salting.replicate(walks.withColumnRenamed("node", "via"))
        walks = (
            salting.scatter(pointers)
            .join(neighbour_walks, salting.join_keys)
            .select("node", "src", "dst")
        )
    label = F.when(
        _hash_priority("src", attempt) < _hash_priority("dst", attempt), F.col("src")
    ).otherwise(F.col("dst"))
    return materialize(walks.select("node", label.alias("label")))


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected components as ``(node, component, n_nodes)``.

    Find each node's first ancestor and first descendant in a random order. If they are the same node, it belongs
    to that node's component. Nodes that differ in either cannot share a component, which splits the rest into
    independent subgraphs. These are trimmed and searched again in parallel until no edges remain
    (Fleischer, Hendrickson and Pinar, 2000).
    """
    checkpoints = Checkpoints(edges.sparkSession)
    search_checkpoints = Checkpoints(edges.sparkSession)
    remaining_edges = checkpoints.save(
        edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    )
    search_edges, label_dfs = remaining_edges, []
    for attempt in itertools.count():
        priorities, has_converged = _propagate_min_priorities(search_edges, attempt)
        if not has_converged:
            search_edges = search_checkpoints.save(
                search_edges.union(_build_shortcut_edges(priorities, attempt))
            )
            continue
        is_resolved = F.col("ancestor") == F.col("descendant")
        label_dfs.append(
            priorities.filter(is_resolved).select(
                "node", F.concat_ws(":", F.lit(attempt), "ancestor").alias("label")
            )
        )

        subgraphs = priorities.filter(~is_resolved).select(
            "node", F.xxhash64("ancestor", "descendant")
        )
        trimmed, n_edges = _trim_edges(
            _filter_intra_component_edges(remaining_edges, subgraphs)
        )
        if not n_edges:
            break
        search_edges = search_checkpoints.save(
            _filter_intra_component_edges(
                search_edges, subgraphs.join(nodes(trimmed), "node", "left_semi")
            )
        )
        remaining_edges = trimmed
    return assign_component_ids(
        edges, checkpoints.save(reduce(DataFrame.unionByName, label_dfs))
    )


def _filter_intra_component_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        label_endpoints(edges, labels)
        .filter(F.col("src_label") == F.col("dst_label"))
        .select("src", "dst")
    )


def _trim_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Prune many of the edges that lie on no cycle, and return the remaining edges and their count.

    Trimming is far cheaper than a search, so it repeats while it removes a large enough fraction of the edges.
    Dead-end chains of any length are removed afterwards.
    """
    checkpoints = Checkpoints(edges.sparkSession)
    n_before = math.inf
    edges, n_edges = checkpoints.save_counted(edges)
    while 0 < n_edges <= _TRIM_RATIO_THRESHOLD * n_before:
        n_before, (edges, n_edges) = n_edges, checkpoints.save_counted(
            _drop_sources_and_sinks(edges)
        )
    if not n_edges:
        return edges, 0
    successor_or_self = (
        F.when(F.count("*") == 1, F.max("dst")).otherwise(F.col("src")).alias("dst")
    )
    retained_nodes = _find_nodes_reaching_cycles(
        edges.groupBy("src").agg(successor_or_self)
    )
    return checkpoints.save_counted(
        lookup_join(edges, retained_nodes.toDF("dst"), "dst", "left_semi").select(
            "src", "dst"
        )
    )


def _drop_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop the nodes that lack in-edges or out-edges, as no cycle passes through them."""
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "node"))
    internal_nodes = (
        endpoints.groupBy("node")
        .agg((F.min("end") < F.max("end")).alias("label"))
        .filter("label")
    )
    return label_endpoints(edges, internal_nodes).select("src", "dst")


def _build_shortcut_edges(priorities: DataFrame, attempt: int) -> DataFrame:
    """Build ancestor-to-node and node-to-descendant edges from the results of an unconverged search.

    The shortcuts preserve reachability but make long paths many times shorter for the next search.
    """

    def build_edges_to(priority_col: str) -> DataFrame:
        node_lookup = priorities.select(
            _hash_priority("node", attempt).alias(priority_col),
            F.col("node").alias("dst"),
        )
        return lookup_join(priorities, node_lookup, priority_col).select(
            F.col("node").alias("src"), "dst"
        )

    shortcuts = build_edges_to("descendant").unionByName(
        reverse_edges(build_edges_to("ancestor"))
    )
    return shortcuts.filter(F.col("src") != F.col("dst"))


def _propagate_min_priorities(edges: DataFrame, attempt: int) -> tuple[DataFrame, bool]:
    """Find the minimum priority among each node's ancestors and among its descendants, including the node itself.

    Return ``(node, ancestor, descendant)`` and whether the search converged within ``_HOPS_PER_SEARCH`` hops.
    """

    def with_direction(df: DataFrame, direction: int) -> DataFrame:
        return df.select("src", "dst", F.lit(direction).alias("direction"))

    self_loops = nodes(edges).select(
        F.col("node").alias("src"), F.col("node").alias("dst")
    )
    arcs = (
        with_direction(edges, 1)
        .union(with_direction(reverse_edges(edges), -1))
        .union(with_direction(self_loops, 0))
    )
    direction = F.col("direction")
    ancestor = F.min(F.when(direction >= 0, F.col("ancestor")))
    descendant = F.min(F.when(direction <= 0, F.col("descendant")))
    # A node's self-loop carries its values from the previous hop. Only nodes that changed message their neighbours.
    has_changed = (ancestor < F.min(F.when(direction == 0, F.col("ancestor")))) | (
        descendant < F.min(F.when(direction == 0, F.col("descendant")))
    )
    aggregates = (
        ancestor.alias("ancestor"),
        descendant.alias("descendant"),
        has_changed.alias("moved"),
    )

    checkpoints = Checkpoints(edges.sparkSession)
    with Links(arcs) as links:
        src_priority = _hash_priority("src", attempt)
        messages = links.rows.withColumns(
            {"ancestor": src_priority, "descendant": src_priority}
        )
        for hop in itertools.count(1):
            priorities = messages.groupBy(F.col("dst").alias("node")).agg(*aggregates)
            if hop % _HOPS_PER_CHECKPOINT == 0:
                priorities, metrics = checkpoints.save_measured(
                    priorities, n_moved=F.count_if("moved")
                )
                if not metrics["n_moved"] or hop >= _HOPS_PER_SEARCH:
                    return priorities, not metrics["n_moved"]
            messages = links.carry(priorities).filter(F.col("moved") | (direction == 0))


def find_spider_traps(edges: DataFrame) -> DataFrame:
    """Return the result of :func:`find_strongly_connected_components` with an ``is_trap`` flag.

    A component is a spider trap if it has at least one internal edge and no outgoing edges.
    """
    components = materialize(find_strongly_connected_components(edges))
    trap_flags = (
        label_endpoints(edges, components.select("node", "component"))
        .groupBy(F.col("src_label").alias("component"))
        .agg(F.bool_and(F.col("src_label") == F.col("dst_label")).alias("is_trap"))
    )
    flagged = lookup_join(
        components, materialize(trap_flags), "component", "left"
    ).fillna(False, ["is_trap"])
    return flagged.select("node", "component", "n_nodes", "is_trap")


def dead_end_layers(edges: DataFrame) -> DataFrame:
    """Return ``(node, layer)`` for nodes that reach no cycle, where ``layer`` counts the nodes on their longest path.

    A row ``(src, dst, length)`` means that the layer of ``src`` is at least ``length`` more than that of ``dst``,
    or at least ``length`` if ``dst`` is null. Each iteration processes the unresolved nodes:

    * A node without successors has its final layer. It is removed, and rows that point to it get a null ``dst``.
    * A node known to reach a cycle is removed, followed by its predecessors in the next iteration.
    * A node with a single successor is bypassed, which halves every chain.

    The cyclic core is therefore removed within a few iterations, regardless of dead-end depth. After that, nodes with
    low out-degree are also bypassed, which halves ladder graphs, as long as the row count has not more than doubled.
    """
    spark = edges.sparkSession
    src = F.col("src")
    dst = F.col("dst")
    length = F.col("length")
    paths = (
        edges.select(src, dst)
        .unionByName(edges.select(dst.alias("src")), allowMissingColumns=True)
        .distinct()
    )
    checkpoints = Checkpoints(spark)
    results_dir = new_scratch_location(spark)
    paths, n_initial_paths = checkpoints.save_counted(
        paths.withColumn("length", F.lit(1).cast("bigint"))
    )

    is_cyclic = F.col("is_cyclic")
    has_final_layer = F.col("next").isNull()
    for iteration in itertools.count(1):
        summaries = paths.groupBy(src.alias("node")).agg(
            F.max(dst).alias("next"),
            F.max(F.when(dst.isNotNull(), length)).alias("next_length"),
            F.max(F.when(dst.isNull(), length)).alias("layer"),
            F.bool_or(src.eqNullSafe(dst)).alias("is_cyclic"),
            F.min(dst).eqNullSafe(F.max(dst)).alias("is_simple"),
        )
        reducible_nodes, metrics = save_measured(
            summaries.filter(is_cyclic | F.col("is_simple")),
            results_dir / iteration,
            n_layered=F.count_if(has_final_layer),
        )
        if not metrics["n_layered"]:
            checkpoints.discard()
            results = (
                spark.read.schema(reducible_nodes.schema)
                .option("recursiveFileLookup", True)
                .parquet(results_dir.path)
            )
            return results.filter(has_final_layer).select(
                "node", F.col("layer").cast("int")
            )

        reducible_nodes = reducible_nodes.withColumn(
            "is_leaving", has_final_layer | is_cyclic
        )
        paths, n_paths = checkpoints.save_counted(_shortened(paths, reducible_nodes))
        if iteration > _SHALLOW_STEPS and 0 < n_paths <= 2 * n_initial_paths:
            salting = Salting.for_facts(paths, "dst", n_paths)
            pruned = checkpoints.save(_prune_redundant_paths(paths, salting))
            paths = checkpoints.save(
                _expand_two_hop_paths(pruned, salting)
                .groupBy(src, dst)
                .agg(F.max(length).alias("length"))
            )
        if iteration > 1 and iteration.bit_count() == 1:
            random_successor = F.min_by(
                dst, F.xxhash64(F.lit(iteration), src, dst)
            ).alias("dst")
            cyclic_nodes = _find_nodes_reaching_cycles(
                paths.filter(dst.isNotNull()).groupBy(src).agg(random_successor)
            )
            paths = paths.union(cyclic_nodes.select(src, src, F.lit(_INFINITE_LENGTH)))


def _shortened(paths: DataFrame, reducible_nodes: DataFrame) -> DataFrame:
    """Compress the paths of unresolved nodes by skipping bypassed successors, then removing resolved ones."""
    src = F.col("src")
    dst = F.col("dst")
    length = F.col("length")
    targets = reducible_nodes.withColumnRenamed("node", "dst")
    bypassed = targets.filter(~F.col("is_leaving"))
    resolved = targets.filter("is_leaving")
    unresolved = lookup_join(
        paths, resolved.select(dst.alias("src")), "src", "left_anti"
    )

    # A bypassed node propagates both its successor and its current layer to its predecessors.
    next_hop = F.coalesce("next", dst), F.least(
        length + F.coalesce("next_length", F.lit(0)), F.lit(_INFINITE_LENGTH)
    )
    stacked = F.stack(F.lit(2), *next_hop, F.lit(None), length + F.col("layer")).alias(
        "dst", "length"
    )
    rerouted = (
        lookup_join(unresolved, bypassed, "dst", "left", probe=paths)
        .select(src, stacked)
        .filter(length.isNotNull())
    )

    # A path to a cyclic node becomes a self-loop.
    target = (
        F.when(F.col("is_cyclic"), src)
        .when(F.col("is_leaving").isNull(), dst)
        .alias("dst")
    )
    max_length = F.max(length + F.coalesce("layer", F.lit(0))).alias("length")
    return (
        lookup_join(rerouted, resolved, "dst", "left", probe=paths)
        .groupBy(src, target)
        .agg(max_length)
    )


def _expand_two_hop_paths(paths: DataFrame, salting: Salting) -> DataFrame:
    """Return ``(src, via, dst, length)``, extending paths to a low out-degree node along each of its outgoing paths.

    All other paths are unchanged and have a null ``via``.
    """
    src = F.col("src")
    dst = F.col("dst")
    length = F.col("length")
    grouped_paths = top_n_per_group(
        paths, ["src"], ["dst"], _LOW_OUT_DEGREE_THRESHOLD + 2
    ).groupBy(src)
    can_bypass = (F.count(dst) <= _LOW_OUT_DEGREE_THRESHOLD) & ~F.bool_or(
        src.eqNullSafe(dst)
    )
    adjacency_lists = grouped_paths.agg(
        F.when(can_bypass, F.collect_list(F.struct(dst, length)))
    ).toDF("dst", "onward")

    def extend_path(next_hop: Column) -> Column:
        return next_hop.withField(
            "length", F.least(length + next_hop["length"], F.lit(_INFINITE_LENGTH))
        )

    via = F.when(F.col("onward").isNotNull(), dst).alias("via")
    extended_paths = F.coalesce(
        F.transform("onward", extend_path), F.array(F.struct(dst, length))
    ).alias("rows")
    joined = lookup_join(paths, adjacency_lists, "dst", "left", salting).select(
        src, via, extended_paths
    )
    return joined.select(src, "via", F.inline("rows"))


def _prune_redundant_paths(paths: DataFrame, salting: Salting) -> DataFrame:
    """Drop direct paths that are no longer than a two-hop path between the same nodes.

    The first hop of that path must not itself be redundant, or a cycle could cause all of them to be dropped.
    """
    direct = paths.filter(F.col("src") != F.col("dst")).withColumnRenamed(
        "length", "direct_length"
    )
    two_hop_paths = (
        _expand_two_hop_paths(paths, salting)
        .filter(F.col("via").isNotNull())
        .join(direct, ["src", "dst"])
    )
    candidates = two_hop_paths.filter(F.col("length") >= F.col("direct_length")).select(
        "src", "via", "dst"
    )
    redundant = candidates.join(
        candidates.select("src", F.col("dst").alias("via")), ["src", "via"], "left_anti"
    )
    return paths.join(redundant, ["src", "dst"], "left_anti")


def _find_nodes_reaching_cycles(edges: DataFrame) -> DataFrame:
    """Return each ``src`` that reaches a cycle, in a graph where every node has at most one outgoing edge.

    Uses pointer jumping to double the walk length. Once an iteration terminates no walk, no later one will.
    """
    checkpoints = Checkpoints(edges.sparkSession)
    n_before = math.inf
    walks, n_walks = checkpoints.save_counted(edges)
    while 0 < n_walks < n_before:
        doubled = lookup_join(walks, walks.toDF("dst", "end"), "dst").select(
            "src", F.col("end").alias("dst")
        )
        n_before, (walks, n_walks) = n_walks, checkpoints.save_counted(doubled)
    return walks.select("src")


def without_dead_ends(edges: DataFrame, layers: DataFrame) -> DataFrame:
    """Return the edges that remain after removing the nodes found by :func:`dead_end_layers`."""
    dead_ends = layers.select(F.col("node").alias("dst"))
    return lookup_join(edges, dead_ends, "dst", "left_anti").select(edges.columns)
