"""Modularity-based community detection using a synchronous variant of the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. The communities then become the nodes of a
coarser graph, and the process repeats. Simultaneous moves can conflict, so only a random fraction of the nodes moves
per iteration. An iteration that does not improve modularity is rolled back and halves the fraction, while one that
achieves most of its expected gain doubles it. The node with the highest expected gain always moves, which guarantees
progress once the fraction is small enough.

Edges are shuffled once per level, partitioned by destination into *blocks*. Each iteration sends only the community
and volume of each node, once to every block that contains one of its neighbours.
"""

import itertools
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmine.kernels import moves
from reelmine.operators.connectivity import label_endpoints, assign_component_ids
from reelmine.operators.links import (
    LOOP_SETTINGS,
    Links,
    choose_partition_count,
    aggregate_by_target,
    reverse_edges,
)
from reelmine.operators.skew import Salting, lookup_join
from reelmine.session import derive_session, bind_to_session
from reelmine.sources.scratch import Checkpoints, cached, materialize_with_count

# Approximate maximum number of edges per block. Each task holds one block in memory.
LINKS_PER_BLOCK = 4_000_000

_MAX_MOVING_SHARE = 0.75
# Modularity sums are accurate to this many decimal places, regardless of summation order.
_DECIMALS = 12


class _MoveEvaluation(NamedTuple):
    """The ``nodes`` with their best ``target`` community, and the expected modularity gains.

    ``promise`` is the sum and ``best_promise`` the maximum of the gains, with each move evaluated in isolation.
    """

    nodes: DataFrame
    modularity: float
    promise: float
    best_promise: float
    best_node: int


class _GraphLevel(ExitStack):
    """A materialized, symmetric graph of ``n_links`` rows ``(src, dst, weight)``, cached in blocks on the executors.

    A hub's incoming edges would overflow a block, so they are partitioned by source instead and aggregated by shuffle.
    """

    def __init__(self, graph: DataFrame, n_links: int) -> None:
        super().__init__()
        self._n_blocks = choose_partition_count(
            graph.sparkSession, n_links, LINKS_PER_BLOCK
        )
        settings = {**LOOP_SETTINGS, "spark.sql.shuffle.partitions": self._n_blocks}
        self.session = derive_session(graph.sparkSession, settings)
        graph = bind_to_session(graph, self.session)

        hubs = Salting.for_facts(graph, "dst", n_links).hot_keys
        self._hub_links = None
        if hubs is not None:
            hubs = F.broadcast(hubs.select(F.col("_hot_key").alias("dst")))
            self._hub_links = self.enter_context(
                Links(_with_self_loops(graph.join(hubs, "dst", "left_semi")))
            )
            graph = graph.join(hubs, "dst", "left_anti")
        partitioned = graph.repartitionById(
            self._n_blocks, F.pmod(F.xxhash64("dst"), F.lit(self._n_blocks)).cast("int")
        )
        pages = partitioned.mapInArrow(
            partial(moves.paged, n_blocks=self._n_blocks),
            from_arrow_schema(moves.PAGE_SCHEMA),
        )
        self._pages = self.enter_context(
            cached(self._in_blocks(pages).sortWithinPartitions("block"))
        )

    def singletons(self) -> DataFrame:
        """Return ``(node, degree, readers, community)`` with each node in its own community.

        ``readers`` identifies the blocks that need the node's state.
        """
        members = self._pages.select("nodes").mapInArrow(
            moves.listed_nodes, from_arrow_schema(moves.NODE_SCHEMA)
        )
        if self._hub_links is not None:
            self_loops = self._hub_links.rows.where(F.col("weight") == 0)
            members = self._with_hubs(
                members, self_loops.select(F.col("dst").alias("node"), "degree")
            )
        return members.withColumn("community", F.col("node"))

    def best_moves(self, assignments: DataFrame, total: int) -> DataFrame:
        """Compute each node's best ``target``, expected gain (``promise``) and ``modularity`` contribution.

        ``assignments`` provides each node's ``community`` and that community's ``volume``.
        """
        block_moves = self._per_block(
            assignments, partial(moves.best_moves, total=total), moves.MOVE_SCHEMA
        )
        if self._hub_links is None:
            return block_moves
        return self._with_hubs(
            block_moves,
            _find_best_hub_moves(
                self._hub_links.carry(assignments.drop("readers")), total
            ),
        )

    def merged(self, members: DataFrame) -> DataFrame:
        """Contract each community in ``members`` into one node. An edge's weight may be split across several rows."""
        coarse_edges = self._per_block(
            members.withColumn("volume", F.lit(0.0)),
            moves.merged_links,
            moves.LINK_SCHEMA,
        )
        if self._hub_links is None:
            return coarse_edges
        hub_edges = self._hub_links.rows.select(*coarse_edges.columns).where(
            F.col("weight") > 0
        )
        labelled = label_endpoints(hub_edges, members.select("node", "community"))
        return coarse_edges.union(
            labelled.groupBy("src_label", "dst_label").sum("weight")
        )

    def _per_block(
        self, members: DataFrame, kernel: Callable, schema: pa.Schema
    ) -> DataFrame:
        node_states = members.select("node", "readers", "community", "volume")
        messages = self._in_blocks(
            node_states.mapInArrow(
                moves.addressed, from_arrow_schema(moves.PACKET_SCHEMA)
            )
        )
        cogrouped = self._pages.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda pages, received: kernel(pages, received), from_arrow_schema(schema)
        )

    def _with_hubs(self, members: DataFrame, hubs: DataFrame) -> DataFrame:
        return members.unionByName(
            hubs.withColumn("readers", F.lit(moves.all_readers(self._n_blocks)))
        )

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_blocks, F.col("block"))


def detect_communities(edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return ``(node, degree, community, n_nodes)``, identifying each community by its smallest node ID.

    Direction, parallel edges and self-loops are ignored. Iterations and levels stop when their expected or actual
    gain falls below ``tolerance`` times the modularity.
    """
    edges = edges.select(F.col("src").cast("bigint"), F.col("dst").cast("bigint"))
    symmetric_edges = edges.unionByName(reverse_edges(edges)).where(
        F.col("src") != F.col("dst")
    )
    initial_graph, total_weight = materialize_with_count(
        symmetric_edges.distinct().withColumn("weight", F.lit(1.0))
    )
    degrees = aggregate_by_target(initial_graph, degree=F.count("*"))
    graph = initial_graph
    n_links = total_weight
    labels = degrees.select("node", F.col("node").alias("label"))
    graph_checkpoints = Checkpoints(edges.sparkSession)
    label_checkpoints = Checkpoints(edges.sparkSession)
    has_improved = total_weight > 0
    while has_improved:
        with _GraphLevel(graph, n_links) as level:
            members, has_improved = _move_nodes(level, total_weight, tolerance)
            assignments = members.select("node", "community")
            if graph is initial_graph:
                degrees = members.select("node", F.col("degree").cast("bigint"))
            else:
                assignments = lookup_join(
                    labels, assignments.toDF("label", "community"), "label"
                ).drop("label")
            labels = label_checkpoints.save(assignments.toDF("node", "label"))
            if has_improved:
                graph, n_links = graph_checkpoints.save_counted(level.merged(members))
    communities = (
        assign_component_ids(edges, labels)
        .join(degrees, "node", "left")
        .fillna(0, ["degree"])
    )
    return communities.select(
        "node", "degree", F.col("component").alias("community"), "n_nodes"
    )


def _move_nodes(
    level: _GraphLevel, total: int, tolerance: float
) -> tuple[DataFrame, bool]:
    """Run the Louvain local moving phase on a graph whose edge weights sum to ``total``.

    Return the nodes with their ``community``, and whether the relative modularity gain exceeded ``tolerance``.
    """
    state_checkpoints = Checkpoints(level.session)
    trial_checkpoints = Checkpoints(level.session)
    state = _evaluate_moves(
        level, trial_checkpoints.save(level.singletons()), total, state_checkpoints
    )
    initial_modularity = state.modularity
    move_fraction = _MAX_MOVING_SHARE
    for iteration in itertools.count():
        min_gain = max(tolerance * state.modularity, 2 * 10.0**-_DECIMALS)
        if max(move_fraction * state.promise, state.best_promise) <= min_gain:
            return state.nodes, state.modularity - initial_modularity > min_gain
        is_sampled = (
            F.xxhash64(F.lit(iteration), "node", "degree") / 2.0**64 + 0.5
            < move_fraction
        )
        new_community = F.when(
            is_sampled | (F.col("node") == state.best_node), F.col("target")
        ).otherwise(F.col("community"))
        trial = _evaluate_moves(
            level,
            state.nodes.withColumn("community", new_community),
            total,
            trial_checkpoints,
        )
        gain = trial.modularity - state.modularity
        if gain <= 0:
            move_fraction /= 2
            continue
        if gain > move_fraction * state.promise / 2:
            move_fraction = min(2 * move_fraction, _MAX_MOVING_SHARE)
        state, state_checkpoints, trial_checkpoints = (
            trial,
            trial_checkpoints,
            state_checkpoints,
        )


def _evaluate_moves(
    level: _GraphLevel, members: DataFrame, total: int, checkpoints: Checkpoints
) -> _MoveEvaluation:
    with cached(
        members.groupBy("community").agg(
            F.count("*").alias("size"), F.sum("degree").alias("volume")
        )
    ) as stats:
        salting = Salting.for_counts(stats.drop("volume"))
        assignments = lookup_join(
            members,
            stats.drop("size"),
            "community",
            probe=salting,
            strategy="shuffle_hash",
        )
        best_moves, metrics = checkpoints.save_measured(
            level.best_moves(
                assignments.select("node", "readers", "community", "volume"), total
            ),
            modularity=F.round(F.sum("modularity"), _DECIMALS),
            promise=F.sum("promise"),
            best_promise=F.max("promise"),
            best_node=F.max_by("node", F.struct("promise", -F.col("degree"), "node")),
        )
    return _MoveEvaluation(best_moves, **metrics)


def _with_self_loops(hub_edges: DataFrame) -> DataFrame:
    """Add each hub's ``degree``, and a zero-weight self-loop so that the hub receives its own community label."""
    degrees = hub_edges.groupBy("dst").agg(F.sum("weight").alias("degree"))
    self_loops = degrees.select(
        F.col("dst").alias("src"), "dst", F.lit(0.0).alias("weight"), "degree"
    )
    return hub_edges.join(F.broadcast(degrees), "dst").unionByName(self_loops)


def _find_best_hub_moves(messages: DataFrame, total: int) -> DataFrame:
    """Compute the equivalent of :func:`reelmine.kernels.moves.best_moves` for nodes whose edges span partitions."""
    is_loop = F.col("src") == F.col("dst")
    is_own = F.col("is_own")
    degree = F.col("degree")
    volume = F.col("volume")
    community_weights = messages.groupBy("dst", degree, "community", volume).agg(
        F.sum("weight").alias("weight"),
        F.sum(F.when(is_loop, 0.0).otherwise(F.col("weight"))).alias("to_others"),
        F.bool_or(is_loop).alias("is_own"),
    )
    move_score = (
        F.col("to_others")
        - degree * F.when(is_own, volume - degree).otherwise(volume) / total
    )
    return aggregate_by_target(
        community_weights,
        degree=F.max(degree),
        community=F.max(F.when(is_own, F.col("community"))),
        target=F.max_by(
            "community", F.struct(move_score, is_own, F.xxhash64("community"))
        ),
        promise=2 * (F.max(move_score) - F.max(F.when(is_own, move_score))) / total,
        modularity=F.max(F.when(is_own, F.col("weight") - degree * volume / total))
        / total,
    )
