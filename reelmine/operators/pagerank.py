"""PageRank (Page et al., 1999) and related link analysis on a graph ``(src, dst, n_edges)``.

In the basic variant, :class:`RankGraph`, N is the number of source nodes, each of which starts at 1/N. An
iteration sets a node's rank to ``(1 - damping) / N`` plus ``damping`` times its incoming rank. Dangling nodes
(no out-edges) propagate nothing and ranks are not normalised, so they need not sum to 1. Rank tables contain only
the nodes with an in-edge, since every other node has a rank of exactly ``(1 - damping) / N``.
"""

import itertools
import logging
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.operators.links import (
    Links,
    Transitions,
    count_edges,
    nodes,
    aggregate_by_target,
)
from reelmine.sources.files import Location
from reelmine.sources.scratch import Checkpoints, materialize, materialize_with_count

log = logging.getLogger(__name__)

ITERATIONS_PER_CHECKPOINT = 5
# The iteration count in the active-node predicate is rounded up to a multiple of this, so the predicate rarely changes.
_HORIZON = 64
# A node becomes inactive only well below the convergence threshold, so reactivating it does not delay convergence.
_INACTIVE_SHARE = 0.25
_ITERATIONS_PER_CONVERGENCE_CHECK = 2 * ITERATIONS_PER_CHECKPOINT


def _check_damping(damping: float) -> None:
    if not 0 <= damping <= 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")


def _check_iterations(iterations: int) -> None:
    if iterations < 1:
        raise ValueError(f"at least one iteration must run, not {iterations}")


def _inflow(value: Column | float) -> Column:
    return F.sum(F.col("weight") * value)


class RankGraph(Transitions):
    """A graph prepared for basic PageRank iterations."""

    def __init__(
        self, graph: DataFrame | Location, damping: float, n_saved: int | None = None
    ) -> None:
        _check_damping(damping)
        super().__init__(graph, n_saved)
        self._spark = graph.spark if isinstance(graph, Location) else graph.sparkSession
        self.damping = damping
        self.start_rank = 1 / max(1, self.out_degrees.count())
        self.base_rank = (1 - damping) * self.start_rank

    def initial_ranks(self) -> DataFrame:
        """Return the initial ``(node, rank)`` of every source node."""
        return self.out_degrees.select("node", F.lit(self.start_rank).alias("rank"))

    def step(self, ranks: DataFrame | None) -> DataFrame:
        """Build the plan for ``(node, rank)`` after one iteration from ``ranks``, or from the initial ranks if None."""
        if ranks is None:
            links = self.rows
            previous_rank = F.lit(self.start_rank)
        else:
            links = self.carry(ranks, "left")
            previous_rank = F.coalesce("rank", F.lit(self.base_rank))
        return aggregate_by_target(
            links, rank=self.base_rank + self.damping * _inflow(previous_rank)
        )

    def run(self, iterations: int, ranks: DataFrame | None = None) -> DataFrame:
        """Return the ranks after ``iterations`` further iterations."""
        _check_iterations(iterations)
        checkpoints = Checkpoints(self._spark)
        for iteration in range(1, iterations + 1):
            ranks = self.step(ranks)
            if iteration == iterations or iteration % ITERATIONS_PER_CHECKPOINT == 0:
                ranks = checkpoints.save(ranks)
        return ranks

    def history(self, iterations: int) -> list[DataFrame]:
        """Return the initial ranks followed by the ranks after each iteration."""
        _check_iterations(iterations)
        history = [Checkpoints(self._spark).save(self.initial_ranks())]
        for _ in range(iterations):
            history.append(Checkpoints(self._spark).save(self.step(history[-1])))
        return history


def pagerank(
    graph: DataFrame, damping: float, iterations: int, start: DataFrame | None = None
) -> DataFrame:
    """Return ``(node, rank)`` after a fixed number of iterations, optionally resuming from the ranks in ``start``."""
    with RankGraph(graph, damping) as rank_graph:
        return rank_graph.run(iterations, start)


def union_rank_history(ranks: Sequence[DataFrame], first: int = 1) -> DataFrame:
    """Union successive rank tables into ``(iteration, node, rank)``, numbering the iterations from ``first``."""
    tagged = (
        df.select(F.lit(iteration).alias("iteration"), "*")
        for iteration, df in enumerate(ranks, first)
    )
    return reduce(DataFrame.unionByName, tagged)


def compute_rank_changes(
    graph: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Return ``total_rank``, ``total_change`` and ``max_change`` across all nodes for each iteration."""
    with RankGraph(graph, damping) as rank_graph:
        history = union_rank_history(rank_graph.history(iterations), first=0)

    def get_rank_at(iteration: int) -> Column:
        stored_rank = F.max(F.when(F.col("iteration") == iteration, F.col("rank")))
        return F.coalesce(
            stored_rank, F.lit(rank_graph.base_rank if iteration else 0.0)
        )

    node_histories = history.groupBy("node").agg(
        F.array(*map(get_rank_at, range(iterations + 1))).alias("ranks")
    )
    iteration_ranks = node_histories.select(
        "ranks", F.posexplode("ranks").alias("iteration", "rank")
    )
    change = F.abs(F.col("rank") - F.get("ranks", F.col("iteration") - 1))
    return (
        iteration_ranks.filter(F.col("iteration") > 0)
        .groupBy("iteration")
        .agg(
            F.sum("rank").alias("total_rank"),
            F.sum(change).alias("total_change"),
            F.max(change).alias("max_change"),
        )
    )


class ConvergedRanks(NamedTuple):
    """The ranks of all nodes, the iteration count, and the normalised sum of the unpropagated residuals."""

    ranks: DataFrame
    iterations: int
    last_change: float


def compute_converged_ranks(
    graph: DataFrame, damping: float, tolerance: float
) -> ConvergedRanks:
    """Compute the stationary ranks, which sum to 1, each within a relative error of ``tolerance``.

    Redistributing the rank of dangling nodes uniformly only rescales the solution, so that rank is dropped and the
    result is normalised once. Every node starts with a ``mass`` of 1, and its ``residual`` is the mass it has not yet
    propagated. Only nodes with a significant residual are active, so late iterations use few links (McSherry, 2005).

    Convergence criterion: if after t iterations no residual exceeds e + e * mass / (t + 1), all residuals together
    would increase any node's mass by a fraction of at most 2e.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "convergence needs a damping from 0 to below 1 and a positive tolerance"
        )
    state_checkpoints = Checkpoints(graph.sparkSession)
    update_checkpoints = Checkpoints(graph.sparkSession)
    graph, n_links = materialize_with_count(graph.select("src", "dst", "n_edges"))
    state, n_nodes = materialize_with_count(
        nodes(graph).withColumns({"mass": F.lit(1.0), "residual": F.lit(1.0)})
    )
    threshold = tolerance / (1 + tolerance) / 2
    # A self-loop with a null weight carries each node's state into the next iteration.
    with Transitions(
        graph.union(state.select("node", "node", F.lit(None))), n_links + n_nodes
    ) as links:
        for iteration in itertools.count(
            _ITERATIONS_PER_CONVERGENCE_CHECK, _ITERATIONS_PER_CONVERGENCE_CHECK
        ):
            scaled_residual = F.col("residual") / (
                1 + F.col("mass") / (_HORIZON * (iteration // _HORIZON + 1))
            )
            is_active = scaled_residual > _INACTIVE_SHARE * threshold
            updates = update_checkpoints.save(
                _propagate_residuals(links, state.filter(is_active), is_active, damping)
            )
            state, metrics = state_checkpoints.save_measured(
                _merge_rank_state(state, updates, is_active),
                excess=F.max(scaled_residual),
                mass=F.sum("mass"),
                change=F.sum("residual"),
            )
            if (metrics["excess"] or 0.0) <= threshold:
                break

    total_mass = metrics["mass"] or 1.0
    last_change = (metrics["change"] or 0.0) / total_mass
    log.info(
        "ranks converged after %d iterations; the last changed them by %g",
        iteration,
        last_change,
    )
    return ConvergedRanks(
        state.select("node", (F.col("mass") / total_mass).alias("rank")),
        iteration,
        last_change,
    )


def _propagate_residuals(
    links: Transitions, state: DataFrame, is_active: Column, damping: float
) -> DataFrame:
    """Run the iterations between two convergence checks on the nodes in ``state`` and the nodes they reach."""
    is_self_loop = F.col("weight").isNull()
    contribution = damping * F.col("weight") * F.col("residual")
    mass = F.sum(F.when(is_self_loop, F.col("mass")).otherwise(contribution))
    residual = F.sum(
        F.when(~is_self_loop, contribution)
        .when(is_active, 0.0)
        .otherwise(F.col("residual"))
    )
    for _ in range(_ITERATIONS_PER_CONVERGENCE_CHECK):
        state = aggregate_by_target(
            links.carry(state).filter(is_self_loop | is_active),
            mass=mass,
            residual=residual,
        )
    return state


def _merge_rank_state(
    state: DataFrame, updates: DataFrame, is_active: Column
) -> DataFrame:
    """Merge ``updates`` into ``state``, replacing the values of active nodes and adding to those of inactive nodes."""
    update = F.col("new")
    joined = state.join(
        updates.select("node", F.struct("mass", "residual").alias("new")),
        "node",
        "left",
    )
    sums = {
        name: F.when(is_active, 0.0).otherwise(F.col(name)) + F.zeroifnull(update[name])
        for name in ("mass", "residual")
    }
    return joined.withColumns(sums).drop("new")


def get_top_ranked(ranks: DataFrame, n: int) -> DataFrame:
    """Return ``(node, place, rank)`` for the ``n`` highest-ranked nodes, breaking ties by smallest node id."""
    top_nodes = ranks.orderBy(F.desc("rank"), "node").limit(n)
    ranking = top_nodes.agg(
        F.sort_array(F.collect_list(F.struct(-F.col("rank"), "node", "rank"))).alias(
            "chart"
        )
    )
    return ranking.select(F.posexplode("chart")).select(
        "col.node", (F.col("pos") + 1).alias("place"), "col.rank"
    )


def get_most_linked_nodes(graph: DataFrame, n: int) -> list[int]:
    """Return the ``n`` nodes linked from the most distinct sources, breaking ties by smallest node id."""
    endpoints = graph.select(
        F.posexplode(F.array("src", "dst")).alias("is_target", "node")
    )
    in_degrees = endpoints.groupBy("node").agg(F.sum("is_target").alias("n_sources"))
    return [
        row.node
        for row in in_degrees.orderBy(F.desc("n_sources"), "node").limit(n).collect()
    ]


def personalized_ranks(
    graph: DataFrame, trusted: Sequence[int], damping: float, iterations: int
) -> DataFrame:
    """Return ``(node, is_trusted, rank)``, sending all teleports and the rank of dangling nodes to ``trusted``."""
    _check_damping(damping)
    _check_iterations(iterations)

    def compute_rank(node_col: str, inflow: Column, teleport_mass: float) -> Column:
        teleport = F.when(
            F.col(node_col).isin(list(trusted)), teleport_mass / max(1, len(trusted))
        ).otherwise(0.0)
        return damping * inflow + teleport

    checkpoints = Checkpoints(graph.sparkSession)
    with Transitions(graph) as links:
        messages, inflow, teleport_mass = links.rows, F.lit(0.0), 1.0
        for _ in range(iterations):
            flows = aggregate_by_target(
                messages, inflow=_inflow(compute_rank("src", inflow, teleport_mass))
            )
            flows, totals = checkpoints.save_measured(
                flows.filter(F.col("inflow") > 0), inflow=F.sum("inflow")
            )
            # Ranks sum to 1, so any mass not propagated along a link teleports to the trusted nodes.
            teleport_mass = 1 - damping * (totals["inflow"] or 0.0)
            messages, inflow = links.carry(flows, "left"), F.coalesce(
                "inflow", F.lit(0.0)
            )
    is_trusted = F.col("node").isin(list(trusted))
    return (
        nodes(graph)
        .join(flows, "node", "left")
        .select(
            "node",
            is_trusted.alias("is_trusted"),
            compute_rank("node", inflow, teleport_mass).alias("rank"),
        )
    )


def hubs_and_authorities(graph: DataFrame, iterations: int) -> DataFrame:
    """Return the HITS scores ``(node, hub, authority)``, each normalised to a maximum of 1 (Kleinberg, 1999).

    Each update is linear, so normalising the hub scores can be deferred to the end without changing the result.
    """
    _check_iterations(iterations)
    spark = graph.sparkSession
    score = F.sum(F.col("n_edges") * F.col("score"))

    def normalize_scores(scores: DataFrame, checkpoints: Checkpoints) -> DataFrame:
        checkpointed, metrics = checkpoints.save_measured(
            scores, greatest=F.max("score")
        )
        return checkpointed.withColumn(
            "score", F.col("score") / (metrics["greatest"] or 1.0)
        )

    checkpoints = Checkpoints(spark)
    with Links(graph) as forward, forward.reversed() as backward:
        hub_messages = forward.rows.withColumn("score", F.lit(1.0))
        for _ in range(iterations):
            authorities = normalize_scores(
                aggregate_by_target(hub_messages, score=score), checkpoints
            )
            hubs = aggregate_by_target(backward.carry(authorities), score=score)
            hub_messages = forward.carry(hubs)
        hubs = normalize_scores(hubs, Checkpoints(spark))
    joined = hubs.toDF("node", "hub").join(
        authorities.toDF("node", "authority"), "node", "full"
    )
    return joined.fillna(0.0, ["hub", "authority"])


def rank_with_in_degrees(
    edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Return ``(node, in_degree, rank)`` for every node with an in-edge, given one row per edge."""
    graph = materialize(count_edges(edges))
    return aggregate_by_target(graph, in_degree=F.sum("n_edges")).join(
        pagerank(graph, damping, iterations), "node"
    )
