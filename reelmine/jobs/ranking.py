"""PageRank jobs with text input and output, and graph preprocessing."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame

from reelmine.jobs.inputs import validate_graph
from reelmine.jobs.result import JobResult
from reelmine.operators.connectivity import dead_end_layers, without_dead_ends
from reelmine.operators.links import read_layout_metadata
from reelmine.operators.pagerank import ITERATIONS_PER_CHECKPOINT, RankGraph
from reelmine.session import in_background
from reelmine.sources.files import Location
from reelmine.sources.runs import list_completed_steps, open_run
from reelmine.sources.scratch import cached
from reelmine.sources.tables import Table
from reelmine.sources.textfiles import read_ranks, write_node_values


def save_ranks(graph: RankGraph, output: Location, iterations: int) -> None:
    """Write the out-degrees to ``output/0`` and the ranks after iteration n to ``output/n``.

    Ranks are cached on the executors, partitioned for the next iteration, and written as text from that cache.
    The text is read back only to resume a run, and every few iterations to truncate the lineage. Folders completed
    by a previous run are left untouched, and a partially written one is rewritten.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration must run, not {iterations}")
    open_run(output, damping=graph.damping)

    def write_if_incomplete(df: DataFrame, folder: Location) -> None:
        if not folder.is_finished():
            folder.set_aside()
            write_node_values(df, folder)

    with in_background(output.spark, ITERATIONS_PER_CHECKPOINT + 1) as submit:
        submit(write_if_incomplete, graph.out_degrees, output / 0)
        for n_completed in range(
            len(list_completed_steps(output, iterations)),
            iterations,
            ITERATIONS_PER_CHECKPOINT,
        ):
            ranks, futures = (
                read_ranks(output / n_completed) if n_completed else None
            ), []
            with ExitStack() as cache_stack:
                for iteration in range(
                    n_completed + 1,
                    min(n_completed + ITERATIONS_PER_CHECKPOINT, iterations) + 1,
                ):
                    ranks = cache_stack.enter_context(cached(graph.step(ranks)))
                    futures.append(
                        submit(write_if_incomplete, ranks, output / iteration)
                    )
                for future in futures:
                    future.result()


def run_or_resume_pagerank(
    read_graph: Callable[[], JobResult],
    output: Location,
    damping: float,
    iterations: int,
) -> JobResult:
    """Run or resume :func:`save_ranks` on the graph from ``read_graph``, returning the ranks and input metrics.

    The first run also saves the graph's layout as a bucketed table. Later runs reuse it to avoid reading,
    parsing and shuffling the input edges again.
    """
    layout = output / "_layout"
    metrics = read_layout_metadata(layout)
    if metrics is None:
        edges = read_graph()
        metrics, n_edges = edges.figures, edges.figures.get("edges_accepted")
        with RankGraph(edges.rows, damping, n_edges) as graph, in_background(
            output.spark
        ) as submit:
            submit(lambda: graph.save(layout, **metrics))
            save_ranks(graph, output, iterations)
    else:
        with RankGraph(layout, damping) as graph:
            save_ranks(graph, output, iterations)
    return JobResult(read_ranks(output / iterations), metrics)


def pagerank(
    edge_lines: DataFrame,
    output: Location,
    damping: float,
    iterations: int,
    resume: bool = False,
) -> JobResult:
    """Write ``node,degree`` lines to ``output/0`` and ``node,rank`` lines to one folder per iteration."""
    if not resume:
        output.require_absent()

    def read_graph() -> JobResult:
        edges = validate_graph(edge_lines, output)
        return JobResult(edges.rows, edges.figures("edges"))

    return run_or_resume_pagerank(read_graph, output, damping, iterations)


def remove_dead_ends(edges: DataFrame, output: Location) -> JobResult:
    """Remove dead ends (dangling nodes), write the remaining edges as a table, and return the removed layers."""
    layers = dead_end_layers(edges)
    Table(output).replace(without_dead_ends(edges, layers))
    return JobResult(layers, {})
