"""Plans for ranking nodes and analyzing the structure of the link graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.jobs import merging, ranking
from reelmine.jobs.result import JobResult
from reelmine.operators import connectivity, links, paths, triangles
from reelmine.operators import pagerank as ranks
from reelmine.operators.catalog import with_titles
from reelmine.operators.ratings import build_next_movie_edges
from reelmine.plans.data import DataFolder, log_and_get_rows
from reelmine.sources.runs import list_completed_steps
from reelmine.sources.scratch import materialize, new_scratch_location
from reelmine.sources.textfiles import read_ranks

DAMPING = 0.8


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five PageRank iterations on the raw edge input and return the ranks of the destination nodes."""
    lines = DataFolder(spark, data_dir).table("edge_lines")
    return log_and_get_rows(
        ranking.pagerank(lines, new_scratch_location(spark), DAMPING, iterations=5)
    )


def resume_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three PageRank iterations on the stored edges, resume up to six, and return the full rank history."""
    output_dir = new_scratch_location(spark)
    for iterations in (3, 6):
        ranking.run_or_resume_pagerank(
            lambda: JobResult(DataFolder(spark, data_dir).graph(), {}),
            output_dir,
            DAMPING,
            iterations,
        )
    return ranks.union_rank_history(
        [
            read_ranks(step_dir)
            for step_dir in list_completed_steps(output_dir, iterations)
        ]
    )


def refresh_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming crawl into the stored graph, run three more iterations, and return old and new ranks."""
    data = DataFolder(spark, data_dir)
    table_dir = new_scratch_location(spark)
    merging.store_ranks(data.graph(), table_dir, DAMPING, iterations=5)
    return log_and_get_rows(
        merging.merge_crawl(data.table("edge_lines"), table_dir, iterations=3)
    )


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source node's stored out-edges, across which its rank is distributed."""
    return links.out_degrees(
        DataFolder(spark, data_dir).edges().withColumn("n_edges", F.lit(1))
    )


def transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's transition weight: the fraction of its source node's rank that it propagates."""
    return links.transition_weights(materialize(DataFolder(spark, data_dir).graph()))


def movie_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on a graph that links each rated movie to the next movie the same user rated."""
    data = DataFolder(spark, data_dir)
    ranks_df = ranks.rank_with_in_degrees(
        build_next_movie_edges(data.ratings()), DAMPING, iterations=5
    )
    ranks_with_titles = with_titles(
        ranks_df.withColumnRenamed("node", "movie_id"), data.catalog()
    )
    return ranks_with_titles.select("movie_id", "title", "in_degree", "rank")


def pagerank_round_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rank deltas and remaining rank mass for each of ten PageRank iterations."""
    return ranks.compute_rank_changes(
        DataFolder(spark, data_dir).graph(), DAMPING, iterations=10
    )


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all node ranks as a probability distribution, each within 0.1% of its stationary value."""
    return ranks.compute_converged_ranks(
        DataFolder(spark, data_dir).graph(), DAMPING, tolerance=0.001
    ).ranks


def approx_top_ranked_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 nodes by approximate PageRank, each rank within 10% of its stationary value."""
    approx_result = ranks.compute_converged_ranks(
        DataFolder(spark, data_dir).graph(), DAMPING, tolerance=0.1
    )
    return ranks.get_top_ranked(approx_result.ranks, 100)


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten personalized PageRank iterations, seeded with the ten nodes that have the most distinct in-neighbors."""
    graph = materialize(DataFolder(spark, data_dir).graph())
    return ranks.personalized_ranks(
        graph, ranks.get_most_linked_nodes(graph, 10), DAMPING, iterations=10
    )


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's hub and authority scores after five HITS iterations."""
    return ranks.hubs_and_authorities(DataFolder(spark, data_dir).graph(), iterations=5)


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's weakly connected components, between which no rank propagates."""
    return connectivity.find_connected_components(DataFolder(spark, data_dir).edges())


def dead_end_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove dead ends (dangling nodes), which leak rank, and return them by removal layer."""
    return log_and_get_rows(
        ranking.remove_dead_ends(
            DataFolder(spark, data_dir).edges(), new_scratch_location(spark)
        )
    )


def rank_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components and flag spider traps, which have no outgoing edges and accumulate rank."""
    return connectivity.find_spider_traps(DataFolder(spark, data_dir).edges())


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's triangle count and clustering coefficient, which distinguish link farms from hubs."""
    return triangles.count_triangles(DataFolder(spark, data_dir).edges())


def shortest_link_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shortest paths (hop count and predecessor) from the ten nodes with the most distinct in-neighbors."""
    graph = materialize(DataFolder(spark, data_dir).graph())
    return paths.find_shortest_paths(graph, ranks.get_most_linked_nodes(graph, 10))
