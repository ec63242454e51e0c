"""Incremental merges of new deliveries into stored tables.

Each ``store_*`` or ``init_*`` function initializes a folder from historical data, and the matching ``merge_*``
function applies a delivery to it. Merges are idempotent: a rerun, even after an interruption, never double-counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.dates import period_start
from reelmine.functions.fingerprints import fingerprint
from reelmine.jobs import inputs
from reelmine.jobs.result import JobResult
from reelmine.operators.catalog import (
    compute_catalog_upserts,
    catalog_from_lines,
    explode_totals_by_genre,
)
from reelmine.operators.genres import aggregate_movie_period_totals
from reelmine.operators.incremental import refresh_supports
from reelmine.operators.itemsets import MinSupport, filter_frequent, frequent_itemsets
from reelmine.operators.links import Transitions, read_layout_metadata
from reelmine.operators.pagerank import RankGraph
from reelmine.operators.ratings import (
    RATING_KEY,
    get_latest_ratings,
    compute_rating_upserts,
)
from reelmine.operators.skew import lookup_join
from reelmine.session import in_background, bind_to_session
from reelmine.sources.files import Location
from reelmine.sources.formats import parse_ratings
from reelmine.sources.quarantine import get_quarantine_table, validate_and_aggregate
from reelmine.sources.scratch import materialize_with_metrics
from reelmine.sources.tables import Table

_FILE_KEY = ["file_name", "content"]
_EDGE_KEY = ["src", "dst"]


def _with_latest_merge_outcome(table: Table) -> DataFrame:
    """Read the table, setting ``outcome`` to ``kept`` for rows that the latest merge did not write."""
    outcome = F.when(F.col("version") == table.version, F.col("outcome")).otherwise(
        "kept"
    )
    return table.read_with_version().withColumn("outcome", outcome).drop("version")


def store_ratings(ratings: DataFrame, folder: Location) -> None:
    """Initialize the ratings table with the latest rating per user and movie."""
    Table(folder, RATING_KEY).replace(
        get_latest_ratings(ratings).withColumn("outcome", F.lit("kept"))
    )


def merge_ratings(rating_lines: DataFrame, folder: Location) -> JobResult:
    """Upsert incoming ratings, writing only changed rows. A late-arriving rating never overwrites a newer one."""
    table = Table(folder, RATING_KEY)
    existing = table.read()
    incoming = inputs.validate_ratings(rating_lines, folder)
    table.upsert(compute_rating_upserts(existing, incoming.rows))
    return JobResult(_with_latest_merge_outcome(table), incoming.figures("ratings"))


def init_catalog_table(catalog: DataFrame, folder: Location) -> None:
    """Initialize the catalog table from the current catalog."""
    Table(folder, ["movie_id"]).replace(catalog.withColumn("outcome", F.lit("kept")))


def merge_catalog(catalog_lines: DataFrame, folder: Location) -> JobResult:
    """Upsert incoming genre and title lines. Each line updates only the attribute it provides."""
    table = Table(folder, ["movie_id"])
    existing = table.read()
    incoming = inputs.validate_catalog(catalog_lines, folder)
    table.upsert(compute_catalog_upserts(existing, catalog_from_lines(incoming.rows)))
    return JobResult(_with_latest_merge_outcome(table), incoming.figures("catalog"))


def _genre_totals_by_file(movie_totals: DataFrame, catalog: DataFrame) -> DataFrame:
    return (
        explode_totals_by_genre(movie_totals, catalog)
        .groupBy(*_FILE_KEY, "genre", "period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )


def _publish_genre_summary(contributions: Table, folder: Location) -> DataFrame:
    n_added = F.when(F.col("file_name").isNotNull(), F.col("n_ratings")).otherwise(0)
    summary = Table(folder / "summary")
    summary.replace(
        contributions.read()
        .groupBy("genre", "period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum(n_added).alias("n_added"),
            (F.sum("rating_sum") / F.sum("n_ratings")).alias("avg_rating"),
        )
    )
    return summary.read()


def store_genre_summary(
    ratings: DataFrame, catalog: DataFrame, folder: Location
) -> None:
    """Aggregate historical ratings by genre and period into ``folder/summary``.

    ``folder/contributions`` stores the same totals separately for the history and for each delivered file,
    so it also tracks which files have been applied.
    """
    history = aggregate_movie_period_totals(ratings).withColumns(
        dict.fromkeys(_FILE_KEY, F.lit(None).cast("string"))
    )
    contributions = Table(folder / "contributions")
    contributions.replace(_genre_totals_by_file(history, catalog))
    _publish_genre_summary(contributions, folder)


def merge_genre_summary(
    rating_lines: DataFrame, catalog: DataFrame, folder: Location
) -> JobResult:
    """Add ratings from files not yet applied to the summary, without rescanning historical ratings.

    Files are deduplicated by name and a fingerprint of their valid lines, so new content under a reused name
    is a new delivery and counts in full. The metrics include the number of skipped files and ratings.
    """
    contributions = Table(folder / "contributions")
    applied = (
        contributions.read()
        .select(*_FILE_KEY, F.lit(True).alias("is_applied"))
        .distinct()
    )
    group_keys = {
        "file": F.col("file_name"),
        "movie_id": F.col("movie_id"),
        "period": period_start(F.col("ts")),
    }
    aggs = {"rating_sum": F.sum("rating"), "fingerprint": fingerprint("line")}
    incoming = validate_and_aggregate(
        parse_ratings(rating_lines),
        group_keys,
        get_quarantine_table(folder, "ratings"),
        **aggs
    )
    totals = incoming.rows.withColumnsRenamed(
        {"file": "file_name", "n_lines": "n_ratings"}
    )

    content_hash = F.sum("fingerprint").cast("string").alias("content")
    files, skip_metrics = materialize_with_metrics(
        totals.groupBy("file_name")
        .agg(content_hash, F.sum("n_ratings").alias("n"))
        .join(applied, _FILE_KEY, "left"),
        files_skipped=F.count("is_applied"),
        ratings_skipped=F.coalesce(
            F.sum(F.when(F.col("is_applied"), F.col("n"))), F.lit(0)
        ),
    )
    new_totals = lookup_join(
        totals,
        files.filter(F.col("is_applied").isNull()).select(_FILE_KEY),
        "file_name",
    )
    contributions.append(_genre_totals_by_file(new_totals, catalog))
    return JobResult(
        _publish_genre_summary(contributions, folder),
        {**incoming.figures("ratings"), **skip_metrics},
    )


def store_itemsets(
    baskets: DataFrame, folder: Location, support: MinSupport, max_size: int
) -> None:
    """Store the baskets in ``folder/baskets`` and their frequent itemsets in ``folder/itemsets``."""
    history = Table(folder / "baskets")
    history.replace(
        baskets.select("movie_ids", F.lit(None).cast("string").alias("delivery")),
        deliveries=[],
    )
    n_baskets = history.read().count()
    Table(folder / "itemsets", ["movie_ids"]).replace(
        frequent_itemsets(history.read(), support.of(n_baskets), max_size),
        n_baskets=n_baskets,
        deliveries=[],
        support=[support.at_least, support.one_in],
        max_size=max_size,
    )


def merge_itemsets(
    basket_lines: DataFrame, delivery_id: str, folder: Location
) -> JobResult:
    """Update the stored itemsets with a delivery's baskets, unless ``delivery_id`` was already applied.

    Return ``(movie_ids, support_before, support_after, outcome)`` for itemsets that are frequent before or
    after the merge, where ``outcome`` is ``entered``, ``left`` or ``stayed``.
    """
    history = Table(folder / "baskets")
    itemsets = Table(folder / "itemsets", ["movie_ids"])
    existing = itemsets.read()
    metadata = itemsets.notes
    applied_ids = metadata["deliveries"]
    support = MinSupport(*metadata["support"])
    baskets = inputs.validate_baskets(basket_lines, folder)
    n_baskets = metadata["n_baskets"] + (
        0 if delivery_id in applied_ids else baskets.n_accepted
    )
    old_minimum = support.of(metadata["n_baskets"])
    new_minimum = support.of(n_baskets)

    if delivery_id in applied_ids:
        supports = existing.withColumn("support_before", F.col("support"))
    else:
        # Stored baskets are counted only once their delivery ID is committed to the itemsets table.
        if delivery_id not in history.notes["deliveries"]:
            stored_ids = [*history.notes["deliveries"], delivery_id]
            history.append(
                baskets.rows.withColumn("delivery", F.lit(delivery_id)),
                deliveries=stored_ids,
            )
        old_baskets = history.read().filter(
            F.col("delivery").isNull() | F.col("delivery").isin(applied_ids)
        )
        supports = refresh_supports(
            existing,
            old_baskets,
            baskets.rows,
            old_minimum=old_minimum,
            new_minimum=new_minimum,
            max_size=metadata["max_size"],
        )
        itemsets.upsert(
            filter_frequent(supports, new_minimum).select("movie_ids", "support"),
            deleted=supports.filter(
                (F.col("support_before") >= old_minimum)
                & (F.col("support") < new_minimum)
            ),
            n_baskets=n_baskets,
            deliveries=[*applied_ids, delivery_id],
        )

    was_frequent = F.col("support_before") >= old_minimum
    is_frequent = F.col("support") >= new_minimum
    outcome = (
        F.when(was_frequent & is_frequent, "stayed")
        .when(is_frequent, "entered")
        .otherwise("left")
    )
    changes = supports.filter(was_frequent | is_frequent).select(
        "movie_ids",
        "support_before",
        F.col("support").alias("support_after"),
        outcome.alias("outcome"),
    )
    return JobResult(
        changes, {**baskets.figures("baskets"), "min_support": new_minimum}
    )


def _layout_folder(edges: Table) -> Location:
    return edges.folder / "_layouts" / edges.version


def _get_or_create_layout(edges: Table) -> Location:
    """Return the location of the bucketed layout for the table's current version, building it if missing."""
    layout = _layout_folder(edges)
    if read_layout_metadata(layout) is None:
        with Transitions(edges.read()) as transitions:
            transitions.save(layout)
    return layout


def store_ranks(
    graph: DataFrame, folder: Location, damping: float, iterations: int
) -> None:
    """Store a graph and its bucketed layout in ``folder/edges``, and its ranks in ``folder/ranks``."""
    edges = Table(folder / "edges", _EDGE_KEY)
    edges.replace(graph)
    with RankGraph(
        edges.read(), damping, edges.read().count()
    ) as rank_graph, in_background(folder.spark) as submit:
        submit(rank_graph.save, _layout_folder(edges))
        Table(folder / "ranks").replace(rank_graph.run(iterations), damping=damping)


def merge_crawl(edge_lines: DataFrame, folder: Location, iterations: int) -> JobResult:
    """Replace the out-edges of every crawled source and warm-start PageRank from the stored ranks.

    The new rank table has columns ``(node, old_rank, rank)``. A crawl with the same edges as the last merged
    one is skipped. A crawl that matches an older one is still merged, since pages can revert.

    Only changes are written to the edge table, and existing edges stay in their buckets. They are reshuffled
    only when the graph, or one of its hubs, exceeds the layout's capacity.
    """
    edges = Table(folder / "edges", _EDGE_KEY)
    ranks = Table(folder / "ranks")
    old_ranks = ranks.read().select("node", "rank")
    crawl = inputs.validate_graph(edge_lines, folder)
    content_hash = str(crawl.rows.agg(fingerprint("src", "dst", "n_edges")).first()[0])
    is_duplicate = content_hash == ranks.notes.get(
        "crawl"
    ) and edges.version == ranks.notes.get("edges_version")
    if not is_duplicate:
        with Transitions(_get_or_create_layout(edges)) as transitions:
            # Bucketed reads are only guaranteed in the layout's own Spark session.
            crawled_edges = bind_to_session(crawl.rows, transitions.rows.sparkSession)
            edges.upsert(crawled_edges, deleted=transitions.replaced_by(crawled_edges))
            if transitions.has_room_for(crawled_edges):
                transitions.save_with(crawled_edges, _layout_folder(edges))
        with RankGraph(
            _get_or_create_layout(edges), ranks.notes["damping"]
        ) as merged_graph:
            new_ranks = merged_graph.run(iterations, old_ranks)
        joined_ranks = new_ranks.join(
            old_ranks.withColumnRenamed("rank", "old_rank"), "node", "left"
        )
        ranks.replace(
            joined_ranks.select("node", "old_rank", "rank"),
            crawl=content_hash,
            edges_version=edges.version,
        )
    return JobResult(
        ranks.read(), {**crawl.figures("edges"), "crawls_skipped": int(is_duplicate)}
    )
