"""Test that merges are idempotent and safe to retry after an interruption. All input batches are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmine.jobs import merging
from reelmine.operators.itemsets import MinSupport
from reelmine.operators.links import Transitions, count_edges
from reelmine.sources.quarantine import get_quarantine_table
from reelmine.sources.tables import Table
from tests.helpers import (
    BASKETS_SCHEMA,
    CATALOG_SCHEMA,
    EDGES_SCHEMA,
    RATINGS_SCHEMA,
    rows,
)


def test_late_ratings_never_overwrite_newer_ones(
    frame, lines, output, stop_before_commit
):
    stored = [("a", 1, 1.0, 100), ("a", 2, 1.0, 100), ("a", 3, 1.0, 100)]
    merging.store_ratings(frame([*stored, ("a", 1, 5.0, 50)], RATINGS_SCHEMA), output)
    batch = lines("a,1,2,99", "a,2,5,100", "a,02,3,100", "b,1,4,1", "broken")

    stop_before_commit(output)
    with pytest.raises(InterruptedError):
        merging.merge_ratings(batch, output)
    assert rows(Table(output).read().drop("outcome")) == stored

    merged = rows(merging.merge_ratings(batch, output).rows)
    assert merged == [
        ("a", 1, 1.0, 100, "kept"),
        ("a", 2, 3.0, 100, "replaced"),
        ("a", 3, 1.0, 100, "kept"),
        ("b", 1, 4.0, 1, "inserted"),
    ]
    rerun = merging.merge_ratings(batch, output)
    assert rows(rerun.rows.drop("outcome")) == [row[:-1] for row in merged]
    assert rerun.figures == {"ratings_accepted": 4, "ratings_rejected": 1}


def test_catalog_upsert_updates_only_supplied_attribute(frame, lines, output):
    merging.init_catalog_table(
        frame([(1, "Old", ["A"]), (2, "Same", None)], CATALOG_SCHEMA), output
    )
    batch = lines("1,New", "2,Same", "3,Third").withColumn("kind", F.lit("titles"))
    merged = rows(merging.merge_catalog(batch, output).rows)
    assert merged == [
        (1, "New", ["A"], "updated"),
        (2, "Same", None, "kept"),
        (3, "Third", None, "inserted"),
    ]
    assert rows(merging.merge_catalog(batch, output).rows) == [
        (*row[:-1], "kept") for row in merged
    ]


def test_genre_summary_merge_skips_already_processed_files(frame, lines, output):
    catalog = frame([(1, None, ["A"])], CATALOG_SCHEMA)
    merging.store_genre_summary(
        frame([("a", 1, 1.0, 0)], RATINGS_SCHEMA), catalog, output
    )
    monday = lines("b,1,2,5").withColumn("file_name", F.lit("monday"))
    tuesday = lines("b,1,6,5").withColumn("file_name", F.lit("tuesday"))
    assert rows(merging.merge_genre_summary(monday, catalog, output).rows) == [
        ("A", 1970, 2, 1, 1.5)
    ]
    combined = monday.unionByName(tuesday)
    summary, metrics = merging.merge_genre_summary(combined, catalog, output)
    assert rows(summary) == [("A", 1970, 3, 2, 3.0)]
    assert metrics == {
        "ratings_accepted": 2,
        "ratings_rejected": 0,
        "files_skipped": 1,
        "ratings_skipped": 1,
    }


def test_reused_file_name_merges_new_content_and_preserves_quarantined_rows(
    frame, lines, output
):
    catalog = frame([(1, None, ["A"])], CATALOG_SCHEMA)
    merging.store_genre_summary(frame([], RATINGS_SCHEMA), catalog, output)
    for raw_lines in (["b,1,2,5", "bad"], ["b,1,6,5", "worse"], ["b,1,2,5", "bad"]):
        summary, _ = merging.merge_genre_summary(
            lines(*raw_lines).withColumn("file_name", F.lit("today")), catalog, output
        )
    assert rows(summary) == [("A", 1970, 2, 2, 4.0)]
    assert rows(get_quarantine_table(output, "ratings").read().select("line")) == [
        ("bad",),
        ("worse",),
    ]


def test_itemset_merge_adds_and_removes_itemsets_once_per_batch(
    frame, lines, output, stop_before_commit
):
    merging.store_itemsets(
        frame(zip([[1, 2], [1, 2], [3]]), BASKETS_SCHEMA),
        output,
        MinSupport(2, one_in=2),
        2,
    )
    batch = lines("a,1,3", "b,1,3", "c,3,1")

    stop_before_commit(output / "itemsets")
    with pytest.raises(InterruptedError):
        merging.merge_itemsets(batch, "monday", output)
    assert rows(merging.merge_itemsets(batch, "monday", output).rows) == [
        ([1], 2, 5, "stayed"),
        ([1, 2], 2, 2, "left"),
        ([1, 3], 0, 3, "entered"),
        ([2], 2, 2, "left"),
        ([3], 1, 4, "entered"),
    ]
    merging.merge_itemsets(batch, "monday", output)
    assert rows(Table(output / "itemsets").read()) == [([1], 5), ([1, 3], 3), ([3], 4)]
    assert Table(output / "baskets").read().count() == 6


def test_crawl_merge_replaces_out_edges_of_crawled_sources_exactly_once(
    frame, lines, output, stop_before_commit
):
    merging.store_ranks(
        count_edges(frame([(1, 2), (1, 3), (2, 1)], EDGES_SCHEMA)),
        output,
        damping=0.8,
        iterations=1,
    )
    stop_before_commit(output / "ranks")
    with pytest.raises(InterruptedError):
        merging.merge_crawl(lines("1 4", "1 4"), output, iterations=1)
    for n_skipped in (0, 1):
        assert (
            merging.merge_crawl(lines("1 4", "1 4"), output, iterations=1).figures[
                "crawls_skipped"
            ]
            == n_skipped
        )
    assert rows(Table(output / "edges").read()) == [(1, 4, 2), (2, 1, 1)]
    assert rows(Table(output / "ranks").read()) == [
        (1, 0.5, pytest.approx(0.34)),
        (4, None, pytest.approx(0.5)),
    ]


def run_pagerank_iteration(edges, ranks=None):
    """Run one reference PageRank iteration with damping 0.8, from ``ranks`` or uniform initial ranks."""
    degrees = Counter(src for src, _ in edges)
    inflow = Counter()
    for src, dst in edges:
        inflow[dst] += (
            1 / len(degrees) if ranks is None else ranks.get(src, 0.2 / len(degrees))
        ) / degrees[src]
    return {node: 0.2 / len(degrees) + 0.8 * value for node, value in inflow.items()}


@pytest.mark.usefixtures("hot_keys")
def test_crawl_merges_that_add_keep_and_shrink_hub_match_brute_force(
    frame, lines, output
):
    rng = random.Random(1)

    def make_random_edges(sources, out_degree):
        return [(src, rng.randrange(60)) for src in sources for _ in range(out_degree)]

    edges = make_random_edges(range(40), 3)
    merging.store_ranks(
        count_edges(frame(edges, EDGES_SCHEMA)), output, damping=0.8, iterations=1
    )
    ranks = run_pagerank_iteration(edges)
    hub = [(7, node) for node in range(400)]
    for crawl, is_salted in (
        (make_random_edges(range(35, 45), 2), False),
        (hub, True),
        (hub[50:], True),
        (hub[:1], True),
    ):
        edges = [edge for edge in edges if edge[0] not in dict(crawl)] + crawl
        ranks = run_pagerank_iteration(edges, ranks)
        merged = merging.merge_crawl(
            lines(*(f"{src} {dst}" for src, dst in crawl)), output, iterations=1
        )
        edges_table = Table(output / "edges")
        assert dict(merged.rows.select("node", "rank").collect()) == pytest.approx(
            ranks
        )
        assert rows(edges_table.read()) == sorted(
            (*edge, n) for edge, n in Counter(edges).items()
        )
        with Transitions(
            edges_table.folder / "_layouts" / edges_table.version
        ) as layout:
            assert ("_salt" in layout.rows.columns) == is_salted


def test_small_crawl_does_not_shuffle_or_rewrite_stored_edges(
    spark, lines, output, setting, traffic
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    graph = spark.range(40_000).selectExpr(
        "id DIV 200 src", "id % 200 dst", "1L n_edges"
    )
    merging.store_ranks(graph, output, damping=0.8, iterations=1)
    _, io_metrics = traffic(
        lambda: merging.merge_crawl(lines("1 4", "300 1"), output, iterations=2)
    )
    assert io_metrics.rows_shuffled < 4_000
    assert spark.read.parquet((output / "edges" / "version=2").path).count() == 202


def test_bucket_count_increases_as_graph_grows(frame, lines, output, monkeypatch):
    monkeypatch.setattr("reelmine.operators.links._MAX_LINKS_PER_PARTITION", 10)
    merging.store_ranks(
        count_edges(frame([(0, 1)], EDGES_SCHEMA)), output, damping=0.8, iterations=1
    )
    merging.merge_crawl(
        lines(*(f"{node} 0" for node in range(1, 60))), output, iterations=1
    )
    with Transitions(output / "edges" / "_layouts" / 2) as layout:
        assert layout.rows.select(F.spark_partition_id()).distinct().count() == 6


def test_crawl_merge_recovers_from_interruption_between_edge_and_layout_writes(
    frame, lines, output, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    merging.store_ranks(
        count_edges(frame([(1, 2), (2, 1)], EDGES_SCHEMA)),
        output,
        damping=0.8,
        iterations=1,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transitions, "save_with", raise_interrupted)
        merging.merge_crawl(lines("1 3"), output, iterations=1)
    merged = merging.merge_crawl(lines("3 2"), output, iterations=1).rows
    expected = run_pagerank_iteration([(1, 3), (2, 1), (3, 2)], {1: 0.5, 2: 0.5})
    assert dict(merged.select("node", "rank").collect()) == pytest.approx(expected)
