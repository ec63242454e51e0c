"""Link graphs and their partitioned layout for iterative message-passing algorithms."""

import math
from types import TracebackType
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.operators.skew import Salting, lookup_join
from reelmine.session import derive_session, bind_to_session, get_shuffle_partitions
from reelmine.sources.buckets import (
    BUCKET_SETTINGS,
    read_bucket_metadata,
    read_bucketed,
    write_bucketed,
)
from reelmine.sources.files import Location
from reelmine.sources.scratch import Checkpoints

_MIN_LINKS_PER_PARTITION = 50_000
_MAX_LINKS_PER_PARTITION = 10_000_000
# Spark does not treat a single partition as partitioned by key, and would shuffle it again.
_MIN_PARTITIONS = 2
# A saved layout is reused until its partitions, or a hot key's salted splits, exceed their target size by this factor.
_MAX_GROWTH = 2

LOOP_SETTINGS = {
    # The layout fixes the partitioning, so adaptive replanning between iterations would only add latency.
    "spark.sql.adaptive.enabled": "false",
    # All iterations run the same generated code. Without the stage id in the class name it is compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    **BUCKET_SETTINGS,
}


def filter_valid_edges(edges: DataFrame) -> DataFrame:
    """Return the edges ``(src, dst)`` whose endpoints are both non-null."""
    return edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
        "src", "dst"
    )


def count_edges(edges: DataFrame) -> DataFrame:
    """Aggregate parallel edges into the graph ``(src, dst, n_edges)``."""
    return edges.groupBy("src", "dst").agg(F.count("*").alias("n_edges"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` in every row."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def nodes(edges: DataFrame) -> DataFrame:
    """Return every distinct ``node`` that is an endpoint of an edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def aggregate_by_target(links: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute the named aggregates over the incoming edges of every ``node`` that has any."""
    agg_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return links.groupBy(F.col("dst").alias("node")).agg(*agg_columns)


def out_degrees(graph: DataFrame) -> DataFrame:
    """Return ``(node, out_degree)`` for every source, counting parallel edges and self-loops."""
    return graph.groupBy(F.col("src").alias("node")).agg(
        F.sum("n_edges").alias("out_degree")
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(node, out_degree, in_degree)`` for every node, given one row per edge."""
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "node"))
    return endpoints.groupBy("node").agg(
        F.count_if(F.col("end") == 0).alias("out_degree"),
        F.count_if(F.col("end") == 1).alias("in_degree"),
    )


def build_hub_salting(
    node_degrees: DataFrame, endpoint: str, n_edges: int | None = None
) -> Salting:
    """Build the salting for hot keys in column ``endpoint`` from :func:`compute_degrees`, without scanning the edges."""
    degree_column = {"src": "out_degree", "dst": "in_degree"}[endpoint]
    return Salting.for_counts(
        node_degrees.select(F.col("node").alias(endpoint), degree_column), n_edges
    )


def _with_weight(with_out_degree: DataFrame) -> DataFrame:
    return with_out_degree.withColumn("weight", F.col("n_edges") / F.col("out_degree"))


def transition_weights(graph: DataFrame) -> DataFrame:
    """Add the source's ``out_degree`` and a ``weight``, the fraction of the source's rank sent along the link."""
    return _with_weight(
        lookup_join(graph, out_degrees(graph).withColumnRenamed("node", "src"), "src")
    )


def choose_partition_count(
    spark: SparkSession, n_links: int, max_per_partition: int | None = None
) -> int:
    """Choose a partition count that keeps the cores busy and bounds partition size, while avoiding tiny partitions."""
    return max(
        min(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_links / _MIN_LINKS_PER_PARTITION),
        ),
        math.ceil(n_links / (max_per_partition or _MAX_LINKS_PER_PARTITION)),
        _MIN_PARTITIONS,
    )


class Links:
    """Rows ``(src, dst, ...)``, partitioned and sorted by source once and cached on the executors.

    Each iteration joins them with one row per node and aggregates by ``dst``. The links are never reshuffled, and
    the result is already partitioned for the next iteration, so each costs a single partially aggregated shuffle.
    High-degree sources are salted across all partitions, at the cost of a second shuffle of the node rows.
    Lost partitions are recomputed from a scratch table, or from ``links`` itself if the caller declares it to be
    a saved table of at most ``n_saved`` rows. Use as a context manager to release the cache and the scratch table.
    A task holds one aggregate per target of its links, so set ``max_per_partition`` if the aggregates are wide.
    Pass the output of :func:`compute_degrees` as ``node_degrees`` to skip the scan that finds the sources to salt.
    """

    def __init__(
        self,
        links: DataFrame,
        n_saved: int | None = None,
        max_per_partition: int | None = None,
        node_degrees: DataFrame | None = None,
    ) -> None:
        session = derive_session(links.sparkSession, LOOP_SETTINGS)
        self._checkpoints = Checkpoints(session)
        if n_saved is None:
            self._table, n_links = self._checkpoints.save_counted(links)
        else:
            self._table = bind_to_session(links, session)
            n_links = n_saved
        self._n_links = n_links
        session.conf.set(
            "spark.sql.shuffle.partitions",
            choose_partition_count(session, n_links, max_per_partition),
        )
        if node_degrees is None:
            self._salting = Salting.for_facts(self._table, "src", n_links)
        else:
            self._salting = build_hub_salting(
                bind_to_session(node_degrees, session), "src", n_links
            )
        keys = self._salting.join_keys
        partitioned = self._salting.scatter(self._table).repartition(*keys)
        self.rows = self._complete(partitioned).sortWithinPartitions(*keys).persist()

    def carry(self, node_values: DataFrame, how: str = "inner") -> DataFrame:
        """Join each link to its source's row in ``node_values``, which has one row per ``node``."""
        return self._join_by_source(self.rows, node_values, how)

    def reversed(self) -> "Links":
        """Build a second layout with the links reversed, for use while this one is open."""
        return Links(reverse_edges(self._table), self._n_links)

    def _complete(self, partitioned: DataFrame) -> DataFrame:
        """Hook for subclasses to add columns that every iteration needs."""
        return partitioned

    def _join_by_source(
        self, links: DataFrame, node_values: DataFrame, how: str
    ) -> DataFrame:
        source_values = self._salting.replicate(
            node_values.withColumnRenamed("node", "src")
        )
        return links.join(source_values.hint("merge"), self._salting.join_keys, how)

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self.rows.unpersist()
        self._checkpoints.discard()


class Transitions(Links):
    """The layout of a graph ``(src, dst, n_edges)`` with the ``weight`` of :func:`transition_weights`.

    Its ``out_degrees`` are computed once and cached with it. Pass the folder of a saved layout instead of a graph
    to load it without recomputing the weights or reshuffling the links.
    """

    def __init__(self, graph: DataFrame | Location, n_saved: int | None = None) -> None:
        if isinstance(graph, Location):
            self._reopen(graph)
        else:
            super().__init__(graph, n_saved)

    def save(self, folder: Location, **notes: Any) -> None:
        """Write a bucketed table with the current partitioning, storing ``notes`` for :func:`read_layout_metadata`."""
        self._write(self.rows, self.out_degrees, folder, notes)

    def replaced_by(self, crawl: DataFrame) -> DataFrame:
        """Return ``(src, dst)`` for the links of a loaded layout whose source is also a source in the graph ``crawl``."""
        return self._join_by_source(
            self._table, out_degrees(crawl), "left_semi"
        ).select("src", "dst")

    def has_room_for(self, crawl: DataFrame) -> bool:
        """Return whether the partitions stay bounded and balanced after adding the links of ``crawl``."""
        session = self.rows.sparkSession
        n_links = self._table.count() + crawl.count()
        n_salts = dict(_collect_hot_keys(self._salting))
        hot_keys = _collect_hot_keys(
            Salting.for_facts(bind_to_session(crawl, session), "src", n_links)
        )
        is_balanced = all(
            required_salts <= _MAX_GROWTH * n_salts.get(key, 1)
            for key, required_salts in hot_keys
        )
        return is_balanced and choose_partition_count(
            session, n_links
        ) <= _MAX_GROWTH * get_shuffle_partitions(session)

    def save_with(self, crawl: DataFrame, folder: Location, **notes: Any) -> None:
        """Save a loaded layout with ``crawl`` upserted by source, replacing all existing links of those sources.

        A weight depends only on the links of its source, so the other links are copied unchanged to the same
        bucket of the new table. Only the crawl is weighted and shuffled.
        """
        crawl = bind_to_session(crawl, self.rows.sparkSession)
        degrees = out_degrees(crawl)
        partitioned = self._salting.scatter(crawl).repartition(*self._salting.join_keys)
        links = self._join_by_source(self._table, degrees, "left_anti").unionByName(
            self._weighed(partitioned, degrees)
        )
        self._write(
            links,
            self.out_degrees.join(degrees, "node", "left_anti").unionByName(degrees),
            folder,
            notes,
        )

    def _write(
        self,
        links: DataFrame,
        degrees: DataFrame,
        folder: Location,
        notes: dict[str, Any],
    ) -> None:
        folder.set_aside()
        degrees.write.parquet((folder / "out_degrees").path)
        keys = self._salting.join_keys
        n_buckets = get_shuffle_partitions(links.sparkSession)
        write_bucketed(
            links,
            folder / "links",
            keys,
            n_buckets,
            hot_keys=_collect_hot_keys(self._salting),
            notes=notes,
        )

    def _reopen(self, folder: Location) -> None:
        metadata = read_bucket_metadata(folder / "links")
        session = derive_session(
            folder.spark,
            {**LOOP_SETTINGS, "spark.sql.shuffle.partitions": metadata["n_buckets"]},
        )
        self._checkpoints, self._n_links = Checkpoints(session), None
        self._table = read_bucketed(session, folder / "links")
        hot_keys = session.createDataFrame(
            metadata["hot_keys"], "_hot_key bigint, _n_salts int"
        )
        self._salting = Salting("src", hot_keys if metadata["hot_keys"] else None)
        self.rows = self._table.sortWithinPartitions(*metadata["keys"]).persist()
        self.out_degrees = session.read.parquet((folder / "out_degrees").path).persist()

    def _complete(self, partitioned: DataFrame) -> DataFrame:
        self.out_degrees = out_degrees(self._table).persist()
        return self._weighed(partitioned, self.out_degrees)

    def _weighed(self, partitioned: DataFrame, degrees: DataFrame) -> DataFrame:
        return _with_weight(self._join_by_source(partitioned, degrees, "inner")).drop(
            "n_edges", "out_degree"
        )

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        super().__exit__(kind, error, traceback)
        self.out_degrees.unpersist()


def _collect_hot_keys(salting: Salting) -> list[tuple[int, int]]:
    return [] if salting.hot_keys is None else salting.hot_keys.collect()


def read_layout_metadata(folder: Location) -> dict[str, Any] | None:
    """Return the ``notes`` that :meth:`Transitions.save` wrote to ``folder``, or None if it has no complete layout."""
    metadata = read_bucket_metadata(folder / "links")
    return metadata and metadata["notes"]
