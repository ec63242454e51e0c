"""Triangle counting on a graph ``(src, dst)``, ignoring direction, parallel edges and self-loops.

Each edge is stored at its lower-degree endpoint, and each triangle is found once, from its lowest-ranked node (Suri
and Vassilvitskii, 2011). With m edges, no adjacency list is longer than sqrt(2m) and a hub's list is nearly empty,
which avoids enumerating all pairs of a hub's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.connectivity import label_endpoints
from reelmine.operators.links import nodes
from reelmine.operators.skew import lookup_join
from reelmine.sources.scratch import materialize


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return ``(node, degree, n_triangles, clustering_coefficient)`` for every node.

    The coefficient is the fraction of a node's neighbour pairs that share an edge, or 0 if its degree is below 2.
    """
    canonical_edges = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    unique_edges = materialize(
        canonical_edges.filter(F.col("src") < F.col("dst")).distinct()
    )
    endpoints = unique_edges.select(F.explode(F.array("src", "dst")).alias("node"))
    degrees = materialize(endpoints.groupBy("node").agg(F.count("*").alias("degree")))

    triangle_counts = _count_triangles_per_node(
        _build_oriented_adjacency(unique_edges, degrees)
    )
    degree = F.col("degree")
    node_stats = (
        nodes(edges).join(degrees, "node", "left").join(triangle_counts, "node", "left")
    )
    coefficient = F.when(
        degree > 1, F.col("n_triangles") / (degree * (degree - 1.0) / 2)
    ).otherwise(0.0)
    return node_stats.fillna(0, ["degree", "n_triangles"]).withColumn(
        "clustering_coefficient", coefficient
    )


def _build_oriented_adjacency(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return ``(node, higher)``: each node's higher-ranked neighbours, ranked and sorted by degree, then id."""
    endpoints = [
        F.struct(F.col(f"{side}_label").alias("degree"), F.col(side).alias("node"))
        for side in ("src", "dst")
    ]
    higher_neighbours = F.sort_array(F.collect_list(F.greatest(*endpoints)))[
        "node"
    ].alias("higher")
    return materialize(
        label_endpoints(edges, degrees)
        .groupBy(F.least(*endpoints)["node"].alias("node"))
        .agg(higher_neighbours)
    )


def _count_triangles_per_node(adjacency: DataFrame) -> DataFrame:
    """Count the triangles containing each node by intersecting oriented adjacency lists.

    A triangle's third node follows the second in the first node's list, and is also in the second node's list.
    """
    edges = adjacency.select(
        "node", "higher", F.posexplode("higher").alias("index", "second")
    )
    edges = edges.filter(F.col("index") + 1 < F.size("higher"))
    candidates = edges.select(
        "node",
        "second",
        F.slice("higher", F.col("index") + 2, F.size("higher")).alias("later"),
    )
    joined = lookup_join(
        candidates, adjacency.withColumnRenamed("node", "second"), "second"
    )
    triangles = joined.withColumn(
        "third", F.explode(F.array_intersect("later", "higher"))
    )
    triangle_nodes = triangles.select(
        F.explode(F.array("node", "second", "third")).alias("node")
    )
    return triangle_nodes.groupBy("node").agg(F.count("*").alias("n_triangles"))
