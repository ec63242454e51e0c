"""Graph statistics updated incrementally from a stream of crawled edges."""

from pyspark.sql import DataFrame

from reelmine.operators.links import compute_degrees
from reelmine.sources.files import Location
from reelmine.sources.formats import parse_edges, filter_well_formed
from reelmine.sources.tables import Table
from reelmine.streaming.sink import StreamJob, upsert_updates, with_quarantine


def node_degrees(
    edge_lines: DataFrame, output: Location, interval: str | None = None
) -> StreamJob:
    """Maintain ``(node, out_degree, in_degree)`` for every node seen so far."""
    parsed_df = parse_edges(edge_lines)
    job = upsert_updates(
        compute_degrees(filter_well_formed(parsed_df)),
        Table(output, ["node"]),
        interval,
    )
    return with_quarantine(job, parsed_df, "edges", interval)
