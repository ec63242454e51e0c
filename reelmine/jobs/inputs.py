"""Input validation shared by several jobs. Malformed lines are quarantined under the job's output folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.sources.files import Location
from reelmine.sources.formats import (
    parse_baskets,
    parse_catalog,
    parse_edges,
    parse_points,
    parse_ratings,
)
from reelmine.sources.quarantine import (
    ValidationResult,
    get_quarantine_table,
    validate_lines,
    validate_and_aggregate,
)


def validate_ratings(lines: DataFrame, output: Location) -> ValidationResult:
    """Parse and validate rating lines into ``(line_no, user_id, movie_id, rating, ts)`` rows."""
    columns = ["line_no", "user_id", "movie_id", "rating", "ts"]
    return validate_lines(
        parse_ratings(lines), columns, get_quarantine_table(output, "ratings")
    )


def validate_catalog(lines: DataFrame, output: Location) -> ValidationResult:
    """Parse and validate genre and title lines into ``(line_no, movie_id, title, genres)`` rows."""
    columns = ["line_no", "movie_id", "title", "genres"]
    return validate_lines(
        parse_catalog(lines), columns, get_quarantine_table(output, "catalog")
    )


def validate_baskets(lines: DataFrame, output: Location) -> ValidationResult:
    """Parse and validate basket lines into ``(line_no, basket_id, movie_ids)`` rows."""
    return validate_lines(
        parse_baskets(lines),
        ["line_no", "basket_id", "movie_ids"],
        get_quarantine_table(output, "baskets"),
    )


def validate_points(
    lines: DataFrame, output: Location, dimensions: int, name: str = "points"
) -> ValidationResult:
    """Parse and validate point or centroid lines into ``(line_no, features)`` rows."""
    return validate_lines(
        parse_points(lines, dimensions),
        ["line_no", "features"],
        get_quarantine_table(output, name),
    )


def validate_graph(lines: DataFrame, output: Location) -> ValidationResult:
    """Parse and validate edge lines, aggregating the valid ones into ``(src, dst, n_edges)`` rows."""
    group_keys = {"src": F.col("src"), "dst": F.col("dst")}
    edges = validate_and_aggregate(
        parse_edges(lines), group_keys, get_quarantine_table(output, "edges")
    )
    return edges._replace(rows=edges.rows.withColumnRenamed("n_lines", "n_edges"))
