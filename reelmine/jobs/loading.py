"""Jobs that validate raw text input and load it into typed tables.

Each load overwrites its table atomically, so reruns are idempotent and a failed run leaves the previous table intact.
Rejected lines are written to a quarantine table inside the target table's folder.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.dates import period_start
from reelmine.jobs import inputs
from reelmine.jobs.result import JobResult
from reelmine.operators.catalog import catalog_from_lines
from reelmine.operators.genres import enrich_ratings
from reelmine.session import limit_rows_per_task
from reelmine.sources.files import Location
from reelmine.sources.quarantine import ValidationResult
from reelmine.sources.tables import Table


def audit_lines(parsed_inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(input_name, status, n_lines, first_line_no)``, where status is ``ok`` or the rejection reason."""
    status_dfs = (
        parsed_df.select(
            F.lit(name).alias("input_name"),
            F.coalesce("reason", F.lit("ok")).alias("status"),
            "line_no",
        )
        for name, parsed_df in parsed_inputs.items()
    )
    return (
        reduce(DataFrame.unionByName, status_dfs)
        .groupBy("input_name", "status")
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def audit_rows(tables: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Return ``(table_name, n_rows, n_counted)``, given a mapping of table name to (all rows, valid rows)."""
    count_dfs = (
        df.agg(
            F.lit(name).alias("table_name"),
            F.lit(is_counted).alias("is_counted"),
            F.count("*").alias("n"),
        )
        for name, (stored_df, valid_df) in tables.items()
        for df, is_counted in ((stored_df, False), (valid_df, True))
    )
    n, is_counted = F.col("n"), F.col("is_counted")
    return (
        reduce(DataFrame.unionByName, count_dfs)
        .groupBy("table_name")
        .agg(
            F.max(F.when(~is_counted, n)).alias("n_rows"),
            F.max(F.when(is_counted, n)).alias("n_counted"),
        )
    )


def _reconcile_and_write(
    validation: ValidationResult,
    df: DataFrame,
    table: Table,
    name: str,
    lines_per_row: str = "1",
) -> JobResult:
    """Overwrite the table after verifying that loaded and quarantined lines add up to the input line count."""
    counts_df = df.selectExpr(f"{lines_per_row} AS n_lines").union(
        validation.rejected.read().select(F.lit(1))
    )
    n_stored = counts_df.agg(F.sum("n_lines")).first()[0] or 0
    n_read = validation.n_accepted + validation.n_rejected
    if n_stored != n_read:
        raise RuntimeError(
            f"{n_stored} lines are loaded or rejected, but {n_read} were read"
        )
    table.replace(df)
    return JobResult(table.read(), validation.figures(name))


def load_ratings(rating_lines: DataFrame, output: Location) -> JobResult:
    """Load ``(line_no, user_id, movie_id, rating, ts, period)``, partitioned by period."""
    ratings = inputs.validate_ratings(rating_lines, output)
    ratings_df = ratings.rows.withColumn("period", period_start(F.col("ts")))
    return _reconcile_and_write(
        ratings, ratings_df, Table(output, partition_by=["period"]), "ratings"
    )


def load_baskets(basket_lines: DataFrame, output: Location) -> JobResult:
    """Load ``(line_no, basket_id, movie_ids)``, preserving the input order of the movies."""
    baskets = inputs.validate_baskets(basket_lines, output)
    return _reconcile_and_write(baskets, baskets.rows, Table(output), "baskets")


def load_edges(edge_lines: DataFrame, output: Location) -> JobResult:
    """Load ``(src, dst, n_edges)``, aggregating parallel edges into a count."""
    graph = inputs.validate_graph(edge_lines, output)
    return _reconcile_and_write(
        graph, graph.rows, Table(output), "edges", lines_per_row="n_edges"
    )


def load_points(point_lines: DataFrame, output: Location, dimensions: int) -> JobResult:
    """Load ``(point_id, features)``, using the line number as the point id."""
    points = inputs.validate_points(point_lines, output, dimensions)
    return _reconcile_and_write(
        points,
        points.rows.withColumnRenamed("line_no", "point_id"),
        Table(output),
        "points",
    )


def load_catalog(catalog_lines: DataFrame, output: Location) -> JobResult:
    """Load ``(movie_id, title, genres)``, and report how many lines were superseded by later ones."""
    entries = inputs.validate_catalog(catalog_lines, output)
    table = Table(output)
    table.replace(catalog_from_lines(entries.rows))
    catalog_df = table.read()
    n_superseded = (
        entries.n_accepted
        - catalog_df.agg(F.count("title") + F.count("genres")).first()[0]
    )
    return JobResult(
        catalog_df, {**entries.figures("catalog"), "catalog_superseded": n_superseded}
    )


def export_ratings_with_genres(
    ratings: DataFrame, catalog: DataFrame, output: Location
) -> JobResult:
    """Write a denormalized table of ratings with title, genre, year and period, partitioned by period."""
    table = Table(output, partition_by=["period"])
    table.replace(enrich_ratings(limit_rows_per_task(ratings), catalog))
    return JobResult(table.read(), {})
