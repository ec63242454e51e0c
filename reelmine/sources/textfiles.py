"""Writers for unquoted, comma-separated results, and readers for the outputs that later runs reuse.

Numbers are written with enough precision to round-trip exactly.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.functions.text import (
    join_with_commas,
    delimited_line,
    field,
    fields,
    rule_label,
)
from reelmine.session import estimate_size_bytes
from reelmine.sources.files import Location
from reelmine.sources.formats import parse_points, filter_well_formed
from reelmine.sources.lines import read_lines

# Restarts detect completed output by its _SUCCESS marker, so enable it regardless of the cluster default.
_MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Output this small ends up in one file anyway, so coalesce it to skip the sampling pass of a distributed sort.
_SINGLE_FILE_BYTES = 1 << 20

COST_LOG_COLUMNS = "run string, norm int, iteration int, cost double"


def write_lines(
    rows: DataFrame, folder: Location, key: Column, values: Sequence[Column | str]
) -> None:
    """Write ``key,value,...`` lines, sorted lexicographically by key across part files in file name order.

    The sort is distributed. The directory may already contain hidden side outputs, but not a completed write.
    """
    line = delimited_line(
        key, *(F.col(value) if isinstance(value, str) else value for value in values)
    )
    _write_sorted(rows, folder, line, [key.cast("string")])


def write_as_ordered(rows: DataFrame, folder: Location, line: Column) -> None:
    """Like :func:`write_lines`, but without a shuffle, for rows that are already globally sorted."""
    if folder.is_finished():
        raise FileExistsError(f"output folder already exists: {folder}")
    rows.select(line).write.options(**_MARK_SUCCESS).mode("append").text(folder.path)


def _write_sorted(
    rows: DataFrame, folder: Location, line: Column, order: Sequence[Column]
) -> None:
    if estimate_size_bytes(rows) <= _SINGLE_FILE_BYTES:
        rows = rows.coalesce(1)
    write_as_ordered(rows.orderBy(*order), folder, line)


def read_output_lines(folder: Location) -> DataFrame:
    """Read output written by this module, treating only LF as a line separator."""
    return read_lines(folder.spark, folder.path, line_sep="\n")


def write_itemsets(itemsets: DataFrame, folder: Location) -> None:
    """Write ``movie,...,support`` lines."""
    write_lines(itemsets, folder, join_with_commas(F.col("movie_ids")), ["support"])


def read_itemsets(folder: Location) -> DataFrame:
    """Read ``(movie_ids, support)`` from the output of :func:`write_itemsets`."""
    values = fields(F.col("value")).cast("array<bigint>")
    return folder.spark.read.text(folder.path).select(
        F.slice(values, 1, F.size(values) - 1).alias("movie_ids"),
        F.element_at(values, -1).alias("support"),
    )


def write_rules(rules: DataFrame, folder: Location) -> None:
    """Write ``a->b,confidence`` lines, sorted lexicographically by pair so that both directions are adjacent."""
    item_cols = F.col("antecedent"), F.col("consequent")
    pair_key = delimited_line(F.least(*item_cols), F.greatest(*item_cols))
    _write_sorted(
        rules,
        folder,
        delimited_line(rule_label(*item_cols), F.col("confidence")),
        [pair_key, item_cols[0]],
    )


def write_node_values(rows: DataFrame, folder: Location) -> None:
    """Write ``node,rank`` or ``node,degree`` lines without a shuffle, sorting each file lexicographically by node."""
    sorted_df = rows.sortWithinPartitions(F.col("node").cast("string"))
    sorted_df.select(delimited_line(*map(F.col, rows.columns))).write.options(
        **_MARK_SUCCESS
    ).text(folder.path)


def read_ranks(folder: Location) -> DataFrame:
    """Read ``(node, rank)`` from the output of :func:`write_node_values`."""
    line = F.col("value")
    return folder.spark.read.text(folder.path).select(
        field(line, 0).cast("bigint").alias("node"),
        field(line, 1).cast("double").alias("rank"),
    )


def write_vectors(vectors: Sequence[Sequence[float]], folder: Location) -> None:
    """Write centroid coordinates to a single file, preserving their order."""
    lines = pa.array(
        [",".join(repr(float(value)) for value in vector) for vector in vectors],
        pa.string(),
    )
    lines_df = folder.spark.createDataFrame(pa.table({"line": lines}))
    lines_df.coalesce(1).write.options(**_MARK_SUCCESS).text(folder.path)


def read_vectors(folder: Location) -> list[list[float]]:
    """Read centroids from the output of :func:`write_vectors`, in line order."""
    vectors_df = read_output_lines(folder).select(
        "line_no", fields(F.col("line")).cast("array<double>")
    )
    return [vector for _, vector in sorted(vectors_df.collect())]


def take_first_vectors(vectors: DataFrame, k: int) -> list[list[float]]:
    """Return ``features`` from the first ``k`` valid lines of a centroid file, or from all if there are fewer."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    return [row.features for row in vectors.orderBy("line_no").limit(k).collect()]


def parse_initial_vectors(
    lines: DataFrame, k: int, dimensions: int
) -> list[list[float]]:
    """Like :func:`take_first_vectors`, but parse raw lines first."""
    return take_first_vectors(filter_well_formed(parse_points(lines, dimensions)), k)


def append_costs(
    log_dir: Location, run: str, norm: int, costs: dict[int, float]
) -> None:
    """Append ``run,norm,iteration,cost`` lines to the cost log."""
    columns = {"iteration": list(costs), "cost": list(costs.values())}
    entries = pa.table(
        {"run": [run] * len(costs), "norm": [norm] * len(costs), **columns}
    )
    log_dir.spark.createDataFrame(entries).coalesce(1).write.mode("append").csv(
        log_dir.path
    )


def read_costs(log_dir: Location) -> DataFrame:
    """Read the cost log as ``(run, norm, iteration, cost)``, or return an empty DataFrame if it does not exist."""
    return log_dir.spark.read.schema(COST_LOG_COLUMNS).csv(
        [log_dir.path] if log_dir.exists() else []
    )
