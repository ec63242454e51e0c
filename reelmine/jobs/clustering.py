"""Clustering jobs that save centroids as text and record costs in an append-only log."""

import itertools
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmine.jobs.inputs import validate_points
from reelmine.jobs.result import JobResult
from reelmine.operators import kmeans as lloyd
from reelmine.operators import seeding
from reelmine.operators.centroids import (
    MAX_COORDINATES,
    Centroids,
    assign_clusters,
    build_coordinate_rows,
)
from reelmine.operators.mixtures import fit_mixture, predict_membership_probabilities
from reelmine.operators.projection import fit_projection, project
from reelmine.operators.ranking import top_n_per_group
from reelmine.session import run_concurrently
from reelmine.sources.files import Location
from reelmine.sources.formats import parse_points, infer_field_count, filter_well_formed
from reelmine.sources.runs import (
    list_completed_steps,
    new_run_id,
    open_run,
    read_run_id,
)
from reelmine.sources.tables import Table
from reelmine.sources.textfiles import (
    COST_LOG_COLUMNS,
    append_costs,
    take_first_vectors,
    read_costs,
    read_vectors,
    write_vectors,
)

Vectors = Sequence[Sequence[float]]


def save_iterations(
    points: DataFrame,
    initial_vectors: Vectors | None,
    output: Location,
    cost_log: Location,
    *,
    norm: int,
    iterations: int,
    center: lloyd.Center = "mean",
) -> dict[int, lloyd.Iteration]:
    """Write the centroids after iteration n to ``output/n`` and log its cost. Return the newly run iterations.

    If completed iterations exist, the run resumes from the latest and ``initial_vectors`` may be None. Each cost is
    logged exactly once, before its centroids are written, so the job can be safely interrupted at any point.
    """
    run_id = open_run(output, norm=norm, center=center)
    completed_steps = list_completed_steps(output, iterations)
    if completed_steps and len(completed_steps) == iterations:
        return {}
    if completed_steps:
        initial_vectors = read_vectors(completed_steps[-1])
    elif initial_vectors is None:
        raise ValueError(f"{output} holds no finished iteration to go on from")
    logged_iterations = {
        row.iteration
        for row in read_costs(cost_log).filter(F.col("run") == run_id).collect()
    }

    steps = lloyd.iterate(
        points,
        Centroids.numbered(initial_vectors, norm),
        iterations - len(completed_steps),
        center,
    )
    history = {}
    for iteration, step in enumerate(steps, len(completed_steps) + 1):
        if iteration not in logged_iterations:
            append_costs(cost_log, run_id, norm, {iteration: step.cost})
        (output / iteration).set_aside()
        write_vectors(step.centroids.vectors, output / iteration)
        history[iteration] = step
    return history


def read_history(output: Location, cost_log: Location, iterations: int) -> DataFrame:
    """Read the saved ``(iteration, cluster_id, dim, coordinate, cost)`` rows. Cluster ids are line positions."""
    costs_df = (
        read_costs(cost_log)
        .filter(F.col("run") == read_run_id(output))
        .select("iteration", "cost")
    )
    readers = (
        partial(read_vectors, folder)
        for folder in list_completed_steps(output, iterations)
    )
    costs, *saved_vectors = run_concurrently(output.spark, costs_df.collect, *readers)
    return _build_history_df(
        output.spark,
        dict(enumerate(map(Centroids.numbered, saved_vectors), 1)),
        dict(costs),
    )


def _build_history_df(
    spark: SparkSession, history: Mapping[int, Centroids], costs: Mapping[int, float]
) -> DataFrame:
    iteration_dfs = (
        build_coordinate_rows(
            spark,
            centroids.ids,
            coordinate=centroids.vectors,
            iteration=np.int32(i),
            cost=np.float64(costs[i]),
        )
        for i, centroids in history.items()
    )
    return reduce(DataFrame.unionByName, iteration_dfs).select(
        "iteration", "cluster_id", "dim", "coordinate", "cost"
    )


def kmeans(
    point_lines: DataFrame,
    centroid_lines: DataFrame,
    output: Location,
    cost_log: Location,
    *,
    norm: int,
    k: int,
    iterations: int,
    center: lloyd.Center = "mean",
    dimensions: int | None = None,
    resume: bool = False,
) -> JobResult:
    """Run k-means on a point file, seeded with the first ``k`` lines of a centroid file, saving every iteration.

    ``dimensions`` defaults to the most common field count in the centroid file. Returned cluster ids follow the
    line order of the initial centroids or, when resuming, the line order of each saved file.
    """
    if not resume:
        output.require_absent()
    n_dims = dimensions or infer_field_count(centroid_lines)
    points, centroids = run_concurrently(
        output.spark,
        lambda: validate_points(point_lines, output, n_dims),
        lambda: validate_points(centroid_lines, output, n_dims, "centroids"),
    )
    if dimensions is None and points.n_rejected and not points.n_accepted:
        raise ValueError(f"no point has the {n_dims} dimensions of the start centroids")
    features = points.rows.select("features")
    seeds = take_first_vectors(centroids.rows, k)
    history = save_iterations(
        features,
        seeds,
        output,
        cost_log,
        norm=norm,
        iterations=iterations,
        center=center,
    )

    if resume:
        history_df = read_history(output, cost_log, iterations)
    else:
        centroid_history = {i: step.centroids for i, step in history.items()}
        history_df = _build_history_df(
            output.spark,
            centroid_history,
            {i: step.cost for i, step in history.items()},
        )
    return JobResult(
        history_df, {**points.figures("points"), **centroids.figures("centroids")}
    )


def parse_initial_centroids(
    centroid_lines: DataFrame, k: int, dimensions: int
) -> dict[str, Vectors]:
    """Return the first ``k`` valid vectors per ``file_name``, omitting files that have none."""
    vectors_df = filter_well_formed(parse_points(centroid_lines, dimensions)).select(
        "file_name", "line_no", "features"
    )
    max_vectors = MAX_COORDINATES // dimensions
    centroid_rows = (
        top_n_per_group(vectors_df, ["file_name"], ["line_no"], k)
        .limit(max_vectors + 1)
        .collect()
    )
    if len(centroid_rows) > max_vectors:
        raise ValueError(
            f"more than {max_vectors} start centroids cannot be compared at once"
        )
    rows_by_file = itertools.groupby(
        sorted(centroid_rows), key=lambda row: row.file_name
    )
    return {name: [row.features for row in rows] for name, rows in rows_by_file}


def compare_initializations(
    points: DataFrame,
    seeds_by_file: Mapping[str, Vectors],
    log_root: Location,
    iterations: int,
) -> DataFrame:
    """Run k-means for each centroid file with both norms, appending costs to one log per file under ``log_root``.

    Return ``(file_name, norm, iteration, cost, cost_ratio)`` for every entry in these logs, where ``cost_ratio``
    is relative to the first cost of the same run. All runs share the same scans of the points.
    """
    run_configs = list(itertools.product(seeds_by_file, (1, 2)))
    models = [
        Centroids.numbered(seeds_by_file[name], norm) for name, norm in run_configs
    ]
    histories = lloyd.kmeans_together(points, models, iterations)
    cost_logs = {
        name: log_root / f"costs-{quote(name, safe='')}" for name in seeds_by_file
    }
    for (name, norm), history in zip(run_configs, histories):
        costs = {i: step.cost for i, step in enumerate(history, 1)}
        append_costs(cost_logs[name], new_run_id(), norm, costs)

    log_dfs = [
        read_costs(cost_log).withColumn("file_name", F.lit(name))
        for name, cost_log in cost_logs.items()
    ]
    empty_df = log_root.spark.createDataFrame(
        [], f"{COST_LOG_COLUMNS}, file_name string"
    )
    costs_df = reduce(DataFrame.unionByName, log_dfs) if log_dfs else empty_df
    first_cost = F.first("cost").over(Window.partitionBy("run").orderBy("iteration"))
    return costs_df.select(
        "file_name",
        "norm",
        "iteration",
        "cost",
        F.try_divide("cost", first_cost).alias("cost_ratio"),
    )


def fit_centroids(
    points: DataFrame,
    initial_vectors: Vectors,
    model_dir: Location,
    iterations: int,
    norm: int = 2,
) -> JobResult:
    """Fit centroids and save them as a table, which preserves their ids and norm, unlike a centroid text file."""
    last_step = lloyd.kmeans(
        points, Centroids.numbered(initial_vectors, norm), iterations
    )[-1]
    table = Table(model_dir)
    table.replace(last_step.centroids.to_frame(model_dir.spark).coalesce(1), norm=norm)
    return JobResult(
        table.read(), {"centroids": len(last_step.centroids), "cost": last_step.cost}
    )


def label_points(
    point_lines: DataFrame, model_dir: Location, output: Location, dimensions: int
) -> JobResult:
    """Assign points to clusters using a saved model and write a ``(line_no, cluster_id, distance)`` table."""
    model_table = Table(model_dir)
    output_table = Table(output)
    centroids = Centroids.from_frame(model_table.read(), model_table.notes["norm"])
    points = validate_points(point_lines, output, dimensions)
    output_table.replace(assign_clusters(points.rows, centroids, keep=["line_no"]))
    return JobResult(output_table.read(), points.figures("points"))


def select_initial_centroids(points: DataFrame, output: Location, k: int) -> JobResult:
    """Write ``k`` initial centroids chosen by farthest-first traversal; return ``(cluster_id, point_id, distance)``."""
    output.require_absent()
    seeds = seeding.farthest_first(points, k)
    write_vectors([seed.features for seed in seeds], output)
    columns = {
        "cluster_id": pa.array(range(len(seeds)), pa.int32()),
        "point_id": pa.array([seed.point_id for seed in seeds], pa.int64()),
        "distance": pa.array(
            [seed.distance if index else None for index, seed in enumerate(seeds)],
            pa.float64(),
        ),
    }
    return JobResult(
        output.spark.createDataFrame(pa.table(columns)), {"centroids": len(seeds)}
    )


def learn_centroids(
    points: DataFrame, output: Location, k: int, yardstick: Vectors | None = None
) -> JobResult:
    """Cluster points with automatic initialization and write the result as a centroid file.

    If baseline initial centroids are passed as ``yardstick``, also report their cost after three iterations.
    """
    output.require_absent()
    centroids, cost = seeding.learn_centroids(points, k)
    write_vectors(centroids.vectors, output)
    metrics = {"cost": cost}
    if yardstick is not None:
        [(_, metrics["yardstick_cost"])] = lloyd.fitted_costs(
            points, [Centroids.numbered(yardstick)], 3
        )
    return JobResult(
        build_coordinate_rows(
            output.spark, centroids.ids, coordinate=centroids.vectors
        ),
        metrics,
    )


def fit_gaussian_mixture(
    points: DataFrame,
    initial_means: Vectors,
    output: Location,
    min_variance: float = 1.0,
) -> JobResult:
    """Fit a Gaussian mixture model and write a table with each point's membership ``probabilities``."""
    model, log_likelihood = fit_mixture(
        points, Centroids.numbered(initial_means), min_variance
    )
    Table(output).replace(predict_membership_probabilities(points, model))
    components_df = build_coordinate_rows(
        output.spark,
        np.arange(len(model.weights), dtype=np.int32),
        weight=model.weights[:, None],
        mean_value=model.means,
        variance=model.variances,
    )
    return JobResult(components_df, {"mean_log_likelihood": log_likelihood})


def reduce_dimensions(
    points: DataFrame, output: Location, kept_variance: float = 0.8
) -> JobResult:
    """Run PCA, writing the axes (with the mean as metadata) to ``output/axes`` and projections to ``output/points``.

    Return ``(point_id, component, coordinate, variance_share)``.
    """
    projection = fit_projection(points, kept_variance)
    points_table = Table(output / "points")
    variance_ratios = projection.variance_shares.tolist()
    components = zip(itertools.count(), projection.axes.tolist(), variance_ratios)
    axes_df = output.spark.createDataFrame(
        components, "component int, axis array<double>, variance_share double"
    )
    Table(output / "axes").replace(
        axes_df.repartition(1), mean=projection.mean.tolist()
    )
    points_table.replace(project(points, projection))
    coordinates_df = points_table.read().select(
        "point_id", F.posexplode("features").alias("component", "coordinate")
    )
    variance_ratio = F.get(F.lit(variance_ratios).cast("array<double>"), "component")
    metrics = {
        "components": len(variance_ratios),
        "kept_variance": sum(variance_ratios),
    }
    return JobResult(
        coordinates_df.withColumn("variance_share", variance_ratio), metrics
    )
