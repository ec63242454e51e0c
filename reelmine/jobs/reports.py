"""Rating reports built from text input. Each job scans its input once and fails if the output folder exists."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.functions.dates import period_start
from reelmine.functions.text import join_with_commas, delimited_line
from reelmine.jobs.inputs import validate_catalog
from reelmine.jobs.result import JobResult
from reelmine.operators import genres
from reelmine.operators.baskets import baskets_from_counts
from reelmine.operators.catalog import catalog_from_lines
from reelmine.operators.preferences import with_line_means
from reelmine.session import run_concurrently, in_background
from reelmine.sources.files import Location
from reelmine.sources.formats import parse_ratings, parse_scores
from reelmine.sources.quarantine import (
    ValidationResult,
    get_quarantine_table,
    validate_lines,
    validate_and_aggregate,
)
from reelmine.sources.scratch import cached, materialize, materialize_with_count
from reelmine.sources.textfiles import write_as_ordered, write_lines


def build_baskets(rating_lines: DataFrame, output: Location) -> JobResult:
    """Write one ``user,movie,movie,...`` line per user, with movies sorted ascending and duplicates preserved.

    Only the movie field of a rating has to be valid. After duplicates are counted, a single range repartition
    by user serves both the grouping and the output ordering.
    """
    output.require_absent()
    group_keys = {"user_id": F.col("user_id"), "movie_id": F.col("movie_id")}
    ratings = validate_and_aggregate(
        parse_ratings(rating_lines, ["movie_id"]),
        group_keys,
        get_quarantine_table(output, "ratings"),
    )
    counts = ratings.rows.withColumnRenamed("n_lines", "count")
    partitioned = baskets_from_counts(counts.repartitionByRange("user_id"), ["user_id"])
    line = delimited_line(F.col("user_id"), join_with_commas(F.col("movie_ids")))
    with cached(
        partitioned.sortWithinPartitions("user_id")
    ) as sorted_baskets, in_background(output.spark) as submit:
        submit(write_as_ordered, sorted_baskets, output, line)
        baskets, n_baskets = materialize_with_count(sorted_baskets)
    return JobResult(baskets, {**ratings.figures("ratings"), "baskets": n_baskets})


def write_above_mean_counts(score_lines: DataFrame, output: Location) -> JobResult:
    """Write ``user,count`` lines counting each user's scores that exceed the mean of their input line."""
    output.require_absent()
    user_counts = validate_and_aggregate(
        with_line_means(parse_scores(score_lines)),
        {"user_id": F.col("user_id")},
        get_quarantine_table(output, "scores"),
        n_above=F.sum("n_above"),
    )
    write_lines(user_counts.rows, output, F.col("user_id"), ["n_above"])
    return JobResult(
        user_counts.rows.select("user_id", "n_above"), user_counts.figures("scores")
    )


def score_line_means(score_lines: DataFrame, output: Location) -> JobResult:
    """Write a Parquet table with the mean of each score line and the number of scores above it."""
    output.require_absent()
    columns = ["line_no", "user_id", "n_scores", "n_rated", "mean_score", "n_above"]
    lines = validate_lines(
        with_line_means(parse_scores(score_lines)),
        columns,
        get_quarantine_table(output, "scores"),
    )
    lines.rows.write.mode("append").parquet(output.path)
    return JobResult(lines.rows, lines.figures("scores"))


def write_genre_period_ratings(
    rating_lines: DataFrame,
    catalog_lines: DataFrame,
    output: Location,
    time_zone: str = "UTC",
) -> JobResult:
    """Write ``genre,period,mean`` lines: the mean rating per genre and five-year period."""

    def compute_mean_ratings(totals: DataFrame, catalog: DataFrame) -> DataFrame:
        return genres.aggregate_genre_period_ratings(totals, catalog).select(
            "genre", "period", "avg_rating"
        )

    ratings = parse_ratings(rating_lines, ["movie_id", "rating", "ts"])
    return _write_genre_report(
        compute_mean_ratings,
        ratings,
        catalog_lines,
        output,
        time_zone,
        rating_sum=F.sum("rating"),
    )


def write_most_reviewed(
    rating_lines: DataFrame,
    catalog_lines: DataFrame,
    output: Location,
    time_zone: str = "UTC",
) -> JobResult:
    """Write ``period,genre,count,movie,title`` lines: the most rated movie per period and genre."""

    def find_most_reviewed(totals: DataFrame, catalog: DataFrame) -> DataFrame:
        return genres.get_most_reviewed(genres.count_reviews(totals, catalog))

    ratings = parse_ratings(rating_lines, ["movie_id", "ts"])
    return _write_genre_report(
        find_most_reviewed, ratings, catalog_lines, output, time_zone
    )


def _write_genre_report(
    build_report: Callable[[DataFrame, DataFrame], DataFrame],
    parsed_ratings: DataFrame,
    catalog_lines: DataFrame,
    output: Location,
    time_zone: str,
    **aggs: Column,
) -> JobResult:
    """Write ``build_report(totals per movie and period, catalog)``, ordered by its first two columns.

    Movies without genres cannot appear in a genre report, so their totals go to a separate quarantine table.
    """
    output.require_absent()
    group_keys = {
        "movie_id": F.col("movie_id"),
        "period": period_start(F.col("ts"), time_zone),
    }

    def read_catalog() -> ValidationResult:
        entries = validate_catalog(catalog_lines, output)
        return entries._replace(rows=materialize(catalog_from_lines(entries.rows)))

    ratings, catalog = run_concurrently(
        output.spark,
        lambda: validate_and_aggregate(
            parsed_ratings, group_keys, get_quarantine_table(output, "ratings"), **aggs
        ),
        read_catalog,
    )
    totals = ratings.rows.withColumnRenamed("n_lines", "n_ratings")

    def write_report() -> DataFrame:
        df = materialize(build_report(totals, catalog.rows))
        write_lines(df, output, delimited_line(df[0], df[1]), df.columns[2:])
        return df

    def quarantine_unmatched() -> int:
        quarantine = get_quarantine_table(output, "without_genres")
        quarantine.replace(
            totals.join(
                catalog.rows.filter(F.col("genres").isNotNull()),
                "movie_id",
                "left_anti",
            )
        )
        return quarantine.read().agg(F.sum("n_ratings")).first()[0] or 0

    report, n_unmatched = run_concurrently(
        output.spark, write_report, quarantine_unmatched
    )
    metrics = {**ratings.figures("ratings"), **catalog.figures("catalog")}
    return JobResult(report, {**metrics, "ratings_without_genres": n_unmatched})
