"""Tests for the ratings report and load jobs, run through the CLI on synthetic files."""

import pytest
from pyspark.errors import PySparkException

from reelmine.jobs import reports
from reelmine.operators.catalog import with_genres
from reelmine.sources.tables import Table
from tests.helpers import (
    CATALOG_SCHEMA,
    snapshot_file_mtimes,
    rows,
    run,
    write_text_file,
    read_folder_lines,
)


@pytest.fixture
def ratings(tmp_path):
    return write_text_file(
        tmp_path / "ratings.txt",
        "user,movie,rating,seconds",
        "1,10,4.0,946684799",
        "1,20,3.0,946684800",
        "2,10,5.0,946684800",
        "2,20,2.0,1104537599",
        "2,30,1.0,1104537600",
        "10,10,3.5,1000000000",
        "10,30,4.5,1104537600",
        "10,30,0.5,1104537601",
        "3,99,4.0,946684800",
    )


@pytest.fixture
def genres(tmp_path):
    return write_text_file(
        tmp_path / "genres.txt",
        "10,Drama, Comedy",
        "20,Comedy",
        "30,Horror",
        "30,Action,Action",
    )


@pytest.fixture
def titles(tmp_path):
    return write_text_file(
        tmp_path / "titles.txt",
        "10,Zebra, The (1990)",
        "20,Apple (1995)",
        '30,"Quoted, Title" (2001)',
    )


def test_build_baskets(ratings, output):
    metrics = run("build-baskets", ratings=ratings, output=output)
    assert read_folder_lines(output) == ["1,10,20", "10,10,30,30", "2,10,20,30", "3,99"]
    assert metrics == {"ratings_accepted": 9, "ratings_rejected": 1, "baskets": 4}
    rejected_df = Table(output / "_rejected" / "ratings").read()
    assert rows(rejected_df.drop("file_name")) == [
        (1, "user,movie,rating,seconds", "bad_value")
    ]


def test_baskets_are_grouped_and_sorted_in_one_shuffle(lines, output, traffic):
    ratings = lines(*(f"{user},{user % 7}" for user in range(500)))
    _, metrics = traffic(lambda: reports.build_baskets(ratings, output))
    assert read_folder_lines(output) == [
        f"{user},{int(user) % 7}" for user in sorted(map(str, range(500)))
    ]
    assert sum(name.startswith("part-") for name in output.names()) > 1
    assert metrics.rows_shuffled == 2 * 500


def test_above_mean_counts_compute_mean_per_line(tmp_path, output):
    lines = [
        "u1,5,3,0,1",
        "u2,0,0",
        "u3,4,4,4",
        "u4",
        "u5,1,2",
        "u5,5,5",
        "u6,-3,2,4,",
        "u7,NaN,1,3",
    ]
    scores = write_text_file(
        tmp_path / "scores.txt", *lines, "u8,0.7,0.7,0.7", "u9,five"
    )
    metrics = run("above-mean-counts", scores=scores, output=output)
    assert read_folder_lines(output) == [
        "u1,1",
        "u2,0",
        "u3,0",
        "u4,0",
        "u5,1",
        "u6,1",
        "u7,1",
        "u8,3",
    ]
    assert metrics == {"scores_accepted": 9, "scores_rejected": 1}


def test_genre_period_ratings(ratings, genres, output):
    metrics = run("genre-period-ratings", ratings=ratings, genres=genres, output=output)
    assert read_folder_lines(output) == [
        "Action,2005,2.0",
        "Comedy,1995,4.0",
        "Comedy,2000,3.375",
        "Drama,1995,4.0",
        "Drama,2000,4.25",
    ]
    assert metrics["ratings_without_genres"] == 1
    assert rows(
        Table(output / "_rejected" / "without_genres").read().select("movie_id")
    ) == [(99,)]


def test_most_reviewed_breaks_ties_by_title(ratings, genres, titles, output):
    run("most-reviewed", ratings=ratings, genres=genres, titles=titles, output=output)
    assert read_folder_lines(output) == [
        "1995,Comedy,1,10,Zebra, The (1990)",
        "1995,Drama,1,10,Zebra, The (1990)",
        "2000,Comedy,2,20,Apple (1995)",
        "2000,Drama,2,10,Zebra, The (1990)",
        '2005,Action,6,30,"Quoted, Title" (2001)',
    ]


def test_most_reviewed_with_custom_time_zone_and_missing_titles(
    ratings, genres, tmp_path, output
):
    titles = write_text_file(tmp_path / "titles.txt", "20,Apple (1995)")
    run(
        "most-reviewed",
        ratings=ratings,
        genres=genres,
        titles=titles,
        output=output,
        time_zone="America/Detroit",
    )
    assert read_folder_lines(output) == [
        "1995,Comedy,2,10,null",
        "1995,Drama,2,10,null",
        "2000,Action,6,30,null",
        "2000,Comedy,1,20,Apple (1995)",
        "2000,Drama,1,10,null",
    ]


def test_existing_output_folder_raises_and_is_not_modified(ratings, tmp_path, output):
    write_text_file(tmp_path / "output" / "notes.txt", "keep me")
    mtimes_before = snapshot_file_mtimes(output)
    with pytest.raises(FileExistsError):
        run("build-baskets", ratings=ratings, output=output)
    assert snapshot_file_mtimes(output) == mtimes_before


def test_load_ratings_is_idempotent(ratings, output):
    assert run("load-ratings", ratings=ratings, output=output) == {
        "ratings_accepted": 9,
        "ratings_rejected": 1,
    }
    initial_rows = rows(Table(output).read())
    run("load-ratings", ratings=ratings, output=output)
    assert rows(Table(output).read()) == initial_rows
    assert initial_rows[0] == (2, "1", 10, 4.0, 946684799, 1995)
    assert (output / "version=2" / "period=2005").exists()
    assert Table(output / "_rejected" / "ratings").read().count() == 1


def test_load_catalog_reports_superseded_lines(genres, titles, output):
    metrics = run("load-catalog", genres=genres, titles=titles, output=output)
    assert metrics == {
        "catalog_accepted": 7,
        "catalog_rejected": 0,
        "catalog_superseded": 1,
    }
    assert rows(Table(output).read())[2] == (
        30,
        '"Quoted, Title" (2001)',
        ["Action", "Action"],
    )


def test_with_genres_drops_keeps_or_raises_on_missing_genres(frame):
    catalog_df = frame([(1, "a", ["A", "A"]), (2, "b", [])], CATALOG_SCHEMA)
    ratings_df = frame([(1,), (2,), (3,)], "movie_id bigint")

    def collect_movie_genres(on_missing):
        return rows(
            with_genres(ratings_df, catalog_df, on_missing).select("movie_id", "genre")
        )

    assert collect_movie_genres("drop") == [(1, "A"), (1, "A")]
    assert collect_movie_genres("keep") == [(1, "A"), (1, "A"), (2, None), (3, None)]
    with pytest.raises(PySparkException, match="has no genres"):
        collect_movie_genres("error")
