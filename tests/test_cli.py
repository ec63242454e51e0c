"""Tests for CLI argument parsing and the commands that operate on a data folder. Input files are synthetic."""

import pytest

from reelmine.cli.main import main
from reelmine.sources.tables import Table
from tests.helpers import rows, run, write_text_file, read_folder_lines


@pytest.mark.parametrize(
    "argv",
    [
        "",
        "build-baskets --ratings a",
        "build-baskets --ratings a --output b --colour red",
        "build-baskets --rat a --output b",
        "pagerank --edges a --output b --damping 1.5 --iterations 2",
        "frequent-itemsets --baskets a --output b --min-support 0 --max-size 2",
        "kmeans --points a --centroids b --output c --norm 3 -k 2 --iterations 1",
    ],
)
def test_rejects_unknown_missing_or_invalid_arguments(argv):
    with pytest.raises(SystemExit) as exc_info:
        main(argv.split())
    assert exc_info.value.code == 2


def test_named_query_writes_parquet(spark, data_root, output):
    run("query", name="transition_weights", data=data_root / "sf0.001", output=output)
    assert spark.read.parquet(output.path).columns == [
        "src",
        "dst",
        "n_edges",
        "out_degree",
        "weight",
    ]


def test_model_fitted_from_selected_centroids_labels_new_points(
    data_root, tmp_path, output
):
    data_dir = data_root / "sf0.001"
    run("pick-start-centroids", data=data_dir, output=output / "start", k=2)
    run(
        "fit-centroids",
        data=data_dir,
        centroids=output / "start",
        output=output / "model",
        k=2,
        iterations=1,
    )
    points_path = write_text_file(
        tmp_path / "points.txt", *read_folder_lines(output / "start"), "1,2"
    )
    metrics = run(
        "label-points",
        points=points_path,
        model=output / "model",
        output=output / "labels",
    )
    assert rows(Table(output / "labels").read().drop("distance")) == [(1, 0), (2, 1)]
    assert metrics == {"points_accepted": 2, "points_rejected": 1}


def test_merge_catalog_accepts_titles_without_genres(data_root, tmp_path, output):
    run("store-catalog", data=data_root / "sf0.001", output=output)
    run(
        "merge-catalog",
        table=output,
        titles=write_text_file(tmp_path / "titles.txt", "-1,New"),
    )
    assert rows(Table(output).read().filter("movie_id = -1")) == [
        (-1, "New", None, "inserted")
    ]
    with pytest.raises(ValueError, match="genres file"):
        run("merge-catalog", table=output)
