"""Test helpers for reading results and running CLI commands."""

import contextlib
import io
import json
import threading
from pathlib import Path

from reelmine.cli.main import main

RATINGS_SCHEMA = "user_id string, movie_id bigint, rating double, ts bigint"
CATALOG_SCHEMA = "movie_id bigint, title string, genres array<string>"
BASKETS_SCHEMA = "movie_ids array<bigint>"
EDGES_SCHEMA = "src bigint, dst bigint"
POINTS_SCHEMA = "point_id bigint, features array<double>"

# All threads share stdout, so only one can capture it at a time.
_CAPTURE_LOCK = threading.Lock()


def rows(frame):
    """Collect a DataFrame as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, frame.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def write_text_file(path, *lines):
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def read_folder_lines(folder):
    """Return the lines of all part files in an output directory, in filename order."""
    part_files = sorted(Path(str(folder)).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]


def snapshot_file_mtimes(folder):
    """Map every path under a directory to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(str(folder)).rglob("*")}


def run(command, **options):
    """Run a subcommand with the given options and return the metrics parsed from its JSON output."""
    argv = [command]
    for name, value in options.items():
        argv.append(f"--{name.replace('_', '-')}" if len(name) > 1 else f"-{name}")
        argv.extend([] if value is True else [str(value)])
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        main(argv)
    return json.loads(stdout.getvalue())


def physical_plan(frame):
    """Return the physical plan printed by ``explain``."""
    with _CAPTURE_LOCK, contextlib.redirect_stdout(io.StringIO()) as stdout:
        frame.explain()
    return stdout.getvalue()
