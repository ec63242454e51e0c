"""Tests for versioned tables, scratch storage and text file I/O."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelmine.session import run_concurrently
from reelmine.sources import scratch, textfiles
from reelmine.sources.tables import Table
from tests.helpers import rows, write_text_file, read_folder_lines

KEY_VALUE_SCHEMA = "key int, value string"


def list_version_folders(table):
    return [name for name in table.folder.names() if name.startswith("version=")]


def test_upserts_update_insert_and_delete(frame, output):
    table = Table(output, ["key"])
    table.upsert(
        frame([(1, "a"), (2, "b"), (3, "c")], KEY_VALUE_SCHEMA), source="first"
    )
    table.upsert(
        frame([(2, "B"), (4, "d")], KEY_VALUE_SCHEMA),
        deleted=frame([(1,), (2,)], "key int"),
        batch=1,
    )
    table.upsert(
        frame([(1, "again")], KEY_VALUE_SCHEMA),
        deleted=frame([(4,)], "key int"),
        batch=2,
    )
    reopened = Table(output, ["key"])
    assert rows(reopened.read()) == [(1, "again"), (2, "B"), (3, "c")]
    assert reopened.notes == {"source": "first", "batch": 2}


def test_upserted_table_is_readable_without_specifying_keys(frame, output):
    table = Table(output, ["key"])
    table.upsert(frame([(1, "a")], KEY_VALUE_SCHEMA))
    table.upsert(frame([(1, "b")], KEY_VALUE_SCHEMA))
    assert rows(Table(output).read()) == [(1, "b")]


def test_repeated_upserts_are_compacted(frame, output, monkeypatch):
    monkeypatch.setattr("reelmine.sources.tables.MAX_LIVE_VERSIONS", 2)
    table = Table(output, ["key"])
    for step in range(8):
        table.upsert(frame([(step % 3, str(step))], KEY_VALUE_SCHEMA))
    assert rows(table.read()) == [(0, "6"), (1, "7"), (2, "5")]
    assert len(list_version_folders(table)) <= 6


def test_small_upserts_are_compacted_without_rewriting_base_files(
    frame, output, monkeypatch
):
    monkeypatch.setattr("reelmine.sources.tables.MAX_LIVE_VERSIONS", 2)
    table = Table(output, ["key"])
    table.upsert(
        frame([(key, "old") for key in range(20_000)], KEY_VALUE_SCHEMA),
        deleted=frame([(99,)], "key int"),
    )
    base_files = set(table.read().inputFiles())
    for step in range(6):
        table.upsert(
            frame([(0, str(step))], KEY_VALUE_SCHEMA),
            deleted=frame([(0,), (step + 1,)], "key int"),
        )
    assert rows(Table(output).read()) == [
        (0, "5"),
        *((key, "old") for key in range(7, 20_000)),
    ]
    assert base_files < set(table.read().inputFiles())
    assert len({Path(name).parent for name in table.read().inputFiles()}) <= 4


def test_append_compaction_preserves_partitioning(frame, output, monkeypatch):
    monkeypatch.setattr("reelmine.sources.tables.MAX_LIVE_VERSIONS", 2)
    table = Table(output, partition_by=["key"])
    for step in range(5):
        table.append(frame([(step % 2, "a")], KEY_VALUE_SCHEMA))
    assert rows(table.read()) == [(0, "a")] * 3 + [(1, "a")] * 2
    assert len({Path(name).parent.parent for name in table.read().inputFiles()}) <= 3


def test_appends_preserve_partitioning_even_when_empty(frame, output):
    table = Table(output, partition_by=["key"])
    table.append(frame([], KEY_VALUE_SCHEMA))
    assert rows(table.read()) == []
    table.append(frame([(1, "a")], KEY_VALUE_SCHEMA))
    table.append(frame([(1, "a"), (2, "b")], KEY_VALUE_SCHEMA))
    assert rows(table.read()) == [(1, "a"), (1, "a"), (2, "b")]
    assert (output / "version=3" / "key=2").exists()


def test_failed_write_preserves_previous_version(spark, frame, output):
    table = Table(output)
    table.replace(frame([(1, "old")], KEY_VALUE_SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(1).select(
                F.lit(1).alias("key"),
                F.raise_error("stop").cast("string").alias("value"),
            )
        )
    write_text_file(
        Path(output.path, "version=2", "part-0"), "made-up remains of a stopped write"
    )
    assert rows(Table(output).read()) == [(1, "old")]
    table.replace(frame([(2, "new")], KEY_VALUE_SCHEMA))
    assert rows(table.read()) == [(2, "new")]


def test_table_instance_deletes_only_versions_it_wrote(frame, output):
    Table(output).replace(frame([(0, "other run")], KEY_VALUE_SCHEMA))
    table = Table(output)
    for step in range(4):
        table.replace(frame([(step, "this run")], KEY_VALUE_SCHEMA))
    assert list_version_folders(table) == ["version=1", "version=4", "version=5"]


def test_reading_missing_table_raises(output):
    with pytest.raises(FileNotFoundError):
        Table(output).read()


def test_checkpoint_is_saved_in_checkpoint_dir_and_replaces_previous(spark):
    checkpoints = scratch.Checkpoints(spark)
    first_df = checkpoints.save(spark.range(3))
    first_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    assert first_file.is_relative_to(
        scratch.get_checkpoint_dir(spark).removeprefix("file:")
    )
    second_df, n_rows = checkpoints.save_counted(first_df.filter("id > 0"))
    assert (rows(second_df), n_rows, first_file.exists()) == ([(1,), (2,)], 2, False)


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark):
        (inner_df,) = run_concurrently(spark, lambda: scratch.materialize(outer_df))
        inner_file = Path(inner_df.inputFiles()[0].removeprefix("file://"))
        assert inner_file.exists()
    assert (rows(outer_df), inner_file.exists()) == ([(0,)], False)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///checkpoints"}, sparkContext=context
    )
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs:///checkpoints"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_lines_are_sorted_lexicographically_across_files(
    spark, output, setting, monkeypatch
):
    monkeypatch.setattr(textfiles, "_SINGLE_FILE_BYTES", 0)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    textfiles.write_lines(spark.range(500), output, F.col("id"), [F.lit("a,b")])
    assert sum(name.startswith("part-") for name in output.names()) > 1
    assert read_folder_lines(output) == [
        f"{key},a,b" for key in sorted(map(str, range(500)))
    ]
    with pytest.raises(FileExistsError):
        textfiles.write_lines(spark.range(1), output, F.col("id"), [])


def test_text_files_round_trip_exactly(frame, output):
    ranks = [(-(2**63), 1 / 3), (2**63 - 1, 5e-324)]
    itemsets = [([-1], 2), ([1, 2**63 - 1], 3)]
    vectors = [[1e300, 0.1 + 0.2], [-1 / 3, 0.0]]
    textfiles.write_node_values(
        frame(ranks, "node bigint, rank double"), output / "ranks"
    )
    textfiles.write_itemsets(
        frame(itemsets, "movie_ids array<bigint>, support bigint"), output / "itemsets"
    )
    textfiles.write_vectors(vectors, output / "vectors")
    assert rows(textfiles.read_ranks(output / "ranks")) == ranks
    assert rows(textfiles.read_itemsets(output / "itemsets")) == itemsets
    assert textfiles.read_vectors(output / "vectors") == vectors
