"""Tests for streaming jobs, including recovery from a mid-batch failure. All input lines are synthetic."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelmine.operators.itemsets import MinSupport
from reelmine.operators.ranking import top_n_per_group
from reelmine.operators.sittings import SLOT_GAPS, find_changed_sessions
from reelmine.sources.streams import replay_table, create_stream_session, watch_lines
from reelmine.sources.tables import Table
from reelmine.streaming import baskets, graph
from reelmine.streaming.ratings import trending_movies
from reelmine.streaming.sink import start_table_sink
from tests.helpers import BASKETS_SCHEMA, RATINGS_SCHEMA, rows, run, write_text_file
from tests.test_mining import brute_force

WEEK_SECONDS = 604_800
SLOT_SECONDS = SLOT_GAPS * 1_800


@pytest.fixture
def deliver(tmp_path, output, stop_before_commit):
    """Return a function that streams one file, fails just before committing a second, and restarts the stream."""

    def run_with_restart(command, first_batch, second_batch, table=output, **options):
        options = {"arrivals": tmp_path / "arrivals", "output": output, **options}
        write_text_file(tmp_path / "arrivals" / "first.txt", *first_batch)
        run(command, **options)
        write_text_file(tmp_path / "arrivals" / "second.txt", *second_batch)
        stop_before_commit(table)
        with pytest.raises(StreamingQueryException):
            run(command, **options)
        metrics = run(command, **options)
        assert metrics["batches"] == 2
        return Table(table).read(), metrics["lines_rejected"]

    return run_with_restart


def test_ingest_deduplicates_redelivered_ratings(deliver):
    result_df, n_rejected = deliver(
        "stream-ingest-ratings", ["a,7,0,5", "bad"], ["a,07,-0.0,5", "b,7,4,5", "worse"]
    )
    assert (rows(result_df), n_rejected) == (
        [("a", 7, 0.0, 5, 1970), ("b", 7, 4.0, 5, 1970)],
        2,
    )


def test_rejected_lines_are_quarantined_with_their_line_numbers(tmp_path, output):
    write_text_file(tmp_path / "arrivals" / "a.txt", "a,7,1,5", "bad", "bad")
    write_text_file(tmp_path / "arrivals" / "b.txt", "", "b,7,1,5", "b,7,1,x")
    assert (
        run("stream-ingest-ratings", arrivals=tmp_path / "arrivals", output=output)[
            "lines_rejected"
        ]
        == 4
    )
    rejected = rows(Table(output / "_rejected" / "ratings").read())
    assert [(name[-5:], *rest) for name, *rest in rejected] == [
        ("a.txt", 2, "bad", "field_count"),
        ("a.txt", 3, "bad", "field_count"),
        ("b.txt", 1, "", "empty"),
        ("b.txt", 3, "b,7,1,x", "bad_value"),
    ]


def test_genre_means_are_aggregated_across_batches(deliver, tmp_path):
    genres = write_text_file(tmp_path / "genres.txt", "1,A,B", "2,A")
    result_df, _ = deliver(
        "stream-genre-period-ratings",
        ["a,1,1,5"],
        ["a,2,4,5", "a,3,5,5"],
        genres=genres,
    )
    assert rows(result_df.drop("rating_sum")) == [
        ("A", 1970, 2, 2.5),
        ("B", 1970, 1, 1.0),
    ]


def test_most_reviewed_movie_is_replaced_when_outranked(deliver, tmp_path):
    genres = write_text_file(tmp_path / "genres.txt", "1,A,B", "2,A")
    titles = write_text_file(tmp_path / "titles.txt", "1,Zebra", "2,Apple")
    first_batch = ["a,1,1,5", "b,1,1,5", "a,2,1,5"]
    result_df, _ = deliver(
        "stream-most-reviewed", first_batch, ["b,2,1,5"], genres=genres, titles=titles
    )
    assert rows(result_df) == [(1970, "A", 2, 2, "Apple"), (1970, "B", 2, 1, "Zebra")]


def test_late_ratings_update_their_windows(deliver):
    result_df, _ = deliver(
        "stream-trending-movies",
        ["a,1,5,0", f"a,3,1,{999 * WEEK_SECONDS}"],
        ["a,2,1,0", "b,2,2,0"],
    )
    expected = [
        (week * WEEK_SECONDS, *entry)
        for week in range(-3, 1)
        for entry in ((1, 2, 2, 1.5), (2, 1, 1, 5.0))
    ]
    assert rows(result_df.filter("window_start <= 0")) == expected


@pytest.mark.parametrize(
    ("length", "step"),
    [("28 days", "7 days"), ("10 days", "3 days"), ("1 week", "1 week")],
)
def test_trending_movies_match_batch_windows_on_edge_cases(
    spark, frame, tmp_path, output, length, step
):
    rng = random.Random(3)
    timestamps = [
        None,
        *(
            week * WEEK_SECONDS + offset
            for week in range(-9, 18)
            for offset in (-1, 0, 1)
        ),
    ]
    records = [
        ("a", rng.choice([None, *range(7)]), rng.choice([None, 1.0, 4.5]), ts)
        for ts in timestamps * 3
    ]
    ratings_df = frame(records + records[:40], RATINGS_SCHEMA)
    ratings_df.repartition(2).write.parquet(str(tmp_path / "ratings"))
    job = trending_movies(
        replay_table(spark, str(tmp_path / "ratings"), 2),
        output,
        length=length,
        step=step,
    )

    grouped = ratings_df.groupBy(
        F.window(F.timestamp_seconds("ts"), length, step), "movie_id"
    )
    counts_df = grouped.agg(F.count("*").alias("n"), F.avg("rating").alias("mean"))
    expected_df = top_n_per_group(counts_df, ["window"], [F.desc("n"), "movie_id"], 5)
    expected_df = expected_df.select(
        F.unix_seconds("window.start"), "place", "movie_id", "n", "mean"
    )
    assert rows(job.wait().read()) == rows(expected_df)


def test_ratings_are_not_shuffled_once_per_window(spark, tmp_path, output, traffic):
    ratings_df = spark.range(0, 20_000, numPartitions=2).selectExpr(
        "id movie_id", "3D rating", f"id % 16 * {WEEK_SECONDS} ts"
    )
    ratings_df.write.parquet(str(tmp_path / "ratings"))
    stream_df = replay_table(spark, str(tmp_path / "ratings"), 2)
    table, metrics = traffic(lambda: trending_movies(stream_df, output).wait())
    assert table.read().count() == 5 * 19
    assert metrics.rows_shuffled < 2 * 20_000


def test_above_mean_counts_accumulate_across_batches(deliver):
    result_df, n_rejected = deliver(
        "stream-above-mean-counts", ["a,1,2", "b"], ["a,1,5,5", "a,x"]
    )
    assert (rows(result_df), n_rejected) == ([("a", 2, 3), ("b", 1, 0)], 1)


def test_baskets_are_inserted_and_extended(deliver):
    result_df, _ = deliver(
        "stream-user-baskets", ["a,5,1,1", "b,1,1,1"], ["a,2,1,1", "a,5,1,1", "c,3,1,1"]
    )
    assert rows(result_df) == [("a", [2, 5, 5]), ("b", [1]), ("c", [3])]


def test_late_rating_merges_sessions_without_leaving_stale_rows(deliver):
    first_batch = ["a,3,1,1000", "a,1,1,4600", "a,9,1,6401", "b,1,1,5000"]
    result_df, _ = deliver(
        "stream-session-baskets", first_batch, ["a,1,1,2800", "b,2,1,4000"]
    )
    assert rows(result_df) == [
        ("a", 1000, 4600, [1, 1, 3]),
        ("a", 6401, 6401, [9]),
        ("b", 4000, 5000, [1, 2]),
    ]


@pytest.mark.parametrize("job", [baskets.user_baskets, baskets.session_baskets])
def test_batch_accesses_only_affected_user_state_and_writes_only_changes(
    spark, tmp_path, output, traffic, job
):
    def run_batch(n_users, movie_id, timestamps):
        ratings_df = spark.range(n_users).select(
            F.col("id").cast("string"),
            F.lit(movie_id).cast("long"),
            F.explode(timestamps),
        )
        ratings_df.toDF("user_id", "movie_id", "ts").write.mode("append").parquet(
            str(tmp_path / "in")
        )
        running_job = job(
            create_stream_session(spark)
            .readStream.schema(RATINGS_SCHEMA)
            .parquet(str(tmp_path / "in")),
            output,
        )
        running_job.wait()
        return running_job.queries[0].lastProgress.stateOperators[0]

    run_batch(
        3_000, 1, F.lit([week * WEEK_SECONDS for week in range(9)]).cast("array<long>")
    )
    state_progress, metrics = traffic(
        lambda: run_batch(100, 2, F.lit([5, 8 * WEEK_SECONDS + 5]).cast("array<long>"))
    )
    # Each user's two ratings fall in two time slots, and the first is also near the boundary of a third.
    n_keys = 100 if job is baskets.user_baskets else 300
    assert state_progress.numRowsUpdated == n_keys
    assert state_progress.customMetrics["rocksdbGetCount"] <= 4 * n_keys
    assert max(metrics.rows_read, metrics.rows_shuffled) <= 1_000
    written_df = (
        spark.read.parquet((output / "version=2").path)
        .filter("NOT _deleted")
        .groupBy("movie_ids")
        .count()
    )
    assert rows(written_df) == (
        [([1] * 9 + [2, 2], 100)] if job is baskets.user_baskets else [([1, 2], 200)]
    )


def test_late_rating_merges_sessions_across_slots_despite_failure_between_table_commits(
    deliver,
):
    initial_lines = [
        f"a,1,1,{SLOT_SECONDS - 1_800}",
        f"a,2,1,{SLOT_SECONDS + 1_800}",
        f"b,1,1,{SLOT_SECONDS - 1}",
        f"b,2,1,{SLOT_SECONDS + 1_799}",
    ]
    beyond_gap_lines = [f"c,1,1,{SLOT_SECONDS - 1}", f"c,2,1,{SLOT_SECONDS + 1_800}"]
    result_df, _ = deliver(
        "stream-session-baskets",
        initial_lines + beyond_gap_lines,
        [f"a,3,1,{SLOT_SECONDS}", f"b,3,1,{SLOT_SECONDS - 9}"],
    )
    assert rows(result_df) == [
        ("a", SLOT_SECONDS - 1_800, SLOT_SECONDS + 1_800, [1, 2, 3]),
        ("b", SLOT_SECONDS - 9, SLOT_SECONDS + 1_799, [1, 2, 3]),
        ("c", SLOT_SECONDS - 1, SLOT_SECONDS - 1, [1]),
        ("c", SLOT_SECONDS + 1_800, SLOT_SECONDS + 1_800, [2]),
    ]


def test_state_written_per_rating_does_not_grow_with_user_history(
    spark, tmp_path, output
):
    def run_batch(timestamps_df):
        ratings_df = timestamps_df.select(F.lit("a"), F.col("id") % 7, "id").toDF(
            "user_id", "movie_id", "ts"
        )
        ratings_df.write.mode("append").parquet(str(tmp_path / "in"))
        stream_df = (
            create_stream_session(spark)
            .readStream.schema(RATINGS_SCHEMA)
            .parquet(str(tmp_path / "in"))
        )
        job = baskets.session_baskets(stream_df, output)
        job.wait()
        return (
            job.queries[0]
            .lastProgress.stateOperators[0]
            .customMetrics["rocksdbTotalBytesWritten"]
        )

    full_history_bytes = run_batch(
        spark.range(0, 500 * SLOT_SECONDS, SLOT_SECONDS // 50)
    )
    assert 0 < run_batch(spark.range(9_000, 9_001)) < full_history_bytes / 100
    assert Table(output).read().count() == 25_001


@pytest.mark.parametrize("slot_gaps", [1, 4, SLOT_GAPS])
def test_sessions_are_independent_of_batch_boundaries(
    spark, frame, tmp_path, output, monkeypatch, slot_gaps
):
    monkeypatch.setattr("reelmine.operators.sittings.SLOT_GAPS", slot_gaps)
    rng = random.Random(1)
    ratings = [
        (str(rng.randrange(150)), rng.randrange(3), 1.0, rng.randrange(70))
        for _ in range(2_400)
    ]
    frame(ratings, RATINGS_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in"))
    table = baskets.session_baskets(
        replay_table(spark, str(tmp_path / "in"), n_batches=4), output, max_gap=4
    ).wait()

    expected = []
    for user, ts, movie in sorted((user, ts, movie) for user, movie, _, ts in ratings):
        extends_session = (
            expected and expected[-1][0] == user and ts - expected[-1][2] <= 4
        )
        _, start_ts, _, movies = (
            expected.pop() if extends_session else (user, ts, ts, [])
        )
        expected.append((user, start_ts, ts, sorted([*movies, movie])))
    assert (table.version, rows(table.read())) == (4, expected)


def test_long_history_is_sessionized_in_linear_time(spark):
    def make_rating(n):
        return F.struct(
            (9 * n).alias("ts"),
            n.alias("movie_id"),
            n.alias("arrival"),
            F.lit(True).alias("is_own"),
        )

    ratings_col = F.transform(F.sequence(F.lit(300_000), F.lit(1)), make_rating)
    history_df = spark.range(1).select(
        F.lit("a"), F.slice(ratings_col, F.col("id").cast("int") + 1, 300_000)
    )
    assert rows(
        find_changed_sessions(history_df.toDF("user_id", "rated"), F.lit(7), 4)
    ) == [("a", 63, 63, [7], [], False)]


def test_small_batches_rarely_scan_history_and_keep_state_bounded(
    spark, tmp_path, output, on_write
):
    rng = random.Random(1)
    min_support = MinSupport(at_least=5, one_in=20)
    batches = [
        [[int(rng.paretovariate(0.5)) % 300 for _ in range(4)] for _ in range(n)]
        for n in [1_000] + [20] * 30
    ]
    for batch_id, batch in enumerate(batches):
        # This pair only reaches the minimum support in later batches.
        batch += [[1_000, 1_001]] * 4
        write_text_file(
            tmp_path / "in" / f"{batch_id}.json",
            *(f'{{"movie_ids": {basket}}}' for basket in batch),
        )
        os.utime(tmp_path / "in" / f"{batch_id}.json", (batch_id, batch_id))
    history_scans = on_write(
        lambda df: any("/_baskets/" in name for name in df.inputFiles())
    )
    stream_df = (
        spark.readStream.schema(BASKETS_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .json(str(tmp_path / "in"))
    )
    table = baskets.association_rules(stream_df, output, min_support).wait()

    all_baskets = [basket for batch in batches for basket in batch]
    min_count = min_support.of(len(all_baskets))
    supports = brute_force(all_baskets, min_count, 2)
    expected = [
        (*rule, n, n / supports[rule[:1]])
        for itemset, n in supports.items()
        if itemset[1:]
        for rule in (itemset, itemset[::-1])
    ]
    assert (table.version, rows(table.read())) == (31, sorted(expected))
    assert (1_000, 1_001) in supports
    assert 1 <= sum(history_scans) <= 3
    assert Table(output / "_supports").read().count() <= 4 * len(
        brute_force(all_baskets, min_count // 2, 2)
    )


def test_starting_stream_does_not_modify_parent_session_config(spark, tmp_path):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    assert "RocksDB" in watch_lines(spark, tmp_path).sparkSession.conf.get(config_key)
    assert spark.conf.get(config_key, None) is None


def test_rules_are_added_and_deleted_as_support_threshold_changes(deliver):
    first_batch = ["a,1,2", "b,1,2", "c,3,4"]
    second_batch = ["d,3,4", "e,3,4,4", "f,5"]
    result_df, _ = deliver(
        "stream-association-rules", first_batch, second_batch, min_support=2, one_in=2
    )
    assert rows(result_df) == [(3, 4, 3, 1.0), (4, 3, 3, 0.75)]


def test_cluster_drift_and_assignments(deliver, tmp_path, output):
    centroids = write_text_file(tmp_path / "centroids.txt", "0,0", "10,0", "99,99")
    result_df, _ = deliver(
        "stream-cluster-drift",
        ["1,0", "10,2"],
        ["3,0"],
        table=output / "clusters",
        centroids=centroids,
        k=3,
    )
    assert rows(result_df.select("cluster_id", "n_points", "cost", "drift")) == [
        (0, 2, 10, 4),
        (1, 1, 4, 4),
    ]
    assignments_df = (
        Table(output / "assignments").read().select("line", "cluster_id", "distance")
    )
    assert rows(assignments_df) == [("1,0", 0, 1), ("10,2", 1, 4), ("3,0", 0, 9)]


def test_later_batches_use_updated_centroids(deliver, tmp_path):
    centroids = write_text_file(tmp_path / "centroids.txt", "0,0", "10,0", "99,99")
    result_df, _ = deliver(
        "stream-learn-centroids", ["4,0"], ["6,0", "12,0"], centroids=centroids, k=3
    )
    assert rows(result_df.select("cluster_id", "n_points", "mean")) == [
        (0, 2, [5, 0]),
        (1, 1, [12, 0]),
    ]


def test_replayed_batch_is_applied_exactly_once(tmp_path, output):
    write_text_file(tmp_path / "arrivals" / "first.txt", "1 2", "1 1")
    run("stream-node-degrees", arrivals=tmp_path / "arrivals", output=output)
    for commit_file in (tmp_path / "output" / "_stream" / "commits").iterdir():
        commit_file.unlink()
    write_text_file(tmp_path / "arrivals" / "second.txt", "2 3")
    run("stream-node-degrees", arrivals=tmp_path / "arrivals", output=output)
    assert rows(Table(output).read()) == [(1, 2, 1), (2, 1, 1), (3, 0, 1)]


def test_existing_table_without_stream_checkpoint_raises(spark, tmp_path, output):
    Table(output).replace(spark.range(1), batch=0)
    with pytest.raises(FileNotFoundError, match="_stream"):
        graph.node_degrees(watch_lines(spark, tmp_path), output)


def test_running_job_updates_table_as_files_arrive(spark, tmp_path, output):
    write_text_file(tmp_path / "arrivals" / "first.txt", "1 2")
    job = graph.node_degrees(
        watch_lines(spark, tmp_path / "arrivals"), output, interval="0 seconds"
    )
    try:
        job.queries[0].processAllAvailable()
        assert rows(job.table.read()) == [(1, 1, 0), (2, 0, 1)]
        write_text_file(tmp_path / "second.txt", "2 1").rename(
            tmp_path / "arrivals" / "second.txt"
        )
        job.queries[0].processAllAvailable()
        assert rows(job.table.read()) == [(1, 1, 1), (2, 1, 1)]
    finally:
        job.stop()


def test_replay_table_emits_each_row_once_across_batches(spark, data_root, output):
    path = str(data_root / "sf0.001" / "edges.parquet")
    table = Table(output)
    start_table_sink(
        replay_table(spark, path),
        table,
        lambda batch_df, batch_id: table.append(batch_df, batch=batch_id),
        None,
    ).wait()
    assert table.version == 3
    assert rows(table.read()) == rows(spark.read.parquet(path))
