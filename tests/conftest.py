"""Shared Spark session and fixtures for building test input."""

import contextlib
import json
import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmine.session import build_session
from reelmine.sources.files import Location


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder below TEST_DATA_DIR on which plans are compared with SQL",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # On tables this small, plan compilation and file creation dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    # Start Spark outside the repository so that, as on a cluster, Python workers cannot import the package.
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("reelmine tests", master="local[*]", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the test tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a DDL schema."""

    def create_df(rows, ddl):
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema))
        )

    return create_df


@pytest.fixture(scope="session")
def lines(frame):
    """Return a factory that builds a DataFrame of text lines numbered from 1."""
    return lambda *texts: frame(enumerate(texts, 1), "line_no bigint, line string")


@pytest.fixture
def output(spark, tmp_path):
    """Return an output location that does not exist yet."""
    return Location(spark, tmp_path / "output")


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def hot_keys(setting, monkeypatch):
    """Disable auto-broadcast joins and lower the hot key threshold so small tables use large-table code paths."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("reelmine.operators.skew.HOT_KEY_ROWS", 5)


@pytest.fixture
def on_write(monkeypatch):
    """Register a callback to run on each DataFrame before it is written, and collect its return values."""

    def register_callback(callback):
        results = []
        original_init = DataFrameWriter.__init__

        def patched_init(writer, df):
            results.append(callback(df))
            original_init(writer, df)

        monkeypatch.setattr(DataFrameWriter, "__init__", patched_init)
        return results

    return register_callback


@pytest.fixture
def traffic(spark, tmp_path_factory):
    """Provide a function that runs an action with event logging and returns its result and input/shuffle metrics."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def run_with_metrics(action):
        log_dir = tmp_path_factory.mktemp("events")
        log_args = jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", *log_args, log_conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            result = action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_bytes().splitlines())
        tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
        return result, SimpleNamespace(
            rows_read=sum(task["Input Metrics"]["Records Read"] for task in tasks),
            rows_shuffled=sum(
                task["Shuffle Write Metrics"]["Shuffle Records Written"]
                for task in tasks
            ),
            bytes_shuffled=sum(
                task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
            ),
            most_rows_received=max(
                (task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks),
                default=0,
            ),
        )

    return run_with_metrics


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Make the next commit to a table fail after its data files are written."""

    def inject_commit_failure(table_dir):
        original_create_text = Location.create_text

        def fail_once(location, text):
            if location.path.startswith((table_dir / "_commits").path):
                monkeypatch.setattr(Location, "create_text", original_create_text)
                raise InterruptedError
            original_create_text(location, text)

        monkeypatch.setattr(Location, "create_text", fail_once)

    return inject_commit_failure
