"""Spark bucketed tables stored in plain directories, so later runs read them already partitioned by key.

Spark only reads bucketing metadata from its catalog. The metadata is therefore stored in a sidecar file, and a table
is registered in the catalog only while it is written or opened. Dropping the external table does not delete its files.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelmine.sources.files import Location

# Session configs required to read or write bucketed tables.
BUCKET_SETTINGS = {
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.sources.bucketing.maxBuckets": str(2**31 - 1),
}

_METADATA_FILE = "_buckets.json"


def write_bucketed(
    df: DataFrame, folder: Location, keys: Sequence[str], n_buckets: int, **notes: Any
) -> None:
    """Write a bucketed table with ``notes`` as metadata. Input partitioned by ``keys`` yields one file per bucket."""
    folder.set_aside()
    with _temp_table_name(df.sparkSession) as name:
        df.write.bucketBy(n_buckets, *keys).sortBy(*keys).saveAsTable(
            name, "parquet", path=folder.uri
        )
    metadata = {
        "columns": df.schema.toDDL(),
        "keys": list(keys),
        "n_buckets": n_buckets,
        **notes,
    }
    (folder / _METADATA_FILE).create_text(json.dumps(metadata))


def read_bucket_metadata(folder: Location) -> dict[str, Any] | None:
    """Return a table's ``keys``, ``n_buckets`` and other metadata, or None if the write did not complete."""
    return (
        json.loads((folder / _METADATA_FILE).read_text())
        if (folder / _METADATA_FILE).exists()
        else None
    )


def read_bucketed(spark: SparkSession, folder: Location) -> DataFrame:
    """Read a table with one partition per bucket, so joins and aggregations on the bucket keys avoid a shuffle."""
    metadata = read_bucket_metadata(folder)
    path = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
    bucket_clause = f"CLUSTERED BY ({', '.join(metadata['keys'])}) INTO {metadata['n_buckets']} BUCKETS"
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({metadata['columns']}) USING parquet {bucket_clause} LOCATION '{path}'"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"reelmine_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
