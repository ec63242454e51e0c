"""Content fingerprints for detecting previously ingested rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*columns: Column | str, where: Column | None = None) -> Column:
    """Sum row hashes into an order-independent checksum that is additive across disjoint subsets of rows."""
    row_hash = F.xxhash64(*columns).cast("decimal(28, 0)")
    return F.coalesce(
        F.sum(row_hash if where is None else F.when(where, row_hash)), F.lit(0)
    )
