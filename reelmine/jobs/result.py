"""Return type for batch jobs."""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame

Metrics = dict[str, Any]


class JobResult(NamedTuple):
    """A job's typed output DataFrame (``rows``) and run metrics (``figures``)."""

    rows: DataFrame
    figures: Metrics
