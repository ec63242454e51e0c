"""Idempotent ``foreachBatch`` sinks that commit each micro-batch to a table exactly once."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelmine.sources.quarantine import get_quarantine_table, get_rejected_lines
from reelmine.sources.scratch import cached, scratch_scope
from reelmine.sources.streams import get_rejected_with_line_numbers
from reelmine.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamJob:
    """An output ``table``, its streaming ``queries`` and, for text input, a quarantine table of ``rejected`` lines."""

    table: Table
    queries: tuple[StreamingQuery, ...]
    rejected: Table | None = None

    def figures(self) -> dict[str, int]:
        """Return the counts of committed batches and quarantined lines, including previous runs."""
        n_rejected = self.rejected.notes.get("n_lines", 0) if self.rejected else 0
        return {
            "batches": self.table.notes.get("batch", -1) + 1,
            "lines_rejected": n_rejected,
        }

    def wait(self) -> Table:
        """Block until all queries terminate or one fails, and return the table."""
        active_queries = list(self.queries)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.table

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table's commit metadata records ``batch_id`` or a later batch."""
    return table.notes.get("batch", -1) >= batch_id


def union_with_existing(df: DataFrame, table: Table) -> DataFrame:
    """Union ``df`` with the matching columns of the table, if it exists."""
    return df.unionByName(table.read().select(df.columns)) if table.version else df


def start_table_sink(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamJob:
    """Run ``process_batch(batch_df, batch_id)`` per batch. Its last step must commit ``batch=batch_id`` to ``table``.

    Batches replayed after a restart are skipped if already committed. With a trigger ``interval`` such as
    ``"1 minute"``, the job runs until stopped; otherwise it processes all available data and terminates.
    """
    checkpoint = table.folder / "_stream"
    if is_batch_committed(table, 0) and not checkpoint.exists():
        raise FileNotFoundError(
            f"{checkpoint} is missing, so new batches could not be told from applied ones"
        )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            # Spark only commits a batch's state store updates once its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(process_batch_once)
    )
    return StreamJob(table, (writer.start(),))


def upsert_updates(
    aggregated_df: DataFrame, table: Table, interval: str | None
) -> StreamJob:
    """Upsert a streaming aggregation into a table. Each batch writes only the keys it changed."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(updates_df, batch=batch_id)

    return start_table_sink(
        aggregated_df, table, upsert_batch, interval, output_mode="update"
    )


def with_quarantine(
    job: StreamJob, parsed_df: DataFrame, name: str, interval: str | None
) -> StreamJob:
    """Extend ``job`` with a second query that quarantines and counts malformed input lines."""
    table = get_quarantine_table(job.table.folder, name)

    def append_rejected(batch_df: DataFrame, batch_id: int) -> None:
        numbered_df = (
            batch_df
            if "line_no" in batch_df.columns
            else get_rejected_with_line_numbers(batch_df)
        )
        with cached(get_rejected_lines(numbered_df)) as rejected_df:
            n_lines = rejected_df.count()
            table.append(
                rejected_df,
                batch=batch_id,
                n_lines=table.notes.get("n_lines", 0) + n_lines,
            )
        log.info("batch %d set %d lines aside in %s", batch_id, n_lines, table.folder)

    return StreamJob(
        job.table,
        job.queries
        + start_table_sink(parsed_df, table, append_rejected, interval).queries,
        table,
    )
