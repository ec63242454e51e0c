"""Split an input batch into valid and malformed lines in a single scan.

All lines are first materialized in one scratch table. Rejected lines are then appended to a quarantine
table ``(line_no, line, reason)``, and the job continues with the valid, typed rows. The quarantine table
retains rejects from earlier batches, and appends are idempotent when a batch is reprocessed.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.functions.fingerprints import fingerprint
from reelmine.sources.files import Location
from reelmine.sources.formats import filter_well_formed
from reelmine.sources.scratch import materialize_with_metrics
from reelmine.sources.tables import Table

log = logging.getLogger(__name__)

_QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")


class ValidationResult(NamedTuple):
    """The valid ``rows`` of an input batch, the table of ``rejected`` lines, and the batch's line counts."""

    rows: DataFrame
    rejected: Table
    n_accepted: int
    n_rejected: int

    def figures(self, prefix: str) -> dict[str, int]:
        """Return the accepted and rejected line counts as metrics for a job summary."""
        return {
            f"{prefix}_accepted": self.n_accepted,
            f"{prefix}_rejected": self.n_rejected,
        }


def get_quarantine_table(output: Location, input_name: str) -> Table:
    """Return the quarantine table for ``input_name``. Readers of the output directory skip it."""
    return Table(output / "_rejected" / input_name)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the source location, raw text and rejection reason of each malformed line."""
    quarantine_columns = [
        name for name in _QUARANTINE_COLUMNS if name in parsed.columns
    ]
    return parsed.filter(F.col("reason").isNotNull()).select(quarantine_columns)


def validate_lines(
    parsed: DataFrame, columns: Sequence[str], quarantine: Table
) -> ValidationResult:
    """Append malformed lines to ``quarantine`` and return ``columns`` of the valid lines."""
    quarantine_columns = _mask_quarantine_columns(parsed, skip=columns)
    return _split_valid_and_rejected(
        parsed.select(*columns, *quarantine_columns), columns, F.lit(1), quarantine
    )


def validate_and_aggregate(
    parsed: DataFrame,
    keys: Mapping[str, Column],
    quarantine: Table,
    **aggregates: Column,
) -> ValidationResult:
    """Like :func:`validate_lines`, but return ``n_lines`` and ``aggregates`` of the valid lines per key.

    Each rejected line forms its own group, so valid lines can be aggregated map-side and are never
    materialized individually.
    """
    is_valid = F.col("reason").isNull()
    grouped = parsed.groupBy(
        *(F.when(is_valid, key).alias(name) for name, key in keys.items()),
        *_mask_quarantine_columns(parsed),
    )
    aggregates = {"n_lines": F.count("*"), **aggregates}
    aggregated = grouped.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return _split_valid_and_rejected(
        aggregated, [*keys, *aggregates], F.col("n_lines"), quarantine
    )


def _mask_quarantine_columns(
    parsed: DataFrame, skip: Sequence[str] = ()
) -> list[Column]:
    names = (
        name
        for name in _QUARANTINE_COLUMNS
        if name in parsed.columns and name not in skip
    )
    return [
        F.when(F.col("reason").isNotNull(), F.col(name)).alias(name) for name in names
    ]


def _split_valid_and_rejected(
    df: DataFrame, columns: Sequence[str], n_lines: Column, quarantine: Table
) -> ValidationResult:
    is_valid = F.col("reason").isNull()
    rejects_fingerprint = fingerprint(
        *get_rejected_lines(df).columns, where=~is_valid
    ).cast("string")
    materialized, metrics = materialize_with_metrics(
        df,
        total=F.sum(n_lines),
        accepted=F.sum(F.when(is_valid, n_lines)),
        rejects=rejects_fingerprint,
    )
    n_accepted = metrics["accepted"] or 0
    n_rejected = (metrics["total"] or 0) - n_accepted
    seen_fingerprints = quarantine.notes.get("deliveries", [])
    if metrics["rejects"] not in seen_fingerprints:
        quarantine.append(
            get_rejected_lines(materialized),
            deliveries=[*seen_fingerprints, metrics["rejects"]],
        )
    log.info(
        "accepted %d lines and set %d aside in %s",
        n_accepted,
        n_rejected,
        quarantine.folder,
    )
    return ValidationResult(
        filter_well_formed(materialized).select(*columns),
        quarantine,
        n_accepted,
        n_rejected,
    )
