"""Run events and batch metrics logged by the consumer."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from rowtide.operators.merge import RowCounts

log = logging.getLogger(__name__)

SAMPLE_ROWS = 5


class RunEvent(NamedTuple):
    """A run lifecycle event: 'start', 'batch', 'failure' or 'end'. ``settings`` is JSON."""

    job_name: str | None
    event: str
    label: int | None = None
    record_count: int | None = None
    merge_seconds: float | None = None
    error: str | None = None
    settings: str | None = None


@dataclass(frozen=True)
class BatchMetrics:
    """Record count, affected row counts and timings for one batch.

    ``counts`` is ``None`` if the table format does not report them. ``parse_seconds`` covers
    fetching and decoding the messages, and ``merge_seconds`` covers all time spent in the writer.
    Sub-batches of the same micro-batch share its ``label`` and differ in ``part``.
    """

    label: int
    record_count: int
    counts: RowCounts | None
    parse_seconds: float
    merge_seconds: float
    total_seconds: float
    part: int = 0

    def __str__(self) -> str:
        name = f"Batch {self.label}.{self.part}" if self.part else f"Batch {self.label}"
        if not self.record_count:
            return f"{name} is empty and was skipped"
        counts_summary = "rows affected not reported"
        if counts := self.counts:
            counts_summary = (
                f"{counts.affected} rows affected ({counts.inserted} inserted,"
                f" {counts.updated} updated, {counts.deleted} deleted)"
            )
        return (
            f"{name}: {self.record_count} records, {counts_summary}, {self.total_seconds:.2f} s"
            f" (parse {self.parse_seconds:.2f} s, merge {self.merge_seconds:.2f} s)"
        )


def log_sample(records: DataFrame) -> DataFrame:
    """Return a small sample of ``records``, collecting and logging it only at debug level."""
    sample = records.limit(SAMPLE_ROWS)
    if log.isEnabledFor(logging.DEBUG):
        log.debug(
            "Sample of the batch: %s", [row.asDict(True) for row in sample.collect()]
        )
    return sample
