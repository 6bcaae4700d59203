"""Publish consumer offsets for lag monitoring.

Spark keeps its offsets in the checkpoint and never commits them to the consumer group, so lag
monitoring cannot track a Spark job unless the job reports its own offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.merge import RowCounts
from rowtide.streaming.order_guard import SupersededRecordMarker
from rowtide.streaming.writers import BatchWriter
from rowtide.tables.base import BatchId
from rowtide.tables.batch_folder import BatchFolder

COMMIT_COLUMNS = "consumer_group string, partition_id bigint, next_offset bigint, committed_at timestamp_ltz"


@dataclass(frozen=True)
class OffsetCommitWriter(BatchWriter):
    """Delegates each single-topic batch to ``writer``, then commits its next offset per partition."""

    writer: BatchWriter
    commits: BatchFolder
    consumer_group: str

    @property
    def message_columns(self) -> Sequence[str]:
        return self.writer.message_columns

    def order_guard(self) -> SupersededRecordMarker | None:
        return self.writer.order_guard()

    def describe(self) -> dict[str, str]:
        return self.writer.describe()

    def write(self, records: DataFrame, batch: BatchId) -> RowCounts | None:
        counts = self.writer.write(records, batch)
        consumer_group_col = F.lit(self.consumer_group).alias("consumer_group")
        next_offsets = records.groupBy(consumer_group_col, "partition_id").agg(
            (F.max("msg_offset") + 1).alias("next_offset"),
            F.current_timestamp().alias("committed_at"),
        )
        self.commits.write(next_offsets, batch)
        return counts
