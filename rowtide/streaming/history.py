"""Slowly changing dimension (SCD) Type 2: keep every record version with its validity period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.columns import struct_of, quoted
from rowtide.operators.merge import MergeSource, MergeSpec, RowCounts
from rowtide.operators.per_key import keyed
from rowtide.plans.staging import cached
from rowtide.sources.envelope import LOG_ORDER_COLUMNS
from rowtide.streaming.writers import IdempotentTableWriter
from rowtide.tables.base import BatchId

SCD2_COLUMNS = (
    "version_no bigint, valid_from timestamp, valid_to timestamp, is_current boolean"
)


@dataclass(frozen=True)
class SCD2Writer(IdempotentTableWriter):
    """Inserts a new version whenever a record's ``tracked`` fields change.

    ``table`` must have the record fields and the ``SCD2_COLUMNS``. A single merge closes the
    current versions and inserts the new ones. Batches must arrive in log order. Only each key's
    current version is read, so the sort per task is bounded by batch size, not history length.
    """

    keys: Sequence[str]
    tracked: Sequence[str]

    def _apply(self, records: DataFrame, batch_id: BatchId | None) -> RowCounts | None:
        records = keyed(records, self.keys)
        target_df = self.table.candidates(records)
        current_df = target_df.filter("is_current").join(
            records, list(self.keys), "left_semi"
        )
        # The existing version has a null log position, so it sorts first.
        window = Window.partitionBy(*map(quoted, self.keys)).orderBy(*LOG_ORDER_COLUMNS)
        values = struct_of(self.tracked)
        valid_to = F.lead("msg_time").over(window)
        versions_df = (
            current_df.unionByName(records, allowMissingColumns=True)
            .withColumn("_differs", ~values.eqNullSafe(F.lag(values).over(window)))
            .filter("_differs")
            .withColumns(
                {
                    "version_no": F.sum(F.coalesce("version_no", F.lit(1))).over(
                        window
                    ),
                    "valid_from": F.coalesce("valid_from", "msg_time"),
                    "valid_to": valid_to,
                    "is_current": valid_to.isNull(),
                }
            )
            .selectExpr(
                *map(quoted, target_df.columns), "msg_time IS NOT NULL AS _opens"
            )
        )
        with cached(versions_df):
            closed_df = versions_df.filter("NOT _opens AND NOT is_current")
            changes = MergeSource(closed_df, versions_df.filter("_opens"), unique=True)
            return self.table.merge(
                changes, MergeSpec(self.keys, update_if="t.is_current"), batch_id
            )
