"""Repair and reprocess quarantined messages without overwriting newer records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from rowtide.files import HadoopPath
from rowtide.operators.codec import Decoder
from rowtide.operators.merge import MergeSpec, RowCounts, not_older_condition
from rowtide.operators.per_key import keyed, last_per_key
from rowtide.plans.staging import cached
from rowtide.reports.payloads import repair_mistyped_records
from rowtide.sources.envelope import (
    ENVELOPE_SCHEMA,
    LOG_ORDER_COLUMNS,
    MESSAGE_ID_COLUMNS,
)
from rowtide.streaming.screening import with_quarantine
from rowtide.streaming.writers import BatchWriter, MergeWriter
from rowtide.tables.base import BatchId, Table
from rowtide.tables.batch_folder import BatchFolder

# Metadata stored with each record: its source message's log position and whether it was requeued.
LINEAGE_FIELDS = [
    *(ENVELOPE_SCHEMA[name] for name in LOG_ORDER_COLUMNS),
    StructField("requeued", BooleanType()),
]


@dataclass(frozen=True)
class RepairableUpsert:
    """Upserts one topic into a ``table`` with the ``LINEAGE_FIELDS`` and manages its quarantine."""

    table: Table
    keys: Sequence[str]
    decoder: Decoder
    folder: HadoopPath

    def writer(self) -> BatchWriter:
        """Return a writer that upserts valid messages and quarantines the rest with a reason."""
        return with_quarantine(
            self._upsert(requeued=False), self._quarantined, self.keys
        )

    def pending(self) -> DataFrame:
        """Return the quarantined messages that have not been requeued, each with its ``reason``."""
        quarantined_df = self._quarantined.read(
            f"{ENVELOPE_SCHEMA.toDDL()}, reason string"
        )
        requeued_df = self._requeued.read(
            StructType([ENVELOPE_SCHEMA[name] for name in MESSAGE_ID_COLUMNS])
        )
        return quarantined_df.join(requeued_df, list(MESSAGE_ID_COLUMNS), "left_anti")

    def requeue(self) -> RowCounts | None:
        """Merge the pending messages that have a key and whose numeric fields can all be repaired.

        They are marked as requeued only after the merge, which is idempotent if retried on a crash.
        """
        mistyped_df = self.pending().filter("reason = 'mistyped'")
        with cached(
            keyed(repair_mistyped_records(mistyped_df, self.decoder), self.keys)
        ) as records:
            counts = self._upsert(requeued=True).apply(records)
            batch_id = BatchId("requeue", len(self._requeued.path.names()))
            self._requeued.write(records.select(*MESSAGE_ID_COLUMNS), batch_id)
        return counts

    @property
    def _quarantined(self) -> BatchFolder:
        return BatchFolder(self.folder / "messages")

    @property
    def _requeued(self) -> BatchFolder:
        return BatchFolder(self.folder / "requeued")

    def _upsert(self, requeued: bool) -> MergeWriter:
        def deduplicate_and_flag(
            df: DataFrame, keys: Sequence[str], order: Sequence[str]
        ) -> DataFrame:
            return last_per_key(df, keys, order).withColumn("requeued", F.lit(requeued))

        merge_spec = MergeSpec(
            self.keys, update_if=not_older_condition(LOG_ORDER_COLUMNS)
        )
        return MergeWriter(
            self.table, merge_spec, reduction=deduplicate_and_flag, skip_keyless=True
        )
