"""Writers that quarantine invalid messages or whole batches so that processing can continue."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import all_not_null, null_column_names
from rowtide.operators.codec import PAYLOAD_FAULT_COL
from rowtide.operators.merge import AmbiguousMatchError, RowCounts
from rowtide.sources.envelope import ENVELOPE_SCHEMA
from rowtide.streaming.order_guard import SupersededRecordMarker
from rowtide.streaming.writers import BatchWriter
from rowtide.tables.base import BatchId
from rowtide.tables.batch_folder import BatchFolder

log = logging.getLogger(__name__)

REJECTED_COL = "_rejected"


@dataclass(frozen=True)
class ValidatingWriter(BatchWriter):
    """Writes messages that fail validation to ``rejects`` and passes the rest to ``writer``.

    A rejected message keeps its raw bytes and position, so it can be corrected and replayed.

    :param objection: the rejection reason, stored as ``objection_name``; null for a valid record.
    """

    writer: BatchWriter
    rejects: BatchFolder
    objection: Column
    objection_name: str

    message_columns = (*ENVELOPE_SCHEMA.names, PAYLOAD_FAULT_COL)

    def prepare(self, records: DataFrame) -> DataFrame:
        """Add ``REJECTED_COL`` and keep the raw message only for rejected records."""
        raw_cols = {
            name: F.when(F.col(REJECTED_COL), F.col(name)) for name in self._own_columns
        }
        return self._judged(records).withColumns(raw_cols)

    def order_guard(self) -> SupersededRecordMarker | None:
        guard = self.writer.order_guard()
        return guard and guard.only_if(self.objection.isNull())

    def describe(self) -> dict[str, str]:
        return self.writer.describe()

    def write(self, records: DataFrame, batch_id: BatchId) -> RowCounts | None:
        records = records if REJECTED_COL in records.columns else self._judged(records)
        reject_cols = [
            *ENVELOPE_SCHEMA.names,
            self.objection.alias(self.objection_name),
        ]
        self.rejects.write(records.filter(REJECTED_COL).select(*reject_cols), batch_id)

        valid_df = records.filter(~F.col(REJECTED_COL)).drop(
            REJECTED_COL, *self._own_columns
        )
        return self.writer.write(valid_df, batch_id)

    @property
    def _own_columns(self) -> list[str]:
        """The message columns that the wrapped ``writer`` does not need."""
        return [
            name
            for name in self.message_columns
            if name not in self.writer.message_columns
        ]

    def _judged(self, records: DataFrame) -> DataFrame:
        return records.withColumn(REJECTED_COL, self.objection.isNotNull())


def with_quarantine(
    writer: BatchWriter, folder: BatchFolder, keys: Sequence[str]
) -> BatchWriter:
    """Quarantine invalid messages with a ``reason``: the decode error if any, else 'no_key'."""
    reason = F.coalesce(PAYLOAD_FAULT_COL, F.when(~all_not_null(keys), "no_key"))
    return ValidatingWriter(writer, folder, reason, "reason")


def with_required_fields(
    writer: BatchWriter, folder: BatchFolder, fields: Sequence[str]
) -> BatchWriter:
    """Reject messages in which any of ``fields`` is null, listing those in ``null_fields``."""
    null_fields = F.when(~all_not_null(fields), null_column_names(fields))
    return ValidatingWriter(writer, folder, null_fields, "null_fields")


def write_or_quarantine(
    writer: BatchWriter, rejects: BatchFolder, records: DataFrame, batch_id: BatchId
) -> bool:
    """Write a batch and return ``True``, or quarantine all of it on an ambiguous merge match."""
    try:
        writer.write(records, batch_id)
    except AmbiguousMatchError as error:
        log.warning("Setting batch %d aside: %s", batch_id.number, error)
        rejects.write(records, batch_id)
        return False
    return True
