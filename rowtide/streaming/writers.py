"""Writers that apply each micro-batch of decoded records to a sink."""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.files import Location
from rowtide.functions.columns import quoted
from rowtide.operators.codec import PAYLOAD_FAULT_COL
from rowtide.operators.merge import (
    MergeSource,
    MergeSpec,
    RowCounts,
    salt_match_condition,
)
from rowtide.operators.per_key import Reduction, keyed, keyless, last_per_key
from rowtide.plans.effects import get_row_counts_from_metrics
from rowtide.plans.staging import StagedViews
from rowtide.plans.template import SqlTemplate, TemplateError, build_table_placeholders
from rowtide.sources.envelope import LOG_ORDER_COLUMNS
from rowtide.streaming.order_guard import (
    SUPERSEDED_COL,
    SupersededRecordMarker,
    drop_superseded,
)
from rowtide.tables.base import SESSION_CATALOG, BatchId, Table
from rowtide.tables.batch_folder import BatchFolder
from rowtide.tables.bucketed import BucketedTable
from rowtide.tables.catalog import CatalogTable

log = logging.getLogger(__name__)

# Infer the reduction: keep the latest record per key if the template merges, else keep all records.
BY_TEMPLATE = "by template"


class BatchWriter(ABC):
    """Base class for writing a consumer's micro-batches, one at a time."""

    # Message metadata columns required on every record.
    message_columns: Sequence[str] = LOG_ORDER_COLUMNS

    @abstractmethod
    def write(self, records: DataFrame, batch: BatchId) -> RowCounts | None:
        """Write one batch. The same batch may be replayed after a failure."""

    def prepare(self, records: DataFrame) -> DataFrame:
        """Transform streaming records one-to-one into the form they are buffered in until written."""
        return records

    def order_guard(self) -> SupersededRecordMarker | None:
        """Return the marker the stream should use to flag superseded records, if any."""
        return None

    def cut_by(self) -> Sequence[str]:
        """Return the order guard's keys if a backlog should be hash-partitioned into batches."""
        return ()

    def describe(self) -> dict[str, str]:
        """Return the settings to log at the start of a run."""
        return {}


@dataclass(frozen=True)
class IdempotentTableWriter(BatchWriter):
    """A writer that skips batches already applied to its table."""

    table: Table

    def write(self, records: DataFrame, batch: BatchId) -> RowCounts | None:
        if self.table.has_applied(batch):
            log.info("%s already holds batch %d", self.table.name, batch.number)
            return RowCounts()
        return self._apply(records, batch)

    def describe(self) -> dict[str, str]:
        return {"table": str(self.table.name)}

    def apply(self, records: DataFrame) -> RowCounts | None:
        """Write records from a non-streaming source. Empty input is a no-op."""
        return RowCounts() if records.isEmpty() else self._apply(records, None)

    @abstractmethod
    def _apply(self, records: DataFrame, batch: BatchId | None) -> RowCounts | None:
        """Write ``records`` to the table and mark ``batch`` as applied."""


@dataclass(frozen=True, kw_only=True)
class ReducingWriter(IdempotentTableWriter):
    """A writer that deduplicates each batch by key before merging.

    Keeping the latest record in log order also works across batches. Other reductions only apply
    within a batch.

    :param reduction: reduces the batch to one row per key. With ``None`` the batch is merged as is,
        and the merge fails if several records match the same target row.
    :param order: the columns the reduction orders records by.
    :param skip_keyless: drop records with a null key, instead of treating them as unmatched.
    """

    reduction: Reduction | None = last_per_key
    order: Sequence[str] = LOG_ORDER_COLUMNS
    skip_keyless: bool = False

    def cut_by(self) -> Sequence[str]:
        guard = self.order_guard() if isinstance(self.table, BucketedTable) else None
        return guard.keys if guard and list(guard.keys) == list(self.table.keys) else ()

    def _guard_for(self, keys: Sequence[str]) -> SupersededRecordMarker | None:
        ends_with_log_order = (
            tuple(self.order[-len(LOG_ORDER_COLUMNS) :]) == LOG_ORDER_COLUMNS
        )
        keeps_latest = self.reduction is last_per_key
        return (
            SupersededRecordMarker(keys, self.order)
            if ends_with_log_order and keeps_latest
            else None
        )

    def _changes(self, records: DataFrame, keys: Sequence[str]) -> MergeSource:
        records = drop_superseded(records)
        keyed_df = keyed(records, keys)
        null_key_df = None if self.skip_keyless else keyless(records, keys)
        if self.reduction is None:
            return MergeSource(keyed_df, null_key_df)
        deduplicated_df = self.reduction(records, keys, self.order)
        return MergeSource(
            deduplicated_df, null_key_df, unique=True, unreduced=keyed_df
        )


@dataclass(frozen=True)
class MergeWriter(ReducingWriter):
    """Merges each batch into the table."""

    merge: MergeSpec

    def order_guard(self) -> SupersededRecordMarker | None:
        return self._guard_for(self.merge.keys)

    def _apply(self, records: DataFrame, batch: BatchId | None) -> RowCounts | None:
        return self.table.merge(
            self._changes(records, self.merge.keys), self.merge, batch
        )


@dataclass(frozen=True)
class TombstoneWriter(IdempotentTableWriter):
    """Upserts on the string column ``key``, and treats tombstones (null-value messages) as deletes."""

    key: str

    message_columns = (*LOG_ORDER_COLUMNS, "msg_key", PAYLOAD_FAULT_COL)

    def _apply(self, records: DataFrame, batch: BatchId | None) -> RowCounts | None:
        is_tombstone = F.col(PAYLOAD_FAULT_COL).eqNullSafe("tombstone")
        message_key = F.try_validate_utf8(F.col("msg_key").cast("string"))
        events_df = records.withColumn(
            self.key,
            F.when(is_tombstone, message_key).otherwise(F.col(quoted(self.key))),
        ).drop("msg_key")
        latest_df = last_per_key(
            events_df,
            [self.key],
            LOG_ORDER_COLUMNS,
            F.bool_or(is_tombstone).alias("_deleted"),
        )

        # If a key is deleted and then re-sent, delete all its existing rows and insert one new row.
        reinserted_df = latest_df.filter(F.col("_deleted") & ~is_tombstone).withColumn(
            "_deleted", F.lit(False)
        )
        spec = MergeSpec([self.key], delete_if="s._deleted", insert_if="NOT s._deleted")
        changes = MergeSource(
            latest_df,
            reinserted_df,
            unique=True,
            unreduced=keyed(events_df, [self.key]),
        )
        return self.table.merge(changes, spec, batch)


@dataclass(frozen=True)
class TemplateWriter(ReducingWriter):
    """Runs a SQL template file, reloading it for every batch.

    The template refers to the table as ``{catalogName}.{dataBaseName}.{tableName}`` and to the batch
    as ``{source}``. Two kinds of template are supported:

    - Any single statement, which Spark runs as is. ``MERGE``, ``UPDATE`` and ``DELETE`` need a
      table format that supports them. It may also use ``{messages}``, all records of the batch with
      their log position, and ``{batch}``, an id that is stable across replays. For a query, the
      first value of the result is reported as the affected row count. A ``MERGE`` of ``s`` into
      ``t`` may add ``AND {spread}`` to its ``ON`` clause to salt null keys and avoid skew.
    - For a :class:`BucketedTable`, a query with ``{outer} JOIN`` between table and source that
      returns ``merge_action`` and the table's columns for each row of their full outer join. It
      runs on one subset of the keys at a time. Target rows with a null key are retained and are
      never passed to the query.

    :param keys: the template's join keys, if the table does not define its own.
    """

    template: Location
    keys: Sequence[str] = ()
    reduction: Reduction | Literal["by template"] | None = field(
        default=BY_TEMPLATE, kw_only=True
    )

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", self.keys or self.table.keys)
        if self.reduction == BY_TEMPLATE:
            is_merge = SqlTemplate.from_file(self.table.spark, self.template).merges
            object.__setattr__(self, "reduction", last_per_key if is_merge else None)
        if self.reduction is not None and not self.keys:
            raise ValueError(
                f"{self.table.name} has no key by which to reduce a batch; name the key, or ask"
                " for all records of each key"
            )

    def order_guard(self) -> SupersededRecordMarker | None:
        return self._guard_for(self.keys)

    def _apply(self, records: DataFrame, batch: BatchId | None) -> RowCounts | None:
        template = SqlTemplate.from_file(self.table.spark, self.template)
        if "outer" in template.placeholders:
            return self._rewrite(template, records, batch)
        if isinstance(self.table, BucketedTable):
            log.warning(
                "Without {outer} JOIN, %s can only read the table", template.origin
            )
        messages_df = records.drop(SUPERSEDED_COL)
        is_passthrough = self.reduction is None and not self.skip_keyless
        if "spread" in template.placeholders:
            source_df = self._changes(records, self.keys).in_lanes()
        else:
            source_df = (
                messages_df
                if is_passthrough
                else self._changes(records, self.keys).all_rows()
            )
        with StagedViews(self.table.spark) as views:
            placeholders = {
                "source": views.add(source_df.drop(*LOG_ORDER_COLUMNS)),
                "messages": views.add(messages_df),
            }
            return self._execute(
                template,
                placeholders | {"spread": salt_match_condition(self.keys)},
                batch,
            )

    def _execute(
        self, template: SqlTemplate, placeholders: dict[str, str], batch: BatchId | None
    ) -> RowCounts | None:
        table = self.table
        # Table formats serve counts from metadata, whereas a plain table has to open every file.
        has_fast_count = table.name.catalog != SESSION_CATALOG
        count_before = (
            table.read().count()
            if has_fast_count and template.verb != "UPDATE"
            else None
        )
        placeholders = (
            placeholders
            | build_table_placeholders(table.name)
            | {"batch": str(batch or uuid.uuid4())}
        )
        result_df = template.run(table.spark, **placeholders)
        returned_count = log_first_value(result_df)
        # Only commands produce a local result; a query does not modify the table.
        if not result_df.isLocal():
            return RowCounts(returned=returned_count)
        if isinstance(table, CatalogTable):
            table.mark_applied(batch)
        if counts := get_row_counts_from_metrics(result_df):
            return counts
        if count_before is None:
            return RowCounts(returned=returned_count) if returned_count else None
        count_delta = table.read().count() - count_before
        return RowCounts(inserted=max(count_delta, 0), deleted=max(-count_delta, 0))

    def _rewrite(
        self, template: SqlTemplate, records: DataFrame, batch: BatchId | None
    ) -> RowCounts:
        if not isinstance(self.table, BucketedTable):
            raise TemplateError(
                f"{template.origin} uses {{outer}}, which is for bucketed tables"
            )
        spark, keys = self.table.spark, self.keys
        with StagedViews(spark) as views:

            def run_template_join(
                target: DataFrame, source: DataFrame, how: str
            ) -> DataFrame:
                placeholders = build_table_placeholders(self.table.name) | {
                    "target": views.add(target)
                }
                return template.run(
                    spark, source=views.add(source), outer=how.upper(), **placeholders
                )

            return self.table.rewrite(
                self._changes(records, keys), keys, run_template_join, batch
            )


@dataclass(frozen=True)
class ReportWriter(BatchWriter):
    """Runs a query template on each batch, exposed as ``{source}``, and saves the results."""

    template: Location
    results: BatchFolder

    def write(self, records: DataFrame, batch: BatchId) -> RowCounts:
        spark = self.results.path.spark
        with StagedViews(spark) as views:
            result_df = SqlTemplate.from_file(spark, self.template).run(
                spark, source=views.add(records)
            )
            log_first_value(self.results.write(result_df, batch))
        return RowCounts()


def log_first_value(result_df: DataFrame) -> int:
    """Log the first value of a result (0 if empty), and return it if it is an integer, else 0."""
    row = result_df.first()
    value = row[0] if row else 0
    log.info("The statement returned %s", value)
    return value if type(value) is int else 0
