"""Incrementally maintain grouped aggregates over a stream of upserts, without a full recompute."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.merge import MergeSource, MergeSpec, RowCounts
from rowtide.operators.per_key import last_per_key
from rowtide.plans.staging import cached
from rowtide.sources.envelope import LOG_ORDER_COLUMNS
from rowtide.streaming.order_guard import SupersededRecordMarker, drop_superseded
from rowtide.streaming.writers import IdempotentTableWriter
from rowtide.tables.base import BatchId, Table


@dataclass(frozen=True)
class IncrementalAggregateWriter(IdempotentTableWriter):
    """Upserts into ``table``, which has one row per key, and updates the aggregates in ``totals``.

    Each batch adds its records to the aggregates and retracts the rows they replace. ``totals`` is
    written first, so a replay after a crash between the two writes skips the aggregate update and
    only retries the upsert.

    :param count_column: the column of ``totals`` that holds each group's row count.
    :param sum_columns: maps each sum column of ``totals`` to the record field it aggregates.
    """

    totals: Table
    keys: Sequence[str]
    groups: Sequence[str]
    count_column: str
    sum_columns: Mapping[str, str]

    def order_guard(self) -> SupersededRecordMarker:
        return SupersededRecordMarker(self.keys)

    def _apply(self, records: DataFrame, batch: BatchId | None) -> RowCounts | None:
        records = drop_superseded(records)
        with cached(
            last_per_key(records, self.keys, LOG_ORDER_COLUMNS).drop(*LOG_ORDER_COLUMNS)
        ) as upserts_df:
            if batch is None or not self.totals.has_applied(batch):
                replaced_df = self.table.candidates(upserts_df).join(
                    upserts_df, list(self.keys), "semi"
                )
                with cached(self._adjusted(upserts_df, replaced_df)) as totals_df:
                    self.totals.replace(totals_df, batch)
            return self.table.merge(
                MergeSource(upserts_df, unique=True), MergeSpec(self.keys), batch
            )

    def _adjusted(self, upserts_df: DataFrame, replaced_df: DataFrame) -> DataFrame:
        measures = [self.count_column, *self.sum_columns]
        return (
            self.totals.read()
            .unionByName(self._contribution(upserts_df, 1))
            .unionByName(self._contribution(replaced_df, -1))
            .groupBy(*self.groups)
            .agg(*[F.sum(name).alias(name) for name in measures])
            .filter(F.col(self.count_column) > 0)
        )

    def _contribution(self, df: DataFrame, sign: int) -> DataFrame:
        sum_deltas = [
            (sign * F.coalesce(F.col(field), F.lit(0).cast("bigint"))).alias(name)
            for name, field in self.sum_columns.items()
        ]
        return df.select(
            *self.groups, F.lit(sign).alias(self.count_column), *sum_deltas
        )
