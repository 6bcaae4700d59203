"""Merge several topics into one row per key, with each topic updating only its own columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import struct_of, quoted
from rowtide.operators.codec import Decoder
from rowtide.operators.merge import (
    ACTION_COL,
    INSERT,
    KEEP,
    UPDATE,
    MergeSource,
    RowCounts,
    key_match_condition,
)
from rowtide.operators.per_key import keyed
from rowtide.plans.staging import cached
from rowtide.sources.envelope import LOG_ORDER_COLUMNS
from rowtide.streaming.writers import IdempotentTableWriter
from rowtide.tables.base import BatchId
from rowtide.tables.bucketed import BucketedTable


@dataclass(frozen=True)
class TopicColumns:
    """The ``columns`` a topic populates, as SQL expressions over its record and log position."""

    topic: str
    decoder: Decoder
    columns: Mapping[str, str]

    @property
    def position(self) -> str:
        """Name of the column holding the log position of the message that set ``columns``."""
        return f"{self.topic}_position"


def combine_latest_by_key(
    messages: DataFrame, keys: Sequence[str], topics: Sequence[TopicColumns]
) -> DataFrame:
    """Return one row per key, with the columns and log position of each topic's latest record."""

    def decode_topic(spec: TopicColumns) -> DataFrame:
        value_cols = [
            F.expr(sql_expr).alias(name) for name, sql_expr in spec.columns.items()
        ]
        decoded_df = spec.decoder.decode(messages.filter(F.col("topic") == spec.topic))
        topic_struct = F.struct(
            struct_of(LOG_ORDER_COLUMNS).alias(spec.position), *value_cols
        )
        return keyed(decoded_df, keys).select(
            *map(quoted, keys), topic_struct.alias(spec.topic)
        )

    def union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.unionByName(right, allowMissingColumns=True)

    return (
        reduce(union_by_name, map(decode_topic, topics))
        .groupBy(*map(quoted, keys))
        .agg(*(F.max(quoted(spec.topic)).alias(spec.topic) for spec in topics))
        .select(*map(quoted, keys), *(f"{quoted(spec.topic)}.*" for spec in topics))
    )


@dataclass(frozen=True)
class MultiTopicMergeWriter(IdempotentTableWriter):
    """Upserts raw messages into a ``table`` with the schema of :func:`combine_latest_by_key`.

    A topic's columns are only updated by a message with a later log position, so delivery order
    does not matter.
    """

    table: BucketedTable
    keys: Sequence[str]
    topics: Sequence[TopicColumns]

    def _apply(self, records: DataFrame, batch: BatchId | None) -> RowCounts:
        with cached(
            combine_latest_by_key(records, self.keys, self.topics)
        ) as latest_df:
            return self.table.rewrite(
                MergeSource(latest_df, unique=True), self.keys, self._join, batch
            )

    def _join(self, target: DataFrame, source: DataFrame, how: str) -> DataFrame:
        first_key = quoted(self.keys[0])
        select_exprs = [
            f"coalesce(t.{key}, s.{key}) AS {key}" for key in map(quoted, self.keys)
        ]
        update_conditions = []
        for spec in self.topics:
            position_col = quoted(spec.position)
            update_conditions.append(
                f"struct(s.{position_col}) > struct(t.{position_col})"
            )
            col_names = map(quoted, [spec.position, *spec.columns])
            select_exprs += [
                f"IF({update_conditions[-1]}, s.{name}, t.{name}) AS {name}"
                for name in col_names
            ]
        action_expr = (
            f"CASE WHEN t.{first_key} IS NULL THEN '{INSERT}'"
            f" WHEN {' OR '.join(update_conditions)} THEN '{UPDATE}' ELSE '{KEEP}' END AS {ACTION_COL}"
        )
        joined_df = target.alias("t").join(
            source.alias("s"), F.expr(key_match_condition(self.keys)), how
        )
        return joined_df.selectExpr(action_expr, *select_exprs)
