"""Enforce last-write-wins per key, regardless of delivery order and batch boundaries.

A broker orders messages only within a partition, and producers that set no message key spread one
record key across partitions. The stream therefore tracks each key's latest position in Spark's
state store, which rolls back with the checkpoint and needs only one lookup per key in a batch,
regardless of table size. The trade-off is a second read of each message for its key and position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.cluster import is_local
from rowtide.functions.columns import all_not_null, struct_of, quoted
from rowtide.operators.per_key import keyed
from rowtide.sources.envelope import LOG_ORDER_COLUMNS, MESSAGE_ID_COLUMNS

SUPERSEDED_COL = "_superseded"

_MIN_CLUSTER_PARTITIONS = 200

# Per-key state outgrows the heap, so keep it in RocksDB and checkpoint only the changelog.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class SupersededRecordMarker:
    """Flags records that are superseded by a later record with the same key.

    :param order: the ordering columns, which must end with the log order columns.
    :param conditions: only a record that meets all of these can supersede another.
    """

    keys: Sequence[str]
    order: Sequence[str] = LOG_ORDER_COLUMNS
    conditions: Sequence[Column] = ()

    def only_if(self, condition: Column) -> SupersededRecordMarker:
        return replace(self, conditions=(*self.conditions, condition))

    def only_fields(self, fields: Sequence[str]) -> list[str] | None:
        """Return the subset of ``fields`` that this marker needs in addition to the log position.

        Return ``None`` if the fields cannot be pruned, e.g. as a condition may use any column.
        """
        required = [
            name
            for name in dict.fromkeys([*self.keys, *self.order])
            if name not in LOG_ORDER_COLUMNS
        ]
        return required if not self.conditions and set(required) < set(fields) else None

    def watch(self, records: DataFrame, candidates: DataFrame) -> DataFrame:
        """Union the stream with the latest position seen so far for each key in the micro-batch.

        :param candidates: the same records, with the columns used by keys, order and conditions.
        """
        candidates = keyed(candidates, self.keys)
        for condition in self.conditions:
            candidates = candidates.filter(condition)
        latest = F.max(struct_of(self.order)).alias("_latest")
        positions_df = candidates.groupBy(*map(quoted, self.keys)).agg(latest)
        return records.unionByName(positions_df, allowMissingColumns=True)

    def records(self, micro_batch: DataFrame) -> DataFrame:
        """Return the original records from a :meth:`watch` micro-batch, without position rows."""
        return micro_batch.filter("_latest IS NULL").drop("_latest")

    def mark(self, records: DataFrame, micro_batch: DataFrame) -> DataFrame:
        """Add ``SUPERSEDED_COL`` to ``records``, which come from a :meth:`watch` micro-batch."""
        latest_df = micro_batch.filter("_latest IS NOT NULL").selectExpr(
            *map(quoted, self.keys),
            *(f"_latest.{name}" for name in MESSAGE_ID_COLUMNS),
            "true AS _wins",
        )
        # Including the message ID in the join key spreads a hot key across tasks, avoiding skew.
        return records.join(
            latest_df, [*self.keys, *MESSAGE_ID_COLUMNS], "left"
        ).select(
            *map(quoted, records.columns),
            (all_not_null(self.keys) & F.col("_wins").isNull()).alias(SUPERSEDED_COL),
        )


def drop_superseded(records: DataFrame) -> DataFrame:
    if SUPERSEDED_COL not in records.columns:
        return records
    return records.filter(~F.col(SUPERSEDED_COL)).drop(SUPERSEDED_COL)


def get_state_store_settings(spark: SparkSession, on_disk: bool) -> dict[str, str]:
    """Return the session settings for a stateful stream."""
    # Every state partition writes to the checkpoint in every batch, even if it is empty.
    # The partition count cannot change later, and a cluster may not have scaled up yet.
    min_partitions = 1 if is_local(spark) else _MIN_CLUSTER_PARTITIONS
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    store_settings = _LARGE_STATE_SETTINGS if on_disk else {}
    return {"spark.sql.shuffle.partitions": str(num_partitions), **store_settings}
