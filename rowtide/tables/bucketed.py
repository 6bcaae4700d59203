"""A keyed table on plain Parquet, for clusters without a table format that supports ``MERGE``.

Rows are hash-partitioned into buckets by key. A merge first compares only the key columns. It then
rewrites the buckets that contain a match and appends the remaining source rows to their buckets.
The view is updated last, so a failed job leaves the table unchanged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rowtide.cluster import compute_num_tasks
from rowtide.functions.columns import (
    all_not_null,
    conform_to_schema,
    contains_map_type,
    quote_identifiers,
)
from rowtide.operators import merge as merging
from rowtide.operators.merge import ACTION_COL, MergeSource, MergeSpec, RowCounts
from rowtide.operators.merge_join import (
    BroadcastJoin,
    JoinStrategy,
    OuterJoin,
    ShuffleJoin,
    SingleTaskJoin,
    compute_match_stats,
    fits_broadcast,
)
from rowtide.tables.base import (
    NUM_KEY_SLOTS,
    SESSION_CATALOG,
    BatchId,
    BatchBounds,
    Table,
    TableName,
    compute_key_slot,
)
from rowtide.tables.bucket_view import BUCKET_COL, BucketView, TableState

ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = NUM_KEY_SLOTS

# Batches split by key hash work best with buckets of about the batch size. The view lists every
# bucket and is redefined on every batch, so these fine-grained buckets have a lower count limit.
ROWS_PER_FINE_BUCKET = 25_000
MAX_FINE_BUCKETS = 512

# Such a batch is merged without a shuffle if it and its target buckets total at most this many rows.
SMALL_MERGE_ROWS = 200_000

# Target range for the number of rows that one task joins and writes.
FEWEST_TASK_ROWS = 25_000
MAX_ROWS_PER_TASK = 4_000_000

# A merge into at least this many buckets is shuffled by bucket, even if that makes tasks small.
MANY_BUCKETS_THRESHOLD = 16

# Duplicate rows compress extremely well, and Spark sizes scan tasks by bytes. Without this limit
# on rows per file, a hot key's rows would end up in fewer tasks with every merge.
MOST_FILE_ROWS = 1_000_000

# Broadcast the source only if the target has at least this many times as many rows.
BROADCAST_RATIO = 100

# Appends and broadcast merges add small files to a bucket. After this many, a shuffle compacts them.
COMPACTION_INTERVAL = 8


@dataclass(frozen=True)
class RewriteScope:
    """The buckets, out of ``bucket_count``, that one commit on top of ``state`` rewrites."""

    state: TableState
    schema: StructType
    bucket_count: int
    buckets: Sequence[int]

    @property
    def adds_buckets(self) -> bool:
        return self.bucket_count > self.state.bucket_count

    @property
    def stored_rows(self) -> int:
        return self.state.rows * len(self.buckets) // self.bucket_count

    @property
    def spare_bucket(self) -> int:
        """The bucket for rows with a null key. They never match, so any bucket works."""
        buckets = self.buckets or range(self.bucket_count)
        return buckets[self.state.changes % len(buckets)]

    @property
    def crowded(self) -> set[int]:
        """The buckets that are due for compaction."""
        return {
            b
            for b, n in self.state.writes_per_bucket().items()
            if n >= COMPACTION_INTERVAL
        }

    @property
    def result_schema(self) -> StructType:
        return StructType([StructField(ACTION_COL, StringType()), *self.schema])

    def bucket(self) -> Column:
        if self.bucket_count == 1:
            return F.lit(0)
        hash_bucket = compute_key_slot(self.state.keys, self.bucket_count)
        return F.when(all_not_null(self.state.keys), hash_bucket).otherwise(
            self.spare_bucket
        )

    def count_by_bucket(self, rows: DataFrame) -> dict[int, int]:
        """Count the keyed ``rows`` per bucket. Collects at most ``MAX_BUCKETS`` entries."""
        return dict(rows.groupBy(self.bucket().alias(BUCKET_COL)).count().collect())

    def only(self, buckets: Iterable[int]) -> RewriteScope:
        """Restrict the scope to ``buckets``, unless the whole table is being rebucketed."""
        return self if self.adds_buckets else replace(self, buckets=sorted(buckets))

    def suits_broadcast(self, source_row_count: int) -> bool:
        """Return whether the target needs no shuffle and is much larger than the source."""
        if self.adds_buckets or self.state.changes % COMPACTION_INTERVAL == 0:
            return False
        return self.stored_rows >= BROADCAST_RATIO * source_row_count

    def gather(self, rows: DataFrame, num_tasks: int) -> DataFrame:
        """Repartition ``rows`` by bucket into about ``num_tasks`` tasks in total.

        Each row is salted with a hash of its values and its input partition id to spread hot keys.
        Rebalancing then coalesces small partitions and splits oversized ones.
        """
        tasks_per_bucket = math.ceil(num_tasks / self.bucket_count)
        num_salts = F.when(all_not_null(self.state.keys), tasks_per_bucket).otherwise(
            num_tasks
        )
        hash_columns = quote_identifiers(
            field.name for field in self.schema if not contains_map_type(field)
        )
        salt = F.expr(f"xxhash64({hash_columns}, spark_partition_id())")
        return (
            rows.withColumns(
                {BUCKET_COL: self.bucket(), "_piece": F.pmod(salt, num_salts)}
            )
            .hint("rebalance", 2 * num_tasks, BUCKET_COL, "_piece")
            .drop(BUCKET_COL, "_piece")
        )


class BucketedTable(Table):
    """A Parquet table in the session catalog that applies each batch exactly once.

    The batch id is committed atomically with the data, so replays are always detected. Concurrent
    writers are not supported. The bucket count doubles as the table grows. Matched buckets are
    rewritten in full, so prefer a merge-on-read format for frequent updates across a large table.

    :param keys: the merge key columns; only required by :meth:`create`.
    :param rows_per_bucket: the average bucket size at which the bucket count doubles; lower it for
        wide rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: TableName,
        keys: Sequence[str] = (),
        rows_per_bucket: int | None = None,
    ) -> None:
        if name.catalog != SESSION_CATALOG:
            raise ValueError(
                f"a bucketed table belongs in {SESSION_CATALOG}, not {name.catalog}"
            )
        super().__init__(spark, name)
        self._keys_if_new = list(keys)
        self._rows_per_bucket = rows_per_bucket or ROWS_PER_BUCKET
        self._view = BucketView(spark, name)

    @property
    def keys(self) -> Sequence[str]:
        return self.state().keys

    def state(self) -> TableState:
        return self._view.state()

    def exists(self) -> bool:
        return self._view.exists()

    def create(self, schema: StructType) -> None:
        if self.exists():
            return
        if super().exists():
            raise FileExistsError(f"{self.name} exists and is no bucketed table")
        if not self._keys_if_new or not set(self._keys_if_new) <= set(schema.names):
            raise ValueError(
                f"{self.name} needs a key made of its columns {schema.names}"
            )
        self._view.create(schema, self._keys_if_new, MOST_FILE_ROWS)

    def drop(self) -> None:
        if self.exists():
            self._view.drop()

    def drop_replaced_partitions(self) -> None:
        """Drop the replaced partitions this process wrote. Call only once no reader needs them."""
        if self.exists():
            self._view.drop_replaced(before_change=self.state().changes)

    def candidates(self, source: DataFrame) -> DataFrame:
        scope = self._whole_table()
        if scope.bucket_count > 1:
            scope = scope.only(scope.count_by_bucket(source))
        return self._rows_in(scope)

    def has_applied(self, batch: BatchId) -> bool:
        return batch.is_covered_by(self.state().last_batches.get(batch.stream))

    def add_missing_columns(self, schema: StructType) -> None:
        if missing_fields := self._missing_fields(schema):
            self._view.add_columns(missing_fields)

    def replace(
        self,
        rows: DataFrame,
        batch: BatchId | None = None,
        most_rows: int | None = None,
    ) -> None:
        """Overwrite the table. Pass the upper bound ``most_rows`` to size the write without a count."""
        row_count = rows.count() if most_rows is None else most_rows
        num_buckets = self._buckets_for(row_count)
        scope = RewriteScope(
            self.state(), self._view.schema(), num_buckets, range(num_buckets)
        )
        inserts_df = conform_to_schema(
            rows.withColumn(ACTION_COL, F.lit(merging.INSERT)), scope.result_schema
        )
        num_tasks = max(self._tasks_for(row_count), num_buckets)
        self._commit(
            scope,
            scope.gather(inserts_df, num_tasks) if num_tasks > 1 else inserts_df,
            batch,
            True,
        )

    def merge(
        self, changes: MergeSource, spec: MergeSpec, batch: BatchId | None = None
    ) -> RowCounts:
        return self.rewrite(changes, spec.keys, spec.join, batch)

    def rewrite(
        self,
        changes: MergeSource,
        keys: Sequence[str],
        join_fn: OuterJoin,
        batch: BatchId | None = None,
    ) -> RowCounts:
        """Rewrite the buckets matched by ``changes`` with the output of ``join_fn``."""
        bounds = batch.extent if batch else None
        if bounds and not bounds.changes:
            return RowCounts()
        scope = self._whole_table(fine=bounds is not None)
        self._require_own_key(scope, changes.keyed, keys)
        if (
            single_task_scope := bounds
            and changes.unique
            and self._small_scope(scope, bounds)
        ):
            scope, strategy = single_task_scope, SingleTaskJoin()
        else:
            scope, changes, strategy = self._plan(scope, changes)

        def join_and_conform(
            target: DataFrame, source: DataFrame, how: str
        ) -> DataFrame:
            return conform_to_schema(join_fn(target, source, how), scope.result_schema)

        with strategy.merge(
            self._rows_in(scope), changes, keys, join_and_conform
        ) as merged:
            if single_task_scope:
                coalesced_df = merged.joined.unionByName(merged.scattered).coalesce(1)
                return self._commit(scope, coalesced_df, batch)
            repartitioned_df = scope.gather(
                merged.scattered, self.spark.sparkContext.defaultParallelism
            )
            return self._commit(
                scope, merged.joined.unionByName(repartitioned_df), batch
            )

    def _require_own_key(
        self, scope: RewriteScope, source: DataFrame, keys: Sequence[str]
    ) -> None:
        """Validate the source key types. Equal keys share a bucket only if their types match."""
        target_types = [scope.schema[key].simpleString() for key in scope.state.keys]
        source_types = [source.schema[key].simpleString() for key in keys]
        if source_types != target_types:
            raise ValueError(
                f"a merge into {self.name} must match on {target_types}, not {source_types}"
            )

    def _buckets_for(self, rows: int, fine: bool = False) -> int:
        num_buckets = max(1, math.ceil(rows / self._rows_per_bucket))
        if fine:
            num_buckets = max(
                num_buckets,
                min(MAX_FINE_BUCKETS, math.ceil(rows / ROWS_PER_FINE_BUCKET)),
            )
        return min(MAX_BUCKETS, 2 ** math.ceil(math.log2(num_buckets)))

    def _tasks_for(self, rows: int) -> int:
        return compute_num_tasks(self.spark, rows, FEWEST_TASK_ROWS, MAX_ROWS_PER_TASK)

    def _whole_table(self, fine: bool = False) -> RewriteScope:
        state = self.state()
        num_buckets = max(state.bucket_count, self._buckets_for(state.rows, fine))
        return RewriteScope(state, self._view.schema(), num_buckets, range(num_buckets))

    def _rows_in(self, scope: RewriteScope) -> DataFrame:
        return self._view.read(scope.state.writes_in(scope.buckets))

    def _small_scope(
        self, scope: RewriteScope, bounds: BatchBounds
    ) -> RewriteScope | None:
        """Return the scope for ``bounds`` if a single task can merge it, otherwise ``None``.

        The size estimate is confirmed with a count, because a hot key may have skewed a bucket.
        """
        scope = scope.only(
            {slot % scope.bucket_count for slot in bounds.slots} | scope.crowded
        )
        max_target_rows = SMALL_MERGE_ROWS - bounds.changes
        fits_one_task = (
            scope.stored_rows <= max_target_rows
            and self._rows_in(scope).coalesce(1).count() <= max_target_rows
        )
        return scope if fits_one_task else None

    def _plan(
        self, scope: RewriteScope, changes: MergeSource
    ) -> tuple[RewriteScope, MergeSource, JoinStrategy]:
        """Choose the buckets to rewrite and the join strategy.

        With a single bucket, counting the source is not worth the cost and is skipped.
        """
        state = scope.state
        source_row_count = 0
        is_broadcastable = False
        if not state.rows and changes.unique:
            return scope, changes, ShuffleJoin()
        if scope.bucket_count > 1:
            counts_by_bucket = scope.count_by_bucket(changes.unreduced or changes.keyed)
            scope = scope.only(counts_by_bucket)
            source_row_count = sum(counts_by_bucket.values())
            is_broadcastable = fits_broadcast(changes.keyed, source_row_count)

        match_stats = compute_match_stats(
            self._rows_in(scope), changes, state.keys, scope.bucket(), is_broadcastable
        )
        buckets_to_compact = scope.crowded
        scope = scope.only(match_stats.buckets | buckets_to_compact)
        if (
            is_broadcastable
            and not buckets_to_compact
            and scope.suits_broadcast(source_row_count)
        ):
            return scope, match_stats.changes, BroadcastJoin()
        num_partitions = self._partitions(scope, scope.stored_rows + source_row_count)
        return (
            scope,
            match_stats.changes,
            ShuffleJoin(match_stats.hot_keys, num_partitions),
        )

    def _partitions(self, scope: RewriteScope, rows: int) -> int | None:
        """Return a bucket-aligned shuffle partition count, or ``None`` if ``rows`` is too small.

        Buckets use the same hash as Spark's shuffle, so with a multiple of the bucket count, each
        join task holds a single bucket's rows and can write them without another shuffle. Spark
        overrides any count below the session setting. Merges into many small buckets are aligned
        too, since every task would otherwise write a file to every bucket.
        """
        num_tasks = max(
            self._tasks_for(rows),
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
        )
        num_partitions = scope.bucket_count * math.ceil(num_tasks / scope.bucket_count)
        has_enough_rows = rows >= num_partitions * FEWEST_TASK_ROWS
        return (
            num_partitions
            if has_enough_rows or len(scope.buckets) >= MANY_BUCKETS_THRESHOLD
            else None
        )

    def _commit(
        self,
        scope: RewriteScope,
        result_df: DataFrame,
        batch: BatchId | None,
        overwrite: bool = False,
    ) -> RowCounts:
        counts, new_writes = self._write(
            result_df.withColumn(BUCKET_COL, scope.bucket())
        )
        old_state = scope.state
        retained_buckets = (
            set()
            if overwrite
            else set(range(old_state.bucket_count)) - set(scope.buckets)
        )
        new_state = replace(
            old_state,
            changes=old_state.changes + 1,
            rows=(0 if overwrite else old_state.rows)
            + counts.inserted
            - counts.deleted,
            bucket_count=scope.bucket_count,
            writes=old_state.writes_in(retained_buckets) | new_writes,
            last_batches=old_state.last_batches
            | ({batch.stream: batch.progress} if batch else {}),
        )
        self._view.switch(old_state, new_state)
        return counts

    def _write(self, result_df: DataFrame) -> tuple[RowCounts, dict[str, list[int]]]:
        """Write the non-deleted rows of a merge result, and count the rows per merge action."""
        not_deleted = f"{ACTION_COL} != '{merging.DELETE}'"
        observation = Observation()
        # Collect metrics in the final stage so they stay exact when Spark retries lost tasks.
        observed_df = result_df.observe(
            observation,
            F.expr(f"collect_set(IF({not_deleted}, {BUCKET_COL}, NULL)) AS buckets"),
            F.expr(f"count_if(({ACTION_COL} IN {merging.ACTIONS}) IS NOT TRUE) AS bad"),
            *[
                F.expr(f"count_if({ACTION_COL} = '{action}') AS `{action}`")
                for action in merging.ACTIONS
            ],
        )
        write_id = self._view.write(observed_df.filter(not_deleted).drop(ACTION_COL))
        metrics = Counter(observation.get)
        if metrics["bad"]:
            raise ValueError(
                f"{metrics['bad']} rows have a {ACTION_COL} other than {merging.ACTIONS}"
            )
        counts = RowCounts(
            inserted=metrics[merging.INSERT],
            updated=metrics[merging.UPDATE] + metrics[merging.UNCHANGED],
            changed=metrics[merging.UPDATE],
            deleted=metrics[merging.DELETE],
        )
        return counts, (
            {write_id: sorted(metrics["buckets"])} if metrics["buckets"] else {}
        )
