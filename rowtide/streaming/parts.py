"""Split a micro-batch of whole files into sub-batches that respect a message limit."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.files import OwnedPath, HadoopPath
from rowtide.functions.columns import all_not_null
from rowtide.plans.staging import create_small_df
from rowtide.sources.base import FILE_POSITION_COL, BatchSize
from rowtide.sources.envelope import MESSAGE_ID_COLUMNS
from rowtide.streaming.order_guard import SUPERSEDED_COL, SupersededRecordMarker
from rowtide.streaming.screening import REJECTED_COL
from rowtide.tables.base import BatchBounds, compute_key_slot

# Sub-batches are packed from blocks of a file's rows. Block size is the limit divided by this.
_BLOCKS_PER_BATCH = 16

# Splitting by key requires a shuffle, which is worthwhile only above this many batches of backlog.
_BACKLOG_BATCHES = 4

# Approximate record count per sort group. A sub-batch up to this size is read by a single task.
_TASK_RECORDS = 100_000

# Record kinds, in the order they are assigned to sub-batches when splitting by key.
_KEYED, _KEYLESS, _SUPERSEDED, _REJECTED = range(4)


class SubBatch(NamedTuple):
    """One part of a micro-batch. ``stored_rows`` is its row count if it was staged on disk."""

    number: int
    records: DataFrame
    stored_rows: int | None = None
    extent: BatchBounds | None = None


class MicroBatchSplitter:
    """Splits each micro-batch into sub-batches, tracking progress with marker files in ``folder``.

    After a restart, Spark replays an unfinished micro-batch. Completed sub-batches are then
    skipped, and the original split is reproduced even if the limit has changed.

    :param keys: the columns to split a backlog by when the batch size is fixed. The stream must be
        tracked by a :class:`SupersededRecordMarker` on the same keys.
    """

    def __init__(
        self,
        folder: HadoopPath,
        limit: int,
        max_limit: int | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        self._folder = folder
        self._keys = keys
        self._size = BatchSize(limit, max_limit or limit)
        self._own_note: OwnedPath | None = None

    def of(
        self,
        micro_batch: DataFrame,
        batch_number: int,
        guard: SupersededRecordMarker | None,
    ) -> Iterator[SubBatch]:
        """Yield the sub-batches of a cached micro-batch. ``guard`` flags superseded records."""
        progress = [tuple(map(int, name.split("-"))) for name in self._folder.names()]
        _, completed, *split_params = max(
            (p for p in progress if p[0] == batch_number),
            default=(0, None, *self._size),
        )
        # Marker files in older checkpoints have a limit but no ceiling.
        size = BatchSize(split_params[0], split_params[:2][-1])
        by_key = any(split_params[2:])
        if completed is None:
            if self._keys and size.limit == size.ceiling:
                by_key = (
                    guard.records(micro_batch).count() > _BACKLOG_BATCHES * size.limit
                )
            self._note(batch_number, completed := 0, size, by_key)
        elif by_key:
            # Materialize the cache so that Spark has size statistics to plan the guard's join.
            micro_batch.count()
        if by_key and not self._keys:
            raise ValueError(
                f"finish micro-batch {batch_number} with the kind of writer that began it"
            )
        with self._folder.new_child("_waiting-") as staging_dir:
            if by_key:
                records = guard.mark(guard.records(micro_batch), micro_batch)
                sub_batches = _split_by_key(
                    records, self._keys, size.limit, completed, staging_dir / "records"
                )
            else:
                sub_batches = _split_by_position(
                    micro_batch, guard, size, completed, staging_dir / "records"
                )
            for sub_batch in sub_batches:
                yield sub_batch
                self._note(batch_number, sub_batch.number + 1, size, by_key)
                if sub_batch.number:
                    self._size = self._size.grown()

    def _note(
        self, batch_number: int, completed: int, size: BatchSize, by_key: bool
    ) -> None:
        name = f"{batch_number}-{completed}-{size.limit}-{size.ceiling}-{by_key:d}"
        marker_file = (self._folder / name).create_text("")
        if self._own_note is not None:
            self._own_note.remove()
        self._own_note = marker_file


def _kind(keys: Sequence[str]) -> Column:
    """Classify records flagged by an order guard on ``keys`` as superseded, keyed or keyless."""
    kind = F.when(F.col(SUPERSEDED_COL), _SUPERSEDED).when(all_not_null(keys), _KEYED)
    return kind.otherwise(_KEYLESS)


def _split_by_position(
    micro_batch: DataFrame,
    guard: SupersededRecordMarker | None,
    size: BatchSize,
    first_part: int,
    folder: HadoopPath,
) -> Iterator[SubBatch]:
    """Yield sub-batches from ``first_part`` onward, split solely by file and row position.

    If there are several, each is staged in its own directory, so that querying one neither scans
    the others nor carries the stream's full query plan. Each record kind is written to separate
    files, so a scan for one kind can skip the others using Parquet statistics.
    """

    def mark_superseded(df: DataFrame) -> DataFrame:
        return guard.mark(df, micro_batch) if guard else df

    records = guard.records(micro_batch) if guard else micro_batch
    block = F.expr(
        f"{FILE_POSITION_COL}.row_index DIV {max(1, size.limit // _BLOCKS_PER_BATCH)}"
    )
    file = F.col(f"{FILE_POSITION_COL}.file")
    with_block_df = records.withColumns({"_file": file, "_block": block})
    block_parts, part_sizes = [], [0]
    # This also materializes the cache, so that Spark has size statistics to plan the guard's join.
    for *block_key, count in sorted(records.groupBy(file, block).count().collect()):
        if part_sizes[-1] + count > size.limit:
            part_sizes.append(0)
            size = size.grown()
        part_sizes[-1] += count
        block_parts.append((*block_key, len(part_sizes) - 1))

    spark = records.sparkSession
    unsplit_df = mark_superseded(records.drop(FILE_POSITION_COL))
    if len(part_sizes) == 1:
        yield from [SubBatch(0, unsplit_df)][first_part:]
        return
    # The lookup table has only a few rows per sub-batch, so it is small enough to broadcast.
    lookup_df = F.broadcast(
        create_small_df(spark, block_parts, "_file string, _block long, _part int")
    )
    with_part_df = with_block_df.join(lookup_df, ["_file", "_block"]).drop(
        "_file", "_block", FILE_POSITION_COL
    )
    # Marking may trigger a shuffle, so drop file names and completed sub-batches first.
    pending_df = mark_superseded(with_part_df.filter(F.col("_part") >= first_part))
    kind = _kind(guard.keys) if guard else F.lit(_KEYED)
    if REJECTED_COL in pending_df.columns:
        kind = F.when(F.col(REJECTED_COL), _REJECTED).otherwise(kind)
    pending_df.withColumn("_kind", kind).write.partitionBy("_part", "_kind").parquet(
        str(folder)
    )
    reader = spark.read.schema(unsplit_df.schema).option("recursiveFileLookup", True)
    for part in range(first_part, len(part_sizes)):
        yield SubBatch(
            part, reader.parquet(str(folder / f"_part={part}")), part_sizes[part]
        )


def _split_by_key(
    records: DataFrame,
    keys: Sequence[str],
    limit: int,
    first_part: int,
    folder: HadoopPath,
) -> Iterator[SubBatch]:
    """Like :func:`_split_by_position`, but cluster keys so each sub-batch touches few buckets.

    The table is then rewritten about once in total instead of once per sub-batch. All but one
    record per key are superseded, so the order of the sub-batches does not affect the result.
    """
    # Records that need no table lookup are hashed by message ID to avoid hot- and null-key skew.
    slot = F.when(F.col("_kind") == _KEYED, compute_key_slot(keys)).otherwise(
        compute_key_slot(MESSAGE_ID_COLUMNS)
    )
    with_slot_df = records.withColumn("_kind", _kind(keys)).withColumn("_slot", slot)
    slot_counts = with_slot_df.groupBy("_kind", "_slot").count().collect()
    # Slots in the same bucket share their low bits, so a bit-reversed sort makes them adjacent.
    slot_counts.sort(key=lambda row: (row["_kind"], f"{row['_slot']:032b}"[::-1]))

    slot_offsets = []
    slots_by_part = defaultdict(set)
    group_start = 0
    total = 0
    change_count = 0
    for kind, slot, count in slot_counts:
        group_start = total if total - group_start >= _TASK_RECORDS else group_start
        slot_offsets.append((kind, slot, group_start, total))
        if kind == _KEYED:
            for part in range(total // limit, (total + count - 1) // limit + 1):
                slots_by_part[part].add(slot)
        total += count
        change_count += 0 if kind == _SUPERSEDED else count

    spark = records.sparkSession
    schema = records.drop(FILE_POSITION_COL).schema
    # At most three rows per slot, holding the starting row offsets of its group and of the slot.
    offsets_df = create_small_df(
        spark, slot_offsets, "_kind int, _slot int, _group long, _start long"
    )
    window = Window.partitionBy("_group").orderBy(
        "_start", f"{FILE_POSITION_COL}.row_index", f"{FILE_POSITION_COL}.file"
    )
    (
        with_slot_df.join(F.broadcast(offsets_df), ["_kind", "_slot"])
        .withColumn("_index", F.col("_group") + F.row_number().over(window) - 1)
        .withColumn("_part", F.expr(f"_index DIV {limit:d}"))
        .drop(*offsets_df.columns, "_index", FILE_POSITION_COL)
        .write.partitionBy("_part")
        .parquet(str(folder))
    )
    for part, start in enumerate(range(first_part * limit, total, limit), first_part):
        part_df = spark.read.schema(schema).parquet(str(folder / f"_part={part}"))
        count = min(limit, total - start)
        bounds = BatchBounds(
            max(0, min(count, change_count - start)), frozenset(slots_by_part[part])
        )
        yield SubBatch(
            part,
            part_df.coalesce(1) if count <= _TASK_RECORDS else part_df,
            count,
            bounds,
        )
