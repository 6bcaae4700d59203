"""Ordered window calculations that avoid sending a whole key or table to a single task.

A window function needs all rows of its window partition in one task. Here the rows are instead
range-partitioned into *blocks* of similar size, so a key may span several blocks. Each block is
processed independently, and one summary row per block carries over the state of earlier blocks.
Range boundaries come from random sampling, so the blocks are materialized once for both passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.files import HadoopPath
from rowtide.functions.columns import struct_of
from rowtide.plans.staging import stored

# Number of low bits in which `monotonically_increasing_id` stores the row index within a partition.
_ROW_BITS = 33


def with_row_index(
    df: DataFrame,
    order: Sequence[str],
    output_col: str,
    staging_dir: HadoopPath | None = None,
) -> DataFrame:
    """Add a global zero-based row index sorted by ``order``. Blocks are written to ``staging_dir``."""
    indexed_df = (
        _range_partition(df, order)
        .sortWithinPartitions(*order)
        .withColumn("_index", F.monotonically_increasing_id() % 2**_ROW_BITS)
    )
    blocks_df = stored(indexed_df, "row_index", staging_dir)
    # This unpartitioned window processes only one row per block.
    preceding_window = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        blocks_df.groupBy("_block")
        .count()
        .select("_block", F.sum("count").over(preceding_window))
    )
    return (
        blocks_df.join(F.broadcast(offsets_df.toDF("_block", "_start")), "_block")
        .withColumn(output_col, F.coalesce("_start", F.lit(0)) + F.col("_index"))
        .select(*df.columns, output_col)
    )


def with_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the maximum of ``value_col`` over the preceding rows with the same key. Keys must be non-null."""
    blocks_df = stored(_range_partition(df, [*keys, *order]), "max_before")

    # Only a block's last key can continue into the next block, so one summary row per block is enough.
    block_max_df = blocks_df.groupBy("_block").agg(
        F.max(F.struct(*keys, value_col)).alias("last")
    )
    block_window = Window.orderBy("_block")
    carryover_df = (
        block_max_df.select(
            F.lead("_block").over(block_window), F.max("last").over(block_window)
        )
        .toDF("_block", "last")
        .select("_block", "last.*")
        .withColumnRenamed(value_col, "_carried")
    )

    preceding_window = Window.partitionBy("_block", *keys).orderBy(*order)
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks_df.join(F.broadcast(carryover_df), ["_block", *keys], "left")
        .withColumn(
            output_col, F.greatest("_carried", F.max(value_col).over(preceding_window))
        )
        .select(*df.columns, output_col)
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add the previous row with the same key, as a struct of its non-key columns.

    Ties in ``order`` are broken by the remaining columns.
    """
    value_cols = [column for column in df.columns if column not in (*keys, *order)]
    packed_df = df.select(*keys, struct_of([*order, *value_cols]).alias("_row"))
    return with_max_before(packed_df, keys, ["_row"], "_row", output_col).select(
        *keys, "_row.*", output_col
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the latest ``history`` row with the same key at or before ``time_col``, as a struct.

    The first column of ``order`` is the history timestamp. Null timestamps never match, and rows
    with a null key are dropped. Both sides are unioned and sorted, which avoids a many-to-many join.
    """
    value_cols = [column for column in history.columns if column not in (*keys, *order)]
    packed_history_df = history.select(
        *keys, struct_of([*order, *value_cols]).alias("_fact")
    )
    combined_df = df.unionByName(packed_history_df, allowMissingColumns=True).dropna(
        subset=list(keys)
    )
    sort_cols = {
        "_time": F.coalesce(f"_fact.{order[0]}", time_col),
        "_asks": F.isnull("_fact"),
    }
    # Materialize first: range partitioning samples its input, which would compute both sides twice.
    combined_df = stored(combined_df.withColumns(sort_cols), "as_of")
    joined_df = with_max_before(combined_df, keys, list(sort_cols), "_fact", output_col)
    return joined_df.filter("_asks").select(*df.columns, output_col)


def _range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition into one block per shuffle partition, which bounds the size of the broadcasts above."""
    return df.repartitionByRange(*order).withColumn("_block", F.spark_partition_id())
