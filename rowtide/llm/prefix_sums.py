"""Skew-resistant prefix sums per key, without sending all rows of a key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.scratch import Store


def with_prefix_sum(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    materialize: Store,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per ``key``. Null keys form their own group.

    Rows are range-partitioned into blocks of similar size and summed within each block, so a key
    may span several blocks. Only a block's first key can have preceding rows in other blocks, so
    the broadcast table of carry-over offsets has at most one row per shuffle partition.
    """
    block_window = Window.partitionBy("_block", key).orderBy(*order_by)
    blocks = materialize(
        df.repartitionByRange(key, *order_by)
        .withColumns({"_block": F.spark_partition_id(), "_value": value})
        .withColumn(output_col, _exclusive_prefix_sum("_value", block_window))
    )
    offsets = (
        blocks.groupBy(F.col("_block").alias("_into"), F.col(key).alias("_key"))
        .agg(F.sum("_value").alias("_total"))
        .withColumn(
            "_carried",
            _exclusive_prefix_sum(
                "_total", Window.partitionBy("_key").orderBy("_into")
            ),
        )
        .filter(F.col("_carried") != 0)
    )
    join_condition = (F.col("_block") == F.col("_into")) & F.col(key).eqNullSafe(
        F.col("_key")
    )
    return blocks.join(F.broadcast(offsets), join_condition, "left").select(
        *df.columns, (F.col(output_col) + F.zeroifnull("_carried")).alias(output_col)
    )


def _exclusive_prefix_sum(value_col: str, window: Window) -> Column:
    return F.zeroifnull(
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
