"""Approximate statistics from mergeable, bounded-size sketches, which avoid shuffling raw rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import quoted
from rowtide.functions.times import MICROS_PER_SECOND, periods_since_epoch, to_utc_date

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# A KLL sketch of this size has a rank error below 0.04%.
KLL_SKETCH_SIZE = 8_192

# Pre-aggregate per-task sketches into this many groups so no single task has to merge them all.
MERGE_GROUPS = 256


def keys_per_day(records: DataFrame, key: str) -> DataFrame:
    """Count messages and approximate distinct keys per UTC day. Supports streaming input."""
    return records.groupBy(to_utc_date("msg_time").alias("msg_day")).agg(
        F.count("*").alias("messages"),
        F.hll_sketch_estimate(_distinct_sketch(key)).alias("approx_ids"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact null count and approximate distinct count in a single scan."""
    partial_aggs = [F.count("*").alias("rows")]
    profiles = []
    for index, name in enumerate(df.columns):
        non_null_col = f"filled_{index}"
        sketch_col = f"sketch_{index}"
        partial_aggs += [
            F.count(quoted(name)).alias(non_null_col),
            _distinct_sketch(name).alias(sketch_col),
        ]
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.expr("coalesce(sum(rows), 0)").alias("table_rows"),
                F.expr(f"coalesce(sum(rows - {non_null_col}), 0)").alias("null_rows"),
                F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(
                    "approx_distinct"
                ),
            )
        )
    merged_df = (
        df.groupBy(_merge_group())
        .agg(*partial_aggs)
        .agg(F.array(*profiles).alias("profiles"))
    )
    return merged_df.select(F.inline("profiles"))


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Find the keys that account for more than ``min_share`` of the rows with a non-null key.

    Keys below half of ``min_share`` are never returned. The count error is less than a tenth of
    ``min_share``, so a threshold at three quarters of it separates the two cases.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(40 / min_share)
    sketch = F.expr(f"approx_top_k_accumulate({quoted(key)}, {max_tracked})")
    top_keys = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        df.filter(F.col(quoted(key)).isNotNull())
        .groupBy(_merge_group())
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit(True))
        .agg(top_keys.alias("top"), F.sum("rows").alias("total_messages"))
        .select(F.inline("top"), "total_messages")
        .filter(F.col("count") >= 0.75 * min_share * F.col("total_messages"))
        .toDF(key, "approx_messages", "total_messages")
    )


def compute_delay_quantiles(
    records: DataFrame, sent_seconds_col: str, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute per-UTC-day quantiles of the seconds from ``sent_seconds_col`` to topic arrival.

    ``percentile_approx`` converts to double and would lose precision on very large delays, whereas
    KLL always returns an observed value.
    """
    arrived = periods_since_epoch("msg_time", MICROS_PER_SECOND)
    sent = F.col(quoted(sent_seconds_col))
    overflow_bound = F.when(sent < 0, 2**63 - 1).otherwise(-(2**63))
    delay = F.coalesce(F.try_subtract(arrived, sent), overflow_bound)
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).alias(
            f"p{p}_seconds"
        )
        for p in percentiles
    ]
    return (
        records.filter(sent.isNotNull())
        .groupBy(to_utc_date("msg_time").alias("msg_day"), _merge_group())
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_bigint(delay, KLL_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("msg_day")
        .agg(
            F.sum("rows").alias("messages"),
            F.kll_merge_agg_bigint("sketch", KLL_SKETCH_SIZE).alias("sketch"),
        )
        .select("msg_day", "messages", *quantiles)
    )


def _distinct_sketch(col_name: str) -> Column:
    # Hash the values first: the HLL sketch supports only a few types and ignores empty strings.
    value = F.col(quoted(col_name))
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), HLL_LG_CONFIG_K
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("_merge_group")
