"""Reports on topic offsets, partition load and consumer lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import truncate_to_minute
from rowtide.operators.ordered import with_previous_row, with_row_index
from rowtide.plans.staging import stored
from rowtide.sources.base import DEFAULT_BATCH_LIMIT
from rowtide.sources.envelope import LOG_ORDER_COLUMNS

# Each partition is split into buckets of 2 ** 14 offsets (the `stretch` column). Offsets are
# unique, so this also caps the messages per bucket, regardless of partition skew.
OFFSET_BUCKET_BITS = 14


def summarize_partition_load(messages: DataFrame) -> DataFrame:
    """Return each partition's offset range, volume and share of its topic's messages."""
    partition_stats = messages.groupBy("topic", "partition_id").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("messages"),
        F.count_if(F.col("msg_key").isNull()).alias("unkeyed"),
        F.count_if(F.col("msg_value").isNull()).alias("tombstones"),
        _sum_payload_bytes(),
    )
    topic_total = F.sum("messages").over(Window.partitionBy("topic"))
    return partition_stats.withColumn("topic_share", F.col("messages") / topic_total)


def minute_load(
    messages: DataFrame, batch_limit: int = DEFAULT_BATCH_LIMIT
) -> DataFrame:
    """Return volume per UTC minute, flagging those over ``batch_limit``. Supports streaming input."""
    return (
        messages.groupBy(truncate_to_minute("msg_time").alias("minute_start"))
        .agg(F.count("*").alias("messages"), _sum_payload_bytes())
        .withColumn("over_limit", F.col("messages") > batch_limit)
    )


def trigger_batches(
    messages: DataFrame, batch_limit: int = DEFAULT_BATCH_LIMIT
) -> DataFrame:
    """Split one topic into batches of ``batch_limit`` and return their per-partition offset ranges."""
    return (
        with_row_index(
            messages.select(*LOG_ORDER_COLUMNS), LOG_ORDER_COLUMNS, "log_index"
        )
        .groupBy(
            F.expr(f"log_index DIV {batch_limit:d}").alias("batch_no"), "partition_id"
        )
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("messages"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the offset ranges missing between consecutive messages of a single topic.

    To avoid processing a whole partition in one task, gaps are detected within each offset bucket,
    and between buckets using one summary row per bucket.
    """
    offsets = messages.select(*LOG_ORDER_COLUMNS, _offset_bucket("msg_offset"))
    bucket_window = Window.partitionBy("partition_id", "stretch").orderBy("msg_offset")
    within_buckets = offsets.select(
        *LOG_ORDER_COLUMNS, F.lag("msg_offset").over(bucket_window).alias("previous")
    )

    bucket_bounds = offsets.groupBy("partition_id", "stretch").agg(
        F.min("msg_offset").alias("msg_offset"),
        F.min_by("msg_time", "msg_offset").alias("msg_time"),
        F.max("msg_offset").alias("last"),
    )
    partition_window = Window.partitionBy("partition_id").orderBy("stretch")
    between_buckets = bucket_bounds.select(
        *LOG_ORDER_COLUMNS, F.lag("last").over(partition_window).alias("previous")
    )

    return (
        within_buckets.unionByName(between_buckets)
        .filter("previous + 1 < msg_offset")
        .selectExpr(
            "partition_id",
            "previous + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - 1 - previous AS missing_offsets",
            "msg_time AS resumed_at",
        )
    )


def get_latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest ``next_offset`` per consumer group and partition, even if it is a rewind."""
    latest_offset = F.max(F.struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy("consumer_group", "partition_id").agg(
        latest_offset.alias("next_offset")
    )


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Find the commits that moved a consumer group's offset backwards in a partition."""
    group_cols = ["consumer_group", "partition_id"]
    max_offset = F.max("next_offset").alias("to_offset")
    committed_offsets = commits.groupBy(*group_cols, "committed_at").agg(max_offset)
    return (
        with_previous_row(committed_offsets, group_cols, ["committed_at"], "previous")
        .filter("to_offset < previous.to_offset")
        .selectExpr(
            *group_cols,
            "committed_at",
            "previous.to_offset AS from_offset",
            "to_offset",
        )
    )


def unread_messages(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute consumer lag and the oldest unread timestamp per group and partition of one topic.

    Joining every group to every message would duplicate the topic once per group. Instead, buckets
    after the committed offset are summed from pre-aggregated totals, and only the bucket containing
    that offset is joined at message level.
    """
    offsets = messages.select(*LOG_ORDER_COLUMNS, _offset_bucket("msg_offset"))
    bucket_aggs = F.count("*").alias("messages"), F.min("msg_time").alias("oldest")
    bucket_stats = stored(
        offsets.groupBy("partition_id", "stretch").agg(*bucket_aggs), "stretches"
    )
    # Materialize the committed offsets so Spark knows they are small and need not shuffle the topic.
    committed = stored(
        get_latest_committed_offsets(commits).select(
            "*", _offset_bucket("next_offset")
        ),
        "positions",
    )

    # If a group has never committed to a partition, all of that partition's messages are unread.
    partition_ids = bucket_stats.agg(F.collect_set("partition_id")).scalar()
    uncommitted = (
        committed.select("consumer_group")
        .distinct()
        .withColumn("partitions", partition_ids)
        .select("consumer_group", F.explode("partitions").alias("partition_id"))
        .join(committed, ["consumer_group", "partition_id"], "left_anti")
    )

    # A group's row sorts just before its current bucket, so its frame covers only later buckets.
    later_buckets_window = (
        Window.partitionBy("partition_id")
        .orderBy(F.desc_nulls_last("stretch"), F.col("consumer_group").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_cols = ["consumer_group", "partition_id", "next_offset"]
    later_buckets_lag = (
        committed.unionByName(uncommitted, allowMissingColumns=True)
        .unionByName(bucket_stats, allowMissingColumns=True)
        .select(
            *group_cols,
            F.sum("messages").over(later_buckets_window),
            F.min("oldest").over(later_buckets_window),
        )
        .filter(F.col("consumer_group").isNotNull())
    )
    current_bucket_lag = (
        offsets.join(committed, ["partition_id", "stretch"])
        .filter("msg_offset >= next_offset")
        .select(
            *group_cols, F.lit(1).alias("messages"), F.col("msg_time").alias("oldest")
        )
    )
    return (
        current_bucket_lag.union(later_buckets_lag)
        .groupBy(*group_cols)
        .agg(
            F.coalesce(F.sum("messages"), F.lit(0)).alias("unread_messages"),
            F.min("oldest").alias("oldest_unread"),
        )
    )


def _offset_bucket(offset_col: str) -> Column:
    return F.shiftright(offset_col, OFFSET_BUCKET_BITS).alias("stretch")


def _sum_payload_bytes() -> Column:
    return F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias(
        "payload_bytes"
    )
