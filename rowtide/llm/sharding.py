"""Partition a corpus into shards of equal size and similar metadata using a k-d tree.

Each document is a point with one coordinate per metadata column, weighted by its size: the UTF-8
byte length of its text plus one. All nodes of a level are split at once, each at the exact weighted
median of its widest dimension. The tree is built on narrow rows that exclude the text.

Numbers, dates and timestamps are min-max scaled to [0, 1]; other values are hashed, then scaled.
Null, NaN and infinity map to 0. Identical texts form one point so that they share a shard, unless
the group is large enough to cause skew. Ties are broken by text hash and ``doc_id``, which lets a
median split a source that makes up much of the corpus.

A shard's size deviates from the mean by less than the maximum point weight. That is the size of the
longest text, which is never split, or ``GROUP_SHARE`` of a shard. Null texts are treated as empty,
duplicate rows each get a slot, and some shards stay empty if there are too few documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from rowtide.functions.columns import quoted
from rowtide.llm.joins import broadcast_if_small
from rowtide.llm.prefix_sums import with_prefix_sum
from rowtide.llm.scratch import Store, scratch_tables
from rowtide.llm.texts import hash128, null_to_empty
from rowtide.plans.staging import stored

GROUP_SHARE = 0.001


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    Pass either ``target_bytes`` per shard or the number of ``shards``. Slots are numbered from 0
    within a shard, ordered by ``doc_id`` with nulls first. Columns other than ``dimensions`` are
    ignored.
    """
    tagged_docs = docs.select(
        F.struct("*").alias("row"), F.crc32(null_to_empty("text")).alias("tag")
    )
    with scratch_tables(docs.sparkSession, "sharding") as materialize:
        assignments = _place(tagged_docs, dimensions, target_bytes, shards, materialize)
        report = assignments.selectExpr(
            "doc_id", "size", "tag AS text_crc32", "shard", "slot"
        )
        return stored(report, "shards")


def write_shards(
    docs: DataFrame,
    output_dir: str,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> None:
    """Write each shard in slot order as Parquet under ``shard=N`` in a new ``output_dir``.

    A large shard is written by several tasks; reading its files in name order preserves slot
    order. An existing ``shard`` column in the documents is replaced.
    """
    with scratch_tables(docs.sparkSession, "sharding") as materialize:
        row_id = F.monotonically_increasing_id()
        tagged_docs = materialize(
            docs.select(F.struct("*").alias("row"), row_id.alias("tag"))
        )
        assignments = _place(tagged_docs, dimensions, target_bytes, shards, materialize)
        (
            tagged_docs.join(assignments.select("tag", "shard", "slot"), "tag")
            .repartitionByRange("shard", "slot")
            .sortWithinPartitions("shard", "slot")
            .select("shard", F.col("row").dropFields("shard").alias("row"))
            .select("shard", "row.*")
            .write.partitionBy("shard")
            .parquet(output_dir)
        )


def _place(
    tagged_docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int | None,
    shards: int | None,
    materialize: Store,
) -> DataFrame:
    """Compute ``size``, ``shard`` and ``slot`` for each document ``row``, passing its ``tag`` through."""
    sizing_args = [arg for arg in (target_bytes, shards) if arg is not None]
    if len(sizing_args) != 1 or sizing_args[0] < 1 or not dimensions:
        raise ValueError(
            "give dimensions, and a positive number of either target bytes or shards"
        )

    text = null_to_empty("row.text")
    docs = materialize(
        tagged_docs.select(
            "row.doc_id",
            "tag",
            F.monotonically_increasing_id().alias("number"),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            hash128(text).alias("hash"),
            F.array(*(_to_coordinate(tagged_docs, name) for name in dimensions)).alias(
                "point"
            ),
        )
    )
    axes = [F.col("point")[axis] for axis in range(len(dimensions))]
    total_size, max_size, *ranges = docs.select(
        F.zeroifnull(F.sum("size")),
        F.zeroifnull(F.max("size")),
        *(F.array(F.min(axis), F.max(axis)) for axis in axes),
    ).first()
    shards = shards or max(1, math.ceil(total_size / target_bytes))
    scaled_axes = [_min_max_scale(axis, *bounds) for axis, bounds in zip(axes, ranges)]
    docs = docs.withColumn("point", F.array(*scaled_axes))

    max_weight = max(1, max_size, GROUP_SHARE * total_size / shards)
    skewed_groups = docs.groupBy("hash").agg(
        F.sum("size").alias("weight"), F.min("point").alias("centre")
    )
    skewed_groups = materialize(
        skewed_groups.filter(F.col("weight") > max_weight).drop("weight")
    )
    skewed_groups = broadcast_if_small(
        skewed_groups, skewed_groups.count() * (48 + 8 * len(axes))
    )
    # Split skewed groups into one point per document, so that they can span shards.
    docs = docs.join(skewed_groups, "hash", "left").withColumn(
        "part", F.expr("nvl2(centre, number, -1)")
    )
    points = docs.groupBy("hash", "part").agg(
        F.sum("size").alias("weight"),
        F.min(F.coalesce("centre", "point")).alias("point"),
        F.min("doc_id").alias("first_id"),
    )

    points = materialize(points).withColumns(
        {"shard": F.lit(0), "leaves": F.lit(shards)}
    )
    for _ in range((shards - 1).bit_length()):
        points = _split_nodes(points, axes, shards, materialize)
    docs = docs.join(points.select("hash", "part", "shard"), ["hash", "part"])
    docs = docs.select("doc_id", "tag", "number", "size", "shard")
    return with_prefix_sum(
        docs, "shard", ["doc_id", "tag", "number"], F.lit(1), "slot", materialize
    )


def _split_nodes(
    points: DataFrame, axes: list[Column], shards: int, materialize: Store
) -> DataFrame:
    """Add one level to the tree. A node is identified by its first ``shard`` and spans ``leaves`` shards.

    An odd number of leaves cannot be halved, so the split point shifts from the median in proportion.
    """
    widths = F.array(*(F.max(axis) - F.min(axis) for axis in axes))
    nodes = points.groupBy("shard").agg(
        F.sum("weight").alias("total"),
        F.array_position(widths, F.array_max(widths)).cast("int").alias("widest"),
    )
    projected = points.join(broadcast_if_small(nodes, 32 * shards), "shard")
    projected = projected.withColumn("position", F.expr("element_at(point, widest)"))
    order_by = ["position", "hash", "first_id", "part"]
    cumulative = with_prefix_sum(
        projected, "shard", order_by, F.col("weight"), "before", materialize
    )

    left_leaves = F.expr("int(leaves DIV 2)")
    is_left = F.expr("(before + weight / 2) / total") < left_leaves / F.col("leaves")
    child_columns = {
        "shard": F.when(is_left, F.col("shard")).otherwise(
            F.col("shard") + left_leaves
        ),
        "leaves": F.when(is_left, left_leaves).otherwise(F.col("leaves") - left_leaves),
    }
    return cumulative.withColumns(child_columns).select(*points.columns)


def _to_coordinate(tagged_docs: DataFrame, dimension: str) -> Column:
    value = F.col(f"row.{quoted(dimension)}")
    match tagged_docs.select(value).schema[0].dataType:
        case NumericType():
            number = value.cast("double")
            return F.when(F.abs(number) < math.inf, number)
        case DateType() | TimestampType() | TimestampNTZType():
            return value.cast("timestamp").cast("double")
    return F.when(value.isNotNull(), F.xxhash64(value.cast("string")).cast("double"))


def _min_max_scale(coordinate: Column, low: float | None, high: float | None) -> Column:
    if low == high:
        return F.lit(0.0)
    # Halve the operands first, because the full range of a double column can overflow.
    return F.zeroifnull(
        F.try_divide(coordinate / 2 - low / 2, F.lit(high / 2 - low / 2))
    )
