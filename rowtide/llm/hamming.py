"""Find all pairs of 64-bit fingerprints within a Hamming distance via deletion-variant signatures.

If two fingerprints differ in at most ``d`` bits and are split into ``d // 2 + 1`` segments, some
segment differs in at most one bit. They therefore share a *variant* of it: the segment with one bit
masked out. A signature consists of a variant's mask and the fingerprint bits that the mask selects.
An equi-join on signatures produces candidate pairs, whose distances are then verified.

Near-duplicates skew the data towards a few signatures. Oversized buckets are not self-joined, but
split recursively in the same way on the bits where their members differ, until all are small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.joins import skew_join_groups
from rowtide.llm.scratch import Store
from rowtide.llm.texts import evaluate_once

MAX_BUCKET_SIZE = 256
MAX_DISTANCE = 3

_BIT_MASKS = [*(1 << position for position in range(63)), -(1 << 63)]
_SIGNATURE_COLS = ["mask", "bits"]


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    store: Store,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return every pair ``fingerprint < other`` within ``max_distance``, possibly with duplicates.

    The ``fingerprint`` column must hold distinct longs. ``max_bucket_size`` affects performance
    but not which pairs are found.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    if max_bucket_size < 16:
        raise ValueError("buckets of under 16 fingerprints cannot always be reached")

    masked_bits = F.expr("fingerprint & mask")
    pending = fingerprints.select("fingerprint", F.expr("0L AS mask"))
    pair_dfs = []
    while not pair_dfs or not pending.isEmpty():
        masks = F.explode(variant_masks(F.col("mask"), max_distance)).alias("mask")
        signatures = pending.select("fingerprint", masks).withColumn(
            "bits", masked_bits
        )
        buckets = signatures.groupBy(_SIGNATURE_COLS).agg(
            F.expr("count(*) AS size"),
            F.expr("~(bit_or(fingerprint) ^ bit_and(fingerprint)) AS agreed"),
        )
        candidates = store(
            skew_join_groups(
                signatures, store(buckets.filter("size > 1")), _SIGNATURE_COLS, "size"
            )
            .filter("size > 1")
            # Widen the mask to all bits the members share, so identical buckets are deduplicated.
            .selectExpr("fingerprint", "agreed AS mask", "size")
            .distinct()
            .withColumn("bits", masked_bits)
        )
        small_buckets = candidates.filter(F.col("size") <= max_bucket_size).drop("size")
        pair_dfs.append(
            small_buckets.join(
                small_buckets.withColumnRenamed("fingerprint", "other"), _SIGNATURE_COLS
            )
            .filter(
                f"fingerprint < other AND bit_count(fingerprint ^ other) <= {max_distance}"
            )
            .select("fingerprint", "other")
        )
        pending = candidates.filter(F.col("size") > max_bucket_size)
    return reduce(DataFrame.union, pair_dfs)


def variant_masks(mask: Column, max_distance: int) -> Column:
    """Extend ``mask`` into variants so any near pair that matches on it also matches on one."""
    n_segments = max_distance // 2 + 1

    def build_segment_masks(free_bits: Column, index: int) -> Column:
        segment = F.filter(
            free_bits, lambda _, position: position % n_segments == index
        )
        full_mask = F.aggregate(segment, mask, lambda acc, bit: acc.bitwiseOR(bit))
        if 2 * index == max_distance:
            # This segment is needed only if all others differ in two bits, so it must match exactly.
            return F.array(full_mask)
        return evaluate_once(
            full_mask, lambda m: F.transform(segment, lambda bit: m.bitwiseXOR(bit))
        )

    return evaluate_once(
        F.filter(F.lit(_BIT_MASKS), lambda bit: mask.bitwiseAND(bit) == 0),
        lambda free_bits: F.concat(
            *(build_segment_masks(free_bits, index) for index in range(n_segments))
        ),
    )
