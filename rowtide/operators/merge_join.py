"""Join strategies for running a merge without a table format.

All strategies produce the same rows. Rows with a null key always bypass the join, since they never
match and would all hash to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import quoted, quote_identifiers
from rowtide.operators.merge import (
    ACTION_COL,
    KEEP,
    AmbiguousMatchError,
    MergeSource,
    find_unmatched_rows,
)
from rowtide.operators.per_key import keyed, keyless
from rowtide.plans.staging import cached

# Limits for broadcasting the whole source. Both are checked against measured sizes, not estimates.
MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 64 * 2**20

# Row count at which a key is hot. Only the most frequent are joined separately, to bound the key list.
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 10_000

# Takes target rows with non-null keys, source rows and a join type ("full" or "left"). Returns
# `merge_action` and the target columns for each row of the outer join.
type OuterJoin = Callable[[DataFrame, DataFrame, str], DataFrame]

type JoinStrategy = ShuffleJoin | BroadcastJoin | SingleTaskJoin


class MergedRows(NamedTuple):
    """All target and source rows of a merge, split by how they are partitioned.

    :param joined: rows that keep the target's partitioning or are hash-partitioned by key.
    :param scattered: null-key rows and other new rows, with no guaranteed partitioning.
    """

    joined: DataFrame
    scattered: DataFrame


class MatchStats(NamedTuple):
    """Merge statistics computed from the key columns alone.

    :param buckets: the target buckets that contain a source key.
    :param hot_keys: a predicate for the source keys that have too many target rows for one task.
    :param changes: the source, with the rows of unmatched hot keys reclassified as new.
    """

    buckets: set[int]
    hot_keys: Column | None
    changes: MergeSource


@dataclass(frozen=True)
class ShuffleJoin:
    """Full outer join that shuffles each side once; works for a source of any size.

    Adaptive execution cannot split skewed partitions in a full outer join. Target rows with hot keys
    therefore skip the shuffle, and the single source row for each hot key is broadcast. If those rows
    are too large to broadcast, they use a separate left join, which adaptive execution can split.

    :param hot_keys: a predicate matching a bounded number of keys, all present in the target.
    :param partitions: the number of shuffle partitions for the other keys; by default Spark chooses.
    """

    hot_keys: Column | None = None
    partitions: int | None = None

    @contextmanager
    def merge(
        self,
        target: DataFrame,
        changes: MergeSource,
        keys: Sequence[str],
        join: OuterJoin,
    ) -> Iterator[MergedRows]:
        target_df = keyed(target, keys)
        source_df = changes.keyed
        is_hot = self.hot_keys

        def shuffle_join(*sides: DataFrame) -> DataFrame:
            if self.partitions is not None:
                sides = [
                    side.repartition(self.partitions, *map(quoted, keys))
                    for side in sides
                ]
            return join(*sides, "full")

        if is_hot is None:
            joined_df = shuffle_join(target_df, source_df)
        else:
            hot_source_df = source_df.filter(is_hot)
            hot_source_df = (
                F.broadcast(hot_source_df)
                if fits_broadcast(hot_source_df, MAX_HOT_KEYS)
                else hot_source_df
            )
            hot_joined_df = join(target_df.filter(is_hot), hot_source_df, "left")
            joined_df = hot_joined_df.unionByName(
                shuffle_join(target_df.filter(~is_hot), source_df.filter(~is_hot))
            )
        yield MergedRows(
            joined_df, _union_unmatched_rows(target, changes.new, keys, join)
        )


@dataclass(frozen=True)
class BroadcastJoin:
    """Broadcast join that avoids shuffling the target; the source must pass :func:`fits_broadcast`.

    The source is used three times, so it is cached until the ``with`` block ends.
    """

    @contextmanager
    def merge(
        self,
        target: DataFrame,
        changes: MergeSource,
        keys: Sequence[str],
        join: OuterJoin,
    ) -> Iterator[MergedRows]:
        with cached(changes.keyed) as source_df:
            joined_df = join(keyed(target, keys), F.broadcast(source_df), "left")
            matched_df = target.join(F.broadcast(source_df), list(keys), "left_semi")
            unmatched_df = changes.new_and(
                find_unmatched_rows(source_df, matched_df, keys)
            )
            yield MergedRows(
                joined_df, _union_unmatched_rows(target, unmatched_df, keys, join)
            )


@dataclass(frozen=True)
class SingleTaskJoin:
    """Single-partition join for inputs so small that shuffle overhead would exceed the join itself."""

    @contextmanager
    def merge(
        self,
        target: DataFrame,
        changes: MergeSource,
        keys: Sequence[str],
        join: OuterJoin,
    ) -> Iterator[MergedRows]:
        source_df = changes.keyed.coalesce(1).hint("shuffle_hash")
        joined_df = join(keyed(target, keys).coalesce(1), source_df, "full")
        yield MergedRows(
            joined_df, _union_unmatched_rows(target, changes.new, keys, join)
        )


def compute_match_stats(
    target: DataFrame,
    changes: MergeSource,
    keys: Sequence[str],
    bucket: Column,
    small: bool = False,
) -> MatchStats:
    """Count source and target rows per key in a single job that reads only the key columns.

    Raises :class:`AmbiguousMatchError` if a key in ``target`` is duplicated in ``changes``.

    :param bucket: maps a key to one of a bounded number of buckets; one row per bucket is collected.
    :param small: whether the source passes :func:`fits_broadcast`; if so, only its keys are counted.
    """
    key_cols = [quoted(key) for key in keys]
    source_keys_df = (changes.unreduced or changes.keyed).select(*key_cols)
    target_df = keyed(target, keys)
    if small:
        target_df = target_df.join(
            F.broadcast(source_keys_df.distinct()), list(keys), "left_semi"
        )
    hash_exprs = [f"xxhash64({seed}, {quote_identifiers(keys)})" for seed in (1, 2)]

    def collect_hot_keys(rows: str, condition: str) -> Column:
        entry = f"array({rows}, {', '.join(hash_exprs)})"
        return F.expr(
            f"collect_list(IF({rows} >= {HOT_KEY_ROWS} AND {condition}, {entry}, NULL))"
        )

    def build_hot_key_filter(entries: list[list[int]]) -> Column:
        _, *hashes_by_seed = zip(*sorted(entries)[-MAX_HOT_KEYS:])
        in_lists = (
            ", ".join(f"{value}L" for value in hashes) for hashes in hashes_by_seed
        )
        return F.expr(
            " AND ".join(
                f"{expr} IN ({values})" for expr, values in zip(hash_exprs, in_lists)
            )
        )

    bucket_stats = (
        target_df.selectExpr(*key_cols, "true AS _stored")
        .union(source_keys_df.selectExpr(*key_cols, "false"))
        .groupBy(*key_cols)
        .agg(
            F.expr("count_if(_stored) AS _held"),
            F.expr("count_if(NOT _stored) AS _sent"),
        )
        .filter("_sent > 0")
        .groupBy(bucket.alias("bucket"))
        .agg(
            F.expr(
                f"max(IF(_held > 0, struct(_sent, {quote_identifiers(keys)}), NULL)) AS match"
            ),
            collect_hot_keys("_held", "true").alias("hot_stored"),
            collect_hot_keys("_sent", "false" if changes.unique else "_held = 0").alias(
                "hot_new"
            ),
        )
        .collect()
    )
    matches_by_bucket = {row.bucket: row.match for row in bucket_stats if row.match}
    for source_count, *key_values in matches_by_bucket.values():
        if source_count > 1 and not changes.unique:
            key = ", ".join(
                f"{name}={value!r}" for name, value in zip(keys, key_values)
            )
            raise AmbiguousMatchError(
                f"{source_count} source rows match the stored key {key}"
            )
    if entries := [entry for row in bucket_stats for entry in row.hot_new]:
        is_new = build_hot_key_filter(entries)
        changes = MergeSource(
            changes.keyed.filter(~is_new), changes.new_and(changes.keyed.filter(is_new))
        )
    entries = [entry for row in bucket_stats for entry in row.hot_stored]
    return MatchStats(
        set(matches_by_bucket),
        build_hot_key_filter(entries) if entries else None,
        changes,
    )


def fits_broadcast(rows: DataFrame, most_rows: int) -> bool:
    """Check ``rows`` against the broadcast row and byte limits; file size is not a reliable proxy."""
    if most_rows > MAX_BROADCAST_ROWS:
        return False
    size_bytes = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def _union_unmatched_rows(
    target: DataFrame, new: DataFrame | None, keys: Sequence[str], join: OuterJoin
) -> DataFrame:
    null_key_df = keyless(target, keys).withColumn(ACTION_COL, F.lit(KEEP))
    # Spark's optimizer eliminates the join against an empty target.
    return (
        null_key_df
        if new is None
        else null_key_df.unionByName(join(target.limit(0), new, "full"))
    )
