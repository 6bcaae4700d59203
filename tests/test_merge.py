"""Tests for merge semantics on bucketed tables and on tables with native ``MERGE`` support."""

import random

import pytest
from pyspark.sql import functions as F

from rowtide.operators import merge_join
from rowtide.operators.merge import (
    AmbiguousMatchError,
    MergeSource,
    MergeSpec,
    RowCounts,
    not_older_condition,
)
from rowtide.operators.merge_join import (
    BroadcastJoin,
    ShuffleJoin,
    compute_match_stats,
    fits_broadcast,
)
from rowtide.streaming.writers import MergeWriter
from rowtide.tables.base import BatchId
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.feed_model import TargetTableModel

KEYS = ["k"]
TARGET_ROWS = [("a", 1), ("b", 2), ("c", 3), ("c", 33), (None, 9)]
SOURCE_ROWS = [("a", None), ("c", 10), ("d", 4), ("d", 5), (None, 7)]
UNMATCHED_ROWS = [("b", 2), (None, 9), ("d", 4), ("d", 5), (None, 7)]


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (MergeSpec(KEYS), [("a", None), ("c", 10), ("c", 10), *UNMATCHED_ROWS]),
        (
            MergeSpec(KEYS, update_if=not_older_condition(["v"])),
            [("a", 1), ("c", 10), ("c", 33), *UNMATCHED_ROWS],
        ),
        (
            MergeSpec(KEYS, update_if="s.v > t.v"),
            [("a", 1), ("c", 10), ("c", 33), *UNMATCHED_ROWS],
        ),
        (
            MergeSpec(KEYS, delete_if="s.v < t.v"),
            [("a", None), ("c", 10), *UNMATCHED_ROWS],
        ),
        (
            MergeSpec(KEYS, insert_if="s.v > 4", update_columns=[]),
            [*TARGET_ROWS, ("d", 5), (None, 7)],
        ),
    ],
)
def test_merge_applies_spec_conditions(any_table, frame, merge, expected):
    table = any_table(TARGET_ROWS)
    table.merge(MergeSource.of(frame(SOURCE_ROWS), KEYS), merge)
    assert_same_rows(table.read(), expected)


def test_columns_missing_from_source_are_preserved_or_null(any_table, frame):
    table = any_table([("a", 1, "kept")], "k string, v int, note string")
    table.merge(MergeSource.of(frame([("a", 2), ("b", 3)]), KEYS), MergeSpec(KEYS))
    assert_same_rows(table.read(), [("a", 2, "kept"), ("b", 3, None)])


def test_composite_key_matches_only_if_all_columns_are_non_null(any_table, frame):
    ddl, keys = "k string, n int, v int", ["k", "n"]
    table = any_table([("a", 1, 0), ("a", None, 0)], ddl, keys)
    table.merge(
        MergeSource.of(frame([("a", 1, 5), ("a", None, 5)], ddl), keys), MergeSpec(keys)
    )
    assert_same_rows(table.read(), [("a", 1, 5), ("a", None, 0), ("a", None, 5)])


def test_key_can_be_deleted_and_reinserted_in_one_merge(any_table, frame):
    table = any_table([("c", 3), ("c", 33)])
    source = MergeSource(frame([("c", 0)]), new=frame([("c", 1)]), unique=True)
    table.merge(source, MergeSpec(KEYS, delete_if="s.v = 0"))
    assert collect_rows(table.read()) == [("c", 1)]


def test_ambiguous_match_fails_and_leaves_table_unchanged(any_table, frame):
    table = any_table(TARGET_ROWS)
    with pytest.raises(
        Exception, match="2 source rows match the stored key k='a'|CARDINALITY"
    ):
        table.merge(
            MergeSource.of(frame([("a", 2), ("a", 2), ("e", 1)]), KEYS), MergeSpec(KEYS)
        )
    assert_same_rows(table.read(), TARGET_ROWS)


def test_replayed_batch_is_skipped(any_table, frame):
    writer = MergeWriter(any_table([]), MergeSpec(KEYS), reduction=None)
    for batch_id in [
        BatchId("one", 0),
        BatchId("one", 0),
        BatchId("other", 0),
        BatchId("one", 1),
    ]:
        writer.write(frame([(None, 1)]), batch_id)
    assert writer.table.read().count() == 3


def test_row_counts_distinguish_changes_from_noop_updates(bucketed_table, frame):
    source = MergeSource.of(frame([("a", 0), ("c", 3), ("e", 1), (None, 1)]), KEYS)
    counts = bucketed_table(TARGET_ROWS).merge(
        source, MergeSpec(KEYS, delete_if="s.v = 0")
    )
    assert counts == RowCounts(inserted=2, updated=2, changed=1, deleted=1)
    assert counts.affected == 5


def test_empty_source_is_skipped(bucketed_table, frame):
    table = bucketed_table(TARGET_ROWS)
    initial_state = table.state()
    assert MergeWriter(table, MergeSpec(KEYS)).apply(frame([])).affected == 0
    assert table.state() == initial_state


@pytest.mark.parametrize(
    "strategy",
    [
        BroadcastJoin,
        ShuffleJoin,
        lambda: ShuffleJoin(partitions=16),
        lambda: ShuffleJoin(F.expr("k = 'hot'")),
        lambda: ShuffleJoin(F.expr("k = 'hot'"), partitions=16),
    ],
)
def test_all_join_strategies_produce_same_rows(frame, strategy):
    rng = random.Random(7)
    target_rows = [
        (rng.choice(["hot", None, f"k{rng.randrange(40)}"]), n) for n in range(200)
    ]
    source_rows = [
        (k, -1)
        for k in ["hot", "new", "new", None, *(f"k{n}" for n in range(0, 60, 3))]
    ]
    expected = TargetTableModel(target_rows)
    assert expected.merge_as_delivered(source_rows)

    source = MergeSource.of(frame(source_rows), KEYS)
    with strategy().merge(
        frame(target_rows), source, KEYS, MergeSpec(KEYS).join
    ) as result:
        assert_same_rows(
            result.joined.unionByName(result.scattered).select("k", "v"), expected.rows
        )


def test_unmatched_hot_key_bypasses_join(frame, monkeypatch):
    monkeypatch.setattr(merge_join, "HOT_KEY_ROWS", 3)
    hot_rows = [("hot", 1), ("hot", 1), ("hot", 2)]
    source = MergeSource.of(frame(SOURCE_ROWS + hot_rows), KEYS)
    split_source = compute_match_stats(
        frame([("a", 0)]), source, KEYS, F.lit(0)
    ).changes
    assert_same_rows(split_source.new, [*hot_rows, (None, 7)])
    assert_same_rows(split_source.all_rows(), SOURCE_ROWS + hot_rows)
    with pytest.raises(AmbiguousMatchError):
        compute_match_stats(frame([("hot", 0)]), source, KEYS, F.lit(0))


def test_only_frequent_keys_are_detected_as_hot(spark):
    target_df = spark.range(600_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS k"
    )
    source = MergeSource(spark.range(-1, 5).toDF("k"), unique=True)
    stats = compute_match_stats(
        target_df, source, KEYS, F.expr("pmod(k, 10)"), small=True
    )
    assert stats.buckets == {9, 1, 4}
    assert collect_rows(target_df.filter(stats.hot_keys).distinct()) == [(-1,)]
    assert (
        compute_match_stats(target_df.filter("k >= 0"), source, KEYS, F.lit(0)).hot_keys
        is None
    )


def test_fits_broadcast_checks_row_and_byte_thresholds(frame, monkeypatch):
    monkeypatch.setattr(merge_join, "MAX_BROADCAST_BYTES", 1_000)
    assert fits_broadcast(frame([("a", 1)]), 1)
    assert not fits_broadcast(frame([("a" * 1_000, 1)]), 1)
    assert not fits_broadcast(frame([("a", 1)]), merge_join.MAX_BROADCAST_ROWS + 1)
