"""Tests for splitting a backlog by key under a batch limit, so no batch rewrites the whole table."""

import json
import logging
import re

import pytest
from rowtide.operators.merge import MergeSource, MergeSpec
from rowtide.operators.merge_join import SingleTaskJoin
from rowtide.sources.base import EARLIEST
from rowtide.sources.folder import MessageFolder
from rowtide.streaming.consumer import BatchFailedError, Consumer
from rowtide.streaming.writers import MergeWriter
from rowtide.tables import bucketed
from rowtide.tables.base import NUM_KEY_SLOTS, BatchId, BatchBounds
from rowtide.tables.bucket_view import BucketView
from tests.support.compare import assert_same_rows
from tests.support.pairs import PAIR_DECODER, messages


@pytest.fixture
def rows_written(monkeypatch):
    """Record the row count of each write to a bucketed table."""
    counts, original_write = [], BucketView.write

    def write_and_count(view, df):
        write_id = original_write(view, df)
        counts.append(view.read({write_id: range(64)}).count())
        return write_id

    monkeypatch.setattr(BucketView, "write", write_and_count)
    return counts


def test_restart_keeps_batch_splits_regardless_of_limit(
    spark, folder, bucketed_table, monkeypatch
):
    monkeypatch.setattr(bucketed, "ROWS_PER_FINE_BUCKET", 4)
    monkeypatch.setattr("rowtide.streaming.parts._TASK_RECORDS", 7)
    topic = MessageFolder(folder / "topic")
    target_rows = [("k1", -1), ("k1", -2), (None, -3), ("x", -4)]
    keyed_rows = [(f"k{n % 8}", n) for n in range(24)]
    null_key_rows = [(None, n) for n in range(9)]
    topic.append(messages(spark, keyed_rows + null_key_rows).coalesce(1))
    table = bucketed_table(target_rows)
    batch_sizes = []

    def create_consumer(limit, after_batch):
        source = topic.subscribe("pairs", EARLIEST, limit)
        writer = MergeWriter(table, MergeSpec(["k"]))
        return Consumer(
            source, writer, folder / "checkpoint", PAIR_DECODER, after_batch
        )

    def crash(batch):
        if batch.part == 1:
            raise RuntimeError("a crash made up for the test")

    with pytest.raises(BatchFailedError, match="made up"):
        create_consumer(6, crash).catch_up()
    with monkeypatch.context() as patch, pytest.raises(
        BatchFailedError, match="kind of writer"
    ):
        patch.setattr(MergeWriter, "cut_by", lambda writer: ())
        create_consumer(6, None).catch_up()
    create_consumer(
        None, lambda batch: batch_sizes.append(batch.record_count)
    ).catch_up()
    assert batch_sizes == [6, 6, 6, 6, 3]
    assert_same_rows(
        table.read(), [*keyed_rows[16:], ("k1", 17), *target_rows[2:], *null_key_rows]
    )


def test_bucket_with_hot_key_is_not_merged_in_single_task(
    bucketed_table, frame, monkeypatch
):
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 25)
    monkeypatch.setattr(bucketed, "SMALL_MERGE_ROWS", 50)
    monkeypatch.delattr(SingleTaskJoin, "merge")
    table = bucketed_table([("hot", 0)] * 100)
    source_df = frame([("hot", 1)])
    slots = frozenset(source_df.selectExpr(f"pmod(hash(k), {NUM_KEY_SLOTS})").first())
    table.merge(
        MergeSource(source_df, unique=True),
        MergeSpec(["k"]),
        BatchId("s", 0, 0, BatchBounds(1, slots)),
    )
    assert_same_rows(table.read(), [("hot", 1)] * 100)
