"""Tests for the consumer lifecycle: running, stopping, failing and restarting."""

import json
import logging
import threading
from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from rowtide.operators.merge import MergeSpec
from rowtide.sources.base import EARLIEST
from rowtide.sources.envelope import ENVELOPE_SCHEMA, LOG_ORDER_COLUMNS
from rowtide.sources.folder import MessageFolder
from rowtide.streaming.commits import OffsetCommitWriter
from rowtide.streaming.consumer import BatchFailedError, Consumer
from rowtide.streaming.history import SCD2_COLUMNS, SCD2Writer
from rowtide.streaming.requeue import LINEAGE_FIELDS, RepairableUpsert
from rowtide.streaming.screening import (
    with_quarantine,
    with_required_fields,
    write_or_quarantine,
)
from rowtide.streaming.stateful import (
    DIGEST_COL,
    DIGEST_COLUMNS,
    LatestRecordSource,
    MessageDeduplicator,
)
from rowtide.streaming.totals import IncrementalAggregateWriter
from rowtide.streaming.writers import MergeWriter
from rowtide.tables.base import BatchId
from rowtide.tables.batch_folder import BatchFolder
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.pairs import PAIR_DDL, PAIR_DECODER, RecordingWriter, messages

KEYS = ["k"]


class FakeTopic:
    """File-backed topic that delivers each ``send`` call as one micro-batch."""

    def __init__(self, path):
        self._folder = MessageFolder(path, fetch_bytes=1)
        self._sent = 0
        self.source = self._folder.subscribe("pairs", EARLIEST, batch_limit=100)

    def send(self, *payloads, name="pairs"):
        self.deliver(messages(self._folder.path.spark, payloads, self._sent, name))
        self._sent += len(payloads)

    def deliver(self, messages_df):
        self._folder.append(messages_df.coalesce(1))


@pytest.fixture
def topic(folder):
    return FakeTopic(folder / "topic")


@pytest.fixture
def consumer(topic, folder):
    return lambda writer: Consumer(
        topic.source, writer, folder / "checkpoint", PAIR_DECODER
    )


@pytest.fixture
def upsert(space):
    return MergeWriter(space.table("pairs", PAIR_DDL, KEYS), MergeSpec(KEYS))


@pytest.fixture
def side_output(folder):
    return BatchFolder(folder / "side")


def crash_after_batch(consumer, label):
    """Run until batch ``label`` is written, then fail before it is committed to the checkpoint."""

    def crash(batch):
        if batch.label == label:
            raise OSError("power cut")

    with pytest.raises(BatchFailedError, match=f"batch {label} failed: power cut"):
        replace(consumer, after_batch=crash).catch_up()


def test_restart_replays_only_uncommitted_batch(topic, consumer):
    for n in range(3):
        topic.send(("a", n))
    recorder = RecordingWriter()
    crash_after_batch(consumer(recorder), 1)
    assert consumer(recorder).catch_up() == 2
    assert consumer(recorder).catch_up() == 0
    assert [value for _, value in recorder.rows] == [0, 1, 1, 2]


def test_crashes_do_not_duplicate_rows(topic, consumer, upsert):
    topic.send(("a", 1), None)
    topic.send(("a", 2), None)
    crash_after_batch(consumer(upsert), 0)
    crash_after_batch(consumer(upsert), 1)
    consumer(upsert).catch_up()
    assert_same_rows(upsert.table.read(), [("a", 2), (None, None), (None, None)])


def test_graceful_stop_finishes_current_batch(topic, consumer):
    topic.send(("a", 0))
    topic.send(("a", 1))
    recorder = RecordingWriter()
    in_batch = threading.Event()
    stop_requested = threading.Event()

    def wait_for_stop_request(batch):
        in_batch.set()
        stop_requested.wait(60)

    with replace(consumer(recorder), after_batch=wait_for_stop_request).start(
        "10 milliseconds"
    ) as run:
        assert in_batch.wait(60)
        run.request_stop()
        stop_requested.set()
    assert not run.query.isActive
    assert recorder.rows == [("a", 0)]
    consumer(recorder).catch_up()
    assert recorder.rows == [("a", 0), ("a", 1)]


def test_running_consumer_reads_new_messages(topic, consumer):
    recorder = RecordingWriter()
    with consumer(recorder).start("50 milliseconds") as run:
        for n in range(2):
            topic.send(("a", n))
            run.wait_until_caught_up()
            assert run.rows_read == n + 1


def test_empty_batch_is_not_passed_to_writer(topic, consumer, caplog):
    topic.send(("a", 1), name="other")
    recorder = RecordingWriter()
    with caplog.at_level(logging.INFO, "rowtide"):
        consumer(recorder).catch_up()
    assert recorder.batches == []
    assert "Batch 0 is empty and was skipped" in caplog.messages


@pytest.mark.parametrize("level", [logging.DEBUG, logging.INFO])
def test_each_batch_is_logged(topic, consumer, upsert, caplog, level):
    topic.send(("a", 1), ("a", 2), ("b", 3))
    with caplog.at_level(level, "rowtide"):
        consumer(upsert).catch_up()
    assert (
        "Batch 0: 3 records, 2 rows affected (2 inserted, 0 updated, 0 deleted)"
        in caplog.text
    )
    assert ("Sample of the batch" in caplog.text) == (level == logging.DEBUG)


@pytest.mark.parametrize(("order", "fetches"), [(["v"], 1), (LOG_ORDER_COLUMNS, 2)])
def test_only_log_order_guard_refetches_messages(
    topic, consumer, upsert, order, fetches
):
    topic.send(("a", 1), ("b", 2), None)
    run = consumer(replace(upsert, order=order)).start(trigger=None)
    run.wait()
    assert run.query.recentProgress[0].numInputRows == 3 * fetches


def test_log_order_is_preserved_across_batches_and_restarts(
    spark, topic, consumer, any_table
):
    upsert = MergeWriter(any_table([("a", 0)]), MergeSpec(KEYS))
    topic.deliver(messages(spark, [("a", 200), ("b", 1)], first_offset=10, partition=1))
    topic.deliver(messages(spark, [("a", 100), (None, 5)], first_offset=0))
    crash_after_batch(consumer(upsert), 0)
    consumer(upsert).catch_up()
    topic.deliver(messages(spark, [("a", 150), ("c", 1), ("b", 2)], first_offset=10))
    assert consumer(upsert).catch_up() == 3
    assert_same_rows(upsert.table.read(), [("a", 200), ("b", 2), ("c", 1), (None, 5)])


def test_restart_resumes_mid_file_regardless_of_new_limit(topic, consumer):
    topic.send(*[("a", n) for n in range(7)])
    recorder = RecordingWriter()

    def crash_in_second_part(batch):
        if batch.part == 1:
            raise OSError("power cut")

    limited_consumer = replace(
        consumer(recorder), source=replace(topic.source, cut_to=2)
    )
    with pytest.raises(BatchFailedError):
        replace(limited_consumer, after_batch=crash_in_second_part).catch_up()
    assert consumer(recorder).catch_up() == 5
    values = [[value for _, value in batch] for batch in recorder.batches]
    assert values == [[0, 1], [2, 3], [2, 3], [4, 5], [6]]


def test_named_run_logs_settings_and_failure(topic, consumer, bucketed_table, caplog):
    strict_writer = MergeWriter(
        bucketed_table([("a", 0)]), MergeSpec(KEYS), reduction=None
    )
    events = []
    topic.send(("a", 1), ("a", 2))
    with caplog.at_level(logging.INFO, "rowtide"):
        run = replace(
            consumer(strict_writer), name="nightly", journal=events.append
        ).start("1 second")
        with pytest.raises(
            BatchFailedError, match=r"batch 0 failed after \d+\.\d\d s: 2 source"
        ):
            run.wait()
    start_event, failure_event = events
    assert run.query.name == start_event.job_name == "nightly"
    assert f"Starting nightly with {start_event.settings}" in caplog.messages
    assert json.loads(start_event.settings).items() >= {
        ("topic", "pairs"),
        ("trigger", "1 second"),
    }
    assert (failure_event.event, failure_event.record_count) == ("failure", 2)


def test_replayed_batch_adds_no_scd2_version(topic, consumer, space):
    table = space.table("pairs", f"{PAIR_DDL}, {SCD2_COLUMNS}", KEYS)
    topic.send(("a", 1), ("a", 1), ("a", None))
    topic.send(("a", None), ("a", 1), None)
    scd2_consumer = consumer(SCD2Writer(table, KEYS, ["v"]))
    crash_after_batch(scd2_consumer, 1)
    scd2_consumer.catch_up()
    versions_df = table.read().select("version_no", "v", "is_current")
    assert_same_rows(versions_df, [(1, 1, False), (2, None, False), (3, 1, True)])


def test_requeue_leaves_only_unrepairable_messages_pending(
    topic, consumer, space, folder
):
    table = space.table(
        "pairs", StructType([*PAIR_DECODER.schema, *LINEAGE_FIELDS]), KEYS
    )
    upsert = RepairableUpsert(table, KEYS, PAIR_DECODER, folder / "quarantine")
    topic.send(
        ("a", "1"), ("a", 2), ("b", 3), ("b", 4.0), ("c", "x"), (None, "5"), None
    )
    consumer(upsert.writer()).catch_up()
    assert [upsert.requeue().affected for _ in range(2)] == [1, 0]
    assert_same_rows(
        table.read().select("k", "v", "requeued"), [("a", 2, False), ("b", 4, True)]
    )
    assert_same_rows(upsert.pending().select("msg_offset"), [(4,), (5,), (6,)])


def test_restart_does_not_duplicate_quarantined_messages(
    topic, consumer, upsert, side_output
):
    # The malformed payloads are synthetic test data.
    topic.send(("a", 1), b"{cut", ("b", "2"), (None, 3))
    validating_consumer = consumer(with_quarantine(upsert, side_output, KEYS))
    crash_after_batch(validating_consumer, 0)
    validating_consumer.catch_up()
    assert collect_rows(upsert.table.read()) == [("a", 1)]
    assert_same_rows(
        side_output.read("msg_offset bigint, msg_value binary, reason string"),
        [
            (1, b"{cut", "unreadable"),
            (2, b'{"k": "b", "v": "2"}', "mistyped"),
            (3, b'{"k": null, "v": 3}', "no_key"),
        ],
    )


def test_rejected_record_lists_null_fields(topic, consumer, upsert, side_output):
    topic.send(("a", 1), ("a", None), None)
    consumer(
        with_required_fields(upsert, side_output, PAIR_DECODER.required)
    ).catch_up()
    assert collect_rows(upsert.table.read()) == [("a", 1)]
    rejected_df = side_output.read("msg_offset bigint, null_fields array<string>")
    assert sorted(collect_rows(rejected_df)) == [(1, ["v"]), (2, ["k", "v"])]


def test_ambiguous_match_quarantines_entire_batch(bucketed_table, frame, side_output):
    strict_writer = MergeWriter(
        bucketed_table([("a", 1)]), MergeSpec(KEYS), reduction=None
    )
    ambiguous_rows = [("a", 2), ("a", 3), ("b", 4)]
    assert not write_or_quarantine(
        strict_writer, side_output, frame(ambiguous_rows), BatchId("stream", 0)
    )
    assert write_or_quarantine(
        strict_writer, side_output, frame([("a", 5)]), BatchId("stream", 1)
    )
    assert collect_rows(strict_writer.table.read()) == [("a", 5)]
    assert_same_rows(side_output.read(PAIR_DDL), ambiguous_rows)


def test_partially_written_side_output_is_overwritten(frame, side_output, tmp_path):
    batch_id = BatchId("stream", 0)
    side_output.write(frame([("a", 1)]), batch_id)
    (tmp_path / "side" / str(batch_id) / "_SUCCESS").unlink()
    side_output.write(frame([("a", 1), ("b", 2)]), batch_id)
    assert_same_rows(side_output.read(PAIR_DDL), [("a", 1), ("b", 2)])


def test_each_batch_commits_offsets_once(topic, consumer, upsert, side_output):
    topic.send(("a", 1), None)
    topic.send(("b", 2))
    committing_consumer = consumer(OffsetCommitWriter(upsert, side_output, "readers"))
    crash_after_batch(committing_consumer, 0)
    committing_consumer.catch_up()
    commits_df = side_output.read("consumer_group string, next_offset bigint")
    assert_same_rows(commits_df, [("readers", 2), ("readers", 3)])


def test_latest_record_state_is_recovered_after_crash(topic, folder, side_output):
    latest_records = LatestRecordSource(side_output, PAIR_DECODER, KEYS, version="v")
    stateful_consumer = latest_records.consumer(topic.source, folder / "my checkpoint")
    topic.send(("a", 5), ("b", None), (None, 9))
    topic.send(("a", 4), ("b", -1), ("c", None))
    crash_after_batch(stateful_consumer, 0)
    assert_same_rows(latest_records.read().select("k", "v"), [("a", 5), ("b", None)])
    stateful_consumer.catch_up()
    assert_same_rows(
        latest_records.read().select("k", "v"), [("a", 5), ("b", -1), ("c", None)]
    )


def test_retries_are_deduplicated_after_crash(spark, space, topic, folder, side_output):
    payloads = [("a", 1), ("a", 1), None, ("a", 2), ("a", 1), None]
    topic.send(*payloads[:3])
    topic.send(*payloads[3:])
    digest_table = space.table("seen", DIGEST_COLUMNS, [DIGEST_COL])
    dedup_consumer = Consumer(
        topic.source,
        MessageDeduplicator(digest_table, side_output),
        folder / "checkpoint",
    )
    crash_after_batch(dedup_consumer, 1)
    dedup_consumer.catch_up()
    expected_df = messages(spark, payloads).filter("msg_offset IN (0, 2, 3, 5)")
    assert_same_rows(side_output.read(ENVELOPE_SCHEMA), expected_df)


def test_aggregates_are_consistent_after_crash_between_table_writes(
    topic, consumer, space, monkeypatch
):
    table = space.table("pairs", PAIR_DDL, KEYS)
    totals_table = space.table("totals", "v int, keys bigint, v_total bigint", ["v"])
    agg_consumer = consumer(
        IncrementalAggregateWriter(
            table, totals_table, KEYS, ["v"], "keys", {"v_total": "v"}
        )
    )
    topic.send(("a", 1), ("b", 2))
    agg_consumer.catch_up()

    def fail_merge(*args):
        raise OSError("power cut")

    topic.send(("a", 2), ("c", None))
    with monkeypatch.context() as patch, pytest.raises(BatchFailedError):
        patch.setattr(table, "merge", fail_merge)
        agg_consumer.catch_up()
    agg_consumer.catch_up()
    assert_same_rows(totals_table.read(), [(2, 2, 4), (None, 1, 0)])
    assert_same_rows(table.read(), [("a", 2), ("b", 2), ("c", None)])
