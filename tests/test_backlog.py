"""Tests that, without a batch limit, a backlog is processed in few batches with the same results."""

import logging
from dataclasses import replace

import pytest

from rowtide.jobs import discover_jobs
from rowtide.jobs.feed import JobWorkspace
from rowtide.sources import base
from rowtide.sources.folder import MessageFolder
from rowtide.streaming.consumer import BatchFailedError, Consumer
from tests.support.feed_model import FeedModel
from tests.support.odd_feed import write_edge_case_feed
from tests.support.pairs import PAIR_DECODER, RecordingWriter, messages

# Low enough that even the smallest topic (20 messages) counts as a backlog.
INITIAL_BATCH_LIMIT = 9
PAIRS = [("k", number) for number in range(30)]
AGGREGATIONS = [
    "stream_minute_load",
    "approx_keys_per_day",
    "stream_latest_state",
]


@pytest.fixture
def small_batches(monkeypatch):
    monkeypatch.setattr(base, "DEFAULT_BATCH_LIMIT", 2)
    monkeypatch.setattr(base, "BATCH_GROWTH", 3)
    monkeypatch.setattr(base, "BATCH_CEILING", 10)


@pytest.fixture
def topic(spark, folder):
    topic = MessageFolder(folder / "employee_messages.parquet")
    topic.append(messages(spark, PAIRS).coalesce(1))
    return topic


@pytest.fixture(scope="module")
def model(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_feed(data_dir)
    return FeedModel(str(data_dir))


def test_batches_grow_to_max_size_and_keep_boundaries_after_crash(
    topic, folder, small_batches
):
    def crash(batch):
        if batch.part == 1:
            raise RuntimeError("a crash made up for the test")

    source = topic.subscribe("pairs", base.EARLIEST, batch_limit=None)
    recorder = RecordingWriter()
    consumer = Consumer(source, recorder, folder / "checkpoint", PAIR_DECODER)
    with pytest.raises(BatchFailedError):
        replace(consumer, after_batch=crash).catch_up()
    consumer.catch_up()
    expected = [
        PAIRS[:2],
        PAIRS[2:8],
        PAIRS[2:8],
        PAIRS[8:18],
        PAIRS[18:28],
        PAIRS[28:],
    ]
    assert list(map(sorted, recorder.batches)) == expected


@pytest.mark.parametrize(
    ("limit", "sizes"), [(None, [2, 6, 10, 10, 2]), (12, [12, 12, 6])]
)
def test_sorted_batches_grow_unless_limited(
    spark, topic, folder, small_batches, limit, sizes
):
    with JobWorkspace(spark, str(folder), "test", limit) as workspace:
        assert [
            batch_df.count() for _, batch_df in workspace.in_log_order().batches()
        ] == sizes


@pytest.mark.parametrize("job", AGGREGATIONS)
def test_aggregation_reads_many_files_in_few_batches(
    spark, folder, monkeypatch, caplog, job
):
    monkeypatch.setattr("rowtide.sources.folder.FETCH_BYTES_PER_MESSAGE", 1)
    caplog.set_level(logging.INFO, "rowtide")
    payloads = [b'{"emp_id": "%d"}' % number + b" " * 10_000 for number in range(12)]
    writer = messages(spark, payloads).write.options(maxRecordsPerFile=1)
    writer.parquet(str(folder / "employee_messages.parquet"), compression="none")
    rows = discover_jobs()[job](spark, str(folder)).collect()
    assert sum(row.asDict().get("messages", 1) for row in rows) == len(payloads)
    assert caplog.text.count("rows affected") in (3, 4)
