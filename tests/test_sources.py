"""Tests for message delivery and batching in each source type."""

import json
import time

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rowtide.jobs.connected import live_broker_upsert
from rowtide.jobs.feed import JobWorkspace, read_messages
from rowtide.operators.codec import encode
from rowtide.sources.base import EARLIEST, compute_tasks_per_batch
from rowtide.sources.envelope import MESSAGE_ID_COLUMNS
from rowtide.sources.feed import BatchFeed
from rowtide.sources.folder import MessageFolder
from rowtide.sources.kafka import KafkaBroker
from rowtide.streaming.consumer import Consumer
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.feed_model import FeedModel
from tests.support.pairs import PAIR_DECODER, RecordingWriter, messages


@pytest.fixture
def topics(folder):
    return MessageFolder(folder / "topics")


@pytest.fixture
def consume(folder):
    def consume_available(source, decoder=PAIR_DECODER):
        recorder = RecordingWriter()
        Consumer(source, recorder, folder / "checkpoint", decoder).catch_up()
        return recorder

    return consume_available


@pytest.fixture
def connector(folder, monkeypatch):
    """Return a helper that mocks the Kafka connector with a Parquet source and records its options."""

    def mock_connector(messages_df):
        columns = [
            "key",
            "value",
            "topic",
            "partition",
            "offset",
            "timestamp",
            "timestampType",
        ]
        kafka_df = messages_df.toDF(*columns).withColumn(
            "partition", F.col("partition").cast("int")
        )
        kafka_df.write.parquet(str(folder / "kafka"))
        calls = []

        def fake_load(reader, **options):
            calls.append(options)
            return reader.schema(kafka_df.schema).parquet(str(folder / "kafka"))

        monkeypatch.setattr(DataStreamReader, "load", fake_load)
        return calls

    return mock_connector


@pytest.mark.parametrize(
    ("files", "limit", "sizes"),
    [(1, 30, [30, 30, 10]), (3, 30, [30, 30, 10]), (1, 70, [70])],
)
def test_batches_fill_up_to_batch_limit(spark, topics, consume, files, limit, sizes):
    pairs = [("a", n) for n in range(70)]
    other_topic_df = messages(spark, pairs, topic="other")
    topics.append(messages(spark, pairs).union(other_topic_df).repartition(files))
    recorder = consume(topics.subscribe("pairs", EARLIEST, batch_limit=limit))
    assert list(map(len, recorder.batches)) == sizes
    assert sorted(recorder.rows) == pairs


def test_fetch_bytes_limits_bytes_per_trigger(spark, folder, consume):
    archive = MessageFolder(folder / "archive", fetch_bytes=1)
    messages(spark, [("a", n) for n in range(30)]).repartition(3).write.parquet(
        str(archive.path)
    )
    assert len(consume(archive.subscribe("pairs", EARLIEST)).batches) == 3


def test_only_subscribed_topics_are_read(topics, consume, frame):
    for topic in ["one", "One", "two"]:
        topics.publish(encode(frame([(topic, 1)]), topic))
    assert_same_rows(
        consume(topics.subscribe("one, two", EARLIEST)).rows, [("one", 1), ("two", 1)]
    )
    assert topics.read().select(*MESSAGE_ID_COLUMNS).distinct().count() == 3


def test_restart_keeps_original_starting_offsets(spark, topics, consume):
    topics.append(messages(spark, [("before", 1)]))
    assert consume(topics.subscribe("pairs")).rows == []
    topics.append(messages(spark, [("while down", 2)], first_offset=1))
    assert consume(topics.subscribe("pairs", EARLIEST)).rows == [("while down", 2)]


def test_starting_from_latest_runs_no_batches_for_old_messages(topics, consume, frame):
    topics.publish(
        encode(frame([("old", n) for n in range(190)]).repartition(19), "pairs")
    )
    source = topics.subscribe("pairs", batch_limit=10)
    assert consume(source).rows == []
    topics.publish(encode(frame([("new", n) for n in range(30)]).coalesce(1), "pairs"))
    assert consume(source).rows == [("new", n) for n in range(30)]
    assert len(topics.path.sibling("checkpoint/commits").names()) == 1


def test_accepts_arbitrary_starting_offsets_per_partition(spark, topics, consume):
    offset_by_case = {
        "within": 11,
        "lost": 3,
        "beyond": 99,
        "end": -1,
        "beginning": -2,
        "unnamed": None,
    }
    for partition, name in enumerate(offset_by_case):
        topics.append(
            messages(spark, [(name, 10), (name, 11)], 10, partition=partition)
        )
    offsets = {
        partition: offset
        for partition, offset in enumerate(offset_by_case.values())
        if offset is not None
    }
    source = topics.subscribe("pairs", json.dumps({"pairs": offsets}))

    full_partition_rows = [
        (name, n) for name in ["lost", "beginning", "unnamed"] for n in [10, 11]
    ]
    assert_same_rows(consume(source).rows, [("within", 11), *full_partition_rows])
    topics.append(messages(spark, [("end", 12)], 12, partition=3))
    assert consume(source).rows == [("end", 12)]


@pytest.mark.parametrize("start", ["first", "[1]", '{"pairs": {"0": "x"}}'])
def test_invalid_starting_offsets_are_not_checkpointed(topics, consume, start):
    with pytest.raises(ValueError, match="the start must be"):
        consume(topics.subscribe("pairs", start))
    assert consume(topics.subscribe("pairs")).rows == []


def test_batch_feed_preserves_batch_boundaries(folder, consume, frame):
    df = frame([("a", 10), ("b", -1), ("c", 2), ("d", 10)])
    feed = BatchFeed(folder / "feed", df.schema)
    feed.add(df, F.col("v"))
    expected = [[("b", -1)], [("c", 2)], [("a", 10), ("d", 10)]]
    assert [sorted(batch) for batch in consume(feed, decoder=None).batches] == expected
    assert [sorted(collect_rows(batch)) for _, batch in feed.batches()] == expected

    feed.add(frame([("e", 11)]), F.col("v"))
    assert consume(feed, decoder=None).rows == [("e", 11)]


def test_archive_folder_picks_up_appended_files(spark, folder, consume):
    archive = MessageFolder(folder / "archive")
    for pair in [("a", 1), ("b", 2)]:
        messages(spark, [pair]).write.mode("append").parquet(str(archive.path))
        assert consume(archive.subscribe("pairs", EARLIEST)).rows == [pair]


def test_kafka_subscription_sets_connector_options(spark, consume, connector):
    calls = connector(messages(spark, [("a", 1)]))
    kafka = KafkaBroker(spark, "one:9092,two:9092", {"security.protocol": "SSL"})
    assert consume(kafka.subscribe("pairs", consumer_group="readers")).rows == [
        ("a", 1)
    ]
    assert calls == [
        {
            "format": "kafka",
            "subscribe": "pairs",
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": "10000",
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(
                10_000 // compute_tasks_per_batch(spark, 10_000)
            ),
            "kafka.bootstrap.servers": "one:9092,two:9092",
            "kafka.group.id": "readers",
            "kafka.session.timeout.ms": "60000",
            "kafka.request.timeout.ms": "70000",
            "kafka.heartbeat.interval.ms": "20000",
            "kafka.security.protocol": "SSL",
        }
    ]


def test_live_upsert_consumes_kafka_and_resumes_from_checkpoint(
    spark, sample_dir, connector
):
    calls = connector(read_messages(spark, sample_dir))
    rows_read = []
    with JobWorkspace(spark, sample_dir, "live") as workspace:
        table = workspace.employees()
        for _ in range(2):
            with live_broker_upsert("one:9092", table, workspace.checkpoint()) as run:
                while (
                    run.query.isActive and "Waiting" not in run.query.status["message"]
                ):
                    time.sleep(0.1)
            rows_read.append(run.rows_read)
    model = FeedModel(sample_dir)
    assert rows_read == [len(model.messages), 0]
    assert_same_rows(table.read(), model.stream_upsert_employees())
    assert (calls[0]["subscribe"], calls[0]["kafka.group.id"]) == (
        "customers",
        "spark-consumer",
    )


def test_kafka_publish_uses_connector_schema(spark, frame, monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **kwargs: calls.append((writer._df, kwargs)),
    )
    KafkaBroker(spark, "one:9092").publish(encode(frame([("a", 1)]), "pairs"))
    ((published_df, options),) = calls
    assert options == {
        "format": "kafka",
        "mode": "append",
        "kafka.bootstrap.servers": "one:9092",
    }
    assert published_df.first().asDict() == {
        "key": None,
        "value": b'{"k":"a","v":1}',
        "topic": "pairs",
    }
