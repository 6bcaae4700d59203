"""Tests that a stream rescans and decodes only the data it needs."""

import re
from dataclasses import replace

import pytest

from rowtide.jobs.feed import load_decoder, read_messages
from rowtide.operators.merge import MergeSpec
from rowtide.operators.per_key import keyed, keyless
from rowtide.sources.base import EARLIEST
from rowtide.sources.envelope import LOG_ORDER_COLUMNS
from rowtide.sources.folder import FolderSubscription, MessageFolder
from rowtide.streaming.consumer import BatchFailedError, Consumer
from rowtide.streaming.order_guard import drop_superseded
from rowtide.streaming.screening import with_quarantine, with_required_fields
from rowtide.streaming.writers import MergeWriter
from rowtide.tables.batch_folder import BatchFolder
from tests.support.compare import assert_same_rows
from tests.support.odd_feed import write_edge_case_feed
from tests.support.pairs import PAIR_DECODER, RecordingWriter, messages

KEYS = ["k"]


@pytest.fixture
def backlog(spark, folder):
    """Return a factory for consumers that read ``payloads`` in a batch of 10, then up to 100 at a time."""

    def make_consumer(payloads, writer):
        topic = MessageFolder(folder / "topic")
        topic.append(messages(spark, payloads).coalesce(1))
        source = FolderSubscription(topic, "pairs", EARLIEST, cut_to=10, grow_to=100)
        return Consumer(source, writer, folder / "checkpoint", PAIR_DECODER)

    return make_consumer


@pytest.fixture
def per_batch(monkeypatch):
    """Return a helper that collects the result of ``metric_fn`` on each batch's records."""

    def collect_metrics(metric_fn):
        results, original_process = [], Consumer.process

        def process_spy(consumer, part, *args):
            results.append(metric_fn(part.records))
            return original_process(consumer, part, *args)

        monkeypatch.setattr(Consumer, "process", process_spy)
        return results

    return collect_metrics


def count_scanned_rows(df):
    """Return the number of rows Spark scans from files to compute ``df``."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_merge_scans_keyed_and_null_key_records_separately(
    backlog, per_batch, bucketed_table
):
    def get_scan_counts(records_df):
        latest_df = drop_superseded(records_df)
        return records_df.count(), *(
            count_scanned_rows(key_filter(latest_df, KEYS))
            for key_filter in (keyed, keyless)
        )

    scan_counts = per_batch(get_scan_counts)
    payloads = [("a", 0), (None, 1), *[("hot", n) for n in range(36)], (None, 2), None]
    backlog(payloads, MergeWriter(bucketed_table([]), MergeSpec(KEYS))).catch_up()
    assert scan_counts == [(10, 1, 1), (30, 1, 2)]


def test_edge_case_records_survive_crash_during_backlog(backlog, bucketed_table):
    def inject_failure(batch):
        if batch.part == 1:
            raise RuntimeError("a crash made up for the test")

    # The malformed payloads are synthetic. Every record in the first batch is superseded.
    edge_cases = [(None, 1), (None, 1), None, b"", b"{cut", ("", 2), ("a", None)]
    table = bucketed_table([("a", 0), ("a", 0), (None, 0)])
    payloads = [*[("a", n) for n in range(103)], *edge_cases, *edge_cases]
    consumer = backlog(payloads, MergeWriter(table, MergeSpec(KEYS)))
    with pytest.raises(BatchFailedError, match="made up"):
        replace(consumer, after_batch=inject_failure).catch_up()
    assert consumer.catch_up() == len(payloads) - 10
    null_key_rows = [(None, 0), *[(None, 1)] * 4, *[(None, None)] * 6]
    assert_same_rows(table.read(), [("a", None), ("a", None), ("", 2), *null_key_rows])


def test_raw_payload_is_retained_and_scanned_only_for_rejected_messages(
    backlog, per_batch, bucketed_table, folder, monkeypatch
):
    scan_counts = []
    original_write = BatchFolder.write

    def write_spy(sink, df, batch):
        scan_counts.append(count_scanned_rows(df))
        return original_write(sink, df, batch)

    monkeypatch.setattr(BatchFolder, "write", write_spy)
    raw_payload_counts = per_batch(
        lambda df: df.filter("msg_value IS NOT NULL").count()
    )
    table = bucketed_table([("a", 0), ("a", 0), (None, 0)])
    reject_sink = BatchFolder(folder / "side")
    # The malformed payloads are synthetic.
    payloads = [
        None,
        ("", 1),
        *[("a", n) for n in range(20)],
        ("a", None),
        (None, 2),
        b"",
        b"{cut",
    ]
    backlog(
        payloads,
        with_required_fields(
            MergeWriter(table, MergeSpec(KEYS)), reject_sink, ["k", "v"]
        ),
    ).catch_up()

    assert_same_rows(table.read(), [("a", 19), ("a", 19), ("", 1), (None, 0)])
    schema = (
        "topic string, msg_offset long, msg_value binary, null_fields array<string>"
    )
    rejected_df = reject_sink.read(schema)
    assert_same_rows(
        rejected_df.selectExpr(
            "topic", "msg_offset", "msg_value", "array_join(null_fields, ',')"
        ),
        [
            ("pairs", 0, None, "k,v"),
            ("pairs", 22, b'{"k": "a", "v": null}', "v"),
            ("pairs", 23, b'{"k": null, "v": 2}', "k"),
            ("pairs", 24, b"", "k,v"),
            ("pairs", 25, b"{cut", "k,v"),
        ],
    )
    assert (raw_payload_counts, scan_counts) == ([0, 4], [1, 4])


def test_chained_validators_both_receive_raw_payload(backlog, folder):
    quarantine_sink = BatchFolder(folder / "quarantine")
    incomplete_sink = BatchFolder(folder / "incomplete")
    recorder = RecordingWriter()
    writer = with_quarantine(
        with_required_fields(recorder, incomplete_sink, ["k", "v"]),
        quarantine_sink,
        KEYS,
    )
    backlog([("a", "1"), *[("a", 2)] * 10, ("a", None)], writer).catch_up()
    assert recorder.rows == [("a", 2)] * 10
    assert_same_rows(
        quarantine_sink.read("msg_value binary"), [(b'{"k": "a", "v": "1"}',)]
    )
    assert_same_rows(
        incomplete_sink.read("msg_value binary"), [(b'{"k": "a", "v": null}',)]
    )


def test_order_guard_parses_only_key_fields(backlog, bucketed_table, capsys):
    table = bucketed_table([])
    run = backlog(
        [("a", 1), ("a", "x"), None], MergeWriter(table, MergeSpec(KEYS))
    ).start(trigger=None)
    run.wait()
    assert_same_rows(table.read(), [("a", None), (None, None)])
    run.query.explain()
    guard_plan = capsys.readouterr().out.partition("StateStoreSave")[2]
    assert re.search(
        r"from_json\(StructField\(k,\w+,\w+\), StructField\(_unparsed", guard_plan
    )


@pytest.mark.parametrize("topic", ["customers", "profiles"])
def test_key_only_decode_matches_full_decode(spark, tmp_path, topic):
    # The edge-case and malformed payloads are synthetic.
    values = [b"[" * depth + b"]" * depth for depth in (900, 1_000, 1_001, 1_100)]
    values += [
        b"null",
        b'""',
        b"1.50",
        b"1e999",
        b"01",
        b"NaN",
        b"tru",
        b'"\\x"',
        b'"\xff"',
    ]
    values += [
        b'"\\u0022"',
        b'["\\ud800"]',
        b'{"city": [1.0,]}',
        b"9" * 1_500,
        b"9" * 3_000,
    ]
    field_names = [b"emp_id", b"state", b"salary", b"badge", b"address", b"unknown"]
    payloads = [
        b'{"emp_id": "a", "%s": %s}' % (name, value)
        for name in field_names
        for value in values
    ]
    payloads += [
        b'{"emp_id": "a", "age": "", "%s": 1}' % (b"n" * n) for n in (50_000, 50_001)
    ]
    write_edge_case_feed(tmp_path)
    messages_df = read_messages(spark, str(tmp_path), topic).union(
        messages(spark, payloads)
    )

    decoder = load_decoder(spark, topic)
    expected = decoder.decode(messages_df).select(*LOG_ORDER_COLUMNS, "emp_id")
    assert_same_rows(decoder.decode_fields(messages_df, ["emp_id"]), expected)
