"""Start, stop, failure and checkpoint recovery scenarios for the streaming upsert."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs.feed import (
    AFTER_FIRST_WEEK_FILTER,
    CONSUMER_GROUP,
    EMPLOYEE_TOPIC,
    FIRST_WEEK_FILTER,
    JOB_NAME,
    JOIN_TEMPLATE_DIR,
    KEY_COLS,
    SCHEMA_DIR,
    JobWorkspace,
    compute_employee_totals,
    read_messages,
)
from rowtide.operators.codec import Decoder
from rowtide.operators.merge import AmbiguousMatchError, MergeSpec
from rowtide.plans.staging import create_small_df
from rowtide.reports.offsets import get_latest_committed_offsets
from rowtide.sources.base import EARLIEST, LATEST
from rowtide.streaming.consumer import BatchFailedError, Consumer
from rowtide.streaming.metrics import BatchMetrics
from rowtide.streaming.writers import MergeWriter


class InjectedFailureError(RuntimeError):
    """Raised deliberately to test failure recovery."""


def stream_upsert_crash_restart(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Inject a crash between the table write and checkpoint commit, restart and return the table.

    The restart replays the uncommitted batch. The table has already recorded that batch, so even
    rows with a null key are not duplicated. Raises unless the batch is replayed as a no-op.
    """
    batch_metrics: list[BatchMetrics] = []

    def fail_first_batch(metrics: BatchMetrics) -> None:
        batch_metrics.append(metrics)
        if len(batch_metrics) == 1:
            raise InjectedFailureError(
                "the batch is in the table, but not yet in the checkpoint"
            )

    with JobWorkspace(spark, data_dir, "crash_restart", batch_limit) as workspace:
        job = workspace.upsert_job(workspace.topic(), workspace.empty_table())
        consumer = replace(job.consumer(), after_batch=fail_first_batch)
        _run_until_failure(consumer, InjectedFailureError)
        consumer.catch_up()
        attempts = [(metrics.label, metrics.part) for metrics in batch_metrics]
        if batch_metrics and (
            attempts.count(attempts[0]) != 2 or batch_metrics[1].counts.affected
        ):
            raise RuntimeError("the restart did not pass over the unfinished batch")
        return job.table.read()


def stream_upsert_stop_resume(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Run the upsert three times on one checkpoint; return messages read and table totals per run.

    The first run reads the first week's messages, the second the rest, and the third none. The
    later runs request the latest offsets, but the checkpoint takes precedence.
    """
    with JobWorkspace(spark, data_dir, "stop_resume", batch_limit) as workspace:
        messages = read_messages(spark, data_dir)
        topic = workspace.empty_topic()
        job = workspace.upsert_job(topic, workspace.employees())

        def run_upsert(run_no: int, start_at: str) -> tuple:
            return (
                run_no,
                replace(job, start_at=start_at).catch_up(),
                *compute_employee_totals(job.table),
            )

        topic.folder.append(messages.filter(FIRST_WEEK_FILTER))
        run_stats = [run_upsert(1, EARLIEST)]
        topic.folder.append(messages.filter(AFTER_FIRST_WEEK_FILTER))
        run_stats += [run_upsert(2, LATEST), run_upsert(3, LATEST)]

    schema = (
        "run_no int, messages_read bigint, table_rows bigint, keyless_rows bigint,"
        " salary_total bigint"
    )
    return create_small_df(spark, run_stats, schema)


def stream_from_latest(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Start a consumer at the latest offsets after the first week, restart it and return the table.

    Messages published before the first start are never applied. Messages that arrive while the
    consumer is stopped are all processed when it resumes.
    """
    with JobWorkspace(spark, data_dir, "from_latest", batch_limit) as workspace:
        messages = read_messages(spark, data_dir)
        topic = workspace.empty_topic()
        job = replace(
            workspace.upsert_job(topic, workspace.empty_table()), start_at=LATEST
        )

        topic.folder.append(messages.filter(FIRST_WEEK_FILTER))
        job.catch_up()
        topic.folder.append(messages.filter(AFTER_FIRST_WEEK_FILTER))
        job.catch_up()
        return job.table.read()


def stream_from_offsets(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Upsert from the consumer group's last committed offsets and return the table."""
    with JobWorkspace(spark, data_dir, "from_offsets", batch_limit) as workspace:
        commits = workspace.input("offset_commits").filter(
            F.col("consumer_group") == CONSUMER_GROUP
        )
        # Collects one row per partition. Clamp to 0, as negative start offsets are sentinel values.
        latest_commits = get_latest_committed_offsets(commits).collect()
        offsets = {row.partition_id: max(row.next_offset, 0) for row in latest_commits}

        job = workspace.upsert_job(workspace.topic(), workspace.employees())
        replace(job, start_at=json.dumps({EMPLOYEE_TOPIC: offsets})).catch_up()
        return job.table.read()


def stream_schema_upgrade(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Add ``job_title`` to the schema, table and template between two runs and return the table."""
    with JobWorkspace(spark, data_dir, "schema_upgrade", batch_limit) as workspace:
        messages = read_messages(spark, data_dir)
        topic = workspace.empty_topic()
        job = workspace.upsert_job(topic, workspace.employees())
        topic.folder.append(messages.filter(FIRST_WEEK_FILTER))
        job.catch_up()

        upgraded_job = replace(
            job,
            schema_file=SCHEMA_DIR / "customers_v2.avsc",
            template=JOIN_TEMPLATE_DIR / "upsert_with_job_title.sql",
        )
        job.table.add_missing_columns(
            Decoder.from_file(spark, upgraded_job.schema_file).schema
        )
        topic.folder.append(messages.filter(AFTER_FIRST_WEEK_FILTER))
        upgraded_job.catch_up()
        return job.table.read()


def stream_merge_fail_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged batches without deduplication until several source rows match one target row.

    Returns the resulting table with the failing batch in ``failed_batch_id``. The job is restarted
    once to mimic a scheduler retry: it skips completed batches and fails on the same batch again.
    """
    with JobWorkspace(spark, data_dir, "fail_stop") as workspace:
        strict_writer = MergeWriter(
            workspace.employees(), MergeSpec(KEY_COLS), reduction=None
        )
        consumer = Consumer(
            workspace.staged_changes(), strict_writer, workspace.checkpoint()
        )
        failed_batch_id = _run_until_failure(consumer, AmbiguousMatchError)
        if failed_batch_id is not None:
            failed_batch_id = _run_until_failure(consumer, AmbiguousMatchError)
        return strict_writer.table.read().withColumn(
            "failed_batch_id", F.lit(failed_batch_id).cast("bigint")
        )


def stream_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict merge of staged batches as a named job, restart it once and return its log.

    Each run logs its settings, every completed batch, and then either its completion or the failed
    batch with the error and elapsed time. This shows operators where a job is stuck.
    """
    log_entries = []
    with JobWorkspace(spark, data_dir, "run_log") as workspace:
        strict_writer = MergeWriter(
            workspace.employees(), MergeSpec(KEY_COLS), reduction=None
        )
        consumer = Consumer(
            workspace.staged_changes(),
            strict_writer,
            workspace.checkpoint(),
            name=JOB_NAME,
        )
        for run_no in (1, 2):
            events = []
            _run_until_failure(
                replace(consumer, journal=events.append), AmbiguousMatchError
            )
            log_entries += [
                (run_no, entry_no, *event) for entry_no, event in enumerate(events, 1)
            ]

    schema = (
        "run_no int, entry_no int, job_name string, event string, batch_id bigint,"
        " record_count bigint, merge_seconds double, error string, settings string"
    )
    return create_small_df(spark, log_entries, schema)


def _run_until_failure(
    consumer: Consumer, expected_error: type[Exception]
) -> int | None:
    """Run the consumer and return the ID of the batch that fails with ``expected_error``.

    Returns ``None`` if the consumer catches up without failing. Other errors propagate.
    """
    try:
        consumer.catch_up()
    except BatchFailedError as exc:
        if not isinstance(exc.__cause__, expected_error):
            raise
        return exc.label
    return None
