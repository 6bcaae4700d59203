"""Stateful streaming jobs and running aggregations.

A streaming aggregation keeps only per-group state, never a batch of messages. It reads whole files,
with the number per trigger derived from the batch limit. Without a limit it reads a fraction of the
log per trigger, because every trigger runs one task per state partition regardless of input size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs.feed import (
    KEY_COL,
    KEY_COLS,
    JobWorkspace,
    load_decoder,
    read_messages,
)
from rowtide.operators.merge import MergeSpec
from rowtide.operators.per_key import already_unique
from rowtide.reports.estimates import keys_per_day
from rowtide.reports.offsets import minute_load
from rowtide.sources.envelope import ENVELOPE_SCHEMA, MESSAGE_ID_COLUMNS
from rowtide.sources.folder import FolderSubscription
from rowtide.streaming.consumer import Consumer
from rowtide.streaming.stateful import (
    DIGEST_COL,
    DIGEST_COLUMNS,
    AggregatedSource,
    LatestRecordSource,
    MessageDeduplicator,
)
from rowtide.streaming.totals import IncrementalAggregateWriter
from rowtide.streaming.writers import MergeWriter
from rowtide.tables.batch_folder import BatchFolder

NUM_LOG_SPLITS = 3


def stream_latest_state(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Return each employee's latest record by ``ts``, using streaming state instead of a table.

    The state is checkpointed and survives restarts. Ties are broken by log order, and each record
    includes the log position of its message.
    """
    with JobWorkspace(spark, data_dir, "latest_state", batch_limit) as workspace:
        updates = BatchFolder(workspace.root / "updates")
        latest_source = LatestRecordSource(
            updates, load_decoder(spark), KEY_COLS, version="ts"
        )
        latest_source.consumer(
            _build_whole_file_subscription(workspace), workspace.checkpoint()
        ).catch_up()
        return latest_source.read().drop("msg_time")


def stream_drop_retries(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Copy the topic, deduplicating producer retries, and return the retained messages.

    A retry has a key and payload that are byte-identical to an earlier message. It can arrive days
    later and would otherwise overwrite the intervening updates. Tombstones are always retained.
    """
    with JobWorkspace(spark, data_dir, "drop_retries", batch_limit) as workspace:
        output = BatchFolder(workspace.root / "kept")
        writer = MessageDeduplicator(
            workspace.table("seen", DIGEST_COLUMNS, [DIGEST_COL]), output
        )
        Consumer(workspace.in_log_order(), writer, workspace.checkpoint()).catch_up()
        payload_bytes = F.octet_length("msg_value").alias("payload_bytes")
        return output.read(ENVELOPE_SCHEMA).select(
            *MESSAGE_ID_COLUMNS, "msg_time", payload_bytes
        )


def stream_department_totals(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Incrementally maintain headcount and pay per department and state as employees are upserted.

    Each batch applies the difference between its records and the rows they replace, so the totals
    are never fully recomputed. Groups that become empty are removed.
    """
    with JobWorkspace(spark, data_dir, "department_totals", batch_limit) as workspace:
        group_cols = ["department", "state"]
        decoder = load_decoder(spark).only(KEY_COL, *group_cols, "salary", "bonus")
        totals_schema = (
            "department string, state string, headcount bigint, salary_total bigint,"
            " bonus_total bigint"
        )
        writer = IncrementalAggregateWriter(
            table=workspace.table("current_pay", decoder.schema, KEY_COLS),
            totals=workspace.table("department_totals", totals_schema, group_cols),
            keys=KEY_COLS,
            groups=group_cols,
            count_column="headcount",
            sum_columns={"salary_total": "salary", "bonus_total": "bonus"},
        )
        Consumer(
            workspace.subscription(workspace.topic()),
            writer,
            workspace.checkpoint(),
            decoder,
        ).catch_up()
        return writer.totals.read()


def stream_minute_load(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Count the topic's messages and bytes per minute, flagging minutes above the default batch limit.

    With the default trigger and limit, the consumer falls behind in every flagged minute.
    """
    with JobWorkspace(spark, data_dir, "minute_load", batch_limit) as workspace:
        return _run_streaming_aggregation(workspace, minute_load, group="minute_start")


def approx_keys_per_day(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Return daily message counts and approximate distinct employee counts, for sizing merges."""
    decoder = load_decoder(spark).only(KEY_COL)
    with JobWorkspace(spark, data_dir, "keys_per_day", batch_limit) as workspace:
        return _run_streaming_aggregation(
            workspace,
            lambda messages: keys_per_day(decoder.decode(messages), KEY_COL),
            group="msg_day",
        )


def _run_streaming_aggregation(
    workspace: JobWorkspace, aggregate: Callable[[DataFrame], DataFrame], group: str
) -> DataFrame:
    """Aggregate the employee topic as a stream, upserting each batch's groups into a table."""
    schema = aggregate(read_messages(workspace.spark, workspace.data_dir)).schema
    table = workspace.table("totals", schema, [group])
    writer = MergeWriter(
        table, MergeSpec([group]), reduction=already_unique, skip_keyless=True
    )
    source = AggregatedSource(_build_whole_file_subscription(workspace), aggregate)
    Consumer(source, writer, workspace.checkpoint()).catch_up()
    return table.read()


def _build_whole_file_subscription(workspace: JobWorkspace) -> FolderSubscription:
    """Subscribe to the employee topic in whole-file batches, for streaming aggregations."""
    topic = workspace.topic()
    if workspace.batch_limit is None:
        topic = replace(topic, folder=topic.folder.fetched_in(NUM_LOG_SPLITS))
    return workspace.subscription(topic)
