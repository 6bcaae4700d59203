"""Jobs that publish table rows as messages and consume them back into tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import timestamp_to_ntz, ntz_to_timestamp
from rowtide.jobs.feed import (
    EMPLOYEE_TOPIC,
    KEY_COL,
    KEY_COLS,
    JobWorkspace,
    load_decoder,
    read_messages,
)
from rowtide.operators.codec import encode
from rowtide.operators.merge import MergeSpec, not_older_condition
from rowtide.operators.per_key import last_per_key
from rowtide.sources.envelope import (
    ENVELOPE_SCHEMA,
    LOG_ORDER_COLUMNS,
    MESSAGE_ID_COLUMNS,
)
from rowtide.sources.folder import MessageFolder
from rowtide.streaming.writers import MergeWriter

log = logging.getLogger(__name__)

# A user's latest event is the one that sorts last by these columns.
EVENT_ORDER = ("ts", "event_id", "event_type", "value", "props")


def publish_employee_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the extract as unkeyed JSON messages and return the published messages.

    Use the ``publish`` command to send any Parquet table to your own brokers or folder.
    """
    with JobWorkspace(spark, data_dir, "publish") as workspace:
        folder = MessageFolder(workspace.root / "topic")
        folder.publish(encode(workspace.input("employee_extract"), EMPLOYEE_TOPIC))

        published_df = (
            load_decoder(spark)
            .only(KEY_COL)
            .decode(folder.read(), ["topic", "msg_key", "msg_value"])
        )
        payload = F.col("msg_value").cast("string").alias("payload")
        return published_df.select(KEY_COL, "topic", "msg_key", payload)


def publish_consume_roundtrip(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Publish the extract and upsert its messages into an empty table, reproducing the extract.

    This is an end-to-end check of table creation, encoding, streaming, decoding and merging.
    """
    with JobWorkspace(spark, data_dir, "publish_consume", batch_limit) as workspace:
        table = workspace.empty_table()
        extract = workspace.input("employee_extract")
        topic = workspace.empty_topic(EMPLOYEE_TOPIC)
        topic.folder.publish(encode(extract, topic.name))
        workspace.upsert_job(topic, table).catch_up()
        log.info("%s holds %d rows", table.name, table.row_count().first().row_count)
        return table.read()


def compact_topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each employee's latest message to a new topic folder and list the copied messages.

    The compacted copy can bootstrap a new table with far fewer messages. Broker-side log compaction
    cannot do this because it relies on the message key, which most producers do not set.
    """
    with JobWorkspace(spark, data_dir, "compaction") as workspace:
        folder = MessageFolder(workspace.root / "compacted")
        keyed_df = (
            load_decoder(spark)
            .only(KEY_COL)
            .decode(read_messages(spark, data_dir), ENVELOPE_SCHEMA.names)
        )
        folder.append(last_per_key(keyed_df, KEY_COLS, LOG_ORDER_COLUMNS))
        payload_bytes = F.octet_length("msg_value").alias("payload_bytes")
        return folder.read().select(*MESSAGE_ID_COLUMNS, "msg_time", payload_bytes)


def stream_replicate_events(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Replicate the events table through a topic, keeping each user's latest event.

    Only the schema file and the merge key differ from the employee jobs.
    """
    with JobWorkspace(spark, data_dir, "replicate", batch_limit) as workspace:
        events = workspace.input("events").withColumn("ts", ntz_to_timestamp("ts"))
        topic = workspace.empty_topic("events")
        topic.folder.publish(encode(events, topic.name))

        table = workspace.empty_table("events", ["user_id"])
        merge_spec = MergeSpec(["user_id"], update_if=not_older_condition(EVENT_ORDER))
        writer = MergeWriter(table, merge_spec, order=EVENT_ORDER, skip_keyless=True)
        workspace.consumer(workspace.subscription(topic), writer, "events").catch_up()
        return table.read().withColumn("ts", timestamp_to_ntz("ts"))
