"""Kafka broker and source. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.files import HadoopPath
from rowtide.sources.base import (
    DEFAULT_BATCH_LIMIT,
    LATEST,
    Broker,
    Source,
    compute_tasks_per_batch,
)
from rowtide.sources.envelope import ENVELOPE_SCHEMA

# Maps each envelope column to the Kafka connector's column name.
CONNECTOR_COLUMNS = {
    "msg_key": "key",
    "msg_value": "value",
    "topic": "topic",
    "partition_id": "partition",
    "msg_offset": "offset",
    "msg_time": "timestamp",
    "time_type": "timestampType",
}

# Default Kafka client timeouts, in milliseconds.
CLIENT_TIMEOUTS = {
    "session.timeout.ms": "60000",
    "request.timeout.ms": "70000",
    "heartbeat.interval.ms": "20000",
}


@dataclass(frozen=True)
class KafkaBroker(Broker):
    """A Kafka cluster.

    :param servers: comma-separated ``host:port`` pairs.
    :param client: additional Kafka client settings, such as ``security.protocol``.
    """

    spark: SparkSession
    servers: str
    client: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        output_cols = ("msg_key", "msg_value", "topic")
        kafka_df = messages.select(
            *[F.col(name).alias(CONNECTOR_COLUMNS[name]) for name in output_cols]
        )
        kafka_df.write.save(format="kafka", mode="append", **self._client_options({}))

    def subscribe(
        self,
        topic: str,
        start: str = LATEST,
        batch_limit: int | None = DEFAULT_BATCH_LIMIT,
        consumer_group: str | None = None,
    ) -> KafkaSubscription:
        # The connector's limit is fixed for the lifetime of a query, so batches cannot grow.
        batch_limit = DEFAULT_BATCH_LIMIT if batch_limit is None else batch_limit
        group_config = {"group.id": consumer_group} if consumer_group else {}
        options = {
            "subscribe": topic,
            "startingOffsets": start,
            "maxOffsetsPerTrigger": str(batch_limit),
            "failOnDataLoss": "false",
            # Without this, a single task would read and decode a hot partition's share of a batch.
            "maxRecordsPerPartition": str(
                batch_limit // compute_tasks_per_batch(self.spark, batch_limit)
            ),
            **self._client_options(CLIENT_TIMEOUTS | group_config),
        }
        return KafkaSubscription(self.spark, options)

    def _client_options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        client_config = {"bootstrap.servers": self.servers, **defaults, **self.client}
        return {f"kafka.{name}": value for name, value in client_config.items()}


@dataclass(frozen=True)
class KafkaSubscription(Source):
    spark: SparkSession
    options: Mapping[str, str]

    def describe(self) -> dict[str, str | None]:
        return {
            "source": self.options["kafka.bootstrap.servers"],
            "topic": self.options["subscribe"],
            "consumer_group": self.options.get("kafka.group.id"),
        }

    def stream(self, checkpoint: HadoopPath) -> DataFrame:
        kafka_df = self.spark.readStream.load(format="kafka", **self.options)
        return kafka_df.select(
            *[
                F.col(CONNECTOR_COLUMNS[f.name]).cast(f.dataType).alias(f.name)
                for f in ENVELOPE_SCHEMA
            ]
        )
