"""Configuration and entry point for the streaming upsert job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from rowtide.files import Location, HadoopPath
from rowtide.functions.json_types import JsonEncoding
from rowtide.operators.codec import Decoder
from rowtide.operators.per_key import Reduction
from rowtide.sources.base import DEFAULT_BATCH_LIMIT, LATEST, Broker
from rowtide.sources.envelope import LOG_ORDER_COLUMNS
from rowtide.streaming.commits import OffsetCommitWriter
from rowtide.streaming.consumer import DEFAULT_TRIGGER, Consumer, ConsumerRun
from rowtide.streaming.screening import with_quarantine, with_required_fields
from rowtide.streaming.writers import BY_TEMPLATE, BatchWriter, TemplateWriter
from rowtide.tables.base import Table
from rowtide.tables.batch_folder import BatchFolder


@dataclass(frozen=True, kw_only=True)
class UpsertJob:
    """Upserts JSON messages from a topic into ``table``.

    :param schema_file: the Avro record schema of the messages, read once per run.
    :param template: the SQL template that applies a batch to the table, reloaded for every batch.
    :param start_at: 'earliest', 'latest' or JSON offsets; applies only to a new checkpoint.
    :param batch_limit: the maximum number of messages per batch. ``None`` defers to the broker.
    :param trigger: the polling interval for new messages. With ``None``, a run stops after
        processing the messages that were available at startup.
    :param keys: the merge keys used by the template, if the table does not define them.
    :param reduction: how to reduce a batch to one record per key before the template runs.
        By default, a merge receives the latest record per key and other statements receive all.
    :param order_by: fields that order the records of a key, taking precedence over log order.
    :param quarantine: a directory for messages that are malformed, mistyped or missing a key.
    :param incomplete: a directory for messages with a null in a required schema field.
    :param commits: a directory for reporting the consumer group's offsets after each batch.
    :param name: the query name shown in Spark and in the logs.
    """

    broker: Broker
    topic: str
    schema_file: Location
    template: Location
    table: Table
    checkpoint: Location
    start_at: str = LATEST
    consumer_group: str | None = None
    batch_limit: int | None = DEFAULT_BATCH_LIMIT
    trigger: str | None = DEFAULT_TRIGGER
    keys: Sequence[str] = ()
    reduction: Reduction | Literal["by template"] | None = BY_TEMPLATE
    order_by: Sequence[str] = ()
    spelling: JsonEncoding = JsonEncoding()
    quarantine: Location | None = None
    incomplete: Location | None = None
    commits: Location | None = None
    name: str | None = None

    def __post_init__(self) -> None:
        if self.batch_limit is not None and self.batch_limit < 1:
            raise ValueError(
                f"the batch limit must be positive, not {self.batch_limit}"
            )
        if self.commits and not self.consumer_group:
            raise ValueError("positions can only be reported for a consumer group")

    def consumer(self) -> Consumer:
        spark = self.table.spark
        decoder = Decoder.from_file(spark, self.schema_file, self.spelling)
        return Consumer(
            self.broker.subscribe(
                self.topic, self.start_at, self.batch_limit, self.consumer_group
            ),
            self._writer(decoder),
            HadoopPath(spark, self.checkpoint),
            decoder,
            name=self.name,
        )

    def start(self) -> ConsumerRun:
        """Start the job in the background."""
        return self.consumer().start(self.trigger)

    def catch_up(self) -> int:
        """Process all available messages, ignoring the trigger, and return the number read."""
        return self.consumer().catch_up()

    def _writer(self, decoder: Decoder) -> BatchWriter:
        def make_folder(location: Location) -> BatchFolder:
            return BatchFolder(HadoopPath(self.table.spark, location))

        keys = self.keys or self.table.keys
        order_cols = (*self.order_by, *LOG_ORDER_COLUMNS)
        writer: BatchWriter = TemplateWriter(
            self.table, self.template, keys, reduction=self.reduction, order=order_cols
        )
        if self.incomplete:
            writer = with_required_fields(
                writer, make_folder(self.incomplete), decoder.required
            )
        if self.quarantine:
            writer = with_quarantine(writer, make_folder(self.quarantine), keys)
        if self.commits:
            writer = OffsetCommitWriter(
                writer, make_folder(self.commits), self.consumer_group
            )
        return writer
