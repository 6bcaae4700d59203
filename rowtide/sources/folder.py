"""Topics stored as Parquet files and streamed in place with Spark's file source."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.files import HadoopPath
from rowtide.functions.columns import conform_to_schema
from rowtide.plans.staging import create_small_df
from rowtide.sources.base import (
    DEFAULT_BATCH_LIMIT,
    EARLIEST,
    LATEST,
    MAX_MESSAGES_PER_TASK,
    FILE_POSITION_COL,
    BatchSize,
    Broker,
    Source,
)
from rowtide.sources.envelope import ALL_TOPICS, ENVELOPE_SCHEMA, in_topics

END_OFFSET = -1
LOG_APPEND_TIME = 1

# By default, the bytes read per trigger are this value times the batch limit.
FETCH_BYTES_PER_MESSAGE = 512

# Bytes read per trigger when batches can grow. Also the upper bound in bulk mode.
BACKLOG_FETCH_BYTES = 512 * 2**20

_DELIVERY_PREFIX = "delivery-"

# `monotonically_increasing_id` stores the row index within a task in this many low bits.
_ROW_INDEX_BITS = 33


@dataclass(frozen=True)
class MessageFolder(Broker):
    """A Parquet file or folder of messages, such as the retained log of a topic.

    Files are read in place without sorting, so messages arrive in file order, which may differ
    from log order. Concurrent writers are not supported.

    :param fetch_bytes: maximum bytes read per trigger, although at least one whole file is always
        read. The consumer splits that data into batches within its limit.
    """

    path: HadoopPath
    fetch_bytes: int | None = None

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have a partition, offset and timestamp."""
        delivery_path = self.path / f"{_DELIVERY_PREFIX}{self.next_delivery():012d}"
        writer = conform_to_schema(messages, ENVELOPE_SCHEMA).write
        writer.option("maxRecordsPerFile", MAX_MESSAGES_PER_TASK).parquet(
            str(delivery_path)
        )

    def publish(self, messages: DataFrame) -> None:
        """Write one topic partition per Spark task, at offsets above those of earlier calls."""
        row_index = F.monotonically_increasing_id() % 2**_ROW_INDEX_BITS
        position_cols = {
            "partition_id": F.spark_partition_id(),
            "msg_offset": row_index + (self.next_delivery() << _ROW_INDEX_BITS),
            "msg_time": F.current_timestamp(),
            "time_type": F.lit(LOG_APPEND_TIME),
        }
        self.append(messages.withColumns(position_cols))

    def subscribe(
        self,
        topic: str,
        start: str = LATEST,
        batch_limit: int | None = DEFAULT_BATCH_LIMIT,
        consumer_group: str | None = None,
    ) -> FolderSubscription:
        """Subscribe to topics in this folder. ``consumer_group`` is ignored.

        Partitions omitted from JSON start offsets are read in full. With 'latest', only messages
        added later by :meth:`append` or :meth:`publish` are delivered. Without a ``batch_limit``,
        batches grow while there is a backlog; see :class:`BatchSize`.
        """
        limit, ceiling = BatchSize.of(batch_limit)
        return FolderSubscription(
            self, topic, start, limit, ceiling if ceiling > limit else None
        )

    def fetched_in(self, num_triggers: int) -> MessageFolder:
        """Return a copy that reads ``1 / num_triggers`` of the folder per trigger, within bounds."""
        min_bytes = FETCH_BYTES_PER_MESSAGE * DEFAULT_BATCH_LIMIT
        bytes_per_trigger = min(
            max(min_bytes, self.path.size() // num_triggers), BACKLOG_FETCH_BYTES
        )
        return replace(self, fetch_bytes=bytes_per_trigger)

    def read(self, topic: str = ALL_TOPICS) -> DataFrame:
        """Read all messages currently in the folder for the comma-separated topics."""
        reader = self.path.spark.read.schema(ENVELOPE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(str(self.path)).filter(in_topics(topic))

    def next_delivery(self) -> int:
        names = [
            name for name in self.path.names() if name.startswith(_DELIVERY_PREFIX)
        ]
        return int(names[-1].removeprefix(_DELIVERY_PREFIX)) + 1 if names else 0


@dataclass(frozen=True)
class FolderSubscription(Source):
    folder: MessageFolder
    topic: str
    start: str
    cut_to: int
    grow_to: int | None = None

    def describe(self) -> dict[str, str | None]:
        return {"source": str(self.folder.path), "topic": self.topic}

    def in_bulk(self) -> FolderSubscription:
        """Let a trigger read half of the folder's current size, unless ``fetch_bytes`` is set."""
        bulk_bytes = min(self.folder.path.size() // 2, BACKLOG_FETCH_BYTES)
        fetch_bytes = self.folder.fetch_bytes or max(bulk_bytes, self._usual_bytes())
        return replace(self, folder=replace(self.folder, fetch_bytes=fetch_bytes))

    def stream(self, checkpoint: HadoopPath) -> DataFrame:
        spark, path = checkpoint.spark, self.folder.path
        start, first_new_delivery = self._recorded_start(checkpoint)
        # Use a glob so the path can be a single file or a folder that does not exist yet.
        path_glob = path.sibling(f"{{{path.name}}}")
        fetch_bytes = self.folder.fetch_bytes or self._usual_bytes()
        file_sort_key = (
            "format_string('%019d %s', unix_micros(file_modification_time), file_path)"
        )
        messages = (
            spark.readStream.schema(ENVELOPE_SCHEMA)
            # A log can span years, so raise `maxFileAge` to avoid skipping old files.
            .options(
                maxBytesPerTrigger=fetch_bytes,
                maxFileAge="36500d",
                recursiveFileLookup=True,
            )
            .parquet(
                str(
                    path / _build_delivery_glob(first_new_delivery)
                    if start == LATEST
                    else path_glob
                )
            )
            .filter(in_topics(self.topic))
            .select("*", "_metadata.*")
            .selectExpr(
                *ENVELOPE_SCHEMA.names,
                f"struct({file_sort_key} AS file, row_index) AS {FILE_POSITION_COL}",
            )
        )
        if start in (EARLIEST, LATEST):
            return messages
        # One row per partition listed in the start offsets.
        start_offsets = create_small_df(
            spark, start, "topic string, partition_id bigint, first bigint"
        )
        return (
            messages.join(F.broadcast(start_offsets), ["topic", "partition_id"], "left")
            .filter("first IS NULL OR msg_offset >= first")
            .select(*messages.columns)
        )

    def _usual_bytes(self) -> int:
        return (
            BACKLOG_FETCH_BYTES
            if self.grow_to
            else FETCH_BYTES_PER_MESSAGE * self.cut_to
        )

    def _recorded_start(self, checkpoint: HadoopPath) -> tuple[str | list, int]:
        """Return the start position and next delivery number saved on the checkpoint's first use."""
        start_file = checkpoint / "start_position.json"
        if not start_file.exists():
            start = (
                self.start
                if self.start in (EARLIEST, LATEST)
                else self._first_offsets()
            )
            start_file.create_text(
                json.dumps({"start": start, "end": self.folder.next_delivery()})
            )
        saved_state = json.loads(start_file.read_text())
        return saved_state["start"], saved_state["end"]

    def _first_offsets(self) -> list[tuple[str, int, int]]:
        offsets, end_offsets = _parse_offsets(self.start), {}
        if END_OFFSET in offsets.values() and self.folder.path.exists():
            max_offsets = (
                self.folder.read(self.topic)
                .groupBy("topic", "partition_id")
                .max("msg_offset")
            )
            end_offsets = {
                (topic, partition): offset + 1
                for topic, partition, offset in max_offsets.collect()
            }
        return [
            (*tp, end_offsets.get(tp, 0) if offset == END_OFFSET else offset)
            for tp, offset in offsets.items()
        ]


@dataclass(frozen=True)
class UnionSubscription(Source):
    """Unions folder subscriptions into one stream, setting ``topic`` to each one's mapping key."""

    subscriptions: Mapping[str, FolderSubscription]

    @property
    def cut_to(self) -> int:
        return min(subscription.cut_to for subscription in self.subscriptions.values())

    @property
    def grow_to(self) -> int:
        return min(sub.grow_to or sub.cut_to for sub in self.subscriptions.values())

    def describe(self) -> dict[str, str | None]:
        folders = dict.fromkeys(
            str(sub.folder.path) for sub in self.subscriptions.values()
        )
        return {"source": ",".join(folders), "topic": ",".join(self.subscriptions)}

    def stream(self, checkpoint: HadoopPath) -> DataFrame:
        streams = (
            subscription.stream(checkpoint / "topics" / topic).withColumn(
                "topic", F.lit(topic)
            )
            for topic, subscription in self.subscriptions.items()
        )
        return reduce(DataFrame.union, streams)


def _build_delivery_glob(first_delivery: int) -> str:
    """Build a glob matching the delivery folders numbered ``first_delivery`` or higher.

    A row filter is not enough, because triggers would still be spent scanning the earlier files.
    """
    digits = f"{first_delivery:012d}"
    higher_prefixes = [
        f"{digits[:i]}[{int(d) + 1}-9]" for i, d in enumerate(digits) if d != "9"
    ]
    return _DELIVERY_PREFIX + "{" + ",".join([digits, *higher_prefixes]) + "}*"


def _parse_offsets(start: str) -> dict[tuple[str, int], int]:
    try:
        return {
            (topic, int(partition)): int(offset)
            for topic, partitions in json.loads(start).items()
            for partition, offset in partitions.items()
        }
    except (ValueError, TypeError, AttributeError):
        message = (
            f"the start must be '{EARLIEST}', '{LATEST}' or JSON offsets, not {start!r}"
        )
        raise ValueError(message) from None
