"""Base interfaces for streaming sources and message brokers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rowtide.cluster import compute_num_tasks
from rowtide.files import HadoopPath

DEFAULT_BATCH_LIMIT = 10_000
EARLIEST = "earliest"
LATEST = "latest"

# Without a limit, batches start at the default size and grow by this factor, up to the ceiling.
BATCH_GROWTH = 32
BATCH_CEILING = 10_000_000

# Target range for the number of messages decoded per task.
MIN_MESSAGES_PER_TASK = 4_000
MAX_MESSAGES_PER_TASK = 2_000_000

# Struct column holding a message's source ``file`` and its ``row_index`` within that file.
FILE_POSITION_COL = "_place"

type Decode = Callable[[DataFrame], DataFrame]


class BatchSize(NamedTuple):
    """A ``limit`` on messages per batch that grows after each full batch, up to ``ceiling``.

    The cost of a merge is roughly proportional to the table size, however small the batch, so
    fixed-size batches take quadratic time to clear a backlog. With geometric growth, all merges
    together cost little more than the last one.
    """

    limit: int
    ceiling: int

    @classmethod
    def of(cls, batch_limit: int | None) -> BatchSize:
        """Return a fixed size for an explicit ``batch_limit``, or a growing one for ``None``."""
        if batch_limit is None:
            return cls(DEFAULT_BATCH_LIMIT, BATCH_CEILING)
        if batch_limit < 1:
            raise ValueError(f"the batch limit must be positive, not {batch_limit}")
        return cls(batch_limit, batch_limit)

    def grown(self) -> BatchSize:
        return self._replace(limit=min(self.limit * BATCH_GROWTH, self.ceiling))


class Source(ABC):
    """A streaming source and the configuration needed to run it."""

    output_mode = "append"

    # Whether batch boundaries are defined upstream, with batches applied in arrival order.
    cut_upstream = False

    # The batch limit, if the stream cannot enforce it itself. The stream then includes
    # `FILE_POSITION_COL`, which the consumer uses to split each micro-batch.
    cut_to: int | None = None

    # Upper bound for that limit, if it is allowed to grow while there is a backlog.
    grow_to: int | None = None

    def describe(self) -> dict[str, str | None]:
        """Return ``source``, ``topic`` and ``consumer_group``, where applicable, for logging."""
        return {}

    @abstractmethod
    def stream(self, checkpoint: HadoopPath) -> DataFrame:
        """Return the streaming DataFrame for the consumer that owns ``checkpoint``."""

    def settings(self, spark: SparkSession) -> dict[str, str]:
        """Return Spark config defaults for this stream, used unless the session sets its own."""
        return {}

    def in_bulk(self) -> Source:
        """Return this source configured to read a backlog in large, splittable micro-batches."""
        return self

    def records(self, checkpoint: HadoopPath, decode: Decode) -> DataFrame:
        """Return the stream to run. Decoding in the stream keeps each micro-batch's plan small."""
        return decode(self.stream(checkpoint))

    def unpack(
        self, micro_batch: DataFrame, batch_id: int, decode: Decode
    ) -> tuple[int, DataFrame]:
        """Return the logging label and the records of a micro-batch from :meth:`records`."""
        return batch_id, micro_batch


class Broker(ABC):
    """A message broker that supports publishing and subscribing to topics."""

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Publish rows of ``msg_key``, ``msg_value`` and ``topic`` with at-least-once delivery."""

    @abstractmethod
    def subscribe(
        self,
        topic: str,
        start: str = LATEST,
        batch_limit: int | None = DEFAULT_BATCH_LIMIT,
        consumer_group: str | None = None,
    ) -> Source:
        """Subscribe to comma-separated topics, in batches of at most ``batch_limit`` messages.

        ``start`` is 'earliest', 'latest' or JSON such as ``{"orders": {"0": 17, "1": -1}}``, with
        -1 for a partition's end and -2 for its beginning. It only applies to a new checkpoint,
        where it is persisted. Offsets that are no longer retained are skipped.

        If ``batch_limit`` is ``None``, the broker chooses the batch size.
        """


def compute_tasks_per_batch(spark: SparkSession, messages: int) -> int:
    """Return the number of tasks to use for reading and decoding a batch."""
    return compute_num_tasks(
        spark, messages, MIN_MESSAGES_PER_TASK, MAX_MESSAGES_PER_TASK
    )
