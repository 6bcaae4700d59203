"""Streaming consumer that reads a source, decodes each micro-batch and passes it to a writer."""

from __future__ import annotations

import json
import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager, nullcontext
from dataclasses import dataclass
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from rowtide.cluster import is_local
from rowtide.files import HadoopPath
from rowtide.operators.codec import Decoder
from rowtide.operators.merge import RowCounts
from rowtide.plans.staging import cached
from rowtide.sources.base import FILE_POSITION_COL, Source
from rowtide.streaming.metrics import BatchMetrics, RunEvent, log_sample
from rowtide.streaming.order_guard import get_state_store_settings
from rowtide.streaming.parts import SubBatch, MicroBatchSplitter
from rowtide.streaming.writers import BatchWriter
from rowtide.tables.base import BatchId

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = "1 minute"

# A batch is cached only while it is being written, so compression is not worth the overhead.
_STREAM_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

_POLL_SECONDS = 0.05
_stream_start_lock = threading.Lock()


class BatchFailedError(RuntimeError):
    """Raised when a failed batch terminates the stream. The batch is retried on restart.

    ``record_count`` and ``merge_seconds`` are set only if the failure occurred in the writer.
    """

    def __init__(
        self,
        label: int,
        cause: Exception,
        record_count: int | None = None,
        merge_seconds: float | None = None,
    ) -> None:
        elapsed = "" if merge_seconds is None else f" after {merge_seconds:.2f} s"
        super().__init__(f"batch {label} failed{elapsed}: {cause}")
        self.label = label
        self.record_count = record_count
        self.merge_seconds = merge_seconds
        self.__cause__ = cause


class _StopRequestedError(Exception):
    """Terminates the stream without committing a batch that starts after a stop request."""


@dataclass(frozen=True)
class Consumer:
    """Streams batches from a source to a writer, resuming from its checkpoint.

    :param decoder: decodes messages into records; omit it if the source produces typed rows.
    :param after_batch: callback invoked after a batch is written, before it is checkpointed.
    :param name: the streaming query name; must be unique among the session's active queries.
    :param journal: callback invoked on run start, batch completion, failure and run end.
    """

    source: Source
    writer: BatchWriter
    checkpoint: HadoopPath
    decoder: Decoder | None = None
    after_batch: Callable[[BatchMetrics], None] | None = None
    name: str | None = None
    journal: Callable[[RunEvent], None] | None = None

    def start(self, trigger: str | None = DEFAULT_TRIGGER) -> ConsumerRun:
        """Start the query in the background, polling for new rows every ``trigger`` interval.

        If ``trigger`` is ``None``, process the currently available data and then stop.
        """
        return ConsumerRun(self, trigger)

    def catch_up(self) -> int:
        """Process all currently available data and return the number of rows read."""
        run = self.start(trigger=None)
        run.wait()
        return run.rows_read

    def describe(self, trigger: str | None) -> dict[str, str | None]:
        """Return the run's settings, with ``None`` for those that do not apply."""
        return (
            dict.fromkeys(["source", "topic", "consumer_group", "table"])
            | self.source.describe()
            | self.writer.describe()
            | {
                "checkpoint": str(self.checkpoint),
                "trigger": trigger or "available now",
            }
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``df`` into records, keeping the message columns that the writer requires."""
        if self.decoder is None:
            return df
        position_cols = [FILE_POSITION_COL] if self.source.cut_to else []
        return self.decoder.decode(df, [*position_cols, *self.writer.message_columns])

    def process(
        self, sub_batch: SubBatch, batch_id: BatchId, label: int, started_at: float
    ) -> BatchMetrics:
        """Count and write one batch. Unless staged on disk, it is cached to avoid re-decoding."""
        with (nullcontext if sub_batch.stored_rows else cached)(
            sub_batch.records
        ) as records:
            record_count, counts = sub_batch.stored_rows or records.count(), RowCounts()
            parsed_at = time.perf_counter()
            if record_count:
                log_sample(records)
                try:
                    counts = self.writer.write(records, batch_id)
                except Exception as error:
                    elapsed = time.perf_counter() - parsed_at
                    raise BatchFailedError(
                        label, error, record_count, elapsed
                    ) from error
            merged_at = time.perf_counter()
        durations = (
            parsed_at - started_at,
            merged_at - parsed_at,
            time.perf_counter() - started_at,
        )
        return BatchMetrics(label, record_count, counts, *durations, part=batch_id.part)


class ConsumerRun:
    """A single run of a consumer. Starts on construction and stops on exiting a ``with`` block."""

    def __init__(self, consumer: Consumer, trigger: str | None) -> None:
        self.consumer = consumer
        self.rows_read = 0
        self._begun = threading.Event()
        self._stop_requested = False
        self._ended_by: Exception | None = None
        self._is_over = False

        source = consumer.source
        checkpoint = consumer.checkpoint
        spark = consumer.checkpoint.spark
        self._guard = None if source.cut_upstream else consumer.writer.order_guard()
        progress_dir = checkpoint / "parts"
        keys = consumer.writer.cut_by() if self._guard else ()
        self._parts = (
            MicroBatchSplitter(progress_dir, source.cut_to, source.grow_to, keys)
            if source.cut_to
            else None
        )
        source = source.in_bulk() if keys else source
        records = source.records(checkpoint, self._records)
        output_mode = source.output_mode
        settings = _STREAM_SETTINGS | source.settings(spark)
        if self._guard:
            output_mode = "update"
            settings |= get_state_store_settings(spark, on_disk=not is_local(spark))

        description = json.dumps(consumer.describe(trigger))
        log.info("Starting %s with %s", consumer.name or "a consumer", description)
        self._note("start", settings=description)
        trigger_options = (
            {"processingTime": trigger} if trigger else {"availableNow": True}
        )
        stream = records.writeStream.trigger(**trigger_options).foreachBatch(
            self._on_micro_batch
        )
        with _apply_session_defaults(spark, settings):
            self.query = stream.start(
                outputMode=output_mode,
                queryName=consumer.name,
                checkpointLocation=str(checkpoint),
            )
        self._begun.set()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def request_stop(self) -> None:
        """Make :meth:`wait` stop the run after the current batch. Safe in a signal handler."""
        self._stop_requested = True

    def stop(self) -> None:
        self.request_stop()
        self.wait()

    def wait(self) -> None:
        """Block until the run terminates. Raises :class:`BatchFailedError` if a batch failed."""
        with self._reporting_failure():
            while not self.query.awaitTermination(_POLL_SECONDS):
                if self._stop_requested and not self.query.status["isTriggerActive"]:
                    self.query.stop()
        if not self._is_over:
            self._is_over = True
            log.info("Stopped after %d rows", self.rows_read)
            self._note("end")

    def wait_until_caught_up(self) -> None:
        """Block until all available data is processed, leaving the query running."""
        with self._reporting_failure():
            self.query.processAllAvailable()

    @contextmanager
    def _reporting_failure(self) -> Iterator[None]:
        """Re-raise the original batch exception, since Spark propagates only its text."""
        try:
            yield
        except StreamingQueryException:
            if self._ended_by is None:
                raise
        if isinstance(self._ended_by, BatchFailedError):
            raise self._ended_by

    def _records(self, messages: DataFrame) -> DataFrame:
        """Decode the stream, prepare it for the writer and add per-key order tracking if needed."""
        guard = self._guard
        decoder = self.consumer.decoder
        decoded = self.consumer.decode(messages)
        records = self.consumer.writer.prepare(decoded)
        if guard and decoder and (fields := guard.only_fields(decoder.schema.names)):
            decoded = decoder.decode_fields(messages, fields)
        return guard.watch(records, decoded) if guard else records

    def _on_micro_batch(self, micro_batch: DataFrame, batch_number: int) -> None:
        self._begun.wait()
        label = batch_number
        started_at = time.perf_counter()
        try:
            label, df = self.consumer.source.unpack(
                micro_batch, batch_number, self.consumer.decode
            )
            with closing(self._batches(df, batch_number)) as sub_batches:
                for sub_batch in sub_batches:
                    if self._stop_requested:
                        raise _StopRequestedError(
                            f"stopping before part {sub_batch.number} of {label}"
                        )
                    # The query ID is stored in the checkpoint, so it is stable across restarts.
                    batch_id = BatchId(
                        self.query.id, batch_number, sub_batch.number, sub_batch.extent
                    )
                    self._apply(sub_batch, batch_id, label, started_at)
                    started_at = time.perf_counter()
        except _StopRequestedError as stop_request:
            self._ended_by = stop_request
            raise
        except BatchFailedError as failure:
            self._fail(failure)
        except Exception as error:
            self._fail(BatchFailedError(label, error))

    def _batches(self, df: DataFrame, batch_number: int) -> Iterator[SubBatch]:
        """Yield a micro-batch's sub-batches, or just one if the source enforces the size limit."""
        with cached(df):
            if self._parts:
                yield from self._parts.of(df, batch_number, self._guard)
            elif self._guard:
                # Materialize the cache so that Spark has size statistics when planning the join.
                df.count()
                yield SubBatch(0, self._guard.mark(self._guard.records(df), df))
            else:
                yield SubBatch(0, df)

    def _apply(
        self, sub_batch: SubBatch, batch_id: BatchId, label: int, started_at: float
    ) -> None:
        metrics = self.consumer.process(sub_batch, batch_id, label, started_at)
        self.rows_read += metrics.record_count
        log.info("%s", metrics)
        self._note("batch", label, metrics.record_count, metrics.merge_seconds)
        if self.consumer.after_batch is not None:
            self.consumer.after_batch(metrics)

    def _fail(self, failure: BatchFailedError) -> None:
        self._ended_by = failure
        log.error("Stopping the stream: %s", failure)
        error = f"{type(failure.__cause__).__name__}: {failure.__cause__}"
        self._note(
            "failure", failure.label, failure.record_count, failure.merge_seconds, error
        )
        raise failure

    def _note(self, event: str, *details: object, settings: str | None = None) -> None:
        if self.consumer.journal is not None:
            self.consumer.journal(
                RunEvent(self.consumer.name, event, *details, settings=settings)
            )


@contextmanager
def _apply_session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a stream copies at startup."""
    with _stream_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
