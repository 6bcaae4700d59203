"""Stateful streaming operations.

None of them uses a watermark, so late messages are never dropped and state never expires. They use
aggregations, so a hot key is partially aggregated within each task before its state is updated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.files import HadoopPath
from rowtide.functions.columns import quoted
from rowtide.operators.codec import Decoder
from rowtide.operators.merge import MergeSource, MergeSpec, RowCounts
from rowtide.operators.per_key import first_per_key, last_per_key
from rowtide.plans.staging import cached
from rowtide.sources.base import Source
from rowtide.sources.envelope import ENVELOPE_SCHEMA, LOG_ORDER_COLUMNS
from rowtide.streaming.consumer import Consumer
from rowtide.streaming.order_guard import get_state_store_settings
from rowtide.streaming.writers import BatchWriter, IdempotentTableWriter
from rowtide.tables.base import BatchId
from rowtide.tables.batch_folder import BatchFolder

DIGEST_COL = "digest"
DIGEST_COLUMNS = f"{DIGEST_COL} binary"


@dataclass(frozen=True)
class AggregatedSource(Source):
    """A streaming aggregation over a source. Each batch contains the groups that it updated.

    :param large_state: whether the number of groups grows with the number of messages.
    """

    source: Source
    aggregate: Callable[[DataFrame], DataFrame]
    large_state: bool = False

    output_mode = "update"

    def describe(self) -> dict[str, str | None]:
        return self.source.describe()

    def stream(self, checkpoint: HadoopPath) -> DataFrame:
        return self.aggregate(self.source.stream(checkpoint))

    def settings(self, spark: SparkSession) -> dict[str, str]:
        return get_state_store_settings(spark, on_disk=self.large_state)


@dataclass(frozen=True)
class LatestRecordSource(BatchWriter):
    """Keeps the record with the highest ``version`` per key in streaming state instead of a table.

    Null versions sort lowest and log order breaks ties, so delivery order does not matter. The
    entries updated by each batch are written to ``updates``, where they can be queried.
    """

    updates: BatchFolder
    decoder: Decoder
    keys: Sequence[str]
    version: str

    def consumer(self, source: Source, checkpoint: HadoopPath) -> Consumer:
        def get_latest_records(messages: DataFrame) -> DataFrame:
            return self._newest(self.decoder.decode(messages))

        return Consumer(
            AggregatedSource(source, get_latest_records, large_state=True),
            self,
            checkpoint,
        )

    def write(self, records: DataFrame, batch_id: BatchId) -> None:
        self.updates.write(records, batch_id)

    def read(self) -> DataFrame:
        """Return each key's latest record and its log position, as of the last written batch."""
        schema = StructType(
            [
                *self.decoder.schema,
                *(ENVELOPE_SCHEMA[name] for name in LOG_ORDER_COLUMNS),
            ]
        )
        return self._newest(self.updates.read(schema)).select(
            *map(quoted, schema.names)
        )

    def _newest(self, records: DataFrame) -> DataFrame:
        return last_per_key(records, self.keys, [self.version, *LOG_ORDER_COLUMNS])


@dataclass(frozen=True)
class MessageDeduplicator(IdempotentTableWriter):
    """Deduplicates messages by key and value, writing the first occurrence to ``kept``.

    Tombstones (null values) are always kept. Batches must arrive in log order. ``table`` has the
    ``DIGEST_COLUMNS`` and stores a SHA-256 digest of each key and value, so it is append-only.
    """

    kept: BatchFolder

    def _apply(self, records: DataFrame, batch_id: BatchId | None) -> RowCounts | None:
        key_prefix = F.concat(
            F.coalesce(F.hex("msg_key"), F.lit("null")), F.lit(":")
        ).cast("binary")
        hashed_df = records.withColumn(
            DIGEST_COL, F.unhex(F.sha2(F.concat(key_prefix, "msg_value"), 256))
        )
        deduped_df = first_per_key(hashed_df, [DIGEST_COL], LOG_ORDER_COLUMNS)
        existing_df = self.table.candidates(deduped_df).join(
            deduped_df, DIGEST_COL, "left_semi"
        )
        with cached(deduped_df.join(existing_df, DIGEST_COL, "left_anti")) as new_df:
            tombstones_df = records.filter("msg_value IS NULL")
            self.kept.write(
                new_df.select(*records.columns).union(tombstones_df), batch_id
            )
            digests = MergeSource(new_df.select(DIGEST_COL), unique=True)
            return self.table.merge(digests, MergeSpec([DIGEST_COL]), batch_id)
