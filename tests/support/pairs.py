"""Test helpers for a minimal key-value record and the messages that contain it."""

import json
from datetime import UTC, datetime, timedelta

from rowtide.functions.avro import parse_schema
from rowtide.operators.codec import Decoder
from rowtide.plans.staging import create_small_df
from rowtide.sources.envelope import ENVELOPE_SCHEMA
from rowtide.streaming.writers import BatchWriter
from tests.support.compare import collect_rows

PAIR_DDL = "k string, v int"
PAIR_AVRO_SCHEMA = (
    '{"fields": [{"name": "k", "type": "string"}, {"name": "v", "type": "int"}]}'
)
PAIR_DECODER = Decoder(parse_schema(PAIR_AVRO_SCHEMA))

PAIR_UPSERT_TEMPLATE = """
SELECT
    CASE WHEN t.k IS NULL THEN 'insert' WHEN s.k IS NULL THEN 'keep' ELSE 'update' END
        AS merge_action,
    coalesce(t.k, s.k) AS k,
    if(merge_action = 'keep', t.v, s.v) AS v
FROM {catalogName}.{dataBaseName}.{tableName} AS t {outer} JOIN {source} AS s ON s.k = t.k
"""


def messages(spark, payloads, first_offset=0, topic="pairs", partition=0):
    """Build a DataFrame of messages one second apart from (key, value) tuples, raw bytes or None."""

    def build_message(offset, payload):
        if isinstance(payload, tuple):
            payload = json.dumps({"k": payload[0], "v": payload[1]}).encode()
        timestamp = datetime(2025, 1, 1, tzinfo=UTC) + timedelta(seconds=offset)
        return None, payload, topic, partition, offset, timestamp, 1

    rows = [
        build_message(*offset_and_payload)
        for offset_and_payload in enumerate(payloads, first_offset)
    ]
    return create_small_df(spark, rows, ENVELOPE_SCHEMA.toDDL())


class RecordingWriter(BatchWriter):
    """Batch writer that collects the rows of every batch in memory."""

    message_columns = ()

    def __init__(self):
        self.batches = []

    @property
    def rows(self):
        return [row for batch in self.batches for row in batch]

    def write(self, records, batch):
        self.batches.append(collect_rows(records))
