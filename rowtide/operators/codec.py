"""Decode messages into typed records and encode records as messages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructType

from rowtide.files import Location, read_config_file
from rowtide.functions import json_values
from rowtide.functions.avro import SchemaError, parse_schema
from rowtide.functions.columns import struct_of, quoted
from rowtide.functions.json_types import JsonEncoding, cast_json_record
from rowtide.functions.json_values import CORRUPT_RECORD_COL
from rowtide.sources.envelope import LOG_ORDER_COLUMNS

# Payload error category: 'tombstone' (null value), 'empty' (zero bytes), 'unreadable',
# 'mistyped' (type mismatch in a top-level field), or null if the payload is valid.
PAYLOAD_FAULT_COL = "payload_fault"

# Types for which Spark's typed parser matches `cast_json_record` whenever it reports no error.
_DIRECT_PARSE_TYPES = (StringType, IntegerType, LongType, BooleanType)

# Spark's parser rejects JSON nested over 1,000 levels deep and field names over 50,000 characters.
# A payload of at most this size cannot exceed either limit.
_MAX_DIRECT_PARSE_LENGTH = 2_000

_WRITER_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Decoder:
    """Permissive JSON decoder that produces exactly one record of ``schema`` per message.

    A payload is UTF-8 text whose first JSON value is the record. If that value is not a well-formed
    object, the payload is *unreadable* and every field is null. Otherwise field names must match
    exactly, duplicate names resolve to the last occurrence, unknown fields are dropped, and a
    missing or *mistyped* field becomes null without affecting the others.
    """

    schema: StructType
    spelling: JsonEncoding = JsonEncoding()

    @classmethod
    def from_file(
        cls,
        spark: SparkSession,
        location: Location,
        spelling: JsonEncoding = JsonEncoding(),
    ) -> Decoder:
        """Create a decoder from the Avro record schema in a local or remote file."""
        try:
            return cls(parse_schema(read_config_file(spark, location)), spelling)
        except SchemaError as error:
            raise SchemaError(f"{location}: {error}") from None

    @property
    def required(self) -> list[str]:
        """The names of the schema's non-nullable fields."""
        return [field.name for field in self.schema if not field.nullable]

    def only(self, *names: str) -> Decoder:
        """Return a decoder that converts only the given fields and skips the rest."""
        return replace(self, schema=StructType([self.schema[name] for name in names]))

    def decode(
        self, messages: DataFrame, keep: Sequence[str] = LOG_ORDER_COLUMNS
    ) -> DataFrame:
        """Return the message columns in ``keep``, followed by the decoded record fields.

        If ``keep`` includes ``payload_fault``, that column comes last.
        """
        conflicts = {name.lower() for name in self.schema.names} & {
            *keep,
            CORRUPT_RECORD_COL,
        }
        if conflicts:
            raise SchemaError(
                f"field names reserved for message columns: {sorted(conflicts)}"
            )
        for step in _build_decoding_steps(self.schema, self.spelling):
            messages = messages.select("*", step)
        decoded = (
            F.struct("_record.*", PAYLOAD_FAULT_COL)
            if PAYLOAD_FAULT_COL in keep
            else F.col("_record")
        )
        # `inline` blocks predicate pushdown, which would re-parse the payload for each downstream filter.
        return messages.select(
            *[c for c in keep if c != PAYLOAD_FAULT_COL], F.inline(F.array(decoded))
        )

    def decode_fields(self, messages: DataFrame, names: Sequence[str]) -> DataFrame:
        """Return the log position and the fields in ``names``, with the same values as :meth:`decode`.

        Spark cannot prune the parser's schema automatically. The other fields are converted only for
        long payloads, where they might exceed the parser's limits and make the whole record unreadable.
        """
        payload = F.col("msg_value")
        is_short = F.octet_length(payload) <= _MAX_DIRECT_PARSE_LENGTH
        payloads_by_size = {
            "_short": F.when(is_short, payload),
            "msg_value": F.when(~is_short, payload),
        }
        long_decoded_df = self.decode(
            messages.withColumns(payloads_by_size), [*LOG_ORDER_COLUMNS, "_short"]
        )
        short_input_df = long_decoded_df.withColumns(
            {"_long": struct_of(names), "msg_value": F.col("_short")}
        )
        decoded_df = self.only(*names).decode(
            short_input_df, [*LOG_ORDER_COLUMNS, "_long"]
        )
        fields = [
            F.coalesce(quoted(name), F.col("_long")[name]).alias(name) for name in names
        ]
        return decoded_df.select(*LOG_ORDER_COLUMNS, *fields)


def encode(records: DataFrame, topic: str) -> DataFrame:
    """Serialize each record as a message with a null key and a UTF-8 JSON value, keeping null fields."""
    return records.select(
        F.lit(None).cast("binary").alias("msg_key"),
        F.to_json(F.struct("*"), _WRITER_OPTIONS).cast("binary").alias("msg_value"),
        F.lit(topic).alias("topic"),
    )


@lru_cache(maxsize=64)
def _build_decoding_steps(
    schema: StructType, spelling: JsonEncoding
) -> tuple[Column, ...]:
    """Build the columns that, applied in order, derive ``_record`` and its fault from ``msg_value``.

    A flat schema is parsed directly to its types. Only payloads that fail this fast path, or that
    may have a fractional number in a string field, fall back to field-by-field parsing.
    """
    text = F.col("msg_value").cast("string")
    direct = F.col("_direct")
    record = cast_json_record(F.col("_members"), schema, spelling)
    fast_path_steps = []
    if all(isinstance(field.dataType, _DIRECT_PARSE_TYPES) for field in schema):
        fast_path_steps = [json_values.parse_object(text, schema).alias("_direct")]
        direct_record = F.struct(*[direct[name].alias(name) for name in schema.names])
        string_cols = [
            direct[field.name] for field in schema if field.dataType == StringType()
        ]
        fallback_conditions = [
            ~json_values.is_fully_parsed(direct),
            *map(json_values.may_be_respelled, string_cols),
        ]
        fast_path_steps.append(reduce(or_, fallback_conditions).alias("_doubtful"))
        record = F.when(F.col("_doubtful"), record).otherwise(direct_record)
        text = F.when(F.col("_doubtful"), text)
    members = json_values.parse_named_members(
        json_values.mark_strings(text), schema.names
    )
    return (
        *fast_path_steps,
        members.alias("_members"),
        record.alias("_record"),
        _classify_payload_fault(schema.names),
    )


def _classify_payload_fault(names: Sequence[str]) -> Column:
    members = F.col("_members")
    record = F.col("_record")
    size = F.octet_length("msg_value")
    cast_failures = [
        json_values.get_member(members, n).isNotNull() & record[n].isNull()
        for n in names
    ]
    return (
        F.when(size.isNull(), "tombstone")
        .when(size == 0, "empty")
        .when(record.isNull(), "unreadable")
        .when(reduce(or_, cast_failures, F.lit(False)), "mistyped")
        .alias(PAYLOAD_FAULT_COL)
    )
