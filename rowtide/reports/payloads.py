"""Reports that profile JSON payloads and compare them with their declared schema."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField

from rowtide.functions import json_values
from rowtide.functions.columns import quoted
from rowtide.operators.codec import PAYLOAD_FAULT_COL, Decoder
from rowtide.plans.staging import stored
from rowtide.reports.schemas import describe_table_columns
from rowtide.sources.envelope import LOG_ORDER_COLUMNS, MESSAGE_ID_COLUMNS

_LONG_KINDS = ["int", "long"]
_INTEGER_KINDS = [*_LONG_KINDS, "big_integer"]
_NUMERIC_KINDS = [*_INTEGER_KINDS, "fraction"]

# JSON value kinds compatible with each Avro type, ordered from narrowest to widest type.
_KINDS_BY_AVRO_TYPE = {
    "int": ["int"],
    "long": _LONG_KINDS,
    "double": _NUMERIC_KINDS,
    "boolean": ["boolean"],
    "record": ["object"],
    "array": ["array"],
}

# JSON value kinds compatible with each column type. String columns accept every kind.
_KINDS_BY_COLUMN_TYPE = {
    "int": ["int"],
    "bigint": _LONG_KINDS,
    "float": _NUMERIC_KINDS,
    "double": _NUMERIC_KINDS,
    "boolean": ["boolean"],
    "date": [*_INTEGER_KINDS, "string"],
    "timestamp": [*_INTEGER_KINDS, "string"],
    "struct": ["object"],
    "map": ["object"],
    "array": ["array"],
}


def infer_avro_schema(messages: DataFrame) -> DataFrame:
    """Infer the narrowest Avro type that fits all values of each top-level field, per topic."""
    kind_counts = _count_field_kinds(messages)
    parseable_counts = kind_counts.filter("field_name IS NULL AND kind = 'object'")
    field_stats = (
        kind_counts.filter("field_name IS NOT NULL")
        .groupBy("topic", "field_name")
        .agg(
            F.collect_set("kind").alias("kinds"),
            _total("kind IS NOT NULL").alias("filled"),
        )
    )
    avro_type = F.when(F.col("filled") == 0, "null")
    for type_name, allowed_kinds in _KINDS_BY_AVRO_TYPE.items():
        avro_type = avro_type.when(
            F.size(F.array_except("kinds", F.lit(allowed_kinds))) == 0, type_name
        )
    return field_stats.join(
        parseable_counts.select("topic", "messages"), "topic"
    ).select(
        "topic",
        "field_name",
        avro_type.otherwise("string").alias("avro_type"),
        (F.col("filled") < F.col("messages")).alias("nullable"),
        F.col("filled").alias("filled_messages"),
    )


def check_schema_conformance(messages: DataFrame, schema_files: DataFrame) -> DataFrame:
    """Validate each topic's messages against the top-level fields of ``<topic>.avsc``.

    Each message is counted once per field, as ``unreadable``, ``absent``, ``fitting`` or
    ``mistyped``.
    """
    kind_counts = _count_field_kinds(messages)
    topic_counts = (
        kind_counts.filter("field_name IS NULL")
        .groupBy("topic", F.concat("topic", F.lit(".avsc")).alias("file_name"))
        .agg(
            _total("kind IS NULL").alias("unreadable"),
            _total("kind = 'object'").alias("objects"),
        )
    )
    schema_fields = (
        describe_table_columns(topic_counts.join(schema_files, "file_name"))
        .filter("rejection IS NULL")
        .groupBy("topic", "field_name", "unreadable", "objects")
        .agg(
            F.substring_index(F.max_by("sql_type", "ordinal"), "<", 1).alias(
                "column_type"
            )
        )
    )
    is_compatible = F.when(F.col("column_type") == "string", F.col("kind").isNotNull())
    for column_type, allowed_kinds in _KINDS_BY_COLUMN_TYPE.items():
        is_compatible = is_compatible.when(
            F.col("column_type") == column_type, F.col("kind").isin(allowed_kinds)
        )
    return (
        schema_fields.join(
            kind_counts.filter("kind IS NOT NULL"), ["topic", "field_name"], "left"
        )
        .withColumn("suits", is_compatible)
        .groupBy("topic", "field_name", "unreadable")
        .agg(
            (F.max("objects") - _total("true")).alias("absent"),
            _total("suits").alias("fitting"),
            _total("NOT suits").alias("mistyped"),
        )
    )


def find_unknown_fields(messages: DataFrame, known_fields: Sequence[str]) -> DataFrame:
    """Find top-level fields not in ``known_fields``, noting any that match once lowercased."""
    field_names = F.transform(
        _members(), lambda member: json_values.as_text(member["key"])
    )
    lowercase_name = F.translate(
        "field_name", string.ascii_uppercase, string.ascii_lowercase
    )
    return (
        messages.select("msg_time", F.explode(field_names).alias("field_name"))
        .filter(~F.col("field_name").isin(*known_fields))
        .groupBy("field_name")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn(
            "resembles", F.when(lowercase_name.isin(*known_fields), lowercase_name)
        )
    )


def find_mistyped_integers(
    messages: DataFrame, decoder: Decoder, key: str
) -> DataFrame:
    """Return one row per message and integer field whose non-null value was decoded as null.

    ``recovered`` holds the coerced integer if the value is merely quoted or has a zero fractional
    part, and fits the field's type. Only messages flagged by the decoder are re-parsed.
    """
    integer_fields = _get_integer_fields(decoder)

    def build_mismatch(field: StructField) -> Column:
        recovered = _recover_integer(field).cast("bigint").alias("recovered")
        return F.when(
            _is_lost_in_decoding(field),
            F.struct(F.lit(field.name).alias("field_name"), recovered),
        )

    return (
        _get_mistyped_records(
            messages,
            decoder.only(
                *dict.fromkeys([key, *(field.name for field in integer_fields)])
            ),
        )
        .select(
            "*",
            F.inline(F.array_compact(F.array(*map(build_mismatch, integer_fields)))),
        )
        .select(*MESSAGE_ID_COLUMNS, "field_name", quoted(key), "recovered")
    )


def repair_mistyped_records(messages: DataFrame, decoder: Decoder) -> DataFrame:
    """Return repaired records for messages whose mistyped values can all be recovered."""
    recovered = {
        field.name: _recover_integer(field) for field in _get_integer_fields(decoder)
    }
    columns = [*LOG_ORDER_COLUMNS, *map(quoted, decoder.schema.names)]
    repaired = F.when(
        ~reduce(or_, map(_is_lost_in_decoding, decoder.schema)),
        F.array(F.struct(*columns)),
    )
    # Use `inline` instead of a filter, since predicate pushdown would parse the payload again.
    return (
        _get_mistyped_records(messages, decoder)
        .withColumns(recovered)
        .select(F.inline(repaired))
    )


def _get_integer_fields(decoder: Decoder) -> list[StructField]:
    return [
        f for f in decoder.schema if isinstance(f.dataType, (IntegerType, LongType))
    ]


def _get_mistyped_records(messages: DataFrame, decoder: Decoder) -> DataFrame:
    """Return the records the decoder flags as mistyped, with their raw fields in ``_members``."""
    marked_json = json_values.mark_strings(F.col("msg_value").cast("string"))
    return (
        decoder.decode(messages, [*LOG_ORDER_COLUMNS, "msg_value", PAYLOAD_FAULT_COL])
        .filter(F.col(PAYLOAD_FAULT_COL) == "mistyped")
        .withColumn(
            "_members",
            json_values.parse_named_members(marked_json, decoder.schema.names),
        )
    )


def _is_lost_in_decoding(field: StructField) -> Column:
    raw_value = json_values.get_member(F.col("_members"), field.name)
    return raw_value.isNotNull() & F.col(quoted(field.name)).isNull()


def _recover_integer(field: StructField) -> Column:
    raw_value = json_values.get_member(F.col("_members"), field.name)
    return json_values.coerce_to_integer(raw_value, field.dataType)


def _members() -> Column:
    return json_values.parse_all_members(
        json_values.mark_strings(F.col("msg_value").cast("string"))
    )


def _count_field_kinds(messages: DataFrame) -> DataFrame:
    """Count messages by topic, field name and JSON value kind.

    Each message is also counted under a null field name, with kind 'object' if it is parseable.
    The result is materialized so payloads are parsed only once, however often a report reuses it.
    """
    root_entry = F.struct(
        F.lit(None).cast("string").alias("key"), F.lit("{}").alias("value")
    )
    counts = (
        messages.select(
            "topic", F.inline_outer(F.concat(F.array(root_entry), _members()))
        )
        .groupBy("topic", "key", json_values.kind(F.col("value")).alias("kind"))
        .agg(F.count("*").alias("messages"))
        .select(
            "topic",
            json_values.as_text(F.col("key")).alias("field_name"),
            "kind",
            "messages",
        )
    )
    return stored(counts, "member_kinds")


def _total(condition: str) -> Column:
    return F.expr(f"coalesce(sum(messages) FILTER (WHERE {condition}), 0)")
