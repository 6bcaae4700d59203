"""Jobs that decode topics and validate their payloads against the schema files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs.feed import (
    KEY_COL,
    load_decoder,
    read_all_messages,
    read_messages,
    read_table,
)
from rowtide.plans.staging import stored
from rowtide.reports import payloads
from rowtide.reports.schemas import describe_table_columns
from rowtide.sources.envelope import MESSAGE_ID_COLUMNS
from rowtide.streaming.metrics import log_sample

log = logging.getLogger(__name__)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode employee messages into typed records. Malformed values become null and never raise."""
    return load_decoder(spark).decode(
        read_messages(spark, data_dir), MESSAGE_ID_COLUMNS
    )


def debug_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample of decoded records that the consumer logs per batch at debug level."""
    return log_sample(
        load_decoder(spark).decode(read_messages(spark, data_dir), keep=())
    )


def decode_logical_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode timesheets, parsing dates and times from Avro days and microseconds or ISO strings."""
    messages = read_messages(spark, data_dir, "timesheets")
    return load_decoder(spark, "timesheets").decode(messages, MESSAGE_ID_COLUMNS)


def decode_nested_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode profiles, flattening nested structs and counting collection entries."""
    messages = read_messages(spark, data_dir, "profiles")
    profiles = load_decoder(spark, "profiles").decode(messages, MESSAGE_ID_COLUMNS)
    return profiles.select(
        *MESSAGE_ID_COLUMNS,
        *(KEY_COL, "badge", "active", "fte", "rating", "hired_on", "updated_at"),
        *("address.city", "address.postcode", "address.geo.lat", "address.geo.lon"),
        F.array_size("skills").alias("skill_count"),
        F.array_size(F.map_keys("allowances")).alias("allowance_count"),
    )


def decode_profile_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode profile messages into a child table with one row per skill or allowance."""
    decoder = load_decoder(spark, "profiles").only(KEY_COL, "skills", "allowances")
    explode_expr = """inline(concat(
        transform(coalesce(skills, array()), (skill, i) -> named_struct(
            'collection', 'skills', 'entry_key', string(i), 'skill', skill, 'amount', NULL)),
        transform(coalesce(map_entries(allowances), array()), e -> named_struct(
            'collection', 'allowances', 'entry_key', e.key, 'skill', NULL, 'amount', e.value))))"""
    return (
        decoder.decode(read_messages(spark, data_dir, "profiles"), MESSAGE_ID_COLUMNS)
        .selectExpr(*MESSAGE_ID_COLUMNS, KEY_COL, explode_expr)
        .select(
            *MESSAGE_ID_COLUMNS, "collection", "entry_key", KEY_COL, "skill", "amount"
        )
    )


def convert_schema_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each schema file to table column definitions.

    A rejected file produces a single row with ordinal 0, and the rejection reason is logged.
    """
    columns_df = stored(
        describe_table_columns(read_table(spark, data_dir, "schema_files")),
        "schema_columns",
    )
    rejected_df = columns_df.filter("rejection IS NOT NULL").select(
        "file_name", "rejection"
    )
    for file_name, reason in rejected_df.toLocalIterator():
        log.warning("Cannot use %s: %s", file_name, reason)
    return columns_df.drop("rejection")


def topic_schema_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that decoding would preserve or lose, per topic and schema field.

    Decoding silently converts nonconforming values to null; this report exposes that data
    loss.
    """
    schema_files = read_table(spark, data_dir, "schema_files")
    return payloads.check_schema_conformance(
        read_all_messages(spark, data_dir), schema_files
    )


def infer_topic_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a draft schema of each topic's top-level fields from all of its messages."""
    return payloads.infer_avro_schema(read_all_messages(spark, data_dir))


def unknown_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: employee payload fields that decoding silently drops.

    A name that differs from a schema field only in case is reported along with that field.
    """
    return payloads.find_unknown_fields(
        read_messages(spark, data_dir), load_decoder(spark).schema.names
    )


def recover_mistyped_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mistyped numbers that decoded to null and recover their values where unambiguous."""
    return payloads.find_mistyped_integers(
        read_messages(spark, data_dir), load_decoder(spark), KEY_COL
    )
