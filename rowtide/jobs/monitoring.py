"""Health and data quality reports for the topics and the employees table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.feed import (
    KEY_COL,
    load_decoder,
    read_all_messages,
    read_messages,
    read_table,
)
from rowtide.reports import audits, estimates, offsets
from rowtide.sources.envelope import LOG_ORDER_COLUMNS

# Valid values for each column sent by the HR system.
VALUE_DOMAINS = {
    "department": ("IT", "HR", "Sales", "Marketing"),
    "state": ("CA", "NY", "TX", "FL", "IL", "RJ"),
    "salary": range(10_000, 150_000 + 1),
    "age": range(18, 60 + 1),
    "bonus": range(0, 100_000 + 1),
}


def partition_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset range and volume per topic partition, to pick start offsets and detect skew."""
    return offsets.summarize_partition_load(read_all_messages(spark, data_dir))


def plan_trigger_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-partition offset ranges for batching the employee topic at the default limit."""
    return offsets.trigger_batches(read_messages(spark, data_dir))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset gaps that a consumer silently skips when it tolerates data loss."""
    return offsets.find_offset_gaps(read_messages(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's unread message count per partition and when the lag began.

    Lag is counted in messages because subtracting offsets would include gaps. If a group has no
    commit for a partition, all messages in that partition count as unread.
    """
    commits = read_table(spark, data_dir, "offset_commits")
    return offsets.unread_messages(commits, read_messages(spark, data_dir))


def consumer_rewind_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer group offset rewinds, which reinsert records with a null key."""
    return offsets.find_offset_rewinds(read_table(spark, data_dir, "offset_commits"))


def split_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report employees whose messages span partitions, which can happen without a message key."""
    return audits.find_multi_partition_keys(_records(spark, data_dir, KEY_COL), KEY_COL)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with more than 1% of the topic's messages, with approximate counts."""
    return estimates.hot_keys(_records(spark, data_dir, KEY_COL), KEY_COL)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p95 and p99 arrival delay of changes."""
    return estimates.compute_delay_quantiles(_records(spark, data_dir, "ts"), "ts")


def stale_overwrite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving messages that would overwrite a newer record in an unguarded upsert.

    The newer record may be a table row or an earlier message. The stale guard would skip these.
    """
    records = _records(spark, data_dir, KEY_COL, "ts")
    return audits.find_stale_records(
        records, read_table(spark, data_dir, "employees"), KEY_COL, "ts"
    )


def field_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often messages keep, populate, change or null out each field's previous value.

    Many nulled values indicate that producers send partial updates, which need the patch template.
    """
    return audits.count_field_changes(
        load_decoder(spark).decode(read_messages(spark, data_dir)), KEY_COL
    )


def reconcile_table_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report employees for whom the table is out of sync with the latest message.

    Each is either missing from the table or has a row that differs from the decoded message.
    """
    records = load_decoder(spark).decode(read_messages(spark, data_dir))
    return audits.find_out_of_sync_keys(
        records, read_table(spark, data_dir, "employees"), KEY_COL
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the employees table, which has no uniqueness constraint."""
    return audits.find_duplicate_keys(
        read_table(spark, data_dir, "employees"), KEY_COL, "ts"
    )


def value_domain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table column's null, valid and invalid values according to ``VALUE_DOMAINS``."""
    return audits.count_domain_values(
        read_table(spark, data_dir, "employees"), VALUE_DOMAINS
    )


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the employees table with null counts and approximate distinct counts per column."""
    return estimates.profile_columns(read_table(spark, data_dir, "employees"))


def _records(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    decoder = load_decoder(spark).only(*fields)
    return decoder.decode(
        read_messages(spark, data_dir), [*LOG_ORDER_COLUMNS, "msg_key"]
    )
