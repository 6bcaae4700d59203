"""Data quality checks for a table, and reconciliation against its source change records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.columns import all_not_null, struct_of, quoted
from rowtide.operators.ordered import with_max_before, with_previous_row
from rowtide.operators.per_key import keyed, last_per_key
from rowtide.plans.staging import cached
from rowtide.sources.envelope import LOG_ORDER_COLUMNS, MESSAGE_ID_COLUMNS


def count_non_nulls(table: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type and non-null count."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(data_type).alias("data_type"),
            F.count(quoted(name)).alias("filled_rows"),
        )
        for ordinal, (name, data_type) in enumerate(table.dtypes, start=1)
    ]
    return table.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def find_duplicate_keys(table: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return duplicate keys with their total and distinct row counts and their version range."""
    return (
        _copies(table, key)
        .groupBy(key)
        .agg(
            F.sum("_copies").alias("stored_rows"),
            F.count("*").alias("distinct_rows"),
            F.min(version_col).alias(f"min_{version_col}"),
            F.max(version_col).alias(f"max_{version_col}"),
        )
        .filter("stored_rows > 1")
    )


def count_domain_values(
    table: DataFrame, domains: Mapping[str, range | Sequence[str]]
) -> DataFrame:
    """Count the null, valid and invalid values of each column against its allowed values in ``domains``."""

    def build_counts(name: str, domain: range | Sequence[str]) -> Column:
        value = F.col(name)
        is_range = isinstance(domain, range)
        is_valid = (
            value.between(domain[0], domain[-1]) if is_range else value.isin(*domain)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(value.isNull()).alias("null_rows"),
            F.count_if(is_valid).alias("valid_rows"),
            F.count_if(~is_valid).alias("invalid_rows"),
        )

    column_counts = F.array(
        *[build_counts(name, domain) for name, domain in domains.items()]
    )
    return table.agg(column_counts.alias("counts")).select(F.inline("counts"))


def find_merge_conflicts(
    changes: DataFrame, table: DataFrame, key: str, batch_col: str
) -> DataFrame:
    """Return keys duplicated within a batch, with the outcome of merging them without deduplication.

    The outcome is 'fails' if the table or an earlier batch has the key, otherwise 'inserts_duplicates'.
    """
    batch_counts_df = (
        _copies(changes.select(batch_col, *table.columns), key)
        .groupBy(batch_col, key)
        .agg(
            F.sum("_copies").alias("source_rows"),
            F.count("*").alias("distinct_records"),
        )
    )
    # After aggregation each key has at most one row per batch, so hot keys do not skew this window.
    seen_before = (
        F.lag(batch_col).over(Window.partitionBy(key).orderBy(batch_col)).isNotNull()
    )
    table_keys_df = table.select(key).distinct().withColumn("_stored", F.lit(True))
    merge_fails = F.col("_seen_before") | F.col("_stored")
    return (
        batch_counts_df.withColumn("_seen_before", seen_before)
        .filter("source_rows > 1")
        .join(table_keys_df, key, "left")
        .withColumn(
            "outcome", F.when(merge_fails, "fails").otherwise("inserts_duplicates")
        )
        .select(*batch_counts_df.columns, "outcome")
    )


def find_out_of_sync_keys(records: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return keys whose latest record is 'missing' from the table or 'differs' from a table row.

    ``differing_rows`` is the key's total row count minus the count of rows equal to the record.
    Both counts are aggregated before the join, so a hot key's rows never end up in a single task.
    """
    row_struct = struct_of(table.columns).alias("_row")
    key_counts_df = table.groupBy(key).agg(F.count("*").alias("stored_rows"))
    row_counts_df = _copies(table, key).select(row_struct, "_copies")
    return (
        last_per_key(records, [key], LOG_ORDER_COLUMNS)
        .select(key, *MESSAGE_ID_COLUMNS, row_struct)
        .join(key_counts_df, key, "left")
        .join(row_counts_df, "_row", "left")
        .fillna(0, ["stored_rows", "_copies"])
        .filter("stored_rows = 0 OR stored_rows > _copies")
        .select(
            key,
            F.expr("IF(stored_rows = 0, 'missing', 'differs')").alias("status"),
            *MESSAGE_ID_COLUMNS,
            "stored_rows",
            F.expr("stored_rows - _copies").alias("differing_rows"),
        )
    )


def find_stale_records(
    records: DataFrame, table: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Return records with a lower version than the table or an earlier record has for the same key."""
    max_version_col = f"newest_known_{version_col}"
    # The table's latest version has a null log position, so it sorts before all records for its key.
    table_max_df = table.groupBy(key).agg(F.max(version_col).alias(version_col))
    history = records.select(*LOG_ORDER_COLUMNS, key, version_col).unionByName(
        table_max_df, allowMissingColumns=True
    )
    with cached(history.filter(all_not_null([key, version_col]))) as versioned_df:
        running_max_df = with_max_before(
            versioned_df, [key], LOG_ORDER_COLUMNS, version_col, max_version_col
        )
    stale_df = running_max_df.filter(F.col(version_col) < F.col(max_version_col))
    return stale_df.select(*MESSAGE_ID_COLUMNS, key, version_col, max_version_col)


def count_field_changes(records: DataFrame, key: str) -> DataFrame:
    """Count how each field changes between consecutive records with the same key.

    Categories: ``same``, ``filled`` (from null), ``changed`` (to another value) and ``wiped`` (to null).
    """

    def build_counts(name: str) -> Column:
        old = F.col("_previous")[name]
        new = F.col(quoted(name))
        return F.struct(
            F.lit(name).alias("field_name"),
            F.count_if(new.eqNullSafe(old)).alias("same"),
            F.count_if(old.isNull() & new.isNotNull()).alias("filled"),
            F.count_if(new != old).alias("changed"),
            F.count_if(old.isNotNull() & new.isNull()).alias("wiped"),
        )

    with cached(keyed(records, [key])) as keyed_df:
        updates_df = with_previous_row(
            keyed_df, [key], LOG_ORDER_COLUMNS, "_previous"
        ).filter("_previous IS NOT NULL")
    fields = [name for name in records.columns if name not in (key, *LOG_ORDER_COLUMNS)]
    return updates_df.agg(F.array(*map(build_counts, fields)).alias("counts")).select(
        F.inline("counts")
    )


def find_multi_partition_keys(records: DataFrame, key: str) -> DataFrame:
    """Return keys whose messages span multiple topic partitions and so cannot be ordered by offset.

    ``last_is_tied`` is true when the broker timestamp cannot identify the latest message either.
    """
    partition_stats_df = (
        keyed(records, [key])
        .groupBy(key, "partition_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("msg_key").isNull()).alias("unkeyed"),
            F.max("msg_time").alias("last_time"),
        )
    )
    # After aggregation each key has at most one row per partition, so hot keys do not skew this window.
    has_latest_message = F.col("last_time") == F.max("last_time").over(
        Window.partitionBy(key)
    )
    return (
        partition_stats_df.withColumn("holds_last", has_latest_message)
        .groupBy(key)
        .agg(
            F.sum("messages").alias("messages"),
            F.count("*").alias("partition_count"),
            F.sum("unkeyed").alias("unkeyed"),
            (F.count_if("holds_last") > 1).alias("last_is_tied"),
        )
        .filter("partition_count > 1")
    )


def _copies(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows with a non-null key, each with its occurrence count in ``_copies``."""
    return keyed(df, [key]).groupBy(*df.columns).agg(F.count("*").alias("_copies"))
