"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

_NTZ_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def periods_since_epoch(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the period containing ``timestamp``. Period 0 starts at the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)),
        F.lit(period_micros),
    )


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        periods_since_epoch(timestamp, MICROS_PER_DAY).cast("int")
    )


def truncate_to_minute(timestamp: Column | str) -> Column:
    return F.timestamp_micros(
        periods_since_epoch(timestamp, MICROS_PER_MINUTE) * MICROS_PER_MINUTE
    )


def ntz_to_timestamp(col_name: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to TIMESTAMP, interpreting its values as UTC."""
    # A cast or `timestampdiff` would be affected by the session time zone and its DST gaps.
    epoch_seconds = (F.col(col_name) - F.expr(_NTZ_EPOCH_SQL)).cast("decimal(20, 6)")
    return F.timestamp_seconds(epoch_seconds)


def timestamp_to_ntz(col_name: str) -> Column:
    """Convert a TIMESTAMP column to TIMESTAMP_NTZ in UTC; the inverse of :func:`ntz_to_timestamp`."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(col_name), F.expr(_NTZ_EPOCH_SQL)
    )
