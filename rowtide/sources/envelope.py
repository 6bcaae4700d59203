"""The message envelope schema shared by all sources."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

ENVELOPE_SCHEMA = (
    StructType()
    .add("msg_key", BinaryType())
    .add("msg_value", BinaryType())
    .add("topic", StringType())
    .add("partition_id", LongType())
    .add("msg_offset", LongType())
    .add("msg_time", TimestampType())
    .add("time_type", IntegerType())
)

# Columns that uniquely identify a message within its topic.
MESSAGE_ID_COLUMNS = ("partition_id", "msg_offset")

# Sort key that defines the order in which a topic's messages are applied.
LOG_ORDER_COLUMNS = ("msg_time", *MESSAGE_ID_COLUMNS)

# Wildcard that subscribes to every topic in a folder or archive.
ALL_TOPICS = "*"


def in_topics(topics: str) -> Column:
    """Return a predicate matching messages in the comma-separated ``topics``."""
    if topics == ALL_TOPICS:
        return F.lit(True)
    return F.col("topic").isin([name.strip() for name in topics.split(",")])
