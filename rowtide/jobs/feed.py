"""Inputs, schemas, templates and shared setup for the HR feed jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rowtide.files import HadoopPath
from rowtide.functions.json_types import JsonEncoding
from rowtide.operators.codec import Decoder
from rowtide.operators.ordered import with_row_index
from rowtide.sources.base import DEFAULT_BATCH_LIMIT, EARLIEST, BatchSize, Source
from rowtide.sources.envelope import ALL_TOPICS, ENVELOPE_SCHEMA, LOG_ORDER_COLUMNS
from rowtide.sources.feed import BatchFeed
from rowtide.sources.folder import FolderSubscription, MessageFolder
from rowtide.streaming.commits import COMMIT_COLUMNS
from rowtide.streaming.consumer import Consumer
from rowtide.streaming.job import UpsertJob
from rowtide.streaming.writers import BatchWriter
from rowtide.tables.base import Table
from rowtide.tables.bucketed import BucketedTable
from rowtide.tables.catalog import CatalogTable, TableLayout
from rowtide.workspace import Workspace

KEY_COL = "emp_id"
KEY_COLS = (KEY_COL,)
EMPLOYEE_TOPIC = "customers"
CONSUMER_GROUP = "spark-consumer"
JOB_NAME = "employee-upsert"

# Staged changes are applied in this order.
CHANGE_ORDER = ("batch_id", "change_id")

# Two-phase jobs process the first week's messages in phase one and the rest in phase two.
FIRST_WEEK_FILTER = "msg_time < TIMESTAMP '2025-03-10 00:00:00Z'"
AFTER_FIRST_WEEK_FILTER = f"NOT {FIRST_WEEK_FILTER}"

SCHEMA_DIR = Path(__file__).parent / "schemas"
JOIN_TEMPLATE_DIR = Path(__file__).parent / "templates" / "joins"
STATEMENT_TEMPLATE_DIR = Path(__file__).parent / "templates" / "statements"

_EMPLOYEE_SCHEMA = (
    "emp_id string, employee_name string, department string, state string,"
    " salary int, age int, bonus int, ts bigint"
)
_INPUT_SCHEMAS = {
    "employee_messages": ENVELOPE_SCHEMA,
    "hr_messages": ENVELOPE_SCHEMA,
    "employees": _EMPLOYEE_SCHEMA,
    "employee_extract": _EMPLOYEE_SCHEMA,
    "staged_changes": f"change_id bigint, batch_id bigint, {_EMPLOYEE_SCHEMA}",
    "offset_commits": COMMIT_COLUMNS,
    "schema_files": "file_name string, schema_text string",
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,"
        " props string"
    ),
}

_TOPIC_ENCODINGS = {
    "timesheets": JsonEncoding(avro_times=True),
    "events": JsonEncoding(quoted_non_finite=True),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(_INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a message folder instead of a broker."""

    folder: MessageFolder
    name: str = ALL_TOPICS

    def read(self) -> DataFrame:
        return self.folder.read(self.name)


def get_archived_topic(
    spark: SparkSession, data_dir: str, topic: str = EMPLOYEE_TOPIC
) -> FolderTopic:
    """Return a topic's archived log. The employee topic is stored in a separate table."""
    data_path = HadoopPath(spark, data_dir)
    if topic == EMPLOYEE_TOPIC:
        return FolderTopic(MessageFolder(data_path / "employee_messages.parquet"))
    return FolderTopic(MessageFolder(data_path / "hr_messages.parquet"), topic)


def read_messages(
    spark: SparkSession, data_dir: str, topic: str = EMPLOYEE_TOPIC
) -> DataFrame:
    return get_archived_topic(spark, data_dir, topic).read()


def read_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, data_dir).unionByName(
        read_table(spark, data_dir, "hr_messages")
    )


def load_decoder(spark: SparkSession, topic: str = EMPLOYEE_TOPIC) -> Decoder:
    """Build a decoder from the topic's schema file, ``<topic>.avsc``."""
    return Decoder.from_file(
        spark, SCHEMA_DIR / f"{topic}.avsc", _TOPIC_ENCODINGS.get(topic, JsonEncoding())
    )


def compute_employee_totals(table: Table) -> Row:
    """Return the current ``rows``, ``keyless_rows`` and ``salary_total`` of an employees table."""
    return (
        table.read()
        .selectExpr(
            "count(*) AS rows",
            f"count_if({KEY_COL} IS NULL) AS keyless_rows",
            "coalesce(sum(salary), 0) AS salary_total",
        )
        .first()
    )


class JobWorkspace(Workspace):
    """Workspace for a single job that reads the feed in ``data_dir``.

    :param batch_limit: maximum messages per micro-batch for streams created by this workspace.
        If ``None``, the batch size grows while there is a backlog; see :class:`BatchSize`.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        purpose: str,
        batch_limit: int | None = DEFAULT_BATCH_LIMIT,
    ) -> None:
        super().__init__(spark, purpose)
        self.data_dir = data_dir
        self.batch_limit = batch_limit

    def input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def empty_table(
        self, topic: str = EMPLOYEE_TOPIC, keys: Sequence[str] = KEY_COLS
    ) -> BucketedTable:
        """Create an empty table with the topic's schema."""
        name = "employees" if topic == EMPLOYEE_TOPIC else topic
        return self.table(name, load_decoder(self.spark, topic).schema, keys)

    def employees(self, name: str = "employees") -> BucketedTable:
        """Create the employees table from its initial snapshot, before any messages or changes."""
        table = self.table(name, load_decoder(self.spark).schema, KEY_COLS)
        table.replace(self.input("employees"))
        return table

    def plain_employees(self, name: str = "employees") -> CatalogTable:
        """Load the initial snapshot into a plain Parquet table (supports inserts, not merges)."""
        table = CatalogTable(self.spark, self.table_name(name), TableLayout("parquet"))
        table.create(load_decoder(self.spark).schema)
        table.replace(self.input("employees"))
        return table

    def empty_topic(self, name: str = ALL_TOPICS) -> FolderTopic:
        """Create an empty topic for the job to publish to."""
        return FolderTopic(MessageFolder(self.transient("topic")), name)

    def topic(self, name: str = EMPLOYEE_TOPIC) -> FolderTopic:
        return get_archived_topic(self.spark, self.data_dir, name)

    def subscription(self, topic: FolderTopic) -> FolderSubscription:
        """Subscribe to a topic from the earliest offsets, reading it in place and in file order."""
        return topic.folder.subscribe(topic.name, EARLIEST, self.batch_limit)

    def in_log_order(self) -> BatchFeed:
        """Return a sorted copy of the employee topic for writers that need messages in order."""
        indexed_df = with_row_index(
            self.topic().read(), LOG_ORDER_COLUMNS, "index", self.transient("sorted")
        )
        feed = BatchFeed(self.transient("feed"), ENVELOPE_SCHEMA)
        feed.add(
            indexed_df, _batch_id_for_index("index", BatchSize.of(self.batch_limit))
        )
        return feed

    def batch_feed(self, df: DataFrame, batch_id_col: Column) -> BatchFeed:
        """Split ``df`` into one batch per value of the integer column ``batch_id_col``."""
        feed = BatchFeed(self.transient("feed"), df.schema)
        feed.add(df, batch_id_col)
        return feed

    def staged_changes(self) -> BatchFeed:
        return self.batch_feed(self.input("staged_changes"), F.col("batch_id"))

    def upsert_job(self, topic: FolderTopic, table: Table) -> UpsertJob:
        """Build a job that upserts employee messages, starting from the earliest offsets."""
        return UpsertJob(
            broker=topic.folder,
            topic=topic.name,
            start_at=EARLIEST,
            consumer_group=CONSUMER_GROUP,
            batch_limit=self.batch_limit,
            schema_file=SCHEMA_DIR / f"{EMPLOYEE_TOPIC}.avsc",
            template=JOIN_TEMPLATE_DIR / "upsert.sql",
            table=table,
            checkpoint=self.checkpoint(table.name.table),
        )

    def consumer(
        self, source: Source, writer: BatchWriter, topic: str = EMPLOYEE_TOPIC
    ) -> Consumer:
        """Build a consumer that decodes messages with the topic's schema file."""
        return Consumer(
            source, writer, self.checkpoint(), load_decoder(self.spark, topic)
        )

    def replay(self, writer: BatchWriter, topic: str = EMPLOYEE_TOPIC) -> None:
        """Stream a topic's entire archived log to ``writer``."""
        self.consumer(self.subscription(self.topic(topic)), writer, topic).catch_up()


def _batch_id_for_index(index_col: str, batch_size: BatchSize) -> Column:
    """Map a message's zero-based log position in ``index_col`` to its batch ID."""
    cases, start = [], 0
    while batch_size.limit < batch_size.ceiling:
        start += batch_size.limit
        cases.append(f"WHEN {index_col} < {start:d} THEN {len(cases)}")
        batch_size = batch_size.grown()
    max_size_expr = f"{len(cases)} + ({index_col} - {start:d}) DIV {batch_size.limit:d}"
    return F.expr(
        f"CASE {' '.join(cases)} ELSE {max_size_expr} END" if cases else max_size_expr
    )
