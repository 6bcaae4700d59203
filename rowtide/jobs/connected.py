"""HR feed jobs that require a Kafka cluster or an external catalog, and their connectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.files import Location
from rowtide.jobs.feed import (
    CONSUMER_GROUP,
    EMPLOYEE_TOPIC,
    JOB_NAME,
    JOIN_TEMPLATE_DIR,
    KEY_COLS,
    SCHEMA_DIR,
    STATEMENT_TEMPLATE_DIR,
    load_decoder,
    read_table,
)
from rowtide.operators.per_key import already_unique
from rowtide.sources.base import EARLIEST
from rowtide.sources.kafka import KafkaBroker
from rowtide.streaming.consumer import ConsumerRun
from rowtide.streaming.job import UpsertJob
from rowtide.streaming.writers import TemplateWriter
from rowtide.tables.base import Table, TableName
from rowtide.tables.bucketed import BucketedTable
from rowtide.tables.catalog import CatalogConfig, CatalogTable, TableLayout


def live_broker_upsert(
    bootstrap_servers: str, table: Table, checkpoint: Location
) -> ConsumerRun:
    """Upsert from the Kafka employee topic on a one-minute trigger until the returned run is stopped.

    Restarting with the same ``table`` and ``checkpoint`` resumes from the checkpointed offsets.
    """
    template_dir = (
        JOIN_TEMPLATE_DIR
        if isinstance(table, BucketedTable)
        else STATEMENT_TEMPLATE_DIR
    )
    return UpsertJob(
        name=JOB_NAME,
        broker=KafkaBroker(table.spark, bootstrap_servers),
        topic=EMPLOYEE_TOPIC,
        start_at=EARLIEST,
        consumer_group=CONSUMER_GROUP,
        schema_file=SCHEMA_DIR / f"{EMPLOYEE_TOPIC}.avsc",
        template=template_dir / "upsert.sql",
        table=table,
        keys=KEY_COLS,
        checkpoint=checkpoint,
    ).start()


def external_catalog_merge(
    spark: SparkSession, data_dir: str, catalog: CatalogConfig, namespace: str
) -> DataFrame:
    """Upsert the extract into the employees table in ``catalog`` and return the table's rows.

    Uses the table format's native MERGE. If the table does not exist, it is first created and
    loaded with the feed's employees.
    """
    catalog.bind(spark)
    table_name = TableName(catalog.name, namespace, "employees")
    table = CatalogTable(spark, table_name, TableLayout().keyed_by(KEY_COLS))
    if not table.exists():
        table.create(load_decoder(spark).schema)
        table.replace(read_table(spark, data_dir, "employees"))
    template = STATEMENT_TEMPLATE_DIR / "upsert.sql"
    writer = TemplateWriter(table, template, KEY_COLS, reduction=already_unique)
    writer.apply(read_table(spark, data_dir, "employee_extract"))
    return table.read()
