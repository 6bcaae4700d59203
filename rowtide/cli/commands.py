"""CLI command handlers. Their docstrings are also used as the help text."""

from __future__ import annotations

import inspect
import logging
import signal
from argparse import Namespace
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from rowtide.files import HadoopPath
from rowtide.functions.json_types import JsonEncoding
from rowtide.jobs import discover_jobs
from rowtide.operators.codec import Decoder, encode
from rowtide.operators.per_key import first_per_key, last_per_key, last_values_per_key
from rowtide.sources.base import Broker
from rowtide.sources.folder import MessageFolder
from rowtide.sources.kafka import KafkaBroker
from rowtide.streaming.consumer import ConsumerRun
from rowtide.streaming.job import UpsertJob
from rowtide.streaming.writers import BY_TEMPLATE
from rowtide.tables.base import PREVIEW_ROWS, SESSION_CATALOG, Table, TableName
from rowtide.tables.bucketed import BucketedTable
from rowtide.tables.catalog import (
    ICEBERG_PLUGIN,
    CatalogConfig,
    CatalogTable,
    TableLayout,
    open_table,
)

log = logging.getLogger(__name__)

APP_NAME = "rowtide"
BUCKETED = "bucketed"

DEDUP_STRATEGIES = {
    "last": last_per_key,
    "first": first_per_key,
    "last-values": last_values_per_key,
    "all": None,
}


def consume(args: Namespace) -> None:
    """Apply a topic's messages to a table in micro-batches until stopped."""
    job_name = args.name or f"{args.table}-upsert"
    table = _load_existing_table(args, job_name)
    job = UpsertJob(
        name=job_name,
        broker=_build_broker(table.spark, args),
        topic=args.topic,
        schema_file=args.schema_file,
        template=args.template,
        table=table,
        checkpoint=args.checkpoint,
        start_at=args.start_at,
        consumer_group=args.consumer_group,
        batch_limit=args.batch_limit,
        trigger=None if args.until_caught_up else args.trigger,
        keys=args.key,
        reduction=DEDUP_STRATEGIES.get(args.per_key, BY_TEMPLATE),
        order_by=args.order_by,
        spelling=JsonEncoding(avro_times=args.avro_times),
        quarantine=args.quarantine,
        incomplete=args.incomplete,
        commits=args.commits,
    )
    with job.start() as run, _stop_on_signals(run):
        run.wait()


def publish(args: Namespace) -> None:
    """Publish each row of a Parquet table to a topic as a JSON message."""
    spark = _build_spark_session()
    _build_broker(spark, args).publish(
        encode(spark.read.parquet(args.input), args.topic)
    )


def create_table(args: Namespace) -> None:
    """Create the namespace and table if they do not exist."""
    spark = _build_spark_session(_build_catalog_binding(args))
    table_name = _build_table_name(args)
    provider = args.format or (
        BUCKETED if table_name.catalog == SESSION_CATALOG else TableLayout.provider
    )
    if provider == BUCKETED:
        table = BucketedTable(spark, table_name, args.key)
    else:
        layout = TableLayout(provider, args.partition_by, dict(args.property))
        table = CatalogTable(
            spark, table_name, layout.keyed_by(args.key) if args.key else layout
        )
    schema = Decoder.from_file(spark, args.schema_file).schema
    table.create(schema)
    if args.add_columns:
        table.add_missing_columns(schema)
    log.info("%s is ready", table_name)
    is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    if is_in_memory and table_name.catalog == SESSION_CATALOG:
        log.warning(
            "This session has no metastore, so no later command will find %s",
            table_name,
        )


def drop_table(args: Namespace) -> None:
    """Drop a table and its data, if it exists."""
    open_table(
        _build_spark_session(_build_catalog_binding(args)), _build_table_name(args)
    ).drop()


def show_table(args: Namespace) -> None:
    """Print a table's first rows and its row count."""
    table = _load_existing_table(args)
    table.preview(args.rows)
    table.row_count().show()


def list_jobs(args: Namespace) -> None:
    """List the built-in jobs for the HR feed."""
    for name, job in discover_jobs().items():
        print(f"{name:32}{job.__doc__.splitlines()[0]}")


def run_job(args: Namespace) -> None:
    """Run one of the built-in jobs."""
    job = discover_jobs()[args.job]
    options = {} if args.batch_limit is None else {"batch_limit": args.batch_limit}
    if options.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"{args.job} takes no batch limit")
    result_df = job(_build_spark_session(), args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(PREVIEW_ROWS)


def _build_spark_session(
    catalog: CatalogConfig | None = None, app_name: str = APP_NAME
) -> SparkSession:
    spark_conf = catalog.session_settings() if catalog else {}
    return SparkSession.builder.appName(app_name).config(map=spark_conf).getOrCreate()


def _build_catalog_binding(args: Namespace) -> CatalogConfig | None:
    catalog_options = args.catalog_impl, args.warehouse, args.region
    if not args.catalog_plugin and not any(catalog_options):
        return None
    return CatalogConfig(
        args.catalog, *catalog_options, plugin=args.catalog_plugin or ICEBERG_PLUGIN
    )


def _build_table_name(args: Namespace) -> TableName:
    return TableName(args.catalog, args.database, args.table)


def _load_existing_table(args: Namespace, app_name: str = APP_NAME) -> Table:
    table = open_table(
        _build_spark_session(_build_catalog_binding(args), app_name),
        _build_table_name(args),
    )
    if not table.exists():
        raise LookupError(f"table {table.name} does not exist; create-table makes it")
    return table


def _build_broker(spark: SparkSession, args: Namespace) -> Broker:
    if args.folder:
        return MessageFolder(HadoopPath(spark, args.folder))
    return KafkaBroker(spark, args.bootstrap_servers, dict(args.client))


@contextmanager
def _stop_on_signals(run: ConsumerRun) -> Iterator[None]:
    """Shut down gracefully on SIGINT or SIGTERM, letting the current micro-batch finish."""
    signums = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: run.request_stop())
        for signum in signums
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
