"""Jobs that run the consumer with SQL templates: append, insert, update, patch, delete and report."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.files import Location
from rowtide.jobs.feed import (
    CHANGE_ORDER,
    JOIN_TEMPLATE_DIR,
    KEY_COLS,
    STATEMENT_TEMPLATE_DIR,
    JobWorkspace,
    load_decoder,
)
from rowtide.operators.per_key import (
    already_unique,
    first_per_key,
    keyed,
    last_values_per_key,
)
from rowtide.plans.staging import create_small_df
from rowtide.streaming.consumer import Consumer
from rowtide.streaming.metrics import BatchMetrics
from rowtide.streaming.writers import ReportWriter, TemplateWriter
from rowtide.tables.base import BatchId, Table
from rowtide.tables.batch_folder import BatchFolder

BATCHES_BEFORE_PAY_FREEZE = 4

TOTALS_SCHEMA = (
    "emp_id string, messages bigint, first_seen timestamp, last_seen timestamp,"
    " min_salary int, max_salary int"
)


def template_any_statement(
    spark: SparkSession,
    data_dir: str,
    template: Location = STATEMENT_TEMPLATE_DIR / "add_tidied_hires.sql",
    table: Table | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """Run the Spark SQL statement in ``template`` on each batch of the topic; return the table.

    The statement receives every record in the batch, and batches arrive in log order. The default
    template inserts missing employees with their text cleaned. The default ``table`` is a plain
    copy of the employees; ``MERGE``, ``UPDATE`` and ``DELETE`` need a table that supports them.
    """
    with JobWorkspace(spark, data_dir, "any_statement", batch_limit) as workspace:
        writer = TemplateWriter(
            table or workspace.plain_employees(), template, reduction=None
        )
        workspace.consumer(workspace.in_log_order(), writer).catch_up()
        return writer.table.read()


def template_rows_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged batches through four templates; return each batch's rows affected.

    They merge, insert, delete and only count, each on its own copy of the employees. The figures
    are those that are logged as a batch ends, with the size of the table afterwards.
    """
    metric_rows = []

    def record_metrics(statement: str, table: Table, metrics: BatchMetrics) -> None:
        counts = metrics.counts
        row_counts = counts.inserted, counts.updated, counts.deleted, counts.affected
        metric_rows.append(
            (
                statement,
                metrics.label,
                metrics.record_count,
                *row_counts,
                table.read().count(),
            )
        )

    with JobWorkspace(
        spark, data_dir, "rows_affected"
    ) as workspace, ExitStack() as stack:
        changes, streams = workspace.staged_changes(), []
        for statement, table, template in [
            ("merge", workspace.employees("merged"), JOIN_TEMPLATE_DIR / "upsert.sql"),
            (
                "insert",
                workspace.plain_employees("appended"),
                STATEMENT_TEMPLATE_DIR / "append_changes.sql",
            ),
            (
                "delete",
                workspace.employees("thinned"),
                JOIN_TEMPLATE_DIR / "delete_leavers.sql",
            ),
            (
                "select",
                workspace.plain_employees("counted"),
                STATEMENT_TEMPLATE_DIR / "count_known.sql",
            ),
        ]:
            writer = TemplateWriter(table, template, order=CHANGE_ORDER)
            callback = partial(record_metrics, statement, table)
            consumer = Consumer(
                changes, writer, workspace.checkpoint(statement), after_batch=callback
            )
            streams.append(stack.enter_context(consumer.start(trigger=None)))
        for stream in streams:
            stream.wait()

    schema = (
        "statement string, batch_id bigint, record_count bigint, inserted_rows bigint,"
        " updated_rows bigint, deleted_rows bigint, rows_affected bigint, table_rows bigint"
    )
    return create_small_df(spark, metric_rows, schema)


def template_append_history(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Append every message's record with an ``INSERT`` template; return the table.

    A second run from the same checkpoint appends nothing.
    """
    with JobWorkspace(spark, data_dir, "history", batch_limit) as workspace:
        writer = TemplateWriter(
            workspace.plain_employees(), STATEMENT_TEMPLATE_DIR / "append.sql"
        )
        consumer = workspace.consumer(workspace.subscription(workspace.topic()), writer)
        consumer.catch_up()
        consumer.catch_up()
        return writer.table.read()


def template_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each new employee's first staged change without updating any rows; return the table.

    This backfills a table whose existing rows are more trusted than the feed. The earliest change
    across all batches is used, so a single merge covers the whole backlog.
    """
    with JobWorkspace(spark, data_dir, "insert_only") as workspace:
        table = workspace.employees()
        template = JOIN_TEMPLATE_DIR / "insert_new.sql"
        writer = TemplateWriter(
            table, template, reduction=first_per_key, order=CHANGE_ORDER
        )
        writer.apply(workspace.input("staged_changes"))
        return table.read()


def template_update_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update salary, bonus and ``ts`` from the extract where pay has changed; return the table.

    Nothing is inserted or deleted, and a row whose pay is unchanged keeps its ``ts``.
    """
    with JobWorkspace(spark, data_dir, "update_pay") as workspace:
        template = JOIN_TEMPLATE_DIR / "update_pay.sql"
        writer = TemplateWriter(
            workspace.employees(), template, reduction=already_unique
        )
        writer.apply(workspace.input("employee_extract"))
        return writer.table.read()


def template_patch_upsert(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Upsert partial updates so that nulls never overwrite stored values; return the table.

    This suits producers that send only changed fields. Within a batch, each column takes its last
    non-null value.
    """
    with JobWorkspace(spark, data_dir, "patch", batch_limit) as workspace:
        template = JOIN_TEMPLATE_DIR / "patch.sql"
        writer = TemplateWriter(
            workspace.employees(), template, reduction=last_values_per_key
        )
        workspace.consumer(workspace.in_log_order(), writer).catch_up()
        return writer.table.read()


def template_delete_leavers(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Delete the employees listed on the leavers topic; return the remaining rows.

    All rows with a matching id are deleted. Unknown and duplicate ids are allowed, and order does
    not matter.
    """
    with JobWorkspace(spark, data_dir, "leavers", batch_limit) as workspace:
        template = JOIN_TEMPLATE_DIR / "delete_leavers.sql"
        table = workspace.employees()
        writer = TemplateWriter(
            table, template, reduction=first_per_key, skip_keyless=True
        )
        workspace.replay(writer, "leavers")
        return table.read()


def template_running_counts(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Add each batch to the per-employee totals exactly once; return the totals.

    Addition is not idempotent, so this relies on the table skipping batches it has already applied.
    """
    with JobWorkspace(spark, data_dir, "running_counts", batch_limit) as workspace:
        totals = workspace.table("message_totals", TOTALS_SCHEMA, KEY_COLS)
        template = JOIN_TEMPLATE_DIR / "running_counts.sql"
        writer = TemplateWriter(
            totals, template, reduction=_aggregate_batch_totals, skip_keyless=True
        )
        decoder = load_decoder(spark).only(*KEY_COLS, "salary")
        Consumer(
            workspace.subscription(workspace.topic()),
            writer,
            workspace.checkpoint(),
            decoder,
        ).catch_up()
        return totals.read()


def template_edit_between_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged batches and freeze pay midway by editing the template; return the table.

    The file is replaced after the fourth batch while the stream keeps running. After that, matched
    rows keep their existing salary and bonus.
    """
    with JobWorkspace(spark, data_dir, "edited_template") as workspace:
        template = (workspace.root / "merge.sql").create_text(
            _read_join_template("upsert.sql")
        )
        completed_batches = []

        def freeze_pay_when_due(metrics: BatchMetrics) -> None:
            completed_batches.append(metrics.label)
            if len(completed_batches) == BATCHES_BEFORE_PAY_FREEZE:
                template.rewrite(_read_join_template("upsert_frozen_pay.sql"))

        writer = TemplateWriter(workspace.employees(), template, order=CHANGE_ORDER)
        changes = workspace.staged_changes()
        Consumer(
            changes, writer, workspace.checkpoint(), after_batch=freeze_pay_when_due
        ).catch_up()
        return writer.table.read()


def template_select_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each staged batch by department with a read-only template, as a dry run.

    The template runs on one batch at a time, as a merge would, and no table is modified.
    """
    with JobWorkspace(spark, data_dir, "dry_run") as workspace:
        summaries = BatchFolder(workspace.root / "summaries")
        writer = ReportWriter(
            STATEMENT_TEMPLATE_DIR / "department_summary.sql", summaries
        )
        for batch_id, changes in workspace.staged_changes().batches():
            writer.write(changes, BatchId("staged", batch_id))
        return summaries.read(
            "batch_id bigint, department string, records bigint, distinct_ids bigint,"
            " salary_total bigint"
        )


def _aggregate_batch_totals(
    records: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return (
        keyed(records, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
        )
    )


def _read_join_template(filename: str) -> str:
    return (JOIN_TEMPLATE_DIR / filename).read_text(encoding="utf-8")
