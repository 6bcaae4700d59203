"""Jobs that create, read, repair, drop and rebuild the employees table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.feed import (
    KEY_COLS,
    JobWorkspace,
    load_decoder,
    compute_employee_totals,
)
from rowtide.operators.per_key import last_per_key
from rowtide.plans.staging import create_small_df
from rowtide.reports.audits import count_non_nulls

# A repair deduplicates each employee's rows by keeping the one that sorts last by these columns.
REPAIR_ORDER = ("ts", "employee_name", "department", "state", "salary", "age", "bonus")


def create_employee_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the table, rerun the create, and return its columns with non-null counts.

    Use the ``create-table`` command to create it with a custom catalog, namespace and name.
    """
    with JobWorkspace(spark, data_dir, "create") as workspace:
        table = workspace.employees()
        table.create(load_decoder(spark).schema)
        return count_non_nulls(table.read())


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the employees as a catalog table, print a preview and read all rows by table name."""
    with JobWorkspace(spark, data_dir, "scan") as workspace:
        table = workspace.plain_employees()
        table.preview()
        return table.read()


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the employees as a catalog table and query its row count by table name."""
    with JobWorkspace(spark, data_dir, "count") as workspace:
        return workspace.plain_employees().row_count()


def repair_employee_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the table to each employee's latest row, drop null keys and return the table.

    Merges produce such rows because they insert every message with a null key and every duplicate
    of a new key within a batch. The repair is idempotent.
    """
    with JobWorkspace(spark, data_dir, "repair") as workspace:
        table = workspace.employees()
        latest_df = last_per_key(table.read(), KEY_COLS, REPAIR_ORDER)
        table.replace(latest_df, most_rows=table.state().rows)
        return table.read()


def drop_and_rebuild_table(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Drop and recreate the table, replay the entire topic and return table stats for each stage.

    The replay uses a new checkpoint and starts from the earliest offsets, so no state carries over
    from the old table.
    """
    with JobWorkspace(spark, data_dir, "rebuild", batch_limit) as workspace:
        table = workspace.employees()

        def get_table_stats(stage: str) -> tuple:
            if not table.exists():
                return stage, False, None, None
            totals = compute_employee_totals(table)
            return stage, True, totals.rows, totals.salary_total

        stage_stats = [get_table_stats("loaded")]
        table.drop()
        stage_stats.append(get_table_stats("dropped"))
        table.create(load_decoder(spark).schema)
        stage_stats.append(get_table_stats("recreated"))
        workspace.upsert_job(workspace.topic(), table).catch_up()
        stage_stats.append(get_table_stats("rebuilt"))

    schema = "stage string, table_exists boolean, row_count bigint, salary_total bigint"
    return create_small_df(spark, stage_stats, schema)
