"""Batch jobs that merge an extract or a backlog of staged changes into the employees table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs.feed import (
    CHANGE_ORDER,
    KEY_COL,
    KEY_COLS,
    JobWorkspace,
    compute_employee_totals,
    read_table,
)
from rowtide.operators.merge import MergeSpec, build_change_feed
from rowtide.operators.per_key import already_unique, keyless, last_per_key
from rowtide.plans.staging import create_small_df
from rowtide.reports.audits import find_merge_conflicts
from rowtide.streaming.screening import write_or_quarantine
from rowtide.streaming.writers import MergeWriter
from rowtide.tables.base import BatchId
from rowtide.tables.batch_folder import BatchFolder

log = logging.getLogger(__name__)


def merge_upsert_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the HR system's full extract in a single merge and return the table.

    Every matched row is overwritten with the extract's values, including nulls. New keys are
    inserted and nothing is deleted.
    """
    with JobWorkspace(spark, data_dir, "extract") as workspace:
        writer = MergeWriter(
            workspace.employees(), MergeSpec(KEY_COLS), reduction=already_unique
        )
        counts = writer.apply(workspace.input("employee_extract"))
        log.info("Merged the extract: %d rows affected", counts.affected)
        return writer.table.read()


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview merging the extract as a change feed of inserts and update pre- and post-images.

    Unchanged rows are omitted and the table is not modified.
    """
    employees = read_table(spark, data_dir, "employees")
    return build_change_feed(
        employees, read_table(spark, data_dir, "employee_extract"), KEY_COLS
    )


def latest_change_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change per staged batch and employee, with a count of superseded rows.

    A batch deduplicated this way cannot fail a merge or insert a key twice. All rows with a null
    key are kept.
    """
    changes = read_table(spark, data_dir, "staged_changes")
    superseded_count = (F.count("*") - 1).alias("superseded_rows")
    latest_df = last_per_key(
        changes, ["batch_id", KEY_COL], ["change_id"], superseded_count
    )
    return latest_df.unionByName(
        keyless(changes, KEY_COLS).withColumn("superseded_rows", F.lit(0))
    )


def merge_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys within a staged batch that would fail its merge or be inserted twice.

    Each batch is checked as if all earlier batches had been applied.
    """
    changes = read_table(spark, data_dir, "staged_changes")
    return find_merge_conflicts(
        changes, read_table(spark, data_dir, "employees"), KEY_COL, "batch_id"
    )


def merge_batches_latest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the staged backlog with last-write-wins in delivery order and return the table.

    This is equivalent to merging the batches sequentially but needs only one merge.
    """
    with JobWorkspace(spark, data_dir, "backlog") as workspace:
        writer = MergeWriter(
            workspace.employees(), MergeSpec(KEY_COLS), order=CHANGE_ORDER
        )
        writer.apply(workspace.input("staged_changes"))
        return writer.table.read()


def merge_replay_lost_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a lost checkpoint by applying the backlog twice, and return the table.

    The replay is idempotent for rows with a key, but rows with a null key are inserted again.
    """
    with JobWorkspace(spark, data_dir, "lost_checkpoint") as workspace:
        writer = MergeWriter(
            workspace.employees(), MergeSpec(KEY_COLS), order=CHANGE_ORDER
        )
        backlog = workspace.input("staged_changes")
        writer.write(backlog, BatchId("lost-checkpoint", 0))
        writer.write(backlog, BatchId("new-checkpoint", 0))
        return writer.table.read()


def merge_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged batches in order; return inserted, updated and changed counts per batch.

    The counts are collected during the write, so they need no extra table scan.
    """
    with JobWorkspace(spark, data_dir, "row_counts") as workspace:
        table = workspace.employees()
        writer = MergeWriter(table, MergeSpec(KEY_COLS), order=CHANGE_ORDER)
        batch_stats = []
        for batch_id, changes in workspace.staged_changes().batches():
            counts = writer.write(changes, BatchId("backlog", batch_id))
            merge_metrics = (
                counts.inserted,
                counts.updated,
                counts.changed,
                table.state().rows,
            )
            batch_stats.append((batch_id, changes.count(), *merge_metrics))

    schema = (
        "batch_id bigint, source_rows bigint, inserted_rows bigint, updated_rows bigint,"
        " changed_rows bigint, table_rows bigint"
    )
    return create_small_df(spark, batch_stats, schema)


def merge_batches_skip_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged batches without deduplication, quarantining any with an ambiguous match.

    A match is ambiguous when several source rows match one target row. Such batches are written in
    full to the ``rejected`` folder. Returns each batch's status and the table totals after it.
    """
    with JobWorkspace(spark, data_dir, "skip_failed") as workspace:
        strict_writer = MergeWriter(
            workspace.employees(), MergeSpec(KEY_COLS), reduction=None
        )
        quarantine = BatchFolder(workspace.root / "rejected")
        batch_stats, totals = [], None
        for batch_id, changes in workspace.staged_changes().batches():
            applied = write_or_quarantine(
                strict_writer, quarantine, changes, BatchId("backlog", batch_id)
            )
            if applied or totals is None:
                totals = compute_employee_totals(strict_writer.table)
            status = "applied" if applied else "skipped"
            batch_stats.append(
                (batch_id, status, changes.count(), totals.rows, totals.salary_total)
            )

    schema = "batch_id bigint, status string, source_rows bigint, table_rows bigint, salary_total bigint"
    return create_small_df(spark, batch_stats, schema)
