"""Jobs for the history that a plain upsert overwrites: SCD Type 2, as-of joins and erasure."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs.feed import (
    KEY_COL,
    KEY_COLS,
    JobWorkspace,
    load_decoder,
    read_messages,
)
from rowtide.jobs.lifecycle import REPAIR_ORDER
from rowtide.operators.erasure import ERASED_FOR_COL, ErasurePolicy
from rowtide.operators.merge import MergeSource, MergeSpec
from rowtide.operators.ordered import as_of_join
from rowtide.operators.per_key import last_per_key
from rowtide.plans.staging import stored
from rowtide.sources.envelope import LOG_ORDER_COLUMNS
from rowtide.sources.folder import MessageFolder
from rowtide.streaming.history import SCD2_COLUMNS, SCD2Writer

ERASURE_REQUEST_FILTER = "topic = 'leavers' AND reason = 'erasure request'"


def stream_employee_versions(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Build and return an SCD Type 2 table of employee versions and their validity periods.

    A record starts a new version if any field other than ``ts`` has changed. Each version is valid
    from its message time until that of the next version. Records with a null key are skipped.
    """
    with JobWorkspace(spark, data_dir, "versions", batch_limit) as workspace:
        schema = load_decoder(spark).schema
        table = workspace.table(
            "employee_versions", f"{schema.toDDL()}, {SCD2_COLUMNS}", KEY_COLS
        )
        tracked_cols = [name for name in schema.names if name not in (KEY_COL, "ts")]
        workspace.consumer(
            workspace.in_log_order(), SCD2Writer(table, KEY_COLS, tracked_cols)
        ).catch_up()
        return table.read()


def enrich_timesheets_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich timesheets with department, state and salary as of clock-in; save and return them.

    ``found_in`` is 'topic' if the values come from the employee's latest message up to
    ``clock_in``, 'table' if they fall back to the latest table row, and 'none' otherwise.
    """
    attribute_cols = ["department", "state", "salary"]
    keys = (KEY_COL, "work_date")
    with JobWorkspace(spark, data_dir, "timesheets_as_of") as workspace:
        timesheets = read_messages(spark, data_dir, "timesheets")
        timesheets = last_per_key(
            load_decoder(spark, "timesheets").decode(timesheets),
            keys,
            LOG_ORDER_COLUMNS,
        )
        timesheets = timesheets.drop(*LOG_ORDER_COLUMNS)
        records = (
            load_decoder(spark)
            .only(KEY_COL, *attribute_cols)
            .decode(read_messages(spark, data_dir))
        )
        latest_df = last_per_key(workspace.input("employees"), KEY_COLS, REPAIR_ORDER)
        enriched_df = (
            as_of_join(
                timesheets, records, KEY_COLS, "clock_in", LOG_ORDER_COLUMNS, "sent"
            )
            .join(
                latest_df.select(KEY_COL, F.struct(*attribute_cols).alias("held")),
                KEY_COL,
                "left",
            )
            .selectExpr(
                *timesheets.columns,
                *(
                    f"IF(sent IS NULL, held.{name}, sent.{name}) AS {name}"
                    for name in attribute_cols
                ),
                "CASE WHEN sent IS NOT NULL THEN 'topic' WHEN held IS NOT NULL THEN 'table'"
                " ELSE 'none' END AS found_in",
            )
        )
        table_name = str(workspace.table_name("enriched_timesheets"))
        enriched_df.write.saveAsTable(table_name, format="parquet")
        return spark.table(table_name)


def erase_requested_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to the table and both archives; return deleted counts per employee.

    A message is deleted if its payload or key identifies the employee, so a replay cannot restore
    the data. Only the requests are retained. The cleaned archives are written to the ``archives``
    folder as replacements for the inputs, and all output is read back to verify the erasure.
    """
    hr_policy = ErasurePolicy(
        load_decoder(spark, "leavers"), KEY_COL, F.expr(ERASURE_REQUEST_FILTER)
    )
    policies = {
        "employee_messages": replace(hr_policy, is_request=F.lit(False)),
        "hr_messages": hr_policy,
    }
    with JobWorkspace(spark, data_dir, "erasure") as workspace:
        requests = hr_policy.requests(read_messages(spark, data_dir, "leavers"))
        requests = stored(requests, "erasure_requests")

        table = workspace.employees()
        row_counts = (
            table.read().join(requests, KEY_COL, "left_semi").groupBy(KEY_COL).count()
        )
        erased_counts = {"table_rows_erased": stored(row_counts, "erased_rows")}
        delete_spec = MergeSpec(KEY_COLS, delete_if="true", insert_if="false")
        table.merge(MergeSource(requests, unique=True), delete_spec)
        _assert_erased(table.read().join(requests, KEY_COL, "left_semi"), table.name)

        for name, policy in policies.items():
            marked_df, is_erased = (
                policy.mark(workspace.input(name), requests),
                F.col(ERASED_FOR_COL).isNotNull(),
            )
            archive = MessageFolder(workspace.root / "archives" / name)
            archive.append(marked_df.filter(~is_erased))
            _assert_erased(
                policy.mark(archive.read(), requests).filter(is_erased), archive.path
            )
            erased_counts[f"{name}_erased"] = (
                marked_df.filter(is_erased).groupBy(ERASED_FOR_COL).count()
            )

    for name, count_df in erased_counts.items():
        requests = requests.join(count_df.toDF(KEY_COL, name), KEY_COL, "left")
    return requests.fillna(0, list(erased_counts))


def _assert_erased(remaining_df: DataFrame, location: object) -> None:
    if not remaining_df.isEmpty():
        raise RuntimeError(f"{location} still holds rows that were to be erased")
