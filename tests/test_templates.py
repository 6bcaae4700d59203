"""Tests for rendering SQL templates and running them against a batch."""

import logging
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from rowtide.jobs.connected import external_catalog_merge
from rowtide.jobs.feed import JOIN_TEMPLATE_DIR, STATEMENT_TEMPLATE_DIR
from rowtide.jobs.templated import TOTALS_SCHEMA, _aggregate_batch_totals
from rowtide.operators.merge import RowCounts
from rowtide.operators.per_key import already_unique
from rowtide.plans.template import SqlTemplate, TemplateError, build_table_placeholders
from rowtide.streaming.writers import ReportWriter, TemplateWriter
from rowtide.tables.base import BatchId, TableName
from rowtide.tables.batch_folder import BatchFolder
from rowtide.tables.catalog import CatalogTable
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.feed_model import FeedModel
from tests.support.pairs import PAIR_DECODER, PAIR_UPSERT_TEMPLATE, messages

BATCH_ID = BatchId("stream", 0)

TARGET_ROWS = [
    ("same", "Ann", "IT", "CA", 1, 30, None, 5),
    ("twice", "Bo", "HR", "NY", 2, 31, 7, 5),
    ("twice", None, "HR", "TX", 3, 32, 8, 6),
    ("untouched", "Cy", "IT", "CA", 4, 33, 9, 5),
    (None, "Di", None, None, 5, None, None, None),
]
SOURCE_ROWS = [
    ("same", "Anne", None, "CA", 1, 40, None, 9),
    ("twice", "Bob", "", None, 3, None, 8, 1),
    ("new", None, "Sales", "FL", 6, 41, 0, 2),
    (None, "Ed", "IT", None, 7, 42, 1, 3),
]


@pytest.fixture
def template(tmp_path):
    def write_template(text):
        (tmp_path / "template.sql").write_text(text)
        return tmp_path / "template.sql"

    return write_template


@pytest.fixture
def assert_forms_agree(bucketed_table, native_table, frame):
    def assert_same_results(template_name, schema, target_rows, source_rows):
        results = []
        for make_table, template_dir in [
            (bucketed_table, JOIN_TEMPLATE_DIR),
            (native_table, STATEMENT_TEMPLATE_DIR),
        ]:
            table = make_table(target_rows, schema, ["emp_id"])
            writer = TemplateWriter(
                table,
                template_dir / template_name,
                ["emp_id"],
                reduction=already_unique,
            )
            writer.apply(frame(source_rows, schema))
            results.append(collect_rows(table.read()))
        assert_same_rows(*results)
        assert set(results[0]) != set(target_rows)

    return assert_same_results


def list_staged_views(spark):
    return collect_rows(spark.sql("SHOW VIEWS IN global_temp"))


@pytest.mark.parametrize(
    ("kind", "form"),
    [("bucketed_table", JOIN_TEMPLATE_DIR), ("native_table", STATEMENT_TEMPLATE_DIR)],
)
def test_running_counts_are_idempotent_on_batch_replay(
    request, spark, monkeypatch, kind, form
):
    # Simulate a crash after every statement, before its batch is marked as applied.
    monkeypatch.setattr(CatalogTable, "mark_applied", lambda table, batch: None)
    schema = TOTALS_SCHEMA + (", last_batch string" if kind == "native_table" else "")
    table = request.getfixturevalue(kind)([], schema, ["emp_id"])
    writer = TemplateWriter(
        table,
        form / "running_counts.sql",
        ["emp_id"],
        reduction=_aggregate_batch_totals,
        skip_keyless=True,
    )
    batches = [
        [("a", None), ("a", None), ("b", 5)],
        [("a", 2), None],
        [("a", 1), ("c", None)],
    ]
    for batch_number in [0, 1, 1, 2]:
        records_df = PAIR_DECODER.decode(
            messages(spark, batches[batch_number], 20 - 10 * batch_number)
        )
        records_df = records_df.withColumnsRenamed({"k": "emp_id", "v": "salary"})
        writer.write(records_df, BatchId("stream", batch_number))
    seconds_exprs = [f"second({name})" for name in ("first_seen", "last_seen")]
    assert_same_rows(
        table.read().selectExpr(
            "emp_id", "messages", *seconds_exprs, "min_salary", "max_salary"
        ),
        [("a", 4, 0, 21, 1, 2), ("b", 1, 22, 22, 5, 5), ("c", 1, 1, 1, None, None)],
    )


def test_extract_is_merged_natively_in_external_catalog(spark, space, lake, sample_dir):
    session = spark.newSession()
    catalog = replace(lake, region="north-1")
    merged_df = external_catalog_merge(session, sample_dir, catalog, space.namespace)
    assert not merged_df.inputFiles()
    assert session.conf.get("spark.sql.catalog.lake.client.region") == "north-1"
    assert_same_rows(merged_df, FeedModel(sample_dir).merge_upsert_extract())


@pytest.mark.parametrize(
    ("statement", "expected", "counts"),
    [
        (
            "MERGE INTO `{catalogName}`.`{dataBaseName}`.`{tableName}` old"
            " USING global_temp.source_data new ON old.k = new.k"
            " WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *;",
            [("a", 3), ("b", 1), ("c", 4), (None, None)],
            RowCounts(inserted=2, updated=1, changed=1),
        ),
        (
            "-- MERGE is only mentioned here.\nINSERT INTO {target} SELECT * FROM {source}",
            [("a", 1), ("b", 1), ("a", 2), ("a", 3), ("c", 4), (None, None)],
            RowCounts(inserted=4),
        ),
        (
            "UPDATE {target} SET v = 0 WHERE k IN (SELECT k FROM {source})",
            [("a", 0), ("b", 1)],
            None,
        ),
        (
            "DELETE FROM {target} WHERE k IN (SELECT k FROM {source})",
            [("b", 1)],
            RowCounts(deleted=1),
        ),
        (
            "INSERT INTO {target} SELECT '{{last}}', max(msg_offset) FROM {messages}",
            [("a", 1), ("b", 1), ("{last}", 3)],
            RowCounts(inserted=1),
        ),
    ],
)
def test_dml_statement_runs_once_per_batch(
    spark, native_table, template, statement, expected, counts
):
    writer = TemplateWriter(
        native_table([("a", 1), ("b", 1)]), template(statement), ["k"]
    )
    records_df = PAIR_DECODER.decode(
        messages(spark, [("a", 2), ("a", 3), ("c", 4), None])
    )
    assert writer.write(records_df, BATCH_ID) == counts
    assert writer.write(records_df, BATCH_ID) == RowCounts()
    assert_same_rows(writer.table.read(), expected)


@pytest.mark.parametrize(("condition", "logged"), [("true", 8), ("false", 0)])
def test_select_query_logs_first_value(
    any_table, template, frame, caplog, condition, logged
):
    query = f"SELECT t.v + s.v FROM {{target}} t JOIN {{source}} s USING (k) WHERE {condition}"
    writer = TemplateWriter(any_table([("a", 1)]), template(query))
    with caplog.at_level(logging.INFO, "rowtide"):
        assert writer.write(frame([("a", 7)]), BATCH_ID).affected == logged
    assert f"The statement returned {logged}" in caplog.messages
    assert not writer.table.has_applied(BATCH_ID)


def test_failed_statement_drops_staged_views(spark, any_table, folder, template, frame):
    invalid_template = template("SELECT missing FROM {source}")
    for writer in TemplateWriter(any_table([]), invalid_template), ReportWriter(
        invalid_template, BatchFolder(folder)
    ):
        with pytest.raises(AnalysisException):
            writer.write(frame([("a", 1)]), BATCH_ID)
        assert not list_staged_views(spark)


def test_unknown_merge_action_fails_batch(spark, bucketed_table, template, frame):
    invalid_template = template(PAIR_UPSERT_TEMPLATE.replace("'update'", "'upsert'"))
    writer = TemplateWriter(
        bucketed_table([("a", 1)]), invalid_template, reduction=None
    )
    with pytest.raises(ValueError, match="1 rows have a merge_action other than"):
        writer.write(frame([("a", 2), ("b", 2)]), BATCH_ID)
    assert collect_rows(writer.table.read()) == [("a", 1)]
    assert not list_staged_views(spark)


def test_join_template_requires_bucketed_table(native_table, template, frame):
    writer = TemplateWriter(native_table([]), template(PAIR_UPSERT_TEMPLATE), ["k"])
    with pytest.raises(TemplateError, match="for bucketed tables"):
        writer.write(frame([("a", 1)]), BATCH_ID)


@pytest.mark.parametrize("text", ["SELECT * FROM {sauce}", "SELECT '{'", "SELECT {}"])
def test_invalid_placeholder_error_includes_filename(spark, text):
    with pytest.raises(TemplateError, match=r"mine\.sql"):
        SqlTemplate(text, "mine.sql").run(spark, source="s")


def test_table_placeholders_quote_identifiers_when_needed():
    assert build_table_placeholders(TableName("lake", "hr.north-1", "a`b")) == {
        "target": "`lake`.`hr`.`north-1`.`a``b`",
        "catalogName": "lake",
        "dataBaseName": "hr.`north-1`",
        "tableName": "`a``b`",
    }
