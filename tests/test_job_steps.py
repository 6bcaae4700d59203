"""Tests for intermediate job behavior that is not visible in the final output."""

import logging
import random
import re
import shutil

import pyarrow.parquet as pq
import pytest

from rowtide.jobs import decoding, recovery, state, templated
from rowtide.jobs.feed import STATEMENT_TEMPLATE_DIR
from rowtide.plans.template import TemplateError
from rowtide.tables.bucketed import BucketedTable
from tests.support.compare import assert_same_rows
from tests.support.feed_model import FeedModel


@pytest.fixture(scope="module")
def model(sample_dir):
    return FeedModel(sample_dir)


@pytest.fixture(scope="module")
def shuffled_dir(sample_dir, tmp_path_factory):
    """Return a copy of the sample data with its messages randomly ordered across three files."""
    data_dir = tmp_path_factory.mktemp("shuffled")
    shutil.copyfile(f"{sample_dir}/employees.parquet", data_dir / "employees.parquet")
    messages = pq.read_table(f"{sample_dir}/employee_messages.parquet")
    shuffled_indices = random.Random(0).sample(range(len(messages)), len(messages))
    (messages_dir := data_dir / "employee_messages.parquet").mkdir()
    for part in range(3):
        pq.write_table(
            messages.take(shuffled_indices[part::3]), messages_dir / f"{part}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def log(caplog):
    caplog.set_level(logging.INFO, "rowtide")
    return caplog


@pytest.fixture
def file_by_file(monkeypatch):
    monkeypatch.setattr("rowtide.sources.folder.FETCH_BYTES_PER_MESSAGE", 1)


@pytest.mark.parametrize("job", [state.stream_latest_state, state.stream_minute_load])
def test_aggregation_state_persists_across_files(
    spark, shuffled_dir, model, log, file_by_file, job
):
    assert_same_rows(job(spark, shuffled_dir), getattr(model, job.__name__)())
    assert log.text.count("rows affected") == 3


def test_recovery_job_crashes_once_and_replays_only_failed_batch(
    spark, sample_dir, log
):
    recovery.stream_upsert_crash_restart(spark, sample_dir, batch_limit=600)
    steps = re.findall(
        r"Batch [\d.]+(?:: \d+ records, 0 rows)?|Stopping the stream", log.text
    )
    assert [re.sub(r": .*", " again", step) for step in steps] == [
        "Batch 0",
        "Stopping the stream",
        "Batch 0 again",
        "Batch 0.1",
    ]


def test_recovery_job_fails_if_batch_is_applied_twice(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(BucketedTable, "has_applied", lambda table, batch: False)
    with pytest.raises(RuntimeError, match="did not pass over"):
        recovery.stream_upsert_crash_restart(spark, sample_dir)


def test_custom_statement_receives_every_message(spark, sample_dir, model, tmp_path):
    template_path = tmp_path / "append.sql"
    template_path.write_text(
        "INSERT INTO {target} SELECT * FROM global_temp.source_data"
    )
    result_df = templated.template_any_statement(spark, sample_dir, template_path)
    assert_same_rows(result_df, model.employees + model.records)


def test_merge_into_plain_files_reports_required_table_format(spark, sample_dir):
    with pytest.raises(RuntimeError, match="format can change rows") as exc_info:
        templated.template_any_statement(
            spark, sample_dir, STATEMENT_TEMPLATE_DIR / "upsert.sql"
        )
    assert isinstance(exc_info.value.__cause__, TemplateError)


def test_each_rejected_schema_file_is_logged_with_reason(spark, sample_dir, model, log):
    decoding.convert_schema_files(spark, sample_dir)
    reasons = dict(re.findall(r"Cannot use (.+?): (.+)", log.text))
    assert set(reasons) == {
        row[0] for row in model.convert_schema_files() if row[1] == 0
    }
    assert any("not JSON" in reason for reason in reasons.values())
    assert any("unsupported type" in reason for reason in reasons.values())
