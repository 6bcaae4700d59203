"""Tests for physical plan properties that affect scalability but are not visible in results."""

import re

import pytest

from rowtide.jobs import decoding, monitoring
from rowtide.jobs.feed import KEY_COLS, load_decoder, read_messages, read_table
from rowtide.operators.merge import MergeSource, MergeSpec
from rowtide.operators.merge_join import BroadcastJoin, ShuffleJoin
from rowtide.operators.per_key import last_per_key
from rowtide.plans.staging import StagedViews
from rowtide.sources.envelope import LOG_ORDER_COLUMNS


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def merge_plan(spark, sample_dir, plan):
    def explain(strategy):
        target_df = read_table(spark, sample_dir, "employees")
        source = MergeSource(
            read_table(spark, sample_dir, "employee_extract"), unique=True
        )
        with strategy.merge(
            target_df, source, KEY_COLS, MergeSpec(KEY_COLS).join
        ) as merge_result:
            return plan(merge_result.joined)

    return explain


def test_broadcast_merge_does_not_shuffle_target(merge_plan):
    plan_text = merge_plan(BroadcastJoin())
    assert "BroadcastHashJoin" in plan_text
    assert "hashpartitioning" not in plan_text


def test_shuffle_merge_shuffles_each_side_once(merge_plan):
    assert merge_plan(ShuffleJoin(partitions=16)).count("Exchange") == 2


def test_reduction_partially_aggregates_before_single_shuffle(spark, sample_dir, plan):
    records_df = load_decoder(spark).decode(read_messages(spark, sample_dir))
    _, pre_shuffle_plan = plan(
        last_per_key(records_df, KEY_COLS, LOG_ORDER_COLUMNS)
    ).split("Exchange")
    assert "partial_max_by" in pre_shuffle_plan


def test_filter_on_decoded_records_does_not_reparse_payload(spark, sample_dir, plan):
    records_df = decoding.decode_messages(spark, sample_dir)
    filtered_df = records_df.filter("emp_id IS NOT NULL AND age > 30")
    assert (
        plan(filtered_df).count("from_json") == plan(records_df).count("from_json") == 2
    )


def test_topic_filter_is_pushed_down_to_scan(spark, sample_dir, plan):
    plan_text = plan(decoding.decode_nested_profiles(spark, sample_dir))
    assert "EqualTo(topic,profiles)" in plan_text
    assert "Exchange" not in plan_text
    assert "Python" not in plan_text


@pytest.mark.parametrize("job", [monitoring.offset_gap_report, monitoring.consumer_lag])
def test_offset_reports_prune_payload_column(spark, sample_dir, plan, job):
    plan_text = plan(job(spark, sample_dir))
    assert "msg_value" not in plan_text
    assert "NestedLoop" not in plan_text
    assert "Cartesian" not in plan_text


def test_merge_statement_salts_null_keys(spark, native_table, frame):
    table = native_table([("a", 1)])
    salted_df = MergeSource.of(
        frame([("a", 2), *[(None, n) for n in range(100)]]), ["k"]
    ).in_lanes()
    assert salted_df.select("k", "_lane").distinct().count() == 101
    with StagedViews(spark) as views:
        source_view = views.add(salted_df.hint("merge"))
        statement = MergeSpec(["k"]).statement(str(table.name), source_view, ["k", "v"])
        plan_text = spark.sql(f"EXPLAIN {statement}").first()[0]
    assert re.search(r"hashpartitioning\(k#\d+, _lane#", plan_text)
