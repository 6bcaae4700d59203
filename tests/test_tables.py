"""Tests for the table lifecycle and file management in bucketed tables."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.operators import merge_join
from rowtide.operators.merge import MergeSource, MergeSpec
from rowtide.tables import bucket_view, bucketed
from rowtide.tables.base import BatchId, TableName
from rowtide.tables.bucket_view import RETAINED_VERSIONS, BucketView
from rowtide.tables.bucketed import COMPACTION_INTERVAL, BucketedTable
from rowtide.tables.catalog import CatalogConfig, CatalogTable, TableLayout, open_table
from rowtide.workspace import Workspace
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.pairs import PAIR_DDL, PAIR_DECODER

KEYS = ["k"]
NUMBERED_ROWS = [(f"k{n}", n) for n in range(400)]


@pytest.fixture(params=["bucketed", "parquet"])
def absent_table(request, spark, space):
    name = TableName("spark_catalog", space.namespace, "pairs")
    if request.param == "bucketed":
        return BucketedTable(spark, name, KEYS)
    return CatalogTable(spark, name, TableLayout("parquet"))


@pytest.fixture
def four_buckets(spark, space, frame):
    table = BucketedTable(spark, space.table_name("pairs"), KEYS, rows_per_bucket=120)
    table.create(PAIR_DECODER.schema)
    table.replace(frame(NUMBERED_ROWS))
    return table


@pytest.fixture
def upsert(frame):
    def merge(table, rows, batch=None):
        return table.merge(
            MergeSource.of(frame(rows), KEYS, unique=True), MergeSpec(KEYS), batch
        )

    return merge


def get_storage_path(space):
    return Path(urlsplit(str(space.root)).path) / "tables" / "pairs__buckets"


def list_write_dirs(space):
    return {file.parents[1] for file in get_storage_path(space).rglob("*.parquet")}


def count_rows_per_file(df):
    return Counter(file for (file,) in collect_rows(df.select(F.input_file_name())))


def list_input_dirs(df):
    return {file.rpartition("/")[0] for file in count_rows_per_file(df)}


def test_create_preserves_existing_rows(absent_table, frame):
    assert not absent_table.exists()
    absent_table.create(PAIR_DECODER.schema)
    absent_table.replace(frame([("a", 1), (None, None)]))
    absent_table.create(PAIR_DECODER.schema)
    assert_same_rows(absent_table.read(), [("a", 1), (None, None)])
    assert type(open_table(absent_table.spark, absent_table.name)) is type(absent_table)


def test_drop_deletes_data_and_is_idempotent(absent_table, frame):
    absent_table.drop()
    absent_table.create(PAIR_DECODER.schema)
    absent_table.replace(frame([("a", 1)]), BatchId("stream", 0))
    (file,) = count_rows_per_file(absent_table.read())
    absent_table.drop()
    absent_table.drop()
    assert not absent_table.exists()
    assert not Path(urlsplit(file).path).exists()

    absent_table.create(PAIR_DECODER.schema)
    assert collect_rows(absent_table.row_count()) == [(0,)]
    assert not absent_table.has_applied(BatchId("stream", 0))


def test_added_columns_are_null_in_existing_rows(absent_table, frame):
    absent_table.create(PAIR_DECODER.schema)
    absent_table.replace(frame([("a", 1)]))
    for _ in range(2):
        absent_table.add_missing_columns(StructType.fromDDL(f"note string, {PAIR_DDL}"))
    assert collect_rows(absent_table.read()) == [("a", 1, None)]


def test_supports_location_that_needs_escaping(spark, space, upsert, tmp_path):
    location = tmp_path / "my tables"
    namespace = f"{space.namespace}_elsewhere"
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{location}'")
    table = BucketedTable(spark, TableName("spark_catalog", namespace, "pairs"), KEYS)
    table.create(PAIR_DECODER.schema)
    upsert(table, [("a", 1)])
    assert collect_rows(table.read()) == [("a", 1)]
    table.drop()
    assert list(tmp_path.rglob("*")) == [location]


def test_preview_shows_twenty_rows(four_buckets, capsys):
    four_buckets.preview()
    assert "only showing top 20 rows" in capsys.readouterr().out


def test_create_applies_layout_partitioning_and_properties(spark, space):
    layout = TableLayout(
        "parquet", partitioning=["v"], properties={"purpose": "it's a test"}
    )
    table = CatalogTable(spark, space.table_name("pairs"), layout)
    table.create(PAIR_DECODER.schema)
    assert [
        c.name for c in spark.catalog.listColumns(str(table.name)) if c.isPartition
    ] == ["v"]
    assert ("purpose", "it's a test") in collect_rows(
        spark.sql(f"SHOW TBLPROPERTIES {table.name}")
    )


def test_catalog_settings():
    assert CatalogConfig(
        "lake", "some.Service", "s3a://w", "north-1"
    ).session_settings() == {
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
        "spark.sql.catalog.lake": "org.apache.iceberg.spark.SparkCatalog",
        "spark.sql.catalog.lake.catalog-impl": "some.Service",
        "spark.sql.catalog.lake.warehouse": "s3a://w",
        "spark.sql.catalog.lake.client.region": "north-1",
    }


def test_merge_rewrites_only_affected_buckets(four_buckets, upsert, frame):
    dirs_before = list_input_dirs(four_buckets.read())
    assert len(list_input_dirs(four_buckets.candidates(frame([("k1", 0)])))) == 1
    upsert(four_buckets, [("k1", -1), (None, 5)])
    assert len(dirs_before) == 4
    assert len(list_input_dirs(four_buckets.read()) & dirs_before) == 3
    assert_same_rows(
        four_buckets.read(),
        [NUMBERED_ROWS[0], ("k1", -1), *NUMBERED_ROWS[2:], (None, 5)],
    )


def test_inserts_do_not_rewrite_buckets_until_compaction(four_buckets, upsert):
    dirs_before = list_input_dirs(four_buckets.read())
    expected = list(NUMBERED_ROWS)
    for iteration in range(1, COMPACTION_INTERVAL + 1):
        expected += (
            new_rows := [(f"new{iteration}-{n}", n) for n in range(9)]
            + [(None, iteration)]
        )
        assert upsert(four_buckets, new_rows).inserted == 10
        assert (
            dirs_before <= list_input_dirs(four_buckets.read())
            or iteration == COMPACTION_INTERVAL
        )
    assert not dirs_before <= list_input_dirs(four_buckets.read())
    assert_same_rows(four_buckets.read(), expected)


def test_keys_still_match_after_bucket_count_doubles(four_buckets, upsert):
    new_rows = [(f"m{n}", n) for n in range(400)]
    upsert(four_buckets, new_rows)
    upsert(four_buckets, [("k0", 0)])
    assert len(list_input_dirs(four_buckets.read())) == 8
    assert upsert(four_buckets, [("k7", 7), ("m7", 7)]).updated == 2
    assert_same_rows(four_buckets.read(), NUMBERED_ROWS + new_rows)


def test_broadcast_merges_keep_file_count_bounded(
    four_buckets, upsert, space, monkeypatch
):
    monkeypatch.setattr(bucketed, "BROADCAST_RATIO", 10)
    file_counts = []
    for iteration in range(COMPACTION_INTERVAL):
        upsert(
            four_buckets,
            [
                *NUMBERED_ROWS[:12],
                *[(f"new{n}", iteration) for n in range(20 + iteration)],
            ],
        )
        file_counts.append(len(count_rows_per_file(four_buckets.read())))
    assert min(file_counts) == 4 < max(file_counts)
    assert len(list_write_dirs(space)) == RETAINED_VERSIONS + 1
    assert four_buckets.read().count() == four_buckets.state().rows == 427


def test_hot_key_is_spread_across_tasks(spark, space, monkeypatch):
    monkeypatch.setattr(merge_join, "HOT_KEY_ROWS", 1_000)
    monkeypatch.setattr(bucketed, "FEWEST_TASK_ROWS", 100_000)
    source_df = spark.range(30_000, numPartitions=8).selectExpr(
        "string(id) AS k", "int(id) AS v"
    )
    table = space.table("pairs", PAIR_DDL, KEYS)
    table.replace(source_df.withColumn("k", F.expr("if(v % 3 = 0, '0', k)")))

    counts = table.merge(MergeSource(source_df, unique=True), MergeSpec(KEYS))
    assert (counts.inserted, counts.updated, counts.changed) == (9_999, 30_000, 9_999)
    assert max(count_rows_per_file(table.read().filter("k = '0'")).values()) <= 5_000


def test_duplicate_rows_respect_max_rows_per_file(bucketed_table, upsert, monkeypatch):
    monkeypatch.setattr(bucketed, "MOST_FILE_ROWS", 100)
    table = bucketed_table([("hot", n) for n in range(300)])
    upsert(table, [("hot", 0)])
    assert list(count_rows_per_file(table.read()).values()) == [100, 100, 100]


def test_failed_write_leaves_table_unchanged(four_buckets, space, frame):
    paths_before = set(get_storage_path(space).iterdir())
    failing_spec = MergeSpec(
        KEYS, update_if="assert_true(s.v != 399, 'cannot go on') IS NULL"
    )
    with pytest.raises(Exception, match="cannot go on"):
        four_buckets.merge(
            MergeSource(frame(NUMBERED_ROWS), unique=True),
            failing_spec,
            BatchId("stream", 0),
        )
    assert_same_rows(four_buckets.read(), NUMBERED_ROWS)
    assert not four_buckets.has_applied(BatchId("stream", 0))
    assert paths_before <= set(get_storage_path(space).iterdir())


def test_reads_are_snapshot_isolated(bucketed_table, upsert):
    table = bucketed_table([("a", 1)])
    snapshot_df = table.read()
    upsert(table, [("a", 2)])
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_workspace_exit_keeps_only_current_files(spark, upsert):
    with Workspace(spark, "test") as space:
        table = space.table("pairs", PAIR_DDL, KEYS)
        upsert(table, [("a", 1)])
        upsert(table, [("a", 2)])
        result_df = table.read()
    assert len(list_write_dirs(space)) == 1
    assert collect_rows(result_df) == collect_rows(table.read()) == [("a", 2)]


def test_retry_after_crash_before_view_switch_writes_no_duplicates(
    spark, space, upsert, monkeypatch
):
    def simulate_crash(*args, **kwargs):
        raise OSError("power cut")

    table = space.table("pairs", PAIR_DDL, KEYS)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(BucketView, "switch", simulate_crash)
        upsert(table, [(None, 1)], BatchId("stream", 0))
    assert spark.table(str(table.name)).isEmpty()
    reopened_table = open_table(spark, table.name)
    assert not reopened_table.has_applied(BatchId("stream", 0))
    upsert(reopened_table, [(None, 1)], BatchId("stream", 0))
    assert open_table(spark, table.name).has_applied(BatchId("stream", 0))
    assert collect_rows(spark.table(str(table.name))) == [(None, 1)]


def test_concurrent_write_conflict_fails_later_commit(
    spark, bucketed_table, upsert, frame
):
    table = bucketed_table([("a", 1)])

    def join_with_concurrent_write(target, source, how):
        upsert(BucketedTable(spark, table.name), [("a", 2)])
        return MergeSpec(KEYS).join(target, source, how)

    with pytest.raises(FileExistsError, match="another job"):
        table.rewrite(
            MergeSource(frame([("a", 3)]), unique=True),
            KEYS,
            join_with_concurrent_write,
        )
    assert collect_rows(table.read()) == [("a", 2)]


def test_reopening_table_does_not_accumulate_old_versions(
    spark, space, bucketed_table, upsert
):
    name = bucketed_table([("a", 0)]).name
    for value in range(4):
        upsert(open_table(spark, name), [("a", value)])
    assert len(list_write_dirs(space)) == RETAINED_VERSIONS + 1


def test_partitions_from_another_process_are_logged_but_not_dropped(
    space, upsert, monkeypatch, caplog
):
    table = space.table("pairs", PAIR_DDL, KEYS)
    upsert(table, [("a", 0)])
    other_process_dirs = list_write_dirs(space)
    monkeypatch.setattr(bucket_view, "_own_partitions", {})
    for rows in [[("b", 1)], [("a", 1)], [("a", 2)]]:
        upsert(table, rows)
    table.drop_replaced_partitions()
    assert other_process_dirs < list_write_dirs(space)

    (cleanup_message,) = caplog.messages
    space.spark.sql(cleanup_message.partition(": ")[2])
    assert len(list_write_dirs(space)) == 1
    assert_same_rows(table.read(), [("a", 2), ("b", 1)])


def test_keyed_iceberg_table_defaults_to_merge_on_read():
    clauses = TableLayout().keyed_by(KEYS).clauses()
    assert (
        "bucket(256, `k`)" in clauses
        and "'write.merge.mode' = 'merge-on-read'" in clauses
    )
    assert "bucket" not in TableLayout("parquet").keyed_by(KEYS).clauses()


@pytest.mark.parametrize(
    ("columns", "keys"), [(PAIR_DDL, ["v"]), ("k int, v int", KEYS)]
)
def test_merge_key_must_match_bucket_key(bucketed_table, frame, columns, keys):
    with pytest.raises(ValueError, match="must match on"):
        bucketed_table([]).merge(MergeSource(frame([], columns)), MergeSpec(keys))


def test_bucketed_table_requires_valid_key_and_unused_name(spark, space):
    with pytest.raises(ValueError, match="needs a key"):
        space.table("pairs", PAIR_DDL, ["missing"])
    CatalogTable(spark, space.table_name("pairs"), TableLayout("parquet")).create(
        PAIR_DECODER.schema
    )
    with pytest.raises(FileExistsError):
        space.table("pairs", PAIR_DDL, KEYS)
