"""Test the join, prefix sum and batching helpers used by the operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowtide.cluster import get_checkpoint_dir
from rowtide.llm import batches, joins, queries
from rowtide.llm.joins import BitmapFilter, skew_join_groups
from rowtide.llm.prefix_sums import with_prefix_sum
from rowtide.llm.scratch import scratch_tables
from tests.llm.corpus import get_executed_plan
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("hot_groups", [1, 3, 10_000])
def test_skew_join_matches_hot_and_cold_keys(frame, monkeypatch, hot_groups):
    monkeypatch.setattr(joins, "BROADCAST_GROUPS", 2)
    monkeypatch.setattr(joins, "HOT_GROUPS", hot_groups)
    keys = [1] * 50 + [2, 2, 3, 4]
    groups_df = frame([(1, 50), (2, 2), (3, 1)], "key int, size int")
    joined_df = skew_join_groups(
        frame([(key,) for key in keys], "key int"), groups_df, ["key"], "size"
    )
    assert_same_rows(joined_df, [(key, {1: 50, 2: 2, 3: 1}.get(key)) for key in keys])


@pytest.mark.parametrize("bits", [128, joins.SIEVE_BITS])
def test_bitmap_filter_has_no_false_negatives_and_preserves_rows(
    frame, monkeypatch, bits
):
    monkeypatch.setattr(joins, "SIEVE_BITS", bits)
    filter_keys = [None, *range(0, 500, 10)]
    all_keys = [None, *range(500)]
    bitmap_filter = BitmapFilter(frame([(key,) for key in filter_keys], "key long"))
    split_dfs = bitmap_filter.split(
        frame([(key,) for key in all_keys], "key long"), "key"
    )
    candidate_keys, unmatched_keys = (
        [row.key for row in df.collect()] for df in split_dfs
    )
    assert set(filter_keys) <= set(candidate_keys)
    assert Counter(candidate_keys + unmatched_keys) == Counter(all_keys)
    assert (len(candidate_keys) == len(filter_keys)) == (bits > 128)


def test_prefix_sums_accumulate_across_blocks(spark, frame, many_partitions):
    rows = [(["hot", "hot", None, f"k{i % 7}"][i % 4], i, i % 5) for i in range(400)]
    with scratch_tables(spark, "sums") as materialize:
        input_df = frame(rows, "key string, place int, value int")
        result_df = with_prefix_sum(
            input_df, "key", ["place"], F.col("value"), "before", materialize
        )
        assert len(result_df.inputFiles()) > 1
        expected_sums = [
            sum(v for k, p, v in rows if k == key and p < position)
            for key, position, _ in rows
        ]
        assert_same_rows(
            result_df, [(*row, total) for row, total in zip(rows, expected_sums)]
        )


def test_scratch_tables_are_cleaned_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch_tables(
        spark, "doomed"
    ) as materialize:
        assert materialize(spark.range(3)).count() == 3
        raise ZeroDivisionError
    assert not [
        name for name in get_checkpoint_dir(spark).names() if name.startswith("doomed")
    ]


def test_slices_cover_all_rows_with_bounded_size(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    sizes = np.array([0, 4, 4, 4, 100, 0, 1, 9, 9])
    chunks = [sizes[row_slice].tolist() for row_slice in batches.slice_by_size(sizes)]
    assert sum(chunks, []) == sizes.tolist()
    assert all(sum(chunk[:-1]) < 10 for chunk in chunks)
    assert list(batches.slice_by_size(np.array([], int))) == []


def test_repartitions_only_when_input_is_single_small_file(
    spark, tmp_path, monkeypatch
):
    rows = [(i, f"text {i}", "mine") for i in range(100)]
    table = pa.table(dict(zip(["doc_id", "text", "_metadata"], zip(*rows))))
    pq.write_table(table, tmp_path / "documents.parquet")
    pq.write_to_dataset(table, tmp_path / "folder" / "documents.parquet")

    repartitioned_df = queries.read_repartitioned_documents(spark, str(tmp_path))
    assert_same_rows(repartitioned_df, rows)
    assert "Exchange" in get_executed_plan(repartitioned_df)
    assert "Exchange" not in get_executed_plan(
        queries.read_repartitioned_documents(spark, str(tmp_path / "folder"))
    )
    monkeypatch.setattr(queries, "ROW_GROUP_BYTES", 100)
    assert "Exchange" not in get_executed_plan(
        queries.read_repartitioned_documents(spark, str(tmp_path))
    )
