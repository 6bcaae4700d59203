"""Test that shards are balanced, have contiguous slots and are partitioned by metadata columns."""

import datetime as dt
import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rowtide.llm.queries import shard_plan
from rowtide.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support.compare import assert_same_rows


def assert_valid_shard_plan(plan, documents, num_shards):
    """Assert that each document has exactly one slot and that the shards are balanced.

    No shard's size may differ from the mean by more than the size of the largest document.
    """
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in documents]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    assert_same_rows([row[:3] for row in plan], expected)
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in plan:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean_size = shard_sizes.total() / num_shards
    max_doc_size = max(row.size for row in plan)
    assert all(
        abs(shard_sizes[shard] - mean_size) <= max_doc_size
        for shard in range(num_shards)
    )


def test_splits_skewed_source_and_text_but_colocates_small_groups(
    frame, many_partitions
):
    rng = random.Random(0)
    rows = [(i, f"{i:04}" + "x" * rng.randint(0, 200), f"s{i % 9}") for i in range(300)]
    rows += [(1000 + i, "the same text " * 8, "hot") for i in range(300)]
    rows += [(2000 + i, f"pair {i // 2}", f"s{i % 9}") for i in range(100)]
    input_df = frame(rows, "doc_id long, text string, source string")
    plan = assign_shards(input_df, ["source"], shards=5).collect()
    assert_valid_shard_plan(plan, rows, 5)
    shard_by_id = {row.doc_id: row.shard for row in plan}
    assert all(shard_by_id[i] == shard_by_id[i + 1] for i in range(2000, 2100, 2))
    assert len({shard_by_id[i] for i in range(1000, 1300)}) > 1


def test_splits_on_widest_dimension_until_target_size(frame):
    start_date = dt.date(2024, 1, 1)
    rows = [
        (10 * x + y, f"{x}{y}", x, start_date + dt.timedelta(y))
        for x in range(8)
        for y in range(8)
    ]
    grid_df = frame(rows, "doc_id long, text string, x int, y date")
    plan = assign_shards(grid_df, ["x", "y"], target_bytes=16 * 3).collect()
    quadrants = [
        (10 * x + y, 2 * (x // 4) + y // 4) for x in range(8) for y in range(8)
    ]
    assert_same_rows([(row.doc_id, row.shard) for row in plan], quadrants)


def test_handles_edge_case_documents_and_coordinates(frame):
    values = [None, math.nan, math.inf, -math.inf, 1e308, -1e308, 0.0]
    rows = [(*row, values[i % 7], None) for i, row in enumerate(EDGE_CASE_DOCUMENTS)]
    input_df = frame(rows, "doc_id long, text string, `a.b` double, point string")
    assert_valid_shard_plan(
        assign_shards(input_df, ["a.b", "point"], shards=3).collect(), rows, 3
    )


def test_empty_input_returns_no_rows(docs):
    assert assign_shards(docs([]), ["host"], shards=2).collect() == []
    assert assign_shards(docs([]), ["host"], target_bytes=10).collect() == []


def test_writes_all_rows_in_slot_order(spark, docs, tmp_path):
    rows = [*EDGE_CASE_DOCUMENTS[:-1], *[(100 - i, f"text {i}") for i in range(50)]]
    write_shards(docs(rows), str(tmp_path / "out"), ["size"], shards=2)
    shards = [
        spark.read.parquet(str(tmp_path / "out" / f"shard={n}")).collect()
        for n in range(2)
    ]
    assert_same_rows(shards[0] + shards[1], docs(rows).drop("shard"))
    for shard_rows in shards:
        ids = [row.doc_id for row in shard_rows if row.doc_id is not None]
        assert ids == sorted(ids)


def test_large_shard_is_written_by_multiple_tasks(docs, tmp_path, many_partitions):
    input_df = docs((399 - i, f"text {i}") for i in range(400))
    write_shards(input_df, str(tmp_path / "out"), ["size"], shards=1)
    files = sorted((tmp_path / "out" / "shard=0").glob("*.parquet"))
    assert len(files) > 1
    ids_per_file = [
        pq.ParquetFile(file).read(["doc_id"])["doc_id"].to_pylist() for file in files
    ]
    assert sum(ids_per_file, []) == list(range(400))


@pytest.mark.parametrize("size", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 10}])
def test_requires_exactly_one_positive_size_option(docs, size):
    with pytest.raises(ValueError, match="either"):
        assign_shards(docs([]), ["host"], **size)


def test_sample_shard_plan_is_valid(spark, sample_dir, sample):
    plan = shard_plan(spark, sample_dir).collect()
    assert_valid_shard_plan(plan, sample("documents", "doc_id", "text"), 16)
    assert {(row.law, row.grown_shard) for row in plan} == {("bytes", None)}
