"""Tests for per-key reductions and running calculations, with a hot key spanning many partitions."""

import random

import pytest

from rowtide.operators.ordered import with_max_before, with_previous_row, with_row_index
from rowtide.operators.per_key import first_per_key, last_per_key, last_values_per_key
from rowtide.reports.offsets import trigger_batches
from tests.support.compare import assert_same_rows
from tests.support.feed_model import drop_nulls
from tests.support.pairs import messages

COLUMNS = "k string, position int, v int"


@pytest.fixture
def history(spark):
    """Yield rows ordered by position, with AQE coalescing off so small partitions stay separate."""
    rng = random.Random(3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield [
        (
            rng.choice(["hot", f"{rng.choice('az')}{n % 9}"]),
            n,
            rng.choice([None, n % 97 - n]),
        )
        for n in range(600)
    ]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def get_preceding_rows(history, row):
    return [other for other in history[: row[1]] if other[0] == row[0]]


def test_with_row_index(history, frame):
    indexed_df = with_row_index(frame(history[::-1], COLUMNS), ["position"], "index")
    assert_same_rows(indexed_df, [(*row, index) for index, row in enumerate(history)])


def test_with_max_before(history, frame):
    actual = with_max_before(
        frame(history[::-1], COLUMNS), ["k"], ["position"], "v", "before"
    )
    expected = [
        (
            *row,
            max(
                drop_nulls(v for *_, v in get_preceding_rows(history, row)),
                default=None,
            ),
        )
        for row in history
    ]
    assert_same_rows(actual, expected)


def test_with_previous_row(history, frame):
    actual = with_previous_row(
        frame(history[::-1], COLUMNS), ["k"], ["position"], "previous"
    )
    expected = [
        (*row, *[(None,) * 3, *get_preceding_rows(history, row)][-1][1:])
        for row in history
    ]
    flattened_df = actual.selectExpr(
        "k", "position", "v", "previous.position AS p", "previous.v AS w"
    )
    assert_same_rows(flattened_df, expected)


def test_trigger_batches_counts_messages_not_offsets(spark):
    messages_df = messages(spark, [None] * 9).filter("msg_offset NOT IN (1, 2)")
    expected = [(0, 0, 0, 4, 3), (1, 0, 5, 7, 3), (2, 0, 8, 8, 1)]
    assert_same_rows(trigger_batches(messages_df, batch_limit=3), expected)


@pytest.mark.parametrize(
    ("reduction", "expected"),
    [
        (last_per_key, [("a", None), ("b", None)]),
        (first_per_key, [("a", 5), ("b", None)]),
        (last_values_per_key, [("a", 4), ("b", None)]),
    ],
)
def test_per_key_reductions(frame, reduction, expected):
    df = frame(
        [("a", 2, 4), ("a", 3, None), ("a", 1, 5), ("b", 4, None), (None, 5, 6)],
        COLUMNS,
    )
    reduced_df = reduction(df, ["k"], ["position"])
    assert reduced_df.columns == df.columns
    assert_same_rows(reduced_df.select("k", "v"), expected)
