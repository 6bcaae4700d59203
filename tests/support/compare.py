"""Helpers for comparing results as multisets of rows, ignoring order."""

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result):
    """Convert a DataFrame, Arrow table or row iterable to tuples, preserving time zones."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return [tuple(row.values()) for row in result.to_pylist()]
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected):
    actual, expected = (
        Counter(map(_normalize_row, collect_rows(result)))
        for result in (actual, expected)
    )
    missing = list((expected - actual).elements())
    extra = list((actual - expected).elements())
    assert (
        not missing and not extra
    ), f"{len(missing)} missing, such as {missing[:3]}; {len(extra)} extra, such as {extra[:3]}"


def _normalize_row(row):
    return tuple("<NaN>" if isinstance(v, float) and math.isnan(v) else v for v in row)
