"""Deduplicate a batch to one row per key, as required for a merge.

Each reduction is an aggregation. Spark applies partial aggregation before the shuffle, so even a
hot key with a third of all rows shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import all_not_null, struct_of, quoted

# Takes a DataFrame, key columns and ordering columns, and returns at most one row per non-null key.
type Reduction = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


def keyed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key columns are all non-null."""
    return rows.filter(all_not_null(keys))


def keyless(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any key column. They never match, so they need no grouping."""
    return rows.filter(~all_not_null(keys))


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *totals: Column
) -> DataFrame:
    """Return the last row by ``order`` for each key; nulls sort first.

    ``totals`` are additional aggregates computed over all rows of each key. Rows with a null key are
    dropped; use :func:`keyless` to get them.
    """
    return _pick_row_per_key(F.max_by, rows, keys, order, totals)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order`` for each key; otherwise like :func:`last_per_key`."""
    return _pick_row_per_key(F.min_by, rows, keys, order, ())


def last_values_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last non-null value of each column by ``order`` for each key."""
    sort_key = struct_of(order)

    def last_non_null(name: str) -> Column:
        value = F.col(quoted(name))
        return F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)

    agg_exprs = [last_non_null(name) for name in rows.columns if name not in keys]
    return keyed(rows, keys).groupBy(*map(quoted, keys)).agg(*agg_exprs)


def already_unique(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Drop null keys without deduplicating, for input with unique keys such as a primary key export."""
    return keyed(rows, keys)


def _pick_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    aggregated_df = (
        keyed(rows, keys)
        .groupBy(*map(quoted, keys))
        .agg(
            agg_func(struct_of(value_cols), struct_of(order)).alias("_chosen"), *totals
        )
    )
    select_exprs = [
        quoted(name) if name in keys else f"_chosen.{quoted(name)}"
        for name in rows.columns
    ]
    return aggregated_df.selectExpr(
        *select_exprs, *map(quoted, aggregated_df.columns[len(keys) + 1 :])
    )
