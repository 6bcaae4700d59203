"""Join helpers that handle skew and avoid shuffling long texts. All broadcasts are size-bounded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.plans.staging import stored

BROADCAST_BYTES = 32 << 20
BROADCAST_GROUPS = 100_000
HOT_GROUPS = 10_000
SIEVE_BITS = 1 << 26


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    return F.broadcast(rows) if size_bytes <= BROADCAST_BYTES else rows


def skew_join_groups(
    rows: DataFrame, groups: DataFrame, key: Sequence[str], size: str
) -> DataFrame:
    """Left-join ``rows`` to ``groups``, handling heavily skewed join keys.

    ``groups`` has one narrow row per key, with that key's row count in the column named by
    ``size``. If there are too many groups to broadcast, only hot keys (over ``1 / HOT_GROUPS`` of
    the total) are broadcast, and the rest use a shuffle join. Both inputs are read more than once,
    so materialise them first.
    """
    n_groups, total_rows = groups.select(F.count("*"), F.sum(size)).first()
    if n_groups <= BROADCAST_GROUPS:
        return rows.join(F.broadcast(groups), list(key), "left")
    hot_groups = F.broadcast(groups.filter(F.col(size) > total_rows / HOT_GROUPS))
    non_skewed = rows.join(hot_groups, list(key), "left_anti").join(
        groups, list(key), "left"
    )
    return rows.join(hot_groups, list(key)).unionByName(non_skewed)


class BitmapFilter:
    """A fixed-size, single-hash Bloom filter built from a one-column DataFrame of keys.

    It rules out rows that are definitely not in the set without a shuffle. The remaining rows need
    an exact check, as false positives become increasingly common above roughly ten million keys.
    """

    def __init__(self, keys: DataFrame) -> None:
        slots = keys.select(_slot(keys[0]))
        bitmap = slots.groupBy(_word()).agg(F.bit_or(_slot_bit_mask()).alias("_bits"))
        self._bitmap = F.broadcast(stored(bitmap, "sieve"))

    def is_empty(self) -> bool:
        return self._bitmap.isEmpty()

    def mark(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is false only if ``key`` is not in the set."""
        return (
            rows.select("*", _slot(F.col(key)))
            .select("*", _word())
            .join(self._bitmap, "_word", "left")
            .select(
                *rows.columns,
                (F.zeroifnull("_bits").bitwiseAND(_slot_bit_mask()) != 0).alias(name),
            )
        )

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches on ``key`` and definite non-matches."""
        marked = self.mark(rows, key, "_suspect")
        is_candidate = F.col("_suspect")
        return marked.filter(is_candidate).drop("_suspect"), marked.filter(
            ~is_candidate
        ).drop("_suspect")


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SIEVE_BITS)).cast("int").alias("_slot")


def _word() -> Column:
    return F.expr("_slot DIV 64 AS _word")


def _slot_bit_mask() -> Column:
    return F.expr("shiftleft(1L, _slot % 64)")
