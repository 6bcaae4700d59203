"""Intermediate tables on shared storage for multi-pass algorithms."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rowtide.cluster import get_checkpoint_dir

type Store = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to Parquet and reads it back, truncating its lineage.

    The tables are written to a new directory that is deleted on exit, so results used outside the
    ``with`` block must not depend on them.
    """
    with get_checkpoint_dir(spark).new_child(f"{purpose}_") as scratch_dir:

        def materialize(df: DataFrame) -> DataFrame:
            table_path = str(scratch_dir.new_child("table_"))
            df.write.parquet(table_path)
            return spark.read.schema(df.schema).parquet(table_path)

        yield materialize
