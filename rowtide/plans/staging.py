"""Stage DataFrames for reuse: in the cache, as temporary views, or on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.cluster import get_checkpoint_dir
from rowtide.files import HadoopPath


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Spark recomputes any lost partitions."""
    level = rows.storageLevel
    if level.useMemory or level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def stored(
    rows: DataFrame, purpose: str, parent: HadoopPath | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet under ``parent`` (default: the checkpoint directory) and read them back.

    This materializes the data and truncates its lineage, and the result survives executor loss.
    """
    path = str(
        (parent or get_checkpoint_dir(rows.sparkSession)).new_child(f"{purpose}_")
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    column_values = {
        name: [row[i] for row in rows] for i, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(column_values), schema)


class StagedViews:
    """Context manager that registers DataFrames as temporary views and drops them on exit.

    The views are global because a micro-batch belongs to its stream's own session. View names
    are random, so streams in the same application never read each other's batches.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._names: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._names:
            self._spark.catalog.dropGlobalTempView(self._names.pop())

    def add(self, rows: DataFrame) -> str:
        """Register ``rows`` as a global temporary view and return its qualified name."""
        view_name = f"staged_{uuid.uuid4().hex}"
        rows.createGlobalTempView(view_name)
        self._names.append(view_name)
        return f"{self._spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
