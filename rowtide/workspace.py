"""An isolated directory and namespace for one job run, on storage shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import ExitStack
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rowtide.cluster import get_checkpoint_dir
from rowtide.files import HadoopPath
from rowtide.functions.columns import sql_string_literal
from rowtide.tables.base import SESSION_CATALOG, TableName
from rowtide.tables.bucketed import BucketedTable


class Workspace:
    """Storage for the tables, checkpoints and side outputs of one run.

    Results are lazy DataFrames backed by these files, so the files outlive the run. Exiting a
    ``with`` block deletes only superseded table files and directories from :meth:`transient`.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.namespace = f"{purpose}_{uuid.uuid4().hex[:12]}"
        self.root = get_checkpoint_dir(spark) / self.namespace
        self._cleanup = ExitStack()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cleanup.close()

    def transient(self, name: str) -> HadoopPath:
        """Return a new temporary directory for data that no result depends on."""
        return self._cleanup.enter_context(self.root.new_child(f"{name}-"))

    def checkpoint(self, stream: str = "consumer") -> HadoopPath:
        return self.root / "checkpoints" / stream

    def table_name(self, table: str) -> TableName:
        """Return a qualified table name, creating the workspace's namespace on first use."""
        name = TableName(SESSION_CATALOG, self.namespace, table)
        location = sql_string_literal(str(self.root / "tables"))
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {name.parent} LOCATION {location}"
        )
        return name

    def table(
        self, name: str, schema: StructType | str, keys: Sequence[str]
    ) -> BucketedTable:
        """Create an empty table."""
        table = BucketedTable(self.spark, self.table_name(name), keys)
        table.create(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
        self._cleanup.callback(table.drop_replaced_partitions)
        return table
