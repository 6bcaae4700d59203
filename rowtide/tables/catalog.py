"""Catalog configuration and tables whose format natively supports SQL DML."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.functions.columns import (
    conform_to_schema,
    nullable,
    quoted,
    sql_string_literal,
)
from rowtide.operators.merge import MergeSource, MergeSpec
from rowtide.plans.staging import StagedViews
from rowtide.tables.base import SESSION_CATALOG, BatchId, Table, TableName
from rowtide.tables.bucketed import BucketedTable

# The entry points of Apache Iceberg's Spark runtime.
ICEBERG_PLUGIN = "org.apache.iceberg.spark.SparkCatalog"
ICEBERG_EXTENSIONS = "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions"

# Iceberg settings for row-level changes that avoid rewriting whole data files.
NUM_KEY_BUCKETS = 256
MERGE_ON_READ_PROPERTIES = {
    f"write.{operation}.mode": "merge-on-read"
    for operation in ("merge", "update", "delete")
}

_KEYS_PROPERTY = "rowtide.match-on"
_LAST_BATCH_PROPERTY = "rowtide.last-batch.{stream}"


@dataclass(frozen=True)
class CatalogConfig:
    """Connection settings for an external table catalog.

    :param implementation: the class the plugin uses to connect to the catalog service.
    :param plugin: the Spark catalog class.
    """

    name: str
    implementation: str | None = None
    warehouse: str | None = None
    region: str | None = None
    plugin: str = ICEBERG_PLUGIN

    def catalog_settings(self) -> dict[str, str]:
        options = {
            "": self.plugin,
            ".catalog-impl": self.implementation,
            ".warehouse": self.warehouse,
            ".client.region": self.region,
        }
        prefix = f"spark.sql.catalog.{self.name}"
        return {prefix + suffix: value for suffix, value in options.items() if value}

    def session_settings(self) -> dict[str, str]:
        """Return the config for a new session, including extensions, which load only at startup."""
        is_iceberg = self.plugin == ICEBERG_PLUGIN
        extensions = {"spark.sql.extensions": ICEBERG_EXTENSIONS} if is_iceberg else {}
        return extensions | self.catalog_settings()

    def bind(self, spark: SparkSession) -> None:
        """Register the catalog with a running session."""
        for key, value in self.catalog_settings().items():
            spark.conf.set(key, value)


@dataclass(frozen=True)
class TableLayout:
    """Storage format, partitioning and properties for a new table.

    :param partitioning: partition columns or transforms, such as ``bucket(4096, emp_id)``.
    :param properties: format-specific table properties, such as ``write.merge.mode``.
    """

    provider: str = "iceberg"
    partitioning: Sequence[str] = ()
    properties: Mapping[str, str] = field(default_factory=dict)

    def keyed_by(self, keys: Sequence[str]) -> TableLayout:
        """Return a layout that stores the merge keys in a table property for later jobs.

        Iceberg layouts default to bucketing by the first key and to merge-on-read.
        """
        properties = {_KEYS_PROPERTY: json.dumps(list(keys)), **self.properties}
        if self.provider != "iceberg":
            return replace(self, properties=properties)
        partitioning = self.partitioning or [
            f"bucket({NUM_KEY_BUCKETS}, {quoted(keys[0])})"
        ]
        return replace(
            self,
            partitioning=partitioning,
            properties=MERGE_ON_READ_PROPERTIES | properties,
        )

    def clauses(self) -> str:
        clauses = [f"USING {self.provider}"]
        if self.partitioning:
            clauses.append(f"PARTITIONED BY ({', '.join(self.partitioning)})")
        if self.properties:
            clauses.append(_format_table_properties(self.properties))
        return " ".join(clauses)


class CatalogTable(Table):
    """A table that delegates all writes to its table format, such as Iceberg or Delta Lake.

    The last applied batch of each stream is stored in a table property, set right after the
    write. A crash between the two steps replays that batch: the replay is idempotent for keyed
    rows, but rows without a key are inserted again.

    :param layout: used only by :meth:`create`.
    """

    def __init__(
        self, spark: SparkSession, name: TableName, layout: TableLayout = TableLayout()
    ) -> None:
        super().__init__(spark, name)
        self._layout = layout

    @property
    def keys(self) -> Sequence[str]:
        return json.loads(self._property(_KEYS_PROPERTY, "[]"))

    def create(self, schema: StructType) -> None:
        definition = f"({nullable(schema).toDDL()}) {self._layout.clauses()}"
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name.parent}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} {definition}")

    def drop(self) -> None:
        if self.exists():
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name} PURGE")

    def add_missing_columns(self, schema: StructType) -> None:
        if missing_fields := self._missing_fields(schema):
            columns_ddl = nullable(StructType(missing_fields)).toDDL()
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns_ddl})")

    def replace(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        conform_to_schema(rows, self.read().schema).write.insertInto(
            str(self.name), overwrite=True
        )
        self.mark_applied(batch)

    def merge(
        self, changes: MergeSource, spec: MergeSpec, batch: BatchId | None = None
    ) -> None:
        source_df = changes.in_lanes()
        columns = [name for name in self.read().columns if name in source_df.columns]
        with StagedViews(self.spark) as views:
            self.spark.sql(
                spec.statement(str(self.name), views.add(source_df), columns)
            )
        self.mark_applied(batch)

    def has_applied(self, batch: BatchId) -> bool:
        progress_json = self._property(
            _LAST_BATCH_PROPERTY.format(stream=batch.stream), "null"
        )
        return batch.is_covered_by(json.loads(progress_json))

    def mark_applied(self, batch: BatchId | None) -> None:
        if batch is not None:
            properties = {
                _LAST_BATCH_PROPERTY.format(stream=batch.stream): json.dumps(
                    batch.progress
                )
            }
            self.spark.sql(
                f"ALTER TABLE {self.name} SET {_format_table_properties(properties)}"
            )

    def _property(self, name: str, default: str) -> str:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
            name, default
        )


def open_table(spark: SparkSession, name: TableName) -> Table:
    """Open the named table as a ``BucketedTable`` or ``CatalogTable``, matching how it was created."""
    if (
        name.catalog == SESSION_CATALOG
        and (bucketed_table := BucketedTable(spark, name)).exists()
    ):
        return bucketed_table
    return CatalogTable(spark, name)


def _format_table_properties(properties: Mapping[str, str]) -> str:
    pairs = (
        f"{sql_string_literal(key)} = {sql_string_literal(value)}"
        for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})"
