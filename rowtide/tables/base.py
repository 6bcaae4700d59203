"""Base class and shared types for target tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rowtide.functions.columns import quoted, quote_identifiers
from rowtide.operators.merge import MergeSource, MergeSpec, RowCounts

SESSION_CATALOG = "spark_catalog"
PREVIEW_ROWS = 20

# Number of hash slots for keys. Each slot maps to exactly one bucket of a table.
NUM_KEY_SLOTS = 4_096


@dataclass(frozen=True)
class TableName:
    """A fully qualified table name. ``str()`` returns the quoted SQL identifier."""

    catalog: str
    namespace: str
    table: str

    @property
    def parent(self) -> str:
        """The catalog and namespace, quoted for SQL. Dots separate nested namespaces."""
        return ".".join(map(quoted, [self.catalog, *self.namespace.split(".")]))

    def __str__(self) -> str:
        return f"{self.parent}.{quoted(self.table)}"


class BatchBounds(NamedTuple):
    """An upper bound on a batch's number of ``changes``, and the hash ``slots`` covering its keys."""

    changes: int
    slots: frozenset[int]


def compute_key_slot(keys: Sequence[str], num_slots: int = NUM_KEY_SLOTS) -> Column:
    return F.expr(f"pmod(hash({quote_identifiers(keys)}), {num_slots})")


@dataclass(frozen=True)
class BatchId:
    """A batch identifier that is stable across replays. A new checkpoint produces new ids.

    A batch split by key hash carries its bounds in ``extent``, so the table need not compute them.
    """

    stream: str
    number: int
    part: int = 0
    extent: BatchBounds | None = None

    @property
    def progress(self) -> list[int]:
        return [self.number, self.part]

    def is_covered_by(self, progress: list[int] | None) -> bool:
        return progress is not None and self.progress <= progress

    def __str__(self) -> str:
        return f"{self.stream}-{self.number:010d}-{self.part}"


class Table(ABC):
    """A table that is read by its catalog name and updated atomically, one batch at a time."""

    def __init__(self, spark: SparkSession, name: TableName) -> None:
        self.spark = spark
        self.name = name

    @property
    def keys(self) -> Sequence[str]:
        """The key columns every merge must join on, if the table defines any."""
        return ()

    @abstractmethod
    def create(self, schema: StructType) -> None:
        """Create the namespace and the table if they do not exist. All columns are nullable."""

    @abstractmethod
    def drop(self) -> None:
        """Drop the table and its data, if it exists."""

    @abstractmethod
    def add_missing_columns(self, schema: StructType) -> None:
        """Add the columns of ``schema`` that the table lacks. They are null in existing rows."""

    @abstractmethod
    def replace(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Overwrite the table with ``rows``."""

    @abstractmethod
    def merge(
        self, changes: MergeSource, spec: MergeSpec, batch: BatchId | None = None
    ) -> RowCounts | None:
        """Merge ``changes`` atomically and return row counts if the table format reports them.

        The merge fails if multiple source rows match the same target row.
        """

    @abstractmethod
    def has_applied(self, batch: BatchId) -> bool:
        """Return whether ``batch`` has already been applied to the table."""

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(str(self.name))

    def read(self) -> DataFrame:
        return self.spark.table(str(self.name))

    def candidates(self, source: DataFrame) -> DataFrame:
        """Return a superset of the target rows whose keys appear in ``source``."""
        return self.read()

    def row_count(self) -> DataFrame:
        return self.read().agg(F.count("*").alias("row_count"))

    def preview(self, rows: int = PREVIEW_ROWS) -> None:
        self.read().show(rows)

    def _missing_fields(self, schema: StructType) -> list[StructField]:
        existing_columns = {name.lower() for name in self.read().columns}
        return [field for field in schema if field.name.lower() not in existing_columns]
