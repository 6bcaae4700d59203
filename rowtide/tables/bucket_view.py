"""The storage table and view that back a bucketed table.

``<table>__buckets`` is a managed Parquet table partitioned by write id and bucket, and ``<table>``
is a view over its active partitions. Each commit writes new partitions and publishes them with a
single ``ALTER VIEW``, whose text also records the batch id. The catalog manages all files and
state, so a table persists across sessions only if the session has a metastore.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rowtide.functions.columns import nullable, quoted, quote_identifiers
from rowtide.tables.base import TableName

log = logging.getLogger(__name__)

BUCKET_COL = "key_bucket"
WRITE_ID_COL = "write_id"

# Retain replaced partitions for this many more commits, so that in-flight reads can finish.
RETAINED_VERSIONS = 1

type Partition = tuple[str, int]

# For each storage table, the partitions this process has written and not yet dropped, mapped to
# the last table version in which they were active. Only these partitions are ever expired.
_own_partitions: dict[TableName, dict[Partition, int]] = {}


@dataclass(frozen=True)
class TableState:
    """Table metadata stored in the view definition.

    :param writes: maps each write id to the buckets in which its rows are active.
    :param last_batches: maps each stream to the number and part of its last applied batch.
    """

    keys: list[str]
    changes: int = 0
    rows: int = 0
    bucket_count: int = 1
    writes: dict[str, list[int]] = field(default_factory=dict)
    last_batches: dict[str, list[int]] = field(default_factory=dict)

    def partitions(self) -> set[Partition]:
        return {
            (write_id, bucket)
            for write_id, buckets in self.writes.items()
            for bucket in buckets
        }

    def writes_per_bucket(self) -> Counter[int]:
        return Counter(bucket for _, bucket in self.partitions())

    def writes_in(self, buckets: Iterable[int]) -> dict[str, list[int]]:
        requested = set(buckets)
        filtered = {
            write_id: sorted(requested.intersection(active))
            for write_id, active in self.writes.items()
        }
        return {write_id: active for write_id, active in filtered.items() if active}


class BucketView:
    """Reads and updates the view of a bucketed table. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, name: TableName) -> None:
        self._spark = spark
        self._view = name
        self._storage = replace(name, table=f"{name.table}__buckets".lower())

    def exists(self) -> bool:
        return all(
            self._spark.catalog.tableExists(str(n)) for n in (self._storage, self._view)
        )

    def create(
        self, schema: StructType, keys: list[str], max_records_per_file: int
    ) -> None:
        self._spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self._view.parent}")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._storage} ({nullable(schema).toDDL()})"
            f" USING parquet OPTIONS (maxRecordsPerFile {max_records_per_file})"
            f" PARTITIONED BY ({WRITE_ID_COL} STRING, {BUCKET_COL} INT)"
        )
        self._define("CREATE", TableState(keys))

    def drop(self) -> None:
        self._spark.sql(f"DROP VIEW {self._view}")
        self._spark.sql(f"DROP TABLE {self._storage} PURGE")
        _own_partitions.pop(self._storage, None)

    def add_columns(self, fields: list[StructField]) -> None:
        columns_ddl = nullable(StructType(fields)).toDDL()
        self._spark.sql(f"ALTER TABLE {self._storage} ADD COLUMNS ({columns_ddl})")
        self._define("ALTER", self.state())

    def schema(self) -> StructType:
        return self._spark.table(str(self._storage)).schema[:-2]

    def state(self) -> TableState:
        ((description,),) = self._spark.sql(
            f"DESCRIBE EXTENDED {self._view} AS JSON"
        ).collect()
        state_json = (
            json.loads(description)["view_text"].partition("\n")[0].partition("--")[2]
        )
        return TableState(**json.loads(state_json))

    def read(self, writes: dict[str, list[int]]) -> DataFrame:
        """Read the partitions in ``writes``. All others are pruned without being listed."""
        return (
            self._spark.table(str(self._storage))
            .filter(_build_writes_predicate(writes))
            .drop(WRITE_ID_COL, BUCKET_COL)
        )

    def write(self, rows: DataFrame) -> str:
        """Write ``rows`` to new partitions, not yet visible to readers, and return the write id."""
        write_id = uuid.uuid4().hex
        columns = [quoted(name) for name in rows.columns if name != BUCKET_COL]
        rows.select(*columns, F.lit(write_id), BUCKET_COL).write.insertInto(
            str(self._storage)
        )
        # A micro-batch is written in its stream's own session, which refreshes only its own cache.
        self._spark.catalog.refreshTable(str(self._storage))
        return write_id

    def switch(self, old: TableState, new: TableState) -> None:
        """Commit ``new``, or raise if another job has modified the table since ``old`` was read."""
        if self.state() != old:
            raise FileExistsError(
                f"another job has changed {self._view} in the meantime"
            )
        self._define("ALTER", new)
        owned = _own_partitions.setdefault(self._storage, {})
        if orphaned := old.partitions() - new.partitions() - owned.keys():
            log.warning(
                "To free what earlier runs wrote and is replaced: %s",
                self._drop(orphaned),
            )
        for partition in new.partitions() - (old.partitions() - owned.keys()):
            owned[partition] = new.changes
        self.drop_replaced(before_change=new.changes - RETAINED_VERSIONS)

    def drop_replaced(self, before_change: int) -> None:
        owned = _own_partitions.get(self._storage, {})
        if expired := [
            partition for partition, version in owned.items() if version < before_change
        ]:
            self._spark.sql(self._drop(expired))
            for partition in expired:
                del owned[partition]

    def _drop(self, partitions: Collection[Partition]) -> str:
        specs = (
            f"PARTITION ({WRITE_ID_COL} = '{w}', {BUCKET_COL} = {b})"
            for w, b in sorted(partitions)
        )
        return f"ALTER TABLE {self._storage} DROP IF EXISTS {', '.join(specs)}"

    def _define(self, ddl_command: str, state: TableState) -> None:
        self._spark.sql(
            f"{ddl_command} VIEW {self._view} AS SELECT -- {json.dumps(asdict(state))}\n"
            f"{quote_identifiers(self.schema().names)} FROM {self._storage} WHERE {_build_writes_predicate(state.writes)}"
        )


def _build_writes_predicate(writes: dict[str, list[int]]) -> str:
    conditions = (
        f"{WRITE_ID_COL} = '{write_id}' AND {BUCKET_COL} IN ({','.join(map(str, buckets))})"
        for write_id, buckets in writes.items()
    )
    return " OR ".join(conditions) or "false"
