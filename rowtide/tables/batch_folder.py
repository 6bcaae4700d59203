"""Exactly-once storage for a stream's side output, such as rejected messages."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowtide.files import HadoopPath
from rowtide.tables.base import BatchId


@dataclass(frozen=True)
class BatchFolder:
    """A directory of Parquet files with one subdirectory per batch."""

    path: HadoopPath

    def write(self, df: DataFrame, batch: BatchId) -> DataFrame:
        """Write ``df`` unless this batch was already written, and return the stored rows."""
        batch_dir = self.path / str(batch)
        if not (batch_dir / "_SUCCESS").exists():
            if batch_dir.exists():
                batch_dir.move_to(self.path / f"_unfinished-{uuid.uuid4().hex}")
            df.write.parquet(str(batch_dir))
        return self.path.spark.read.schema(df.schema).parquet(str(batch_dir))

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all batches. ``schema`` may select a subset of the columns."""
        self.path.mkdir()
        reader = self.path.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(str(self.path))
