"""A source for rows batched upstream that preserves the original batch boundaries."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from rowtide.files import HadoopPath
from rowtide.sources.base import Decode, Source

_BATCH_LABEL_COL = "batch_label"


@dataclass(frozen=True)
class BatchFeed(Source):
    """Stores each batch as a folder of Parquet files, referenced by a small marker file.

    Spark's file source can only limit a trigger by file count or size, and a batch may be far too
    large for one file. The stream therefore reads one marker per trigger, and the folder it points
    to is loaded as the micro-batch.
    """

    path: HadoopPath
    schema: StructType

    cut_upstream = True

    def describe(self) -> dict[str, str | None]:
        return {"source": str(self.path)}

    def add(self, df: DataFrame, label: Column) -> None:
        """Add one batch per value of the integer ``label``, in ascending order."""
        delivery_dir = f"delivery-{uuid.uuid4().hex}"
        labelled_df = df.select(
            *self.schema.names, label.cast("bigint").alias(_BATCH_LABEL_COL)
        )
        labelled_df.write.partitionBy(_BATCH_LABEL_COL).parquet(
            str(self.path / delivery_dir)
        )

        labels = sorted(
            int(name.partition("=")[2]) for name in (self.path / delivery_dir).names()
        )
        # The file source processes files in order of modification time.
        existing_markers = self._markers.names()
        latest_mtime = (
            (self._markers / existing_markers[-1]).modified_millis()
            if existing_markers
            else 0
        )
        start_index = len(existing_markers)
        start_mtime = max(latest_mtime + 1, time.time_ns() // 1_000_000)
        for index, value in enumerate(labels):
            marker_json = json.dumps(
                {"label": value, "folder": f"{delivery_dir}/{_BATCH_LABEL_COL}={value}"}
            )
            marker_path = self._markers / f"{start_index + index:012d}.json"
            marker_path.create_text(marker_json, modified_millis=start_mtime + index)

    def batches(self) -> Iterator[tuple[int, DataFrame]]:
        """Yield the label and rows of each batch in order, for non-streaming jobs."""
        for name in self._markers.names():
            yield self._open((self._markers / name).read_text())

    def stream(self, checkpoint: HadoopPath) -> DataFrame:
        self._markers.mkdir()
        return self.path.spark.readStream.option("maxFilesPerTrigger", 1).text(
            str(self._markers)
        )

    def records(self, checkpoint: HadoopPath, decode: Decode) -> DataFrame:
        return self.stream(checkpoint)

    def unpack(
        self, micro_batch: DataFrame, batch_id: int, decode: Decode
    ) -> tuple[int, DataFrame]:
        label, batch_df = self._open(micro_batch.first().value)
        return label, decode(batch_df)

    @property
    def _markers(self) -> HadoopPath:
        return self.path / "markers"

    def _open(self, marker_json: str) -> tuple[int, DataFrame]:
        marker = json.loads(marker_json)
        reader = self.path.spark.read.schema(self.schema)
        return marker["label"], reader.parquet(str(self.path / marker["folder"]))
