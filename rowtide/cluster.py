"""Cluster helpers: local mode detection, checkpoint location and task sizing."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import SparkSession

from rowtide.files import HadoopPath

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> HadoopPath:
    """Return rowtide's directory under the checkpoint root, which is optional only in local mode."""
    location = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if location is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        location = f"file:{tempfile.gettempdir()}"
    return (HadoopPath(spark, location) / "rowtide").qualified()


def compute_num_tasks(
    spark: SparkSession, num_rows: int, fewest_rows: int, most_rows: int
) -> int:
    """Return a task count of one per core, adjusted for ``fewest_rows`` to ``most_rows`` per task."""
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // fewest_rows
    )
    return max(1, target_parallelism, math.ceil(num_rows / most_rows))
