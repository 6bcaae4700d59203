"""Built-in jobs for an HR feed.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the feed's Parquet tables from
``data_dir``. Tables and checkpoints are written to a new workspace under ``spark.checkpoint.dir``.
Jobs that stream a topic also accept a ``batch_limit``, which should be raised for large backfills.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    "recovery",
    "templated",
    "state",
    "history",
    "merges",
    "lifecycle",
    "publishing",
    "decoding",
    "monitoring",
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _JOB_MODULES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
