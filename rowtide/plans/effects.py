"""Read the number of rows that a SQL statement inserted, updated and deleted."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from rowtide.operators.merge import RowCounts


def get_row_counts_from_metrics(result: DataFrame) -> RowCounts | None:
    """Return the row counts from a completed statement's SQL metrics, or ``None`` if unavailable.

    Spark records them for a ``MERGE`` that can match rows and for an insert into a file-based table.
    """
    for node in _steps(result._jdf.queryExecution().executedPlan()):
        metrics = node.metrics()
        if metrics.contains("numTargetRowsUpdated"):
            inserted, updated, deleted = (
                metrics.apply(f"numTargetRows{operation}").value()
                for operation in ("Inserted", "Updated", "Deleted")
            )
            return RowCounts(inserted, updated, updated, deleted)
        if metrics.contains("numParts"):
            return RowCounts(inserted=metrics.apply("numOutputRows").value())
    return None


def _steps(plan: JavaObject) -> Iterator[JavaObject]:
    yield plan
    node_name = plan.nodeName()
    if node_name == "CommandResult":
        yield from _steps(plan.commandPhysicalPlan())
    elif node_name == "AdaptiveSparkPlan":
        yield from _steps(plan.executedPlan())
    elif node_name.endswith("QueryStage"):
        yield from _steps(plan.plan())
    children = plan.children()
    for index in range(children.size()):
        yield from _steps(children.apply(index))
