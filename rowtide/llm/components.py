"""Connected components using alternating large-star and small-star contractions.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never increases, and the number of iterations grows only logarithmically with component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.joins import skew_join_groups
from rowtide.llm.scratch import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Label each ``node`` with the smallest node in its component, as ``root``.

    ``edges`` must have two columns. Nodes that have only self-loops are omitted.
    """
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    # Invariant from here on: every edge points from the larger node to the smaller.
    edges = store(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS to"
        ).distinct()
    )
    while True:
        symmetric_edges = edges.union(edges.select("to", "node"))
        nodes = store(_aggregate_neighbours(symmetric_edges))
        if nodes.filter("root < node AND degree > 1").isEmpty():
            return nodes.select("node", "root")

        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star = skew_join_groups(
            symmetric_edges.filter("to > node"), nodes, ["node"], "degree"
        )
        edges = store(large_star.select("to", "root").toDF("node", "to"))

        # Small-star: do the same for the node itself and its smaller neighbours.
        small_star = skew_join_groups(
            edges, store(_aggregate_neighbours(edges)), ["node"], "degree"
        )
        source_node = F.expr("IF(to = root, node, to)")
        edges = store(
            small_star.select(source_node, "root").toDF("node", "to").distinct()
        )


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.least(F.min("to"), F.col("node")).alias("root"), F.count("*").alias("degree")
    )
