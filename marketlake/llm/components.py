"""Compute the connected components of a graph without collecting it to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from marketlake.execution import materialize_lookup, materialize
from marketlake.sources.files import scratch_passes


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in `edges` (node, root) to its `root`, the smallest node in its component. Roots are omitted.

    In each pass, a node picks its smallest neighbour as its parent, moves its other edges to that parent and relinks
    to its grandparent. Path lengths halve and the edge count never grows. The result is materialized for use in joins.
    At most two passes are kept in scratch space at a time, regardless of how many are needed.
    """
    node = col("node")
    root = col("root")
    parent = col("parent")
    with scratch_passes(edges.sparkSession) as start_pass:
        start_pass()
        edges = _materialize_oriented_edges(edges, node, root)
        while True:
            start_pass()
            parents = materialize_lookup(
                edges.groupBy(node).agg(F.min(root).alias("root")), "parents"
            )
            with_parents = edges.join(parents.toDF("node", "parent"), "node")
            with_parents = with_parents.join(
                parents.toDF("root", "above"), "root", "left"
            )
            if not with_parents.filter(
                (root != parent) | col("above").isNotNull()
            ).count():
                return parents
            edges = _materialize_oriented_edges(
                with_parents,
                when(root == parent, node).otherwise(parent),
                coalesce("above", root),
            )


def _materialize_oriented_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return materialize(edges, "links")
