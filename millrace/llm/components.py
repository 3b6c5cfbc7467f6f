"""Distributed connected components for graphs that may not fit on a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.keys import group_size, salted_join
from millrace.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each edge endpoint (``node``, ``parent``) to the minimum node of its ``component``.

    The minimum node itself has no output row. In each iteration, a node keeps only the edge to its
    minimum neighbour, shortcuts it to that neighbour's own minimum, and reassigns its other edges
    to that neighbour (Liu and Tarjan, 2019). The edge count never grows and path lengths halve.
    Each iteration is materialized to shared storage.
    """
    current_edges = materialize(
        _canonicalise_edges(edges, F.col("node"), F.col("parent"))
    )
    while True:
        endpoints = current_edges.unionByName(
            current_edges.select(F.col("parent").alias("node")), True
        )
        min_parents = materialize(
            endpoints.groupBy("node")
            .agg(F.min("parent").alias("least"), group_size())
            .filter(F.col("least").isNotNull())
        )
        if min_parents.filter(F.col("group_size") > 1).isEmpty():
            return current_edges.withColumnRenamed("parent", "component")
        grandparents = min_parents.withColumnsRenamed(
            {"node": "parent", "least": "grandparent"}
        )
        joined = salted_join(current_edges, min_parents, "node", "parent")
        joined = salted_join(joined, grandparents, "parent", "node", "left")
        src = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
            F.col("least")
        )
        current_edges = materialize(
            _canonicalise_edges(joined, src, F.coalesce("grandparent", "parent"))
        )


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update a ``connected_components`` result with edges that each connect two components."""
    merged = connected_components(edges)
    sizes = components.groupBy("component").agg(group_size())
    component_mapping = materialize(
        sizes.join(merged.toDF("component", "target"), "component")
    )
    remapped = salted_join(components, component_mapping, "component", "node", "left")
    return materialize(
        merged.union(remapped.select("node", F.coalesce("target", "component")))
    )


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _canonicalise_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edge_columns = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    return df.filter(src != dst).select(*edge_columns).distinct()
