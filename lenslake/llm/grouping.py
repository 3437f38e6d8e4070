"""Clusters documents by the connected components of a graph of distinct fingerprints or vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull

from lenslake.operators.components import connected_components
from lenslake.runtime.combining import salted_join


def component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node (`root`) and smallest id (`component_id`) in its component.

    A node represents `copies` identical rows, and `id` is their smallest id. Each edge connects a `node` to a
    smaller `root`. Single-row components, which are the common case, are omitted.
    """
    components_df = connected_components(edges_df)
    node_roots_df = components_df.select(
        explode(array("node", "root")).alias("node"), "root"
    ).distinct()
    members_df = nodes_df.join(node_roots_df, "node", "left").filter(
        isnotnull("root") | (col("copies") > 1)
    )
    members_df = members_df.select("node", "id", coalesce("root", "node").alias("root"))
    min_ids_df = members_df.groupBy("root").agg(F.min("id").alias("component_id"))
    return salted_join(members_df, min_ids_df, "root", salt_by="node").select(
        "node", "root", "component_id"
    )
