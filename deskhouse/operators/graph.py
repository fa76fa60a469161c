"""Connected components over "members of the same group" relations.

Linking every pair of members of a group would emit a quadratic number of
edges for a large group.  Instead each group becomes a star: every member is
linked to the group's smallest member, which keeps connectivity with one
edge per member.  Components are then found by iterative minimum-label
propagation with pointer jumping (a node also adopts its label's label),
each iteration a join plus an aggregation keyed by node.  The label table
is checkpointed every iteration into the session's checkpoint folder, which
bounds the lineage and lets a lost executor recompute only the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(memberships: DataFrame, node_col: str, group_col: str) -> DataFrame:
    """Undirected edges (a, b) linking each member of a group to the group's
    smallest member.  ``memberships`` holds (node, group) rows."""
    m = memberships.select(F.col(node_col).alias("node"), F.col(group_col).alias("grp")).where(
        F.col("node").isNotNull() & F.col("grp").isNotNull()
    ).distinct()
    hub = m.groupBy("grp").agg(F.min("node").alias("hub"))
    e = m.join(hub, "grp").where(F.col("node") != F.col("hub")).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of its
    connected component.  ``nodes`` has a ``node`` column (isolated nodes
    included); ``edges`` has undirected (a, b) pairs in both directions."""
    labels = nodes.select("node").distinct().select("node", F.col("node").alias("label")).checkpoint()
    edges = edges.checkpoint()
    while True:
        via_edges = (
            edges.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b")
            .groupBy("a")
            .agg(F.min("nl").alias("nl"))
        )
        step = labels.join(via_edges.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")
        )
        jumped = step.join(
            step.select(F.col("node").alias("label"), F.col("label").alias("ll")), "label", "left"
        ).select("node", F.least(F.col("label"), F.coalesce(F.col("ll"), F.col("label"))).alias("label"))
        new_labels = jumped.checkpoint()
        changed = (
            new_labels.join(labels.withColumnRenamed("label", "old"), "node")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = new_labels
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def components_of_groups(memberships: DataFrame, node_col: str, group_col: str) -> DataFrame:
    """(node, component, component_size) for every node of ``memberships``;
    a node whose groups hold nobody else is a component of one."""
    nodes = memberships.select(F.col(node_col).alias("node")).where(F.col("node").isNotNull()).distinct()
    comps = connected_components(nodes, star_edges(memberships, node_col, group_col))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select("node", "component", "component_size")
