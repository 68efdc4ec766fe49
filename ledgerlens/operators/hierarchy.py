"""Flattening a hierarchy given as parent/child edges, also where nodes hold each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.core import materialize


def flatten_hierarchy(edges: DataFrame, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Root-to-leaf paths of a tree and a path-to-member bridge.

    ``edges(parent, child)``. Paths start at ``root`` (or at every node that is nobody's
    child) and grow one level per round by an equi join of their last node with the
    edges; a node already on the path is not added again, so cycles end. Rounds are
    checkpointed. Returns (paths: path_id, depth, path array, leaf; bridge: path_id,
    level, member).
    """
    e = edges.select("parent", "child").distinct()
    if root is not None:
        starts = e.sparkSession.createDataFrame([(root,)], "node string")
    else:
        starts = (e.select(F.col("parent").alias("node")).distinct()
                  .join(e.select(F.col("child").alias("node")), "node", "left_anti"))
    paths = starts.select(F.array("node").alias("path"))
    done = None
    while True:
        tail = F.element_at("path", -1)
        grown = (paths.withColumn("parent", tail).join(e, "parent", "left")
                 .withColumn("_cycle", F.coalesce(F.array_contains("path", F.col("child")), F.lit(False))))
        finished = grown.filter(F.col("child").isNull() | F.col("_cycle")).select("path").distinct()
        done = finished if done is None else done.unionByName(finished)
        paths = materialize(grown.filter(F.col("child").isNotNull() & ~F.col("_cycle"))
                            .select(F.concat("path", F.array("child")).alias("path")))
        if paths.isEmpty():
            break
    out = done.select(F.concat_ws(">", "path").alias("path_id"), (F.size("path") - 1).alias("depth"), "path",
                      F.element_at("path", -1).alias("leaf"))
    bridge = out.select("path_id", F.posexplode("path").alias("level", "member"))
    return out, bridge


def merge_cycles(edges: DataFrame, closure: DataFrame) -> DataFrame:
    """(node, part_of): nodes that reach each other are one, named after the smallest of them.

    ``closure(ancestor, member)`` holds every pair of which one reaches the other.
    """
    back = closure.select(F.col("ancestor").alias("member"), F.col("member").alias("ancestor"))
    return (closure.select("ancestor", "member").join(back, ["ancestor", "member"])
            .groupBy(F.col("ancestor").alias("node")).agg(F.min("member").alias("part_of")))


def hierarchy_members(nodes: DataFrame, edges: DataFrame, closure: DataFrame) -> DataFrame:
    """Every top-to-bottom path with its members: (path_id, level, part_of, node).

    Nodes that hold each other stand on one level together, so every path ends. A node
    without edges is a path of its own. ``nodes(node)`` lists all of them.
    """
    merged = materialize(merge_cycles(edges, closure))
    named = nodes.select("node").distinct().join(merged, "node", "left").select("node", F.coalesce("part_of", "node").alias("part_of"))
    up = merged.select(F.col("node").alias("parent"), F.col("part_of").alias("_parent"))
    down = merged.select(F.col("node").alias("child"), F.col("part_of").alias("_child"))
    between = materialize(edges.join(up, "parent").join(down, "child").where("_parent <> _child")
                          .select(F.col("_parent").alias("parent"), F.col("_child").alias("child")).distinct())
    _, bridge = flatten_hierarchy(between)
    linked = between.select(F.col("parent").alias("part_of")).union(between.select("child"))
    alone = named.join(linked, "part_of", "left_anti").select(F.col("part_of").alias("path_id"), F.lit(0).alias("level"), "part_of")
    return (bridge.withColumnRenamed("member", "part_of").unionByName(alone.distinct()).join(named, "part_of")
            .select("path_id", "level", "part_of", "node"))
