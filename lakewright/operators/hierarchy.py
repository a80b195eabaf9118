"""Flattening parent-child hierarchies and rolling up measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakewright.operators.joins import lookup_join
from lakewright.session import staged


def flatten_hierarchy(
    nodes: DataFrame, node_id_col: str, parent_id_col: str
) -> DataFrame:
    """Return each node's ``root``, ``depth``, ``path`` (from root to node), ``is_cyclic`` and ``is_leaf``.

    A root is a node whose parent is null or unknown. Nodes in or below a cycle never reach a root; they are flagged
    as cyclic and have a null root, depth and path.
    """
    edges = nodes.select(
        F.col(node_id_col).alias("node"), F.col(parent_id_col).alias("above")
    )
    parents = edges.select(
        F.col("above").alias("node"), F.lit(True).alias("has_children")
    ).distinct()
    paths = _resolve_ancestor_paths(edges.withColumn("path", F.array("node")))
    path = F.when(F.isnull("above"), F.col("path"))
    return paths.join(parents, "node", "left").select(
        F.col("node").alias(node_id_col),
        path[0].alias("root"),
        (F.array_size(path) - 1).alias("depth"),
        path.alias("path"),
        F.isnotnull("above").alias("is_cyclic"),
        F.isnull("has_children").alias("is_leaf"),
    )


def _resolve_ancestor_paths(paths: DataFrame) -> DataFrame:
    """Extend each ``path`` until it reaches a root (``above`` is null) or is known to be cyclic.

    Each iteration prepends two ancestor paths (pointer jumping), tripling the maximum path length, so depth d takes
    about log3(d) iterations. An unresolved acyclic path runs through a resolved one of nearly the maximum length.
    If no resolved path is that long, only cyclic nodes remain, so the loop terminates on any input.
    """
    resolved_length = F.when(F.isnull("above"), F.array_size("path")).otherwise(0)
    max_length = 1
    while True:
        ancestor_paths = paths.selectExpr(
            "node AS above", "above AS next_above", "path AS upper_path"
        )
        observation = Observation()
        metrics = F.count("above").alias("unfinished"), F.max(resolved_length).alias(
            "longest_finished"
        )
        extended = _extend_paths(
            _extend_paths(paths.filter(F.isnotnull("above")), ancestor_paths),
            ancestor_paths,
        )
        paths = staged(
            extended.unionByName(paths.filter(F.isnull("above"))).observe(
                observation, *metrics
            )
        )
        max_length *= 3
        if (
            not observation.get["unfinished"]
            or observation.get["longest_finished"] < max_length - 1
        ):
            return paths


def _extend_paths(paths: DataFrame, ancestor_paths: DataFrame) -> DataFrame:
    path_expr = "coalesce(concat(upper_path, path), path) AS path"
    return lookup_join(paths, ancestor_paths, ["above"]).selectExpr(
        "node", "next_above AS above", path_expr
    )


def roll_up(nodes: DataFrame, node_id_col: str, measures: Sequence[str]) -> DataFrame:
    """Roll up a flattened hierarchy into each node's ``depth``, ``own_*`` and ``group_*`` (subtree) measures.

    Each node's measures are exploded to every node on its path and partially aggregated before the shuffle, so even
    a very large subtree shuffles one row per partition for its root. Cyclic nodes have no path and are excluded.
    """
    exploded = nodes.select(
        F.posexplode("path").alias("level", "member"), "depth", *measures
    )
    is_self = F.col("level") == F.col("depth")
    return (
        exploded.groupBy("member", "level")
        .agg(
            *(
                F.sum(F.when(is_self, F.col(name))).alias(f"own_{name}")
                for name in measures
            ),
            *(F.sum(name).alias(f"group_{name}") for name in measures),
        )
        .withColumnsRenamed({"member": node_id_col, "level": "depth"})
    )
