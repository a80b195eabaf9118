"""Connected components of a graph with integer node IDs."""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakewright.operators.joins import lookup_join
from lakewright.session import staged

_EDGES_PER_FILE = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node ID in its component.

    ``edges`` has the columns ``high`` and ``low``, the larger and smaller endpoint. In each iteration, a node takes
    its smallest neighbour as its parent. The edge to that parent is redirected to the grandparent (pointer jumping),
    and its other edges are redirected to the parents of both endpoints, until every component is a star. The edge
    count never grows, and path lengths halve in each iteration.
    """
    edges = staged(edges.select("high", "low").filter("high > low").distinct())
    num_changed = num_edges = edges.count()
    while num_changed:
        num_files = -(-num_edges // _EDGES_PER_FILE)
        observation = Observation()
        parents = staged(
            edges.groupBy("high").agg(F.min("low").alias("parent")).coalesce(num_files)
        )
        joined = lookup_join(edges, parents, ["high"])
        joined = lookup_join(
            joined, parents.toDF("low", "low_parent"), ["low"], key_source=edges
        )
        src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("low_parent", "low")
        high = F.greatest(src, dst)
        low = F.least(src, dst)
        changed = (high != F.col("high")) | (low != F.col("low"))
        merged = joined.groupBy(high.alias("high"), low.alias("low")).agg(
            F.max(changed).alias("moved")
        )
        observed = merged.observe(
            observation, F.count_if("moved").alias("moved"), F.count("*").alias("size")
        )
        edges = staged(observed.filter("high > low").drop("moved").coalesce(num_files))
        num_changed = observation.get["moved"]
        num_edges = observation.get["size"]
    return edges.toDF("node", "root")


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list that connects each node to the smallest node in its component.

    Tasks use this to contract their edges locally before the shuffle.
    """
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = parent != np.arange(len(nodes))
    return nodes[has_parent], nodes[parent[has_parent]]
