"""Connected components of a graph with bigint node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from waitscope.plans.joins import lookup_join
from waitscope.plans.resources import stored


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in `edges` to its `root`, the smallest node in its component.

    `edges` has the columns `node` and `parent`, with the larger endpoint in `node`. The alternating
    large-star and small-star steps of Kiveris et al. (2014) converge in O(log^2 n) iterations.
    Each step is an aggregation and a join, so no task collects a node's adjacency list. Each
    iteration is materialized to truncate the lineage.
    """
    edges = stored(edges.distinct(), "links")
    while not _has_converged(edges):
        edges = stored(_small_star(_large_star(edges)), "links")
    return edges.withColumnRenamed("parent", "root")


def spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x n edge array to one edge per non-root node, to its component's smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    forest = np.stack([nodes, nodes[root]])
    return forest[:, forest[0] != forest[1]]


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, ["parent"])
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its parents to its smallest parent."""
    return (
        lookup_join(edges, _min_parents(edges), ["node"])
        .selectExpr("explode(array(node, parent)) AS node", "lowest AS parent")
        .filter("node <> parent")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (member, has_parent)"
    )
    is_unconverged = expr("bool_or(has_parent) AND count(*) > 1 AS unsettled")
    return endpoints.groupBy("member").agg(is_unconverged).filter("unsettled").isEmpty()
