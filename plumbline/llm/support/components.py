"""Distributed connected components, computed without collecting edges to the driver.

Edges are rewritten until each component is a star rooted at its smallest node. Two steps alternate
(Kiveris et al. 2014): union-find within each partition, and pointer jumping, which redirects each
edge to its grandparent.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, posexplode

from plumbline.llm.support.tables import skew_safe_join
from plumbline.llm.support.tasks import Columns, map_partitions
from plumbline.sources.scratch import staged

LINKS_PER_TASK = 1_000_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each (`left`, `right`) pair and return the updated roots.

    An element's root is the smallest member of its set.
    """
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return roots
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, parent) for each non-root node, where `parent` is its component's smallest node.

    Each edge must point from `id` to a smaller `parent`. Edges are partitioned and salted by `id`,
    so nodes with many children cause no skew. `edges` is read more than once and should be staged.
    """
    edges = edges.select("id", "parent")
    n_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    while True:
        stars = map_partitions(
            edges.repartition(n_partitions, "id"),
            _build_local_stars,
            "id long, parent long",
        )
        stars = staged(stars)
        if _are_disjoint_stars(stars):
            return stars
        grandparents = staged(
            stars.groupBy("id").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        joined = skew_safe_join(stars, grandparents, "parent", "id", "left")
        # Deduplicate, since many tasks emit the same edge between two high-degree nodes.
        edges = joined.selectExpr(
            "id", "coalesce(grandparent, parent) AS parent"
        ).distinct()


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edges = [
        np.stack([batch["id"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if edges:
        nodes, endpoints = np.unique(
            np.concatenate(edges, axis=1).ravel(), return_inverse=True
        )
        parents = nodes[union_sets(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
        yield {"id": nodes[parents != nodes], "parent": parents[parents != nodes]}


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Check that no node has two parents, or both a parent and a child."""
    endpoints = stars.select(
        posexplode(array("id", "parent")).alias("is_parent", "node")
    )
    n_roles = count_if(col("is_parent") == 0) + F.max("is_parent")
    return (
        endpoints.groupBy("node").agg(n_roles.alias("roles")).where("roles > 1").count()
        == 0
    )
