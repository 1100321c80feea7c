"""Distributed connected components using large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.skew import salted_left_join
from tallyboard.sources.scratch import stage


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's root (its component's minimum) after a vectorised union of ``left`` with ``right``."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        needs_union = left != right
        if not needs_union.any():
            return roots
        left = left[needs_union]
        right = right[needs_union]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots


def _to_star_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of edges with star graphs that have the same connected components."""
    for batch in batches:
        nodes = pc.unique(pa.chunked_array(batch.columns)).sort()
        indices = np.arange(len(nodes))
        roots = union_components(
            indices,
            *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in batch.columns),
        )
        leaves = np.flatnonzero(roots != indices)
        yield pa.record_batch(
            {"node": nodes.take(leaves), "neighbour": nodes.take(roots[leaves])}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for every endpoint of the staged edges (``node``, ``neighbour``).

    The root is the smallest node in the component. The number of iterations is logarithmic in the longest path
    length. To avoid skew, the edges of a high-degree node are only aggregated or salted, never gathered in one task.
    Each iteration is staged in the shared directory.
    """
    edges = edges.selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
    )
    while True:
        candidate_roots = edges.selectExpr(
            "explode(array(node, neighbour)) AS node", "neighbour"
        )
        roots = stage(
            candidate_roots.groupBy("node").agg(
                F.min("neighbour").alias("root"),
                F.expr("min(neighbour) = max(neighbour) AS settled"),
            )
        )
        # The graph has converged to stars once every node has a single candidate root: the centre of its star.
        if roots.filter("NOT settled").isEmpty():
            return roots.select("node", "root")
        shortcuts = roots.filter("root < node AND NOT settled").selectExpr(
            "node AS neighbour", "root"
        )
        joined = salted_left_join(edges, shortcuts, "neighbour", spread_by=["node"])
        by_node = joined.selectExpr(
            "node", "coalesce(root, neighbour) AS neighbour"
        ).repartition("node")
        edges = stage(
            by_node.sortWithinPartitions("node").mapInArrow(
                _to_star_edges, by_node.schema
            )
        )
