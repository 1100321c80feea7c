"""Embedding deduplication: spherical k-means cells, cosine similarity within cells, one representative per group."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.batches import column, value_sizes, with_batch_computed_columns
from tallyboard.llm.components import connected_components, union_components
from tallyboard.llm.skew import (
    salted_left_join,
    partition_into_tiles,
    iter_tile_batches,
)
from tallyboard.schemas import InputError
from tallyboard.sources.scratch import stage

_SAMPLES_PER_CENTROID = 16
_KMEANS_ITERATIONS = 8
_MAX_PROBES = 128
_ROWS_PER_BATCH = 1024
_EDGE_SCHEMA = "node binary, neighbour binary, links bigint, found bigint"


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to float64 rows, each scaled by a power of two so its norm cannot overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(
        np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dimensions = value_sizes(vectors)
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, _l2_normalise(_to_scaled_matrix(vectors.take(indices)))


def _split_into_batches(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(points, math.ceil(len(points) / _ROWS_PER_BATCH))


def _top_k_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of up to ``k`` of the largest entries in each row, in descending order."""
    indices = np.argpartition(-values, min(k, values.shape[1]) - 1, axis=1)[:, :k]
    indices = np.take_along_axis(
        indices, np.argsort(-np.take_along_axis(values, indices, 1), axis=1), 1
    )
    return indices, np.take_along_axis(values, indices, 1)


def spherical_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit unit-norm centroids to unit vectors, which must already be shuffled."""
    centroids = points[:num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for batch in _split_into_batches(points):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _l2_normalise(sums), centroids
        )
    return centroids


def _find_nearest_cells(
    points: np.ndarray, codebooks: list[np.ndarray], k: int
) -> np.ndarray:
    """Return up to ``k`` cells for each point, nearest first.

    Each codebook holds the centroids of one subspace, and a cell combines one centroid from each codebook
    (Babenko and Lempitsky, 2012). Two codebooks of a few thousand centroids therefore define millions of cells.
    """
    results = []
    for batch in _split_into_batches(points):
        cells = np.zeros((len(batch), 1), np.int64)
        scores = np.zeros((len(batch), 1))
        for centroids, subvectors in zip(
            codebooks, np.array_split(batch, len(codebooks), axis=1), strict=True
        ):
            nearest, similarities = _top_k_per_row(subvectors @ centroids.T, k)
            # Prune: the i-th best partial cell with the j-th best centroid is dominated by i * j - 1 combinations.
            cell_idx, centroid_idx = np.nonzero(
                np.outer(np.arange(cells.shape[1]) + 1, np.arange(nearest.shape[1]) + 1)
                <= k
            )
            top_indices, scores = _top_k_per_row(
                scores[:, cell_idx] + similarities[:, centroid_idx], k
            )
            cells = np.take_along_axis(
                cells[:, cell_idx] * len(centroids) + nearest[:, centroid_idx],
                top_indices,
                1,
            )
        results.append(cells)
    return np.concatenate(results)


class CoarseQuantizer(NamedTuple):
    """The codebooks for one vector dimension, and the number of nearest cells each vector is assigned to."""

    codebooks: list[np.ndarray]
    probes: int


def fit_coarse_quantizer(
    points: np.ndarray, num_codebooks: int, threshold: float, recall: float
) -> CoarseQuantizer:
    """Fit codebooks on a sample of unit vectors, holding out part of it to tune the number of probes.

    Selects the fewest probes at which a ``recall`` fraction of held-out vectors share a cell with a synthetic
    neighbour exactly at the threshold. If that takes more than ``_MAX_PROBES``, refits with fewer centroids.
    """
    held_out, training = np.split(points, [min(len(points) // 4, 2 * _ROWS_PER_BATCH)])
    noise = np.random.default_rng(0).normal(size=held_out.shape)
    orthogonal = _l2_normalise(
        noise - (noise * held_out).sum(axis=1, keepdims=True) * held_out
    )
    neighbours = threshold * held_out + math.sqrt(1 - threshold**2) * orthogonal
    num_centroids, subspaces = len(points) // _SAMPLES_PER_CENTROID, np.array_split(
        training, min(num_codebooks, training.shape[1]), axis=1
    )
    while True:
        codebooks = [
            spherical_kmeans(_l2_normalise(subvectors), num_centroids)
            for subvectors in subspaces
        ]
        cells, neighbour_cells = (
            _find_nearest_cells(side, codebooks, _MAX_PROBES)
            for side in (held_out, neighbours)
        )
        pair_idx, rank, neighbour_rank = np.nonzero(
            cells[:, :, None] == neighbour_cells[:, None, :]
        )
        required_probes = np.full(len(held_out), _MAX_PROBES + 1)
        np.minimum.at(required_probes, pair_idx, np.maximum(rank, neighbour_rank) + 1)
        if (
            probes := int(np.quantile(required_probes, recall, method="higher"))
        ) <= _MAX_PROBES:
            return CoarseQuantizer(codebooks, probes)
        num_centroids //= 2


def _fit_index(
    distinct: DataFrame, threshold: float, recall: float, max_sample: int
) -> dict[int, CoarseQuantizer]:
    """Fit one quantizer per vector dimension. Dimensions too rare in the sample get none and form a single cell.

    Using 2 * sqrt(n) cells for n vectors balances assignment cost against comparison cost. If the sample is too small
    for that many centroids, the dimensions are split across two codebooks, which keeps cells small for much larger n.
    """
    num_vectors = distinct.count()
    sqrt_n = math.sqrt(num_vectors)
    num_codebooks, num_centroids = (
        (1, 2 * sqrt_n)
        if 2 * sqrt_n * _SAMPLES_PER_CENTROID <= max_sample
        else (2, sqrt_n / 4)
    )
    sample_size = min(max_sample, _SAMPLES_PER_CENTROID * math.ceil(num_centroids))
    candidates = distinct.filter(
        (F.xxhash64("node") / 2.0**64 + 0.5) * num_vectors <= 2 * sample_size
    )
    sample = (
        candidates.orderBy("node")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    training_sets = (
        points
        for _, points in _group_by_dimension(sample)
        if len(points) >= _SAMPLES_PER_CENTROID
    )
    return {
        points.shape[1]: fit_coarse_quantizer(points, num_codebooks, threshold, recall)
        for points in training_sets
    }


def _assign_cells(
    index: dict[int, CoarseQuantizer], vectors: pa.ListArray
) -> list[pa.Array]:
    """Return each vector's cells, padded to a common length by repeating the last cell."""
    assigned = np.zeros(
        (
            len(vectors),
            max((quantizer.probes for quantizer in index.values()), default=1),
        ),
        np.int32,
    )
    for indices, points in _group_by_dimension(vectors):
        if quantizer := index.get(points.shape[1]):
            padding = (0, 0), (0, assigned.shape[1] - quantizer.probes)
            assigned[indices] = np.pad(
                _find_nearest_cells(points, *quantizer), padding, mode="edge"
            )
    return [pa.FixedSizeListArray.from_arrays(assigned.ravel(), assigned.shape[1])]


def _share_earlier_cell(
    cells: np.ndarray, left: slice, right: slice, upper_bound: float
) -> np.ndarray:
    """Return a mask of the left/right row pairs that share a cell with an id below ``upper_bound``."""
    rows, cols = np.nonzero(cells < upper_bound)
    cell_ids, cell_indices = np.unique(cells[rows, cols], return_inverse=True)
    membership = np.zeros((len(cells), len(cell_ids)), np.float32)
    membership[rows, cell_indices] = 1
    return membership[left] @ membership[right].T > 0


def _find_similarity_edges(
    batches: Iterable[pa.RecordBatch], threshold: float, audit: bool
) -> Iterator[pa.RecordBatch]:
    """Yield, per tile, each matched vector's match count and one neighbour that keeps its component connected.

    A pair that shares several cells is counted only in the lowest-numbered one. In ``audit`` mode the tiles cover
    all pairs, and ``found`` counts the matches that share a cell.
    """
    for tiles in iter_tile_batches(batches):
        for start, left_end, right_start, end in zip(*tiles[1:], strict=True):
            tile = tiles.rows.slice(start, end - start).combine_chunks().to_batches()[0]
            left = slice(0, left_end - start)
            right = slice(right_start - start, end - start)
            vectors = _to_scaled_matrix(tile["vector"])
            norms = np.linalg.norm(vectors, axis=1)
            cosines = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            )
            matches = np.triu(cosines >= threshold, 1 - right.start)
            if not matches.any():
                continue
            cells = tile["cells"].flatten().to_numpy().reshape(len(tile), -1)
            if audit:
                found = matches & _share_earlier_cell(cells, left, right, math.inf)
            else:
                found = matches = matches & ~_share_earlier_cell(
                    cells, left, right, tile["cell"][0].as_py()
                )
            copies = tile["copies"].to_numpy()
            counts = np.zeros((2, len(tile)), np.int64)
            for count, pairs in zip(counts, (matches, found), strict=True):
                count[left] += pairs @ copies[right]
                count[right] += copies[left] @ pairs
            node_order = np.argsort(tile["node"].to_numpy(zero_copy_only=False))
            rank, (src, dst) = np.argsort(node_order), np.nonzero(matches)
            roots = node_order[
                union_components(
                    np.arange(len(tile)), rank[src], rank[dst + right.start]
                )[rank]
            ]
            columns = {
                "node": tile["node"],
                "neighbour": tile["node"].take(roots),
                "links": counts[0],
            }
            yield pa.record_batch(columns | {"found": counts[1]}).filter(counts[0] > 0)


def _with_node_ids(
    embeddings: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return (``id``, ``vector``, ``node``), where ``node`` is the vector's hash, or null for an invalid vector."""
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    df = embeddings.select(
        column(id_column).alias("id"), column(vector_column).alias("vector")
    )
    return df.selectExpr(
        "*", f"if({is_valid}, unhex(md5(string(vector))), NULL) AS node"
    )


@dataclass(frozen=True)
class IndexedVectors:
    """Embeddings whose distinct vectors are assigned to cells. Created by ``index_vectors``."""

    rows: DataFrame
    distinct: DataFrame
    id_column: str
    threshold: float
    part_rows: int

    def _links(self, cells_expr: str, audit: bool) -> DataFrame:
        members = self.distinct.selectExpr("*", f"explode({cells_expr}) AS cell")
        members = members.selectExpr(
            "*", "shiftleft(bigint(size(vector)), 32) + cell AS bucket"
        )
        find_edges = partial(
            _find_similarity_edges, threshold=self.threshold, audit=audit
        )
        return partition_into_tiles(members, self.part_rows).mapInArrow(
            find_edges, _EDGE_SCHEMA
        )

    def groups(self) -> DataFrame:
        """Return each input row's id, ``n_links``, ``component_id`` (the smallest id in its group) and ``kept``.

        Pairs below the threshold never match, and identical vectors always do. Null, empty and zero vectors, and those
        with a null or non-finite element, match nothing; nor do vectors of different dimensions match. Duplicate
        rows match each other and get the same result. A row with a null id can match but is never ``kept``.
        """
        edges = stage(self._links("array_distinct(cells)", audit=False))
        roots = connected_components(edges.filter("node != neighbour"))
        group_ids = (
            roots.join(self.distinct, "node")
            .groupBy("root")
            .agg(F.min("first_id").alias("group_id"))
        )
        per_vector = (
            self.distinct.select("node", "copies", "first_id")
            .join(
                edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(
                salted_left_join(roots, group_ids, "root", spread_by=["node"]),
                "node",
                "left",
            )
        )
        component_id = F.coalesce("group_id", "first_id", "id")
        return salted_left_join(
            self.rows, per_vector, "node", spread_by=["row"]
        ).select(
            F.col("id").alias(self.id_column),
            F.expr("coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links"),
            component_id.alias("component_id"),
            F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
        )

    def measured_recall(self) -> float:
        """Return the fraction of matches between distinct vectors that the index finds, or 1 if there are none.

        This runs a tiled all-pairs comparison, so it is meant for validating settings on a moderately sized table.
        """
        total, found = (
            self._links("array(0)", audit=True)
            .agg(F.sum("links"), F.sum("found"))
            .first()
        )
        return found / total if total else 1.0


def index_vectors(
    embeddings: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.98,
    max_sample: int = 65_536,
    part_rows: int = 1024,
) -> IndexedVectors:
    """Assign every vector to its nearest cells, to find pairs with a cosine similarity of at least ``threshold``.

    Centroids are fitted on at most ``max_sample`` distinct vectors. Each vector is assigned to enough cells to reach
    the target ``recall`` for pairs exactly at the threshold; recall is higher for more similar pairs. Exact duplicates
    are compared once, and a cell with more than ``part_rows`` vectors is split across tasks without losing any pairs.
    Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise InputError("threshold and recall must be above 0 and at most 1")
    df = _with_node_ids(embeddings, id_column, vector_column)
    aggregations = (
        F.first("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("id").alias("first_id"),
    )
    distinct = stage(df.groupBy("node").agg(*aggregations).filter("node IS NOT NULL"))
    index = _fit_index(distinct, threshold, recall, max_sample)
    assigned = stage(
        with_batch_computed_columns(
            distinct, F.col("vector"), partial(_assign_cells, index), "cells array<int>"
        )
    )
    with_row_ids = stage(
        df.select("id", "node", F.monotonically_increasing_id().alias("row"))
    )
    return IndexedVectors(with_row_ids, assigned, id_column, threshold, part_rows)
