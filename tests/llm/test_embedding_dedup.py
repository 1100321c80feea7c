import math

import numpy as np
import pytest

from tallyboard.llm.embedding_dedup import index_vectors
from tests.llm.corpus import reference_components, add_conflicting_columns
from tests.support import assert_same_rows, collect_tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)


def reference_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize("part_rows", [1024, 20])
def test_exact_and_near_duplicate_clusters_match_brute_force(spark, part_rows):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(300, 32))
    cluster = originals[0] + 0.08 * rng.normal(size=(150, 32))
    vectors = rng.permutation(
        np.concatenate(
            [
                originals,
                cluster,
                np.repeat(cluster[:2], 40, axis=0),
                3 * originals[1:30],
            ]
        )
    )
    adjacency = reference_adjacency_matrix(vectors)
    roots = reference_components(len(vectors), zip(*np.nonzero(adjacency)))
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]
    assert_same_rows(
        index_vectors(table(spark, vectors), part_rows=part_rows).groups(), expected
    )


@pytest.mark.parametrize(
    "max_sample", [65_536, 1000], ids=["one codebook", "two codebooks"]
)
def test_recall_for_pairs_just_above_similarity_threshold(spark, max_sample):
    rng = np.random.default_rng(2)
    planes = np.linalg.qr(rng.normal(size=(2000, 64, 2)))[0]
    cosines = np.where(np.arange(2000) < 1500, 0.901, 0.899)[:, None]
    vectors = np.concatenate(
        [
            planes[:, :, 0],
            cosines * planes[:, :, 0] + np.sqrt(1 - cosines**2) * planes[:, :, 1],
        ]
    )
    index = index_vectors(table(spark, vectors), max_sample=max_sample)
    actual_degrees = np.array(
        [
            n_links
            for _, n_links in sorted(
                collect_tuples(index.groups(), "vec_id", "n_links")
            )
        ]
    )
    expected_degrees = reference_adjacency_matrix(vectors).sum(axis=1)
    assert (actual_degrees <= expected_degrees).all()
    assert index.measured_recall() == pytest.approx(
        actual_degrees.sum() / expected_degrees.sum()
    )
    assert actual_degrees.sum() / expected_degrees.sum() >= 0.95


def test_handles_edge_case_vectors_and_ids(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 0.0, 0.0],
    ]
    # The first two vectors have a cosine similarity of exactly 0.9.
    linked_rows = [
        (10, [1.0, 0.0, 0.0, 0.0]),
        (11, [9.0, 3.0, 3.0, 1.0]),
        (12, [1e300, 0.0]),
        (13, [1e-300, 0.0]),
    ]
    linked_rows += [
        (14, [0.0, 1.0]),
        (14, [0.0, 1.0]),
        (None, [0.0, 2.0]),
        (None, None),
    ]
    df = add_conflicting_columns(
        spark.createDataFrame([*enumerate(singletons), *linked_rows], SCHEMA),
        "node",
        "cells",
        "n_links",
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(singletons))]
    expected += [
        (10, 1, 10, True),
        (11, 1, 10, False),
        (12, 1, 12, True),
        (13, 1, 12, False),
    ]
    expected += [
        (14, 2, 14, True),
        (14, 2, 14, True),
        (None, 2, 14, False),
        (None, 0, None, False),
    ]
    assert_same_rows(index_vectors(df).groups(), expected)


def test_handles_empty_input(spark):
    index = index_vectors(spark.createDataFrame([], SCHEMA))
    assert index.groups().collect() == [] and index.measured_recall() == 1
