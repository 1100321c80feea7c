import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyboard.llm import quality
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import collect_tuples


def make_corrupted_text(seed):
    """Generate low-quality text by applying one of four corruptions to synthetic prose."""
    words = prose(seed, 30 + seed % 200).split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(words[:3] * 60),
    ]
    return variants[seed // 3 % 4]


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        prose(seed, 30 + seed % 200) if seed % 3 else make_corrupted_text(seed)
        for seed in range(600)
    ]
    return quality.with_statistics(documents(spark, texts)).withColumn(
        "quality", F.expr("int(doc_id % 3 > 0)")
    )


@pytest.fixture(scope="module")
def model(labelled):
    return quality.fit_quality_model(labelled.filter("doc_id < 400"))


def test_classifies_held_out_texts(labelled, model):
    scored_df = quality.score_quality(labelled.filter("doc_id >= 400"), model)
    labels, scores = np.array(collect_tuples(scored_df, "quality", "score")).T
    assert ((scores >= 0.3) == labels).mean() >= 0.98
    assert ((scores - labels) ** 2).mean() < 0.02


def test_distributed_fit_matches_global_ridge_solution(labelled, model):
    statistics, labels = zip(
        *collect_tuples(labelled.filter("doc_id < 400"), "statistics", "quality")
    )
    features = model.features.of(np.array(statistics))
    gradient = features.T @ (features @ model.weights - labels) + 0.1 * model.weights
    assert np.abs(gradient).max() < 1e-8


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = quality.FourierFeatures.draw(bandwidths, 20_000, seed=1).of(points)[
        :, :-1
    ]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_regression_pools_adjacent_violators():
    pooled = quality.isotonic_regression(
        np.array([0.0, 1.0, 0.0, 3.0, 2.0]), np.array([2.0, 1.0, 3.0, 4.0, 2.0])
    )
    assert pooled.tolist() == [0, 0.25, 0.25, 0.75, 1]


def test_scores_are_calibrated_to_noisy_labels(labelled):
    noisy_df = labelled.withColumn(
        "noisy", F.expr("int(quality = 1 AND pmod(xxhash64(doc_id), 10) < 7)")
    )
    scored_df = quality.score_quality(
        noisy_df, quality.fit_quality_model(noisy_df, label_column="noisy")
    )
    mean_scores = dict(collect_tuples(scored_df.groupBy("quality").avg("score")))
    assert mean_scores[0] < 0.1 and mean_scores[1] == pytest.approx(0.7, abs=0.07)


def test_statistics_include_end_of_long_text():
    assert (
        quality.compute_text_statistics(b"word " * 10**5)
        != quality.compute_text_statistics(b"word " * 10**5 + b"$$")
    ).any()


def test_scores_edge_case_rows(spark, model):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, prose(1), prose(1)],
        [*range(len(EDGE_CASE_TEXTS)), None, None],
    )
    scored_df = quality.score_quality(
        quality.with_statistics(add_conflicting_columns(docs, "Score", "statistics")),
        model,
    )
    assert scored_df.columns == ["doc_id", "text", "odd.name", "statistics", "score"]
    rows = collect_tuples(scored_df, "doc_id", "score")
    assert len(rows) == len(set(rows)) + 1 == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= score <= 1 for _, score in rows
    )


@pytest.mark.parametrize(
    ("label", "expected"), [(None, 0.5), (7, 0.5), (1, 1.0), (0, 0.0)]
)
def test_score_is_constant_with_no_valid_labels_or_single_class(spark, label, expected):
    df = quality.with_statistics(documents(spark, [prose(1), None])).withColumn(
        "quality", F.lit(label)
    )
    assert (
        collect_tuples(
            quality.score_quality(df, quality.fit_quality_model(df)), "score"
        )
        == [(expected,)] * 2
    )


def test_empty_input(spark):
    df = quality.with_statistics(documents(spark, [])).withColumn("quality", F.lit(1))
    assert quality.score_quality(df, quality.fit_quality_model(df)).collect() == []
