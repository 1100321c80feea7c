"""A quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007). This makes the model linear, with
normal equations that are sums over rows, so it trains on all labelled texts and collects only a small matrix.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.batches import column, with_batch_computed_columns
from tallyboard.sources.scratch import stage

# Character classes whose ratios are measured: uppercase letters, digits, spaces, newlines, sentence terminators,
# other punctuation, and symbols.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".!?",
    ",;:'\"()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES],
    np.float64,
)
NUM_STATISTICS = len(_CHARACTER_CLASSES) + 11
_SHORT_WORD_LENGTH = 3
_NUM_SCORE_BINS = 1000
_ROWS_PER_BATCH = 4096


def compute_text_statistics(text: bytes) -> np.ndarray:
    """Compute character class, word length and repetition statistics for a UTF-8 text.

    Ratios are square-root transformed and sizes are log transformed, so that outliers do not dominate the scale.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(NUM_STATISTICS)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    lines = [line for line in text.splitlines() if line.strip()]
    ratios = [
        *_BYTE_CLASS_MATRIX @ byte_freqs,
        np.count_nonzero(lengths <= _SHORT_WORD_LENGTH) / len(words),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        (len(words[2:]) - len(set(zip(words, words[1:], words[2:])))) / len(words),
        1 - len(set(lines)) / len(lines),
    ]
    sizes = [
        len(words),
        len(words) / len(lines),
        lengths.mean(),
        lengths.std(),
        -nonzero_freqs @ np.log2(nonzero_freqs),
    ]
    return np.concatenate([np.sqrt(ratios), np.log1p(sizes)])


def with_statistics(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add or replace the ``statistics`` column, computed over the full text. Null and blank texts get zeros."""

    def compute_batch_statistics(texts: pa.Array) -> list[list[np.ndarray]]:
        return [[compute_text_statistics(text or b"") for text in texts.to_pylist()]]

    return with_batch_computed_columns(
        docs,
        column(text_column).cast("binary"),
        compute_batch_statistics,
        "statistics array<double>",
    )


def _to_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, NUM_STATISTICS)


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel. The last feature is a constant intercept."""

    frequencies: np.ndarray
    phases: np.ndarray

    @staticmethod
    def draw(
        length_scales: np.ndarray, feature_count: int, seed: int
    ) -> "FourierFeatures":
        """Sample random features for the kernel ``exp(-sum(((x - y) / length_scales) ** 2) / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), feature_count))
            / length_scales[:, None]
        )
        return FourierFeatures(frequencies, rng.uniform(0, 2 * math.pi, feature_count))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row of statistics into a feature vector."""
        cosines = math.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights on Fourier features, and the isotonic calibration curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability that the text is high quality for each row of statistics."""
        return np.interp(
            self.features.of(statistics) @ self.weights, self.knots, self.probabilities
        )


def isotonic_regression(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ``sums / counts``, weighted by ``counts``, by pooling adjacent violators."""
    pools = []
    for total, count in zip(sums.tolist(), counts.tolist(), strict=True):
        pool = np.array([total, count, 1])
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.concatenate(
        [np.full(int(width), total / count) for total, count, width in pools]
    )


def _sum_across_partitions(
    train_df: DataFrame,
    shape: tuple,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``batch_fn(statistics, labels)`` element-wise within each partition, and then across partitions."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                total += batch_fn(
                    _to_matrix(chunk["statistics"]), chunk["label"].to_numpy()
                )
        indices = np.flatnonzero(total)
        yield pa.record_batch({"place": indices, "value": total.ravel()[indices]})

    partial_sums = train_df.mapInArrow(sum_partition, "place bigint, value double")
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.ravel()[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total


def fit_quality_model(
    labelled_df: DataFrame,
    *,
    label_column: str = "quality",
    feature_count: int = 256,
    bandwidth: float = 1.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on all rows with ``statistics`` and a quality label from 0 (low) to 1 (high); other rows are skipped.

    ``bandwidth`` is the kernel width relative to the standard deviation of the statistics. Calibration uses
    leave-one-out scores, so it needs no holdout set. Duplicate rows each count. With a single class the model always
    predicts that class, and with no labelled rows it predicts 0.5.
    """
    train_df = labelled_df.select(
        "statistics", column(label_column).cast("double").alias("label")
    )
    train_df = stage(
        train_df.filter("label BETWEEN 0 AND 1 AND statistics IS NOT NULL")
    )
    stddevs = (
        train_df.agg(
            *(F.stddev_pop(F.col("statistics")[i]) for i in range(NUM_STATISTICS))
        )
        .fillna(0)
        .first()
    )
    length_scales = (
        bandwidth * math.sqrt(NUM_STATISTICS) * np.maximum(np.array(stddevs), 0.01)
    )
    features = FourierFeatures.draw(length_scales, feature_count, seed)
    num_weights = feature_count + 1

    def compute_normal_equations(
        statistics: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        design_matrix = features.of(statistics)
        return design_matrix.T @ np.column_stack([design_matrix, labels])

    equations = _sum_across_partitions(
        train_df, (num_weights, num_weights + 1), compute_normal_equations
    )
    # Avoid an LU solver: OpenBLAS's threaded implementation can hang in a process that has forked, as PySpark's has.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ equations[:, -1]

    def compute_score_histogram(
        statistics: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        design_matrix = features.of(statistics)
        leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
        loo_scores = (design_matrix @ weights - leverage * labels) / (1 - leverage)
        bins = np.rint(np.clip(loo_scores, 0, 1) * _NUM_SCORE_BINS).astype(np.int64)
        return np.stack(
            [
                np.bincount(bins, row_weights, _NUM_SCORE_BINS + 1)
                for row_weights in (labels, None)
            ]
        )

    label_sums, counts = _sum_across_partitions(
        train_df, (2, _NUM_SCORE_BINS + 1), compute_score_histogram
    )
    bins = np.flatnonzero(counts)
    if not len(bins):
        return QualityModel(features, weights, np.zeros(1), np.full(1, 0.5))
    return QualityModel(
        features,
        weights,
        bins / _NUM_SCORE_BINS,
        isotonic_regression(label_sums[bins], counts[bins]),
    )


def score_quality(df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the text is high quality, to the output of ``with_statistics``.

    Every row gets a score from 0 to 1, including null and empty texts, and identical texts get the same score. Other
    columns are preserved, but an existing ``score`` column is replaced. Empty input produces empty output.
    """
    return with_batch_computed_columns(
        df,
        F.col("statistics"),
        lambda batch: [model.probability(_to_matrix(batch))],
        "score double",
    )
