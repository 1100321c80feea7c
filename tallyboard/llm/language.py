"""Language identification with a linear softmax classifier over mean hashed subword embeddings (Joulin et al., 2017)."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyboard.llm.batches import column, with_batch_computed_columns
from tallyboard.llm.counting import pack, unpack
from tallyboard.operators.joins import join_per_group
from tallyboard.sources.scratch import stage

UNDETERMINED = "und"

_BUCKET_BITS = 17
_MAX_SUBWORD_LENGTH = 4
_CHARS_PER_BATCH = 1 << 15
_OTHER, _MARK, _LETTER = range(3)
_EXCERPT_WORD_COUNTS = (1, 2, 6, 24)
_CALIBRATION_SHARE = 5
_MIN_CALIBRATION_TEXTS = 10
_BAGS_SCHEMA = "bags array<struct<bucket_gaps: binary, counts: binary>>"


@cache
def _build_char_class_table() -> np.ndarray:
    class_by_category = {"L": _LETTER, "M": _MARK}
    code_points = range(sys.maxunicode + 1)
    return np.array(
        [
            class_by_category.get(unicodedata.category(chr(cp))[0], _OTHER)
            for cp in code_points
        ],
        np.uint8,
    )


def hash_subwords(text: bytes, char_classes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all character 1- to 4-grams in a text's words, in batches.

    A word is a lowercased run of letters and marks, with a boundary character at each end. A text without letters
    yields nothing.
    """
    code_points = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), np.uint32
    )
    text_classes = char_classes.take(code_points)
    if text_classes.max() != _LETTER:
        return
    in_word = text_classes != _OTHER
    code_points = np.where(in_word, code_points, np.uint32(ord(" ")))
    multiplier = np.uint32(0x9E3779B1)
    for start in range(0, len(code_points), _CHARS_PER_BATCH):
        window = slice(start, start + _CHARS_PER_BATCH + _MAX_SUBWORD_LENGTH - 1)
        batch = code_points[window]
        word_mask = in_word[window]
        hashes = batch * multiplier
        is_valid = word_mask
        ngram_hashes = []
        for n in range(1, _MAX_SUBWORD_LENGTH + 1):
            ngram_hashes.append(hashes[:_CHARS_PER_BATCH][is_valid[:_CHARS_PER_BATCH]])
            hashes = (hashes[:-1] + batch[n:]) * multiplier
            is_valid = (
                word_mask[:-1] | word_mask[1:]
                if n == 1
                else is_valid[:-1] & word_mask[n - 1 : -1]
            )
        yield np.concatenate(ngram_hashes) >> np.uint32(32 - _BUCKET_BITS)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Calibration(NamedTuple):
    """Length-dependent logit scaling: ``sharpness`` for long texts, and half of that at ``half_size`` subwords."""

    sharpness: float = 1.0
    half_size: float = 0.0

    def probabilities(
        self, logits: np.ndarray, num_subwords: np.ndarray | int
    ) -> np.ndarray:
        """Return calibrated probabilities for texts with the given subword counts."""
        return _softmax(
            logits.astype(np.float64)
            * self.sharpness
            * num_subwords
            / (num_subwords + self.half_size)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Its size (about 10 MB) is fixed by the bucket count and embedding dimension."""

    languages: list[str]
    kinds: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    familiar: np.ndarray  # mask of the buckets seen in training
    min_familiar: float  # a text with a lower fraction of seen subwords is treated as an unknown language
    calibration: Calibration | None

    def identify(self, text: bytes, min_confidence: float) -> tuple[str, float, bool]:
        """Return the most likely language of a UTF-8 text, its probability, and whether to reject the prediction."""
        embedding_sum = np.zeros(len(self.output))
        num_subwords = 0
        num_seen = 0
        for buckets in hash_subwords(text, self.kinds):
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            num_subwords += len(buckets)
            num_seen += np.count_nonzero(self.familiar.take(buckets))
        if not num_subwords or not self.languages:
            return UNDETERMINED, 0.0, not num_subwords
        probabilities = (self.calibration or Calibration()).probabilities(
            embedding_sum / num_subwords @ self.output, num_subwords
        )
        best = probabilities.argmax()
        is_uncertain = (
            probabilities[best] < min_confidence
            or num_seen < self.min_familiar * num_subwords
        )
        return (
            self.languages[best],
            float(probabilities[best]),
            bool(is_uncertain and self.calibration),
        )


class _Example(NamedTuple):
    buckets: np.ndarray
    shares: np.ndarray
    size: int
    label: int


def _build_subword_bags(
    text: bytes, char_classes: np.ndarray
) -> list[dict[str, bytes]]:
    """Count subwords in the full text and in a few random excerpts, which serve as short-text training examples."""
    rng = np.random.default_rng(xxh64_intdigest(text))
    words = text.split()
    starts = {
        size: rng.integers(len(words) - size + 1)
        for size in _EXCERPT_WORD_COUNTS
        if size < len(words)
    }
    bags = []
    counts = np.zeros(2**_BUCKET_BITS, np.uint32)
    for segment in [
        text,
        *(b" ".join(words[start : start + size]) for size, start in starts.items()),
    ]:
        for batch in hash_subwords(segment, char_classes):
            np.add.at(counts, batch, np.uint32(1))
        if len(buckets := np.flatnonzero(counts > 0)):
            bags.append(
                {
                    "bucket_gaps": pack(np.diff(buckets, prepend=0)),
                    "counts": pack(counts[buckets]),
                }
            )
            counts[buckets] = 0
    return bags


def _bag_to_example(bag: dict[str, bytes], label: int) -> _Example:
    buckets = np.cumsum(unpack(bag["bucket_gaps"]), dtype=np.int32)
    counts = unpack(bag["counts"])
    return _Example(
        buckets, (counts / counts.sum()).astype(np.float32), counts.sum(), label
    )


def _sample_training_data(
    labelled: DataFrame, max_texts: int, char_classes: np.ndarray
) -> pa.Table:
    """Return subword counts for at most ``max_texts`` distinct texts, shuffled and roughly balanced by language."""
    label_counts = stage(
        labelled.groupBy("label").agg(F.approx_count_distinct("text").alias("texts"))
    )
    texts_per_language = max_texts / max(1, label_counts.count())
    sampled = (
        join_per_group(labelled, label_counts, ["label"], spread_by="text")
        .selectExpr(
            "label", "text", "(xxhash64(text) / power(2, 64) + 0.5) * texts AS turn"
        )
        .filter(F.col("turn") <= texts_per_language)
        .distinct()
    )
    features = with_batch_computed_columns(
        sampled,
        F.col("text"),
        lambda texts: [
            [_build_subword_bags(t, char_classes) for t in texts.to_pylist()]
        ],
        _BAGS_SCHEMA,
    )
    return (
        features.filter("size(bags) > 0")
        .drop("text")
        .orderBy("turn", "label")
        .limit(max_texts)
        .toArrow()
    )


def _train_sgd(
    examples: list[_Example],
    num_classes: int,
    dimensions: int,
    epochs: int,
    initial_lr: float,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the log loss with SGD. Embeddings are initialised to 0, so unseen subwords favour no language."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**_BUCKET_BITS, dimensions), np.float32)
    output = rng.normal(
        scale=dimensions**-0.5, size=(dimensions, num_classes)
    ).astype(np.float32)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for index, lr in zip(
        order.tolist(),
        np.linspace(initial_lr, 0, len(order), endpoint=False).tolist(),
        strict=True,
    ):
        buckets, frequencies, _, label = examples[index]
        rows = embeddings.take(buckets, axis=0)
        mean = frequencies @ rows
        error = _softmax(mean @ output)
        error[label] -= 1
        # Divide by the squared norm so that the mean embedding moves equally far for long and short texts.
        embeddings[buckets] = rows - np.outer(
            frequencies * (lr / (frequencies @ frequencies)), output @ error
        )
        output -= np.outer(mean * (lr / (dimensions + mean @ mean)), error)
    return embeddings, output


def _calibrate(
    examples: list[_Example], embeddings: np.ndarray, output: np.ndarray
) -> Calibration:
    """Fit temperature scaling. Label smoothing prevents overconfidence when every example is classified correctly."""
    logits = (
        np.stack([example.shares @ embeddings[example.buckets] for example in examples])
        @ output
    )
    num_subwords = np.array([[example.size] for example in examples])
    num_classes = output.shape[1]
    smoothing = 1 / (len(examples) + 2)
    targets = (
        np.eye(num_classes)[[example.label for example in examples]] * (1 - smoothing)
        + smoothing / num_classes
    )

    def log_loss(calibration: Calibration) -> float:
        return -(
            targets * np.log(calibration.probabilities(logits, num_subwords) + 1e-300)
        ).sum()

    return min(
        map(Calibration._make, product(np.geomspace(0.1, 30, 40), (0, 4, 16, 64, 256))),
        key=log_loss,
    )


def fit_language_model(
    labelled: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    max_texts: int = 4000,
    dimensions: int = 16,
    epochs: int = 5,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on a sample of at most ``max_texts`` full texts, balanced by language.

    Rows with no label or no letters are skipped, and texts are deduplicated. The sample depends only on texts and
    labels, so the model is independent of row order. Every fifth text per language is held out to calibrate the
    probabilities and the rejection threshold; with fewer than ten held-out texts the model stays uncalibrated.
    """
    char_classes = _build_char_class_table()
    df = labelled.select(
        column(label_column).cast("string").alias("label"),
        column(text_column).cast("binary").alias("text"),
    )
    sample = _sample_training_data(df.dropna(), max_texts, char_classes)
    languages = sorted(set(sample["label"].to_pylist()))

    training = []
    held_out = []
    label_counts = [0] * len(languages)
    for label, bags in zip(
        map(languages.index, sample["label"].to_pylist()), sample["bags"], strict=True
    ):
        examples = [_bag_to_example(bag, label) for bag in bags.as_py()]
        label_counts[label] += 1
        if label_counts[label] % _CALIBRATION_SHARE:
            training.extend(examples)
        else:
            held_out.append(examples)

    embeddings, output = _train_sgd(
        training, len(languages), dimensions, epochs, learning_rate, seed
    )
    seen_buckets = np.zeros(len(embeddings), bool)
    for example in training:
        seen_buckets[example.buckets] = True
    if len(held_out) < _MIN_CALIBRATION_TEXTS:
        return LanguageModel(
            languages, char_classes, embeddings, output, seen_buckets, 0.0, None
        )
    p5_coverage = np.quantile(
        [
            full_text.shares @ seen_buckets[full_text.buckets]
            for full_text, *_ in held_out
        ],
        0.05,
    )
    calibration = _calibrate(
        [example for examples in held_out for example in examples], embeddings, output
    )
    return LanguageModel(
        languages,
        char_classes,
        embeddings,
        output,
        seen_buckets,
        p5_coverage / 2,
        calibration,
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    min_confidence: float = 0.6,
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``rejected``, computed only from each row's full text.

    A text is rejected, but still assigned its most likely language, if ``score`` is below ``min_confidence`` or its
    fraction of seen subwords is below half the held-out 5th percentile (e.g. an unknown script). A null text or one
    without letters is labelled ``und`` with score 0 and rejected. An uncalibrated model rejects nothing else, and a
    model with no languages labels everything ``und``. Ties are broken by language name. Rows are processed
    independently, so duplicates are preserved and empty input produces empty output. Existing columns are kept,
    except that those with an output column's name are overwritten.
    """

    def predict_batch(texts: pa.Array) -> list[tuple]:
        return list(
            zip(
                *(
                    model.identify(text or b"", min_confidence)
                    for text in texts.to_pylist()
                ),
                strict=True,
            )
        )

    texts = column(text_column).cast("binary")
    return with_batch_computed_columns(
        docs, texts, predict_batch, "lang_pred string, score double, rejected boolean"
    )
