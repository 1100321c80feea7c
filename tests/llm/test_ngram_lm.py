import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyboard.llm import counting
from tallyboard.llm.ngram_lm import score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
    tokenize_words,
)
from tests.support import collect_tuples

START, END = ("start",), ("end",)


def tokens_with_contexts(text, order):
    """Yield each token with its n-gram contexts, ordered from empty to longest."""
    tokens = [START, *tokenize_words(text), END]
    for i in range(1, len(tokens)):
        yield tokens[i], [
            tuple(tokens[i - size : i]) for size in range(min(order - 1, i) + 1)
        ]


def reference_scores(texts, train_texts, order, prior):
    ngram_counts = Counter()
    context_counts = Counter()
    for text in train_texts:
        for token, contexts in tokens_with_contexts(text, order):
            ngram_counts.update((context, token) for context in contexts)
            context_counts.update(contexts)
    smoothed_total = (
        context_counts[()] + sum(context == () for context, _ in ngram_counts) + 1
    )
    for text in texts:
        n_tokens = n_known = base_score = score = 0
        for token, contexts in tokens_with_contexts(text, order):
            probability = (ngram_counts[(), token] + 1) / smoothed_total
            n_tokens = n_tokens + 1
            n_known = n_known + (ngram_counts[(), token] > 0)
            base_score = base_score + math.log10(probability)
            for context in contexts[1:]:
                probability = (ngram_counts[context, token] + prior * probability) / (
                    context_counts[context] + prior
                )
            score += math.log10(probability)
        yield n_tokens, n_known, context_counts[()], base_score, score


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_implementation(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed % 25, 40 + 13 * seed) for seed in range(40)),
        "</s> <s> end",
    ]
    docs = add_conflicting_columns(
        documents(spark, texts), "id", "trained", "score", "block"
    )
    scored_df = score_texts(
        docs, F.col("doc_id") % 4 != 2, order=order, prior=3.0, block_bytes=8000
    )
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 4 != 2]
    rows = sorted(collect_tuples(scored_df))
    for doc_id, (row, expected) in enumerate(
        zip(rows, reference_scores(texts, train_texts, order, 3.0), strict=True)
    ):
        assert row[:2] == (doc_id, doc_id % 4 != 2) and row[2:] == pytest.approx(
            expected, rel=1e-9
        )


def test_scores_match_reference_with_two_level_aggregation(spark, monkeypatch):
    monkeypatch.setattr(counting, "MAX_FAN_OUT", 3)
    texts = [prose(seed) for seed in range(30)]
    rows = sorted(
        collect_tuples(
            score_texts(
                documents(spark, texts), F.col("doc_id") < 25, order=3, block_bytes=2000
            )
        )
    )
    for row, expected in zip(
        rows, reference_scores(texts, texts[:25], 3, 200.0), strict=True
    ):
        assert row[2:] == pytest.approx(expected, rel=1e-9)


def test_word_order_affects_score_but_not_base_score(spark):
    texts = ["the cat sat down", "down sat cat the", *["the cat sat down here"] * 50]
    original_row, reversed_row, *_ = (
        score_texts(documents(spark, texts), F.col("doc_id") > 1)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        original_row.base_score == pytest.approx(reversed_row.base_score)
        and original_row.score > reversed_row.score + 1
    )


def test_preserves_null_and_duplicate_ids(spark):
    docs = documents(spark, ["a b", "a b", "c"], [1, 1, None])
    actual = collect_tuples(
        score_texts(docs, F.col("doc_id") > 0),
        "doc_id",
        "trained",
        "n_known",
        "train_tokens",
    )
    assert Counter(actual) == {(1, True, 3, 6): 2, (None, False, 1, 6): 1}


def test_empty_training_set_and_empty_input(spark):
    assert collect_tuples(score_texts(documents(spark, ["a b"]), F.lit(False))) == [
        (0, False, 3, 0, 0, 0.0, 0.0)
    ]
    assert score_texts(documents(spark, []), F.lit(True)).collect() == []
