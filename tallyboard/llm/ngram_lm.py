"""Score texts with an n-gram language model trained on the same corpus and run as a weighted backoff automaton.

The model contains every training n-gram, so it grows with the corpus and is never materialised on a single node:

1. Texts are tokenised into *blocks* of bounded size.
2. Each block counts its n-grams, keyed by 64-bit hashes, and fetches their corpus-wide counts through ``counting``.
3. Each block builds the part of the automaton reachable by its texts, and traverses it to score them.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from xxhash import xxh64_intdigest

from tallyboard.llm.batches import (
    column,
    split_by_size,
    counts_to_offsets,
    expand_run_lengths,
    value_sizes,
)
from tallyboard.llm.counting import (
    REQUEST_SCHEMA,
    extract_response_counts,
    compute_corpus_counts,
    pack,
    build_count_requests,
    unpack,
)
from tallyboard.llm.skew import get_num_shuffle_partitions
from tallyboard.schemas import InputError
from tallyboard.sources.scratch import stage

_ROOT_STATE = 0
_LANE_TOKENS = 256
_BLOCK_SCHEMA = "size bigint, vocabulary binary, tokens binary, lengths array<int>, trained array<boolean>"
_SCORES_SCHEMA = (
    "trained boolean, n_tokens bigint, n_known bigint, base_score double, score double"
)


def _tokenise_block(texts: pa.Table) -> pa.RecordBatch:
    """Tokenise texts into one block.

    Each text is padded with spaces so that the empty string, which is never a real word, is its start and end token.
    """
    lowercased = pc.ascii_lower(texts["text"].fill_null("")).combine_chunks()
    empty = pa.scalar("", lowercased.type)
    space = pa.scalar(" ", lowercased.type)
    words = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(empty, lowercased, empty, space)
    )
    encoded = words.flatten().dictionary_encode()
    text_metadata = {"lengths": words.value_lengths()} | {
        name: texts[name].combine_chunks() for name in ("trained", "id")
    }
    return pa.record_batch(
        {
            "size": [len(encoded)],
            "vocabulary": [
                zstandard.compress(
                    b" ".join(encoded.dictionary.cast(pa.binary()).to_pylist())
                )
            ],
            "tokens": [pack(encoded.indices.to_numpy())],
        }
        | {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in text_metadata.items()
        }
    )


def _iter_token_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    def tokenise_batches(buffered: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.Table.from_batches(buffered)
        return (
            _tokenise_block(texts[row_slice])
            for row_slice in split_by_size(value_sizes(texts["text"]), block_bytes)
        )

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(buffered_batch.nbytes for buffered_batch in buffered) >= block_bytes:
            yield from tokenise_batches(buffered)
            buffered = []
    if buffered:
        yield from tokenise_batches(buffered)


class NgramCounts(NamedTuple):
    """A block's distinct n-grams of one order. ``context`` and ``suffix`` are indices into its (n-1)-grams."""

    context: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    key: np.ndarray
    count: np.ndarray


def _count_ngrams(block: dict, tokens: np.ndarray, order: int) -> Iterator[NgramCounts]:
    """Yield all of a block's n-grams by order, starting with unigrams. Only training texts contribute to the counts."""
    word_hashes = np.fromiter(
        map(xxh64_intdigest, zstandard.decompress(block["vocabulary"]).split(b" ")),
        np.uint64,
    )
    positions = expand_run_lengths(np.array(block["lengths"]))[1].astype(np.int32)
    train_mask = np.repeat(block["trained"], block["lengths"]) & (positions > 0)
    vocab_size = len(word_hashes)
    empty_context = np.zeros(vocab_size, np.int32)
    yield NgramCounts(
        empty_context,
        np.arange(vocab_size),
        empty_context,
        word_hashes,
        np.bincount(tokens[train_mask], minlength=vocab_size),
    )

    ngram_ending_at = tokens.astype(np.int32)
    keys = word_hashes
    for n in range(2, order + 1):
        has_context = positions >= n - 1
        prefix_ids = ngram_ending_at[:-1][has_context[1:]].astype(np.int64)
        pairs, ngram_ids = np.unique(
            prefix_ids * vocab_size + tokens[has_context], return_inverse=True
        )
        context, word = (part.astype(np.int32) for part in np.divmod(pairs, vocab_size))
        suffix = np.empty(len(pairs), np.int32)
        suffix[ngram_ids] = ngram_ending_at[has_context]
        ngram_ending_at[has_context] = ngram_ids
        keys = ((keys ^ keys >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9))[
            context
        ] + word_hashes[word]
        yield NgramCounts(
            context,
            word,
            suffix,
            keys,
            np.bincount(ngram_ids[train_mask[has_context]], minlength=len(pairs)),
        )


def _build_ngram_requests(
    batches: Iterable[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        for n, ngrams in enumerate(
            _count_ngrams(block, unpack(block["tokens"]), order), start=1
        ):
            yield build_count_requests(
                block["sender"], n, ngrams.key, ngrams.count, shards
            )


class BackoffAutomaton:
    """An automaton whose states are observed contexts and whose arcs are observed n-grams with log10 probabilities.

    A state's failure arc leads to its context without the first word and carries the backoff weight, the probability
    mass reserved for unseen words. The root (empty context) has an arc for every word, so backoff always terminates.
    """

    def __init__(
        self, ngrams_by_order: list[NgramCounts], prior: float, unigram_denominator: int
    ):
        counts = ngrams_by_order[0].count
        probability = (counts + 1) / unigram_denominator
        self.words = len(counts)
        self.memory = len(ngrams_by_order) - 1
        self.known = counts > 0
        self.unigram_weights = np.log10(probability)
        arcs = []
        failure_arcs = [(np.array([_ROOT_STATE]), np.zeros(1))]
        context_offset = _ROOT_STATE
        state_offset = _ROOT_STATE + 1
        for n, ngrams in enumerate(ngrams_by_order, start=1):
            if n > 1:
                probability = (ngrams.count + prior * probability[ngrams.suffix]) / (
                    counts[ngrams.context] + prior
                )
            counts = ngrams.count
            target = context_offset + ngrams.suffix
            if n <= self.memory:
                failure_arcs.append((target, np.log10(prior / (counts + prior))))
                target = np.where(
                    counts > 0, state_offset + np.arange(len(counts)), _ROOT_STATE
                )
            ngram_ids = np.flatnonzero((counts > 0) | (n == 1))
            labels = (
                context_offset + ngrams.context[ngram_ids].astype(np.int64)
            ) * self.words + ngrams.word[ngram_ids]
            arcs.append((labels, target[ngram_ids], np.log10(probability[ngram_ids])))
            context_offset = state_offset
            state_offset = state_offset + len(counts)
        self.labels, self.targets, self.weights = map(
            np.concatenate, zip(*arcs, strict=True)
        )
        self.failure_targets, self.failure_weights = map(
            np.concatenate, zip(*failure_arcs, strict=True)
        )

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word and return the next states and the words' log10 probabilities."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            labels = states[pending] * self.words + words[pending]
            arc = np.minimum(np.searchsorted(self.labels, labels), len(self.labels) - 1)
            found = self.labels[arc] == labels
            matched = pending[found]
            arc = arc[found]
            pending = pending[~found]
            weights[matched] += self.weights[arc]
            states[matched] = self.targets[arc]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def traverse(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, conditioned on its first token.

        Traversal runs left to right, vectorised across texts. Long texts are split into parallel lanes. Each lane
        first replays its preceding context tokens to recover the state in which the previous lane ends.
        """
        offsets = counts_to_offsets(lengths)
        text_idx, lane_idx = expand_run_lengths(-(-(lengths - 1) // _LANE_TOKENS))
        lane_start = offsets[text_idx] + 1 + lane_idx * _LANE_TOKENS
        text_start = offsets[text_idx]
        text_end = offsets[text_idx + 1]
        states = np.full(len(text_idx), _ROOT_STATE)
        lane_scores = np.zeros(len(text_idx))
        for step in range(-self.memory, _LANE_TOKENS):
            active = np.flatnonzero(
                (lane_start + step >= text_start) & (lane_start + step < text_end)
            )
            states[active], weights = self.step(
                states[active], tokens[lane_start[active] + step]
            )
            if step >= 0:
                lane_scores[active] += weights
        return np.bincount(text_idx, lane_scores, len(lengths))


def _score_block(
    blocks: pa.Table,
    responses: pa.Table,
    order: int,
    prior: float,
    unigram_denominator: int,
) -> pa.Table:
    block = blocks.drop_columns("id").to_pylist()[0]
    tokens = unpack(block["tokens"])
    lengths = np.array(block["lengths"])
    ngrams_by_order = [
        ngrams._replace(count=extract_response_counts(responses, n, ngrams.key))
        for n, ngrams in enumerate(_count_ngrams(block, tokens, order), start=1)
    ]
    automaton = BackoffAutomaton(ngrams_by_order, prior, unigram_denominator)
    starts = counts_to_offsets(lengths)[:-1]

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        token_values = word_values[tokens]
        token_values[starts] = 0
        return np.add.reduceat(token_values, starts)

    return pa.table(
        {
            "trained": block["trained"],
            "n_tokens": lengths - 1,
            "n_known": sum_per_text(automaton.known.astype(np.int64)),
            "base_score": sum_per_text(automaton.unigram_weights),
            "score": automaton.traverse(tokens, lengths),
            "id": pc.list_flatten(blocks["id"]),
        }
    )


def score_texts(
    docs: DataFrame,
    train_filter: Column,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    order: int = 2,
    prior: float = 200.0,
    block_bytes: int = 10 << 20,
) -> DataFrame:
    """Train an n-gram model on the rows where ``train_filter`` is true, and score every row with it.

    Texts are split on ASCII whitespace with A-Z lowercased, and one end token is appended. Unigrams use add-one
    smoothing: ``(c + 1) / (N + V + 1)``. Higher-order n-grams are smoothed with a Dirichlet prior
    (MacKay and Peto, 1995): ``P(w | h) = (c(h w) + prior * P(w | shorter h)) / (c(h) + prior)``. No n-grams are pruned.

    Returns each row's id, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (N),
    and the text's log10 probability under the unigram model (``base_score``) and the full model (``score``).

    A null or blank text consists of only the end token. Ids are passed through, so they may be null or duplicated,
    and duplicate rows are counted and scored separately. Without training rows, all scores are 0. Other columns are
    ignored, and empty input produces empty output. A task holds about ``block_bytes`` of text, or one longer text.
    """
    if order < 1 or prior <= 0:
        raise InputError("order must be at least 1, and prior above 0")
    texts = docs.select(
        column(id_column).alias("id"),
        column(text_column).alias("text"),
        F.coalesce(train_filter, F.lit(False)).alias("trained"),
    )
    id_type = texts.schema["id"].dataType
    blocks = texts.mapInArrow(
        partial(_iter_token_blocks, block_bytes=block_bytes),
        StructType.fromDDL(_BLOCK_SCHEMA).add("id", ArrayType(id_type)),
    )
    blocks = stage(blocks.withColumn("sender", F.monotonically_increasing_id()))

    num_tokens = blocks.agg(F.sum("size")).first()[0] or 0
    shards = max(
        get_num_shuffle_partitions(docs.sparkSession),
        math.ceil(8 * num_tokens / block_bytes),
    )

    def build_requests(num_shards: int) -> DataFrame:
        return blocks.drop("id").mapInArrow(
            partial(_build_ngram_requests, order=order, shards=num_shards),
            REQUEST_SCHEMA,
        )

    responses = compute_corpus_counts(build_requests, shards)
    num_train_tokens, vocab_size = (
        responses.filter("kind = 1")
        .agg(F.sum("occurrences"), F.sum("distinct_keys"))
        .fillna(0)
        .first()
    )

    scores = (
        blocks.groupBy("sender")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(
            lambda block, counts: _score_block(
                block, counts, order, prior, num_train_tokens + vocab_size + 1
            ),
            StructType.fromDDL(_SCORES_SCHEMA).add("id", id_type),
        )
    )
    train_tokens = F.lit(num_train_tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        F.col("id").alias(id_column),
        "trained",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
