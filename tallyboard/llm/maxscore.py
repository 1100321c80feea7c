"""Exact top-k inner-product search with MaxScore (Turtle and Flood, 1995), for signed integer weights."""

import math
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyboard.llm.batches import column, expand_run_lengths, value_sizes
from tallyboard.schemas import InputError
from tallyboard.sources.scratch import stage

_SEED_TERMS = 8
_SEEDS_PER_RESULT = 16
_SMALLEST, _LARGEST = -(2**63), 2**63 - 1
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(("query_row", "query_id", "id", "score"), pa.int64())
    | {"excess": pa.binary()}
)


def quantize(vector: Column, scale: int) -> Column:
    """Map each element to ``floor(scale * x)``, clamped to the bigint range. Null or non-finite values become null."""

    def quantize_element(x: Column) -> Column:
        clamped = F.when(x > 0, _LARGEST).otherwise(_SMALLEST)
        return F.when(F.abs(x * scale) < 2.0**63, F.floor(x * scale)).when(
            F.abs(x) < math.inf, clamped
        )

    return F.transform(vector.cast("array<double>"), quantize_element)


class InvertedIndexShard:
    """An inverted index over one shard, mapping each dimension (*term*) to its non-zero rows, in row order.

    A *common* term occurs in so many rows that a sparse posting list would use more memory than a dense array. Its
    postings are stored as a row of ``table``, which allows direct lookup without a search.
    """

    def __init__(self, ids: np.ndarray, vectors: pa.ListArray):
        rows, terms = expand_run_lengths(value_sizes(vectors))
        weights = vectors.flatten().to_numpy()
        is_nonzero = weights != 0
        rows = rows[is_nonzero]
        terms = terms[is_nonzero]
        weights = weights[is_nonzero]
        self.ids = ids
        self.term_count = int(terms.max(initial=-1)) + 1
        self.highest, self.lowest = np.zeros((2, self.term_count), np.int64)
        np.maximum.at(self.highest, terms, weights)
        np.minimum.at(self.lowest, terms, weights)
        self.magnitudes = np.maximum(self.highest, -self.lowest.astype(np.float64))
        # A sparse posting stores three values: its row, key and weight.
        self.is_common = 3 * np.bincount(terms) > len(ids)
        is_dense = self.is_common[terms]

        sparse_indices = np.flatnonzero(~is_dense)
        sparse_indices = sparse_indices[
            np.argsort(terms[sparse_indices], kind="stable")
        ]
        self.rows = rows[sparse_indices]
        self.starts = np.searchsorted(
            terms[sparse_indices], np.arange(self.term_count + 1)
        ).tolist()
        # Append a sentinel posting so that binary search results are always in bounds.
        self.keys = np.append(
            terms[sparse_indices] * len(ids) + self.rows, np.iinfo(np.int64).max
        )
        self.weights = np.append(weights[sparse_indices], 0)

        self.lines = np.cumsum(self.is_common) - 1
        self.table = np.zeros(
            (self.is_common.sum(), len(ids)),
            _select_int_dtype(self.magnitudes.max(initial=0)),
        )
        rows = rows[is_dense]
        terms = terms[is_dense]
        weights = weights[is_dense]
        self.table[self.lines[terms], rows] = weights

    def traverse(
        self, scores: np.ndarray, query: np.ndarray, terms: np.ndarray
    ) -> None:
        """Accumulate all postings of the given terms into ``scores`` in place."""
        common, rare = self._common_and_rare(terms)
        if len(common):
            scores += _weighted_sum(query[common], self.table[self.lines[common]])
        for term in rare.tolist():
            postings = slice(self.starts[term], self.starts[term + 1])
            np.add.at(
                scores,
                self.rows[postings],
                self.weights[postings].astype(query.dtype) * query[term],
            )

    def probe(
        self, query: np.ndarray, terms: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the score contributions of ``terms`` for ``rows``, without scanning full posting lists."""
        common, rare = self._common_and_rare(terms)
        partial_scores = np.zeros(len(rows), query.dtype)
        if len(common):
            partial_scores += _weighted_sum(
                query[common],
                self.table.take(self.lines[common, None] * len(self.ids) + rows),
            )
        if len(rare):
            keys = rare[:, None] * len(self.ids) + rows
            indices = np.searchsorted(self.keys, keys)
            partial_scores += _weighted_sum(
                query[rare],
                np.where(self.keys[indices] == keys, self.weights[indices], 0),
            )
        return partial_scores

    def _common_and_rare(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_common = self.is_common[terms]
        return terms[is_common], terms[~is_common]

    def search(
        self, query: np.ndarray, k: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows among ``candidates``."""
        query = query[: self.term_count]
        max_abs_score = np.abs(query.astype(np.float64)) @ self.magnitudes[: len(query)]
        # Scores use the query's dtype. Fall back to arbitrary-precision Python integers if a sum could overflow.
        query = query.astype(
            _select_int_dtype(max_abs_score) if max_abs_score < 2.0**62 else object
        )
        terms = np.flatnonzero(query)
        upper_bounds = np.maximum(
            query[terms] * self.highest[terms], query[terms] * self.lowest[terms]
        )
        terms = terms[np.argsort(upper_bounds)]
        cumulative_bounds = [0, *accumulate(sorted(upper_bounds.tolist()))]

        # Fully score the top rows on the highest-bound terms. Their k-th best score is the pruning threshold.
        scores = np.zeros(len(self.ids), query.dtype)
        num_unscored = max(0, len(terms) - _SEED_TERMS)
        self.traverse(scores, query, terms[num_unscored:])
        seed_count = min(k * _SEEDS_PER_RESULT, len(candidates))
        seeds = candidates[
            np.argpartition(-scores[candidates], seed_count - 1)[:seed_count]
        ]
        seed_scores = scores[seeds] + self.probe(query, terms[:num_unscored], seeds)
        threshold = int(np.sort(seed_scores)[-min(k, seed_count)])

        # The lowest-bound terms, whose upper bounds sum to less than half the threshold, are non-essential.
        # With a cutoff near the full threshold, most rows would stay competitive and have to be probed.
        num_nonessential = min(
            num_unscored, max(0, bisect_left(cumulative_bounds, threshold // 2) - 1)
        )
        self.traverse(scores, query, terms[num_nonessential:num_unscored])
        rows, scores = candidates, scores[candidates]
        while True:
            competitive = np.flatnonzero(
                scores >= threshold - cumulative_bounds[num_nonessential]
            )
            rows = rows[competitive]
            scores = scores[competitive]
            if not num_nonessential:
                break
            # Probe more terms per iteration as the candidate set shrinks.
            num_remaining = max(0, num_nonessential - len(self.ids) // len(rows))
            scores += self.probe(query, terms[num_remaining:num_nonessential], rows)
            num_nonessential = num_remaining
        top_indices = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[top_indices]], scores[top_indices]


def _select_int_dtype(magnitude: float) -> type:
    return np.int32 if magnitude < 2**31 else np.int64


def _weighted_sum(weights: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    # For integers this is several times faster than ``weights @ matrix``.
    return np.einsum("t,tr->r", weights, matrix)


def _split_score_overflow(score: int) -> tuple[int, bytes]:
    """Split a score into a clamped bigint and its overflow as order-preserving bytes. No score reaches 2**159."""
    clamped = min(max(score, _SMALLEST), _LARGEST)
    return clamped, (score - clamped + 2**159).to_bytes(20, "big")


def _search_shard(
    queries: pa.Table, corpus: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    shard = InvertedIndexShard(
        corpus["id"].to_numpy(), corpus["vector"].combine_chunks()
    )
    hits = []
    for row, query_id, vector in zip(
        queries["query_row"].to_numpy(), queries["id"].to_numpy(), queries["vector"]
    ):
        candidates = (
            np.flatnonzero(shard.ids != query_id)
            if skip_own_id
            else np.arange(len(shard.ids))
        )
        if len(candidates):
            ids, scores = shard.search(vector.values.to_numpy(), k, candidates)
            hits += [
                (row, query_id, hit_id, *_split_score_overflow(score))
                for hit_id, score in zip(ids, scores.tolist(), strict=True)
            ]
    return (
        pa.table(list(zip(*hits, strict=True)), schema=_HITS_SCHEMA)
        if hits
        else _HITS_SCHEMA.empty_table()
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).cast("array<bigint>").alias("vector"),
    )
    return df.where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "weights",
    skip_own_id: bool = True,
    shard_rows: int = 8192,
    block_queries: int = 2048,
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product: ``query_id``, 1-based ``rank``, the row's id and ``score``.

    Both tables have an integer id and an array of integer weights; shorter arrays are treated as zero-padded.
    Ties are broken by the smaller id, and a query returns all rows if there are fewer than ``k``. Rows with a null
    id, vector or weight are dropped. Ranks are exact for weights of any size; a score that overflows 64 bits is
    clamped to the bigint range. Duplicate rows count as separate queries or candidates. Other columns are ignored,
    and the result is empty if either input is empty.

    Each task searches one shard of about ``shard_rows`` rows for one block of about ``block_queries`` queries, so
    nothing is broadcast. Per-shard results are limited to the top ``k`` before they are shuffled and merged.
    """
    if k < 1:
        raise InputError("k must be at least 1")
    query_df = _select_valid_vectors(queries, id_column, vector_column)
    query_df = stage(query_df.withColumn("query_row", F.monotonically_increasing_id()))
    num_blocks = max(1, math.ceil(query_df.count() / block_queries))
    num_shards = max(1, math.ceil(corpus.count() / shard_rows))
    # Keep at most k duplicates of a row: the rest cannot be hits and would skew their shard.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("id", "vector").orderBy("id")
    )
    candidate_df = (
        _select_valid_vectors(corpus, id_column, vector_column)
        .withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= k)
    )

    query_df = query_df.selectExpr(
        "*",
        f"int(pmod(xxhash64(query_row), {num_blocks})) AS block",
        f"explode(sequence(0, {num_shards - 1})) AS shard",
    )
    candidate_df = candidate_df.drop("copy").selectExpr(
        "*",
        f"int(pmod(xxhash64(id, vector), {num_shards})) AS shard",
        f"explode(sequence(0, {num_blocks - 1})) AS block",
    )
    cogrouped = query_df.groupBy("shard", "block").cogroup(
        candidate_df.groupBy("shard", "block")
    )
    hits = cogrouped.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, skip_own_id),
        from_arrow_schema(_HITS_SCHEMA),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_row").orderBy(F.desc("score"), F.desc("excess"), "id")
    )
    return hits.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    ).where(F.col("rank") <= k)
