"""Distributed lookup of corpus-wide key counts, without collecting all keys in one place.

A *sender* is a bounded chunk of the corpus. It sorts its distinct 64-bit keys and sends one compressed request to each
*shard*, which owns a key range. The shard sums the counts and responds with only the totals, in request order. Keys
are pre-aggregated per sender, so there are no hot keys. Each ``kind`` of key is counted separately.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.sources.scratch import stage

REQUEST_SCHEMA = "sender bigint, kind int, shard bigint, key_gaps binary, counts binary"
RESPONSE_SCHEMA = "sender bigint, kind int, shard bigint, counts binary, occurrences bigint, distinct_keys bigint"

# With more shards than this, a sender's requests would be too small to justify the per-row overhead.
MAX_FAN_OUT = 4096


def pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers, so that the leading zero bytes of small values compress away."""
    return zstandard.compress(
        values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack`` into signed 64-bit integers."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(byte_planes.T).view(np.int64).ravel()


def build_count_requests(
    sender: int, kind: int, keys: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Build per-shard requests from a sender's distinct unsigned keys and local counts. Requires at least one key."""
    sort_order = np.argsort(keys)
    keys, counts = keys[sort_order], counts[sort_order]
    shard_ids = (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    boundaries = np.flatnonzero(shard_ids[1:] != shard_ids[:-1]) + 1
    return pa.record_batch(
        {
            "sender": np.full(len(boundaries) + 1, sender),
            "kind": np.full(len(boundaries) + 1, kind, np.int32),
            "shard": shard_ids[np.append(0, boundaries)].astype(np.int64),
            "key_gaps": [
                pack(np.diff(chunk, prepend=np.uint64(0)))
                for chunk in np.split(keys, boundaries)
            ],
            "counts": [pack(chunk) for chunk in np.split(counts, boundaries)],
        }
    )


def extract_response_counts(
    answers: pa.Table, kind: int, keys: np.ndarray
) -> np.ndarray:
    """Read from one sender's responses the corpus-wide count of each key it passed to ``build_count_requests``."""
    payloads = (
        answers.filter(pc.field("kind") == kind).sort_by("shard")["counts"].to_pylist()
    )
    counts = np.empty(len(keys), np.int64)
    counts[np.argsort(keys)] = np.concatenate([unpack(payload) for payload in payloads])
    return counts


class _MergedRequests:
    """Requests for one kind and shard, with their counts summed by key."""

    def __init__(self, requests: pa.Table):
        request_keys = [
            np.cumsum(unpack(deltas).view(np.uint64))
            for deltas in requests["key_gaps"].to_pylist()
        ]
        self.requests = requests
        self.kind = requests["kind"][0].as_py()
        self.cuts = np.cumsum([len(keys) for keys in request_keys])[:-1]
        self.keys, self.places = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )
        self.counts = np.zeros(len(self.keys), np.int64)
        np.add.at(
            self.counts,
            self.places,
            np.concatenate([unpack(blob) for blob in requests["counts"].to_pylist()]),
        )

    def answers(
        self, totals: np.ndarray, occurrences: int, distinct_keys: int
    ) -> pa.Table:
        is_first_row = np.arange(len(self.requests)) == 0
        return pa.table(
            {name: self.requests[name] for name in ("sender", "kind", "shard")}
            | {
                "counts": [
                    pack(chunk) for chunk in np.split(totals[self.places], self.cuts)
                ],
                "occurrences": is_first_row * occurrences,
                "distinct_keys": is_first_row * distinct_keys,
            }
        )


def _build_shard_responses(requests: pa.Table) -> pa.Table:
    merged = _MergedRequests(requests)
    return merged.answers(
        merged.counts, merged.counts.sum(), np.count_nonzero(merged.counts)
    )


def _forward_requests(requests: pa.Table, shards: int) -> pa.Table:
    merged = _MergedRequests(requests)
    return pa.table(
        build_count_requests(
            requests["team"][0].as_py(), merged.kind, merged.keys, merged.counts, shards
        )
    )


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    merged = _MergedRequests(requests)
    stats = (
        answers[name].to_numpy().sum() for name in ("occurrences", "distinct_keys")
    )
    return merged.answers(
        extract_response_counts(answers, merged.kind, merged.keys), *stats
    )


def _exchange_counts(requests: DataFrame, shards: int, num_groups: int) -> DataFrame:
    if num_groups == 1:
        return requests.groupBy("kind", "shard").applyInArrow(
            _build_shard_responses, RESPONSE_SCHEMA
        )
    fan_out = min(num_groups, MAX_FAN_OUT)
    grouped = stage(
        requests.withColumn("team", F.pmod(F.xxhash64("sender"), num_groups))
    ).groupBy("kind", "shard", "team")
    forwarded = grouped.applyInArrow(
        lambda group: _forward_requests(group, shards * fan_out), REQUEST_SCHEMA
    )
    responses = stage(
        _exchange_counts(forwarded, shards * fan_out, math.ceil(num_groups / fan_out))
    )
    grouped_responses = responses.withColumn(
        "coarse", F.expr(f"shard DIV {fan_out}")
    ).groupBy("kind", "coarse", "sender")
    return grouped.cogroup(grouped_responses).applyInArrow(
        _relay_responses, RESPONSE_SCHEMA
    )


def compute_corpus_counts(
    build_requests: Callable[[int], DataFrame], shards: int
) -> DataFrame:
    """Return staged responses to all requests. Per kind, ``occurrences`` and ``distinct_keys`` sum to corpus totals.

    ``build_requests`` builds the senders' requests for a given shard count, and ``shards`` is the count needed for
    each shard to fit in one task. Above ``MAX_FAN_OUT``, groups of senders (the ``team`` column) merge their requests
    for a coarse key range and query the finer shards as one sender. This keeps request sizes stable as the corpus grows.
    """
    direct_shards = min(shards, MAX_FAN_OUT)
    return stage(
        _exchange_counts(
            build_requests(direct_shards),
            direct_shards,
            math.ceil(shards / direct_shards),
        )
    )
