import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyboard.llm import simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    prose,
    add_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_same_rows, frame, collect_tuples


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = tokenize_words(text)
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def make_fingerprint_chains(seed, n_chains, chain_length):
    """Generate fingerprint chains by flipping one to six bits per step, and return the sorted distinct values."""
    rng, fingerprints = random.Random(seed), set()
    for _ in range(n_chains):
        value = rng.getrandbits(64)
        for _ in range(chain_length):
            fingerprints.add(to_signed_int64(value))
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
    return sorted(fingerprints)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    fingerprints = np.array(make_fingerprint_chains(radius, 8, 16))
    probes = np.repeat(fingerprints, 2)
    blocks = np.tile([0, 1], 128)
    lane_masks = np.full(256, 2**64 - 1, np.uint64)
    probe_indices, match_indices = simhash.find_hamming_matches(
        simhash.to_bit_planes(fingerprints), probes, blocks, lane_masks, radius
    )
    expected = {
        (a, b)
        for a in range(128)
        for b in range(128)
        if distance(int(fingerprints[a]), int(fingerprints[b])) <= radius
    }
    assert set(zip(probe_indices // 2, match_indices)) == expected


@pytest.mark.parametrize("count", [10, 10**8, 10**10, 10**13])
def test_fingerprints_within_radius_share_bucket_at_every_corpus_size(count):
    masks = simhash.build_bucket_masks(count, 4, 1024)
    rng = random.Random(count)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


@pytest.mark.parametrize("part_rows", [1024, 8])
def test_connected_components_match_brute_force(spark, part_rows):
    fingerprints = sorted(
        {
            *make_fingerprint_chains(3, 20, 15),
            *random.Random(4).sample(range(2**20), 150),
        }
    )
    pairs = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    roots = reference_components(len(fingerprints), pairs)
    components_df = simhash.fingerprint_components(
        frame(spark, zip(fingerprints), "node bigint"), 4, part_rows
    )
    assert_same_rows(
        components_df,
        [
            (fingerprints[i], fingerprints[roots[i]])
            for i in {i for pair in pairs for i in pair}
        ],
    )


def test_groups_exact_duplicates_near_duplicates_and_edge_case_rows(spark):
    long_text = prose(1, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper().replace(" ", "\t "),
        long_text + " more",
        prose(2),
        prose(2),
        prose(3),
        prose(4),
    ]
    ids = [*range(20, 20 + len(EDGE_CASE_TEXTS)), 7, None, 5, 9, 9, 9, None]
    fingerprints = [reference_fingerprint(text) for text in texts]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    roots = reference_components(len(texts), pairs)
    component_ids = [
        min(
            (i for i, r in zip(ids, roots) if r == root and i is not None), default=None
        )
        for root in roots
    ]
    docs = add_conflicting_columns(
        documents(spark, texts, ids), "id", "node", "fingerprint", "component_id"
    )
    assert_same_rows(
        simhash.simhash_groups(docs), zip(ids, fingerprints, component_ids)
    )
    assert fingerprints[:3] == [0, 0, 0] and component_ids[-7:] == [
        5,
        5,
        5,
        9,
        9,
        9,
        None,
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, prose(1)),
        (2, prose(1)),
        (2, prose(1)),
        (None, prose(1)),
        (2, prose(2)),
        (None, prose(3)),
    ]
    rows += [(None, prose(3)), (8, None), (7, "")]
    ids, texts = zip(*rows)
    docs = add_conflicting_columns(documents(spark, texts, ids), "id", "others", "copy")
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "text"),
        [(2, prose(1)), (2, prose(2)), (None, prose(3)), (7, "")],
    )


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
