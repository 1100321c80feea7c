from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyboard.llm.mixing import mix_sources, weights_by_name, weights_round_robin
from tallyboard.session import BROADCAST_MAX_BYTES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    add_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_same_rows, frame, physical_plan, collect_tuples

SCHEMA = "doc_id bigint, text string, source string"
# Sources are sorted by code point, nulls last. The second source contains most of the words.
SOURCE_DOC_COUNTS = {"B": 6, "a": 150, "b": 30, "é": 2, "😀": 40, None: 25}
ROWS = [
    (doc_id, prose(doc_id, 10 + doc_id % 70), source)
    for doc_id, source in enumerate(
        source for source, count in SOURCE_DOC_COUNTS.items() for _ in range(count)
    )
]
BLOCK_WORDS = 32


def mix_with_defaults(docs_df, **options):
    return mix_sources(
        docs_df,
        weights_round_robin([3, 1, 2]),
        share=1.5,
        max_epochs=2,
        block_words=BLOCK_WORDS,
        **options
    )


def reference_capped_targets(sizes, weights, budget):
    capped = set()
    while True:
        scale = (budget - sum(2 * sizes[s] for s in capped)) / sum(
            weights[s] for s in sizes if s not in capped
        )
        over_cap = {
            s for s in sizes if s not in capped and scale * weights[s] > 2 * sizes[s]
        }
        if not over_cap:
            return {
                s: 2 * sizes[s] if s in capped else scale * weights[s] for s in sizes
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def mix(spark):
    return mix_with_defaults(frame(spark, ROWS, SCHEMA))


def test_sampled_word_counts_match_source_targets(mix):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in ROWS:
        sizes[source] += len(tokenize_words(text))
    targets = reference_capped_targets(
        sizes, dict(zip(SOURCE_DOC_COUNTS, [3, 1, 2] * 2)), 1.5 * sizes.total()
    )
    rows = mix.taken().orderBy("doc_id").collect()
    for row, (doc_id, text, source) in zip(rows, ROWS, strict=True):
        assert (row.doc_id, row.size, row.source_size) == (
            doc_id,
            len(tokenize_words(text)),
            sizes[source],
        )
        assert (
            row.target == pytest.approx(targets[source])
            and 0 <= row.taken <= 2 * row.size
        )
        assert abs(row.taken / row.size - row.target / row.source_size) <= 1
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_schedule_has_fixed_size_blocks_and_interleaves_sources_proportionally(mix):
    slots = defaultdict(list)
    word_offsets = defaultdict(list)
    for passage in mix.schedule().orderBy("slot", "place").collect():
        assert passage.place == sum(previous.words for previous in slots[passage.slot])
        slots[passage.slot].append(passage)
        word_offsets[passage.doc_id, passage.epoch] += range(
            passage.first_word, passage.first_word + passage.words
        )
    assert all(
        offsets == list(range(len(offsets))) for offsets in word_offsets.values()
    )
    assert all(
        len({passage.source for passage in block}) == 1 for block in slots.values()
    )
    assert sum(
        sum(passage.words for passage in block) != BLOCK_WORDS
        for block in slots.values()
    ) <= len(SOURCE_DOC_COUNTS)
    slot_sources = [block[0].source for block in slots.values()]
    for source, num_blocks in Counter(slot_sources).items():
        assert all(
            abs(slot_sources[:n].count(source) - n * num_blocks / len(slot_sources)) < 5
            for n in range(len(slot_sources))
        )


def test_schedule_is_independent_of_partitioning_and_varies_with_seed(
    spark, settings, mix
):
    expected = collect_tuples(mix.schedule())
    settings({"spark.sql.shuffle.partitions": "7"})
    docs_df = frame(spark, ROWS[::-1], SCHEMA).repartition(5)
    assert_same_rows(mix_with_defaults(docs_df).schedule(), expected)
    assert set(collect_tuples(mix_with_defaults(docs_df, seed=1).schedule())) != set(
        expected
    )


def test_full_documents_are_emitted_once_per_epoch(mix):
    epochs_by_doc = {
        row.doc_id: -(-row.taken // row.size) for row in mix.taken().collect()
    }
    assert_same_rows(
        mix.documents(), [row for row in ROWS for _ in range(epochs_by_doc[row[0]])]
    )


def test_documents_match_schedule_for_partial_epoch_without_broadcast(spark, settings):
    settings({BROADCAST_MAX_BYTES: "1"})
    mixture = mix_sources(
        frame(spark, ROWS, SCHEMA), weights_by_name({"B": 0}, default=1.0), share=0.4
    )
    scheduled_ids = {row.doc_id for row in mixture.schedule().collect()}
    assert 0 < len(scheduled_ids) < len(ROWS)
    assert_same_rows(
        mixture.documents(), [row for row in ROWS if row[0] in scheduled_ids]
    )


def test_physical_plan_has_no_python_udf_cross_join_or_text_shuffle(spark, tmp_path):
    frame(spark, ROWS, SCHEMA).write.parquet(str(tmp_path / "docs"))
    mixture = mix_with_defaults(spark.read.parquet(str(tmp_path / "docs")))
    docs_plan = physical_plan(mixture.documents())
    counts_plan = physical_plan(mixture.taken())
    assert not any(
        name in docs_plan + counts_plan
        for name in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    assert "Exchange hashpartitioning" not in docs_plan


def test_unlisted_sources_are_excluded_and_excess_budget_exhausts_weighted_sources(
    spark,
):
    mixture = mix_sources(
        frame(spark, ROWS, SCHEMA), weights_by_name({"b": 1, None: 5, "a": -1}), share=9
    )
    assert all(
        row.taken == row.size * (row.source in ("b", None))
        for row in mixture.taken().collect()
    )


def test_handles_edge_case_rows(spark):
    rows = [(doc_id, text, "s") for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (1, "a b c", None)
    ] * 3
    rows += [(None, "d e", None), (None, None, "wordless")]
    docs_df = add_conflicting_columns(
        frame(spark, rows, SCHEMA), "size", "document", "row", "target"
    )
    mixture = mix_sources(docs_df, F.lit(1), share=2, max_epochs=2)
    expected = [
        (doc_id, len(tokenize_words(text)), 2 * len(tokenize_words(text)))
        for doc_id, text, _ in rows
    ]
    assert_same_rows(
        collect_tuples(mixture.taken(), "doc_id", "size", "taken"), expected
    )
    assert mixture.documents().columns == docs_df.columns
    assert_same_rows(
        collect_tuples(mixture.documents(), *docs_df.columns[:3]),
        [row for row in rows if tokenize_words(row[1])] * 2,
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    mixture = mix_with_defaults(frame(spark, rows, SCHEMA))
    assert (
        collect_tuples(mixture.taken()) == [(1, 0, 0, 0.0, 0, None)] * len(rows)
        and mixture.documents().collect() == []
    )
