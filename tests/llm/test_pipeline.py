from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyboard.llm.queries import load_default_piece_model
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    prose,
    add_conflicting_columns,
)
from tests.support import frame

# Fake credential, used only for testing.
SECRET = "0123456789abcdef0123456789abcdef"


def document(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def test_pipeline_applies_every_stage(spark, tmp_path):
    languages = list(SYLLABLES) * 30
    clean_rows = [
        document(doc_id, prose(doc_id, 300, lang), lang, "ab"[doc_id % 2])
        for doc_id, lang in enumerate(languages)
    ]
    long_text = prose(500, 4000)
    injected_rows = [
        document(100, "12 34"),
        document(101, "Это совсем другой язык", None),
        document(102, clean_rows[0][1]),
        document(103, long_text),
        document(104, long_text + " thering"),
        document(105, f'{prose(501)} token = "{SECRET}" {prose(502)}', None),
    ]
    frame(spark, clean_rows + injected_rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    copy_counts = Counter(row.doc_id for row in rows)
    assert (
        not copy_counts.keys() & {100, 101, 102, 104} and max(copy_counts.values()) == 2
    )
    # Source weights are 3, 1 and 2, so every row of the first source and the small third source is sampled twice.
    assert all(copy_counts[doc_id] == 2 for doc_id in [*range(0, 90, 2), 103, 105])
    assert 30 < sum(copy_counts[doc_id] for doc_id in range(1, 90, 2)) < 45
    processor = SentencePieceProcessor(
        model_proto=load_default_piece_model(spark).content
    )
    expected_texts = {
        doc_id: text.replace(SECRET, "[REDACTED]")
        for doc_id, text, *_ in clean_rows + injected_rows
    }
    assert all(
        processor.decode(row.token_ids) == expected_texts[row.doc_id]
        and row.lang in SYLLABLES
        for row in rows
    )


@pytest.mark.parametrize(
    ("name", "apply_stage"),
    corpus_pipeline.STAGES,
    ids=list(dict(corpus_pipeline.STAGES)),
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, apply_stage):
    rows = [document(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        document(1, prose(1))
    ] * 2
    rows += [(None, prose(2), None, None, None), (None,) * 5]
    docs = add_conflicting_columns(
        frame(spark, rows, DOCUMENT_SCHEMA),
        "score",
        "rejected",
        "secrets",
        "size",
        "token_ids",
    )
    result = apply_stage(spark, docs, "")
    if name != "sentencepiece":
        assert result.dtypes == docs.dtypes[:5]
    expected_counts = {
        "language_id": [9],
        "simhash_near_dedup": [10],
        "source_mix": range(11, 21),
    }
    assert len(result.collect()) in expected_counts.get(name, [len(rows)])
    assert apply_stage(spark, docs.limit(0), "").collect() == []
