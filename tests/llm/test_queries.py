import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tallyboard.llm import queries
from tallyboard.llm.embedding_dedup import index_vectors
from tallyboard.sources.tables import read_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    frame,
    run_sql,
    read_parquet_rows,
    collect_tuples,
)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """Write a corpus with nulls, duplicates, conflicting columns, a fake token and one invalid UTF-8 text."""
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    rows = [
        (doc_id, text, "aa", "web", 1) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(20, prose(1), "bb", None, None)] * 2
    rows += [(None,) * 5, (None, prose(2), None, "", 0), (21, "", "aa", "web", 3)]
    rows += [(22, f'😀 token="{"0a" * 12}" pwd="n0t!real"', "aa", "web", 1)]
    docs = frame(spark, rows, DOCUMENT_SCHEMA).withColumn(
        "text", F.expr("if(doc_id = 21, string(X'61FF20C3'), text)")
    )
    conflicting_columns = (
        "held_out",
        "score",
        "quality",
        "size",
        "target",
        "fingerprint",
        "spans",
        "n_tokens",
        "decoded",
        "id",
    )
    add_conflicting_columns(docs, *conflicting_columns).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df = frame(
        spark,
        [(20, 1), (20, 0), (3, 0), (4, None), (None, 1), (99, 1)],
        "doc_id bigint, quality int",
    )
    add_conflicting_columns(labels_df, "statistics", "held_out").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
    ],
    ids=["archived_pages", "nearest_vectors"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    columns, rows = run_sql(data_dir, statement)
    result = query(spark, data_dir)
    assert result.columns == columns
    assert_same_rows(result, rows)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            queries.tokenize_documents,
            "n_tokens bigint, token_ids array<int>, round_trip boolean",
        ),
        (
            queries.secret_findings,
            "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
        ),
        (
            queries.source_mix,
            "size bigint, source_size bigint, target double, taken bigint, source string",
        ),
        (queries.quality_scores, "held_out boolean, score double, predicted int"),
        (
            queries.document_languages,
            "held_out boolean, lang_pred string, score double, rejected boolean",
        ),
        (queries.near_duplicate_texts, "fingerprint string, component_id bigint"),
        (
            queries.language_model_scores,
            "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_returns_one_row_per_edge_case_document(spark, odd_dir, query, columns):
    result = query(spark, odd_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == f"doc_id bigint, {columns}"
    assert_same_rows(
        [row[:1] for row in collect_tuples(result)],
        read_table(spark, odd_dir, "documents").select("doc_id"),
    )


def test_secret_findings_returns_counts_digest_and_spans(spark, odd_dir):
    findings_by_id = {
        row[0]: row[1:]
        for row in collect_tuples(queries.secret_findings(spark, odd_dir))
    }
    pattern_spans = "assign:2:33,hex:9:33"
    assert findings_by_id[22] == (
        1,
        0,
        1,
        hashlib.sha256(pattern_spans.encode()).hexdigest(),
        f"{pattern_spans},literal:40:48",
    )
    assert findings_by_id[0] == (0, 0, 0, hashlib.sha256().hexdigest(), "")


def test_digest_uses_full_match_spans_sorted_by_start_offset(spark, tmp_path):
    # All credentials in this test are fake.
    fragments = [
        "token=",
        "SECRET : '",
        'api_key":"',
        "passwd",
        "AKIA",
        "MADEUP00" * 2,
        "0a" * 6,
        "abc",
        *"😀é= \0\n",
    ]
    choose = random.Random(0).choices
    texts = [None, "", *("".join(choose(fragments, k=25)) for _ in range(500))]
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = {
        "assign": (assign_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    frame(spark, list(enumerate(texts)), "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(collect_tuples(queries.secret_findings(spark, str(tmp_path))))
    for text, (_, *counts, digest, spans) in zip(texts, rows, strict=True):
        matches = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in patterns.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        expected_spans = [
            ":".join(map(str, match))
            for match in sorted(matches, key=lambda match: match[1])
        ]
        assert counts == [
            sum(match[0] == kind for match in matches) for kind in patterns
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span.startswith(tuple(patterns))
        ] == expected_spans


def test_held_out_quality_accuracy(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(data_dir, "labels")
    }
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_held_out_language_accuracy(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(data_dir, "documents")
    }
    rows = queries.document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] and not row.rejected
        for row in rows
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_embedding_index_recall(spark, data_dir):
    assert (
        index_vectors(read_table(spark, data_dir, "embeddings")).measured_recall()
        >= 0.9
    )
