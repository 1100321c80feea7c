import os
import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyboard.llm.piece_model import parse_piece_model
from tallyboard.llm.pieces import decode_batch, decode_ids, encode_batch, encode_texts
from tallyboard.llm.queries import PIECE_MODEL_FILE
from tallyboard.schemas import InputError
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import assert_same_rows, read_parquet_rows, collect_tuples

UNIGRAM, BPE, WORD = 1, 2, 3


@pytest.fixture(scope="module")
def model():
    return parse_piece_model(
        Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE).read_bytes()
    )


def make_synthetic_model(kind, seed):
    """Build a serialized model with a synthetic vocabulary over a, b and c, random scores and no byte pieces."""

    def encode_length_delimited(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = random.Random(seed)
    candidates = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("▁abc", repeat=size)
    ]
    pieces = [
        ("<unk>", 2),
        *((piece, 1) for piece in [*"▁abc", *rng.sample(candidates, 200)]),
    ]
    scores = [-rank / 1024 for rank in rng.sample(range(1, 2**17), len(pieces))]
    entries = [
        encode_length_delimited(
            1,
            encode_length_delimited(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for (piece, piece_type), score in zip(pieces, scores)
    ]
    return b"".join(
        [
            *entries,
            encode_length_delimited(2, bytes([0x18, kind])),
            encode_length_delimited(3, encode_length_delimited(1, b"identity")),
        ]
    )


def assert_matches_sentencepiece(model, texts):
    processor = SentencePieceProcessor(model_proto=model.content)
    encoded = encode_batch(
        model, pa.array([text.encode() for text in texts], pa.binary())
    )
    assert encoded.to_pylist() == processor.encode(texts, num_threads=1)
    return encoded


def test_documents_match_sentencepiece_and_round_trip(model, small_dir):
    texts = [row["text"] for row in read_parquet_rows(small_dir, "documents")]
    texts += [" " * count + "x" + "=" * count for count in range(70)]
    assert decode_batch(model, assert_matches_sentencepiece(model, texts)) == texts


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text() | st.text(" \n▁aelst.-é中"), min_size=1, max_size=30))
def test_arbitrary_texts_match_sentencepiece_and_round_trip(model, texts):
    assert decode_batch(model, assert_matches_sentencepiece(model, texts)) == [
        text.replace("▁", " ") for text in texts
    ]


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize(
    "kind", [UNIGRAM, BPE], ids=["unigram", "merges in any order of rank"]
)
def test_other_models_get_the_ids_of_the_library(kind, seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choices("aabbc ?", k=rng.randrange(30))) for _ in range(500)]
    assert_matches_sentencepiece(
        parse_piece_model(make_synthetic_model(kind, seed)), texts
    )


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_per_word_encoding_matches_sentencepiece(kind, monkeypatch):
    monkeypatch.setattr("tallyboard.llm.pieces._FEWEST_TOGETHER", 10**9)
    test_other_models_get_the_ids_of_the_library(kind, 0)


def test_very_long_words(model):
    assert_matches_sentencepiece(
        model,
        [
            "a" * 100_000,
            " " * 20_001,
            "".join(random.Random(0).choices("acgt", k=20_000)),
        ],
    )


def test_rejects_unsupported_model_type():
    with pytest.raises(InputError):
        parse_piece_model(make_synthetic_model(WORD, 0))


def test_edge_case_rows_round_trip_in_spark(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), "<s> is plain text </s>"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    docs_df = add_conflicting_columns(
        documents(spark, texts, doc_ids), "TOKEN_IDS", "decoded"
    )
    result_df = decode_ids(encode_texts(docs_df, model), model)
    assert result_df.columns == ["doc_id", "text", "odd.name", "token_ids", "decoded"]
    processor = SentencePieceProcessor(model_proto=model.content)
    expected = [
        (doc_id, None if text is None else processor.encode(text), text)
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert_same_rows(
        collect_tuples(result_df, "doc_id", "token_ids", "decoded"), expected
    )


def test_decodes_control_out_of_range_and_invalid_ids(model):
    hello_ids = encode_batch(model, pa.array([b"Hello"]))[0].as_py()
    id_lists = pa.array(
        [[1, *hello_ids, 2], [*hello_ids, None, -1, 10**6], [3 + 0xFF], [], None],
        pa.list_(pa.int32()),
    )
    assert decode_batch(model, id_lists) == ["Hello", "Hello ⁇  ⁇  ⁇ ", "�", "", None]


def test_empty_input(spark, model):
    assert decode_ids(encode_texts(documents(spark, []), model), model).collect() == []
