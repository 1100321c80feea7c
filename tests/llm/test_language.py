import numpy as np
import pytest

from tallyboard.llm.language import fit_language_model, identify_language, hash_subwords
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_tuples

LANGUAGES = list(SYLLABLES)
SCHEMA = "text string, lang string"


def make_labelled_rows(seeds, words=60):
    return [
        (prose(seed, words, LANGUAGES[seed % 3]), LANGUAGES[seed % 3]) for seed in seeds
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [(None, "aa"), ("123", "zz"), (prose(0), None)]
    return spark.createDataFrame(
        [
            *make_labelled_rows(range(300)),
            *invalid_rows,
            *make_labelled_rows([0]) * 200,
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, max_texts=240)


def test_held_out_texts_are_classified_correctly_and_not_rejected(spark, model):
    predictions = identify_language(
        spark.createDataFrame(make_labelled_rows(range(1000, 1150)), SCHEMA), model
    ).collect()
    assert model.languages == LANGUAGES
    assert all(
        row.lang_pred == row.lang and row.score > 0.9 and not row.rejected
        for row in predictions
    )


def test_single_word_confidence_is_calibrated(model):
    predictions = [
        (*model.identify(text.encode(), 0.6), lang)
        for text, lang in make_labelled_rows(range(2000, 3500), words=1)
    ]
    correct = np.array([predicted == lang for predicted, _, _, lang in predictions])
    scores, rejected = (
        np.array([prediction[i] for prediction in predictions]) for i in (1, 2)
    )
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.08)
    assert rejected.any() and correct[~rejected].mean() > correct[rejected].mean()


def test_unknown_script_is_rejected_but_assigned_a_known_language(model):
    language, _, rejected = model.identify(
        "Это совсем другой язык, которого никто не учил".encode(), 0.0
    )
    assert language in LANGUAGES and rejected


def test_prediction_uses_full_text(model):
    assert (
        model.identify(
            f"{prose(1, 8000, 'aa')} {prose(2, 40_000, 'cc')}".encode(), 0.6
        )[0]
        == "cc"
    )


def test_subword_hashes_respect_word_boundaries_and_are_unaffected_by_chunking(model):
    hashes = np.concatenate(list(hash_subwords(b"Abc, de", model.kinds)))
    # " abc " has 3 unigrams and 4 + 3 + 2 longer n-grams; " de " has 2 and 3 + 2 + 1.
    assert len(hashes) == len(set(hashes)) == 20
    repeated_hashes = np.concatenate(
        list(hash_subwords(b"abc de " * 20_000, model.kinds))
    )
    assert np.array_equal(np.sort(repeated_hashes), np.sort(hashes).repeat(20_000))


def test_row_order_does_not_change_the_model(training, model):
    retrained_model = fit_language_model(training.repartition(5, "text"), max_texts=240)
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_handles_edge_case_rows(spark, model):
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, prose(1), prose(1)],
        [*range(len(EDGE_CASE_TEXTS)), None, None],
    )
    result_df = identify_language(
        add_conflicting_columns(docs_df, "SCORE", "rejected", "lang"), model
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "odd.name",
        "lang_pred",
        "score",
        "rejected",
    ]
    rows = collect_tuples(result_df, "doc_id", "lang_pred", "score", "rejected")
    assert len(rows) == len(set(rows)) + 1 == len(EDGE_CASE_TEXTS) + 2
    for doc_id, language, score, rejected in rows:
        if doc_id in range(4):
            assert (language, score, rejected) == ("und", 0, True)
        else:
            assert language in LANGUAGES and 0 < score <= 1


def test_handles_training_set_too_small_to_calibrate_or_empty(spark):
    uncalibrated_model = fit_language_model(
        spark.createDataFrame(make_labelled_rows(range(3)), SCHEMA)
    )
    assert uncalibrated_model.identify(prose(9, 60, "bb").encode(), 0.99)[::2] == (
        "bb",
        False,
    )
    empty_model = fit_language_model(spark.createDataFrame([], SCHEMA))
    assert empty_model.identify(b"some words", 0.6) == (
        "und",
        0,
        False,
    ) and empty_model.identify(b"1", 0.6) == ("und", 0, True)
    assert identify_language(documents(spark, []), empty_model).collect() == []
