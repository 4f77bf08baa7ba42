"""Tests for language identification on held-out texts in three synthetic languages."""

import numpy as np
import pytest

from starmart.llm.language_id import (
    drop_unidentified_languages,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows

COLUMNS = "doc_id long, text string, lang string"


def make_labelled_documents(doc_ids, num_words):
    languages = ["aa", "aa", "aa", *SYLLABLES]
    return [
        (i, generate_text(i, num_words, languages[i % 6]), languages[i % 6])
        for i in doc_ids
    ]


@pytest.fixture(scope="module")
def training(spark):
    edge_cases = [
        *[(*row, None) for row in make_edge_case_documents()],
        (None, None, "aa"),
        (1, "123", "digits"),
    ]
    return documents(
        spark, make_labelled_documents(range(600), 80) + edge_cases, COLUMNS
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, max_rows=300)


def test_held_out_texts_are_identified_and_accepted(spark, model):
    rows = make_labelled_documents(range(1000, 1100), 6) + make_labelled_documents(
        [2000], 50_000
    )
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, [row[:2] for row in rows]), model)
    )
    assert model.languages == tuple(SYLLABLES)
    assert [(language, rejected) for _, language, _, rejected in predictions] == [
        (row[2], False) for row in rows
    ]


def test_uses_full_text_and_rejects_uncertain_predictions(spark, model):
    texts = [
        f"{generate_text(1, 2000, 'aa')} {generate_text(2, 20_000, 'bb')}",
        "καλημέρα κόσμε " * 200,
        "語言 識別",
    ]
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    assert [rejected for *_, rejected in predictions] == [False, True, True]
    assert predictions[0][1] == "bb"
    assert all(
        language in SYLLABLES and 0 < score <= 1
        for _, language, score, _ in predictions
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = documents(spark, [*make_edge_case_documents()[:-1], (7, "́ ²")])
    undetermined = identify_languages(docs, model).filter(
        "lang_pred = 'und' AND score = 0 AND rejected"
    )
    assert collect_sorted_rows(undetermined.select("doc_id")) == [
        (None,),
        (-5,),
        (7,),
        (1001,),
        (1002,),
        (1003,),
    ]
    identified = drop_unidentified_languages(docs, model)
    assert (identified.dtypes, identified.count()) == (docs.dtypes, 6)


def test_training_does_not_depend_on_partitioning(training, model):
    assert np.array_equal(
        train_language_model(training.repartition(5), max_rows=300).embeddings,
        model.embeddings,
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0, True)), (make_labelled_documents([0], 50), ("aa", 1, False))],
)
def test_training_with_zero_or_one_language(spark, rows, expected):
    model = train_language_model(documents(spark, rows, COLUMNS))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, generate_text(1, 9))]), model)
    ) == [(1, *expected)]
    assert collect_sorted_rows(identify_languages(documents(spark, []), model)) == []
