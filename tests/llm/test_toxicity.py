"""Tests for toxicity lexicon matching and learning. The toxic sentences and their obfuscations are synthetic."""

import random

import pytest

from starmart.frames import local_frame
from starmart.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support import collect_sorted_rows

EXPECTED_MATCH_COUNTS = {
    "You IDIOT!!": 1,
    "you 1d10t, you m0r0n": 2,
    "you іdіоt": 1,
    "ｉｄｉｏｔ and st​úpid": 2,
    "$cum, tra$h$$$ and !id!ots": 3,
    "what a 1oser": 1,
    "shut\n  up": 1,
    "Scunthorpe has an oxymoron, 10107 dumbbells and a scumble": 0,
    "put it in the trash can": 0,
    "the trash can is for trash": 1,
    "an idiot-proof knee-jerk fix": 0,
}


def labels(spark, rows):
    return local_frame(spark, rows, "doc_id long, toxic int")


def test_matches_obfuscated_terms_and_skips_allowlisted_phrases(spark):
    scores_df = score_toxicity(documents(spark, enumerate(EXPECTED_MATCH_COUNTS)))
    assert (
        dict(
            zip(
                EXPECTED_MATCH_COUNTS,
                [
                    count
                    for _, count in collect_sorted_rows(
                        scores_df.select("doc_id", "n_matches")
                    )
                ],
            )
        )
        == EXPECTED_MATCH_COUNTS
    )


def test_density_uses_max_weight_per_word_normalized_by_document_length(spark):
    lexicon = Lexicon(
        {"bad*": 1.0, "badly": 3.0, "very bad": 0.5}, ["not bad"], pivot_words=10
    )
    texts = ["very bad, badly, not bad", "fine " * 99_989 + "badge"]
    density_df = score_toxicity(documents(spark, enumerate(texts)), lexicon).select(
        "n_words", "density"
    )
    assert collect_sorted_rows(density_df) == [
        (5, pytest.approx(4.5 / 1.5)),
        (99_990, pytest.approx(1e-4)),
    ]


def test_learned_lexicon_flags_held_out_documents_and_ignores_duplicates(spark):
    rng = random.Random(0)
    toxic_terms = ["grawx", "zzyfk", "qwomp", "vexxy"]

    def make_text(doc_id):
        word_count = rng.randint(20, 300)
        return " ".join(
            [
                generate_text(doc_id, word_count),
                *rng.choices(toxic_terms, k=(2 + word_count // 60) * (doc_id % 5 == 0)),
            ]
        )

    duplicate_text = f"{make_text(0)} harmless bystander"
    rows = [
        *[(doc_id, make_text(doc_id)) for doc_id in range(600)],
        *[(-5 * n, duplicate_text) for n in range(1, 200)],
    ]
    docs = documents(spark, [*rows, (601, "harmless bystander " * 5)])
    train_labels = [
        (doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows if doc_id < 400
    ]
    lexicon = learn_lexicon(
        docs,
        labels(
            spark, [*train_labels, *train_labels[:9], (None, 1), (7, None), (99_999, 1)]
        ),
    )
    scores = collect_sorted_rows(
        score_toxicity(docs.filter("doc_id >= 400"), lexicon).select("doc_id", "score")
    )
    assert [doc_id for doc_id, score in scores if score >= 0.7] == list(
        range(400, 600, 5)
    )


def test_edge_case_documents_get_baseline_score(spark):
    docs = documents(spark, make_edge_case_documents())
    scores = collect_sorted_rows(
        score_toxicity(
            docs, learn_lexicon(docs, labels(spark, [(-5, 1), (1005, 0)]))
        ).select("score")
    )
    assert scores == [scores[0]] * len(make_edge_case_documents())
    assert 0 < scores[0][0] < 0.7


def test_handles_empty_input_and_empty_lexicon(spark):
    assert learn_lexicon(documents(spark, []), labels(spark, [])) == Lexicon()
    assert collect_sorted_rows(score_toxicity(documents(spark, []))) == []
    assert collect_sorted_rows(
        score_toxicity(documents(spark, [(1, "idiot")]), Lexicon({}, ())).select(
            "n_matches"
        )
    ) == [(0,)]
