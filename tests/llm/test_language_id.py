"""Tests for language identification on held-out texts in three synthetic languages."""

import random

import numpy as np
import pytest

from fundstrata.llm.language_id import (
    TrainingConfig,
    drop_unidentified,
    fit_identifier,
    identify_languages,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import collect_tuples

SYLLABLES = {
    "aa": "ka ki ku na no ma mi ta to ra".split(),
    "bb": "sch ung en ber ach ei ra ö ta".split(),
    "cc": "eau oi ou é ment que na ra ai".split(),
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def random_sentence(rng: random.Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def labelled_rows(seed: int, count: int, wrong_labels: float = 0.0) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        language, wrong_language = rng.sample(list(SYLLABLES), 2)
        text = random_sentence(rng, language, rng.choice([3, 10, 40, 80]))
        rows.append(
            (doc_id, text, wrong_language if rng.random() < wrong_labels else language)
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "aa"), (1, "123", "zz"), (2, "kaki", None)]
    return fit_identifier(
        documents(spark, labelled_rows(1, 600) + invalid_rows, LABELLED_SCHEMA)
    )


def test_identifies_held_out_texts_without_label_leakage(spark, model):
    rows = labelled_rows(2, 300)
    docs_df = documents(
        spark,
        [(doc_id, text.upper(), "aa") for doc_id, text, _ in rows],
        LABELLED_SCHEMA,
    )
    predictions = identify_languages(docs_df, model).orderBy("doc_id").collect()
    assert (
        np.mean(
            [
                row.lang_pred == expected[2]
                for row, expected in zip(predictions, rows, strict=True)
            ]
        )
        > 0.97
    )
    assert np.mean([row.rejected for row in predictions]) < 0.05


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    text = f"{random_sentence(rng, 'aa', 20_000)} {random_sentence(rng, 'cc', 200_000)}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "cc"
    )


def test_rejects_unknown_scripts_and_texts_without_letters(spark, model):
    cyrillic_text = "это совсем другой язык которого модель никогда не видела " * 3
    docs_df = documents(
        spark,
        enumerate(
            [cyrillic_text, "12 + 3 😀", "kakiku nanoma mitato " * 9, *EDGE_CASE_TEXTS]
        ),
    )
    rows = collect_tuples(
        identify_languages(docs_df, model).orderBy("doc_id").drop("doc_id")
    )
    assert rows[0][0] in SYLLABLES and rows[0][2]
    assert [rows[n] for n in (1, 3, 4, 5)] == [("und", 0.0, True)] * 4
    assert all(
        language in SYLLABLES and 0 < score <= 1 for language, score, _ in rows[6:]
    )
    assert collect_tuples(
        drop_unidentified(docs_df.filter("doc_id < 6"), model).select("doc_id", "score")
    ) == [(2, "extra")]


def test_scores_are_calibrated_to_label_accuracy(spark):
    noisy_model = fit_identifier(
        documents(spark, labelled_rows(4, 3000, wrong_labels=0.2), LABELLED_SCHEMA)
    )
    scores = identify_languages(
        documents(spark, labelled_rows(5, 300), LABELLED_SCHEMA), noisy_model
    ).toArrow()["score"]
    assert np.mean(scores) == pytest.approx(0.8, abs=0.07)


def test_capped_training_sample_is_independent_of_partitioning(spark):
    docs_df = documents(spark, labelled_rows(6, 200), LABELLED_SCHEMA)
    first_model, second_model = (
        fit_identifier(docs_df.repartition(n), TrainingConfig(max_examples=30))
        for n in (1, 5)
    )
    assert np.array_equal(first_model.embeddings, second_model.embeddings)


def test_untrained_model_rejects_all_texts_and_empty_input_returns_no_rows(
    spark, model
):
    untrained_model = fit_identifier(documents(spark, [], LABELLED_SCHEMA))
    assert (
        collect_tuples(
            identify_languages(documents(spark, [(1, "kaki")] * 2), untrained_model)
        )
        == [(1, "und", 0.0, True)] * 2
    )
    assert identify_languages(documents(spark, []), model).isEmpty()
