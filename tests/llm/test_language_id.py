"""Tests for language identification on held-out texts and against exact kernel ridge regression."""

from random import Random

import numpy as np
import pytest

from permitloom.llm import language_id
from permitloom.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    assert_preserves_rows,
    column,
    documents,
    with_clashing_columns,
)

VOCABULARIES = {
    "de": "der die und nicht schon über zwischen Haus Straße ich wir haben gehen klein".split(),
    "en": "the and not already over between house street I we have going small with".split(),
    "ru": "и не уже над между дом улица я мы иметь идти маленький с это".split(),
}


def make_sentence(language: str, seed: int, length: int = 12) -> str:
    return " ".join(Random(seed).choices(VOCABULARIES[language], k=length))


LABELS = list(VOCABULARIES) * 20
TEXTS = [make_sentence(language, seed) for seed, language in enumerate(LABELS)]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = {None: "de", "12 !": "xx", "without a label": None}
    train_df = documents(
        spark,
        [*TEXTS, *TEXTS, *invalid_examples],
        lang=[*LABELS * 2, *invalid_examples.values()],
    )
    return fit_language_model(
        with_clashing_columns(train_df, "language", "rank"), landmarks=18
    )


def collect_predictions(spark, model, texts):
    predictions_df = identify_language(documents(spark, texts), model)
    return [
        row[1:]
        for row in collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    ]


def test_predicts_language_of_unseen_texts(spark, model):
    assert model.languages == ("de", "en", "ru")
    texts = [
        make_sentence(language, 1000 + seed).upper()
        for seed, language in enumerate(LABELS)
    ]
    languages, scores = zip(*collect_predictions(spark, model, texts))
    assert list(languages) == LABELS
    assert 0.6 < min(scores) <= max(scores) <= 1


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_low(
    spark, model
):
    *no_letter_predictions, (language, score) = collect_predictions(
        spark, model, [None, "", " 42?! ", "中文文本"]
    )
    assert no_letter_predictions == [("und", 0.0)] * 3
    assert language in model.languages and score < 0.2


def test_prediction_uses_full_text_and_ignores_adjacent_rows(spark, model):
    suffix = make_sentence("ru", 5)
    long_prediction, short_prediction, *_ = collect_predictions(
        spark, model, ["1 " * 10**6 + suffix, "1 1 " + suffix, "a", "b"]
    )
    assert long_prediction == short_prediction and long_prediction[0] == "ru"


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    def get_ngrams(text):
        text = f" {text.lower()} "
        return {text[i : i + n] for n in (1, 2, 3, 4) for i in range(len(text) - n + 1)}

    def compute_kernel(texts):
        pairs = [
            [(get_ngrams(text), get_ngrams(landmark)) for landmark in TEXTS[:12]]
            for text in texts
        ]
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for a, b in row] for row in pairs]
        )

    targets = np.equal.outer(LABELS[:12], list(VOCABULARIES))
    test_texts = [
        f"{make_sentence('en', seed, 3)} {make_sentence('de', seed, 2)}"
        for seed in range(10)
    ]
    expected_scores = compute_kernel(test_texts) @ np.linalg.solve(
        compute_kernel(TEXTS[:12]) + 0.5 * np.eye(12), targets
    )
    model = fit_language_model(
        documents(spark, TEXTS[:12], lang=LABELS[:12]), ridge=0.5
    )
    scores = column(identify_language(documents(spark, test_texts), model), "score")
    assert scores == pytest.approx(expected_scores.max(axis=1), abs=0.02)


def test_small_training_sample_includes_rare_language(spark):
    texts = [make_sentence("en", seed) for seed in range(500)] + [
        make_sentence("ru", 0)
    ]
    train_df = documents(spark, texts, lang=["en"] * 500 + ["ru"])
    model = fit_language_model(train_df, max_examples=10)
    assert collect_predictions(spark, model, [make_sentence("ru", 1)])[0][0] == "ru"


def test_ties_resolve_to_first_language(spark):
    tied_model = LanguageModel(
        ("aa", "bb"), np.ones((language_id.NGRAM_BUCKETS, 2), np.float32)
    )
    assert collect_predictions(spark, tied_model, ["word"]) == [("aa", 1.0)]


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(spark.createDataFrame([], "text string, lang string"))
    assert collect_predictions(spark, model, ["word", None]) == [("und", 0.0)] * 2


def test_preserves_rows(spark, model):
    assert_preserves_rows(spark, lambda df: identify_language(df, model), TEXTS[0])
