"""Tests for text deobfuscation and toxicity scoring. All toxic and obfuscated text is synthetic."""

from dataclasses import replace
from itertools import product
from random import Random

import pyarrow as pa
import pytest

from permitloom.llm.toxicity import (
    fit_character_model,
    fit_toxicity_model,
    restore_texts,
    score_toxicity,
)
from permitloom.llm.toxicity.deobfuscation import Deobfuscator, build_lattice
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    assert_preserves_rows,
    column,
    documents,
    with_clashing_columns,
)

NON_TOXIC_WORDS = "you are a good friend and i will see the little book well known today so hello".split()
INSULTS = ["idiot", "stupid", "loser", "worthless"]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    toxic = [int(i % 5 == 0) for i in range(400)]
    texts = [
        " ".join(rng.choices(NON_TOXIC_WORDS, k=20) + rng.sample(INSULTS, label))
        for label in toxic
    ]
    docs = with_clashing_columns(
        documents(spark, [*texts, None, "unlabelled"]), "toxic"
    )
    edge_case_labels = [(400, 1), (401, None), (None, 1), (999, 1), (0, 0), (5, 1)]
    labels = spark.createDataFrame(
        [*enumerate(toxic), *edge_case_labels], "doc_id bigint, toxic int"
    )
    return fit_toxicity_model(docs, labels, fit_character_model(docs))


def collect_scores(spark, model, texts):
    return column(score_toxicity(documents(spark, texts), model), "score")


def test_character_model_counts_ngrams_of_every_word(spark):
    counts = fit_character_model(documents(spark, ["Ab, ab", "B", None])).counts
    ab_counts = dict.fromkeys(["a", " a", "ab", " ab", "ab ", " ab "], 2)
    assert counts == ab_counts | {"b": 3, " ": 3, "b ": 3, " b": 1, " b ": 1, "": 8}


def test_character_model_handles_long_words_and_four_byte_characters(spark):
    counts = fit_character_model(documents(spark, ["ab" * 250_000, "𠀀𠀁"])).counts
    assert [counts[ngram] for ngram in (" aba", "abab", "bab ")] == [1, 249_999, 1]
    assert [counts[ngram] for ngram in (" 𠀀𠀁 ", "𠀁", "")] == [1, 1, 500_004]


def test_character_model_too_large_to_broadcast_gives_same_results(spark, model):
    obfuscated = [
        "You 1d10t!",
        "so s t u p i d",
        "st*pid loserr, goood",
        "谢谢 𠀀𠀀",
        "",
        None,
    ] * 2
    texts = [*obfuscated, " ".join((NON_TOXIC_WORDS + INSULTS) * 50)]
    docs = with_clashing_columns(documents(spark, texts), "text_key", "readings")
    broadcast_model = fit_character_model(docs)
    distributed_model = fit_character_model(docs, max_grams=5)
    restored_df = restore_texts(docs, distributed_model)
    assert restored_df.columns == [*docs.columns, "restored"]
    restored_texts = column(restored_df, "restored")
    assert restored_texts[:3] == ["you idiot!", "so stupid", "stupid loser, good"]
    assert restored_texts == column(restore_texts(docs, broadcast_model), "restored")
    broadcast_scorer, distributed_scorer = (
        replace(model, characters=char_model)
        for char_model in (broadcast_model, distributed_model)
    )
    assert collect_scores(spark, broadcast_scorer, texts) == collect_scores(
        spark, distributed_scorer, texts
    )


def test_long_span_is_restored_but_not_cached(model):
    deobfuscator = Deobfuscator(model.characters)
    assert deobfuscator.restore("st" + "u" * 5000 + "pid") == "stupid"
    assert not deobfuscator.readings


def test_restores_obfuscated_words_and_preserves_other_text(spark, model):
    cases = {
        "You 1d10t!": "you idiot!",
        "$tup!d l0$3r": "stupid loser",
        "so s t u p i d today": "so stupid today",
        "you are a l o s e r": "you are a loser",
        "i.d.i.o.t and w-o-r-t-h-l-3-s-s.": "idiot and worthless.",
        "stuuuuupid looooser, goooood": "stupid loser, good",
        "st*pid id​iot ＬＯＳＥＲ": "stupid idiot loser",
        "1itt1e fr1end": "little friend",
        "a well-known book, 2024: hello!!": "a well-known book, 2024: hello!!",
        "": "",
        None: "",
    }
    restored_df = restore_texts(
        documents(spark, list(cases)).coalesce(1), model.characters
    )
    assert column(restored_df, "restored") == list(cases.values())


@pytest.mark.parametrize(
    "observed", ["1d10t", "goood", "s t u", "w3ll-kn0", "hell0$$", "a*1|"]
)
def test_viterbi_finds_minimum_cost_path(model, observed):
    deobfuscator = Deobfuscator(model.characters)

    def path_cost(path):
        history, total = " ", 0.0
        for output, channel_cost, within_word in path:
            if within_word and history == " ":
                return float("inf")
            history, model_cost = deobfuscator.step(history, output)
            total += channel_cost + model_cost
        return total

    best_path = min(product(*build_lattice(observed)), key=path_cost)
    assert deobfuscator.restore(observed) + " " == "".join(
        output for output, _, _ in best_path
    )


def test_spaced_letters_are_not_joined_across_texts(model):
    texts = ["i d", "i", "o t"]
    assert (
        Deobfuscator(model.characters).restore_block(pa.array(texts)).to_pylist()
        == texts
    )


def test_obfuscated_insult_scores_same_as_plain_insult(spark, model):
    insults = ["stupid", "5tup1d", "S T U P I D", "stuuupiddd", "s.t.u.p.1.d"]
    *toxic_scores, non_toxic_score = collect_scores(
        spark, model, [f"you are so {word}" for word in [*insults, "g00d"]]
    )
    assert len(set(toxic_scores)) == 1
    assert non_toxic_score < 0.1 and toxic_scores[0] > 0.9


def test_collapses_doubled_letters_unless_correctly_spelled(spark, model):
    words = [
        "stuupid",
        "sttupiid",
        "idioot",
        "iidiot",
        "loserr",
        "worthhless",
        "good",
        "little",
    ]
    expected = [
        "stupid",
        "stupid",
        "idiot",
        "idiot",
        "loser",
        "worthless",
        "good",
        "little",
    ]
    assert (
        column(restore_texts(documents(spark, words), model.characters), "restored")
        == expected
    )
    assert collect_scores(spark, model, words) == collect_scores(spark, model, expected)


def test_empty_and_long_texts(spark, model):
    filler = "a good book " * 200_000
    texts = [None, "", "?!", filler, filler + "w0rthl3ss stupid l0ser"]
    scored_df = score_toxicity(documents(spark, texts), model)
    rows = collect_sorted_rows(scored_df, "doc_id", "score", "predicted")
    assert [score for _, score, _ in rows[:3]] == [0, 0, 0]
    assert [predicted for _, _, predicted in rows] == [0, 0, 0, 0, 1]


def test_duplicate_texts_count_once_in_training(spark):
    docs = documents(spark, ["hello idiot"] * 100 + [f"friend {n}" for n in range(100)])
    labels = docs.selectExpr("doc_id", "int(doc_id < 100) AS toxic")
    assert len(fit_toxicity_model(docs, labels, fit_character_model(docs)).terms) == 0


def test_long_near_duplicates_do_not_evict_insults_from_vocabulary(spark):
    rng = Random(2)
    toxic = [int(i % 5 == 0) for i in range(400)]
    texts = [
        " ".join(rng.choices(NON_TOXIC_WORDS, k=20) + rng.sample(INSULTS, label))
        for label in toxic
    ]
    long_text = list(map("".join, product("bcdfgh", "aeiou", "klmnprstvw", "aeiou")))
    near_duplicates = [
        " ".join([*long_text[:pos], "idiot", *long_text[pos + 1 :]])
        for pos in range(150)
    ]
    docs = documents(
        spark, texts + near_duplicates, toxic=toxic + [1] * len(near_duplicates)
    )
    model = fit_toxicity_model(docs, docs, fit_character_model(docs))
    *toxic_scores, non_toxic_score = collect_scores(
        spark, model, [f"you are so {word}" for word in [*INSULTS, "good"]]
    )
    assert non_toxic_score < 0.1 and min(toxic_scores) > 0.9
    assert {*long_text, *INSULTS} <= set(model.terms.to_pylist())


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs = documents(spark, ["hello"] * len(labels))
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = fit_toxicity_model(docs, labels_df, fit_character_model(docs))
    assert collect_scores(spark, model, ["you 1d10t"])[0] < 0.5


def test_scoring_preserves_rows(spark, model):
    assert_preserves_rows(spark, lambda docs: score_toxicity(docs, model), "you 1d10t")
