"""Tests for per-section token counts against offsets from the tokenizers package."""

from random import Random

import pytest
from pyspark.sql import functions as F

from permitloom.llm.token_counts import BOUNDARY_RULES, count_tokens
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import assert_preserves_rows, words


def counts(spark, vocabulary, documents, **options):
    docs_df = spark.createDataFrame(
        enumerate(documents), "doc_id int, parts array<string>"
    )
    counts_df = count_tokens(docs_df.coalesce(2), F.col("parts"), vocabulary, **options)
    return [
        (total, [tuple(section.values()) for section in sections])
        for _, total, sections in collect_sorted_rows(
            counts_df, "doc_id", "n_tokens", "sections"
        )
    ]


def count_tokens_brute_force(tokenizer, parts, separator, rule):
    section_texts = [part + separator for part in parts[:-1]] + parts[-1:]
    char_to_section = [index for index, text in enumerate(section_texts) for _ in text]
    starts = [
        len("".join(section_texts[:index])) for index in range(len(section_texts))
    ]
    sections = [
        [start, start + len(text), 0, 0] for start, text in zip(starts, section_texts)
    ]
    offsets = tokenizer.encode("".join(section_texts), add_special_tokens=False).offsets
    for start, end in offsets:
        spanned_sections = char_to_section[start:end]
        section_index = {
            "first": spanned_sections[0],
            "last": spanned_sections[-1],
        }.get(rule, max(spanned_sections, key=spanned_sections.count))
        sections[section_index][2] += 1
        sections[section_index][3] += spanned_sections[0] != spanned_sections[-1]
    return len(offsets), list(map(tuple, sections))


@pytest.mark.parametrize("separator", ["", " ", "\n\n"])
@pytest.mark.parametrize("rule", BOUNDARY_RULES)
def test_section_counts_match_brute_force(
    spark, vocabulary, tokenizer, separator, rule
):
    rng = Random(3)
    fragments = [
        "in",
        "ter",
        "nation",
        "al",
        " ",
        "\n",
        "😀",
        "é",
        "தமிழ்",
        "<|endoftext|>",
        ".",
    ]
    documents = [
        [
            "".join(rng.choices(fragments, k=rng.randrange(3)))
            for _ in range(rng.randrange(8))
        ]
        for _ in range(200)
    ]
    expected = [
        count_tokens_brute_force(tokenizer, parts, separator, rule)
        for parts in documents
    ]
    assert any(section[3] for _, sections in expected for section in sections)
    assert (
        counts(spark, vocabulary, documents, separator=separator, rule=rule) == expected
    )


@pytest.mark.parametrize(
    ("rule", "shares"),
    [
        ("first", [1, 0, 0, 1, 0]),
        ("majority", [0, 1, 0, 1, 0]),
        ("last", [0, 0, 1, 0, 1]),
    ],
)
def test_token_spanning_sections_is_assigned_by_boundary_rule(
    spark, vocabulary, rule, shares
):
    documents = [[" in", "ternation", "al"], ["th", "at"]]
    actual = counts(spark, vocabulary, documents, separator="", rule=rule)
    assert [section[2] for _, sections in actual for section in sections] == shares


def test_handles_nulls_and_empty_sections(spark, vocabulary):
    assert counts(spark, vocabulary, [None, [], [None], [None, "a"]]) == [
        (0, []),
        (0, []),
        (0, [(0, 0, 0, 0)]),
        (2, [(0, 1, 1, 0), (1, 2, 1, 0)]),
    ]


def test_section_counts_sum_to_total_for_long_document(spark, vocabulary, tokenizer):
    parts = words(100_000, seed=4)
    [(total, sections)] = counts(spark, vocabulary, [parts], separator=" ")
    assert sum(section[2] for section in sections) == total
    assert total == len(tokenizer.encode(" ".join(parts)))


def test_rejects_unknown_boundary_rule(spark, vocabulary):
    with pytest.raises(ValueError, match="majority, first, last"):
        counts(spark, vocabulary, [["a"]], rule="middle")


def test_preserves_rows(spark, vocabulary):
    lines = F.split("text", "\n")
    assert_preserves_rows(spark, lambda df: count_tokens(df, lines, vocabulary), "a\nb")
