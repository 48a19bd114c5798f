"""Tests for benchmark contamination detection against a brute-force search."""

import re
from random import Random

import pyarrow as pa
import pytest

from permitloom.llm.decontamination import (
    SEPARATORS,
    WORD_PATTERN,
    WindowTable,
    find_contamination,
)
from permitloom.llm.texts import Words
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import assert_preserves_rows, documents, words

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven"


def search(spark, texts, items, **options):
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    result_df = find_contamination(
        documents(spark, texts).coalesce(2), benchmark_df, **options
    )
    columns = ("doc_id", "n_words", "hit_words", "item_ids", "contaminated")
    return [row[1:] for row in collect_sorted_rows(result_df, *columns)]


def find_contamination_brute_force(text, items):
    def split_words(text):
        return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())

    doc_words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item)) for item_id, item in items
    ):
        length = min(len(item_words), 10)
        windows = [
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
        ]
        for start in range(len(doc_words)) if item_words else ():
            if doc_words[start : start + length] in windows:
                hit_positions.update(range(start, start + length))
                matched_ids.add(str(item_id))
    return (
        len(doc_words),
        sorted(hit_positions),
        sorted(matched_ids),
        bool(hit_positions),
    )


@pytest.mark.parametrize("max_table_bytes", [10**6, 4000])
def test_single_and_multi_pass_search_match_brute_force(spark, max_table_bytes):
    rng = Random(1)
    fragments = [
        "a ",
        "B, ",
        "É-",
        "é\n",
        "longerthansixteenbytes1 ",
        "longerthansixteenbytes2_",
    ]

    def make_text(length):
        return "".join(rng.choices(fragments, [9, 9, 1, 1, 1, 1], k=length))

    items = [
        (item_id, make_text(rng.choice([4, 7, 9, 10, 11, 25]))) for item_id in range(30)
    ]
    texts = [make_text(rng.randrange(400)) for _ in range(60)]
    expected = [find_contamination_brute_force(text, items) for text in texts]
    assert search(spark, texts, items, max_table_bytes=max_table_bytes) == expected


def test_handles_edge_case_texts_and_benchmark_items(spark):
    nine_word_prefix = BENCHMARK_ITEM.rsplit(" ", 2)[0]
    items = [
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (9, "Short!"),
        (None, "nameless"),
        (3, None),
        (4, " ?! "),
    ]
    texts = [
        None,
        "",
        "...",
        nine_word_prefix,
        "ten eleven",
        f"x {BENCHMARK_ITEM.upper()}",
        "so short",
        "a nameless one",
    ]
    assert search(spark, texts, items) == [
        *[(0, [], [], False)] * 3,
        (9, [], [], False),
        (2, [], [], False),
        (12, list(range(1, 12)), ["10", "9"], True),
        (2, [1], ["9"], True),
        (3, [1], [], True),
    ]


def test_finds_match_at_end_of_long_text(spark):
    text = " ".join([*words(900_000, seed=1), BENCHMARK_ITEM])
    expected = (900_011, list(range(900_000, 900_011)), ["1"], True)
    assert search(spark, [text], [(1, BENCHMARK_ITEM)]) == [expected]


def test_empty_benchmark_flags_no_documents(spark):
    assert search(spark, [BENCHMARK_ITEM], []) == [(11, [], [], False)]


def test_search_avoids_hashing_every_word(monkeypatch):
    table = WindowTable(
        pa.table({"window": [BENCHMARK_ITEM.rsplit(" ", 1)[0]], "item_id": ["1"]}), 10
    )
    doc_words = Words.split(pa.array([" ".join(words(10_000, seed=2))]), SEPARATORS)
    hashed_indices, original_hashes = [], Words.hashes
    monkeypatch.setattr(
        Words,
        "hashes",
        lambda self, indices: hashed_indices.extend(indices)
        or original_hashes(self, indices),
    )
    assert len(table.occurrences(doc_words)[0]) == 0
    assert len(set(hashed_indices)) < 0.6 * len(doc_words)


def test_preserves_rows(spark):
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM, "x")], "item_id int, text string, window string"
    )
    assert_preserves_rows(
        spark, lambda df: find_contamination(df, benchmark_df), BENCHMARK_ITEM
    )
