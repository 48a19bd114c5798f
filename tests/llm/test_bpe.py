"""Tests for BPE encoding and decoding against the tokenizers package."""

import json
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from permitloom.llm.bpe import Vocabulary, decode, encode, round_trip
from permitloom.llm.bpe.codec import encode_blocks
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import assert_preserves_rows, column, documents, words

SPECIAL_TOKEN = "<|endoftext|>"
EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "'",
    "s",
    "ll",
    "re",
    "!",
    "0",
    "é",
    "😀",
    SPECIAL_TOKEN,
]


def assert_same_ids(vocabulary, tokenizer, texts):
    blocks = encode_blocks(
        vocabulary, [pa.array(texts[:1]), pa.array(texts[1:], pa.string())]
    )
    actual = [ids for block in blocks for ids in block.to_lists().to_pylist()]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [
        text
        for text, ids, encoding in zip(texts, actual, expected)
        if ids != encoding.ids
    ] == []


def test_edge_case_combinations_match_reference(vocabulary, tokenizer):
    texts = [
        "".join(parts)
        for size in range(5)
        for parts in product(EDGE_CASE_FRAGMENTS, repeat=size)
    ]
    assert_same_ids(vocabulary, tokenizer, texts)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" 'sdt\n")), min_size=1
    )
)
def test_arbitrary_texts_match_reference(vocabulary, tokenizer, texts):
    assert_same_ids(vocabulary, tokenizer, texts)


def test_overlapping_pairs_merge_left_to_right(vocabulary, tokenizer):
    texts = [
        unit * count for unit in ("a", "ab", "=", "0", " ", "\n") for count in range(70)
    ]
    assert_same_ids(vocabulary, tokenizer, texts)


def test_special_tokens_do_not_span_documents(vocabulary, tokenizer):
    assert_same_ids(
        vocabulary, tokenizer, [SPECIAL_TOKEN[:5], SPECIAL_TOKEN[5:], "it'", "s"]
    )


def test_round_trip_preserves_text(spark, vocabulary, tokenizer):
    texts = [
        None,
        "",
        f"a{SPECIAL_TOKEN} b",
        "\0 தமிழ்\r\n",
        "z" * 50_000,
        " ".join(words(200_000, 1)),
    ]
    decoded_df = decode(encode(documents(spark, texts), vocabulary), vocabulary)
    assert (
        collect_sorted_rows(round_trip(documents(spark, texts[:4]), vocabulary))
        == collect_sorted_rows(decoded_df)[:4]
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "token_ids", "decoded") == [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in enumerate(texts)
    ]


def test_decode_tolerates_invalid_token_ids(spark, vocabulary, tokenizer):
    malformed_ids = [[127], [64, 172, 253, 65], [50256, 99_999, 64], []]
    id_lists = [*malformed_ids, None, [64, None, -1, 65]]
    tokens_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id int, token_ids array<bigint>"
    )
    expected = tokenizer.decode_batch(malformed_ids, skip_special_tokens=False) + [
        "",
        "ab",
    ]
    assert column(decode(tokens_df, vocabulary), "decoded") == expected


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    # The input is deliberately invalid UTF-8.
    docs_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert collect_sorted_rows(
        decode(encode(docs_df, vocabulary), vocabulary).select("decoded")
    ) == [("a�b",)]


def test_rejects_unsupported_tokenizers(tokenizer_file, tmp_path):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.load(tokenizer_file.with_name("word_bpe_49k.json"))
    spec = json.loads(tokenizer_file.read_text(encoding="utf-8"))
    spec["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="before its use"):
        Vocabulary.load(tmp_path / "reversed.json")


def test_preserves_rows(spark, vocabulary):
    assert_preserves_rows(
        spark, lambda df: decode(encode(df, vocabulary), vocabulary), "Hi."
    )
