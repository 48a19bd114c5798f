"""End-to-end and per-stage pipeline tests. The texts and email address are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, PIPELINE_STAGES
from permitloom.llm.pii.replacement import SECRET_CONFIG_KEY
from tests.helpers import configured, records, stored, collect_sorted_rows
from tests.llm.corpus import with_clashing_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "the and not already over between house street we have going small with garden".split()


def make_text(seed: int, length: int = 80) -> str:
    return " ".join(Random(seed).choices(WORDS, k=length))


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, make_text(99, 15))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    with configured(spark, {SECRET_CONFIG_KEY: "made-up"}):
        yield str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder, tokenizer):
    texts = {
        1: make_text(1),
        2: make_text(1) + " garden",
        3: make_text(1),
        4: f"{make_text(4)} {make_text(99, 15)}",
        5: f"{make_text(5)} jo.doe@mail.example.com",
        6: "12345 !!!",
        7: "这是一个没有人教过的语言",
        8: make_text(8),
    }
    rows = [
        (doc_id, text, "en" if doc_id < 7 else None, "web", len(text))
        for doc_id, text in texts.items()
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    tokens_df = corpus_pipeline.run(spark, folder, folder)

    ids_by_stage = [
        [
            doc_id
            for (doc_id,) in collect_sorted_rows(stored(spark, folder, name), "doc_id")
        ]
        for name, _ in PIPELINE_STAGES
    ]
    assert ids_by_stage == [
        [1, 2, 3, 4, 5, 8],
        [1, 4, 5, 8],
        [1, 5, 8],
        [1, 5, 8],
        [1, 5, 8],
    ]
    assert set(collect_sorted_rows(tokens_df, "lang", "lossless")) == {("en", True)}
    decoded = {
        doc_id: tokenizer.decode(ids)
        for doc_id, ids in collect_sorted_rows(tokens_df, "doc_id", "token_ids")
    }
    assert (decoded[1], decoded[8]) == (texts[1], texts[8])
    assert (
        decoded[5].startswith(make_text(5))
        and "@" in decoded[5]
        and "jo.doe" not in decoded[5]
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 1, 1, 4]),
        ("near_duplicates", [None, 1, 2, 3, 4]),
        ("decontamination", [None, 1, 1, 2, 3, 4]),
        ("pii", [None, 1, 1, 2, 3, 4]),
        ("bpe", [None, 1, 1, 2, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, kept):
    rows = [
        *[(1, make_text(1), "en", "web", 5)] * 2,
        (2, None, "en", "web", None),
        (3, "", None, None, 0),
        (4, make_text(4, 250_000), "en", None, None),
        (None, make_text(5), None, None, None),
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    stage = dict(PIPELINE_STAGES)[name]
    clashing_columns = (
        "score",
        "lang_pred",
        "contaminated",
        "surrogates",
        "token_ids",
        "decoded",
    )
    result_df = stage(spark, with_clashing_columns(docs_df, *clashing_columns), folder)
    assert [doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")] == kept
    if name != "bpe":
        assert (
            result_df.columns == DOCUMENT_COLUMNS and result_df.dtypes == docs_df.dtypes
        )
    empty_df = stage(spark, spark.createDataFrame([], SCHEMA), folder)
    assert (empty_df.dtypes, records(empty_df)) == (result_df.dtypes, [])
