"""Integration tests for the full-table queries on realistic data."""

import hashlib
import re
import zlib
from collections import Counter

import pytest

from permitloom.cli import main
from permitloom.llm import queries, queries_sql
from permitloom.llm.pii.replacement import SECRET_CONFIG_KEY
from tests.helpers import assert_same_rows, configured, run_sql, collect_sorted_rows
from tests.llm.corpus import column


@pytest.fixture(scope="module")
def texts(supplied_dir) -> dict[int, str]:
    return dict(
        collect_sorted_rows(run_sql(supplied_dir, "SELECT doc_id, text FROM documents"))
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.near_duplicate_components,
        queries.nearest_embeddings,
    ],
)
def test_query_matches_reference_sql(spark, supplied_dir, query):
    expected = run_sql(supplied_dir, getattr(queries_sql, query.__name__.upper()))
    assert_same_rows(query(spark, supplied_dir), expected)


def test_language_accuracy_on_held_out_documents(spark, supplied_dir):
    labels = dict(
        collect_sorted_rows(run_sql(supplied_dir, "SELECT doc_id, lang FROM documents"))
    )
    predictions = collect_sorted_rows(queries.document_languages(spark, supplied_dir))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in labels
    ]
    is_correct = [
        language == labels[doc_id]
        for doc_id, held_out, language, _ in predictions
        if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_toxicity_recall_and_precision_on_held_out_documents(spark, larger_dir):
    labels_df = spark.read.parquet(f"{larger_dir}/labels.parquet")
    held_out_df = (
        queries.document_toxicity(spark, larger_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(collect_sorted_rows(held_out_df, "toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] >= 19 * confusion_matrix[0, 1]
    )


def test_round_trip_and_paragraph_token_counts_match_reference(
    spark, supplied_dir, texts, tokenizer
):
    token_ids_by_doc = {
        doc_id: tokenizer.encode(text).ids for doc_id, text in texts.items()
    }
    assert collect_sorted_rows(queries.token_round_trip(spark, supplied_dir)) == [
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(texts[doc_id]),
        )
        for doc_id, token_ids in token_ids_by_doc.items()
    ]
    paragraphs_df = queries.paragraph_token_counts(spark, supplied_dir)
    totals_df = paragraphs_df.groupBy("doc_id", "doc_tokens").agg({"n_tokens": "sum"})
    assert collect_sorted_rows(totals_df) == [
        (doc_id, len(token_ids), len(token_ids))
        for doc_id, token_ids in token_ids_by_doc.items()
    ]


def test_query_runs_from_cli(spark, supplied_dir, texts, tmp_path, capsys):
    main(
        ["document_shards", "--input", supplied_dir, "--output", str(tmp_path)],
        [queries],
    )
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == len(texts)


def test_document_shards_reports_sizes_checksums_and_moves(spark, supplied_dir, texts):
    shards = queries.document_shards(spark, supplied_dir).toArrow()
    assert collect_sorted_rows(shards, "doc_id", "size", "text_crc32") == [
        (
            doc_id,
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
        )
        for doc_id, text in texts.items()
    ]
    expected_moves = {(shard, target) for shard in range(8) for target in (shard, 8)}
    assert set(collect_sorted_rows(shards, "shard", "grown_shard")) == expected_moves


def test_pseudonymisation_replaces_all_pii_and_preserves_other_text(
    spark, supplied_dir, texts
):
    pii_pattern = re.compile(
        r"\S+@\S+|\d+(?:\.\d+){3}|\d{16}|\(\d{3}\) \d{3}-\d{4}|(?i:[0-9a-f]{40})"
    )
    with configured(spark, {SECRET_CONFIG_KEY: "made-up"}):
        pseudonymised = column(
            queries.pseudonymised_documents(spark, supplied_dir), "text"
        )
    original_pii, surrogates = (
        pii_pattern.findall("\n".join(corpus))
        for corpus in (texts.values(), pseudonymised)
    )
    assert len(original_pii) > 50 and set(original_pii).isdisjoint(surrogates)
    assert (
        len(set(original_pii))
        == len(set(surrogates))
        == len(set(zip(original_pii, surrogates)))
    )
    for old_text, new_text in zip(texts.values(), pseudonymised, strict=True):
        assert pii_pattern.sub("", old_text) == pii_pattern.sub("", new_text)
