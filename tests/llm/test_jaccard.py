"""Tests for the Jaccard join's connected components against an all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from permitloom.llm.jaccard import (
    Similarity,
    cluster_near_duplicates,
    drop_near_duplicates,
    frequencies,
    verification,
)
from permitloom.llm.jaccard.segments import SetBlock
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    documents,
    with_clashing_columns,
    words,
)


def get_shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def find_similar_pairs(shingle_sets, threshold_percent):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def cluster_texts_brute_force(texts, similarity):
    shingle_sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    component_ids = list(range(len(texts)))
    for pair in find_similar_pairs(shingle_sets, similarity.percent):
        low, high = sorted(component_ids[doc_id] for doc_id in pair)
        if low != high:
            component_ids = [low if label == high else label for label in component_ids]
    return list(zip(range(len(texts)), map(len, shingle_sets), component_ids))


def generate_near_duplicates(
    seed: int, count: int, vocab_size: int = 100_000
) -> list[str]:
    """Generate texts, mostly by replacing, deleting or inserting a few words in an earlier one."""
    rng, docs = Random(seed), []
    shared_passage = words(25, seed, vocab_size)
    for _ in range(count):
        new_words = words(
            rng.choice([1, 3, 5, 8, 12, 40, 150]), rng.random(), vocab_size
        )
        if not docs or rng.random() < 0.2:
            docs.append(new_words + shared_passage * rng.randrange(2))
            continue
        tokens = list(rng.choice(docs))
        start = rng.choice([0, rng.randrange(len(tokens) + 1), len(tokens)])
        edit_limit = len(tokens) // 4 + 2
        tokens[start : start + rng.randrange(edit_limit)] = new_words[
            : rng.randrange(edit_limit)
        ]
        docs.append(tokens)
    rng.shuffle(docs)
    return [" ".join(tokens) for tokens in docs]


def signatures(texts, similarity):
    """Return the probe signatures and the index signatures for each text."""
    shingles = similarity.hashed_shingles(pa.array(texts))
    doc_frequencies = Counter(shingles.values.tolist())
    other_doc_counts = np.array(
        [doc_frequencies[value] - 1 for value in shingles.values.tolist()]
    )
    sizes = shingles.lengths
    metadata = {
        "set_no": range(len(texts)),
        "size": sizes,
        "reach": sizes * 100 // similarity.percent,
    }
    block = SetBlock(similarity, pa.record_batch(metadata), shingles, other_doc_counts)
    signature_sets = [[set() for _ in texts], [set() for _ in texts]]
    for by_text, postings in zip(
        signature_sets, (block.probes(), block.index_entries())
    ):
        for row in postings.to_pylist():
            by_text[row["set_no"]].add(row["signature"])
    return signature_sets


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(1, 50), Similarity(2, 90)]
)
@pytest.mark.parametrize("vocabulary", [30, 100_000])
def test_every_similar_pair_shares_a_signature(similarity, vocabulary):
    texts = [text for text in generate_near_duplicates(5, 500, vocabulary) if text]
    texts.sort(key=lambda text: len(get_shingles(text, similarity.shingle_words)))
    shingle_sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    probes, indexed = signatures(texts, similarity)
    pairs = find_similar_pairs(shingle_sets, similarity.percent)
    assert len(pairs) > 100
    assert [
        pair for pair in pairs if probes[pair[0]].isdisjoint(indexed[pair[1]])
    ] == []


def test_probes_exclude_passage_shared_by_all_texts():
    texts = [" ".join(words(200, seed=-1) + words(200, seed)) for seed in range(2, 40)]
    probes, indexed = signatures(texts, Similarity())
    assert all(probes[i].isdisjoint(indexed[j]) for i, j in combinations(range(38), 2))
    assert not indexed[0].isdisjoint(indexed[1])


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(2, 60)])
def test_clusters_match_brute_force(spark, similarity):
    texts = generate_near_duplicates(1, 600)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts).repartition(3), similarity
    )
    assert collect_sorted_rows(clusters_df) == cluster_texts_brute_force(
        texts, similarity
    )


def test_groups_spanning_many_tiles_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(verification, "SETS_PER_FIRST_TILE", 2)
    monkeypatch.setattr(verification, "SETS_PER_LATER_TILE", 8)
    monkeypatch.setattr(frequencies, "_SHINGLES_PER_BUCKET", 100)
    monkeypatch.setattr(frequencies, "_CROWD", 3)
    rng, original = Random(2), words(80, seed=2)
    edited = [
        [w if rng.random() < 0.97 else f"x{n % 40}" for w in original]
        for n in range(250)
    ]
    texts = [
        *map(" ".join, edited),
        *generate_near_duplicates(3, 200),
        *["one of many copies"] * 150,
    ]
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert collect_sorted_rows(clusters_df) == cluster_texts_brute_force(
        texts, Similarity()
    )


def test_handles_edge_case_rows(spark):
    long_doc_words = words(300_000, seed=3)
    rows = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \t\n", 0, 3),
        (4, "Two\vWORDS", 1, 4),
        (5, " two words ", 1, 4),
        (5, " two words ", 1, 4),
        (None, "two words", 1, 4),
        (6, "two\xa0words", 1, 6),
        (7, "É", 1, 7),
        (8, "é", 1, 8),
        (9, "a b c d e f g", 3, 9),
        (10, "a b c d e f g h", 4, 9),
        (11, "a b c d e f", 2, 11),
        (12, "so so so so so so so", 1, 12),
        (13, "so so so so", 1, 13),
        (14, " ".join(long_doc_words), 299_996, 14),
        (15, " ".join(["new"] * 9 + long_doc_words[1000:]), 299_001, 14),
        (None, "nameless", 1, None),
    ]
    ids, texts, *_ = zip(*rows)
    docs_df = with_clashing_columns(
        documents(spark, texts, doc_id=ids), "component_id", "digest"
    )
    actual = Counter(collect_sorted_rows(cluster_near_duplicates(docs_df)))
    assert actual == Counter((doc_id, *expected) for doc_id, _, *expected in rows)


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    texts = [
        "same",
        "same",
        "SAME",
        "same",
        None,
        None,
        "alone",
        "twice",
        "twice",
        "other",
    ]
    ids = [3, 3, 4, None, 5, 5, 6, None, None, 4]
    docs_df = with_clashing_columns(documents(spark, texts, doc_id=ids))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", *INTERNAL_COLUMN_NAMES
    ) == [
        (*row, *["mine"] * len(INTERNAL_COLUMN_NAMES))
        for row in [
            (None, "twice"),
            (3, "same"),
            (4, "other"),
            (5, None),
            (5, None),
            (6, "alone"),
        ]
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, texts):
    assert collect_sorted_rows(cluster_near_duplicates(documents(spark, texts))) == [
        (0, 0, 0)
    ] * len(texts)
