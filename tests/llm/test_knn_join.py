"""Tests that the top-k join matches brute-force scoring and limits data replication."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from permitloom.llm import knn_join
from permitloom.llm.knn_join import quantize, top_k_inner_products
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import with_clashing_columns


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<bigint>")


def find_knn_brute_force(queries, data, k):
    neighbours = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        neighbours += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return neighbours


def clusters(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(12, size=count)] + rng.normal(0, 9, (count, 16))
    ).astype(int)


VECTORS = {
    "clusters": clusters(900),
    "ties": np.random.default_rng(2).integers(-1, 2, (900, 3)),
    "mixed norms": np.random.default_rng(3).integers(-9, 10, (900, 2)) ** 3,
    "a third are copies": np.vstack([clusters(600), np.full((300, 16), 250)]),
    "beyond 53 bits": 10**9 + np.random.default_rng(4).integers(0, 3, (200, 4)),
}


@pytest.mark.parametrize("name", VECTORS)
def test_top_k_matches_brute_force(spark, name):
    data = list(enumerate(VECTORS[name].tolist()))
    result_df = top_k_inner_products(
        table(spark, data[::4]),
        table(spark, data),
        5,
        queries_per_tile=30,
        data_per_tile=200,
    )
    assert collect_sorted_rows(result_df) == find_knn_brute_force(data[::4], data, 5)


def test_clustered_data_is_replicated_to_few_groups(spark, monkeypatch):
    stored_dfs = []
    original_store_step = knn_join.store_step
    monkeypatch.setattr(
        knn_join,
        "store_step",
        lambda df: stored_dfs.append(df) or original_store_step(df),
    )
    data_df = table(spark, enumerate(clusters(2000).tolist()))
    top_k_inner_products(data_df, data_df, 5, queries_per_tile=200)
    replication_factor, max_group_id = (
        stored_dfs[-1]
        .agg(F.avg(F.size("groups")), F.max(F.array_max("groups")))
        .first()
    )
    assert max_group_id >= 10 and replication_factor < 3


def test_handles_edge_case_rows(spark):
    rows = [(0, [1, 1]), (1, [2]), (1, [2]), (1, [3]), (2, [0, 0, 5]), (3, [])]
    invalid_rows = [(4, None), (5, [9, None]), (None, [9, 9])]
    data_df = with_clashing_columns(
        table(spark, rows + invalid_rows), "score", "vector", "cell"
    )
    assert collect_sorted_rows(
        top_k_inner_products(data_df.filter("vec_id in (0, 3, 4, 5)"), data_df, 5)
    ) == [
        *[(0, 1, 1, 2), (0, 2, 2, 0), (0, 3, 3, 0)],
        *[(3, 1, 0, 0), (3, 2, 1, 0), (3, 3, 2, 0)],
    ]


def test_self_match_is_opt_in_and_empty_input_returns_no_rows(spark):
    single_row_df = table(spark, [(1, [2])])
    empty_df = table(spark, [])
    assert collect_sorted_rows(
        top_k_inner_products(single_row_df, single_row_df, 3, skip_own_id=False)
    ) == [(1, 1, 1, 4)]
    for queries_df, data_df in [
        (single_row_df, single_row_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
    ]:
        result_df = top_k_inner_products(queries_df, data_df, 3)
        assert (result_df.columns, collect_sorted_rows(result_df)) == (
            ["query_id", "rank", "vec_id", "score"],
            [],
        )


def test_raises_on_potential_score_overflow(spark):
    large_values_df = table(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(OverflowError):
        top_k_inner_products(large_values_df, large_values_df, 1)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector = [0.5, -0.001, 0.999, float("nan"), float("-inf"), None]
    df = spark.createDataFrame([(vector,)], "vector array<float>")
    assert collect_sorted_rows(df.select(quantize(F.col("vector")))) == [
        ([128, -1, 255, None, None, None],)
    ]
