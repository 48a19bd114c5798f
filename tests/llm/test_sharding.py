"""Tests for weighted shard assignment and for rebalancing when weights change."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from permitloom.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.helpers import configured, collect_sorted_rows
from tests.llm.corpus import INTERNAL_COLUMN_NAMES, documents, with_clashing_columns

TREE = ShardTree.even(regions=3, racks_per_region=2, shards_per_rack=2)
NUM_KEYS = 40_000


def get_shard_moves(
    spark, old_tree: ShardTree, new_tree: ShardTree
) -> list[tuple[int, int]]:
    old_shard, new_shard = (
        tree.place(F.col("id"))["shard"] for tree in (old_tree, new_tree)
    )
    return collect_sorted_rows(
        spark.range(NUM_KEYS)
        .select(old_shard.alias("old"), new_shard.alias("new"))
        .filter("old <> new")
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = TREE.reweighted({0: 4.0, 5: 0.5, 7: 0})
    sizes = dict(
        collect_sorted_rows(
            spark.range(NUM_KEYS).groupBy(tree.place(F.col("id"))["shard"]).count()
        )
    )
    total_weight = sum(shard.weight for shard in tree.shards)
    expected = {
        shard.number: NUM_KEYS * shard.weight / total_weight
        for shard in tree.shards
        if shard.weight
    }
    assert sizes == pytest.approx(expected, rel=0.08)


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    tree = TREE
    for shard_id, location in enumerate(
        [("region-0", "rack-0"), ("region-1", "new"), ("x", "y")], 12
    ):
        tree, previous_tree = tree.grown(Shard(shard_id, *location)), tree
        moves = get_shard_moves(spark, previous_tree, tree)
        assert {new for _, new in moves} == {shard_id}
        assert len(moves) == pytest.approx(NUM_KEYS / (shard_id + 1), rel=0.08)


def test_rows_move_only_into_subtree_with_increased_weight(spark):
    moves = set(get_shard_moves(spark, TREE, TREE.reweighted({0: 3.0})))
    cross_region_moves = {(old, new) for old in range(4, 12) for new in range(4)}
    cross_rack_moves = {(old, new) for old in (2, 3) for new in (0, 1)}
    assert moves == cross_region_moves | cross_rack_moves | {(1, 0)}


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    assert set(get_shard_moves(spark, TREE, TREE.reweighted({0: 1.5, 1: 0.5}))) == {
        (1, 0)
    }


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(5000).withColumn("source", F.least(F.col("id") % 90, F.lit(60)))
    assignments = collect_sorted_rows(
        assign_shards(df, TREE, key="source", row_id="id"), "shard", "slot", "id"
    )
    sizes = Counter(shard for shard, _, _ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    ]
    assert len({shard for shard, _, row_id in assignments if row_id % 90 >= 60}) == 1
    with configured(spark, {"spark.sql.shuffle.partitions": "50"}):
        repartitioned_df = assign_shards(
            df.repartition(3), TREE, key="source", row_id="id"
        )
        assert (
            collect_sorted_rows(repartitioned_df, "shard", "slot", "id") == assignments
        )


def test_preserves_edge_case_rows_and_columns(spark):
    docs_df = documents(
        spark, [None, "", "x" * 10**6, "x" * 10**6], doc_id=[None, None, 1, 1]
    )
    assigned_df = assign_shards(with_clashing_columns(docs_df, "SHARD", "slot"), TREE)
    assert collect_sorted_rows(assigned_df, "doc_id", "slot") == [
        (None, 0),
        (None, 1),
        (1, 0),
        (1, 1),
    ]
    assert collect_sorted_rows(assigned_df, "doc_id", "text") == collect_sorted_rows(
        docs_df
    )
    assert set(collect_sorted_rows(assigned_df, *INTERNAL_COLUMN_NAMES)) == {
        ("mine",) * len(INTERNAL_COLUMN_NAMES)
    }
    assert assign_shards(documents(spark, []), TREE).isEmpty()


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    assigned_df = assign_shards(documents(spark, ["text"] * 200), TREE)
    write_shards(assigned_df, str(tmp_path / "shards"))
    shard_df = spark.read.parquet(
        f"{tmp_path}/shards/region=region-1/rack=rack-2/shard=5"
    )
    assert collect_sorted_rows(shard_df) == collect_sorted_rows(
        assigned_df.filter("shard = 5"), "doc_id", "text", "slot"
    )


@pytest.mark.parametrize(
    "shards", [[], [Shard(0, "a", "b", -1)], [Shard(0, "a", "b")] * 2]
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
