"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the row key and
the child's name, scaled by its subtree weight. The lowest score is selected (Weil et al., SC 2006).
Scores are independent of siblings, so rows move only into or out of subtrees whose weight changed.
"""

import json
import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permitloom import settings
from permitloom.llm.blocks import unique_column_name, with_struct_fields

# Approximate number of hash slices per shuffle task when assigning slots.
_SLICES_PER_TASK = 16


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree that receives rows in proportion to its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0

    @property
    def path(self) -> tuple:
        """The path from the root of the tree to this shard."""
        return self.generation, self.region, self.rack, self.number


class ShardTree:
    """A weighted hierarchy of shards that rows can be assigned to.

    Increasing a rack's weight moves rows onto all of its shards. To avoid this when scaling out,
    ``grown`` puts new shards in a separate subtree (a generation) that is selected before the
    region. Rows then move only to the new shards, regardless of their region or rack.
    """

    def __init__(self, shards: Iterable[Shard]):
        self.shards = tuple(shards)
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("Weights must be finite, not negative, and not all zero")
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Shard numbers must differ")

    @classmethod
    def even(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> "ShardTree":
        """Build a balanced tree of equally weighted shards, numbered from 0."""
        shards_per_region = racks_per_region * shards_per_rack
        return cls(
            Shard(
                shard_id,
                f"region-{shard_id // shards_per_region}",
                f"rack-{shard_id // shards_per_rack}",
            )
            for shard_id in range(regions * shards_per_region)
        )

    def grown(self, *new_shards: Shard) -> "ShardTree":
        """Return a tree with additional shards, which take rows evenly from the existing ones."""
        generation = max(shard.generation for shard in self.shards) + 1
        return ShardTree(
            [
                *self.shards,
                *(replace(shard, generation=generation) for shard in new_shards),
            ]
        )

    def reweighted(self, weights: dict[int, float]) -> "ShardTree":
        """Return a tree with new weights for the given shard numbers; weight 0 drains a shard."""
        return ShardTree(
            replace(shard, weight=weights.get(shard.number, shard.weight))
            for shard in self.shards
        )

    def place(self, key: Column) -> Column:
        """Return the key's ``region``, ``rack`` and ``shard``, skipping unselected subtrees."""
        active_shards = [shard for shard in self.shards if shard.weight]
        key_hash = F.xxhash64(key.cast("string"))
        level_paths, node_index = [()], F.lit(0)
        for depth in range(1, len(active_shards[0].path) + 1):
            weights = Counter()
            for shard in active_shards:
                weights[shard.path[:depth]] += shard.weight
            children = {parent: [] for parent in level_paths}
            for index, (path, weight) in enumerate(weights.items()):
                child = {
                    "node": index,
                    "name": json.dumps(path),
                    "weight": float(weight),
                }
                children[path[:-1]].append(child)
            children_by_parent = _nested_literal(
                list(children.values()),
                "array<array<struct<node:int,name:string,weight:double>>>",
            )
            level_paths, node_index = list(weights), _select_child_by_hash(
                children_by_parent[node_index], key_hash
            )
        leaves = [
            dict(zip(("region", "rack", "shard"), path[1:])) for path in level_paths
        ]
        return _nested_literal(
            leaves, "array<struct<region:string,rack:string,shard:int>>"
        )[node_index]


def assign_shards(
    df: DataFrame, tree: ShardTree, *, key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, a contiguous 0-based index per shard.

    The shard depends only on the tree and the string value of ``key``, so rows with equal keys,
    including null keys, are co-located. Slots are ordered by a hash of ``row_id``, giving each
    shard a reproducible pseudorandom order. Rows with duplicate or null IDs get consecutive slots
    in arbitrary order. No other column affects the assignment.

    Slots are assigned in parallel over slices of that hash range, which tolerates any key skew.
    The size of the broadcast slice offsets is bounded by the shard and task counts.
    """
    assigned_df = with_struct_fields(df, tree.place(F.col(key))).drop("slot")
    slice_col = unique_column_name(assigned_df, "slice")
    offset_col = unique_column_name(assigned_df, "before")
    row_hash = F.xxhash64(F.lit("slot"), F.col(row_id))
    n_slices = _SLICES_PER_TASK * settings.shuffle_partitions(df.sparkSession)
    slice_bits = max(n_slices // len(tree.shards), _SLICES_PER_TASK).bit_length()
    sliced_df = assigned_df.withColumn(
        slice_col, F.shiftright(row_hash, 64 - slice_bits)
    )

    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy(slice_col))
    counts_df = sliced_df.groupBy("shard", slice_col).count()
    offsets_df = counts_df.select(
        "shard", slice_col, (running_total - F.col("count")).alias(offset_col)
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy("shard", slice_col).orderBy(row_hash, row_id)
    )
    return (
        sliced_df.join(F.broadcast(offsets_df), ["shard", slice_col])
        .withColumn("slot", F.col(offset_col) + slice_row_number - 1)
        .drop(slice_col, offset_col)
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, one new partition directory per shard."""
    partition_cols = ["region", "rack", "shard"]
    assigned_df.sortWithinPartitions(*partition_cols, "slot").write.parquet(
        path, partitionBy=partition_cols
    )


def _select_child_by_hash(children: Column, key_hash: Column) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, child["name"]), 12) + 0.5
        ) / 2**52
        score = -F.log(uniform) / child["weight"]
        return F.struct(score.alias("time"), child["node"].alias("node"))

    return F.array_min(F.transform(children, score_child))["node"]


def _nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses only once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
