"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitloom.operators.skew import lookup_join
from permitloom.sources.outputs import materialize

# Bounds memory per task: one million edges at Spark's default Arrow batch size.
ARROW_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another by the edges ``(a, b)``.

    Nodes are integers, and each component is labelled with one of its nodes. Each pass assigns
    every node a leader, the lowest-ranked node reachable from it within any single task, and
    contracts the edges onto those leaders. Re-randomising the ranks removes at least a constant
    fraction of the nodes per pass, so even a long chain takes O(log n) passes, each smaller than
    the last. No pass collects a node's adjacency list, and each is materialized, so losing an
    executor costs at most one pass.
    """
    edges = materialize(_deduplicate_edges(edges, "a", "b"))
    leaders_by_pass = []
    while not edges.isEmpty():
        leaders_by_pass.append(
            materialize(_find_leaders(edges, pass_no=len(leaders_by_pass)))
        )
        edges = materialize(_contract_edges(edges, leaders_by_pass[-1]))

    labels = (leaders_by_pass.pop() if leaders_by_pass else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leaders_by_pass):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = lookup_join(
            leaders, leader_labels, ["leader"], row_id=["node"]
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels


def _find_leaders(edges: DataFrame, pass_no: int) -> DataFrame:
    def find_roots(endpoints: np.ndarray) -> np.ndarray:
        """Run union-find on a 2 x N edge array, returning each node's lowest reachable index."""
        root = np.arange(endpoints.max() + 1)
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        return root

    def find_chunk_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, ARROW_BATCHES_PER_CHUNK)):
            a, b, rank_a, rank_b = pa.Table.from_batches(chunk).columns
            ranks = np.concatenate([rank_a, rank_b])
            _, first_indices, inverse = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            nodes_by_rank = np.concatenate([a, b])[first_indices]
            leaders = nodes_by_rank[find_roots(inverse.reshape(2, -1))]
            yield pa.record_batch([nodes_by_rank, leaders], ["node", "leader"])

    rank = {
        column: F.xxhash64(F.lit(pass_no), column) for column in ("a", "b", "leader")
    }
    return (
        edges.select("a", "b", rank["a"].alias("rank_a"), rank["b"].alias("rank_b"))
        .mapInArrow(find_chunk_leaders, "node bigint, leader bigint")
        .groupBy("node")
        .agg(F.min_by("leader", rank["leader"]).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges
    for endpoint in ("a", "b"):
        endpoint_leaders = leaders.toDF(endpoint, f"leader_{endpoint}")
        joined = lookup_join(
            joined, endpoint_leaders, [endpoint], row_id=["a", "b"], probed=edges
        )
    return _deduplicate_edges(joined, "leader_a", "leader_b")


def _deduplicate_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    low = F.least(a, b).cast("bigint")
    high = F.greatest(a, b).cast("bigint")
    return (
        edges.filter(F.col(a) != F.col(b))
        .select(low.alias("a"), high.alias("b"))
        .distinct()
    )
