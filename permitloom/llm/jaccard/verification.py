"""Verify candidates against their texts without enumerating all pairs in large clusters.

Candidates are grouped into neighbourhoods: a hub plus the sets in the posting lists assigned to it.
Only connected components are needed, so sets that are already connected are never compared, and
each text is shuffled once per neighbourhood instead of once per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.llm.blocks import MIB, iter_blocks
from permitloom.llm.jaccard.shingles import Similarity
from permitloom.llm.tables import store_step
from permitloom.operators.components import connected_components

# A tile is the group of sets a task compares at once. These sizes affect performance, not results.
SETS_PER_FIRST_TILE = 64
SETS_PER_LATER_TILE = 512
SHINGLES_PER_TILE = 200_000
GROWTH_PER_PASS = 8


@dataclass
class _TileMember:
    """A set in a tile. Two members are compared only if at least one has ``is_open`` set."""

    tile: str
    is_open: bool
    label: int
    size: int
    reach: int
    text: bytes


def find_verified_components(
    neighbours: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``set_no`` and component ``label`` for each set with a match in its neighbourhoods.

    ``neighbours`` has a (``hub``, ``set_no``) row for every member except the hub. ``sets``
    provides each set's ``size``, ``reach`` and ``text``.

    A neighbourhood that fits in one tile is resolved in a single pass. A larger one is partitioned
    into tiles with the hub replicated to each, which connects most members in linear time. Sets
    still outside its largest component are compared with a growing fraction of the members on each
    pass, so only sets with very few matches are ever compared with all of them.
    """
    set_sizes = sets.select("set_no", "size")
    members = neighbours.join(set_sizes, "set_no")
    tile_counts = store_step(
        _count_required_tiles(members, SETS_PER_FIRST_TILE, "tiles")
    )
    replicated_hubs = tile_counts.select(
        "hub", F.col("hub").alias("set_no"), _explode_buckets("tiles").alias("row")
    )
    bucketed_members = neighbours.join(tile_counts, "hub").select(
        "hub", "set_no", _hash_bucket("tiles").alias("row")
    )
    first_tiles = bucketed_members.union(replicated_hubs).withColumns(
        {"column": F.lit(0), "label": F.col("set_no"), "is_open": F.lit(True)}
    )
    labels = _label_components(_find_verified_edges(first_tiles, sets, similarity))

    multi_tile_hubs = tile_counts.filter(F.col("tiles") > 1).select("hub")
    if multi_tile_hubs.isEmpty():
        return labels
    unresolved = neighbours.join(multi_tile_hubs, "hub").union(
        multi_tile_hubs.select("hub", "hub")
    )
    n_columns = 0
    while True:
        rekeyed = store_step(
            _rekey_by_main_component(unresolved.join(set_sizes, "set_no"), labels)
        )
        grid = store_step(_compute_tile_grid(rekeyed))
        max_columns = grid.agg(F.max("columns")).first()[0]
        if max_columns is None:
            return labels
        n_columns = max(n_columns, 1) * GROWTH_PER_PASS
        edges = _find_verified_edges(
            _build_outsider_tiles(rekeyed, grid, n_columns), sets, similarity
        )
        labels = store_step(_merged(labels, _label_components(edges)))
        if n_columns >= max_columns:
            return labels


def _rekey_by_main_component(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach component labels and replace each hub with its members' most frequent label."""
    labelled = members.join(labels, "set_no", "left").withColumn(
        "label", F.coalesce("label", "set_no")
    )
    label_counts = labelled.groupBy("hub", "label").count()
    main_labels = label_counts.groupBy("hub").agg(
        F.max(F.struct("count", "label"))["label"].alias("main")
    )
    rekeyed = labelled.join(main_labels, "hub").selectExpr(
        "main AS hub", "label", "set_no", "size"
    )
    return rekeyed.distinct()


def _compute_tile_grid(members: DataFrame) -> DataFrame:
    """Size each hub's grid: ``rows`` for sets outside the main component, ``columns`` for all."""
    grid_rows = _count_required_tiles(
        members.filter("label <> hub"), SETS_PER_LATER_TILE, "rows"
    )
    return grid_rows.join(
        _count_required_tiles(members, SETS_PER_LATER_TILE, "columns"), "hub"
    )


def _build_outsider_tiles(
    members: DataFrame, grid: DataFrame, n_columns: int
) -> DataFrame:
    """Build the tiles for every grid row in the first ``n_columns`` columns."""
    members_with_grid = members.drop("size").join(grid, "hub")
    active_columns = F.least("columns", F.lit(n_columns))
    probe_side = members_with_grid.filter("label <> hub").withColumns(
        {"row": _hash_bucket("rows"), "columns": active_columns, "is_open": F.lit(True)}
    )
    target_side = members_with_grid.withColumns(
        {"column": _hash_bucket("columns"), "is_open": F.lit(False)}
    )
    return probe_side.withColumn("column", _explode_buckets("columns")).unionByName(
        target_side.filter(F.col("column") < n_columns).withColumn(
            "row", _explode_buckets("rows")
        )
    )


def _merged(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = labels.join(label_mapping.toDF("label", "new_label"), "label", "left")
    relabelled = joined.select(
        "set_no", F.coalesce("new_label", "label").alias("label")
    )
    return relabelled.union(label_mapping).distinct()


def _count_required_tiles(
    members: DataFrame, sets_per_tile: int, name: str
) -> DataFrame:
    n_tiles = F.greatest(
        F.count("*") / sets_per_tile, F.sum("size") / SHINGLES_PER_TILE
    )
    return members.groupBy("hub").agg(
        F.least(F.ceil(n_tiles), F.count("*")).alias(name)
    )


def _hash_bucket(count_col: str) -> Column:
    return F.pmod(F.xxhash64("hub", "set_no"), F.col(count_col))


def _explode_buckets(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _label_components(edges: DataFrame) -> DataFrame:
    return store_step(connected_components(edges).toDF("set_no", "label"))


def _find_verified_edges(
    tiles: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_blocks(batches, MIB)
        rows = (
            _TileMember(*row)
            for block in blocks
            for row in zip(*block.to_pydict().values())
        )
        edges = [
            {"a": src, "b": dst}
            for _, members in groupby(rows, lambda member: member.tile)
            for src, dst in _iter_spanning_edges(list(members), similarity)
        ]
        yield pa.RecordBatch.from_pylist(
            edges, pa.schema({"a": pa.int64(), "b": pa.int64()})
        )

    match_likelihood_order = (F.col("size") - F.col("reach"), "set_no")
    return (
        tiles.join(sets.select("set_no", "size", "reach", "text"), "set_no")
        .withColumn("tile", F.concat_ws("/", "hub", "row", "column"))
        .withColumn("text", F.make_valid_utf8("text").cast("binary"))
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("is_open"), *match_likelihood_order)
        .select([field.name for field in fields(_TileMember)])
        .mapInArrow(verify_tiles, "a bigint, b bigint")
    )


def _iter_spanning_edges(
    members: list[_TileMember], similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Compare each ``is_open`` member with later members and yield edges that merge components.

    Each set is delta-encoded as its symmetric difference from the smallest set. Two deltas have
    the same symmetric difference as their sets, and are much smaller for near-duplicates.
    """
    base_shingles = similarity.shingles(
        min(members, key=lambda member: member.size).text
    )
    get_delta = cache(lambda i: base_shingles ^ similarity.shingles(members[i].text))

    def count_differences(i: int, j: int) -> int:
        left_delta = get_delta(i)
        right_delta = get_delta(j)
        return len(left_delta) + len(right_delta) - 2 * len(left_delta & right_delta)

    components = {member.label: {member.label} for member in members}
    for i, left in enumerate(members):
        if not left.is_open:
            return
        for j, right in enumerate(members[i + 1 :], i + 1):
            if (
                right.size <= left.reach
                and left.size <= right.reach
                and right.label not in components[left.label]
                and count_differences(i, j)
                <= similarity.max_difference(left.size, right.size)
            ):
                smaller, larger = sorted(
                    (components[left.label], components[right.label]), key=len
                )
                larger |= smaller
                components.update(dict.fromkeys(smaller, larger))
                yield left.label, right.label
