"""An exact k-nearest-neighbour join on Voronoi cells (Lu, Shen, Chen and Ooi, VLDB 2012).

The inner product is not a distance metric, so all vectors are mapped onto a unit sphere: queries
by normalisation, data vectors by scaling and appending a component. On the sphere, a smaller
distance means a higher inner product. Distances are only used for partitioning and pruning; scores
are exact integers.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permitloom.llm.arrays import Ragged
from permitloom.llm.blocks import (
    apply_block_kernel,
    build_struct_array,
    with_struct_fields,
)
from permitloom.llm.tables import store_step

_MATCHES = "query_id bigint, vec_id bigint, score bigint"
_QUERIES_PER_PRODUCT = 256
_ROWS_PER_PRODUCT = 2048
# Tolerance well above the floating-point error of a distance on the unit sphere.
_SLACK = 1e-4


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Non-finite values become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    skip_own_id: bool = True,
    max_pivots: int = 1024,
    queries_per_tile: int = 4096,
    data_per_tile: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` top matches per query as query_id, rank (1-based), vec_id and score.

    Both tables must have integer ids and components. Ties go to the smaller id. Rows with a null
    id, vector or component are dropped. Rows are deduplicated by id, keeping the vector that sorts
    first. Shorter vectors are zero-padded and other columns are ignored. Raises ``OverflowError``
    if scores could exceed 64 bits.

    Cells are combined into groups of about ``queries_per_tile`` queries, and each group receives
    only the data that its distance bounds cannot prune. Oversized cells and each group's data are
    hash-partitioned, so a task holds one tile regardless of skew. Only the pivots and ``k + 1``
    distances per pivot are collected. If the vectors are not clustered, nothing is pruned and
    every group is compared with all the data.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, data = (
        store_step(_get_valid_vectors(df, vec_id, vector)) for df in (queries, data)
    )
    (n_queries, query_width, query_norm), (n_data, data_width, data_norm) = (
        _compute_vector_stats(queries),
        _compute_vector_stats(data),
    )
    if not n_queries or not n_data:
        return _rank_top_k(data.sparkSession.createDataFrame([], _MATCHES), k)
    if query_norm * data_norm >= 2**63 * (1 - _SLACK):
        raise OverflowError("The inner products of these vectors may not fit 64 bits")

    sphere = _SphereTransform(max(data_width, query_width), max(data_norm, 1.0))
    pivots_per_side = max(min(max_pivots, math.isqrt(4 * n_data)) // 2, 1)
    pivots = [
        sphere.of_queries(_sample_vectors(queries, pivots_per_side)),
        sphere.of_data(_sample_vectors(data, pivots_per_side)),
    ]
    cells = _VoronoiCells(sphere, np.unique(np.vstack(pivots), axis=0))
    queries = store_step(with_struct_fields(queries, cells.nearest(sphere.of_queries)))
    groups = cells.grouped(queries, data, k + skip_own_id, queries_per_tile)
    data = store_step(data.withColumn("groups", groups.needing_each_row()))
    data = data.select("id", "vector", F.explode("groups").alias("group"))

    data_counts = dict(data.groupBy("group").count().collect())
    grid_rows = F.lit([math.ceil(size / queries_per_tile) for size in groups.sizes])
    grid_columns = F.lit(
        [
            math.ceil(data_counts[group] / data_per_tile)
            for group in range(len(groups.sizes))
        ]
    )
    queries = queries.withColumn("group", F.lit(groups.of_cell.tolist())[F.col("cell")])
    query_tiles = _replicate_to_tiles(
        queries, one_of=("row", grid_rows), each_of=("column", grid_columns)
    )
    data_tiles = _replicate_to_tiles(
        data, one_of=("column", grid_columns), each_of=("row", grid_rows)
    )
    exact_dtype = np.float64 if query_norm * data_norm < 2**52 else np.int64

    def search_tile(tile_queries: pa.Table, tile_data: pa.Table) -> pa.Table:
        return _top_k_in_tile(
            tile_queries, tile_data, k, skip_own_id, sphere.width, exact_dtype
        )

    return _rank_top_k(
        query_tiles.cogroup(data_tiles).applyInArrow(search_tile, _MATCHES), k
    )


@dataclass(frozen=True)
class _SphereTransform:
    """Maps vectors onto the unit sphere, given the maximum ``width`` and maximum data ``norm``."""

    width: int
    norm: float

    def of_queries(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.width + 1, np.float64)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)

    def of_data(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.width + 1, np.float64) / self.norm
        points[:, -1] = np.sqrt(np.maximum(1 - np.vecdot(points, points), 0))
        return points


@dataclass(frozen=True)
class _CellGroups:
    """The cells that contain queries, ordered by group, with each pivot's search radius."""

    sphere: _SphereTransform
    pivots: np.ndarray
    radii: np.ndarray
    starts: list[int]
    sizes: list[int]
    of_cell: np.ndarray

    def needing_each_row(self) -> Column:
        """Return the groups for which each data row is a candidate neighbour."""

        def assign_groups(vectors: pa.Array) -> pa.Array:
            in_radius = (
                _compute_pivot_distances(self.sphere.of_data(vectors), self.pivots)
                <= self.radii
            )
            row_ids, group_ids = np.nonzero(
                np.logical_or.reduceat(in_radius, self.starts, axis=1)
            )
            return Ragged.of_rows(
                group_ids.astype(np.int32), row_ids, len(vectors)
            ).to_lists()

        return apply_block_kernel(
            assign_groups, "array<int>", F.col("vector"), _block_bytes(self.sphere)
        )


@dataclass(frozen=True)
class _VoronoiCells:
    """The Voronoi cells defined by a set of pivots on the sphere."""

    sphere: _SphereTransform
    pivots: np.ndarray

    def nearest(self, to_sphere) -> Column:
        """Return each vector's ``cell`` and its ``distance`` to that cell's pivot."""

        def assign_cells(vectors: pa.Array) -> pa.Array:
            distances = _compute_pivot_distances(to_sphere(vectors), self.pivots)
            return build_struct_array(
                cell=distances.argmin(1).astype(np.int32), distance=distances.min(1)
            )

        schema = "cell int, distance double"
        return apply_block_kernel(
            assign_cells, schema, F.col("vector"), _block_bytes(self.sphere)
        )

    def grouped(
        self, queries: DataFrame, data: DataFrame, n_neighbours: int, group_size: int
    ) -> _CellGroups:
        """Compute search radii from per-cell statistics and greedily group neighbouring cells."""
        cell_stats = queries.groupBy("cell").agg(F.count("*"), F.max("distance"))
        cell_ids, n_queries, cell_radii = map(
            np.array, zip(*sorted(cell_stats.collect()))
        )
        pivot_distances = _compute_pivot_distances(self.pivots[cell_ids], self.pivots)
        # A query's k-th neighbour is at most cell radius + reach away from it, so by the triangle
        # inequality every neighbour is within 2 * cell radius + reach of the pivot.
        search_radii = (
            2 * cell_radii + self._reach(pivot_distances, data, n_neighbours) + _SLACK
        )

        order = [0]
        unvisited = list(range(1, len(cell_ids)))
        while unvisited:
            order.append(
                unvisited.pop(pivot_distances[order[-1], cell_ids[unvisited]].argmin())
            )
        starts = []
        sizes = []
        cell_to_group = np.zeros(len(self.pivots), int)
        for position, cell_index in enumerate(order):
            if not sizes or sizes[-1] + n_queries[cell_index] > group_size:
                starts.append(position)
                sizes.append(0)
            sizes[-1] += int(n_queries[cell_index])
            cell_to_group[cell_ids[cell_index]] = len(sizes) - 1
        return _CellGroups(
            self.sphere,
            self.pivots[cell_ids[order]],
            search_radii[order],
            starts,
            sizes,
            cell_to_group,
        )

    def _reach(
        self, pivot_distances: np.ndarray, data: DataFrame, n_neighbours: int
    ) -> np.ndarray:
        """Return a radius per given pivot covering ``n_neighbours`` data rows, or all if fewer."""
        rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
        assigned = with_struct_fields(data, self.nearest(self.sphere.of_data))
        ranked = assigned.select("cell", "distance", rank.alias("rank"))
        closest = ranked.filter(F.col("rank") <= n_neighbours).toArrow()
        cell_ids = closest["cell"].to_numpy()
        distances = closest["distance"].to_numpy()
        kth = min(n_neighbours, len(cell_ids)) - 1
        return np.array(
            [
                np.partition(row[cell_ids] + distances, kth)[kth]
                for row in pivot_distances
            ]
        )


def _get_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    return (
        df.select(
            F.col(vec_id).cast("bigint").alias("id"),
            F.col(vector).cast("array<bigint>").alias("vector"),
        )
        .groupBy("id")
        .agg(
            F.min(F.when(~F.exists("vector", F.isnull), F.col("vector"))).alias(
                "vector"
            )
        )
        .dropna()
    )


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum norm."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.agg(
        F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
    ).first()


def _sample_vectors(df: DataFrame, sample_size: int) -> pa.Array:
    return (
        df.orderBy(F.xxhash64("id"))
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )


def _replicate_to_tiles(
    df: DataFrame, one_of: tuple[str, Column], each_of: tuple[str, Column]
):
    """Hash-partition rows along one axis of their group's grid and replicate along the other."""
    (hash_axis, n_buckets), (replica_axis, n_replicas), group = (
        one_of,
        each_of,
        F.col("group"),
    )
    return (
        df.select("id", "vector", "group")
        .withColumn(hash_axis, F.pmod(F.xxhash64("id"), n_buckets[group]).cast("int"))
        .withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), n_replicas[group] - 1))
        )
        .groupBy("group", "row", "column")
    )


def _top_k_in_tile(
    queries: pa.Table,
    data: pa.Table,
    k: int,
    skip_own_id: bool,
    width: int,
    exact_dtype: type,
) -> pa.Table:
    data = data.sort_by("id")
    data_ids = data["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    data_matrix = _to_matrix(data["vector"].combine_chunks(), width, exact_dtype)
    query_matrix = _to_matrix(queries["vector"].combine_chunks(), width, exact_dtype)
    masked_score = np.iinfo(np.int64).min
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(query_matrix), _QUERIES_PER_PRODUCT):
        batch_ids = query_ids[start : start + _QUERIES_PER_PRODUCT]
        scores = query_matrix[start : start + _QUERIES_PER_PRODUCT] @ data_matrix.T
        if skip_own_id:
            scores[batch_ids[:, None] == data_ids] = masked_score
        for _ in range(min(k, len(data_ids))):
            # On ties, argmax returns the first index, which has the smallest id.
            best = np.arange(len(batch_ids)), scores.argmax(axis=1)
            matches = np.array(
                [batch_ids, data_ids[best[1]], scores[best].astype(np.int64)]
            )
            results.append(matches[:, matches[2] != masked_score])
            scores[best] = masked_score
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _to_matrix(vectors: pa.Array, width: int, dtype: type) -> np.ndarray:
    rows = Ragged.of_lists(vectors)
    matrix = np.zeros((len(rows), width), dtype)
    matrix[np.arange(width) < rows.lengths[:, None]] = rows.values
    return matrix


def _compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.vecdot(points, points)[:, None]
        + np.vecdot(pivots, pivots)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _block_bytes(sphere: _SphereTransform) -> int:
    return 8 * (sphere.width + 1) * _ROWS_PER_PRODUCT
