"""Exact top-k inner-product search over integer vectors, implemented as a Voronoi kNN join.

Query and data vectors are assigned to their nearest pivots. Per-cell distance summaries bound the
search radius of each cell's queries. Nearby query cells are grouped, and only the data within a
group's bounds is replicated to it. Each group is split into tiles of bounded size, even when many
vectors are identical, and each tile is scored by matrix multiplication.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    xxhash64,
)

from starcast.llm import voronoi
from starcast.llm.batches import (
    Batches,
    flatten_lists,
    list_array,
    sizes_to_offsets,
    run_starts,
)
from starcast.operators.ranking import top_k
from starcast.scratch import materialize, materialize_all

# Maximum number of pivots sampled from the data. This also bounds the size of all summaries.
MAX_PIVOTS = 2048
# Maximum number of elements in any single matrix within a task.
MATRIX_CELLS = 2**20

_LONG = np.iinfo(np.int64)
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"

VectorTransform = Callable[[np.ndarray], np.ndarray]


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_valid = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_valid).select("vec_id", vector.alias("vector"))


def find_top_matches(
    queries: DataFrame, data: DataFrame, k: int, group_size: int = 2048
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. A query never matches its own id, ties go
    to the smaller id, and all candidates are returned if there are fewer than ``k``. Rows with a
    null id, vector or component are dropped; for duplicate ids, the greatest vector is kept.
    Shorter vectors are zero-padded, and scores saturate at 64 bits. If either input is empty, so is
    the result. About ``group_size`` queries share one replica of their candidate data.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, data = materialize_all(
        _deduplicate_vectors(queries), _deduplicate_vectors(data)
    )
    (n_queries, query_dim, _), (n_data, data_dim, max_norm) = _compute_vector_stats(
        queries
    ), _compute_vector_stats(data)
    if not (n_queries and n_data):
        return _rank_matches(data.sparkSession.createDataFrame([], _MATCH_SCHEMA), k)

    dim = max(query_dim, data_dim, 1)
    n_groups = ceil(n_queries / group_size)
    lift = partial(voronoi.lift_data, longest=max_norm)
    pivots = lift(
        _sample_vectors(data, min(max(isqrt(n_data), n_groups), MAX_PIVOTS), dim)
    )
    assigned_queries = materialize(_assign_cells(queries, pivots, voronoi.lift_queries))
    # Use k + 1 because one of the nearest neighbors may be the query itself.
    bounds = _compute_bounds(
        assigned_queries, _assign_cells(data, pivots, lift), pivots, k + 1
    )

    cell_to_group = voronoi.distances(pivots, pivots[:n_groups]).argmin(axis=1)
    grouped_queries = assigned_queries.withColumn(
        "group", lit(cell_to_group)[col("cell")]
    )
    replicated_data = _replicate(data, bounds, cell_to_group[bounds.cells], lift)
    return _rank_matches(
        _search_tiles(grouped_queries, replicated_data, k, group_size, dim), k
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    valid_rows = rows.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
    return valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(col("vector").cast("array<bigint>")).alias("vector")
    )


def _compute_vector_stats(rows: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return tuple(
        rows.select(
            count("*"), F.max(F.size("vector")), sqrt(F.max(squared_norm))
        ).first()
    )


def _sample_vectors(data: DataFrame, size: int, dim: int) -> np.ndarray:
    sample = data.orderBy(xxhash64("vec_id")).limit(size).toArrow()
    return _to_matrix(sample["vector"].combine_chunks(), dim)


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), dim), dtype=np.int64)
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix


def _iter_point_chunks(
    batches: Batches, pivots: np.ndarray, lift: VectorTransform
) -> Iterator[tuple]:
    """Yield chunks small enough to compare against all pivots, each with its lifted points."""
    chunk_size = max(MATRIX_CELLS // max(pivots.shape), 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            yield chunk, lift(_to_matrix(chunk["vector"], pivots.shape[1] - 1))


def _assign_cells(
    rows: DataFrame, pivots: np.ndarray, lift: VectorTransform
) -> DataFrame:
    """Add the ``cell`` of each row's nearest pivot and the ``distance`` to that pivot."""

    def assign_nearest_pivot(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk, points in _iter_point_chunks(batches, pivots, lift):
            distances = voronoi.distances(points, pivots)
            chunk = chunk.append_column(
                "cell", pa.array(distances.argmin(axis=1), pa.int32())
            )
            yield chunk.append_column("distance", pa.array(distances.min(axis=1)))

    return rows.mapInArrow(
        assign_nearest_pivot, f"{rows.schema.toDDL()}, cell int, distance double"
    )


def _compute_bounds(
    queries: DataFrame, data: DataFrame, pivots: np.ndarray, n_neighbors: int
) -> voronoi.Bounds:
    radii = queries.groupBy("cell").agg(F.max("distance").alias("distance")).toArrow()
    closest = top_k(
        data.select("cell", "distance"), "cell", ["distance"], n_neighbors
    ).toArrow()
    summaries = (
        (table["cell"].to_numpy(), table["distance"].to_numpy())
        for table in (radii, closest)
    )
    return voronoi.Bounds.from_summaries(pivots, *summaries, n_neighbors)


def _replicate(
    data: DataFrame,
    bounds: voronoi.Bounds,
    cell_to_group: np.ndarray,
    lift: VectorTransform,
) -> DataFrame:
    """Replicate each data row to every ``group`` with a query cell that it is a candidate for."""
    order = np.argsort(cell_to_group)
    group_starts = np.flatnonzero(run_starts(cell_to_group[order]))
    groups = cell_to_group[order][group_starts]

    def assign_groups(batches: Batches) -> Iterator[pa.RecordBatch]:
        gaps = bounds.gaps()
        for chunk, points in _iter_point_chunks(batches, bounds.pivots, lift):
            cell_mask = bounds.needed_by(points, gaps)[:, order]
            group_mask = np.logical_or.reduceat(cell_mask, group_starts, axis=1)
            group_lists = list_array(
                groups[np.nonzero(group_mask)[1]],
                sizes_to_offsets(group_mask.sum(axis=1)),
            )
            yield chunk.append_column("groups", group_lists)

    with_groups = materialize(
        data.mapInArrow(assign_groups, f"{data.schema.toDDL()}, groups array<bigint>")
    )
    return with_groups.select("vec_id", "vector", explode("groups").alias("group"))


def _search_tiles(
    queries: DataFrame, data: DataFrame, k: int, group_size: int, dim: int
) -> DataFrame:
    """Find the top ``k`` matches for every (query slice, data slice) pair within each group."""

    def count_slices(rows: DataFrame, side: str, size: int) -> DataFrame:
        return rows.groupBy("group").agg(
            F.ceil(count("*") / size).alias(f"{side}_slices")
        )

    slice_counts = count_slices(queries, "query", group_size).join(
        count_slices(data, "data", max(MATRIX_CELLS // dim, 1)), "group"
    )
    # Safe to broadcast: there are no more groups than pivots.
    slice_counts = broadcast(materialize(slice_counts))

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return rows.join(slice_counts, "group").select(
            "group",
            "vec_id",
            "vector",
            pmod(xxhash64("vec_id"), col(f"{side}_slices")).alias(f"{side}_slice"),
            _explode_slice_ids(col(f"{other_side}_slices")).alias(
                f"{other_side}_slice"
            ),
        )

    tile_keys = ["group", "query_slice", "data_slice"]
    query_tiles = assign_tiles(queries, "query", "data")
    data_tiles = assign_tiles(data, "data", "query")
    cogrouped = query_tiles.groupBy(*tile_keys).cogroup(data_tiles.groupBy(*tile_keys))
    return cogrouped.applyInArrow(
        lambda left, right: _top_k_in_tile(left, right, k, dim), _MATCH_SCHEMA
    )


def _explode_slice_ids(n_slices: Column) -> Column:
    return explode(sequence(lit(0), n_slices - 1))


def _top_k_in_tile(queries: pa.Table, data: pa.Table, k: int, dim: int) -> pa.Table:
    empty = np.empty(0, dtype=np.int64)
    matches = [(empty, empty, empty)]
    if len(queries) and len(data):
        data = data.sort_by("vec_id")
        ids = data["vec_id"].to_numpy()
        query_matrix, data_matrix = (
            _to_matrix(side["vector"].combine_chunks(), dim) for side in (queries, data)
        )
        kth = max(len(ids) - k - 1, 0)
        for query_id, scores in zip(
            queries["vec_id"].to_numpy(), _score_rows(query_matrix, data_matrix)
        ):
            top_indexes = np.flatnonzero(scores >= np.partition(scores, kth)[kth])
            top_indexes = top_indexes[ids[top_indexes] != query_id]
            top_indexes = top_indexes[
                np.argsort(~scores[top_indexes], kind="stable")[:k]
            ]
            matches.append(
                (
                    np.full(len(top_indexes), query_id),
                    ids[top_indexes],
                    scores[top_indexes],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )


def _score_rows(queries: np.ndarray, data: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each query's exact inner products, using floating point when it is lossless."""
    query_matrix = queries.astype(float)
    data_matrix = data.astype(float)
    fits_float = (
        np.abs(query_matrix).sum(axis=1).max() * np.abs(data_matrix).max() < 2**52
    )
    if not fits_float:
        query_matrix = queries.astype(object)
        data_matrix = data.astype(object)
    chunk_size = max(MATRIX_CELLS // len(data), 1)
    for start in range(0, len(queries), chunk_size):
        scores = query_matrix[start : start + chunk_size] @ data_matrix.T
        yield from (scores if fits_float else scores.clip(_LONG.min, _LONG.max)).astype(
            np.int64
        )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_k(matches, "query_id", [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")
