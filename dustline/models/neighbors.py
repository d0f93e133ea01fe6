"""Approximate nearest neighbor search with an inverted file (IVF) index.

Vectors are assigned to the cell of their nearest center, and the cell count grows with the fleet.
Each query probes its own cell first. The distance to the neighbors found there is used to prune
cells whose boundary is farther away, so the number of probes adapts to each query. Large cells are
split into tiles, and only each tile's best matches are materialized as rows.
"""

import math

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, pandas_udf, xxhash64

from dustline.functions.sql import exprs
from dustline.models.kmeans import (
    blocks,
    nearest_centers,
    refine_centers,
    squared_distances,
)
from dustline.operators.joins import disable_broadcast, broadcast_if_small
from dustline.session import checkpoint_dataframe

TILE_ROWS = 3_000
SEARCH_RADIUS_FACTOR = 0.35

_MIN_CELL_SIZE = 64
_SAMPLE_PER_CELL = 24
_MATCH_SCHEMA = "device string, neighbor string, distance double"


def nearest_neighbors(
    profiles: DataFrame,
    k: int = 3,
    reach: float = SEARCH_RADIUS_FACTOR,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each ``device`` by ``profile``, with exact distances.

    Another cell is probed if its boundary is within ``reach`` times the current k-th neighbor distance. With
    ``reach=1`` the search is exact. Neighbors rarely lie directly across a boundary, so the default misses
    only a few percent, which are replaced by the next nearest.
    """
    profiles = checkpoint_dataframe(profiles)
    num_profiles = profiles.count()
    if num_profiles < 2:
        return _select_top_k(
            profiles.selectExpr("device", "device AS neighbor", "0D AS distance"), 0
        )
    num_cells = cell_count(num_profiles)
    sample = (
        profiles.orderBy(xxhash64("device"), "device")
        .select("profile")
        .take(num_cells * _SAMPLE_PER_CELL)
    )
    centers = profiles.sparkSession.sparkContext.broadcast(
        fit_cell_centers(np.array([row[0] for row in sample]), num_cells, k)
    )
    assigned = checkpoint_dataframe(_assign_cells(profiles, centers))
    # Among devices with identical profiles, only the first k + 1 can be selected as neighbors.
    duplicate_rank_sql = (
        "row_number() OVER (PARTITION BY profile ORDER BY device) AS copy_no"
    )
    candidates = (
        assigned.selectExpr("*", duplicate_rank_sql)
        .where(f"copy_no <= {k + 1}")
        .drop("copy_no")
    )

    def search_tile(tile: pd.DataFrame) -> pd.DataFrame:
        return _find_nearest_candidates(tile[tile["seeks"]], tile[~tile["seeks"]], k)

    def search(queries: DataFrame) -> DataFrame:
        tiles = _assign_tiles(queries, candidates, num_cells, tile_rows).groupBy(
            "cell", "tile"
        )
        return tiles.applyInPandas(search_tile, _MATCH_SCHEMA)

    same_cell_matches = checkpoint_dataframe(_select_top_k(search(assigned), k))
    kth_distances = same_cell_matches.where(f"neighbor_no = {k}").select(
        "device", "distance"
    )
    bounded_queries = assigned.join(
        disable_broadcast(kth_distances), "device", "left"
    ).fillna(math.inf, ["distance"])
    return _select_top_k(
        same_cell_matches.drop("neighbor_no").unionByName(
            search(_explode_probe_cells(bounded_queries, centers, reach))
        ),
        k,
    )


def cell_count(num_vectors: int) -> int:
    """Return a cell count of up to ``2 * sqrt(num_vectors)``, so each cell's share shrinks as the data grows."""
    return max(min(num_vectors // _MIN_CELL_SIZE, 2 * math.isqrt(num_vectors)), 1)


def cells_within_radius(
    vectors: np.ndarray, cell_ids: np.ndarray, radii: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Check, for each vector and other cell, whether the hyperplane bisecting the two centers is within its radius."""
    sq_dists = squared_distances(vectors, centers)
    sq_dist_diffs = sq_dists - sq_dists[np.arange(len(vectors)), cell_ids, None]
    center_distances = np.sqrt(squared_distances(centers[cell_ids], centers))
    center_distances[np.arange(len(vectors)), cell_ids] = np.nan
    return sq_dist_diffs < 2 * center_distances * radii[:, None]


def fit_cell_centers(sample: np.ndarray, num_cells: int, k: int) -> np.ndarray:
    """Fit cell centers, keeping cells with enough distinct vectors to give each member ``k`` neighbors."""
    distinct = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    centers = refine_centers(
        distinct, np.ones(len(distinct)), distinct[:num_cells], steps=5
    )
    sizes = np.bincount(
        squared_distances(distinct, centers).argmin(axis=1), minlength=len(centers)
    )
    return centers[sizes > k] if sizes.max() > k else centers[:1]


def _stack_profiles(profiles: pd.Series) -> np.ndarray:
    return np.array(profiles.tolist())


def _assign_cells(profiles: DataFrame, centers: Broadcast) -> DataFrame:
    @pandas_udf("bigint")
    def nearest_cell_udf(vectors: pd.Series) -> pd.Series:
        return pd.Series(nearest_centers(_stack_profiles(vectors), centers.value))

    return profiles.withColumn("cell", nearest_cell_udf("profile"))


def _explode_probe_cells(
    queries: DataFrame, centers: Broadcast, reach: float
) -> DataFrame:
    @pandas_udf("array<bigint>")
    def probe_cells_udf(
        vectors: pd.Series, cell_ids: pd.Series, distances: pd.Series
    ) -> pd.Series:
        query_columns = (
            _stack_profiles(vectors),
            cell_ids.to_numpy(),
            reach * distances.to_numpy(),
        )
        slices = blocks(len(vectors), len(centers.value))
        masks = (
            cells_within_radius(
                *(column[block] for column in query_columns), centers.value
            )
            for block in slices
        )
        return pd.Series([np.flatnonzero(row) for mask in masks for row in mask])

    return queries.select(
        "device",
        "profile",
        explode(probe_cells_udf("profile", "cell", "distance")).alias("cell"),
    )


def _assign_tiles(
    queries: DataFrame, candidates: DataFrame, num_cells: int, tile_rows: int
) -> DataFrame:
    """Hash each cell's queries and candidates into buckets, with one tile per query-candidate bucket pair."""
    combined = checkpoint_dataframe(
        queries.selectExpr("*", "true AS seeks").unionByName(
            candidates.selectExpr("*", "false AS seeks")
        )
    )
    bucket_counts = combined.groupBy("cell").agg(
        *exprs(
            f"count_if(seeks) DIV {tile_rows} + 1 AS seeker_parts",
            f"count_if(NOT seeks) DIV {tile_rows} + 1 AS member_parts",
        )
    )
    return (
        combined.join(broadcast_if_small(bucket_counts, num_cells), "cell")
        .selectExpr(
            *combined.columns,
            "pmod(xxhash64(device), IF(seeks, seeker_parts, member_parts)) AS own",
            "explode(sequence(0, IF(seeks, member_parts, seeker_parts) - 1)) AS other",
        )
        .selectExpr(
            *combined.columns,
            "concat_ws('/', IF(seeks, own, other), IF(seeks, other, own)) AS tile",
        )
    )


def _find_nearest_candidates(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return at least the ``k`` nearest candidates per query where available, excluding self-matches."""
    if queries.empty or candidates.empty:
        return pd.DataFrame(columns=["device", "neighbor", "distance"])
    candidates = candidates.sort_values("device")
    query_vectors = _stack_profiles(queries["profile"])
    candidate_vectors = _stack_profiles(candidates["profile"])
    sq_dists = squared_distances(query_vectors, candidate_vectors)
    matches = []
    for _ in range(min(k + 1, len(candidates))):
        nearest = sq_dists.argmin(axis=1)
        sq_dists[np.arange(len(nearest)), nearest] = np.inf
        match = {
            "device": queries["device"].to_numpy(),
            "neighbor": candidates["device"].to_numpy()[nearest],
            "distance": np.linalg.norm(
                query_vectors - candidate_vectors[nearest], axis=1
            ),
        }
        matches.append(pd.DataFrame(match))
    all_matches = pd.concat(matches)
    return all_matches[all_matches["device"] != all_matches["neighbor"]]


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_sql = "row_number() OVER (PARTITION BY device ORDER BY distance, neighbor) AS neighbor_no"
    return matches.selectExpr("device", rank_sql, "* EXCEPT (device)").where(
        f"neighbor_no <= {k}"
    )
