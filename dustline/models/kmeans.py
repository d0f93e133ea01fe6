"""k-means clustering, initialized from a bounded sample and refined by passes over the full dataset."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, lit

from dustline.functions.sql import exprs

SEED_SAMPLE = 5_000

_RESTARTS = 20
_SAMPLE_STEPS = 100
_MAX_PASSES = 1_000
_SETTLED_SHARE = 0.002
_DISTANCES_AT_ONCE = 4_000_000


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance matrix, with a row per point and a column per center."""
    norms = (points**2).sum(axis=1)[:, None] + (centers**2).sum(axis=1)
    return np.maximum(norms - 2 * points @ centers.T, 0)


def blocks(points: int, num_centers: int) -> list[slice]:
    """Slice the points into blocks small enough for each block's distance matrix to fit in memory."""
    block_size = max(_DISTANCES_AT_ONCE // num_centers, 1)
    return [slice(start, start + block_size) for start in range(0, points, block_size)]


def nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center."""
    slices = blocks(len(points), len(centers))
    return np.concatenate(
        [squared_distances(points[block], centers).argmin(axis=1) for block in slices]
    )


def refine_centers(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray, steps: int
) -> np.ndarray:
    """Run weighted Lloyd iterations on a sample. Centers of empty clusters are left unchanged."""
    for _ in range(steps):
        labels = nearest_centers(points, centers)
        sums = np.zeros_like(centers)
        np.add.at(sums, labels, points * weights[:, None])
        sizes = np.bincount(labels, weights, len(centers))[:, None]
        new_centers = np.divide(sums, sizes, out=centers.copy(), where=sizes > 0)
        if np.array_equal(new_centers, centers):
            break
        centers = new_centers
    return centers


def cluster(
    vectors: DataFrame, column: str, k: int, sample_size: int = SEED_SAMPLE
) -> DataFrame:
    """Add each row's ``cluster``, that cluster's mean as ``center``, and the ``distance`` to it.

    There are ``k`` clusters unless there are fewer distinct vectors. ``vectors`` is scanned once per
    pass, so it should be checkpointed. The result does not depend on how it is partitioned.
    """
    centers = _seeds(vectors, column, k, sample_size)
    if not len(centers):
        return vectors.selectExpr(
            "*", "0 AS cluster", f"{column} AS center", "0D AS distance"
        )
    previous_centers = None
    for _ in range(_MAX_PASSES):
        means, reassigned_fraction = _lloyd_pass(
            vectors, column, centers, previous_centers
        )
        if np.allclose(means, centers, rtol=0, atol=1e-12):
            previous_centers, centers = centers, means
            break
        if reassigned_fraction <= _SETTLED_SHARE:
            break
        previous_centers, centers = centers, means
        if np.isnan(centers).any():
            previous_centers = None
            centers = _reseed_empty_clusters(vectors, column, centers)
    else:
        raise ArithmeticError(f"k-means had not settled after {_MAX_PASSES} passes")
    # ``centers`` now holds the means of the clusters assigned by ``previous_centers``.
    return (
        vectors.withColumn(
            "cluster",
            _nearest_center_index(
                column, centers if previous_centers is None else previous_centers
            ),
        )
        .selectExpr("*", f"{_matrix_sql(centers)}[cluster] AS center")
        .selectExpr("*", f"sqrt({_squared_distance_sql(column, 'center')}) AS distance")
    )


def _seeds(vectors: DataFrame, column: str, k: int, size: int) -> np.ndarray:
    """Return initial centers from the best of several k-means++ runs on a priority sample of distinct vectors."""
    uniform = f"(pmod(xxhash64({column}), {2**40}) + 1) / {2**40}"
    sample = (
        vectors.groupBy(column)
        .agg(expr("count(*) AS copies"))
        .selectExpr(column, "copies", f"copies / ({uniform}) AS priority")
        .orderBy(desc("priority"), column)
        .take(size)
    )
    points = np.array([row[column] for row in sample])
    if len(points) <= k:
        return points
    min_weight = sample[-1].priority if len(sample) == size else 1
    weights = np.array([max(row.copies, min_weight) for row in sample], dtype=float)
    rng = np.random.default_rng(0)

    def run_kmeans() -> np.ndarray:
        seeds, min_sq_dists = [], np.ones(len(points))
        for _ in range(k):
            seeds.append(
                points[
                    rng.choice(
                        len(points), p=weights * min_sq_dists / (weights @ min_sq_dists)
                    )
                ]
            )
            min_sq_dists = np.min(
                [((points - center) ** 2).sum(axis=1) for center in seeds], axis=0
            )
        return refine_centers(points, weights, np.array(seeds), _SAMPLE_STEPS)

    candidates = [run_kmeans() for _ in range(_RESTARTS)]
    return min(
        candidates,
        key=lambda centers: weights @ squared_distances(points, centers).min(axis=1),
    )


def _lloyd_pass(
    vectors: DataFrame, column: str, centers: np.ndarray, earlier: np.ndarray | None
) -> tuple[np.ndarray, float]:
    """Return each cluster's mean (NaN if empty) and the fraction of rows that changed cluster."""
    previous_cluster = (
        lit(-1) if earlier is None else _nearest_center_index(column, earlier)
    )
    mean_sql = ", ".join(f"avg({column}[{dim}])" for dim in range(centers.shape[1]))
    cluster_stats = (
        vectors.withColumns(
            {"cluster": _nearest_center_index(column, centers), "was": previous_cluster}
        )
        .groupBy("cluster")
        .agg(
            *exprs(
                f"array({mean_sql}) AS mean",
                "count(*) AS size",
                "count_if(cluster != was) AS moved",
            )
        )
        .collect()
    )
    means = np.full_like(centers, np.nan)
    means[[row.cluster for row in cluster_stats]] = [row.mean for row in cluster_stats]
    return means, sum(row.moved for row in cluster_stats) / sum(
        row.size for row in cluster_stats
    )


def _reseed_empty_clusters(
    vectors: DataFrame, column: str, centers: np.ndarray
) -> np.ndarray:
    """Reinitialize each empty cluster at the vector farthest from the other centers."""
    valid_centers = centers[~np.isnan(centers).any(axis=1)]
    while len(valid_centers) < len(centers):
        min_sq_dist = expr(f"array_min({_center_distances_sql(column, valid_centers)})")
        valid_centers = np.vstack(
            [valid_centers, vectors.orderBy(min_sq_dist.desc(), column).first()[column]]
        )
    return valid_centers


def _matrix_sql(centers: np.ndarray) -> str:
    rows = (", ".join(f"{value!r}D" for value in center) for center in centers.tolist())
    return "array({})".format(", ".join(f"array({row})" for row in rows))


def _squared_distance_sql(a: str, b: str) -> str:
    return f"aggregate(zip_with({a}, {b}, (x, y) -> x - y), 0D, (total, gap) -> total + gap * gap)"


def _center_distances_sql(column: str, centers: np.ndarray) -> str:
    return f"transform({_matrix_sql(centers)}, one -> {_squared_distance_sql(column, 'one')})"


def _nearest_center_index(column: str, centers: np.ndarray) -> Column:
    distance_lambda = f"(one, place) -> ({_squared_distance_sql(column, 'one')}, place)"
    return expr(
        f"array_min(transform({_matrix_sql(centers)}, {distance_lambda})).place"
    )
