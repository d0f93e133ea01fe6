"""Multivariate anomaly detection that scores each point against its device's baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dustline.functions.sql import pushdown_barrier, exprs
from dustline.operators.dedup import deduplicate_points
from dustline.operators.joins import materialize_lookup

SCORED_FIELDS = ("pm_2_5", "temp_c", "rh", "v_bat")

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47

_MIN_POINTS = 30
_MIN_DETERMINANT = 1e-9


def score_point_anomalies(
    points: DataFrame,
    fields: Sequence[str] = SCORED_FIELDS,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score each point with no null fields by its squared Mahalanobis distance from its device's mean.

    Devices with too few points, a constant field or collinear fields are excluded.
    """
    complete_points = points.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in ("device", *fields))
    )
    complete_points = deduplicate_points(complete_points, "device", "ts", *fields)
    points_with_model = complete_points.join(
        materialize_lookup(_fit_device_models(complete_points, fields)), "device"
    )
    # Whiten the z-scores by forward substitution with the Cholesky factor.
    whitening_exprs = (
        f"(({name} - mean_{i}) / spread_{i}"
        + "".join(f" - factor_{i}_{j} * white_{j}" for j in range(i))
        + f") / factor_{i}_{i} AS white_{i}"
        for i, name in enumerate(fields)
    )
    score_expr = " + ".join(f"white_{i} * white_{i}" for i in range(len(fields)))
    return points_with_model.selectExpr(
        "point_id", "device", "ts", *whitening_exprs
    ).selectExpr(
        "point_id",
        "device",
        "ts",
        f"{score_expr} AS score",
        f"score > {threshold} AS is_anomaly",
    )


def _fit_device_models(points: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute per-device means, standard deviations and the Cholesky factor of the correlation matrix."""
    agg_exprs = [f"count(*) >= {_MIN_POINTS} AS has_enough"]
    cholesky_exprs = []
    for i, name in enumerate(fields):
        agg_exprs += [
            f"avg({name}) AS mean_{i}",
            f"IF(min({name}) < max({name}), stddev_samp({name}), NULL) AS spread_{i}",
            *(
                f"covar_samp({name}, {fields[j]}) AS covariance_{i}_{j}"
                for j in range(i)
            ),
        ]
        for j in range(i + 1):
            subtracted_terms = "".join(
                f" - factor_{i}_{k} * factor_{j}_{k}" for k in range(j)
            )
            correlation = f"try_divide(covariance_{i}_{j}, spread_{i} * spread_{j})"
            below_diagonal = (
                f"try_divide({correlation}{subtracted_terms}, factor_{j}_{j})"
            )
            on_diagonal = f"sqrt(1{subtracted_terms})"
            cholesky_exprs.append(
                f"{below_diagonal if j < i else on_diagonal} AS factor_{i}_{j}"
            )
    diagonal_product = " * ".join(f"factor_{i}_{i}" for i in range(len(fields)))
    is_valid_model = expr(
        f"has_enough AND nanvl(pow({diagonal_product}, 2), 0) >= {_MIN_DETERMINANT}"
    )
    models = (
        points.groupBy("device")
        .agg(*exprs(*agg_exprs))
        .selectExpr("*", *cholesky_exprs)
    )
    return models.select("*", pushdown_barrier(is_regular=is_valid_model)).filter(
        "is_regular"
    )
