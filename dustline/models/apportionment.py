"""Source apportionment of each room's PM2.5.

Each source has a signature over the six particle size counts and TVOC, and each room-hour is
modeled as a non-negative combination of the signatures. They are learned by non-negative matrix
factorization (NMF) with a Poisson loss. That loss is invariant to summing hours with the same
composition, so Spark first aggregates all hours into a fixed-size grid of composition bins.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, pandas_udf, struct

from dustline.functions.devices import is_indoor
from dustline.functions.sql import exprs, literals, mean_aggregates
from dustline.functions.times import HOUR, bucket_start
from dustline.operators.dedup import deduplicate_points
from dustline.operators.joins import prepare_lookup
from dustline.operators.outdoor import compute_hourly_outdoor_pm25
from dustline.schema import DEFAULT_SITE, DUST_COUNTS, Site
from dustline.sources.tables import create_small_table

SPECIES = (*DUST_COUNTS, "tvoc")

# Initial NMF signatures, relative to the species means: outdoor smoke has fine particles and low
# TVOC, cooking has high TVOC, and coarse dust has large particles.
INITIAL_SIGNATURES = {
    "outdoor_smoke": (4, 3, 1, 1, 1, 1, 0.2),
    "cooking": (1, 2, 4, 2, 1, 1, 4),
    "coarse_dust": (0.2, 0.2, 1, 4, 8, 8, 0.2),
}
SOURCES = tuple(INITIAL_SIGNATURES)
UNATTRIBUTED = "unattributed"

# Binning the shares of seven species into twelfths gives at most 50,388 bins.
_GRID_STEPS = 12
_FACTORIZATION_STEPS = 500
_CONTRIBUTION_STEPS = 100
_PUREST_SHARE = 0.02
_HALF_WEIGHT_FACTOR = 1_000
_EPSILON = 1e-12
_SIGNATURE_SCHEMA = "source string, " + ", ".join(f"{name} double" for name in SPECIES)


@dataclass(frozen=True)
class SourceModel:
    """Fitted source ``signatures``: the amount of each species per 1 ug/m^3 of a source's PM2.5.

    ``scale`` normalizes the species for fitting, since they span three orders of magnitude.
    """

    signatures: np.ndarray
    scale: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (source, *signature)
            for source, signature in zip(SOURCES, self.signatures.tolist())
        ]
        return create_small_table(spark, rows, _SIGNATURE_SCHEMA)

    def contributions(self) -> Column:
        """Estimate each source's contribution to an hour's PM2.5 from the species columns."""
        scale = self.scale
        signatures = self.signatures / self.scale

        @pandas_udf("array<double>")
        def contributions_udf(batch: pd.DataFrame) -> pd.Series:
            return pd.Series(
                list(
                    _estimate_contributions(
                        batch.to_numpy(dtype=float) / scale, signatures
                    )
                )
            )

        return contributions_udf(struct(*SPECIES))


def aggregate_room_hours(points: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Compute hourly means per indoor device over all points with a non-null PM2.5.

    ``counted_pm_2_5`` is the part of the mean from points whose six counts and PM2.5 are all present and
    non-negative; the species columns are averaged over those points. Each room's minimum hourly TVOC is
    subtracted, because background TVOC does not indicate a dust source.
    """
    indoor = points.where(is_indoor(site)).where("pm_2_5 IS NOT NULL")
    deduplicated = deduplicate_points(indoor, "device", "ts", "pm_2_5", *SPECIES)
    is_valid = " AND ".join(f"{name} >= 0" for name in (*DUST_COUNTS, "pm_2_5"))
    room_hours = deduplicated.groupBy(
        "device", bucket_start("ts", HOUR).alias("ts")
    ).agg(
        *exprs(
            "avg(pm_2_5) AS pm_2_5",
            f"avg(IF({is_valid}, pm_2_5, 0)) AS counted_pm_2_5",
            f"avg(IF({is_valid}, pm_2_5, NULL)) AS mass",
            *(
                f"avg(IF({is_valid} AND {name} >= 0, {name}, NULL)) AS {name}"
                for name in SPECIES
            ),
        )
    )
    return room_hours.withColumn(
        "tvoc", expr("tvoc - min(tvoc) OVER (PARTITION BY device)")
    )


def fit_source_model(room_hours: DataFrame) -> SourceModel:
    """Fit the source signatures to the output of ``aggregate_room_hours``."""
    room_hours = _downweight_outliers(
        room_hours.where("mass IS NOT NULL"), ("mass", *SPECIES)
    )
    species_means = np.array(
        [value or 1.0 for value in room_hours.agg(*mean_aggregates(SPECIES)).first()]
    )
    normalized = [
        f"{name} / {mean!r}D" for name, mean in zip(SPECIES, species_means.tolist())
    ]
    total = " + ".join(f"coalesce({amount}, 0)" for amount in normalized)
    bin_keys = (
        f"floor({_GRID_STEPS} * try_divide({amount}, {total}))" for amount in normalized
    )
    sums = exprs(*(f"sum({name}) AS {name}" for name in ("mass", *SPECIES)))
    grid = (
        room_hours.groupBy(*exprs(*bin_keys))
        .agg(*sums)
        .select("mass", *SPECIES)
        .toArrow()
        .to_pandas()
    )

    scale = np.sqrt(species_means)
    observed = grid[list(SPECIES)].to_numpy(dtype=float) / scale
    signatures = _factorize(
        observed, np.array(list(INITIAL_SIGNATURES.values())) * scale
    )
    contributions = _estimate_contributions(observed, signatures)
    (mass_per_unit,) = _estimate_contributions(
        grid["mass"].to_numpy()[None, :], contributions.T
    )
    return SourceModel(
        signatures * scale / np.maximum(mass_per_unit, _EPSILON)[:, None], scale
    )


def apportion(
    room_hours: DataFrame,
    model: SourceModel,
    readings: DataFrame,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Compute each source's contribution to each room's mean PM2.5, and its correlation with outdoor PM2.5.

    Each hour's measured PM2.5 is split in proportion to the modeled contributions. PM2.5 without valid counts,
    or with counts that no source explains, is ``unattributed``, so a room's contributions sum to its total.
    """
    allocation_sql = "transform(modeled, amount -> IF(explained = 0, 0, explained * (amount / total)))"
    contributions = (
        room_hours.withColumn("modeled", model.contributions())
        .selectExpr(
            "*", "aggregate(modeled, 0D, (total, part) -> total + part) AS total"
        )
        .join(prepare_lookup(compute_hourly_outdoor_pm25(readings, site)), "ts", "left")
        .selectExpr(
            "*",
            "IF(total > 0 AND total < double('inf'), counted_pm_2_5, 0) AS explained",
        )
        .selectExpr(
            "*",
            f"posexplode({allocation_sql} || array(pm_2_5 - explained)) AS (place, part)",
        )
        .selectExpr(
            "*", f"array({literals([*SOURCES, UNATTRIBUTED])})[place] AS source"
        )
    )
    corr_denominator = (
        "sqrt(regr_sxx(part, outdoor_pm_2_5) * regr_syy(part, outdoor_pm_2_5))"
    )
    return contributions.groupBy("device", "source").agg(
        *exprs(
            "count(*) AS hour_count",
            "avg(part) AS pm_2_5",
            "try_divide(sum(part), sum(pm_2_5)) AS pm_share",
            f"try_divide(regr_sxy(part, outdoor_pm_2_5), {corr_denominator}) AS outdoor_correlation",
        )
    )


def _downweight_outliers(room_hours: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Downweight hours with a value far above its geometric mean, so a sensor fault is not fitted as a source."""
    log_means = room_hours.agg(
        *exprs(*(f"round(avg(ln({name})), 2)" for name in columns))
    ).first()
    ratios = ", ".join(
        f"{name} / exp({mean or 0}D) / {_HALF_WEIGHT_FACTOR}"
        for name, mean in zip(columns, log_means)
    )
    weighted = room_hours.withColumn(
        "weight", expr(f"1 / (1 + pow(greatest({ratios}), 2))")
    )
    return weighted.selectExpr(*(f"{name} * weight AS {name}" for name in columns))


def _multiplicative_update(
    factor: np.ndarray, observed: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Apply one multiplicative update towards ``factor @ basis = observed``, treating NaN as missing."""
    ratio = np.nan_to_num(observed) / (factor @ basis + _EPSILON)
    return factor * (ratio @ basis.T) / (np.isfinite(observed) @ basis.T + _EPSILON)


def _estimate_contributions(observed: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    contributions = np.ones((len(observed), len(signatures)))
    for _ in range(_CONTRIBUTION_STEPS):
        contributions = _multiplicative_update(contributions, observed, signatures)
    return contributions


def _factorize(observed: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    contributions = np.ones((len(observed), len(signatures)))
    for _ in range(_FACTORIZATION_STEPS):
        contributions = _multiplicative_update(contributions, observed, signatures)
        signatures = _multiplicative_update(signatures.T, observed.T, contributions.T).T
    return _anchor_signatures(contributions, signatures)


def _anchor_signatures(contributions: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """Re-estimate each signature from the samples in which its source has the highest share.

    The factorization alone is not unique: more extreme signatures fit equally well.
    """
    source_totals = contributions * signatures.sum(axis=1)
    purities = source_totals / (source_totals.sum(axis=1, keepdims=True) + _EPSILON)
    anchors = []
    for totals, purity in zip(source_totals.T, purities.T):
        order = np.argsort(-purity)
        anchor_indices = order[
            np.cumsum(totals[order]) - totals[order] <= _PUREST_SHARE * totals.sum()
        ]
        anchors.append(contributions[anchor_indices].sum(axis=0) @ signatures)
    return np.array(anchors) / (np.sum(anchors, axis=1, keepdims=True) + _EPSILON)
