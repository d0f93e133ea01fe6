"""Similarity search and clustering of rooms by their standardized diurnal PM2.5 profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr

from dustline.functions.devices import is_indoor
from dustline.functions.sql import exprs
from dustline.models.kmeans import cluster
from dustline.models.neighbors import nearest_neighbors
from dustline.operators.reports import compute_hourly_profile
from dustline.schema import DEFAULT_SITE, Site
from dustline.session import checkpoint_dataframe


def build_diurnal_profiles(readings: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return each indoor device's 24 hourly PM2.5 means as z-scores, in ``profile``.

    Devices with a missing hour or zero variance are excluded.
    """
    # Round to 12 decimals to remove floating-point noise, so rooms with the same shape get identical profiles.
    standardized = (
        "transform(levels, level -> rint((level - mean) / spread * 1e12) / 1e12)"
    )
    return (
        compute_hourly_profile(readings.filter(is_indoor(site)), ["pm.2.5"], site)
        .groupBy("device")
        .agg(
            *exprs(
                "sort_array(collect_list((local_hour, pm_2_5))).pm_2_5 AS levels",
                "avg(pm_2_5) AS mean",
                "stddev_pop(pm_2_5) AS spread",
                "count(pm_2_5) = 24 AND min(pm_2_5) < max(pm_2_5) AS has_shape",
            )
        )
        .filter("has_shape AND spread > 0")
        .selectExpr("device", f"{standardized} AS profile")
    )


def find_similar_devices(
    readings: DataFrame, site: Site = DEFAULT_SITE, num_neighbors: int = 3
) -> DataFrame:
    """For each room, find the rooms with the most similar diurnal profiles."""
    return nearest_neighbors(build_diurnal_profiles(readings, site), num_neighbors)


def cluster_diurnal_profiles(
    readings: DataFrame, site: Site = DEFAULT_SITE, num_clusters: int = 4
) -> DataFrame:
    """Return each room's ``cluster_no``, that cluster's ``center``, and the room's ``distance`` from it.

    Clusters are numbered from 1 in the order of their smallest device ids.
    """
    clustered = cluster(
        checkpoint_dataframe(build_diurnal_profiles(readings, site)),
        "profile",
        num_clusters,
    )
    min_device_ids = clustered.groupBy("cluster").agg(expr("min(device) AS first"))
    sorted_clusters = min_device_ids.selectExpr(
        "sort_array(collect_list((first, cluster))).cluster"
    ).scalar()
    cluster_no = array_position(sorted_clusters, col("cluster")).cast("int")
    return clustered.select(
        "device", cluster_no.alias("cluster_no"), "distance", "center"
    )
