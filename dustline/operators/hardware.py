"""Node lifecycle: boot sessions, display name history and device replacements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from dustline.functions.sql import exprs
from dustline.functions.times import DAY, elapsed
from dustline.operators.components import connected_components
from dustline.operators.dedup import deduplicate_points
from dustline.operators.joins import prepare_lookup
from dustline.operators.series import Series
from dustline.session import checkpoint_dataframe

_POINT_ORDER = ("ts", "point_id")


def build_boot_sessions(points: DataFrame) -> DataFrame:
    """Sessionize points by boot count and compute each session's battery voltage change per day."""
    boot_points = points.filter("device IS NOT NULL AND boot IS NOT NULL")
    series = Series.over_time(
        deduplicate_points(boot_points, "device", "ts", "boot", "v_bat"),
        order=_POINT_ORDER,
        as_dense_as=boot_points,
    )
    battery_reading = "IF(v_bat IS NULL, NULL, struct(ts, point_id, v_bat))"
    sessions = (
        series.with_run_number("session_no", expr("boot != previous_boot"), ["boot"])
        .groupBy("device", "session_no")
        .agg(
            *exprs(
                "min(boot) AS boot",
                "min(ts) AS first_ts",
                "max(ts) AS last_ts",
                "count(*) AS points",
                f"min({battery_reading}) AS earliest",
                f"max({battery_reading}) AS latest",
            )
        )
    )
    return sessions.withColumn(
        "days", elapsed("earliest.ts", "latest.ts", DAY)
    ).selectExpr(
        "* EXCEPT (earliest, latest, days)",
        "earliest.v_bat AS v_bat_first",
        "latest.v_bat AS v_bat_last",
        "try_divide(latest.v_bat - earliest.v_bat, days) AS volts_per_day",
    )


def build_display_name_history(points: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each node's display name. A version is valid until the next begins."""
    named_points = points.filter("device IS NOT NULL AND display_name IS NOT NULL")
    series = Series.over_time(
        deduplicate_points(named_points, "device", "ts", "display_name"),
        order=_POINT_ORDER,
        as_dense_as=named_points,
    )
    name_changed = expr("display_name != previous_display_name")
    versions = (
        series.with_run_number("stay_no", name_changed, ["display_name"])
        .groupBy("device", "stay_no", "display_name")
        .agg(*exprs("min(ts) AS begins", "count(*) AS points"))
    )
    # Each version's start becomes the previous version's valid_to; explode and regroup to avoid a per-device window.
    return (
        versions.selectExpr("*", "explode(array(0, 1)) AS back")
        .groupBy("device", expr("stay_no - back AS stay_no"))
        .agg(
            *exprs(
                "max(display_name) FILTER (WHERE back = 0) AS display_name",
                "max(begins) FILTER (WHERE back = 0) AS valid_from",
                "max(begins) FILTER (WHERE back = 1) AS valid_to",
                "max(points) FILTER (WHERE back = 0) AS points",
            )
        )
        .filter("stay_no > 0")
    )


def group_linked_devices(points: DataFrame) -> DataFrame:
    """Group nodes into connected components, linking any that have used the same display name."""
    device_names = checkpoint_dataframe(
        points.filter("device IS NOT NULL").select("device", "display_name").distinct()
    )
    # Link all devices that share a name to one anchor device to avoid generating every pair.
    anchors = (
        device_names.dropna().groupBy("display_name").agg(expr("min(device) AS anchor"))
    )
    edges = device_names.join(prepare_lookup(anchors), "display_name", "left")
    components = connected_components(edges.selectExpr("device AS a", "anchor AS b"))
    members = checkpoint_dataframe(
        edges.groupBy("device")
        .agg(expr("count_if(device = anchor) AS names"))
        .join(components.withColumnRenamed("node", "device"), "device", "left")
        .withColumn("component", coalesce("component", "device"))
    )
    component_stats = members.groupBy("component").agg(
        *exprs(
            "min(device) AS family_id",
            "count(*) AS family_devices",
            "sum(names) AS family_names",
        )
    )
    return members.join(prepare_lookup(component_stats), "component").drop(
        "component", "names"
    )
