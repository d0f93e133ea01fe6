"""Schemas, column name mappings and site settings shared by all jobs."""

from dataclasses import dataclass
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

# Node measurements: maps each internal column name to its field name in server responses and flat CSV.
FIELD_NAMES = {
    "aqi": "aqi",
    "tvoc": "TVOC",
    "dust_0_3": "dust.0.3",
    "dust_0_5": "dust.0.5",
    "dust_1_0": "dust.1.0",
    "dust_2_5": "dust.2.5",
    "dust_5": "dust.5",
    "dust_10": "dust.10",
    "pm_1_0": "pm.1.0",
    "pm_2_5": "pm.2.5",
    "pm_10": "pm.10",
    "temp_c": "tempC",
    "rh": "rh",
    "t_dew_c": "tDewC",
    "v_bat": "vBat",
    "boot": "boot",
}
FIELDS = tuple(FIELD_NAMES)
DUST_COUNTS = tuple(field for field in FIELDS if field.startswith("dust_"))
DUST_MASSES = tuple(field for field in FIELDS if field.startswith("pm_"))

# Metrics that all sensor types are normalized to: maps each column to its display name in files and reports.
METRIC_NAMES = {
    "pm_2_5": "pm.2.5",
    "pm_10": "pm.10",
    "temp_f": "tempF",
    "rh": "rh",
    "aqi": "aqi",
}
METRICS = tuple(METRIC_NAMES)

# Free-text export columns, where "None" is a literal string rather than a null marker.
FREE_TEXT_COLUMNS = ("note",)

READING_KEY = ("device", "ts")
READING_COLUMNS = (*READING_KEY, *METRICS)

POINT_SCHEMA = (
    "point_id bigint, ts timestamp, received_at timestamp, device string, display_name string, "
    + ", ".join(f"{field} double" for field in FIELDS)
)
READING_SCHEMA = "device string, ts timestamp, " + ", ".join(
    f"{name} double" for name in METRICS
)

# Statistics retained when raw readings are rolled up into an hourly mean.
ROLLUP_STATS_TYPE = "struct<readings: bigint, {}, pm_2_5_max: double>".format(
    ", ".join(f"{name}_count: bigint" for name in METRICS)
)


@dataclass(frozen=True)
class Site:
    """Settings for a study site: its local time zone and outdoor sensor ID."""

    zone: str = "America/New_York"
    outdoor_device: str = "88439"

    def __post_init__(self) -> None:
        try:
            ZoneInfo(self.zone)
        except (ZoneInfoNotFoundError, ValueError, OSError) as error:
            raise ValueError(f"unknown time zone {self.zone!r}") from error
        if not self.outdoor_device:
            raise ValueError("the outdoor device needs an id")


DEFAULT_SITE = Site()
