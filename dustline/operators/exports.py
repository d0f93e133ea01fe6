"""Normalize the three CSV export formats to a common schema.

``normalize_node``, ``normalize_outdoor`` and ``normalize_room`` parse CSV files without dropping
any records. Each record has its file metadata, ``device``, ``time_text``, ``ts``, the timestamp
parse status in ``outcome``, the five metrics, the remaining cells in ``extras``, and a rejection
reason in ``problem`` if it is invalid.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from dustline.functions.air import celsius_to_fahrenheit
from dustline.functions.devices import device_from_file_name, has_device_id
from dustline.functions.numbers import parse_number
from dustline.functions.sql import pushdown_barrier, literal
from dustline.functions.time_text import localize, parse_instant, parse_wall_clock
from dustline.operators.csv_text import parse_csv_records, has_column
from dustline.schema import DEFAULT_SITE, FIELD_NAMES, METRICS, Site

NODE, OUTDOOR, ROOM = "node", "outdoor", "room"

# Metric name to source column mapping for each export format.
NODE_COLUMNS = {
    "pm_2_5": "pm.2.5",
    "pm_10": "pm.10",
    "temp_f": "tempF",
    "rh": "rh",
    "aqi": "aqi",
}
OUTDOOR_COLUMNS = {"pm_2_5": "pm2.5_alt", "temp_f": "temperature", "rh": "humidity"}
ROOM_COLUMNS = {
    "pm_2_5": "pm25",
    "pm_10": "pm10",
    "temp_f": "temp(°F)",
    "rh": "humid",
    "aqi": "score",
}
NODE_DEVICE_COLUMN = "device"
NODE_CELSIUS_COLUMN = "tempC"


def get_time_column(source: str, site: Site = DEFAULT_SITE) -> str:
    """Return the timestamp column name for an export source."""
    return {NODE: "time", OUTDOOR: "time_stamp", ROOM: f"timestamp({site.zone})"}[
        source
    ]


def normalize_node(files: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Normalize node exports, which contain multiple devices and use UTC timestamps.

    If a file has a Celsius column, it takes precedence over the Fahrenheit column.
    """
    columns = {
        "time_text": get_time_column(NODE, site),
        "device": NODE_DEVICE_COLUMN,
        **NODE_COLUMNS,
    }
    files = files.withColumn("in_celsius", has_column(NODE_CELSIUS_COLUMN))
    records = parse_csv_records(
        files, {**columns, "temp_c": NODE_CELSIUS_COLUMN}
    ).selectExpr(
        "* EXCEPT (device, temp_f)",
        "nullif(device, 'None') AS device",
        "IF(in_celsius, temp_c, temp_f) AS temp_f",
    )
    temp_f = when(col("in_celsius"), celsius_to_fahrenheit("temp_f")).otherwise(
        col("temp_f")
    )
    return _select_common_schema(
        _parse_metrics(parse_instants(records)).withColumn("temp_f", temp_f)
    )


def normalize_outdoor(files: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Normalize exports from the site's outdoor sensor, whose timestamps include a UTC offset."""
    files = files.withColumn("device", lit(site.outdoor_device))
    records = parse_csv_records(
        files, {"time_text": get_time_column(OUTDOOR, site), **OUTDOOR_COLUMNS}
    )
    return _select_common_schema(_parse_metrics(parse_instants(records)))


def normalize_room(files: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Normalize room exports, which use local time and identify the device in the file name.

    The monitor's score is mapped to ``aqi`` unchanged and is not comparable with a node's AQI.
    """
    files = files.withColumn("device", device_from_file_name("file_name"))
    records = parse_csv_records(
        files, {"time_text": get_time_column(ROOM, site), **ROOM_COLUMNS}
    )
    return _select_common_schema(_parse_metrics(localize_wall_clock(records, site)))


NORMALIZERS = {NODE: normalize_node, OUTDOOR: normalize_outdoor, ROOM: normalize_room}


def normalize_responses(df: DataFrame) -> DataFrame:
    """Convert flattened server responses to readings, dropping rows without a device or valid timestamp."""
    extra_fields = [field for field in FIELD_NAMES if field not in (*METRICS, "temp_c")]
    map_entries = ", ".join(
        f"{literal(FIELD_NAMES[field])}, string({field})" for field in extra_fields
    )
    temp_f_key = literal(NODE_COLUMNS["temp_f"])
    extras = f"map_filter(map_concat(map({map_entries}), extras), (name, cell) -> cell != '' AND name != {temp_f_key})"
    temp_f = when(col("in_celsius"), celsius_to_fahrenheit("temp_c")).otherwise(
        parse_number(f"extras[{temp_f_key}]")
    )
    return (
        parse_instants(df.filter(has_device_id()))
        .filter("ts IS NOT NULL")
        .withColumns({"temp_f": temp_f, "extras": expr(extras)})
        .drop("time_text", "outcome", "temp_c", "in_celsius", *extra_fields)
    )


def parse_instants(df: DataFrame) -> DataFrame:
    """Parse ``time_text`` into ``ts`` and set ``outcome`` to ``ok`` or ``invalid``."""
    parsed = df.select("*", pushdown_barrier(ts=parse_instant("time_text")))
    return parsed.selectExpr("*", "IF(ts IS NULL, 'invalid', 'ok') AS outcome")


def localize_wall_clock(df: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Parse ``time_text`` as local time into ``ts``; see ``localize`` for the ``outcome`` values."""
    return (
        df.withColumn("wall_clock", parse_wall_clock("time_text"))
        .select("*", pushdown_barrier(placed=localize("wall_clock", site.zone)))
        .selectExpr("* EXCEPT (wall_clock, placed)", "placed.*")
    )


def union_sources(dfs_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-source DataFrames by name, adding a ``source`` column."""
    labeled = (
        df.withColumn("source", lit(source)) for source, df in dfs_by_source.items()
    )
    return reduce(DataFrame.unionByName, labeled)


def normalize_exports(
    files: Mapping[str, DataFrame], site: Site = DEFAULT_SITE
) -> DataFrame:
    """Normalize each source's CSV files to the common schema and union the results."""
    return union_sources(
        {source: NORMALIZERS[source](df, site) for source, df in files.items()}
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the normalized records that have both a device and a valid timestamp."""
    return records.filter("problem IS NULL").drop(
        "problem", "line", "time_text", "outcome"
    )


def unpivot_exports(files: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot to one row per record and named column; ``cell`` is the string value, or null if empty."""
    records = union_sources(
        {source: parse_csv_records(df, {}) for source, df in files.items()}
    )
    return records.selectExpr(
        "source", "file_name", "record_no", "explode(extras) AS (column_name, cell)"
    )


def _parse_metrics(records: DataFrame) -> DataFrame:
    columns = records.columns
    return records.withColumns(
        {
            name: parse_number(name) if name in columns else expr("double(NULL)")
            for name in METRICS
        }
    )


def _select_common_schema(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "file_name",
        "landed_at",
        "record_no",
        "line",
        "device",
        "time_text",
        "outcome",
        "ts",
        *METRICS,
        "extras",
        *(["skipped"] if "skipped" in records.columns else []),
        """CASE WHEN outcome = 'invalid' THEN 'bad_time'
                WHEN outcome = 'ambiguous' THEN 'ambiguous_time'
                WHEN device IS NULL THEN 'no_device' END AS problem""",
    )
