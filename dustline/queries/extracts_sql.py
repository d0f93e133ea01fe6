"""DuckDB SQL equivalents of the queries in ``extracts``."""

from collections.abc import Sequence

from dustline.queries.shared_sql import (
    INSTANT,
    POINTS_CTE,
    RESPONSES_CTE,
    UTC_DATE,
    time_bucket_sql,
    format_columns,
    parse_time_text_sql,
)
from dustline.schema import FIELDS

_FORTNIGHT = "ts >= '2024-10-07 00:00:00+00' AND ts < '2024-10-21 23:59:59+00'"
_MANIFEST = """count(ts) AS row_count, count(DISTINCT device) AS devices,
    min(ts) AS first_ts, max(ts) AS last_ts, avg(pm_2_5) AS pm_2_5_mean"""


def export_rows_sql(
    source: str, tags: str = "device", fields: Sequence[str] = FIELDS
) -> str:
    """Build SQL that averages fields per tag set and millisecond, dropping rows where all means are null."""
    return f"""
        SELECT {tags}, {time_bucket_sql("1 millisecond")} AS ts, {format_columns("avg({0}) AS {0}", fields)}
        FROM {source} GROUP BY ALL HAVING coalesce({format_columns("avg({0})", fields)}) IS NOT NULL"""


def _resample_quarter_hourly_sql(fill: str) -> str:
    fields = ("pm_2_5", "temp_c", "rh")
    return f"""
        WITH {POINTS_CTE},
        means AS (
            SELECT device, {time_bucket_sql("15 minutes")} AS ts, {format_columns("avg({0}) AS {0}", fields)}
            FROM points WHERE {_FORTNIGHT} AND coalesce(pm_2_5, temp_c, rh) IS NOT NULL GROUP BY ALL),
        grid AS (
            SELECT device, slot, TIMESTAMPTZ '2024-10-07 00:00:00+00' + to_minutes(15 * slot) AS ts
            FROM (SELECT device, unnest(range(1440)) AS slot FROM (SELECT DISTINCT device FROM means))),
        sparse AS (
            SELECT grid.*, pm_2_5, temp_c, rh
            FROM grid LEFT JOIN means
                ON grid.device IS NOT DISTINCT FROM means.device AND grid.ts = means.ts)
        SELECT device, ts, {format_columns("coalesce({0}, " + fill + ") AS {0}", fields)}
        FROM sparse
        WINDOW earlier AS (PARTITION BY device ORDER BY slot),
            later AS (PARTITION BY device ORDER BY slot DESC)"""


EXTRACT_RANGE_TO_CSV = (
    f"WITH {POINTS_CTE} {export_rows_sql(f'points WHERE {_FORTNIGHT}')}"
)

EXTRACT_LOOKBACK_TO_CSV = f"WITH {POINTS_CTE}" + export_rows_sql(
    "points WHERE ts > '2024-11-10 00:00:00+00' AND ts <= '2024-11-11 00:00:00+00'"
)

EXTRACT_BY_DISPLAY_NAME = f"WITH {POINTS_CTE}" + export_rows_sql(
    "points WHERE ts > '2024-10-06 00:00:00+00' AND ts <= '2024-11-11 00:00:00+00'",
    "display_name",
    ("temp_c", "rh", "t_dew_c", "v_bat"),
)

_VISIBLE_POINTS = """points JOIN requests ON is_valid AND received_at <= issued_at AND
    CASE WHEN lookback = '0' THEN ts >= opens AND ts < closes
        ELSE ts > issued_at - to_hours(hours) AND ts <= issued_at END"""

RUN_EXTRACT_REQUESTS = f"""
    WITH {POINTS_CTE},
    starts AS (
        SELECT extract_id, {INSTANT} AS opens
        FROM {parse_time_text_sql("(SELECT *, range_start AS time_text FROM extract_requests)")}),
    ends AS (
        SELECT extract_id, {INSTANT} AS closes
        FROM {parse_time_text_sql("(SELECT *, range_end AS time_text FROM extract_requests)")}),
    requests AS (
        SELECT *,
            CASE WHEN regexp_full_match(lookback, '[0-9]{{1,4}}[hd]?')
                THEN rtrim(lookback, 'hd')::INT * if(lookback LIKE '%h', 1, 24) END AS hours,
            coalesce(if(lookback = '0', opens < closes, hours IS NOT NULL), false) AS is_valid
        FROM extract_requests JOIN starts USING (extract_id) JOIN ends USING (extract_id)),
    manifest AS (
        SELECT extract_id, {_MANIFEST}
        FROM requests LEFT JOIN ({export_rows_sql(_VISIBLE_POINTS, "extract_id, device")})
            USING (extract_id)
        WHERE is_valid GROUP BY ALL)
    SELECT extract_id,
        CASE WHEN row_count > 0 THEN 'ok' WHEN is_valid THEN 'empty' ELSE 'invalid' END AS status,
        row_count, devices, first_ts, last_ts, pm_2_5_mean
    FROM requests LEFT JOIN manifest USING (extract_id)"""

EXTRACT_HISTORY_BY_DAY = f"""
    WITH {POINTS_CTE}
    SELECT {UTC_DATE} AS export_date, {_MANIFEST} FROM ({export_rows_sql("points")}) GROUP BY ALL"""

RESPONSES_TO_FLAT_CSV = (
    f"WITH {RESPONSES_CTE} SELECT * EXCLUDE (fetched_at, names, entry) FROM flattened"
)

EXTRACT_FILTERED_EXPRESSION = f"""
    SELECT device, {time_bucket_sql("1 millisecond")} AS ts, avg(pm_2_5) * 2.5 AS pm_2_5_scaled
    FROM sensor_points
    WHERE device = 'node-000000' AND isfinite(pm_2_5)
        AND ts >= '2024-01-01 04:00:00+00' AND ts < '2025-01-01 04:00:00+00'
    GROUP BY ALL"""

EXTRACT_CUSTOM_SERIES = f"""
    WITH {POINTS_CTE},
    weeks AS (
        SELECT device, display_name, {time_bucket_sql("7 days")} AS ts,
            avg(pm_2_5) AS pm_2_5, max(pm_2_5) AS pm_peak, avg(temp_c) * 9 / 5 + 32 AS temp_f
        FROM points
        WHERE ts >= '2024-03-01 00:00:00+00' AND ts < '2024-11-11 00:00:00+00'
            AND v_bat >= 3.4 AND coalesce(pm_2_5, temp_c) IS NOT NULL
        GROUP BY ALL),
    grid AS (
        SELECT *, TIMESTAMPTZ '2024-02-29 00:00:00+00' + to_hours(168 * unnest(range(37))) AS ts
        FROM (SELECT DISTINCT device, display_name FROM weeks))
    SELECT grid.*,
        {format_columns("last_value({0} IGNORE NULLS) OVER earlier AS {0}", ("pm_2_5", "pm_peak", "temp_f"))}
    FROM grid LEFT JOIN weeks ON grid.ts = weeks.ts AND grid.device IS NOT DISTINCT FROM weeks.device
        AND grid.display_name IS NOT DISTINCT FROM weeks.display_name
    WINDOW earlier AS (PARTITION BY grid.device, grid.display_name ORDER BY grid.ts)"""

BUCKET_STATISTICS = f"""
    SELECT device, {time_bucket_sql("1 hour")} AS ts, count(*) AS value_count,
        avg(pm_2_5) AS pm_mean, min(pm_2_5) AS pm_min, max(pm_2_5) AS pm_max,
        median(pm_2_5) AS pm_median, stddev_samp(pm_2_5) AS pm_stddev,
        first(pm_2_5 ORDER BY ts, point_id) AS pm_first, last(pm_2_5 ORDER BY ts, point_id) AS pm_last
    FROM sensor_points WHERE isfinite(pm_2_5) GROUP BY ALL"""

DEVICE_FIELD_MEANS = f"""
    WITH {POINTS_CTE}
    SELECT device, count(*) AS points, {format_columns("avg({0}) AS {0}", FIELDS)}
    FROM points GROUP BY device HAVING coalesce({format_columns("avg({0})", FIELDS)}) IS NOT NULL"""

_VALUE = "last_value({0} IGNORE NULLS) OVER"
_SLOT = "last_value(CASE WHEN {0} IS NOT NULL THEN slot END IGNORE NULLS) OVER"

FILL_NULL = _resample_quarter_hourly_sql("NULL")
FILL_CONSTANT = _resample_quarter_hourly_sql("0")
FILL_PREVIOUS = _resample_quarter_hourly_sql(f"{_VALUE} earlier")
FILL_LINEAR = _resample_quarter_hourly_sql(
    f"""{_VALUE} earlier + ({_VALUE} later - {_VALUE} earlier)
        * (slot - {_SLOT} earlier) / ({_SLOT} later - {_SLOT} earlier)"""
)
