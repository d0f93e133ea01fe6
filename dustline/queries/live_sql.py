"""DuckDB SQL equivalents of the final output tables of the streaming queries in ``live``."""

from dustline.queries.consolidation_sql import INGEST_ROOM_EXPORTS
from dustline.queries.shared_sql import (
    IS_AFTER_GAP,
    DISTINCT_POINTS_CTE,
    HOURLY_PM25_CTE,
    IS_INDOOR,
    LOCAL_DATE,
    IS_OUTDOOR,
    READING_COLUMNS_SQL,
    READINGS_CTE,
    RESPONSES_CTE,
    time_bucket_sql,
    format_columns,
    number_runs_sql,
    summary_sql,
)

STREAM_INGEST_RESPONSES = f"""
    WITH {RESPONSES_CTE}, {READINGS_CTE}
    SELECT * FROM readings
    UNION ALL
    SELECT {READING_COLUMNS_SQL} FROM fetched ANTI JOIN readings USING (device, ts)
    QUALIFY row_number() OVER (
        PARTITION BY device, ts ORDER BY fetched_at, file_name, series_no, row_no) = 1"""

STREAM_INGEST_ROOM_EXPORTS = INGEST_ROOM_EXPORTS

STREAM_BUCKET_MEANS = f"""
    WITH {DISTINCT_POINTS_CTE}
    SELECT device, {time_bucket_sql("1 hour")} AS ts, count(*) AS points,
        {format_columns("avg({0}) AS {0}", ("pm_2_5", "pm_10", "temp_c", "rh"))}
    FROM points WHERE device IS NOT NULL GROUP BY ALL"""

STREAM_DEDUP_POINTS = f"""
    WITH {DISTINCT_POINTS_CTE}
    SELECT device, moment AS ts, point_id, pm_2_5, pm_10, temp_c * 9 / 5 + 32 AS temp_f, rh, aqi
    FROM (SELECT *, {time_bucket_sql("1 millisecond")} AS moment FROM points WHERE device IS NOT NULL)
    QUALIFY point_id = min(point_id) OVER (PARTITION BY device, moment)"""

_LATEST = "last({0} ORDER BY ts, point_id) FILTER ({0} IS NOT NULL) AS {0}"

STREAM_DEVICE_STATUS = f"""
    WITH {DISTINCT_POINTS_CTE}
    SELECT device, max(ts) AS last_ts, {format_columns(_LATEST, ("display_name", "pm_2_5", "v_bat"))},
        last_ts < max(last_ts) OVER () - INTERVAL 2 HOUR AS is_silent
    FROM points WHERE device IS NOT NULL GROUP BY device"""

STREAM_PM25_ALERTS = f"""
    WITH {DISTINCT_POINTS_CTE}
    SELECT device, window_start, window_start + INTERVAL 1 HOUR AS window_end,
        count(*) AS value_count, avg(pm_2_5) AS pm_mean, max(pm_2_5) AS pm_peak
    FROM (
        SELECT *, {time_bucket_sql("15 minutes")} - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM points WHERE device IS NOT NULL AND pm_2_5 IS NOT NULL)
    GROUP BY ALL HAVING value_count >= 2 AND pm_mean > 35.4"""

STREAM_REPORTING_SESSIONS = f"""
    WITH {DISTINCT_POINTS_CTE}
    SELECT device, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS points
    FROM {number_runs_sql("points WHERE device IS NOT NULL", IS_AFTER_GAP, "ts, point_id")}
    GROUP BY device, run_no"""

STREAM_INDOOR_OUTDOOR = f"""
    WITH {DISTINCT_POINTS_CTE}, {HOURLY_PM25_CTE},
    inside AS (
        SELECT device, {time_bucket_sql("1 hour")} AS ts, avg(pm_2_5) AS indoor_pm_2_5
        FROM points WHERE {IS_INDOOR} AND pm_2_5 IS NOT NULL GROUP BY ALL)
    SELECT inside.*, level AS outdoor_pm_2_5,
        CASE WHEN level > 0 THEN indoor_pm_2_5 / level END AS pm_ratio
    FROM inside LEFT JOIN hourly ON hourly.ts = inside.ts AND hourly.{IS_OUTDOOR}"""

STREAM_DAILY_REPORT = f"""
    WITH {DISTINCT_POINTS_CTE},
    indoor AS (
        SELECT *, temp_c * 9 / 5 + 32 AS temp_f, {LOCAL_DATE} AS local_date
        FROM points WHERE {IS_INDOOR})
    {summary_sql("indoor", "device, local_date")}"""
