"""DuckDB SQL equivalents of the queries in ``reports``."""

from dustline.queries.extracts_sql import export_rows_sql
from dustline.queries.shared_sql import (
    CATEGORIES,
    DAILY_PM25_CTE,
    EXPORTS_CTE,
    HAS_DEVICE,
    HEAT_INDEX,
    HOURLY_PM25_CTE,
    IS_INDOOR,
    LOCAL_DATE,
    LOCAL_HOUR,
    LOCAL_TIME,
    IS_OUTDOOR,
    POINTS_CTE,
    READING_COLUMNS_SQL,
    READINGS_CTE,
    time_bucket_sql,
    category_case_sql,
    format_columns,
    local_midnight_sql,
    number,
    summary_sql,
)

_MEANS = format_columns(
    "avg({0}) AS {0}", ("pm_2_5", "temp_f", "rh", "aqi", "heat_index")
)
_METRIC_VALUE = """CASE metric WHEN 'pm.2.5' THEN pm_2_5 WHEN 'pm.10' THEN pm_10
    WHEN 'tempF' THEN temp_f WHEN 'rh' THEN rh WHEN 'aqi' THEN aqi ELSE heat_index END"""


def _between_dates_sql(start_date: str, end_date: str) -> str:
    return f"ts BETWEEN {local_midnight_sql(start_date)} AND {local_midnight_sql(end_date)}"


def _parse_date_sql(text: str) -> str:
    has_valid_format = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {has_valid_format} THEN try_cast({text} AS DATE) END"


_ENRICHED = f"""{READINGS_CTE},
    enriched AS (SELECT *, {HEAT_INDEX} AS heat_index, {LOCAL_HOUR} AS hour_of_day FROM readings)"""
_PERIOD = f"""{_ENRICHED},
    period AS (SELECT * FROM enriched WHERE {_between_dates_sql("'2024-03-06'", "'2024-11-08'")}),
    indoor AS (SELECT * FROM period WHERE {IS_INDOOR})"""

SUMMARY_REPORT = f"WITH {_PERIOD} {summary_sql('indoor', 'device')}"

DAILY_AVERAGES = f"""
    WITH {_PERIOD}
    SELECT device, {LOCAL_DATE} AS local_date, count(*) AS readings, {_MEANS}
    FROM indoor GROUP BY ALL"""

INDOOR_OUTDOOR_SERIES = f"""
    WITH {_PERIOD}
    SELECT if({IS_OUTDOOR}, 'outdoor', 'indoor') AS side, device, ts, heat_index AS metric_value
    FROM period WHERE {IS_INDOOR} OR {IS_OUTDOOR}"""

INDOOR_OUTDOOR_HOURLY = f"""
    WITH {_PERIOD},
    profiles AS (
        SELECT device, metric, hour_of_day AS local_hour, avg({_METRIC_VALUE}) AS mean
        FROM (SELECT *, unnest(['pm.2.5', 'tempF', 'rh', 'aqi', 'heat_index']) AS metric FROM period)
        GROUP BY ALL),
    inside AS (SELECT * FROM profiles WHERE {IS_INDOOR}),
    outside AS (
        SELECT unnest((SELECT list(DISTINCT device) FROM inside)) AS device, metric, local_hour, mean
        FROM profiles WHERE profiles.{IS_OUTDOOR})
    SELECT device, metric, local_hour, inside.mean AS indoor_mean, outside.mean AS outdoor_mean
    FROM inside FULL JOIN outside USING (device, metric, local_hour)"""

ROOM_CO2_PROFILE = f"""
    WITH {EXPORTS_CTE}
    SELECT device, {LOCAL_HOUR} AS local_hour, count(*) AS readings, avg({number("c['co2']")}) AS co2
    FROM winners WHERE source = 'room' GROUP BY ALL"""

HOURLY_PROFILE = f"""
    WITH {_ENRICHED}
    SELECT device, hour_of_day AS local_hour, count(*) AS readings, {_MEANS}
    FROM enriched GROUP BY ALL"""

PEAK_HOUR = f"""
    SELECT device,
        first(local_hour ORDER BY pm_2_5 DESC, local_hour) FILTER (pm_2_5 IS NOT NULL) AS peak_hour,
        max(pm_2_5) AS peak_mean
    FROM ({HOURLY_PROFILE}) GROUP BY device"""

LIST_DEVICES = f"""
    SELECT device, row_number() OVER (ORDER BY device) AS list_no, count(*) AS readings,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM stored_readings WHERE {IS_INDOOR} GROUP BY device"""

_REQUESTS = f"""{_ENRICHED},
    dated AS (
        SELECT *, {_parse_date_sql("start_date")} AS first_day, {_parse_date_sql("end_date")} AS last_day
        FROM report_requests),
    selected AS (
        SELECT request_id, metric, enriched.*
        FROM dated JOIN enriched USING (device) WHERE {_between_dates_sql("first_day", "last_day")}),
    checked AS (
        SELECT *, CASE
            WHEN '' IN ({format_columns("coalesce({0}, '')", ("device", "start_date", "end_date"))})
                THEN 'incomplete'
            WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
            WHEN request_id NOT IN (SELECT request_id FROM selected) THEN 'no_data'
            WHEN metric IN ('summary', 'pm.2.5', 'pm.10', 'tempF', 'rh', 'aqi', 'heat_index')
                THEN 'ok'
            ELSE 'bad_metric' END AS status
        FROM dated)"""

ANSWER_REPORT_REQUESTS = f"""
    WITH {_REQUESTS},
    sizes AS (SELECT request_id, count(*) AS size FROM selected GROUP BY ALL),
    asked AS (SELECT * FROM checked WHERE status = 'ok' AND metric = 'summary'),
    summaries AS ({summary_sql("selected SEMI JOIN asked USING (request_id)", "request_id")})
    SELECT request_id, status, CASE WHEN status = 'ok' THEN size END AS readings,
        summaries.* EXCLUDE (request_id, readings)
    FROM checked LEFT JOIN sizes USING (request_id) LEFT JOIN summaries USING (request_id)"""

ANSWER_METRIC_REQUESTS = f"""
    WITH {_REQUESTS},
    asked AS (SELECT * FROM checked WHERE status = 'ok' AND metric <> 'summary'),
    inside AS (
        SELECT request_id, hour_of_day AS local_hour, avg({_METRIC_VALUE}) AS device_mean
        FROM selected SEMI JOIN asked USING (request_id) GROUP BY ALL),
    outside AS (
        SELECT request_id, hour_of_day AS local_hour, avg({_METRIC_VALUE}) AS outdoor_mean
        FROM asked JOIN enriched ON enriched.{IS_OUTDOOR} AND {_between_dates_sql("first_day", "last_day")}
        GROUP BY ALL)
    SELECT request_id, local_hour, device_mean, outdoor_mean
    FROM inside FULL JOIN outside USING (request_id, local_hour)"""

POINTS_TO_REPORT = f"""
    WITH {POINTS_CTE}, {READINGS_CTE},
    extracted AS (
        SELECT *, temp_c * 9 / 5 + 32 AS temp_f FROM ({export_rows_sql(f"points WHERE {HAS_DEVICE}")})),
    merged AS (
        SELECT * FROM readings
        UNION ALL
        SELECT {READING_COLUMNS_SQL} FROM extracted ANTI JOIN readings USING (device, ts)),
    indoor AS (SELECT * FROM merged WHERE {IS_INDOOR} AND {_between_dates_sql("'2024-03-01'", "'2024-11-12'")})
    {summary_sql("indoor", "device")}"""

REPORT_BY_PLACE = f"""
    WITH {_ENRICHED},
    names AS (
        SELECT device, {time_bucket_sql("1 millisecond")} AS ts, last(display_name ORDER BY ts, point_id) AS place
        FROM sensor_points WHERE display_name IS NOT NULL GROUP BY ALL)
    SELECT place, count(DISTINCT device) AS devices, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
        avg(pm_2_5) AS pm_2_5_mean, max(pm_2_5) AS pm_2_5_max,
        {format_columns("avg({0}) AS {0}_mean", ("temp_f", "rh", "heat_index"))},
        {category_case_sql("pm_2_5_mean", CATEGORIES)} AS category
    FROM enriched ASOF LEFT JOIN names USING (device, ts) WHERE {IS_INDOOR} GROUP BY place"""

WEEKLY_PROFILE = f"""
    WITH {READINGS_CTE}
    SELECT device, isodow({LOCAL_TIME})::INT AS iso_weekday, {LOCAL_HOUR} AS local_hour,
        count(*) AS readings, {format_columns("avg({0}) AS {0}", ("pm_2_5", "temp_f", "rh"))}
    FROM readings WHERE {IS_INDOOR} GROUP BY ALL"""

CALENDAR_ROLLUP = f"""
    WITH {READINGS_CTE}
    SELECT CASE WHEN device IS NULL THEN if(local_month IS NULL, 'fleet', 'month')
            ELSE if(local_month IS NULL, 'device', 'device_month') END AS grain,
        device, local_month, count(*) AS readings, count(DISTINCT id) AS devices,
        avg(pm_2_5) AS pm_2_5_mean, max(pm_2_5) AS pm_2_5_max,
        avg(temp_f) AS temp_f_mean, avg(rh) AS rh_mean
    FROM (
        SELECT *, device AS id, date_trunc('month', {LOCAL_DATE})::DATE AS local_month
        FROM readings WHERE {IS_INDOOR})
    GROUP BY CUBE (device, local_month) HAVING count(*) > 0"""

WORST_DEVICES_PER_DAY = f"""
    WITH {DAILY_PM25_CTE}
    SELECT local_date,
        (row_number() OVER (PARTITION BY local_date ORDER BY level DESC, device))::INT AS rank_no,
        device, level AS pm_2_5_mean, value_count, {category_case_sql("level", CATEGORIES)} AS category
    FROM daily QUALIFY rank_no <= 5"""

FLEET_HOURLY_BANDS = f"""
    WITH {HOURLY_PM25_CTE},
    bands AS (
        SELECT ts, count(*) AS devices, count(*) FILTER (level > 35.4) AS devices_above,
            quantile_cont(level, 0.1) AS p10, quantile_cont(level, 0.5) AS p50,
            quantile_cont(level, 0.9) AS p90
        FROM hourly WHERE {IS_INDOOR} GROUP BY ts)
    SELECT bands.*, level AS outdoor_pm_2_5
    FROM bands LEFT JOIN hourly ON hourly.ts = bands.ts AND {IS_OUTDOOR}"""
