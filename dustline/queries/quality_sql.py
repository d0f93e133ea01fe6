"""DuckDB SQL equivalents of the queries in ``quality``."""

from dustline.queries.extracts_sql import export_rows_sql
from dustline.queries.shared_sql import (
    IS_AFTER_GAP,
    DISTINCT_POINTS_CTE,
    EXPORTS_CTE,
    EXPORT_CELLS_CTE,
    HAS_DEVICE,
    LOCAL_DATE,
    POINTS_CTE,
    READINGS_CTE,
    RESPONSES_CTE,
    TIME_COLUMN,
    UTC_DATE,
    PM25_VALUES_CTE,
    time_bucket_sql,
    format_columns,
    local_midnight_sql,
    number,
    number_runs_sql,
)
from dustline.schema import DUST_COUNTS, DUST_MASSES, FIELDS, METRICS


def _values_differ_sql(a: str, b: str) -> str:
    return f"(({a} IS NULL) <> ({b} IS NULL) OR abs({a} - {b}) > 0.000001)"


_FATES = f"""{EXPORTS_CTE},
    fates AS (
        SELECT source, exports.file_name, exports.record_no, device, ts,
            winners.file_name AS kept_file, winners.record_no AS kept_record_no,
            CASE WHEN exports.outcome = 'invalid' THEN 'bad_time'
                WHEN exports.outcome = 'ambiguous' THEN 'ambiguous_time'
                WHEN device IS NULL THEN 'no_device'
                WHEN (kept_file, kept_record_no) <> (exports.file_name, exports.record_no)
                    THEN 'duplicate'
                ELSE 'kept' END AS reason
        FROM exports LEFT JOIN winners USING (source, device, ts))"""

QUARANTINE_EXPORT_RECORDS = f"""
    WITH {_FATES}
    SELECT source, file_name, record_no, reason, kept_file, kept_record_no
    FROM fates WHERE reason <> 'kept'"""

AUDIT_EXPORT_FILES = f"""
    WITH {_FATES},
    names AS (SELECT source, file_name, list(column_name) AS header FROM headers GROUP BY ALL)
    SELECT source, file_name,
        CASE WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
            WHEN count(record_no) = 0 THEN 'empty'
            WHEN NOT list_contains(coalesce(header, []), {TIME_COLUMN}) THEN 'no_time_column'
            WHEN source = 'node' AND NOT list_contains(header, 'device') THEN 'no_device_column'
            ELSE 'ok' END AS status,
        count(record_no) AS records,
        {format_columns("count(*) FILTER (reason = '{0}') AS {0}", ("bad_time", "ambiguous_time", "no_device"))},
        count(*) FILTER (reason = 'duplicate') AS duplicates,
        count(*) FILTER (reason = 'kept') AS kept,
        count(DISTINCT device) FILTER (reason = 'kept') AS devices,
        min(ts) FILTER (reason = 'kept') AS first_ts, max(ts) FILTER (reason = 'kept') AS last_ts
    FROM files LEFT JOIN names USING (source, file_name) LEFT JOIN fates USING (source, file_name)
    GROUP BY source, file_name, header"""

PROFILE_EXPORT_COLUMNS = f"""
    WITH {EXPORT_CELLS_CTE}
    SELECT source, column_name, count(DISTINCT file_name) AS files,
        min(landed_at) AS first_landed, max(landed_at) AS last_landed,
        count(record_no) - count(cell) AS empty_cells, count(value) AS number_cells,
        count(cell) - count(value) AS other_cells, min(value) AS min_number, max(value) AS max_number
    FROM (
        SELECT source, file_name, column_name, files.landed_at, record_no,
            c[column_name] AS cell, {number("cell")} AS value
        FROM headers JOIN files USING (source, file_name) LEFT JOIN records USING (source, file_name))
    GROUP BY ALL"""

AUDIT_RESPONSES = f"""
    WITH {RESPONSES_CTE},
    sizes AS (SELECT file_name, count(*) AS size FROM flattened GROUP BY ALL)
    SELECT file_name,
        CASE WHEN NOT is_complete THEN 'malformed' WHEN message IS NOT NULL THEN 'error'
            WHEN size IS NULL THEN 'empty' ELSE 'ok' END AS status,
        CASE WHEN is_complete THEN message END AS message, coalesce(size, 0) AS row_count,
        count(ts) AS usable_rows, count(DISTINCT device) AS devices,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM responses LEFT JOIN sizes USING (file_name) LEFT JOIN fetched USING (file_name)
    GROUP BY ALL"""

VALIDATE_POINTS = f"""
    WITH {DISTINCT_POINTS_CTE},
    rules AS (
        SELECT point_id, device, ts,
            coalesce(device, '') = '' AS no_device,
            {" AND ".join(f"{field} IS NULL" for field in FIELDS)} AS no_values,
            {" OR ".join(f"{field} < 0" for field in DUST_COUNTS + DUST_MASSES)} AS negative_dust,
            rh NOT BETWEEN 0 AND 100 AS humidity_range,
            temp_c NOT BETWEEN -40 AND 85 AS temperature_range,
            pm_1_0 > pm_2_5 OR pm_2_5 > pm_10 AS size_order
        FROM points)
    SELECT point_id, rule_name, device, ts
    FROM (UNPIVOT rules ON COLUMNS(* EXCLUDE (point_id, device, ts)) INTO NAME rule_name VALUE broken)
    WHERE broken"""

MERGE_CONFLICTS = f"""
    WITH {EXPORTS_CTE}, {READINGS_CTE}
    SELECT * FROM (
        SELECT device, ts, unnest([{format_columns("'{0}'", METRICS)}]) AS metric,
            unnest([{format_columns("readings.{0}", METRICS)}]) AS stored_value,
            unnest([{format_columns("winners.{0}", METRICS)}]) AS incoming_value
        FROM winners JOIN readings USING (device, ts) WHERE source = 'node')
    WHERE {_values_differ_sql("stored_value", "incoming_value")}"""

_CHANGED = " OR ".join(
    _values_differ_sql(f"old.{metric}", f"new.{metric}") for metric in METRICS
)

REBUILD_IMPACT = f"""
    WITH {EXPORTS_CTE}, {READINGS_CTE},
    new AS (SELECT * FROM winners WHERE source <> 'node'),
    old AS (SELECT * FROM readings JOIN (SELECT DISTINCT source, device FROM new) USING (device))
    SELECT source, device, count(old.ts) AS stored_rows, count(new.ts) AS incoming_rows,
        count(*) FILTER (new.ts IS NULL) AS lost_rows, count(*) FILTER (old.ts IS NULL) AS added_rows,
        count(*) FILTER (old.ts = new.ts AND ({_CHANGED})) AS changed_rows,
        min(old.ts) FILTER (new.ts IS NULL) AS first_lost,
        max(old.ts) FILTER (new.ts IS NULL) AS last_lost
    FROM old FULL JOIN new USING (source, device, ts) GROUP BY ALL"""

PLAN_BACKFILL = f"""
    WITH {POINTS_CTE},
    missing AS (
        SELECT device, {UTC_DATE} AS day
        FROM ({export_rows_sql(f"points WHERE {HAS_DEVICE}")}) ANTI JOIN stored_readings USING (device, ts))
    SELECT device, timezone('UTC', min(day)::TIMESTAMP) AS range_start,
        timezone('UTC', (max(day) + 1)::TIMESTAMP) AS range_end, count(*) AS missing_rows
    FROM (SELECT *, day - (dense_rank() OVER (PARTITION BY device ORDER BY day))::INT AS run FROM missing)
    GROUP BY device, run"""

LATE_ARRIVAL_PROFILE = """
    WITH once AS (
        SELECT point_id, device, epoch_us(ts) AS measured, epoch_us(received_at) AS received,
            count(*) AS copies
        FROM sensor_points GROUP BY ALL)
    SELECT device, count(*) AS points, sum(copies - 1)::BIGINT AS redelivered,
        count(*) FILTER (delay >= 2 * 3600) AS late_2h, count(*) FILTER (delay >= 24 * 3600) AS late_1d,
        max(delay) AS max_delay_seconds, count(*) FILTER (overtaken) AS out_of_order
    FROM (
        SELECT *, (received - measured) / 1e6 AS delay,
            received > min(received) OVER (PARTITION BY device ORDER BY measured
                RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS overtaken
        FROM once)
    GROUP BY device"""

REPORTING_GAPS = """
    SELECT device, lag(ts) OVER (PARTITION BY device ORDER BY ts) AS gap_start, ts AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start)) / 6e7 AS gap_minutes
    FROM stored_readings QUALIFY gap_minutes > 60"""

DAILY_COMPLETENESS = f"""
    WITH {READINGS_CTE},
    dated AS (SELECT *, {LOCAL_DATE} AS local_date FROM readings),
    calendar AS (
        SELECT device, min(local_date) + unnest(range(max(local_date) - min(local_date) + 1))::INT
            AS local_date
        FROM dated GROUP BY device)
    SELECT device, local_date, count(ts) AS readings,
        ((epoch({local_midnight_sql("local_date + 1")}) - epoch({local_midnight_sql("local_date")})) / 3600)::INT
            AS hours_in_day,
        (count(DISTINCT {time_bucket_sql("1 hour")}) FILTER (pm_2_5 IS NOT NULL))::INT AS hours_covered,
        4 * hours_covered >= 3 * hours_in_day AS is_complete
    FROM calendar LEFT JOIN dated USING (device, local_date) GROUP BY device, local_date"""

_BOOTS = number_runs_sql(
    "points WHERE device IS NOT NULL AND boot IS NOT NULL",
    "boot <> lag(boot) OVER w",
    "ts, point_id",
)

BOOT_SESSIONS = f"""
    WITH {DISTINCT_POINTS_CTE}
    SELECT device, run_no AS session_no, boot, min(ts) AS first_ts, max(ts) AS last_ts,
        count(*) AS points,
        first(v_bat ORDER BY ts, point_id) FILTER (v_bat IS NOT NULL) AS v_bat_first,
        last(v_bat ORDER BY ts, point_id) FILTER (v_bat IS NOT NULL) AS v_bat_last,
        (v_bat_last - v_bat_first) * 86400e6 / nullif(
            max(epoch_us(ts)) FILTER (v_bat IS NOT NULL)
                - min(epoch_us(ts)) FILTER (v_bat IS NOT NULL), 0) AS volts_per_day
    FROM {_BOOTS} GROUP BY device, run_no, boot"""

_STAYS = number_runs_sql(
    "points WHERE device IS NOT NULL AND display_name IS NOT NULL",
    "display_name <> lag(display_name) OVER w",
    "ts, point_id",
)

DISPLAY_NAME_HISTORY = f"""
    WITH {DISTINCT_POINTS_CTE}
    SELECT device, run_no AS stay_no, display_name, min(ts) AS valid_from,
        lead(min(ts)) OVER (PARTITION BY device ORDER BY run_no) AS valid_to, count(*) AS points
    FROM {_STAYS} GROUP BY device, run_no, display_name"""

LINK_DEVICES_AND_NAMES = """
    WITH RECURSIVE
    uses AS (SELECT DISTINCT device, display_name FROM sensor_points WHERE device IS NOT NULL),
    reach AS (
        SELECT device, device AS member FROM uses
        UNION
        SELECT reach.device, other.device
        FROM reach JOIN uses ON uses.device = reach.member
            JOIN uses AS other ON other.display_name = uses.display_name)
    SELECT reach.device, min(member) AS family_id, count(DISTINCT member) AS family_devices,
        count(DISTINCT display_name) AS family_names
    FROM reach JOIN uses ON uses.device = reach.member GROUP BY reach.device"""

STUCK_SENSOR_RUNS = f"""
    WITH {PM25_VALUES_CTE}
    SELECT device, min(ts) AS first_ts, max(ts) AS last_ts, pm_2_5, count(*) AS readings
    FROM {number_runs_sql("pm", f"pm_2_5 <> lag(pm_2_5) OVER w OR {IS_AFTER_GAP}")}
    GROUP BY device, run_no, pm_2_5 HAVING epoch_us(last_ts) - epoch_us(first_ts) >= 4 * 3600e6"""

PM25_SPIKES = f"""
    WITH {PM25_VALUES_CTE}
    SELECT * FROM (
        SELECT device, ts, pm_2_5, list_median(near) AS local_median,
            list_median([abs(value - list_median(near)) FOR value IN near]) AS local_spread
        FROM (
            SELECT *, list(pm_2_5) OVER (
                PARTITION BY device ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS near
            FROM pm)
        WHERE len(near) = 7)
    WHERE abs(pm_2_5 - local_median) > greatest(10, 6 * local_spread)"""
