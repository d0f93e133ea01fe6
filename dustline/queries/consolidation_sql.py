"""DuckDB SQL equivalents of the queries in ``consolidation``."""

from dustline.queries.shared_sql import (
    EXPORTS_CTE,
    EXPORT_CELLS_CTE,
    HEAT_INDEX,
    INSTANT,
    LOCAL_DATE,
    LOCAL_TIME,
    IS_OUTDOOR,
    READING_COLUMNS_SQL,
    READINGS_CTE,
    RESPONSES_CTE,
    TIME_COLUMN,
    time_bucket_sql,
    csv_ctes_sql,
    format_columns,
    number,
    parse_time_text_sql,
)
from dustline.schema import METRICS, METRIC_NAMES

_STORED = f"{EXPORTS_CTE}, {READINGS_CTE}, stored AS (SELECT *, 'stored' AS origin FROM readings)"


def _merge_sql(store: str) -> str:
    return f"""(
        SELECT * FROM {store}
        UNION ALL
        SELECT {READING_COLUMNS_SQL}, source FROM winners ANTI JOIN {store} USING (device, ts)
        WHERE source = 'node')"""


def _rebuild_sql(store: str, source: str) -> str:
    return f"""(
        SELECT * FROM {store} WHERE device NOT IN (SELECT device FROM winners WHERE source = '{source}')
        UNION ALL
        SELECT {READING_COLUMNS_SQL}, source FROM winners WHERE source = '{source}')"""


def _numbers(columns: dict[str, str]) -> str:
    return ", ".join(
        number(f"c['{name}']") + f" AS {column}" for column, name in columns.items()
    )


def _unpivot_metrics_sql(relation: str) -> str:
    return " UNION ALL ".join(
        f"SELECT device, ts, '{name}' AS column_name, {column} AS cell_value, NULL::VARCHAR AS cell_text FROM {relation}"
        for column, name in METRIC_NAMES.items()
    )


SCAN_EXPORT_CELLS = f"WITH {EXPORT_CELLS_CTE} SELECT * FROM cells"

PARSE_EXPORT_INSTANTS = f"""
    WITH {EXPORTS_CTE}
    SELECT source, file_name, record_no, time_text, ts, {LOCAL_TIME} AS local_ts
    FROM exports WHERE source <> 'room'"""

LOCALIZE_ROOM_CLOCK = f"""
    WITH {EXPORTS_CTE} SELECT file_name, record_no, device, outcome, ts FROM exports WHERE source = 'room'"""

_EXTRAS = {
    "tvoc": "TVOC",
    "t_dew_c": "tDewC",
    "v_bat": "vBat",
    "co2": "co2",
    "pressure": "pressure",
}

UNION_EXPORTS = f"""
    WITH {EXPORTS_CTE}
    SELECT source, file_name, record_no, {READING_COLUMNS_SQL}, {_numbers(_EXTRAS)}, c['note'] AS note
    FROM usable"""

INGEST_NODE_EXPORTS = (
    f"WITH {_STORED} SELECT {READING_COLUMNS_SQL} FROM {_merge_sql('stored')}"
)

INGEST_OUTDOOR_EXPORTS = f"""
    WITH {_STORED} SELECT {READING_COLUMNS_SQL} FROM {_rebuild_sql("stored", "outdoor")} WHERE {IS_OUTDOOR}"""

INGEST_ROOM_EXPORTS = (
    f"WITH {_STORED} SELECT {READING_COLUMNS_SQL} FROM {_rebuild_sql('stored', 'room')}"
)

CONSOLIDATE_ALL_EXPORTS = f"""
    WITH {_STORED} SELECT * FROM {_rebuild_sql(_rebuild_sql(_merge_sql("stored"), "outdoor"), "room")}"""

UPSERT_CORRECTIONS = f"""
    WITH {_STORED},
    newest AS (
        SELECT {READING_COLUMNS_SQL} FROM usable WHERE source = 'node'
        QUALIFY row_number() OVER (
            PARTITION BY device, ts ORDER BY landed_at DESC, file_name DESC, record_no DESC) = 1)
    SELECT newest.*, if(origin IS NULL, 'inserted', 'replaced') AS outcome
    FROM newest LEFT JOIN stored USING (device, ts)
    UNION ALL
    SELECT {READING_COLUMNS_SQL}, 'kept' FROM stored ANTI JOIN newest USING (device, ts)"""

COMPACT_STORE = f"""
    WITH {EXPORTS_CTE}, corrected AS ({UPSERT_CORRECTIONS}) SELECT {READING_COLUMNS_SQL} FROM {_rebuild_sql("corrected", "room")}"""

LOAD_LEGACY_DEVICE_FILES = f"""
    WITH {csv_ctes_sql("SELECT 'legacy' AS source, * FROM legacy_device_files")}
    SELECT file_name[:-5] AS device, record_no, {INSTANT} AS ts, {_numbers(METRIC_NAMES)}
    FROM {parse_time_text_sql("(SELECT *, c['time'] AS time_text FROM records)")} WHERE clock IS NOT NULL"""

MIGRATE_LEGACY_STORE = f"""
    WITH {READINGS_CTE}
    SELECT *, 'stored' AS origin FROM readings
    UNION ALL
    SELECT {READING_COLUMNS_SQL}, 'legacy' FROM ({LOAD_LEGACY_DEVICE_FILES}) ANTI JOIN readings USING (device, ts)
    QUALIFY record_no = min(record_no) OVER (PARTITION BY device, ts)"""

EXPORT_DEVICE_FILES = f"""
    WITH {READINGS_CTE}
    SELECT device, row_number() OVER (PARTITION BY device ORDER BY ts) AS record_no,
        replace(strftime({LOCAL_TIME}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
            || printf('-%02d:00', (epoch_us(ts) - epoch_us({LOCAL_TIME})) // 3600000000) AS time_text,
        {", ".join(METRICS)}
    FROM readings"""

_OWN_NAMES = format_columns("'{0}'", ("device", "time", *METRIC_NAMES.values()))

ARCHIVE_AND_RESTORE_STORE = f"""
    WITH {EXPORTS_CTE},
    survivors AS (
        SELECT *, list_position(['node', 'outdoor', 'room'], source) AS turn FROM winners
        QUALIFY turn = max(turn) OVER (PARTITION BY device))
    SELECT * FROM (
        {_unpivot_metrics_sql("survivors")}
        UNION ALL
        SELECT device, ts, column_name, if(column_name = 'note', NULL, {number("cell")}),
            if(column_name = 'note', cell, NULL)
        FROM survivors JOIN cells USING (source, file_name, record_no)
        WHERE column_name NOT IN ({_OWN_NAMES}, {TIME_COLUMN}) AND NOT list_contains(CASE source
            WHEN 'node' THEN ['tempC']
            WHEN 'outdoor' THEN ['pm2.5_alt', 'temperature', 'humidity']
            ELSE ['pm25', 'pm10', 'temp(°F)', 'humid', 'score'] END, column_name))
    WHERE cell_value IS NOT NULL OR cell_text IS NOT NULL"""

RESPONSES_TO_STORE = f"""
    WITH {RESPONSES_CTE},
    added AS (
        SELECT * FROM fetched ANTI JOIN stored_readings USING (device, ts)
        QUALIFY row_number() OVER (PARTITION BY device, ts ORDER BY fetched_at, file_name, series_no, row_no) = 1),
    named AS (SELECT device, ts, names, entry, unnest(list_distinct(names)) AS name FROM added)
    SELECT device, ts, if(name = 'tempC', 'tempF', name) AS column_name,
        if(name = 'tempC', amount * 9 / 5 + 32, amount) AS cell_value
    FROM (SELECT *, {number("entry[list_position(names, name)]")} AS amount FROM named)
    WHERE amount IS NOT NULL AND name NOT IN ('time', 'device', '')
        AND NOT (name = 'tempF' AND list_contains(names, 'tempC'))"""

REFRESH_DAILY_AVERAGES = f"""
    WITH {_STORED}
    SELECT device, {LOCAL_DATE} AS local_date, count(*) AS readings,
        {format_columns("avg({0}) AS {0}", ("pm_2_5", "temp_f", "rh", "aqi"))},
        avg({HEAT_INDEX}) AS heat_index, bool_or(origin = 'node') AS refreshed
    FROM {_merge_sql("stored")} GROUP BY ALL"""

ROLL_UP_OLD_READINGS = f"""
    WITH {READINGS_CTE}
    SELECT device, if(is_old, {time_bucket_sql("1 hour")}, ts) AS ts, if(is_old, 'hour', 'raw') AS grain,
        count(*) AS readings, count(pm_2_5) AS pm_2_5_count, {format_columns("avg({0}) AS {0}", METRICS)},
        max(pm_2_5) AS pm_2_5_max
    FROM (SELECT *, ts < '2024-10-01 00:00:00+00' AS is_old FROM readings) GROUP BY ALL"""
