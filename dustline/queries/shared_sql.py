"""DuckDB SQL fragments shared by the other ``*_sql`` modules. Each input is a view named after its file."""

from collections.abc import Iterable

from dustline.schema import FIELDS, FIELD_NAMES, METRICS

IS_INDOOR = "NOT starts_with(device, '88439')"
IS_OUTDOOR = "device = '88439'"
HAS_DEVICE = "device NOT IN ('', 'None')"
LOCAL_TIME = "timezone('America/New_York', ts)"
LOCAL_DATE = f"{LOCAL_TIME}::DATE"
LOCAL_HOUR = f"hour({LOCAL_TIME})::INT"
UTC_DATE = "timezone('UTC', ts)::DATE"
READING_COLUMNS_SQL = f"device, ts, {', '.join(METRICS)}"


def format_columns(template: str, names: Iterable[str]) -> str:
    """Format the template with each column name and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


def time_bucket_sql(width: str) -> str:
    bucket_start = (
        f"time_bucket(INTERVAL '{width}', timezone('UTC', ts), TIMESTAMP '1970-01-01')"
    )
    return f"timezone('UTC', {bucket_start})"


def local_midnight_sql(date: str) -> str:
    return f"timezone('America/New_York', ({date})::TIMESTAMP)"


def number(text: str) -> str:
    decimal_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{decimal_pattern}') AND isfinite({value}) THEN {value} END"


def parse_time_text_sql(relation: str) -> str:
    """Build a subquery that parses ``time_text`` into ``clock`` (a naive timestamp) and ``offset_text``."""
    iso_pattern = (
        r"^ *(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)? *$"
    )
    spreadsheet_pattern = r"^ *(\d\d?)/(\d\d?)/(\d{4}) (\d\d?:\d\d) *$"
    iso_parts = f"regexp_extract(time_text, '{iso_pattern}', ['day', 'minute', 'second', 'zone'])"
    return rf"""(
        SELECT * EXCLUDE (iso), iso.zone AS offset_text,
            CASE WHEN iso.day <> ''
                    THEN iso.day || ' ' || iso.minute || coalesce(nullif(iso.second[:10], ''), ':00')
                WHEN regexp_matches(time_text, '{spreadsheet_pattern}')
                    THEN regexp_replace(time_text, '{spreadsheet_pattern}', '\3-\1-\2 \4:00') END AS plain,
            CASE WHEN plain NOT LIKE '% 24:%' AND plain NOT LIKE '0000%'
                THEN try_cast(plain AS TIMESTAMP) END AS clock
        FROM (SELECT *, {iso_parts} AS iso FROM {relation}))"""


INSTANT = """timezone('UTC', clock - to_minutes(CASE WHEN length(offset_text) = 6
    THEN (offset_text[1] || '1')::INT * (offset_text[2:3]::INT * 60 + offset_text[5:6]::INT)
    ELSE 0 END))"""

HEAT_INDEX = """CASE
    WHEN temp_f < 80 OR rh < 40 THEN 0.5 * (temp_f + 61 + 1.2 * (temp_f - 68) + 0.094 * rh)
    ELSE -42.379 + 2.04901523 * temp_f + 10.14333127 * rh - 0.22475541 * temp_f * rh
        - 0.00683783 * temp_f * temp_f - 0.05481717 * rh * rh
        + 0.00122874 * temp_f * temp_f * rh + 0.00085282 * temp_f * rh * rh
        - 0.00000199 * temp_f * temp_f * rh * rh
        + CASE WHEN rh > 85 AND temp_f <= 87 THEN ((rh - 85) / 10) * ((87 - temp_f) / 5) ELSE 0 END
    END"""


def category_case_sql(level: str, labels: Iterable[str]) -> str:
    """Build a CASE expression that maps a PM2.5 level to one of six category labels."""
    upper_bounds = ("12.0", "35.4", "55.4", "150.4", "250.4", "'inf'")
    cases = (
        f"WHEN {level} <= {bound} THEN '{label}'"
        for bound, label in zip(upper_bounds, labels)
    )
    return f"CASE {' '.join(cases)} END"


CATEGORIES = (
    "Good",
    "Moderate",
    "Unhealthy for Sensitive Groups",
    "Unhealthy",
    "Very Unhealthy",
    "Hazardous",
)
COLORS = ("green", "yellow", "orange", "red", "purple", "maroon")


def summary_sql(relation: str, group_keys: str) -> str:
    """Build a query that summarizes the readings in ``relation`` by ``group_keys``."""
    return f"""
        SELECT {group_keys}, count(*) AS readings,
            avg(pm_2_5) AS pm_2_5_mean, max(pm_2_5) AS pm_2_5_max, min(pm_2_5) AS pm_2_5_min,
            first(local_hour ORDER BY hour_mean DESC, local_hour)
                FILTER (hour_mean IS NOT NULL) AS peak_hour,
            avg(temp_f) AS temp_f_mean, avg(rh) AS rh_mean, avg(aqi) AS aqi_mean,
            avg({HEAT_INDEX}) AS heat_index_mean,
            {category_case_sql("pm_2_5_mean", CATEGORIES)} AS category,
            {category_case_sql("pm_2_5_mean", COLORS)} AS color
        FROM (
            SELECT *, {LOCAL_HOUR} AS local_hour,
                avg(pm_2_5) OVER (PARTITION BY {group_keys}, local_hour) AS hour_mean
            FROM {relation})
        GROUP BY {group_keys}"""


def number_runs_sql(relation: str, starts_new_run: str, order_by: str = "ts") -> str:
    """Build a subquery that adds ``run_no`` per device. ``starts_new_run`` can use ``lag(...) OVER w``."""
    return f"""(
        SELECT *, sum(opens::INT) OVER (PARTITION BY device ORDER BY {order_by})::BIGINT AS run_no
        FROM (
            SELECT *, coalesce({starts_new_run}, true) AS opens
            FROM {relation} WINDOW w AS (PARTITION BY device ORDER BY {order_by})))"""


IS_AFTER_GAP = "epoch_us(ts) - epoch_us(lag(ts) OVER w) > 3600000000"

_FINITE_OR_NULL_TEMPLATE = "CASE WHEN isfinite({0}) THEN {0} END AS {0}"
POINTS_CTE = f"points AS (SELECT * REPLACE ({format_columns(_FINITE_OR_NULL_TEMPLATE, FIELDS)}) FROM sensor_points)"
DISTINCT_POINTS_CTE = f"points AS (SELECT DISTINCT * REPLACE ({format_columns(_FINITE_OR_NULL_TEMPLATE, FIELDS)}) FROM sensor_points)"
READINGS_CTE = f"readings AS (SELECT device, ts, {format_columns(_FINITE_OR_NULL_TEMPLATE, METRICS)} FROM stored_readings)"
PM25_VALUES_CTE = (
    "pm AS (SELECT device, ts, pm_2_5 FROM stored_readings WHERE isfinite(pm_2_5))"
)
HOURLY_PM25_CTE = f"""{PM25_VALUES_CTE},
    hourly AS (SELECT device, {time_bucket_sql("1 hour")} AS ts, avg(pm_2_5) AS level FROM pm GROUP BY ALL)"""
DAILY_PM25_CTE = f"""{PM25_VALUES_CTE},
    daily AS (
        SELECT device, {LOCAL_DATE} AS local_date, avg(pm_2_5) AS level, count(*) AS value_count
        FROM pm WHERE {IS_INDOOR} GROUP BY ALL)"""


def csv_ctes_sql(files_query: str) -> str:
    """Build the CSV parsing CTEs: ``files``, ``headers``, non-empty ``cells``, and ``records`` with cell map ``c``."""
    return rf"""
    files AS ({files_query}),
    lines AS (
        SELECT source, file_name, landed_at,
            (generate_subscripts(kept, 1) - 1)::INT AS record_no, unnest(kept) AS line
        FROM (
            SELECT *, list_filter(
                regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n'),
                lambda line: line <> '') AS kept
            FROM files WHERE ends_with(file_name, '.csv'))),
    placed AS (
        SELECT source, file_name, record_no, place,
            CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS cell
        FROM (
            SELECT *, generate_subscripts(parts, 1) AS place, unnest(parts) AS raw
            FROM (
                SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS parts
                FROM lines))
        WHERE cell <> ''),
    headers AS (
        SELECT source, file_name, cell AS column_name, min(place) AS place
        FROM placed WHERE record_no = 0 GROUP BY ALL),
    cells AS (
        SELECT source, file_name, record_no, column_name, cell
        FROM placed JOIN headers USING (source, file_name, place) WHERE record_no > 0),
    records AS (
        SELECT source, file_name, landed_at, record_no,
            map(list(column_name) FILTER (cell IS NOT NULL), list(cell) FILTER (cell IS NOT NULL)) AS c
        FROM lines LEFT JOIN cells USING (source, file_name, record_no)
        WHERE record_no > 0 GROUP BY ALL)"""


EXPORT_CELLS_CTE = csv_ctes_sql(
    " UNION ALL ".join(
        f"SELECT '{source}' AS source, * FROM {source}_export_files"
        for source in ("node", "outdoor", "room")
    )
)
TIME_COLUMN = """CASE source WHEN 'node' THEN 'time' WHEN 'outdoor' THEN 'time_stamp'
    ELSE 'timestamp(America/New_York)' END"""


def _parse_metric_sql(
    node_column: str, outdoor_column: str | None, room_column: str
) -> str:
    outdoor_cell = f"c['{outdoor_column}']" if outdoor_column else "NULL"
    cell = f"CASE source WHEN 'node' THEN c['{node_column}'] WHEN 'room' THEN c['{room_column}'] ELSE {outdoor_cell} END"
    return number(cell)


# Since 2007, New York skips 02:00 on March's second Sunday and repeats 01:00 on November's first.
_IS_DST_GAP = "month(clock) = 3 AND day(clock) BETWEEN 8 AND 14 AND isodow(clock) = 7 AND hour(clock) = 2"
_IS_DST_OVERLAP = (
    "month(clock) = 11 AND day(clock) <= 7 AND isodow(clock) = 7 AND hour(clock) = 1"
)

EXPORTS_CTE = rf"""{EXPORT_CELLS_CTE},
    timed AS (
        SELECT *, CASE
                WHEN clock IS NULL OR source = 'room' AND offset_text <> '' THEN 'invalid'
                WHEN source = 'room' AND {_IS_DST_OVERLAP} THEN 'ambiguous'
                WHEN source = 'room' AND {_IS_DST_GAP} THEN 'shifted'
                ELSE 'ok' END AS outcome
        FROM {parse_time_text_sql(f"(SELECT *, c[{TIME_COLUMN}] AS time_text FROM records)")}),
    exports AS MATERIALIZED (
        SELECT source, file_name, landed_at, record_no, c, time_text, outcome,
            CASE source WHEN 'node' THEN nullif(c['device'], 'None') WHEN 'outdoor' THEN '88439'
                ELSE regexp_replace(regexp_replace(file_name[:-5], '\(\d+\)', '', 'g'),
                    '^[\s\pZ]+|[\s\pZ]+$', '', 'g') END AS device,
            CASE WHEN outcome = 'shifted'
                    THEN timezone('America/New_York', clock::DATE + INTERVAL 3 HOUR)
                WHEN outcome = 'ok' AND source = 'room' THEN timezone('America/New_York', clock)
                WHEN outcome = 'ok' THEN {INSTANT} END AS ts,
            {_parse_metric_sql("pm.2.5", "pm2.5_alt", "pm25")} AS pm_2_5,
            {_parse_metric_sql("pm.10", None, "pm10")} AS pm_10,
            CASE WHEN source = 'node' AND file_name IN (
                    SELECT file_name FROM headers WHERE source = 'node' AND column_name = 'tempC')
                THEN {number("c['tempC']")} * 9 / 5 + 32
                ELSE {_parse_metric_sql("tempF", "temperature", "temp(°F)")} END AS temp_f,
            {_parse_metric_sql("rh", "humidity", "humid")} AS rh,
            {_parse_metric_sql("aqi", None, "score")} AS aqi
        FROM timed),
    usable AS (SELECT * FROM exports WHERE device IS NOT NULL AND ts IS NOT NULL),
    winners AS (
        SELECT * FROM usable
        QUALIFY row_number() OVER (PARTITION BY source, device, ts ORDER BY file_name, record_no) = 1)"""

_SERIES_JSON_SCHEMA = (
    '[{"tags": {"devID": "VARCHAR"}, "columns": ["VARCHAR"], "values": [["VARCHAR"]]}]'
)
_RESPONSE_FIELDS = ", ".join(
    number(f"entry[list_position(one.columns, '{name}')]") + f" AS {field}"
    for field, name in FIELD_NAMES.items()
)
RESPONSES_CTE = f"""
    responses AS (
        SELECT file_name, fetched_at,
            coalesce(json_type(parsed) = 'OBJECT'
                AND coalesce(json_type(parsed, '$.results'), 'NULL') IN ('ARRAY', 'NULL'), false)
                AS is_complete,
            coalesce(parsed ->> '$.error', parsed ->> '$.results[0].error') AS message,
            from_json(parsed -> '$.results[0].series', '{_SERIES_JSON_SCHEMA}') AS series
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS parsed FROM query_responses)),
    flattened AS (
        SELECT file_name, fetched_at, series_no, row_no, one.tags.devID AS device,
            one.columns AS names, entry, entry[list_position(one.columns, 'time')] AS time_text, {_RESPONSE_FIELDS}
        FROM (
            SELECT *, generate_subscripts(one.values, 1)::INT AS row_no, unnest(one.values) AS entry
            FROM (
                SELECT file_name, fetched_at,
                    generate_subscripts(series, 1)::INT AS series_no, unnest(series) AS one
                FROM responses WHERE is_complete AND message IS NULL))),
    fetched AS (
        SELECT *, {INSTANT} AS ts, temp_c * 9 / 5 + 32 AS temp_f
        FROM {parse_time_text_sql("flattened")} WHERE {HAS_DEVICE} AND clock IS NOT NULL)"""
