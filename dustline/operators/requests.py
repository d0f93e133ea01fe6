"""Batch processing of user report requests.

Readings are pre-aggregated per device, date and hour, and selections are deduplicated, so the join
scales with the date range rather than with how often a device reports or is requested.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, unix_date

from dustline.functions.sql import exprs, literal, literals
from dustline.functions.time_text import parse_date
from dustline.functions.times import DAY, to_micros
from dustline.operators.joins import (
    MAX_BROADCAST_ROWS,
    prepare_lookup,
    range_join,
    get_time_bounds,
)
from dustline.operators.reports import (
    METRIC_COLUMNS,
    SUMMARY_COLUMNS,
    compute_hourly_totals,
    merge_hourly_totals,
    summarize_hourly_totals,
)
from dustline.schema import DEFAULT_SITE, Site
from dustline.session import checkpoint_dataframe

SUMMARY = "summary"

# A selection ends at 00:00 on its end date, inclusive. Each local date therefore has two positions:
# an even one for exactly midnight, and the next odd one for the rest of the day.
_POSITIONS_PER_DAY = 2
_POSITIONS_PER_BLOCK = 4 * _POSITIONS_PER_DAY
_RANGE_COLUMNS = ["first_position", "last_position"]
_SELECTION_KEY = ["device", *_RANGE_COLUMNS]


def answer_report_requests(
    requests: DataFrame, readings: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return a ``status`` for every request, plus statistics for each valid summary request.

    The status is the first match among ``incomplete``, ``bad_date``, ``no_data``,
    ``bad_metric`` and ``ok``.
    """
    parsed = _with_position_range(requests)
    selections = parsed.selectExpr(*_SELECTION_KEY).distinct()
    totals = _compute_selection_totals(
        selections,
        _filter_requested_readings(readings, parsed),
        site,
        _get_position_bounds(readings),
    )
    summaries = summarize_hourly_totals(totals, _SELECTION_KEY)
    status_expr = f"""CASE
        WHEN NOT coalesce(device != '' AND start_date != '' AND end_date != '', false)
            THEN 'incomplete'
        WHEN first_position IS NULL OR last_position IS NULL THEN 'bad_date'
        WHEN readings IS NULL THEN 'no_data'
        WHEN metric IN ({literals([SUMMARY, *METRIC_COLUMNS])}) THEN 'ok'
        ELSE 'bad_metric' END"""
    stat_columns = [name for name in SUMMARY_COLUMNS if name != "readings"]
    return parsed.join(prepare_lookup(summaries), _SELECTION_KEY, "left").selectExpr(
        "request_id",
        f"{status_expr} AS status",
        "IF(status = 'ok', readings, NULL) AS readings",
        *(
            f"IF(status = 'ok' AND metric = {literal(SUMMARY)}, {name}, NULL) AS {name}"
            for name in stat_columns
        ),
    )


def answer_metric_requests(
    requests: DataFrame, readings: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the device and outdoor hour-of-day means for each valid single-metric request."""
    metric_requests = _with_position_range(requests).filter(
        f"device != '' AND metric IN ({literals(METRIC_COLUMNS)})"
    )
    outdoor_id = literal(site.outdoor_device)
    bounds = _get_position_bounds(readings)
    mean_entries = ", ".join(
        f"{literal(name)}, try_divide({column}_sum, {column}_count)"
        for name, column in METRIC_COLUMNS.items()
    )

    def build_profiles(
        selections: DataFrame, source_readings: DataFrame, output_col: str
    ) -> DataFrame:
        profile_expr = f"map_from_entries(collect_list((local_hour, map({mean_entries})))) AS {output_col}"
        totals = _compute_selection_totals(
            selections.distinct(), source_readings, site, bounds
        )
        return prepare_lookup(totals.groupBy(*_SELECTION_KEY).agg(expr(profile_expr)))

    device_profiles = build_profiles(
        metric_requests.selectExpr(*_SELECTION_KEY),
        _filter_requested_readings(readings, metric_requests),
        "own",
    )
    outdoor_profiles = build_profiles(
        metric_requests.selectExpr(f"{outdoor_id} AS device", *_RANGE_COLUMNS),
        readings.filter(f"device = {outdoor_id}"),
        "outdoor",
    )
    return (
        metric_requests.join(device_profiles, _SELECTION_KEY)
        .join(outdoor_profiles.drop("device"), _RANGE_COLUMNS, "left")
        .selectExpr("*", "explode(sequence(0, 23)) AS local_hour")
        .filter("own[local_hour] IS NOT NULL OR outdoor[local_hour] IS NOT NULL")
        .selectExpr(
            "request_id",
            "local_hour",
            "own[local_hour][metric] AS device_mean",
            "outdoor[local_hour][metric] AS outdoor_mean",
        )
    )


def _with_position_range(requests: DataFrame) -> DataFrame:
    """Add each request's first and last position. An invalid date gives a null position."""
    return requests.withColumns(
        {
            "first_position": unix_date(parse_date("start_date")) * _POSITIONS_PER_DAY,
            "last_position": unix_date(parse_date("end_date")) * _POSITIONS_PER_DAY,
        }
    )


def _filter_requested_readings(readings: DataFrame, selections: DataFrame) -> DataFrame:
    """Filter readings to each requested device's overall date range, padded by a day on both sides.

    Skip the filter if there are too many devices to broadcast, since totals are cheaper to shuffle than readings.
    """
    first_day, last_day = (
        f"{bound} DIV {_POSITIONS_PER_DAY}"
        for bound in ("min(first_position)", "max(last_position)")
    )
    date_ranges = checkpoint_dataframe(
        selections.groupBy("device").agg(
            *exprs(f"{first_day} - 1 AS opens", f"{last_day} + 1 AS closes")
        )
    )
    if date_ranges.count() > MAX_BROADCAST_ROWS:
        return readings
    join_condition = expr(
        f"device = asked AND unix_micros(ts) BETWEEN opens * {to_micros(DAY)} AND closes * {to_micros(DAY)}"
    )
    return readings.join(
        broadcast(date_ranges.withColumnRenamed("device", "asked")),
        join_condition,
        "left_semi",
    )


def _get_position_bounds(readings: DataFrame) -> tuple[int, int]:
    """Return position bounds covering all readings, padded because local and UTC dates can differ by a day."""
    first_day, last_day = (
        ts_micros // to_micros(DAY) for ts_micros in get_time_bounds(readings)
    )
    return (first_day - 1) * _POSITIONS_PER_DAY, (last_day + 2) * _POSITIONS_PER_DAY


def _compute_selection_totals(
    selections: DataFrame, readings: DataFrame, site: Site, bounds: tuple[int, int]
) -> DataFrame:
    """Compute totals per selection and hour of day."""
    local_micros = f"unix_micros(from_utc_timestamp(ts, {literal(site.zone)}))"
    positioned_readings = readings.selectExpr(
        "*",
        f"{local_micros} AS clock",
        f"pmod(clock, {to_micros(DAY)}) AS time_of_day",
        f"""(clock - time_of_day) DIV {to_micros(DAY)} * {_POSITIONS_PER_DAY}
            + IF(time_of_day = 0, 0, 1) AS position""",
    )
    totals = compute_hourly_totals(
        positioned_readings, ["device", "position"], site, list(METRIC_COLUMNS.values())
    )
    matches = range_join(totals, selections, ["device"], _POSITIONS_PER_BLOCK, bounds)
    return merge_hourly_totals(matches, _SELECTION_KEY)
