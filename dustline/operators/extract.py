"""Time series extracts: filtering, grouping, bucketing, aggregation and gap filling in one query plan."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from dustline.functions.sql import pushdown_barrier, exprs, literal, quoted
from dustline.functions.time_text import parse_instant
from dustline.functions.times import DAY, HOUR, MILLISECOND, to_micros
from dustline.operators.buckets import aggregate_by_bucket, average_by_bucket
from dustline.operators.fill import fill_constant, fill_linear, fill_null, fill_previous
from dustline.operators.filters import (
    LOOKBACK_PATTERN,
    TimeRange,
    compute_covering_ranges,
    filter_points,
    filter_ranges,
)
from dustline.operators.joins import range_join
from dustline.schema import FIELDS, FIELD_NAMES

FILL_MODES = {
    "none": None,
    "null": fill_null,
    "previous": fill_previous,
    "linear": fill_linear,
}

_FIELD_COLUMNS = {name: column for column, name in FIELD_NAMES.items()}
_MAX_BLOCKS_PER_REQUEST = 10_000


@dataclass(frozen=True)
class Extract:
    """Query parameters for an extract from a table of points.

    Attributes:
        span: The time range; unbounded if omitted.
        select: Field names, which are averaged, and ``(alias, aggregate)`` pairs.
        condition: A predicate on points, applied with the time range before aggregation.
        tags: The grouping columns that identify a series.
        every: The bucket width, in whole milliseconds; ``None`` gives one row per series.
        fill: ``none`` omits empty buckets; ``null``, ``previous``, ``linear`` or a number
            fills gaps so that each series has every bucket in the range.
    """

    span: TimeRange | None = None
    select: Sequence[str | tuple[str, str | Column]] = FIELDS
    condition: str | Column | None = None
    tags: Sequence[str] = ("device",)
    every: timedelta | None = MILLISECOND
    fill: str | float = "none"

    def __post_init__(self) -> None:
        if isinstance(self.select, str) or not self.select:
            raise ValueError(
                "select takes a list with at least one field or labeled aggregate"
            )
        if self.every is not None and (
            self.every < MILLISECOND or self.every % MILLISECOND
        ):
            raise ValueError(f"buckets are whole milliseconds wide, not {self.every}")
        if _get_fill_function(self.fill) and (self.span is None or self.every is None):
            raise ValueError("filling needs a time range and a bucket width")


def extract_series(points: DataFrame, spec: Extract) -> DataFrame:
    """Apply ``spec`` and return the tags, the bucket start ``ts`` and one column per selected item."""
    aggregates = _build_aggregates(spec.select, points.columns)
    _require_columns(spec.tags, points.columns)
    if collisions := sorted(aggregates.keys() & {*spec.tags, "ts"}):
        raise ValueError(f"labels {collisions} are taken by the tags or the time")
    try:
        filtered = filter_points(points, spec.span, spec.condition)
        buckets = aggregate_by_bucket(filtered, aggregates, spec.every, spec.tags)
    except AnalysisException as error:
        raise ValueError(f"the extract does not fit the table: {error}") from error
    fill_fn = _get_fill_function(spec.fill)
    return fill_fn(buckets, spec.every, spec.span, spec.tags) if fill_fn else buckets


def describe_exports(df: DataFrame, export_col: str) -> DataFrame:
    """Return the row count, device count, time range and mean PM2.5 per ``export_col`` value."""
    return df.groupBy(export_col).agg(
        *exprs(
            "count(*) AS row_count",
            "count(DISTINCT device) AS devices",
            "min(ts) AS first_ts",
            "max(ts) AS last_ts",
            "avg(pm_2_5) AS pm_2_5_mean",
        )
    )


def resolve_extract_requests(requests: DataFrame) -> DataFrame:
    """Resolve each saved request to an ``is_valid`` flag and inclusive bounds in epoch microseconds.

    A lookback of exactly ``0`` selects the request's absolute range.
    """
    pattern = literal(rf"\A{LOOKBACK_PATTERN}\z")
    unit_count = f"try_cast(regexp_extract(lookback, {pattern}, 1) AS bigint)"
    lookback_micros = f"{unit_count} * IF(endswith(lookback, 'h'), {to_micros(HOUR)}, {to_micros(DAY)})"
    bounds = pushdown_barrier(
        opens=parse_instant("range_start"), closes=parse_instant("range_end")
    )
    return requests.select("*", bounds).selectExpr(
        "extract_id",
        "issued_at",
        f"coalesce(IF(lookback = '0', opens < closes, {lookback_micros} IS NOT NULL), false) AS is_valid",
        f"""IF(lookback = '0', unix_micros(opens), unix_micros(issued_at) - {lookback_micros} + 1)
            AS first_position""",
        "IF(lookback = '0', unix_micros(closes) - 1, unix_micros(issued_at)) AS last_position",
    )


def extract_for_requests(points: DataFrame, resolved_requests: DataFrame) -> DataFrame:
    """Build the export rows for all valid requests, keyed by ``extract_id``, in one pass over the points.

    Each request includes only the points that the server had received when it was issued.
    The merged request ranges are pushed down to the scan to avoid reading unrequested points.
    """
    valid_requests = resolved_requests.filter("is_valid")
    by_day = valid_requests.groupBy(expr(f"first_position DIV {to_micros(DAY)} AS day"))
    intervals = (
        by_day.agg(F.min("first_position"), F.max("last_position"))
        .drop("day")
        .collect()
    )
    ranges = compute_covering_ranges(intervals)
    bounds = (ranges[0][0], ranges[-1][1]) if ranges else (0, 0)
    block_size = max(
        [
            to_micros(DAY),
            *((last - first) // _MAX_BLOCKS_PER_REQUEST for first, last in intervals),
        ]
    )
    # Packing into a struct decodes the fields before the join loop, keeping its generated code quick to compile.
    fields_struct = pushdown_barrier(values=struct(*FIELDS))
    columns = exprs("device", "ts", "received_at", "unix_micros(ts) AS position")
    matches = range_join(
        filter_ranges(points, ranges).select(*columns, fields_struct),
        valid_requests,
        [],
        block_size,
        bounds,
    )
    visible_points = matches.filter("received_at <= issued_at").selectExpr(
        "extract_id", "device", "ts", "values.*"
    )
    return average_by_bucket(visible_points, tags=("extract_id", "device"))


def _get_fill_function(fill: str | float) -> Callable[..., DataFrame] | None:
    if isinstance(fill, int | float) and math.isfinite(fill):
        return partial(fill_constant, value=fill)
    if fill not in FILL_MODES:
        raise ValueError(
            f"unknown fill mode {fill!r}; use a number or one of {list(FILL_MODES)}"
        )
    return FILL_MODES[fill]


def _build_aggregates(
    select: Sequence[str | tuple[str, str | Column]], columns: Sequence[str]
) -> dict[str, str | Column]:
    aggregates = {}
    for item in select:
        if isinstance(item, str):
            field = item if item in columns else _FIELD_COLUMNS.get(item, item)
            _require_columns([field], columns)
            alias, aggregate = field, f"avg({quoted(field)})"
        else:
            alias, aggregate = item
        if alias in aggregates:
            raise ValueError(f"{alias!r} is selected twice")
        aggregates[alias] = aggregate
    return aggregates


def _require_columns(required: Sequence[str], columns: Sequence[str]) -> None:
    if missing := [name for name in required if name not in columns]:
        raise ValueError(
            f"unknown fields or tags {missing}; the table has {list(columns)}"
        )
