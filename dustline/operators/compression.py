"""Piecewise constant compression of PM2.5 series, with a guaranteed error bound.

Greedily extending each segment minimizes the segment count. Each UTC day is segmented independently,
which adds at most one segment per day. Skewed days are split into time slices and processed in
parallel, with the same result as a sequential pass: each slice first computes its outgoing state for
every point at which an incoming segment could end, then a short sequential scan over these candidate
breakpoints determines where the first new segment of each slice starts.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_micros

from dustline.functions.sql import exprs
from dustline.functions.times import DAY, bucket_index
from dustline.operators.filters import select_pm25_values
from dustline.operators.joins import materialize_lookup
from dustline.operators.series import find_skewed_days, with_time_slices

_BREAKPOINT_SCHEMA = "device string, slice bigint, taken bigint, low double, high double, out_low double, out_high double"
_CARRYOVER_SCHEMA = "device string, slice bigint, taken bigint, opened_in bigint"
_PARTIAL_SEGMENT_SCHEMA = "device string, shared bigint, first_ts bigint, last_ts bigint, readings bigint, low double, high double"


def compress_series(readings: DataFrame, max_error: float = 2.0) -> DataFrame:
    """Compress each PM2.5 series into segments whose values are all within ``max_error`` of their ``pm_level``."""

    def find_breakpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_candidate_breakpoints(batch[start:end], max_error)
            for batch, bounds in _align_batches_to_slices(batches)
            for start, end in pairwise(bounds)
        )

    def resolve_carryovers(breakpoints: pd.DataFrame) -> pd.DataFrame:
        return _compute_carryovers(breakpoints, max_error)

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_partial_segments(batch, bounds, max_error)
            for batch, bounds in _align_batches_to_slices(batches)
        )

    values = select_pm25_values(readings)
    skewed_days = find_skewed_days(values, ["device"], "ts")
    sliced = with_time_slices(values, ["device"], "ts", skewed_days, "slice")
    if skewed_days is None:
        whole_days = sliced.selectExpr("*", "0L AS taken", "bigint(NULL) AS opened_in")
        segments = _partition_and_sort(whole_days).mapInArrow(
            build_segments, _PARTIAL_SEGMENT_SCHEMA
        )
    else:
        skewed_rows = sliced.withColumn("_day", bucket_index("ts", DAY)).join(
            skewed_days, ["device", "_day"], "left_semi"
        )
        breakpoints = _partition_and_sort(skewed_rows).mapInArrow(
            find_breakpoints, _BREAKPOINT_SCHEMA
        )
        per_day = breakpoints.groupBy(
            "device", bucket_index("timestamp_micros(slice)", DAY).alias("day")
        )
        carryovers = per_day.applyInPandas(resolve_carryovers, _CARRYOVER_SCHEMA)
        with_carryovers = sliced.join(
            materialize_lookup(carryovers), ["device", "slice"], "left"
        ).fillna(0, ["taken"])
        segments = _merge_partial_segments(
            _partition_and_sort(with_carryovers).mapInArrow(
                build_segments, _PARTIAL_SEGMENT_SCHEMA
            )
        )
    timestamp_exprs = (
        f"timestamp_micros({name}) AS {name}" for name in ("first_ts", "last_ts")
    )
    return segments.selectExpr(
        "device", *timestamp_exprs, "readings", "low + (high - low) / 2 AS pm_level"
    )


def _partition_and_sort(df: DataFrame) -> DataFrame:
    with_micros = df.withColumn("ts", unix_micros("ts"))
    return with_micros.repartition("slice", "device").sortWithinPartitions(
        "slice", "device", "ts"
    )


def _merge_partial_segments(partial_segments: DataFrame) -> DataFrame:
    """Merge partial segments by ``shared``, the ID of the slice in which the full segment starts."""
    aggregates = (
        "min(first_ts) AS first_ts",
        "max(last_ts) AS last_ts",
        "sum(readings) AS readings",
    )
    segments = partial_segments.groupBy(
        "device", "shared", expr("IF(shared IS NULL, first_ts, NULL)")
    )
    return segments.agg(*exprs(*aggregates, "min(low) AS low", "max(high) AS high"))


def _align_batches_to_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no slice spans batches, yielding each batch with its slice boundary offsets."""

    def find_slice_boundaries(rows: pa.RecordBatch) -> np.ndarray:
        key_changes = [
            pc.not_equal(rows[name][1:], rows[name][:-1])
            for name in ("slice", "device")
        ]
        return pc.indices_nonzero(pc.or_(*key_changes)).to_numpy().astype(np.int64) + 1

    def concat_with_bounds(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.concat_batches(parts)
        return rows, np.concatenate([[0], find_slice_boundaries(rows), [len(rows)]])

    buffered = []
    for batch in batches:
        previous_row = buffered[-1][-1:] if buffered else batch[:1]
        if len(
            boundaries := find_slice_boundaries(
                pa.concat_batches([previous_row, batch])
            )
            - 1
        ):
            yield concat_with_bounds([*buffered, batch[: boundaries[-1]]])
            buffered, batch = [], batch[boundaries[-1] :]
        buffered.append(batch)
    if buffered:
        yield concat_with_bounds(buffered)


def _is_within_tolerance(
    low: np.ndarray, high: np.ndarray, max_error: float
) -> np.ndarray:
    with np.errstate(over="ignore"):
        midpoint = low + (high - low) / 2
    return (high - midpoint <= max_error) & (midpoint - low <= max_error)


def _find_segment_ends(
    values: np.ndarray, limits: np.ndarray, max_error: float
) -> np.ndarray:
    """Return the exclusive end of the longest segment starting at each index, capped by ``limits``.

    ``low`` and ``high`` hold the min and max of windows that double in width. A segment between one and
    two windows long is covered by two overlapping windows, and its end is found by binary search.
    """
    ends = np.arange(len(values)) + 1
    active = np.arange(len(values))
    low, high, width = values, values, 1

    def is_valid_segment(starts: np.ndarray, end: np.ndarray) -> np.ndarray:
        tail_starts = np.minimum(end, limits[starts]) - width
        extrema = np.minimum(low[starts], low[tail_starts]), np.maximum(
            high[starts], high[tail_starts]
        )
        return (end <= limits[starts]) & _is_within_tolerance(*extrema, max_error)

    while len(active):
        can_double = is_valid_segment(active, active + 2 * width)
        to_bisect = active[~can_double]
        active = active[can_double]
        step = width
        while step := step // 2:
            ends[to_bisect] += step * is_valid_segment(
                to_bisect, ends[to_bisect] + step
            )
        ends[active] += width
        low, high, width = (
            np.minimum(low[:-width], low[width:]),
            np.maximum(high[:-width], high[width:]),
            2 * width,
        )
    return ends


def _find_candidate_breakpoints(
    batch: pa.RecordBatch, max_error: float
) -> pa.RecordBatch:
    """Find the offsets in one slice where an incoming segment could end: those where the running min or max changes.

    Each breakpoint has the number of preceding values (``taken``), the min and max up to and including
    it, and the min and max of the slice's last segment if a new segment starts at that breakpoint.
    """
    values = batch["pm_2_5"].to_numpy()
    ends = _find_segment_ends(values, np.full(len(values), len(values)), max_error)
    last_starts = np.where(ends < len(values), ends, np.arange(len(values)))
    while not np.array_equal(next_starts := last_starts[last_starts], last_starts):
        last_starts = next_starts
    low, high = (
        ufunc.accumulate(values[: ends[0] + 1]) for ufunc in (np.minimum, np.maximum)
    )
    offsets = np.flatnonzero(
        np.concatenate([[True], (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
    )
    outgoing_extrema = (
        ufunc.accumulate(values[::-1])[::-1][last_starts[offsets]]
        for ufunc in (np.minimum, np.maximum)
    )
    columns = [
        batch["device"].take(offsets),
        batch["slice"].take(offsets),
        offsets,
        low[offsets],
        high[offsets],
        *outgoing_extrema,
    ]
    return pa.record_batch(columns, _parse_column_names(_BREAKPOINT_SCHEMA))


def _compute_carryovers(breakpoints: pd.DataFrame, max_error: float) -> pd.DataFrame:
    """For each slice of a day, count the values (``taken``) that extend a segment from an earlier slice (``opened_in``)."""
    carryovers = []
    low = np.nan
    high = np.nan
    opened_in = 0
    for (device, slice_start), candidates in breakpoints.sort_values("taken").groupby(
        ["device", "slice"]
    ):
        lows = np.minimum(candidates["low"].to_numpy(), low)
        highs = np.maximum(candidates["high"].to_numpy(), high)
        within_tolerance = _is_within_tolerance(lows, highs, max_error)
        if within_tolerance.all():
            carryovers.append((device, slice_start, np.iinfo(np.int64).max, opened_in))
            low, high = lows[-1], highs[-1]
        else:
            first_break = candidates.iloc[within_tolerance.argmin()]
            carryovers.append((device, slice_start, first_break["taken"], opened_in))
            low = first_break["out_low"]
            high = first_break["out_high"]
            opened_in = slice_start
    return pd.DataFrame(carryovers, columns=_parse_column_names(_CARRYOVER_SCHEMA))


def _build_partial_segments(
    batch: pa.RecordBatch, bounds: np.ndarray, max_error: float
) -> pa.RecordBatch:
    """Segment a batch of complete slices. On a skewed day, a slice's first and last segments may be partial."""
    values = batch["pm_2_5"].to_numpy()
    timestamps = batch["ts"].to_numpy()
    slice_sizes = np.diff(bounds)
    limits = np.repeat(bounds[1:], slice_sizes)
    jump_table = np.append(_find_segment_ends(values, limits, max_error), len(values))
    carryover_counts = np.zeros(len(values), np.int64)
    carryover_counts[bounds[:-1]] = np.minimum(
        batch["taken"].to_numpy()[bounds[:-1]], slice_sizes
    )
    carryover_starts = np.flatnonzero(carryover_counts)
    jump_table[carryover_starts] = carryover_starts + carryover_counts[carryover_starts]

    breakpoints = np.zeros(1, np.int64)
    while breakpoints[-1] < len(values):
        breakpoints = np.append(breakpoints, jump_table[breakpoints])
        jump_table = jump_table[jump_table]
    starts = breakpoints[breakpoints < len(values)]
    ends = breakpoints[1 : len(starts) + 1]

    opened_in = batch["opened_in"].take(starts)
    may_continue = pc.and_(opened_in.is_valid(), ends == limits[starts])
    merge_keys = pc.if_else(
        carryover_counts[starts] > 0,
        opened_in,
        pc.if_else(may_continue, batch["slice"].take(starts), None),
    )
    extrema = (ufunc.reduceat(values, starts) for ufunc in (np.minimum, np.maximum))
    columns = [
        batch["device"].take(starts),
        merge_keys,
        timestamps[starts],
        timestamps[ends - 1],
        ends - starts,
        *extrema,
    ]
    return pa.record_batch(columns, _parse_column_names(_PARTIAL_SEGMENT_SCHEMA))


def _parse_column_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]
