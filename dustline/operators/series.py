"""Window computations over series that are too long for one task.

``Window.partitionBy("device")`` sends a device's whole history to one task. A ``Series`` is partitioned
into slices instead. Windows run within each slice, and a second pass over a few rows per slice
handles dependencies across slices. Results are exact and independent of the slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from dustline.functions.sql import exprs
from dustline.functions.times import DAY, MILLISECOND, MINUTE, bucket_index, to_micros
from dustline.operators.joins import materialize_lookup, disable_broadcast
from dustline.session import checkpoint_dataframe, estimate_size_bytes

SLICE_ROWS_SETTING = "spark.dustline.sliceRows"
DEFAULT_SLICE_ROWS = 2_000_000
ROWS_PER_TASK = 500_000

_SLICE_COLUMN = "_slice"
_MIN_SLICE_WIDTH = 100 * MILLISECOND
_SAMPLES_PER_SLICE = 200
_STORED_BYTES_PER_ROW = 8
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_MERGE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


class AggregateSpec(NamedTuple):
    """A ``sum``, ``min`` or ``max`` of an SQL expression. A sum over an empty frame is 0."""

    function: str
    of: str


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``.

    Keys must be non-null; wrap a nullable key in a struct. Build instances with the class methods.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool = True
    tasks: int | None = None

    @classmethod
    def over_time(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("device",),
        order: Sequence[str] = ("ts",),
        as_dense_as: DataFrame | None = None,
    ) -> "Series":
        """Create a series sliced by UTC day, with finer slices on skewed days. ``order[0]`` must be a timestamp.

        Large inputs are sampled eagerly to detect skewed days and choose the number of window tasks.
        ``as_dense_as`` is a cheaper proxy to sample, such as the input before deduplication.
        """
        skewed_days, row_count = _estimate_skewed_days_and_row_count(
            df if as_dense_as is None else as_dense_as, keys, order[0]
        )
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = (
            max(row_count // ROWS_PER_TASK + 1, parallelism)
            if row_count > ROWS_PER_TASK
            else None
        )
        return cls(
            with_time_slices(df, keys, order[0], skewed_days, _SLICE_COLUMN),
            keys,
            order,
            tasks=num_tasks,
        )

    @classmethod
    def cut_by(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slice_expr: Column,
    ) -> "Series":
        """Create a series sliced by ``slice_expr``, which must be non-decreasing in sort order."""
        return cls(df.withColumn(_SLICE_COLUMN, slice_expr), keys, order)

    @classmethod
    def short(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Series":
        """Create an unsliced series, for use when each key's rows are known to fit in one task."""
        return cls(df.withColumn(_SLICE_COLUMN, lit(0)), keys, order, is_cut=False)

    def with_neighbors(self, **neighbors: tuple[str, int]) -> DataFrame:
        """Add lead (positive offset) or lag (negative offset) columns from ``(column, offset)`` pairs.

        For example, ``previous_ts=("ts", -1)``. Offsets beyond either end of a series give null.
        """
        max_offset = max(abs(offset) for _, offset in neighbors.values())

        def neighbor_exprs(window: str) -> list[str]:
            return [
                f"{'lead' if offset > 0 else 'lag'}({column}, {abs(offset)}) {window} AS {name}"
                for name, (column, offset) in neighbors.items()
            ]

        def is_near_boundary(num_rows: int) -> str:
            window = self._in_slice()
            return f"(lag(1, {num_rows}) {window} IS NULL OR lead(1, {num_rows}) {window} IS NULL)"

        within_slice = self._spread.selectExpr(
            *self._columns,
            *neighbor_exprs(self._in_slice()),
            f"{is_near_boundary(max_offset)} AS _incomplete",
            f"{is_near_boundary(2 * max_offset)} AS _needed",
        )
        boundary_rows = within_slice.filter("_needed").selectExpr(
            *self._columns,
            *neighbor_exprs(self._window(self.keys, self.order)),
            "_incomplete",
        )
        output_columns = [*self._columns, *neighbors]
        interior_rows = within_slice.filter("NOT _incomplete").selectExpr(
            *output_columns
        )
        return interior_rows.union(
            boundary_rows.filter("_incomplete").selectExpr(*output_columns)
        )

    def with_totals(
        self,
        before: Mapping[str, AggregateSpec] | None = None,
        onward: Mapping[str, AggregateSpec] | None = None,
    ) -> DataFrame:
        """Add aggregates over all preceding rows (``before``) or the current and following rows (``onward``)."""
        before, onward = before or {}, onward or {}
        aggregates = {**before, **onward}

        def within_slice_window(name: str) -> str:
            return (
                self._in_slice(_PRECEDING_FRAME)
                if name in before
                else self._in_slice(_CUMULATIVE_FRAME, "DESC")
            )

        def cross_slice_window(name: str) -> str:
            return self._window(
                self.keys,
                [_SLICE_COLUMN],
                _PRECEDING_FRAME,
                "ASC" if name in before else "DESC",
            )

        df = self._spread.selectExpr(
            "*",
            *(
                f"{fn}({expr}) {within_slice_window(name)} AS _in_{name}"
                for name, (fn, expr) in aggregates.items()
            ),
        )
        if self.is_cut:
            per_slice = self.rows.groupBy(*self._slice_key).agg(
                *exprs(
                    *(
                        f"{fn}({expr}) AS {name}"
                        for name, (fn, expr) in aggregates.items()
                    )
                )
            )
            cross_slice_exprs = (
                f"{fn}({name}) {cross_slice_window(name)} AS _out_{name}"
                for name, (fn, _) in aggregates.items()
            )
            df = self._join_per_slice(
                df, per_slice.selectExpr(*self._slice_key, *cross_slice_exprs)
            )
        merged_exprs = (
            _MERGE_TEMPLATES[fn].format(
                f"_in_{name}", f"_out_{name}" if self.is_cut else "NULL"
            )
            + f" AS {name}"
            for name, (fn, _) in aggregates.items()
        )
        return df.selectExpr(*self._columns, *merged_exprs)

    def with_step_sum(
        self,
        output_col: str,
        step: Column,
        lag_columns: Sequence[str],
        accumulate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Add the running sum of a ``step`` expression that depends on the previous row.

        ``step`` can reference each of ``lag_columns`` as ``previous_<column>``, which is null on the first row.
        ``accumulate`` overrides the default sum across slices: given ordered rows with an ``amount``
        column, it must add ``carried``, the running total including the current row.
        """

        def with_step(df: DataFrame, window: str) -> DataFrame:
            lag_exprs = {
                f"previous_{column}": F.expr(f"lag({column}) {window}")
                for column in lag_columns
            }
            return df.withColumns(lag_exprs).withColumn("_step", step)

        def with_running_sum(df: DataFrame) -> DataFrame:
            window = self._window(self.keys, self.order, _CUMULATIVE_FRAME)
            return df.selectExpr("*", f"sum(amount) {window} AS carried")

        flagged = self._spread.selectExpr(
            "*",
            f"lag(1) {self._in_slice()} IS NULL AS _opens",
            f"lead(1) {self._in_slice()} IS NULL AS _closes",
        )
        within_slice = with_step(flagged, self._in_slice()).selectExpr(
            "*",
            f"sum(IF(_opens, 0, _step)) {self._in_slice(_CUMULATIVE_FRAME)} AS _inside",
        )
        # After filtering to boundary rows, each slice's first row still follows its predecessor in the full series.
        boundary_rows = with_step(
            within_slice.filter("_opens OR _closes"),
            self._window(self.keys, self.order),
        )
        amounts = boundary_rows.selectExpr("*", "IF(_opens, _step, _inside) AS amount")
        slice_offsets = (accumulate or with_running_sum)(amounts).filter("_opens")
        joined = self._join_per_slice(
            within_slice, slice_offsets.selectExpr(*self._slice_key, "carried")
        )
        return joined.selectExpr(*self._columns, f"carried + _inside AS {output_col}")

    def with_run_number(
        self, output_col: str, is_new_run: Column, lag_columns: Sequence[str]
    ) -> DataFrame:
        """Add a 1-based run number that increments wherever ``is_new_run`` is true.

        ``is_new_run`` can reference the previous row as described in ``with_step_sum``. It may be null
        only on the first row of a series, which has no previous row.
        """
        is_first = F.expr(f"previous_{self.order[0]} IS NULL")
        lag_columns = list(dict.fromkeys([self.order[0], *lag_columns]))
        return self.with_step_sum(
            output_col, (is_first | is_new_run).cast("int"), lag_columns
        )

    @property
    def _columns(self) -> list[str]:
        return [f"`{name}`" for name in self.rows.columns if name != _SLICE_COLUMN]

    @property
    def _slice_key(self) -> list[str]:
        return [_SLICE_COLUMN, *self.keys]

    @property
    def _spread(self) -> DataFrame:
        """The rows, repartitioned by slice key if ``tasks`` is set. The windows reuse this shuffle.

        Spark would size partitions by compressed bytes, but a task holds its rows uncompressed, once per sort.
        """
        return (
            self.rows.repartition(self.tasks, *exprs(*self._slice_key))
            if self.tasks
            else self.rows
        )

    def _join_per_slice(self, df: DataFrame, per_slice: DataFrame) -> DataFrame:
        """Sort-merge join on the slice key, reusing the window's partitioning and sort order of ``df``."""
        return disable_broadcast(df).join(per_slice, self._slice_key)

    def _in_slice(self, frame: str = "", direction: str = "ASC") -> str:
        return self._window(self._slice_key, self.order, frame, direction)

    @staticmethod
    def _window(
        partition_keys: Sequence[str],
        order: Sequence[str],
        frame: str = "",
        direction: str = "ASC",
    ) -> str:
        ordering = ", ".join(f"{column} {direction}" for column in order)
        return f"OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY {ordering} {frame})"


def slice_rows(df: DataFrame) -> int:
    """Return the target slice size: roughly how many rows of one series a task should sort."""
    return int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def with_time_slices(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    skewed_days: DataFrame | None,
    output_col: str,
) -> DataFrame:
    """Add each row's slice start in microseconds. Slices are UTC days, subdivided for ``skewed_days``."""
    slice_width = day_micros = to_micros(DAY)
    if skewed_days is not None:
        df = df.withColumn("_day", bucket_index(ts_col, DAY)).join(
            skewed_days, [*keys, "_day"], "left"
        )
        slice_width = f"coalesce(_width, {day_micros})"
    # Without the coalesce, joins infer a null filter for only one of the two passes, which
    # prevents them from reusing the same shuffle exchange.
    slice_start = F.expr(
        f"coalesce(unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {day_micros}) % {slice_width}, 0)"
    )
    return df.withColumn(output_col, slice_start).drop("_day", "_width")


def find_skewed_days(
    df: DataFrame, keys: Sequence[str], ts_col: str
) -> DataFrame | None:
    """Return the days on which a series exceeds the target slice size, each with a slice width, or ``None``.

    The width is derived from the busiest minute in a sample. The result is ready to be joined.
    """
    return _estimate_skewed_days_and_row_count(df, keys, ts_col)[0]


def _estimate_skewed_days_and_row_count(
    df: DataFrame, keys: Sequence[str], ts_col: str
) -> tuple[DataFrame | None, int]:
    """Estimate skewed days and row count from one sample. Return ``(None, 0)`` for inputs too small to sample."""
    if estimate_size_bytes(df) <= slice_rows(df) * _STORED_BYTES_PER_ROW:
        return None, 0
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows(df))
    sample = checkpoint_dataframe(
        df.select(*keys, ts_col).sample(samples_per_slice / slice_rows(df), seed=0)
    )
    minute_stats = sample.groupBy(
        *keys, bucket_index(ts_col, DAY).alias("_day"), bucket_index(ts_col, MINUTE)
    ).agg(
        *exprs(
            "count(*) AS _seen",
            f"unix_micros(max({ts_col})) - unix_micros(min({ts_col})) AS _span",
        )
    )
    width_expr = f"IF(_seen > {samples_per_slice}, _span, {to_micros(MINUTE)}L) * {samples_per_slice} DIV _seen"
    day_stats = minute_stats.groupBy(*keys, "_day").agg(
        *exprs(
            "sum(_seen) AS _total",
            f"greatest(min({width_expr}), {to_micros(_MIN_SLICE_WIDTH)}) AS _width",
        )
    )
    skewed_days = materialize_lookup(
        day_stats.filter(f"_total > {samples_per_slice}").drop("_total")
    )
    return None if skewed_days.isEmpty() else skewed_days, sample.count() * slice_rows(
        df
    ) // samples_per_slice
