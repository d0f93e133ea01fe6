"""Gap filling for bucketed time series.

Each function takes the output of ``average_by_bucket`` or ``aggregate_by_bucket`` and returns one
row per series and bucket that overlaps the range. Value columns are filled independently.

The full time grid is never shuffled or joined: each existing bucket looks up its neighbors and then
generates the missing buckets that precede it.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from dustline.functions.sql import quoted
from dustline.functions.times import bucket_index, to_micros
from dustline.operators.filters import TimeRange
from dustline.operators.series import Series, AggregateSpec, slice_rows


def fill_null(
    buckets: DataFrame,
    every: timedelta,
    span: TimeRange,
    tags: Sequence[str] = ("device",),
) -> DataFrame:
    """Fill empty buckets with null."""
    return _fill_gaps(buckets, every, span, tags, lambda before, after: "NULL")


def fill_constant(
    buckets: DataFrame,
    every: timedelta,
    span: TimeRange,
    tags: Sequence[str] = ("device",),
    value: float = 0,
) -> DataFrame:
    """Fill empty buckets with ``value``."""
    return _fill_gaps(
        buckets, every, span, tags, lambda before, after: f"double('{float(value)}')"
    )


def fill_previous(
    buckets: DataFrame,
    every: timedelta,
    span: TimeRange,
    tags: Sequence[str] = ("device",),
) -> DataFrame:
    """Forward-fill empty buckets; those before the first value stay null."""
    return _fill_gaps(
        buckets, every, span, tags, lambda before, after: f"{before}.value"
    )


def fill_linear(
    buckets: DataFrame,
    every: timedelta,
    span: TimeRange,
    tags: Sequence[str] = ("device",),
) -> DataFrame:
    """Linearly interpolate empty buckets; leading and trailing gaps stay null."""

    def interpolate(before: str, after: str) -> str:
        fraction = f"(_wanted - {before}.slot) / ({after}.slot - {before}.slot)"
        return f"{before}.value + ({after}.value - {before}.value) * {fraction}"

    return _fill_gaps(buckets, every, span, tags, interpolate)


def _fill_gaps(
    buckets: DataFrame,
    every: timedelta,
    span: TimeRange,
    tags: Sequence[str],
    build_fill_sql: Callable[[str, str], str],
) -> DataFrame:
    """Fill gaps with the SQL that ``build_fill_sql`` derives from the previous and next non-null values."""
    width = to_micros(every)
    first_slot = to_micros(span.start) // width
    last_slot = (to_micros(span.end) - 1) // width
    value_cols = [quoted(name) for name in buckets.columns if name not in (*tags, "ts")]

    observed = (
        buckets.withColumn("_slot", bucket_index("ts", every))
        .filter(f"_slot >= {first_slot} AND _slot <= {last_slot}")
        .selectExpr(
            f"struct({', '.join(map(quoted, tags))}) AS _series",
            "_slot",
            "ts",
            *value_cols,
        )
    )
    # A sentinel row just past the range generates each series' trailing gap.
    sentinels = observed.selectExpr(
        "_series",
        f"{last_slot + 1}L AS _slot",
        f"timestamp_micros({(last_slot + 1) * width}) AS ts",
    ).distinct()
    df = observed.unionByName(sentinels, allowMissingColumns=True)

    chunk_size = slice_rows(df)
    needs_chunking = last_slot - first_slot >= chunk_size
    series = (Series.over_time if needs_chunking else Series.short)(
        df, ["_series"], ["ts"]
    )
    value_structs = [
        f"IF({name} IS NULL, NULL, struct(_slot AS slot, {name} AS value))"
        for name in value_cols
    ]
    with_neighbors = series.with_totals(
        before={
            "_previous": AggregateSpec("max", "_slot"),
            **{
                f"_before_{i}": AggregateSpec("max", expr)
                for i, expr in enumerate(value_structs)
            },
        },
        onward={
            f"_after_{i}": AggregateSpec("min", expr)
            for i, expr in enumerate(value_structs)
        },
    )

    gaps = with_neighbors.selectExpr(
        "*",
        f"coalesce(_previous + 1, {first_slot}) AS _from",
        f"least(_slot, {last_slot}) AS _to",
    ).filter("_from <= _to")
    if needs_chunking:
        gaps = _split_and_repartition_gaps(gaps, chunk_size)
    fill_exprs = (
        f"coalesce(IF(_wanted = _slot, {name}, NULL), {build_fill_sql(f'_before_{i}', f'_after_{i}')})"
        f" AS {name}"
        for i, name in enumerate(value_cols)
    )
    return gaps.selectExpr("*", "explode(sequence(_from, _to)) AS _wanted").selectExpr(
        "_series.*", f"timestamp_micros(_wanted * {width}) AS ts", *fill_exprs
    )


def _split_and_repartition_gaps(gaps: DataFrame, chunk_size: int) -> DataFrame:
    """Split long gaps into chunks of at most ``chunk_size`` buckets and repartition them."""
    num_partitions = int(gaps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = gaps.selectExpr(
        "*", f"explode(sequence(_from, _to, {chunk_size}L)) AS _page"
    ).selectExpr(
        "* EXCEPT (_from, _to, _page)",
        "_page AS _from",
        f"least(_page + {chunk_size - 1}, _to) AS _to",
    )
    return chunks.repartition(num_partitions, "_series", "_from")
