"""Read and write per-device CSV, the store's export format for spreadsheets and legacy tools."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, when

from dustline.functions.csv_cells import NULL_TEXT, encode_cell
from dustline.functions.devices import file_stem, percent_decode
from dustline.functions.numbers import parse_number
from dustline.functions.sql import pushdown_barrier, is_in, literal, literals, quoted
from dustline.functions.time_text import format_local_time, parse_instant
from dustline.operators.csv_text import parse_csv_records
from dustline.operators.joins import materialize_lookup
from dustline.operators.series import Series, AggregateSpec
from dustline.schema import (
    DEFAULT_SITE,
    FREE_TEXT_COLUMNS,
    METRICS,
    METRIC_NAMES,
    READING_KEY,
    Site,
)
from dustline.sources.flat_csv import (
    ROWS_PER_FILE,
    STANDARD_CSV_OPTIONS,
    WHOLE_LINE_CSV_OPTIONS,
)
from dustline.sources.folders import read_csv_files
from dustline.sources.tables import read_table

# Spark part file names contain the task number, followed by a file counter within that task.
_PART = r"part-([0-9]+).*c([0-9]+)\.csv"
_DEVICE_FOLDER = "device="
_EMPTY_ID_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def sort_by_time(readings: DataFrame) -> DataFrame:
    """Range-partition and sort by device and time. A device with many readings spans consecutive partitions."""
    return readings.repartitionByRange(*READING_KEY).sortWithinPartitions(*READING_KEY)


def write_device_csv(
    readings: DataFrame, folder: str, site: Site = DEFAULT_SITE
) -> None:
    """Overwrite the ``device=<id>/`` partition of each device in ``readings``, preserving other partitions.

    Timestamps are local time with a UTC offset. Sorting a device's files by name gives chronological order.
    """
    metric_exprs = (
        f"{column} AS {quoted(name)}" for column, name in METRIC_NAMES.items()
    )
    sorted_df = sort_by_time(readings).withColumn(
        "time", format_local_time("ts", site.zone)
    )
    writer = sorted_df.selectExpr("device", "time", *metric_exprs).write.partitionBy(
        "device"
    )
    writer.options(
        **STANDARD_CSV_OPTIONS,
        maxRecordsPerFile=ROWS_PER_FILE,
        partitionOverwriteMode="DYNAMIC",
    ).csv(folder, mode="overwrite")


def write_device_archive(
    readings: DataFrame, folder: str, site: Site = DEFAULT_SITE
) -> None:
    """Write CSV like ``write_device_csv``, adding a column for each ``extras`` key that a device has values for.

    Spark's CSV writer uses the same header for all files, so each device's header is written as a data row.
    """
    has_value = f"cell != {literal(NULL_TEXT)} OR name IN ({literals(FREE_TEXT_COLUMNS)}) AND cell IS NOT NULL"
    is_extra = f"name NOT IN ({literals(['device', 'time', *METRIC_NAMES.values()])})"
    cleaned_df = readings.withColumn(
        "extras",
        expr(f"map_filter(extras, (name, cell) -> {is_extra} AND ({has_value}))"),
    )
    headers_df = (
        cleaned_df.selectExpr("device", "explode(map_keys(extras)) AS name")
        .groupBy("device")
        .agg(expr("sort_array(collect_set(name)) AS names"))
    )
    header_sql = f"concat_ws(',', 'time', {literals(METRIC_NAMES.values())}, transform(names, name -> {encode_cell('name')}))"
    metrics_sql = ", ".join(f"coalesce(string({name}), '')" for name in METRICS)
    record_sql = f"concat_ws(',', time, {metrics_sql}, transform(names, name -> {encode_cell('extras[name]')}))"
    lines_df = (
        sort_by_time(cleaned_df.join(materialize_lookup(headers_df), "device", "left"))
        .withColumns(
            {
                "time": format_local_time("ts", site.zone),
                "opens_file": _differs_from_previous("device"),
            }
        )
        .selectExpr(
            *READING_KEY,
            f"posexplode(array_compact(array(IF(opens_file, {header_sql}, NULL), {record_sql})))",
        )
    )
    writer = (
        lines_df.sortWithinPartitions(*READING_KEY, "pos")
        .drop("ts", "pos")
        .write.partitionBy("device")
    )
    writer.options(**WHOLE_LINE_CSV_OPTIONS, partitionOverwriteMode="DYNAMIC").csv(
        folder, mode="overwrite", header=False
    )


def read_device_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_device_csv``.

    ``time_text`` is the raw timestamp string, and ``record_no`` is the row number across a device's files.
    """
    metrics_ddl = ", ".join(f"{quoted(name)} double" for name in METRIC_NAMES.values())
    schema = f"time string, {metrics_ddl}, device string"
    task_no, file_counter = (
        f"bigint(regexp_extract(_metadata.file_name, {literal(_PART)}, {i}))"
        for i in (1, 2)
    )
    # Multi-line files are not split, so line IDs increase within each. An empty device ID is written as a null.
    records_df = read_table(
        spark, folder, schema, "csv", multiLine=True, **STANDARD_CSV_OPTIONS
    ).selectExpr(
        "coalesce(device, '') AS device",
        f"shiftleft({task_no}, 32) + {file_counter} AS file_no",
        "monotonically_increasing_id() AS line_id",
        "time AS time_text",
        *(f"{quoted(name)} AS {column}" for column, name in METRIC_NAMES.items()),
    )
    return (
        Series.cut_by(records_df, ["device"], ["line_id"], col("file_no"))
        .with_totals(before={"earlier": AggregateSpec("sum", "1")})
        .withColumn("ts", parse_instant("time_text"))
        .selectExpr("device", "earlier + 1 AS record_no", "ts", "time_text", *METRICS)
    )


def read_legacy_files(
    spark: SparkSession, folder: str, devices: Sequence[str] | None = None
) -> DataFrame:
    """Read all records with a valid timestamp from a directory of ``<device>.csv`` files, including duplicates.

    The device ID comes from the file name, since a ``device`` column goes stale when a file is renamed.
    Files in the ``device=<id>/`` partitions of a per-device export are also read.
    """
    partition_value = (
        f"substr(substring_index(file_name, '/', 1), {len(_DEVICE_FOLDER) + 1})"
    )
    partition_device = percent_decode(
        f"coalesce(nullif({partition_value}, {literal(_EMPTY_ID_FOLDER)}), '')"
    )
    device = when(col("file_name").contains("/"), partition_device).otherwise(
        file_stem("file_name")
    )
    files_df = read_csv_files(spark, folder, _DEVICE_FOLDER).withColumn(
        "device", device
    )
    if devices is not None:
        files_df = files_df.filter(is_in("device", devices))
    column_mapping = {"time_text": "time", "stale_device": "device", **METRIC_NAMES}
    return (
        parse_csv_records(files_df, column_mapping)
        .select("*", pushdown_barrier(ts=parse_instant("time_text")))
        .filter("ts IS NOT NULL")
        .withColumns({metric: parse_number(metric) for metric in METRICS})
        .select(
            "device", "record_no", "ts", *METRICS, "extras", "file_name", "landed_at"
        )
    )


def _differs_from_previous(column: str) -> Column:
    """Flag each partition's first row and rows where ``column`` changes. A window would add another shuffle."""

    @arrow_udf("boolean")
    def flag_changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_value = None
        for values in batches:
            shifted = pa.concat_arrays([pa.array([last_value], values.type), values])
            last_value = shifted[-1].as_py()
            yield pc.not_equal(values, shifted[:-1]).fill_null(True)

    return flag_changes.asNondeterministic()(column)
