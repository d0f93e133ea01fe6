"""Readers for the Parquet input tables, using explicit schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from dustline.functions.numbers import finite_or_null
from dustline.functions.sql import quoted
from dustline.paths import Location, escape_glob
from dustline.schema import FIELDS, METRICS, POINT_SCHEMA, READING_SCHEMA
from dustline.session import overridden

REPORT_REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, device string, "
    "start_date string, end_date string, metric string"
)
EXTRACT_REQUEST_SCHEMA = "extract_id bigint, issued_at timestamp, lookback string, range_start string, range_end string"


def nullify_non_finite(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinite values with null. All operators expect their input in this form."""
    return rows.withColumns({name: finite_or_null(quoted(name)) for name in columns})


def read_table(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: str | StructType,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read a file, or one or more directories including their partition subdirectories."""
    paths = [
        escape_glob(input_path)
        for input_path in ([path] if isinstance(path, str) else path)
    ]
    # By default Spark launches one listing task per directory, which dominates the run time.
    listing_parallelism = str(2 * spark.sparkContext.defaultParallelism)
    with overridden(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
        },
    ):
        return spark.read.load(paths, file_format, schema, **options)


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as model parameters."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read exactly the declared columns of a job's output table, or no rows if it does not exist yet."""
    if not Location(spark, path).exists():
        return create_empty_table(spark, schema)
    return read_table(spark, path, schema).selectExpr(*StructType.fromDDL(schema).names)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of its modification time."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return spark.readStream.options(maxFileAge="36500d", **rate_limit_options)


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream."""
    pattern = escape_glob(path)
    if Location(spark, path).is_file():
        # A file stream requires a directory or a glob, so express a single file as a glob.
        folder, slash, name = pattern.rpartition("/")
        pattern = f"{folder}{slash}{{{name}}}"
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(pattern)
    )


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Read the nodes' raw points."""
    return nullify_non_finite(read_table(spark, path, POINT_SCHEMA), FIELDS)


def stream_points(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the nodes' raw points as they arrive."""
    return nullify_non_finite(
        stream_table(spark, path, POINT_SCHEMA, files_per_batch), FIELDS
    )


def read_measurement(spark: SparkSession, path: str) -> DataFrame:
    """Read any table of points with a ``ts`` column, inferring its tag and field columns."""
    points = spark.read.parquet(escape_glob(path))
    float_columns = [
        name for name, data_type in points.dtypes if data_type in ("double", "float")
    ]
    return nullify_non_finite(points, float_columns)


def stream_readings(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream consolidated readings as they arrive."""
    return nullify_non_finite(
        stream_table(spark, path, READING_SCHEMA, files_per_batch), METRICS
    )


def read_report_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the report parameters that users selected."""
    return read_table(spark, path, REPORT_REQUEST_SCHEMA)


def read_extract_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the saved extract settings."""
    return read_table(spark, path, EXTRACT_REQUEST_SCHEMA)
