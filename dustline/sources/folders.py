"""Read folders of text files as DataFrames of ``file_name``, ``landed_at`` and ``content``.

Every job accepts a folder in either of two forms: a directory of raw files, or a *packed folder*,
which is a Parquet table with one row per file and a path that ends in ``.parquet``. Packed folders
are the preferred way to store millions of small downloads on a cluster.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dustline.functions.devices import percent_decode
from dustline.functions.sql import literal
from dustline.operators.csv_text import IS_CSV, group_lines_by_file, split_lines
from dustline.operators.responses import parse_responses
from dustline.paths import Location, escape_glob
from dustline.session import checkpoint_dataframe, estimate_size_bytes
from dustline.sources.awkward_files import (
    list_special_name_files,
    read_special_name_files,
    read_awkward_lines,
)
from dustline.sources.tables import create_file_stream_reader, read_table, stream_table

FILE_COLUMNS = ("file_name", "landed_at", "content")
FILE_SCHEMA = "file_name string, landed_at timestamp, content string"
PACKED_RESPONSES_SCHEMA = "file_name string, fetched_at timestamp, body string"

_SMALLEST_SPLIT = 4 * 1024 * 1024
_LEAST_BYTES_PER_TASK = 128 * 1024
_BINARY_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LANDED_AT = "_metadata.file_modification_time AS landed_at"


def is_packed(folder: str) -> bool:
    return folder.rstrip("/").endswith(".parquet")


def read_files(
    spark: SparkSession, folder: str, packed_schema: str = FILE_SCHEMA
) -> DataFrame:
    """Return one row per file in the folder, excluding subfolders.

    ``packed_schema`` declares a packed folder's name, timestamp and content columns, in that order.
    Empty files have a null ``landed_at``, and unreadable files have a null ``content``.
    """
    if is_packed(folder):
        return repartition_files(
            _select_file_columns(read_table(spark, folder, packed_schema))
        )
    scan = read_table(
        spark, folder, _BINARY_SCHEMA, "binaryFile", recursiveFileLookup=True
    )
    empty_files = _list_file_names(scan, folder).join(
        _with_file_name(scan, folder).select("file_name"), "file_name", "left_anti"
    )
    files = _read_whole_files(scan, folder).union(
        empty_files.selectExpr("*", "timestamp(NULL)", "''")
    )
    special_name_files = list_special_name_files(spark, folder)
    return (
        files.union(read_special_name_files(special_name_files, folder))
        if special_name_files
        else files
    )


def read_csv_files(
    spark: SparkSession, folder: str, subfolders: str | None = None
) -> DataFrame:
    """Read the folder's files and split them into lines (see ``split_lines``).

    Subdirectories whose names start with ``subfolders`` are also read, and become part of ``file_name``.
    """
    if is_packed(folder):
        return split_lines(read_files(spark, folder))
    scan = read_table(
        spark, folder, "value string", "text", lineSep="\n", recursiveFileLookup=True
    )
    file_names = _list_file_names(scan, folder, subfolders)
    lines = (
        _with_file_name(scan, folder, subfolders)
        .filter(IS_CSV)
        .selectExpr(
            "file_name",
            _LANDED_AT,
            "_metadata.file_size AS size",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS line_id",
            "value AS line",
        )
    )
    if special_name_files := list_special_name_files(spark, folder):
        file_names = file_names.union(special_name_files.select("file_name"))
        lines = lines.union(
            read_awkward_lines(special_name_files.filter(IS_CSV), folder)
        )
    return group_lines_by_file(lines, file_names)


def read_export_folders(
    spark: SparkSession, folders: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read the CSV files in each export folder, keyed by source."""
    if not folders:
        raise ValueError("name at least one export folder")
    return {source: read_csv_files(spark, folder) for source, folder in folders.items()}


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a folder of saved server responses with ``parse_responses`` and checkpoint the result."""
    return checkpoint_dataframe(
        parse_responses(read_files(spark, folder, PACKED_RESPONSES_SCHEMA))
    )


def stream_files(
    spark: SparkSession,
    folder: str,
    packed_schema: str = FILE_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the folder's files as they arrive, excluding those handled by ``awkward_files``."""
    if is_packed(folder):
        return _select_file_columns(
            stream_table(spark, folder, packed_schema, files_per_batch)
        )
    reader = create_file_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return _read_whole_files(
        reader.load(escape_glob(folder), "binaryFile", _BINARY_SCHEMA), folder
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a highly compressed packed folder that would otherwise be parsed by only a few tasks."""
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(files)
    num_tasks = min(num_cores, size_bytes // _LEAST_BYTES_PER_TASK)
    return (
        files.repartition(num_tasks)
        if num_tasks > size_bytes // _SMALLEST_SPLIT + 1
        else files
    )


def _select_file_columns(table: DataFrame) -> DataFrame:
    return table.select(*table.columns[: len(FILE_COLUMNS)]).toDF(*FILE_COLUMNS)


def _with_file_name(
    files: DataFrame,
    folder: str,
    subfolders: str | None = None,
    path: str = "_metadata.file_path",
) -> DataFrame:
    """Add each file's path relative to the folder as ``file_name``, and filter to the files Spark should read."""
    depth = len(
        [
            segment
            for segment in Location(files.sparkSession, folder).qualified().split("/")
            if segment
        ]
    )
    # Spark evaluates these for every line of a file, so skip the folder prefix instead of splitting the path.
    prefix_pattern = rf"\A(?:[^/]++/++){{{depth}}}"
    if not subfolders:
        top_level_files = files.filter(
            f"{path} RLIKE {literal(rf'{prefix_pattern}[^/:]*\z')}"
        )
        return top_level_files.withColumn(
            "file_name", percent_decode(f"substring_index({path}, '/', -1)")
        )
    named_files = files.withColumn(
        "file_name",
        percent_decode(f"regexp_replace({path}, {literal(prefix_pattern)}, '')"),
    )
    return named_files.filter(
        f"file_name RLIKE {literal(rf'\A(?:{re.escape(subfolders)}[^/]*/)?[^/:]*\z')}"
    )


def _list_file_names(
    scan: DataFrame, folder: str, subfolders: str | None = None
) -> DataFrame:
    """Return the names of a scan's input files, including zero-byte files, which Spark lists but does not read."""
    spark = scan.sparkSession
    # Keep the file listing in the JVM, which already holds it for the scan.
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return _with_file_name(
        DataFrame(paths_dataset.toDF(), spark), folder, subfolders, "value"
    ).select("file_name")


def _read_whole_files(scan: DataFrame, folder: str) -> DataFrame:
    return _with_file_name(scan, folder).selectExpr(
        "file_name", _LANDED_AT, "make_valid_utf8(string(content)) AS content"
    )
