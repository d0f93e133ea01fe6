"""Readers for files whose names Spark's built-in readers do not support.

Spark skips names that start with ``_`` or ``.``, and Hadoop cannot open a name containing a colon.
These files are listed separately and read on the executors by explicit path. Hidden files are
included only if they are CSV or JSON, since the rest are metadata or partially written files.
"""

import codecs
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from dustline.functions.times import EPOCH, MILLISECOND
from dustline.paths import Location
from dustline.sources.tables import create_small_table
from dustline.sources.task_files import SharedFolder, map_records

_SPECIAL_NAME_GLOB = "{[._]*.{csv,json},[!._]*:*,:*}"
_BLOCK_BYTES = 16 * 1024 * 1024
_LOOK_AHEAD_BYTES = 64 * 1024


def list_special_name_files(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return ``file_name``, ``landed_at`` and ``size`` for files with special names, or None if there are none."""
    matches = Location(spark, folder).files(_SPECIAL_NAME_GLOB)
    rows = [
        (name, EPOCH + mtime_ms * MILLISECOND, size) for name, size, mtime_ms in matches
    ]
    return (
        create_small_table(
            spark, rows, "file_name string, landed_at timestamp, size bigint"
        )
        if rows
        else None
    )


def read_special_name_files(listed: DataFrame, folder: str) -> DataFrame:
    """Read each listed file into ``content``, which is null if the file cannot be opened."""
    shared_folder = SharedFolder(listed.sparkSession, folder)

    def read_files(entries: Iterator[tuple]) -> Iterator[tuple]:
        for name, landed_at, _ in entries:
            try:
                yield name, landed_at, shared_folder.read(name)
            except (OSError, ValueError):
                yield name, landed_at, None

    contents_df = map_records(
        _spread(listed),
        read_files,
        "file_name string, landed_at timestamp, content binary",
    )
    return contents_df.withColumn("content", expr("make_valid_utf8(string(content))"))


def read_awkward_lines(
    listed: DataFrame, folder: str, block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Read the listed files in parallel blocks, returning lines in the schema ``group_lines_by_file`` expects."""
    shared_folder = SharedFolder(listed.sparkSession, folder)

    def find_line_start(name: str, offset: int, size: int) -> int:
        """Return the byte offset of the first line starting at or after ``offset``, or ``size`` if there is none."""
        while 0 < offset < size:
            if (
                newline_index := shared_folder.read(
                    name, offset - 1, _LOOK_AHEAD_BYTES
                ).find(b"\n")
            ) >= 0:
                return offset + newline_index
            offset += _LOOK_AHEAD_BYTES
        return min(offset, size)

    def read_blocks(blocks: Iterator[tuple]) -> Iterator[tuple]:
        for name, landed_at, size, block_start in blocks:
            try:
                start, end = find_line_start(name, block_start, size), find_line_start(
                    name, block_start + block_bytes, size
                )
                data = shared_folder.read(name, start, end - start).removeprefix(
                    b"" if start else codecs.BOM_UTF8
                )
                lines = data.removesuffix(b"\n").split(b"\n") if data else []
            except (OSError, ValueError):
                lines = [None]
            yield from (
                (name, landed_at, size, block_start, line_id, line)
                for line_id, line in enumerate(lines)
            )

    blocks_df = listed.selectExpr("*", f"explode(sequence(0L, size, {block_bytes}))")
    schema = "file_name string, landed_at timestamp, size bigint, block_start bigint, line_id bigint, line binary"
    return map_records(_spread(blocks_df), read_blocks, schema).withColumn(
        "line", col("line").cast("string")
    )


def _spread(listed: DataFrame) -> DataFrame:
    return listed.repartition(listed.sparkSession.sparkContext.defaultParallelism)
