"""Parsing for CSV files with differing headers.

Spark's CSV reader binds columns by position, so reading a directory in one pass would misalign files
with a different column order. This module looks up the indices of the requested columns once in each
file's header and attaches them to its records, so any mix of headers can be read in one scan.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, when

from dustline.functions.csv_cells import parse_csv_line
from dustline.functions.sql import pushdown_barrier, literal, literals
from dustline.operators.joins import materialize_lookup, disable_broadcast
from dustline.session import checkpoint_dataframe

LINES_PER_PIECE = 50_000
IS_CSV = "endswith(file_name, '.csv')"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_LINE_END = r"\r?\n"
_FIRST_LINE = r"\A(?:\r?\n)*+([^\n]*?)\r?\n"
_LINE_COLUMNS = ("is_csv", "header", "record_count", "records_before", "lines")
_RECORDS_PER_BITMAP = 32_768
_MAX_BROADCAST_BITMAPS = 10_000


def split_lines(files: DataFrame) -> DataFrame:
    """Split each file's ``content`` into its ``header``, its non-empty data ``lines`` and their ``record_count``.

    Empty header names and repeats of an earlier name become null. A file whose name does not end
    in ``.csv`` has ``is_csv`` false, no header and no lines. If a CSV file's content is null, so is ``lines``.
    """
    text = (
        f"substr(content, IF(startswith(content, {literal(_BYTE_ORDER_MARK)}), 2, 1))"
    )
    all_lines = f"IF({IS_CSV}, {_split_lines_sql(text)}, array())"
    return files.select("*", pushdown_barrier(all_lines=expr(all_lines))).selectExpr(
        "file_name",
        "landed_at",
        f"{IS_CSV} AS is_csv",
        f"{_parse_header_sql('get(all_lines, 0)')} AS header",
        "bigint(greatest(array_size(all_lines) - 1, 0)) AS record_count",
        "0 AS records_before",
        "slice(all_lines, 2, size(all_lines)) AS lines",
    )


def group_lines_by_file(lines: DataFrame, file_names: DataFrame) -> DataFrame:
    """Group CSV files that were read line by line into the format returned by ``split_lines``.

    ``file_names`` lists every ``file_name``. Each ``line`` has only its line feed stripped, and is null
    if its file is unreadable; ``block_start`` and ``line_id`` order the lines of a file of ``size`` bytes.
    Each file is returned as multiple rows, each with the header, a chunk of lines and the chunk's
    record offset (``records_before``), so no task holds an entire large file.
    """
    chunks = checkpoint_dataframe(
        _chunk_lines(lines).selectExpr(
            "file_name",
            "landed_at",
            "size",
            "(block_start, line_id) AS piece",
            r"make_valid_utf8(array_join(lines, '\n')) AS text",
            r"size(filter(lines, line -> line NOT IN ('', '\r'))) AS line_count",
            "aggregate(lines, 0L, (total, line) -> total + octet_length(line) + 1) AS bytes",
        )
    )
    running_window = (
        "OVER (PARTITION BY file_name ORDER BY piece ROWS UNBOUNDED PRECEDING)"
    )
    first_line = f"nullif(regexp_extract(text || '\\n', {literal(_FIRST_LINE)}), '') AS first_line"
    # Counting one line feed per line exceeds the file size by one byte if the last line has none.
    # The second case accounts for a byte order mark, which the reader skips.
    lacks_final_newline = f"sum(bytes) {running_window} - size IN (1, {1 - len(_BYTE_ORDER_MARK.encode())})"
    ends_in_return = r"endswith('\n' || text, '\n\r') AS ends_in_return"
    chunk_metadata = chunks.selectExpr(
        "* EXCEPT (text)", first_line, ends_in_return
    ).selectExpr(
        "*",
        f"{lacks_final_newline} AND lead(piece) OVER (PARTITION BY file_name ORDER BY piece) IS NULL AS is_open",
    )
    # A carriage return without a line feed is not a line terminator, so a lone trailing one counts as a line.
    file_line_count = "sum(line_count + int(is_open AND ends_in_return)) OVER (PARTITION BY file_name)"
    chunk_metadata = chunk_metadata.selectExpr(
        "file_name",
        "piece",
        "is_open",
        f"greatest({file_line_count} - 1, 0) AS record_count",
        f"sum(line_count) {running_window} - line_count AS lines_before",
        f"first(first_line, true) {running_window} AS header_line",
    )
    chunk_metadata = materialize_lookup(chunk_metadata)
    all_lines = when(
        col("bytes").isNotNull(),
        expr(_split_lines_sql(r"text || IF(is_open, '', '\n')")),
    )
    parsed_chunks = (
        chunks.join(chunk_metadata, ["file_name", "piece"])
        .select("*", pushdown_barrier(all_lines=all_lines))
        .selectExpr(
            "file_name",
            "landed_at",
            "true AS is_csv",
            f"{_parse_header_sql('IF(lines_before = 0, get(all_lines, 0), header_line)')} AS header",
            "record_count",
            "int(greatest(lines_before - 1, 0)) AS records_before",
            "IF(lines_before = 0, slice(all_lines, 2, size(all_lines)), all_lines) AS lines",
        )
    )
    unmatched_files = file_names.join(
        chunk_metadata.select("file_name"), "file_name", "left_anti"
    )
    return parsed_chunks.unionByName(
        split_lines(
            unmatched_files.selectExpr(
                "*", "timestamp(NULL) AS landed_at", "'' AS content"
            )
        )
    )


def filter_selected_records(csv_files: DataFrame, record_keys: DataFrame) -> DataFrame:
    """Return the line chunks around ``record_keys`` (``file_name``, ``record_no``), with unselected lines blanked.

    The selection is encoded as bitmaps with one bit per record, so it can be broadcast even for
    hundreds of millions of records, which avoids shuffling the text.
    """
    bitmap_size = _RECORDS_PER_BITMAP
    hex_digits = "trim(TRAILING '0' FROM hex(bits)) || '0'"
    as_bytes = f"transform(regexp_extract_all({hex_digits}, '(..)'), pair -> smallint(conv(pair, 16, 10)))"
    bitmaps = checkpoint_dataframe(
        record_keys.groupBy(
            "file_name", expr(f"(record_no - 1) DIV {bitmap_size} AS bitmap_no")
        )
        .agg(expr(f"bitmap_construct_agg((record_no - 1) % {bitmap_size}) AS bits"))
        .withColumn("bits", expr(as_bytes))
    )
    bitmaps = (
        broadcast(bitmaps)
        if bitmaps.count() <= _MAX_BROADCAST_BITMAPS
        else disable_broadcast(bitmaps)
    )
    bitmap_range = f"sequence(records_before DIV {bitmap_size}, (records_before + size(lines) - 1) DIV {bitmap_size})"
    start = f"int(greatest(records_before, bitmap_no * {bitmap_size}))"
    bitmap_lines = f"slice(lines, {start} - records_before + 1, {bitmap_size} - {start} % {bitmap_size})"
    is_selected = f"getbit(get(bits, int((records_before + at) % {bitmap_size} DIV 8)), (records_before + at) % 8) = 1"
    return (
        csv_files.selectExpr(
            "*", f"explode(IF(size(lines) > 0, {bitmap_range}, NULL)) AS bitmap_no"
        )
        .withColumn("lines", expr(bitmap_lines))
        .withColumn("records_before", expr(start))
        .join(bitmaps, ["file_name", "bitmap_no"])
        .withColumn(
            "lines",
            expr(f"transform(lines, (line, at) -> IF({is_selected}, line, ''))"),
        )
        .select(*csv_files.columns)
    )


def parse_csv_records(csv_files: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse CSV files into one row per record, with its ``record_no``, raw ``line`` and file metadata columns.

    ``columns`` maps output column names to header names; values remain strings. ``extras`` maps
    every other name in the file's header to its value. Empty and missing cells are null.
    """

    def column_index_sql(name: str) -> str:
        return f"int(array_position(header, {name})) - 1"

    def cell_value_sql(index: str) -> str:
        return f"IF(get(cells, {index}) = '', NULL, get(cells, {index}))"

    extra_names = (
        f"array_except(array_compact(header), array({literals(columns.values())}))"
    )
    passthrough_columns = [
        name for name in csv_files.columns if name not in _LINE_COLUMNS
    ]
    return (
        csv_files.selectExpr(
            "*",
            *(
                f"{column_index_sql(literal(name))} AS place_of_{column}"
                for column, name in columns.items()
            ),
            f"{extra_names} AS other_names",
            f"transform({extra_names}, name -> {column_index_sql('name')}) AS other_places",
        )
        .selectExpr("* EXCEPT (lines)", "posexplode(lines) AS (line_index, line)")
        .select("*", pushdown_barrier(cells=expr(parse_csv_line("line"))))
        .selectExpr(
            *passthrough_columns,
            "records_before + line_index + 1 AS record_no",
            "line",
            *(
                f"{cell_value_sql(f'place_of_{column}')} AS {column}"
                for column in columns
            ),
            f"map_from_arrays(other_names, transform(other_places, at -> {cell_value_sql('at')})) AS extras",
        )
    )


def has_column(name: str) -> Column:
    """Return a predicate that is true when the file's header contains ``name``."""
    return expr(f"coalesce(array_contains(header, {literal(name)}), false)")


def _chunk_lines(lines: DataFrame) -> DataFrame:
    """Group consecutive lines of a block into ``lines`` arrays, taking the other columns from each chunk's first line.

    The task that reads a block receives its lines in order, so it can chunk them without shuffling the text.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            file_ids = batch["file_name"].dictionary_encode().indices
            chunk_keys = np.stack(
                [
                    file_ids,
                    batch["block_start"],
                    batch["line_id"].to_numpy() // LINES_PER_PIECE,
                ]
            )
            starts = np.flatnonzero(np.diff(chunk_keys, prepend=-1).any(axis=0))
            chunks = pa.ListArray.from_arrays(
                pa.array([*starts, len(batch)], pa.int32()), batch["line"]
            )
            yield batch.drop_columns("line").take(starts).append_column("lines", chunks)

    # Pass lines to Arrow as binary because they may not be valid UTF-8.
    binary_lines = lines.selectExpr(
        "file_name",
        "landed_at",
        "size",
        "block_start",
        "line_id",
        "binary(line) AS line",
    )
    schema = f"{binary_lines.drop('line').schema.toDDL()}, lines array<binary>"
    return binary_lines.mapInArrow(chunk_batches, schema).withColumn(
        "lines", col("lines").cast("array<string>")
    )


def _split_lines_sql(text: str) -> str:
    return f"array_remove(split({text}, {literal(_LINE_END)}), '')"


def _parse_header_sql(line: str) -> str:
    is_valid_name = "name != '' AND array_position(names, name) = place + 1"
    valid_names = f"transform(names, (name, place) -> IF({is_valid_name}, name, NULL))"
    return f"transform(array({parse_csv_line(line)}), names -> {valid_names})[0]"
