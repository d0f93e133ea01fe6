"""Flat CSV, the interchange format for extracts: tags, ``time`` in UTC, then one column per field.

An unquoted ``None`` represents null. Strings are encoded as described in ``functions.csv_cells``, so
any ID round-trips through both ``read_flat_csv`` and ingestion.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from dustline.functions.csv_cells import NULL_TEXT, encode_cell, unescape_cell
from dustline.functions.sql import literal, literals, quoted
from dustline.paths import Location
from dustline.schema import FIELD_NAMES
from dustline.sources.tables import read_table

ROWS_PER_FILE = 200_000

# Use standard CSV conventions; by default, Spark escapes with backslashes and trims whitespace.
STANDARD_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Write preformatted lines as a single column, using separator and quote characters that never occur in them.
WHOLE_LINE_CSV_OPTIONS = {
    **STANDARD_CSV_OPTIONS,
    "sep": "\x01",
    "quote": "\x02",
    "escape": "\x02",
}

_HEADER_NAMES = {
    "display_name": "displayName",
    "ts": "time",
    "time_text": "time",
    **FIELD_NAMES,
}
_UTC_TIMESTAMP_OPTIONS = literals(
    ["timeZone", "UTC", "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"]
)


def write_flat_csv(
    rows: DataFrame,
    folder: str,
    split_by: str | None = None,
    keep_others: bool = False,
    extras: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write ``rows`` as flat CSV, overwriting any existing export in ``folder`` unless ``mode`` is append.

    ``split_by`` partitions the output by that column, with a standalone export per partition. ``keep_others``
    enables dynamic partition overwrite, preserving partitions absent from ``rows``. Each name in ``extras`` adds
    a column from the ``extras`` map. These can contain arbitrary text, so their nulls are written as empty cells.
    """
    spark = rows.sparkSession
    Location(spark, folder).require_replaceable("csv", split_by)
    partition_cols = [split_by] if split_by else []
    if partition_cols:
        rows = rows.hint("rebalance", *partition_cols)
    if "ts" in rows.columns:
        rows = rows.sortWithinPartitions(
            *partition_cols, *rows.columns[: rows.columns.index("ts") + 1]
        )
    fields = [
        field
        for field in rows.schema
        if field.name != split_by and not isinstance(field.dataType, MapType)
    ]
    cell_exprs = [
        *map(_serialize_field_sql, fields),
        *(encode_cell(f"extras[{literal(name)}]") for name in extras),
    ]
    names_sql = f"array({literals([*map(_get_header_name, fields), *extras])})"
    header = ",".join(
        spark.sql("VALUES (0)")
        .selectExpr(f"transform({names_sql}, name -> {encode_cell('name')})")
        .first()[0]
    )
    lines_df = rows.selectExpr(
        f"concat_ws(',', {', '.join(cell_exprs)})", *map(quoted, partition_cols)
    ).toDF(header, *partition_cols)
    lines_df.write.mode(mode).partitionBy(*partition_cols).options(
        **WHOLE_LINE_CSV_OPTIONS,
        maxRecordsPerFile=ROWS_PER_FILE,
        partitionOverwriteMode="DYNAMIC" if keep_others else "STATIC",
    ).csv(folder)


def read_flat_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a flat CSV export that was written from a DataFrame with the given schema."""
    file_schema = StructType(
        [StructField(_get_header_name(field), field.dataType) for field in schema]
    )
    raw_df = read_table(
        spark,
        folder,
        file_schema,
        "csv",
        **STANDARD_CSV_OPTIONS,
        nullValue=NULL_TEXT,
        multiLine=True,
    )
    return raw_df.selectExpr(
        *(
            f"{_deserialize_field_sql(field)} AS {quoted(field.name)}"
            for field in schema
        )
    )


def _get_header_name(field: StructField) -> str:
    return _HEADER_NAMES.get(field.name, field.name)


def _serialize_field_sql(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, NumericType):
        return f"coalesce(string({name}), {literal(NULL_TEXT)})"
    if isinstance(field.dataType, TimestampType):
        return f"IF({name} IS NULL, {literal(NULL_TEXT)}, to_csv(struct({name}), map({_UTC_TIMESTAMP_OPTIONS})))"
    return encode_cell(f"string({name})", NULL_TEXT)


def _deserialize_field_sql(field: StructField) -> str:
    name = quoted(_get_header_name(field))
    return unescape_cell(name) if isinstance(field.dataType, StringType) else name
