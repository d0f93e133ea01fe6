"""Helpers for building small test inputs and comparing results."""

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dustline.schema import POINT_SCHEMA, READING_SCHEMA
from dustline.sources.folders import FILE_SCHEMA, PACKED_RESPONSES_SCHEMA
from dustline.sources.tables import EXTRACT_REQUEST_SCHEMA, REPORT_REQUEST_SCHEMA

TABLE_SCHEMAS = {
    "sensor_points": POINT_SCHEMA,
    "stored_readings": READING_SCHEMA,
    "query_responses": PACKED_RESPONSES_SCHEMA,
    "node_export_files": FILE_SCHEMA,
    "outdoor_export_files": FILE_SCHEMA,
    "room_export_files": FILE_SCHEMA,
    "legacy_device_files": FILE_SCHEMA,
    "report_requests": REPORT_REQUEST_SCHEMA,
    "extract_requests": EXTRACT_REQUEST_SCHEMA,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def get_generated_data_dir(scale: str) -> str:
    """Return the directory of the generated dataset for the given scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def parse_ts(text: str) -> datetime:
    """Parse an ISO timestamp into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def create_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from mappings or tuples, filling missing fields with null."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, Mapping) else dict(zip(names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_parquet(path: Path, schema: str, rows: Iterable[Sequence | Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)
    return str(path)


def write_study(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all study tables to ``data_dir`` as Parquet. Tables that are not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def write_files(
    directory: Path, files: Mapping[str, str], modified_at: datetime | None = None
) -> str:
    for name, content in files.items():
        path = directory / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
        if modified_at:
            os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))
    directory.mkdir(parents=True, exist_ok=True)
    return str(directory)


def list_data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages.extend(map(sc._jsc.sc().statusStore().lastStageAttempt, sorted(stage_ids)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted in an order that is insensitive to floating-point noise."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, value)
            for i, value in enumerate(row)
            if i not in float_indices
        ]
        return exact_key, [
            (row[i] is None, float(f"{row[i] or 0:.6g}")) for i in float_indices
        ]

    rows = [tuple(row) for row in rows]
    float_indices = sorted(
        {i for row in rows for i, value in enumerate(row) if isinstance(value, float)}
    )
    return sorted(rows, key=sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows in any order, within floating-point tolerance."""
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sort_rows(expected)
    )
    actual_rows = collect_sorted_rows(actual)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the DuckDB query result."""
    actual_table = actual.toArrow()
    expected_table = run_sql(data_dir, sql)
    assert _schema_signature(actual_table) == _schema_signature(expected_table)
    assert_rows_equal(actual_table, expected_table)


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("=")[0]) for field in table.schema]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
