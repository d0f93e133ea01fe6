"""The readings store: one row per device and timestamp, with its origin.

Devices are hashed into shards, and files are sorted by device and time. Reading one device scans
one shard and skips the other devices' row groups, while many small devices do not produce many
small files. A change writes only its own rows (see ``LoggedTable``).
Compaction removes replaced rows and recomputes the shard count.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from dustline.functions.numbers import parse_number, parse_numbers
from dustline.functions.sql import (
    any_not_null,
    pushdown_barrier,
    is_in,
    literal,
    literals,
    quoted,
)
from dustline.functions.times import HOUR, bucket_start
from dustline.operators.joins import disable_broadcast
from dustline.paths import Location
from dustline.schema import (
    FREE_TEXT_COLUMNS,
    METRIC_NAMES,
    METRICS,
    ROLLUP_STATS_TYPE,
    READING_COLUMNS,
    READING_KEY,
    READING_SCHEMA,
)
from dustline.sources.logged import LoggedTable, Version
from dustline.sources.partitioned import Fetch, Layout, PartitionedTable
from dustline.sources.tables import read_table, nullify_non_finite

BYTES_PER_SHARD = 256 * 1024 * 1024
MAX_DEFAULT_SHARDS = 65_536

# Columns stored alongside the metrics: the record's extra fields by name, its lineage (input type
# and source record), and the rollup counts for rows that are hourly means.
_DETAIL_COLUMN_TYPES = {
    "extras": "map<string, string>",
    "origin": "string",
    "file_name": "string",
    "landed_at": "timestamp",
    "record_no": "int",
    "pooled": ROLLUP_STATS_TYPE,
}
STORE_SCHEMA = ", ".join(
    [
        READING_SCHEMA,
        *(f"{name} {data_type}" for name, data_type in _DETAIL_COLUMN_TYPES.items()),
    ]
)
IMPORTED_ORIGIN = "stored"
QUARANTINE_DIR = "_set_aside"

_SHARD_COUNT_FILE = "_shards"
# Collects one list of column names per export format, regardless of the row count.
_EXTRA_HEADERS_EXPR = "collect_set(map_keys(extras)) AS headers"


class Store(LoggedTable):
    """A readings table that also tracks its extra column names and rollup cutoff.

    A record for an hour that is rolled up may already be included in that hour's mean, so it is
    quarantined in the ``_set_aside`` table instead of being merged.
    """

    def __init__(self, spark: SparkSession, path: str, version: Version) -> None:
        super().__init__(
            spark,
            path,
            STORE_SCHEMA,
            Layout.by_device(version.properties["shards"]),
            version,
        )

    def read_devices(self, devices: Sequence[str]) -> DataFrame:
        """Read the rows for the given devices, scanning only their shards."""
        shard_ids = [
            Layout.shard_of(literal(device), self.version.properties["shards"])
            for device in devices
        ]
        return self.read_where(col("shard").isin(shard_ids) & is_in("device", devices))

    def insert_missing(
        self, rows: DataFrame, key: Sequence[str], fetch: Fetch | None = None
    ) -> None:
        super().insert_missing(self._admitted(rows, fetch), key, fetch)

    def keep_lowest(self, rows: DataFrame, key: Sequence[str], rank_expr: str) -> None:
        super().keep_lowest(self._admitted(rows), key, rank_expr)

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        super().upsert(self._admitted(rows) if "ts" in key else rows, key)

    def compact(self, shards: int | None = None) -> None:
        """Rewrite the store into ``shards`` shards, dropping replaced rows. The default count is based on its size."""
        shards = shards or estimate_shard_count(self.spark, self.path)
        if not self.is_compact() or shards != self.version.properties["shards"]:
            self.reshard(self.read(), shards)

    def reshard(self, rows: DataFrame, shards: int, **properties: object) -> None:
        """Overwrite the store with ``rows``, partitioned into ``shards`` shards."""
        if shards < 1:
            raise ValueError(f"a store needs at least one shard, not {shards}")
        self.layout = Layout.by_device(shards)
        self.rewrite(rows, shards=shards, **properties)

    def _observed(self, rows: DataFrame, observation: Observation) -> DataFrame:
        return rows.observe(observation, F.expr(_EXTRA_HEADERS_EXPR))

    def _describe(self, observation: Observation | None) -> dict[str, object]:
        column_names = _flatten_headers(
            observation.get["headers"] if observation else ()
        )
        return {
            "extra_columns": sorted(
                {*self.version.properties.get("extra_columns", ()), *column_names}
            )
        }

    def _admitted(self, rows: DataFrame, fetch: Fetch | None = None) -> DataFrame:
        cutoff = self.version.properties.get("rolled_up_before")
        if cutoff is None:
            return rows
        rows_with_hour = rows.withColumn("hour", bucket_start("ts", HOUR))
        hours_before_cutoff = rows_with_hour.filter(
            f"ts < timestamp_micros({cutoff})"
        ).selectExpr("device", "hour AS ts")
        rolled_up_hours = (
            self.read_rivals(hours_before_cutoff)
            .filter("pooled IS NOT NULL")
            .selectExpr("device", "ts AS hour")
        )
        quarantine_table = PartitionedTable(
            self.spark, f"{self.path}/{QUARANTINE_DIR}", STORE_SCHEMA, Layout.by_day()
        )
        quarantine_table.insert_missing(
            rows_with_hour.join(
                disable_broadcast(rolled_up_hours), rolled_up_hours.columns, "left_semi"
            ),
            READING_KEY,
            fetch,
        )
        return rows_with_hour.join(
            disable_broadcast(rolled_up_hours), rolled_up_hours.columns, "left_anti"
        ).drop("hour")


def estimate_shard_count(spark: SparkSession, *input_paths: str) -> int:
    """Estimate a shard count: at least one per core, and enough to keep shards small for the total input size."""
    size_bytes = sum(Location(spark, path).size() for path in input_paths)
    return min(
        max(spark.sparkContext.defaultParallelism, size_bytes // BYTES_PER_SHARD),
        MAX_DEFAULT_SHARDS,
    )


def get_or_init_shard_count(
    spark: SparkSession, path: str, initial_shards: int | None = None
) -> int:
    """Return the shard count of the table at ``path``, saving it first if the table is new."""
    shard_count_file = Location(spark, f"{path}/{_SHARD_COUNT_FILE}")
    if not shard_count_file.exists():
        Location(spark, path).require_replaceable("parquet", "shard")
        shard_count_file.create_text(str(initial_shards or estimate_shard_count(spark)))
    return int(shard_count_file.read_text())


def open_store(spark: SparkSession, path: str, shards: int | None = None) -> Store:
    """Open the store for writing, creating it with ``shards`` shards if it does not exist."""
    version = Version.latest(spark, path) or Version.first(
        spark, path, shards=shards or estimate_shard_count(spark)
    )
    return Store(spark, path, version)


def to_store_schema(readings: DataFrame, **constants: str) -> DataFrame:
    """Project readings onto the store schema, filling missing detail columns with ``constants`` or null."""
    detail_exprs = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in _DETAIL_COLUMN_TYPES.items()
    }
    detail_exprs.update(
        {name: name for name in readings.columns if name in _DETAIL_COLUMN_TYPES}
    )
    detail_exprs.update({name: literal(value) for name, value in constants.items()})
    return readings.selectExpr(
        *READING_COLUMNS, *(f"{expr} AS {name}" for name, expr in detail_exprs.items())
    )


def import_readings(
    spark: SparkSession, source_path: str, path: str, shards: int | None = None
) -> None:
    """Insert missing readings from another store, or from a Parquet table with one row per device and timestamp."""
    open_store(
        spark, path, shards or estimate_shard_count(spark, source_path)
    ).insert_missing(read_store(spark, source_path), READING_KEY)


def write_store(
    readings: DataFrame, path: str, shards: int, rollup_cutoff: int | None = None
) -> DataFrame:
    """Overwrite the store at ``path`` with readings that have an ``origin``, and return its new contents."""
    store = open_store(readings.sparkSession, path, shards)
    store.reshard(to_store_schema(readings), shards, rolled_up_before=rollup_cutoff)
    return read_store(readings.sparkSession, path)


def read_store(
    spark: SparkSession, path: str, devices: Sequence[str] | None = None
) -> DataFrame:
    """Read all columns of the store, optionally filtered to ``devices``. Unknown IDs match no rows.

    A plain table of readings is also accepted; its rows are treated as imported.
    """
    if version := Version.latest(spark, path):
        store = Store(spark, path, version)
        rows = store.read() if devices is None else store.read_devices(devices)
    else:
        rows = read_table(spark, path, STORE_SCHEMA).fillna(IMPORTED_ORIGIN, ["origin"])
        rows = rows if devices is None else rows.filter(is_in("device", devices))
    return nullify_non_finite(rows, METRICS)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read the key and metric columns from a store or any table that has them."""
    return read_store(spark, path).selectExpr(*READING_COLUMNS)


def read_extra_column_names(spark: SparkSession, path: str) -> set[str]:
    """Return all column names that exports have added to the store's ``extras`` map."""
    if version := Version.latest(spark, path):
        return set(version.properties.get("extra_columns", ()))
    return _flatten_headers(
        read_store(spark, path).selectExpr(_EXTRA_HEADERS_EXPR).first()["headers"]
    )


def read_rollup_cutoff(spark: SparkSession, path: str) -> int | None:
    """Return the rollup cutoff in epoch microseconds, or None if the store has not been rolled up."""
    version = Version.latest(spark, path)
    return version and version.properties.get("rolled_up_before")


def load_device(spark: SparkSession, path: str, device: str) -> DataFrame:
    """Return one device's readings, sorted by time."""
    return read_store(spark, path, [device]).orderBy("ts")


def with_numeric_extras(rows: DataFrame, **columns: str) -> DataFrame:
    """Parse entries of ``extras`` into numeric columns, given as in ``tvoc="TVOC"``."""
    raw_values_expr = (
        f"transform(array({literals(columns.values())}), name -> extras[name])"
    )
    numeric_exprs = (
        f"_numbers[{index}] AS {quoted(column)}" for index, column in enumerate(columns)
    )
    return rows.withColumn("_numbers", parse_numbers(raw_values_expr)).selectExpr(
        "* EXCEPT (_numbers)", *numeric_exprs
    )


def unpivot_readings(
    rows: DataFrame, text_columns: Sequence[str] = FREE_TEXT_COLUMNS
) -> DataFrame:
    """Unpivot store rows to long format: one row per reading and ``column_name`` with a non-null value.

    Values of ``text_columns`` go in ``cell_text``; all others are parsed as numbers into ``cell_value``.
    """
    metric_entries = (
        f"({literal(name)} AS key, string({column}) AS value)"
        for column, name in METRIC_NAMES.items()
    )
    is_extra = (
        f"each.key NOT IN ({literals(['device', 'time', *METRIC_NAMES.values()])})"
    )
    extra_entries = f"filter(map_entries(coalesce(extras, map())), each -> {is_extra})"
    cells = rows.selectExpr(
        *READING_KEY,
        f"inline(array({', '.join(metric_entries)}) || {extra_entries}) AS (column_name, cell)",
    )
    is_text = is_in("column_name", text_columns)
    value_columns = {
        "cell_value": when(~is_text, parse_number("cell")),
        "cell_text": when(is_text, col("cell")),
    }
    return cells.select(
        *READING_KEY, "column_name", pushdown_barrier(**value_columns)
    ).filter(any_not_null(value_columns))


def _flatten_headers(headers: Iterable[Sequence[str]]) -> set[str]:
    return {name for header in headers for name in header}
