"""A merge-on-read Parquet table whose write cost is proportional to the size of the change.

Each change appends its rows as a new *generation*, along with the keys they replace. Readers filter
out rows that a later generation has replaced. A change is committed atomically by writing one small
version file that lists the live generations.
"""

import json
import logging
import random
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from dustline.operators.joins import can_broadcast, broadcast_if_small
from dustline.paths import Location
from dustline.session import cached
from dustline.sources.partitioned import KeyedTable, Layout, write_table
from dustline.sources.tables import create_empty_table, read_table

log = logging.getLogger(__name__)

_DATA_DIR = "data"
_VERSIONS_DIR = "_versions"
_MAX_ATTEMPTS_PER_VERSION = 10**9


@dataclass(frozen=True)
class Version:
    """A table snapshot that lists the live ``generations`` in the ``root`` directory.

    ``replaced`` maps each key name (its columns joined by ``-``) to (generation, replaced key count) pairs.
    """

    number: int = 0
    root: str = _DATA_DIR
    generations: Sequence[int] = ()
    replaced: dict[str, Sequence[tuple[int, int]]] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> "Version | None":
        """Return the current version of the table at ``path``, or None if there is none."""
        version_count = Location(spark, f"{path}/{_VERSIONS_DIR}").count("*.json")
        return (
            cls(**json.loads(cls._file(spark, path, version_count - 1).read_text()))
            if version_count
            else None
        )

    @classmethod
    def first(cls, spark: SparkSession, path: str, **properties: object) -> "Version":
        """Initialize an empty table at ``path``, which must not contain other data."""
        location = Location(spark, path)
        if location.is_file() or location.count("[!_.]*"):
            raise ValueError(
                f"{location.qualified()} holds other data, so no table is started there"
            )
        return cls(properties=properties).record(spark, path)

    def record(self, spark: SparkSession, path: str) -> "Version":
        version_file = self._file(spark, path, self.number)
        if version_file.exists():
            raise RuntimeError(
                f"another job has changed {path} since this one opened it"
            )
        version_file.create_text(json.dumps(asdict(self)))
        return self

    def key_count(self, key_name: str) -> int:
        """Return the total number of replaced keys for ``key_name``."""
        return sum(count for _, count in self.replaced[key_name])

    def replacing(self, key_name: str) -> list[int]:
        """Return the generations that replace rows by ``key_name``."""
        return [generation for generation, _ in self.replaced[key_name]]

    @staticmethod
    def _file(spark: SparkSession, path: str, number: int) -> Location:
        return Location(spark, f"{path}/{_VERSIONS_DIR}/{number:09}.json")


class LoggedTable(KeyedTable):
    """A table suited to changes that span all partitions. Only ``rewrite`` modifies existing files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: Layout,
        version: Version,
    ) -> None:
        super().__init__(spark, path, schema, layout)
        self.version = version

    def is_new(self) -> bool:
        return not self.version.generations

    def is_compact(self) -> bool:
        """Return True if the files hold at most one generation and no replaced or uncommitted rows."""
        generation_count = Location(self.spark, self._root).count("generation=*")
        return (
            self.version.root == _DATA_DIR
            and not self.version.replaced
            and generation_count <= 1
        )

    def footprint(self) -> tuple[int, int]:
        """Return the data file count and the row count, including replaced rows."""
        scan = self._scan(self._root, self.version.generations)
        return len(scan.inputFiles()), scan.count()

    def read_where(self, condition: Column) -> DataFrame:
        # A large set of replaced keys needs a shuffle join, so read the generations it cannot affect separately.
        version = self.version
        large_key_sets = [
            key_name
            for key_name in version.replaced
            if not can_broadcast(version.key_count(key_name))
        ]
        cutoff = max(
            (gen for key_name in large_key_sets for gen in version.replacing(key_name)),
            default=0,
        )
        older_generations = [gen for gen in version.generations if gen < cutoff]
        newer_rows = self._live_rows(
            [gen for gen in version.generations if gen >= cutoff], condition
        )
        return (
            self._live_rows(older_generations, condition).union(newer_rows)
            if older_generations
            else newer_rows
        )

    def read_since(self, base_version: Version) -> DataFrame:
        """Return the live rows written after ``base_version``."""
        return self.read_where(
            col("generation") >= (base_version.number + 1) * _MAX_ATTEMPTS_PER_VERSION
        )

    def append(self, rows: DataFrame) -> None:
        self._add(rows, self._new_generation(), self.version.replaced)

    def replace(self, scope: DataFrame, rows: DataFrame) -> None:
        generation = self._new_generation()
        key_name = "-".join(scope.columns)
        replaced = self.version.replaced
        if not self.is_new():
            with cached(scope):
                if not (key_count := scope.count()):
                    return
                write_table(
                    scope, f"{self._root}/_replaced/{key_name}/generation={generation}"
                )
            replaced = replaced | {
                key_name: [*replaced.get(key_name, ()), (generation, key_count)]
            }
        self._add(rows, generation, replaced)

    def rewrite(self, rows: DataFrame, **properties: object) -> None:
        """Overwrite the table and its data files with ``rows``, which may be read from this table."""
        if self.is_new():
            self._overwrite(rows, _DATA_DIR, properties)
            return
        if self.version.root != _DATA_DIR:
            log.warning(
                "a stopped run left %s, which is no longer needed after this one",
                self._root,
            )
        # Point the table at a staged copy while its data directory is overwritten, so it stays consistent.
        staging_dir = f"_staged-{uuid.uuid4().hex}"
        with Location(self.spark, f"{self.path}/{staging_dir}").temporary():
            self._overwrite(rows, staging_dir, properties)
            self._copy_to(_DATA_DIR)

    @property
    def _root(self) -> str:
        return f"{self.path}/{self.version.root}"

    def _live_rows(self, generations: Sequence[int], condition: Column) -> DataFrame:
        """Read these generations without replaced rows. Smaller key sets are applied first to shuffle less data."""
        rows = self._scan(self._root, generations).filter(condition)
        for key_name in sorted(self.version.replaced, key=self.version.key_count):
            key_columns, replacing_generations, key_count = (
                key_name.split("-"),
                self.version.replacing(key_name),
                self.version.key_count(key_name),
            )
            if not generations or min(generations) >= max(replacing_generations):
                continue
            schema = StructType(
                [rows.schema[column] for column in (*key_columns, "generation")]
            )
            replaced_keys = broadcast_if_small(
                self._read(
                    f"{self._root}/_replaced/{key_name}", replacing_generations, schema
                ),
                key_count,
            )
            join_condition = " AND ".join(
                [
                    *(f"old.{column} = new.{column}" for column in key_columns),
                    "old.generation < new.generation",
                ]
            )
            rows = rows.alias("old").join(
                replaced_keys.alias("new"), expr(join_condition), "left_anti"
            )
        return rows.selectExpr(*self.columns)

    def _observed(self, rows: DataFrame, observation: Observation) -> DataFrame:
        """Hook to observe the metrics that ``_describe`` needs during the write, so no files are read back."""
        return rows

    def _describe(self, observation: Observation | None) -> dict[str, object]:
        """Return the properties to commit with newly written rows. ``observation`` is None for an empty write."""
        return {}

    def _new_generation(self) -> int:
        """Return an ID above all live generations, randomized to avoid any left by an interrupted run."""
        return (
            self.version.number + 1
        ) * _MAX_ATTEMPTS_PER_VERSION + random.SystemRandom().randrange(
            _MAX_ATTEMPTS_PER_VERSION
        )

    def _add(self, rows: DataFrame, generation: int, replaced: dict) -> None:
        observation = Observation()
        observed_rows = self._observed(rows.selectExpr(*self.columns), observation)
        self.layout.write(
            observed_rows, f"{self._root}/generation={generation}", "append"
        )
        new_generations = self._if_filled(self._root, generation)
        if new_generations or replaced != self.version.replaced:
            write_properties = self._describe(observation if new_generations else None)
            self._record(
                write_properties,
                generations=[*self.version.generations, *new_generations],
                replaced=replaced,
            )

    def _overwrite(self, rows: DataFrame, root: str, properties: dict) -> None:
        generation = self._new_generation()
        folder = f"{self.path}/{root}"
        observation = Observation()
        generation_rows = rows.selectExpr(*self.columns, f"{generation}L AS generation")
        self.layout.write(
            self._observed(generation_rows, observation),
            folder,
            "overwrite",
            within=["generation"],
            few_files=True,
        )
        new_generations = self._if_filled(folder, generation)
        write_properties = self._describe(observation if new_generations else None)
        self._record(
            write_properties | properties,
            root=root,
            generations=new_generations,
            replaced={},
        )

    def _copy_to(self, root: str) -> None:
        generation = self._new_generation()
        folder = f"{self.path}/{root}"
        self.layout.copy(
            self.read().selectExpr("*", f"{generation}L AS generation"),
            folder,
            within=["generation"],
        )
        self._record({}, root=root, generations=self._if_filled(folder, generation))

    def _record(self, properties: dict, **changes: object) -> None:
        properties = self.version.properties | properties
        next_version = replace(
            self.version,
            number=self.version.number + 1,
            properties=properties,
            **changes,
        )
        self.version = next_version.record(self.spark, self.path)

    def _if_filled(self, folder: str, generation: int) -> list[int]:
        partition_count = Location(
            self.spark, f"{folder}/generation={generation}"
        ).count(f"{self.layout.column}=*")
        return [generation] if partition_count else []

    def _scan(self, folder: str, generations: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, generation bigint, {self.layout.column} {self.layout.data_type}"
        return (
            self._read(folder, generations, schema)
            if generations
            else create_empty_table(self.spark, schema)
        )

    def _read(
        self, folder: str, generations: Sequence[int], schema: str | StructType
    ) -> DataFrame:
        return read_table(
            self.spark,
            [f"{folder}/generation={gen}" for gen in generations],
            schema,
            basePath=folder,
        )
