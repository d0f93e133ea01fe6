"""Access to a study's data directory, which contains one ``<name>.parquet`` per input table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dustline.operators.exports import NODE, OUTDOOR, ROOM, normalize_exports
from dustline.session import new_work_dir
from dustline.sources.folders import read_export_folders
from dustline.sources.store import import_readings, read_readings
from dustline.sources.tables import read_points


@dataclass(frozen=True)
class Study:
    """Read-only access to a study's inputs. Each run writes to a new directory on shared storage."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    @property
    def points_path(self) -> str:
        return self.path("sensor_points")

    @property
    def readings_path(self) -> str:
        return self.path("stored_readings")

    def export_path(self, source: str) -> str:
        return self.path(f"{source}_export_files")

    def points(self) -> DataFrame:
        return read_points(self.spark, self.points_path)

    def readings(self) -> DataFrame:
        return read_readings(self.spark, self.readings_path)

    def export_folders(self, *sources: str) -> dict[str, str]:
        """Return the export path for each given source, defaulting to all three sources."""
        return {
            source: self.export_path(source)
            for source in sources or (NODE, OUTDOOR, ROOM)
        }

    def export_files(self, *sources: str) -> dict[str, DataFrame]:
        return read_export_folders(self.spark, self.export_folders(*sources))

    def export_records(self, *sources: str) -> DataFrame:
        return normalize_exports(self.export_files(*sources))

    def output(self, prefix: str) -> str:
        return new_work_dir(self.spark, prefix)

    def working_store(self) -> str:
        """Import the study's stored readings into a new store and return its path."""
        store_path = self.output("store")
        import_readings(self.spark, self.readings_path, store_path)
        return store_path
