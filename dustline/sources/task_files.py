"""Direct file I/O from Spark tasks, for cases that Spark's readers and writers do not support.

Uses Arrow file systems, so a directory may be on a shared mount, HDFS, S3, GCS or Azure.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dustline.paths import Location

_BATCH_ROWS = 1_000
_BATCH_BYTES = 8 << 20


def map_records(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a function that reads or writes file records sequentially.

    Input and output rows are transferred as Arrow batches. Output batches are limited by row count and byte size.
    """
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _BATCH_ROWS)
            for batch in batches
            for i in range(0, len(batch), _BATCH_ROWS)
        )
        buffer, buffered_bytes = [], 0
        for record in func(
            row
            for chunk in chunks
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        ):
            buffer.append(record)
            buffered_bytes += sum(
                len(value) for value in record if type(value) is bytes
            )
            if len(buffer) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, struct_type))
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, struct_type))

    return df.mapInArrow(map_batches, schema)


class SharedFolder:
    """A shared directory whose path is resolved on the driver and accessed from tasks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._uri = Location(spark, path).qualified()
        self._connection: tuple[fs.FileSystem, str] | None = None
        self._open: tuple[str, pa.NativeFile] | None = None

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and move it into place once complete. A task retry overwrites the file."""
        filesystem, directory = self._connect()
        filesystem.create_dir(directory)
        temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        filesystem.move(temp_path, f"{directory}/{name}")

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read a byte range, or the whole file by default. The most recent file stays open for later reads."""
        if not self._open or self._open[0] != name:
            filesystem, directory = self._connect()
            self._open = name, filesystem.open_input_file(f"{directory}/{name}")
        file = self._open[1]
        return file.read_at(file.size() - offset if length is None else length, offset)

    def _connect(self) -> tuple[fs.FileSystem, str]:
        if not self._connection:
            scheme, authority, path = re.fullmatch(
                r"([^:]+):(?://([^/]*))?(.*)", self._uri, re.DOTALL
            ).groups()
            filesystem, root = fs.FileSystem.from_uri(
                f"{re.sub('^s3[an]$', 's3', scheme)}://{authority or ''}/"
            )
            self._connection = filesystem, root.rstrip("/") + path
        return self._connection
