"""Token ids stored as Parquet list columns, laid out for selective reads.

``path/documents`` holds one row per document, sorted by ``doc_id``, with ``token_ids``, ``n_tokens``
and any metadata. Row groups and pages are small and have min/max indexes, so an id range filter reads
only the matching pages, and metadata-only queries never read the tokens. ``path/parts``, written last,
records each file's start offset in the global token stream.
"""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, spark_partition_id
from pyspark.sql.types import StructType

from dustline.functions.sql import quoted
from dustline.llm.encoding import Encoder, supports_wordwise_encoding
from dustline.llm.text import iter_chunks, sanitized_text
from dustline.operators.joins import materialize_lookup
from dustline.paths import escape_glob
from dustline.session import SMALL_ARROW_BATCHES, estimate_size_bytes, overridden

_TOKEN_SCHEMA = "start_in_part bigint, n_tokens bigint, token_ids array<int>"
_RESERVED_COLUMNS = {
    "doc_id",
    "text",
    "part",
    "part_start",
    "start",
    "start_in_part",
    "n_tokens",
    "token_ids",
}
_ENCODING_CHUNK_BYTES = 4 << 20
# Spark overestimates the size of a join by orders of magnitude, so cap the number of files.
_MAX_FILES_PER_SHUFFLE_PARTITION = 16
# The range partitioning key is the id plus a text prefix, so rows that share an id can span files.
_BOUNDARY_CHARACTERS = 32


@dataclass(frozen=True)
class Layout:
    """Parquet encoding and size settings for token files.

    ``dictionary`` bit-packs ids as narrowly as a row group's vocabulary allows; ``delta`` needs no dictionary.
    A page is the smallest unit a reader decodes, and a row group is the smallest unit a task reads.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    input_bytes_per_file: int = 128 << 20
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128

    def writer_options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": 1,
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.writer.version": (
                "PARQUET_1_0" if self.encoding == "dictionary" else "PARQUET_2_0"
            ),
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    metadata: Sequence[str] = (),
    layout: Layout = Layout(),
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to the new directory ``path``.

    ``tokenizer_file`` is a JSON definition for the tokenizers library and is only needed on the driver.
    An empty text encodes to just ``end_id``. Null document ids sort first, and rows that share an id are
    ordered by text. Other columns are stored only if listed in ``metadata``.
    """
    if conflicting_names := _RESERVED_COLUMNS.intersection(
        name.lower() for name in metadata
    ):
        raise ValueError(f"metadata cannot be called {sorted(conflicting_names)}")
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_tokenizer = spark.sparkContext.broadcast(
        (tokenizer_json, supports_wordwise_encoding(tokenizer_json))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(*broadcast_tokenizer.value)
        tokens_written = 0
        for batch in batches:
            passthrough = batch.drop_columns("text")
            for texts in iter_chunks(batch["text"], _ENCODING_CHUNK_BYTES):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                token_columns = [
                    tokens_written + offsets[:-1],
                    np.diff(offsets),
                    pa.ListArray.from_arrays(offsets, ids),
                ]
                yield pa.record_batch(
                    [*passthrough.slice(0, len(texts)).columns, *token_columns],
                    column_names,
                )
                passthrough = passthrough.slice(len(texts))
                tokens_written = tokens_written + len(ids)
        pa.default_memory_pool().release_unused()

    metadata_columns = (
        col(quoted(name)).alias(f"metadata_{index}")
        for index, name in enumerate(metadata)
    )
    sorted_df = (
        docs.select("doc_id", sanitized_text().alias("text"), *metadata_columns)
        .repartitionByRange(
            _estimate_file_count(docs, layout),
            "doc_id",
            left("text", lit(_BOUNDARY_CHARACTERS)),
        )
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", spark_partition_id())
    )
    token_fields = StructType.fromDDL(_TOKEN_SCHEMA)
    schema = StructType([*sorted_df.drop("text").schema, *token_fields])
    column_names = schema.names
    encoded_df = sorted_df.mapInArrow(encode_batches, schema).toDF(
        "doc_id", *metadata, "part", *token_fields.names
    )
    with overridden(spark, SMALL_ARROW_BATCHES):
        encoded_df.write.options(**layout.writer_options()).parquet(f"{path}/documents")

    part_sizes = (
        spark.read.parquet(escape_glob(f"{path}/documents"))
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_offsets = part_sizes.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY part) - n_tokens AS part_start"
    )
    part_offsets.write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, the metadata, ``n_tokens``, ``token_ids`` and ``start``, the global token offset.

    Filters on ``doc_id`` and column pruning are pushed down to the Parquet scan.
    """
    part_offsets = spark.read.parquet(escape_glob(f"{path}/parts")).select(
        "part", "part_start"
    )
    docs = spark.read.parquet(escape_glob(f"{path}/documents")).join(
        materialize_lookup(part_offsets), "part"
    )
    return docs.selectExpr(
        "* EXCEPT (part, part_start, start_in_part)",
        "part_start + start_in_part AS start",
    )


def _estimate_file_count(docs: DataFrame, layout: Layout) -> int:
    spark = docs.sparkSession
    max_files = _MAX_FILES_PER_SHUFFLE_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    num_files = min(estimate_size_bytes(docs) // layout.input_bytes_per_file, max_files)
    return max(num_files, spark.sparkContext.defaultParallelism)
