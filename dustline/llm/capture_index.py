"""A two-level index mapping URLs to record locations in web archives.

Captures are range-partitioned and sorted by SURT (reversed-host) key. Each partition is one CDXJ file,
compressed in blocks of a few hundred lines, with a sparse index of each block's first and last key.
``parts`` stores the key range of each file. A lookup binary-searches the parts, then the block index,
and reads only the blocks that may contain the key.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    struct,
    substring_index,
    to_json,
)

from dustline.llm.urls import surt_key
from dustline.sources.tables import read_table
from dustline.sources.task_files import SharedFolder, map_records

CAPTURE_SCHEMA = (
    "page_id bigint, url string, record_type string, digest string, filename string, offset bigint, length bigint, "
    "original struct<filename: string, offset: bigint, length: bigint>"
)
LINES_PER_BLOCK = 256

_PART_SCHEMA = "first_key string, last_key string, name string"
_BLOCK_SCHEMA = "name string, offset bigint, length bigint, low string, high string"
_MAX_UNICODE_CHAR = "\U0010ffff"
_GZIP_LEVEL = 6


def write_capture_index(
    captures: DataFrame,
    path: str,
    timestamp: str,
    lines_per_block: int = LINES_PER_BLOCK,
) -> None:
    """Write an index of ``CAPTURE_SCHEMA`` rows. Captures of one URL may span multiple blocks and files."""
    folder = SharedFolder(captures.sparkSession, path)

    def write_partition(entries: Iterator[tuple]) -> Iterator[tuple]:
        blocks = batched(entries, lines_per_block)
        if not (first_block := next(blocks, None)):
            return
        name = f"index-{TaskContext.get().partitionId():06}"
        block_index = []
        with folder.create(f"{name}.cdxj.gz") as file:
            for block in chain([first_block], blocks):
                lines = "".join(
                    f"{key} {timestamp} {fields}\n" for key, fields in block
                )
                gzip_member = gzip.compress(lines.encode(), _GZIP_LEVEL, mtime=0)
                block_index.append(
                    (block[0][0], block[-1][0], file.tell(), len(gzip_member))
                )
                file.write(gzip_member)
        with folder.create(f"{name}.blocks.json") as file:
            file.write(json.dumps(block_index).encode())
        yield block_index[0][0], block_index[-1][1], name

    sort_columns = ("key", "filename", "offset")
    keyed_captures = captures.withColumns(
        {"key": surt_key(col("url")), "fields": to_json(struct("*"))}
    )
    lines = (
        keyed_captures.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("key", "fields")
    )
    map_records(lines, write_partition, _PART_SCHEMA).write.parquet(f"{path}/parts")


def find_captures(urls: DataFrame, path: str) -> DataFrame:
    """Return each capture matching the SURT key of a ``url`` in ``urls`` once. Null matches captures with no host."""
    key = surt_key(make_valid_utf8("url"))
    return _scan_key_ranges(urls.select(key.alias("low"), key.alias("high")), path)


def find_captures_by_domain(domains: DataFrame, path: str) -> DataFrame:
    """Return each capture from a ``domain`` in ``domains`` once, including captures from subdomains."""
    host = substring_index(surt_key(concat(lit("http://"), "domain")), ")", 1)
    prefixes = explode(array(*(concat(host, lit(delimiter)) for delimiter in "),:")))
    lower_bounds = domains.filter("domain != ''").select(prefixes.alias("low"))
    return _scan_key_ranges(
        lower_bounds.withColumn("high", concat("low", lit(_MAX_UNICODE_CHAR))), path
    )


def _scan_key_ranges(key_ranges: DataFrame, path: str) -> DataFrame:
    spark = key_ranges.sparkSession
    folder = SharedFolder(spark, path)
    # Small enough to collect: one entry per task that wrote the index.
    part_entries = sorted(
        map(tuple, read_table(spark, f"{path}/parts", _PART_SCHEMA).collect())
    )
    broadcast_parts = spark.sparkContext.broadcast(part_entries)

    def locate_blocks(ranges: Iterator[tuple]) -> Iterator[tuple]:
        cached_name, block_index = None, []
        for low, high in ranges:
            for _, _, name in _find_overlapping_entries(
                broadcast_parts.value, low, high
            ):
                if name != cached_name:
                    cached_name = name
                    block_index = json.loads(folder.read(f"{name}.blocks.json"))
                for _, _, offset, length in _find_overlapping_entries(
                    block_index, low, high
                ):
                    yield name, offset, length, low, high

    def read_blocks(block_requests: Iterator[tuple]) -> Iterator[tuple]:
        for (name, offset, length), requests in groupby(
            block_requests, itemgetter(0, 1, 2)
        ):
            block = gzip.decompress(
                folder.read(f"{name}.cdxj.gz", offset, length)
            ).decode()
            keys, _, fields = zip(
                *(line.split(" ", 2) for line in block[:-1].split("\n"))
            )
            matched_indices = set()
            for *_, low, high in requests:
                matched_indices.update(
                    range(bisect_left(keys, low), bisect_right(keys, high))
                )
            yield from ((fields[index],) for index in sorted(matched_indices))

    # Sort by key so each task loads few block indexes, then repartition by block to avoid skew from hot URLs.
    blocks = map_records(
        key_ranges.distinct().orderBy("low", "high"), locate_blocks, _BLOCK_SCHEMA
    )
    partitioned_blocks = blocks.repartition("name", "offset").sortWithinPartitions(
        "name", "offset"
    )
    lines = map_records(partitioned_blocks, read_blocks, "fields string")
    return lines.select(inline(array(from_json("fields", CAPTURE_SCHEMA))))


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Binary-search sorted ``(first_key, last_key, ...)`` entries for those that overlap ``[low, high]``."""
    return entries[
        bisect_left(entries, low, key=itemgetter(1)) : bisect_right(
            entries, high, key=itemgetter(0)
        )
    ]
