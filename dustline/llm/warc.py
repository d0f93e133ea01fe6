"""Read and write web pages as WARC 1.1 archives, with payload deduplication and a URL index.

``path/archives`` holds ``.warc.gz`` files with one gzip member per record, and ``path/index`` holds
their capture index. Each task attempt writes to unique filenames. The index is written last and
references only files from attempts that Spark committed, so a lost executor cannot corrupt it.
"""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unhex

from dustline.functions.sql import exprs
from dustline.llm.capture_index import (
    LINES_PER_BLOCK,
    find_captures,
    find_captures_by_domain,
    write_capture_index,
)
from dustline.operators.joins import materialize_lookup, prepare_lookup
from dustline.paths import Location
from dustline.session import scratch_tables
from dustline.sources.task_files import SharedFolder, map_records

RESPONSE, REVISIT = "response", "revisit"
RECORD_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload binary"

# The profile that WARC 1.1 defines for a revisit of an unchanged payload.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_WRITTEN_SCHEMA = "page_id bigint, url string, record_type string, digest string, filename string, offset bigint, length bigint"
_GZIP_LEVEL = 4
_PLACEHOLDER_URL = "about:blank"


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1 << 30,
    lines_per_block: int = LINES_PER_BLOCK,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to ``path``, which must not exist.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Among duplicate payloads of at least
    ``min_revisit_bytes``, the page with the smallest id (nulls last) is written as a response and the rest
    as revisits. Rows that tie for that id are all responses. Other columns are ignored.
    """
    spark = pages.sparkSession
    if Location(spark, path).exists():
        raise FileExistsError(path)
    archive_dir = SharedFolder(spark, f"{path}/archives")
    captured_at = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        task = TaskContext.get()
        for file_index, first_row in enumerate(rows):
            filename = f"part-{task.partitionId():06}-{task.taskAttemptId()}-{file_index:04}.warc.gz"
            with archive_dir.create(filename) as file:
                offset = file.write(
                    gzip.compress(
                        _build_warcinfo_record(filename, date), _GZIP_LEVEL, mtime=0
                    )
                )
                for page_id, url, payload, sha1, original in chain([first_row], rows):
                    digest = base64.b32encode(sha1).decode()
                    record = _build_page_record(
                        page_id, url, payload, digest, original, date
                    )
                    length = file.write(gzip.compress(record, _GZIP_LEVEL, mtime=0))
                    yield page_id, url, (
                        REVISIT if original else RESPONSE
                    ), digest, filename, offset, length
                    offset += length
                    if offset >= max_file_bytes:
                        break

    with scratch_tables(spark) as materialize:
        captures = materialize(
            map_records(
                _mark_revisits(pages, min_revisit_bytes),
                write_partition,
                _WRITTEN_SCHEMA,
            )
        )
        write_capture_index(
            _with_response_locations(captures),
            f"{path}/index",
            f"{captured_at:%Y%m%d%H%M%S}",
            lines_per_block,
        )


def read_records_by_url(urls: DataFrame, path: str) -> DataFrame:
    """Read the records for every ``url`` in ``urls``. See ``read_records`` for the output."""
    return read_records(find_captures(urls, f"{path}/index"), path)


def read_records_by_domain(domains: DataFrame, path: str) -> DataFrame:
    """Read the records for every ``domain`` in ``domains`` and its subdomains. See ``read_records`` for the output."""
    return read_records(find_captures_by_domain(domains, f"{path}/index"), path)


def read_records(captures: DataFrame, path: str) -> DataFrame:
    """Fetch captures from the archives using range reads, returning rows with ``RECORD_SCHEMA``.

    A revisit gets the payload of the original response, whose page id is in ``refers_to``. ``payload_digest``
    is the Base32-encoded SHA-1 of the payload. A mismatch with the record's header fails the job.
    """
    archive_dir = SharedFolder(captures.sparkSession, f"{path}/archives")

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for url, filename, offset, length, response_location in rows:
            headers, payload = _parse_record(
                gzip.decompress(archive_dir.read(filename, offset, length))
            )
            refers_to = None
            if headers["WARC-Type"] == REVISIT:
                response_headers, payload = _parse_record(
                    gzip.decompress(archive_dir.read(*response_location.values()))
                )
                refers_to = _parse_page_id(response_headers)
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
                raise OSError(
                    f"the record at byte {offset} of {filename} does not match its digest"
                )
            yield _parse_page_id(headers), url, headers[
                "WARC-Type"
            ], refers_to, digest, payload

    record_locations = captures.select(
        "url", "filename", "offset", "length", "original"
    )
    return map_records(
        record_locations.sortWithinPartitions("filename", "offset"),
        read_partition,
        RECORD_SCHEMA,
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload, its SHA-1 and, for revisits, the original page that it duplicates."""
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("sha1", unhex(F.sha1("payload")))
    duplicate_hashes = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            *exprs(
                "min(struct(page_id IS NULL AS is_null, page_id, url)) AS first",
                "count(*) AS copies",
            )
        )
        .filter("copies > 1")
    )
    return hashed_pages.join(
        materialize_lookup(duplicate_hashes), "sha1", "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "sha1",
        "IF(page_id <=> first.page_id, NULL, first) AS original",
    )


def _with_response_locations(captures: DataFrame) -> DataFrame:
    """Add the original response's location to each revisit, so readers avoid a second index lookup."""
    responses = captures.filter(col("record_type") == RESPONSE)
    response_locations = responses.groupBy("digest").agg(
        expr("min(struct(filename, offset, length)) AS original")
    )
    revisits = captures.filter(col("record_type") == REVISIT).join(
        prepare_lookup(response_locations), "digest"
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
    date: str,
) -> bytes:
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if not original:
        return _record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE_URI,
        "WARC-Refers-To": _record_id(
            date, original["page_id"], original["url"], digest
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _record(headers | revisit_headers, http_header)


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _record(headers, b"software: dustline\r\nformat: WARC File Format 1.1\r\n")


def _record(headers: dict[str, object], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers and HTTP message body."""
    header_bytes, _, content = record.partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, content[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters so the URL is a valid header value."""
    return quote(url, safe=string.punctuation) if url else _PLACEHOLDER_URL


def _parse_page_id(headers: dict[str, str]) -> int | None:
    return int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None
