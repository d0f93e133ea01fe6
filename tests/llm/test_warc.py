"""Round-trip WARC archives through index lookups and a plain sequential reader. All URLs are synthetic."""

import base64
import gzip
import hashlib
import json
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from dustline.llm import queries
from dustline.llm.urls import surt_key
from dustline.llm.warc import (
    read_records_by_domain,
    read_records_by_url,
    write_archives,
)
from dustline.session import overridden
from tests.llm import support
from tests.llm.support import PAGE_SCHEMA
from tests.support import assert_rows_equal, create_df, get_generated_data_dir

NOON = datetime(2024, 5, 6, 12, tzinfo=UTC)
PAGE_ROWS = [
    *(
        (i, f"http://site{i % 9}.test/{i}", f"<p>page {i % 50}</p>")
        for i in range(100, 200)
    ),
    *((i, "http://busy.test/", f"<p>visit {i}</p>") for i in range(200, 260)),
    (1, "https://www.Example.test/é b?z=1&a=2#top", "<p>ünï 😀</p>"),
    (2, "http://blog.example.test:8080/", "x" * 3_000_000),
    (3, "http://examples.test/\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (4, None, None),
    (5, "", ""),
    (None, "no scheme", "<p>page 0</p>"),
    *[(6, "http://twice.test/", "<p>twice</p>")] * 2,
]


def compute_digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(rows, min_bytes=0):
    first_id_by_payload = {}
    for page_id, url, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        yield page_id, url, *type_and_ref, compute_digest(payload), payload


def write_archive(spark, archive_dir, **options):
    pages = support.with_clashing_columns(create_df(spark, PAGE_SCHEMA, PAGE_ROWS))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_archives(pages, str(archive_dir), NOON, lines_per_block=4, **options)
    return archive_dir


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    return write_archive(
        spark, tmp_path_factory.mktemp("crawl") / "a b%20[c]", max_file_bytes=5_000
    )


def test_corpus_records_match_reference(spark):
    records = expected_records(
        [tuple(row.values()) for row in support.read_generated_rows("pages")]
    )
    expected = [
        (page_id, len(payload), digest, record_type, first_id)
        for page_id, _, record_type, first_id, digest, payload in records
    ]
    assert_rows_equal(
        queries.archived_pages(spark, get_generated_data_dir("sf0.01")), expected
    )


def test_reads_each_record_exactly_once(strained, archived):
    assert_rows_equal(
        read_records_by_url(create_df(strained, PAGE_SCHEMA, PAGE_ROWS), str(archived)),
        expected_records(PAGE_ROWS),
    )


def test_archive_files_are_valid_warc(archived):
    records = []
    for file in archived.glob("archives/*"):
        with gzip.open(file) as stream:
            while version := stream.readline():
                headers = dict(
                    line.decode("ascii").strip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                records.append(
                    (
                        headers,
                        stream.read(int(headers["Content-Length"])).partition(
                            b"\r\n\r\n"
                        )[2],
                    )
                )
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    bodies = {
        headers["WARC-Record-ID"]: body
        for headers, body in records
        if headers["WARC-Type"] == "response"
    }
    pages = [
        (headers, body)
        for headers, body in records
        if headers["WARC-Type"] != "warcinfo"
    ]
    assert (
        len(pages) == len(PAGE_ROWS)
        and len(records) - len(pages) == len(list(archived.glob("archives/*"))) > 10
    )
    for headers, body in pages:
        payload = bodies[headers.get("WARC-Refers-To", headers["WARC-Record-ID"])]
        assert body == (payload if headers["WARC-Type"] == "response" else b"")
        assert headers["WARC-Payload-Digest"] == f"sha1:{compute_digest(payload)}"
        assert headers["WARC-Date"] == "2024-05-06T12:00:00Z"


def test_lookup_by_equivalent_url_and_by_domain(spark, archived):
    lookup_urls = [
        "https://BUSY.test",
        "http://example.test/é b?a=2&z=1",
        "http://absent.test/",
        "http://zzz.zzz/",
    ]
    records_df = read_records_by_url(
        create_df(spark, "url string", zip(lookup_urls)), str(archived)
    )
    assert_rows_equal(records_df.select("page_id"), zip([1, *range(200, 260)]))
    domains = create_df(
        spark, "domain string", zip(["example.test", "blog.example.test", "", None])
    )
    assert_rows_equal(
        read_records_by_domain(domains, str(archived)).select("page_id"), [(1,), (2,)]
    )


def test_lookup_reads_only_matching_index_block(spark, tmp_path):
    archive_dir = write_archive(spark, tmp_path / "crawl", min_revisit_bytes=14)
    assert_rows_equal(
        read_records_by_url(create_df(spark, PAGE_SCHEMA, PAGE_ROWS), str(archive_dir)),
        expected_records(PAGE_ROWS, min_bytes=14),
    )
    # Deliberately corrupt every index block whose key range excludes the lookup key.
    for block_index_path in archive_dir.glob("index/*.blocks.json"):
        with block_index_path.with_suffix("").with_suffix(".cdxj.gz").open(
            "r+b"
        ) as file:
            for first_key, last_key, offset, length in json.loads(
                block_index_path.read_text()
            ):
                if not first_key <= "test,site3)/111" <= last_key:
                    file.seek(offset)
                    file.write(bytes(length))
    assert (
        read_records_by_url(
            create_df(spark, "url string", [("http://site3.test/111",)]),
            str(archive_dir),
        )
        .first()
        .page_id
        == 111
    )
    with pytest.raises(PythonException):
        read_records_by_url(
            create_df(spark, "url string", [("http://busy.test/",)]), str(archive_dir)
        ).collect()


def test_surt_key_reverses_host(spark):
    expected = {
        "http://blog.example.test/A?b=2&a=1#c": "test,example,blog)/a?a=1&b=2",
        "https://user@www2.example.test:443": "test,example)/",
        "http://example.test:8080/a b": "test,example:8080)/a%20b",
        None: ")/",
    }
    keyed_df = create_df(spark, "url string", zip(expected)).withColumn(
        "key", surt_key(col("url"))
    )
    assert_rows_equal(keyed_df, expected.items())


def test_rejects_existing_output_directory(spark, archived):
    with pytest.raises(FileExistsError):
        write_archive(spark, archived)
