"""Tests for WARC round trips and reading other crawlers' archives. All records are synthetic."""

import gzip
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from kerbside.llm import queries, warc
from kerbside.statements import load_statement
from tests.comparing import assert_same_rows
from tests.llm.corpus import count_occurrences, make_df, run_sql_on_pages, write_corpus

FAKE_WARC_HEADER = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"

PAGES = [
    (5, "http://a.example/x?y#z", FAKE_WARC_HEADER),
    (2, "http://b.example/ü \r\nWARC-Type: none", FAKE_WARC_HEADER),
    (9, None, None),
    (7, "no scheme", ""),
    (-1, "http://c.example", "<p>long</p>" * 300_000),
]


def _record(record_type, record_id, block, *headers):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n <{record_id}>",
        *headers,
    ]
    return "\r\n".join(
        [*lines, f"Content-Length: {len(block)}", "", block, "", ""]
    ).encode()


def test_query_matches_reference_sql(spark, corpus):
    expected = run_sql_on_pages(load_statement("archived_pages"), corpus)
    assert_same_rows(queries.archived_pages(spark, corpus), expected)


def test_handles_null_and_duplicate_ids(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, pages=[*PAGES, *PAGES[:2], (None, None, ""), (7, "z", "")]
    )
    actual = count_occurrences(
        queries.archived_pages(spark, corpus_dir), "page_id", "record_type", "refers_to"
    )
    assert actual == Counter(
        [(2, "response", None), (5, "revisit", 2)] * 2
        + [(7, "response", None), (-1, "response", None)]
        + [(7, "revisit", 7), (9, "revisit", 7), (None, "revisit", 7)]
    )


def test_payloads_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        make_df(spark, "pages", PAGES),
        str(archive_dir),
        datetime(2026, 1, 2, tzinfo=UTC),
    )

    records = []
    for file in archive_dir.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            records.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
            assert decompressor.eof
    assert len(records) == 3 * len(PAGES)
    assert all(
        r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records
    )

    captures = warc.assemble_captures(
        warc.read_records(spark, str(archive_dir))
    ).collect()
    payloads = [
        bytes((row.original or row.capture).payload).decode() for row in captures
    ]
    assert Counter(payloads) == Counter(html or "" for *_, html in PAGES)
    assert {(len(row.requests), len(row.metadata)) for row in captures} == {(1, 1)}
    assert "GET /x?y HTTP/1.1\r\nHost: a.example" in [
        r.requests[0].http_headers for r in captures
    ]


def test_captures_resolve_references_across_files_in_both_directions(spark, tmp_path):
    content_type = "Content-Type: application/http; msgtype=response"
    captures = [
        _record("warcinfo", "info", "software: none"),
        _record(
            "response",
            "r1",
            "HTTP/1.1 200 OK\n\nbody",
            content_type,
            "WARC-Concurrent-To: <q1>",
        ),
        _record(
            "revisit",
            "r2",
            "HTTP/1.1 200 OK\r\n\r\n",
            content_type,
            "WARC-Refers-To: <r1>",
        ),
        _record("revisit", "r3", "", "WARC-Refers-To: <missing>"),
    ]
    related_records = [
        _record("request", "q1", "one"),
        _record("request", "q2", "two", "WARC-Concurrent-To: <r2>"),
        _record(
            "metadata",
            "m1",
            "a",
            "WARC-Concurrent-To: <r1>",
            "WARC-Concurrent-To: <r2>",
        ),
        _record("metadata", "m2", "b", "WARC-Concurrent-To: <r1>"),
        _record("metadata", "orphan", "c", "WARC-Concurrent-To: <missing>"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(captures))
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(related_records * 2))
    )

    actual_df = warc.assemble_captures(warc.read_records(spark, str(tmp_path))).select(
        "capture.record_id",
        "requests.record_id",
        "metadata.record_id",
        "original.payload",
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        ("<r1>", ["<q1>"], ["<m1>", "<m2>"], None),
        ("<r2>", ["<q2>"], ["<m1>"], b"body"),
        ("<r3>", [], [], None),
    ]


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    # The record is deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(_record("resource", "r", "some content")[:-9])
    with pytest.raises(PythonException, match="cut.warc"):
        warc.read_records(spark, str(tmp_path)).collect()
