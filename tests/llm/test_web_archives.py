"""Test ARC to WARC conversion. All captures and file corruption are synthetic."""

import base64
import gzip
import hashlib
import uuid
import zlib

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.comparing import collect_rows
from tillhouse.llm.arc import read_arc
from tillhouse.llm.archive_files import write_records
from tillhouse.llm.warc import REVISIT_PROFILE, UNKNOWN_DATE, convert_arc, read_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"
# Invalid UTF-8 that also mimics ARC and WARC record headers.
ADVERSARIAL_PAYLOAD = b"\xff\x00\nhttp://fake.example/ 1.2.3.4 20010101000000 text/html 3\nWARC/1.1\r\n\r\n"


def make_arc_record(version, url, content, date="20010203040506", kind="text/html"):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_file_records(version, *captures):
    description = f"{version} 0 Somebody\nURL and so on\n".encode()
    file_header = make_arc_record(
        version, "filedesc://old.arc", description, kind="text/plain"
    )
    return [file_header, *(make_arc_record(version, *capture) for capture in captures)]


def digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@pytest.fixture
def convert(spark, tmp_path):
    def run_conversion(files, **options):
        (tmp_path / "arc").mkdir()
        for name, content in files.items():
            (tmp_path / "arc" / name).write_bytes(content)
        arc_df = read_arc(spark, str(tmp_path / "arc")).withColumns(
            dict.fromkeys(("type", "original"), lit(0))
        )
        problems_df = convert_arc(arc_df, str(tmp_path / "warc"), **options)
        warc_rows = read_warc(spark, str(tmp_path / "warc")).collect()
        assert all(row.problem is None for row in warc_rows)
        assert all(
            row.headers["warc-block-digest"] == digest(row.http_head + row.payload)
            for row in warc_rows
        )
        records_by_url = {row.headers.get("warc-target-uri"): row for row in warc_rows}
        return records_by_url, sorted(
            problem for _, _, problem in collect_rows(problems_df)
        )

    return run_conversion


def test_arc_v1_and_v2_convert_to_equivalent_warc_records(convert, tmp_path):
    v1_records = make_arc_file_records(
        1,
        ("http://a.example/a b", HTTP_HEADER + ADVERSARIAL_PAYLOAD),
        ("dns:a.example", b"192.0.2.1", "200102030405", "text/dns"),
    )
    v2_records = make_arc_file_records(
        2,
        ("http://b.example/ü", HTTP_HEADER + ADVERSARIAL_PAYLOAD, "20050101000000"),
        ("http://c.example/", HTTP_HEADER, "20051399"),
    )
    records, problems = convert(
        {
            "1.arc": b"".join(v1_records),
            "2.arc.gz": b"".join(map(gzip.compress, v2_records)),
        }
    )
    original = records["http://a.example/a%20b"]
    revisit = records["http://b.example/%C3%BC"]

    source_uri = f"file:{tmp_path}/arc/1.arc#{len(v1_records[0])}"
    assert not problems and (original.http_head, original.payload) == (
        HTTP_HEADER,
        ADVERSARIAL_PAYLOAD,
    )
    assert original.headers == {
        "warc-type": "response",
        "warc-record-id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source_uri)}>",
        "warc-date": "2001-02-03T04:05:06Z",
        "warc-target-uri": "http://a.example/a%20b",
        "warc-ip-address": "192.0.2.1",
        "warc-payload-digest": digest(ADVERSARIAL_PAYLOAD),
        "warc-block-digest": digest(HTTP_HEADER + ADVERSARIAL_PAYLOAD),
        "content-type": "application/http;msgtype=response",
        "content-length": str(len(HTTP_HEADER + ADVERSARIAL_PAYLOAD)),
    }
    assert (revisit.headers["warc-type"], revisit.headers["warc-profile"]) == (
        "revisit",
        REVISIT_PROFILE,
    )
    assert (revisit.payload, revisit.headers["warc-payload-digest"]) == (
        b"",
        digest(ADVERSARIAL_PAYLOAD),
    )
    assert revisit.headers["warc-refers-to"] == original.headers["warc-record-id"]
    dns_headers = records["dns:a.example"].headers
    assert (dns_headers["warc-type"], dns_headers["warc-date"]) == (
        "resource",
        "2001-02-03T04:05:00Z",
    )
    assert records["http://c.example/"].headers["warc-date"] == UNKNOWN_DATE
    assert records[None].headers["warc-type"] == "warcinfo"


def test_deduplication_respects_precedence_and_skips_small_payloads(convert):
    payloads = {
        "1": b"long enough",
        "2": b"long enough",
        "x": b"long enough",
        "4": b"",
        "5": b"",
    }
    files = {
        "a.arc": b"".join(
            make_arc_file_records(
                1, *((url, HTTP_HEADER + payload) for url, payload in payloads.items())
            )
        )
    }
    records, _ = convert(
        files, precedence=-col("url").try_cast("int"), min_revisit_bytes=5
    )
    assert [
        url for url in payloads if records[url].headers["warc-type"] == "revisit"
    ] == ["1", "x"]


def test_corruption_is_reported_without_failing_conversion(convert):
    file_header, valid_record, record_to_truncate = make_arc_file_records(
        2,
        ("http://good.example/", HTTP_HEADER + b"fine"),
        ("http://cut.example/", HTTP_HEADER + b"0123456789"),
    )
    files = {
        "damaged.arc": file_header
        + b"no header\nnor this\n"
        + valid_record
        + record_to_truncate[:-6],
        "broken.arc.gz": gzip.compress(b"".join(make_arc_file_records(1)))[:-20],
        "empty.arc": b"",
    }
    records, problems = convert(files)
    assert problems == ["broken compression", "truncated", "unreadable header"]
    assert (
        records["http://good.example/"].payload,
        records["http://cut.example/"].payload,
    ) == (b"fine", b"01234")
    assert records["http://cut.example/"].headers["warc-truncated"] == "unspecified"


def test_empty_input_produces_no_records(convert):
    assert convert({}) == ({}, [])


def test_output_contains_only_complete_gzip_members_for_any_record_size(
    spark, tmp_path
):
    records_df = spark.range(0, 2, numPartitions=1).select(
        expr("binary(repeat('ab', 1 + int(id) * 9000000)) AS record")
    )
    write_records(records_df, str(tmp_path / "out"))
    remaining = next((tmp_path / "out").glob("part-*")).read_bytes()
    members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert members[0] == b"ab" and b"".join(members[1:]) == b"ab" * 9_000_001
