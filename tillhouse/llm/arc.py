"""Read web archives in the legacy ARC format, versions 1 and 2."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.archive_files import read_block, read_records

FILEDESC_SCHEME = "filedesc://"
_FIELDS = """
    version int, url string, ip string, date string, content_type string, status string, checksum string,
    location string, declared_length long
"""
# Crawled URLs and content types can contain spaces, so the header match is anchored on the IP address and date.
_HEADER_PREFIX_PATTERN = (
    rb"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>\d{8,17}) (?P<content_type>.*?)"
)
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX_PATTERN + rb" (?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _HEADER_PREFIX_PATTERN
        + rb" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+ (?P<length>\d{1,18})\r?\n"
    ),
}
_PRINTABLE = bytes(range(0x20, 0x7F))


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ARC files under ``path`` into one row per record, including ``filedesc`` records.

    A ``filedesc`` record sets the version of subsequent headers. Content is read by its declared length, so it
    may contain arbitrary bytes; ``offset`` counts decompressed bytes. Header bytes outside printable ASCII are
    percent-encoded, and a dash in any field except the URL becomes null.

    Corrupt records are flagged in ``problem`` without failing the read. A record cut off by the end of the file
    is ``truncated``. Consecutive invalid lines where a header is expected produce one ``unreadable header`` row,
    and parsing resumes at the next valid header. An empty file or directory produces no rows.
    """
    return read_records(spark, path, _parse_records, _FIELDS)


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    version, resyncing = 1, False
    while line := stream.readline():
        if line.isspace():
            continue
        offset = stream.tell() - len(line)
        is_filedesc = line.startswith(FILEDESC_SCHEME.encode())
        if is_filedesc:
            header = _HEADER_PATTERNS[2].fullmatch(line) or _HEADER_PATTERNS[
                1
            ].fullmatch(line)
        else:
            header = _HEADER_PATTERNS[version].fullmatch(line)
        if header:
            present_fields = (
                name
                for name, value in header.groupdict().items()
                if value != b"-" or name == "url"
            )
            fields = {name: quote(header[name], _PRINTABLE) for name in present_fields}
            length = int(fields.pop("length"))
            block = read_block(stream, length)
            if is_filedesc:
                version = 2 if block["payload"].startswith(b"2 ") else 1
            yield fields | block | {
                "version": version,
                "offset": offset,
                "declared_length": length,
            }
        elif not resyncing:
            yield {"version": version, "offset": offset, "problem": "unreadable header"}
        resyncing = not header
