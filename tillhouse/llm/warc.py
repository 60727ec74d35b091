"""Convert legacy ARC records to WARC 1.1 with payload deduplication, and read WARC files."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    isnull,
    lit,
    lpad,
    nullif,
    overlay,
    regexp_extract_all,
    regexp_replace,
    replace,
    rpad,
    sha1,
    struct,
    substring,
    transform,
    translate,
    try_to_timestamp,
    when,
)

from tillhouse.llm.arc import FILEDESC_SCHEME
from tillhouse.llm.archive_files import read_block, read_records, write_records
from tillhouse.llm.staging import scratch, settle
from tillhouse.operators.lookup import lookup

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
# The base32 alphabets used by Spark and by RFC 4648.
_SPARK_DIGITS = (string.digits + string.ascii_uppercase)[:32]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def convert_arc(
    records: DataFrame,
    path: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write ``read_arc`` rows as WARC files to the new directory ``path``; return the locations of corrupt records.

    A ``filedesc`` record becomes ``warcinfo``, an HTTP response ``response`` and anything else ``resource``.
    Intact responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: one is kept and
    the rest become ``revisit`` records that refer to it. The original is chosen by lowest ``precedence`` (nulls
    last), then date, file and offset. Record ids are name-based UUIDs of file and offset, so they are stable across
    reruns, and duplicate input rows are written as identical records. Invalid dates become ``UNKNOWN_DATE``.
    Truncated records are flagged, and rows without a header are skipped.

    Only digests are shuffled to find duplicate payloads, and very frequent payloads are salted to avoid skew.
    """
    warc_records = _add_warc_fields(
        records, lit(0) if precedence is None else precedence, min_revisit_bytes
    )
    with scratch(records.sparkSession) as persist:
        is_unranked = isnull("precedence").alias("unranked")
        capture = struct(
            is_unranked, "precedence", "date", "file", "offset", "record_id", "url"
        )
        index = settle(
            warc_records.select("shared_digest", "problem", capture.alias("capture"))
        )
        by_digest = index.filter("shared_digest IS NOT NULL").groupBy("shared_digest")
        duplicates = by_digest.agg(
            F.min("capture").alias("original"), count("*").alias("copies")
        ).filter("copies > 1")
        originals = {"shared_digest": settle(duplicates.drop("copies"))}
        joined = lookup(
            warc_records.filter("url IS NOT NULL"), originals, "left", counted=index
        )
        write_records(joined.select(_serialize_record().alias("record")), path)
        return persist(
            index.filter("problem IS NOT NULL").select(
                "capture.file", "capture.offset", "problem"
            )
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under ``path``, one row per record, with ``headers`` keyed by lowercase name.

    Corrupt records are reported in the ``problem`` column, as in ``read_arc``.
    """
    return read_records(spark, path, _parse_records, "headers map<string, string>")


def sha1_base32(content: Column) -> Column:
    """Return the SHA-1 of a binary column in uppercase base32, the format used by web archives."""
    hex_chunks = regexp_extract_all(sha1(content), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)


def _add_warc_fields(
    records: DataFrame, precedence: Column, min_revisit_bytes: int
) -> DataFrame:
    """Derive the WARC id, date, type, content and digest of each record."""
    is_filedesc = col("url").startswith(FILEDESC_SCHEME)
    is_http = F.length("http_head") > 0
    timestamp = try_to_timestamp(
        concat(rpad("date", 14, "0"), lit("Z")), lit("yyyyMMddHHmmssX")
    )
    iso_date = regexp_replace(
        rpad("date", 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    description = format_string(
        "format: WARC File Format 1.1\r\ndescription: converted from %s, ARC version %d\r\n",
        "url",
        "version",
    )
    content_type = (
        when(is_filedesc, "application/warc-fields")
        .when(is_http, "application/http;msgtype=response")
        .when(col("content_type").contains("/"), col("content_type"))
        .otherwise("application/octet-stream")
    )
    warc_records = records.select(
        *("file", "offset", "problem", "http_head"),
        precedence.alias("precedence"),
        _build_record_id(concat_ws("#", "file", "offset")).alias("record_id"),
        when(is_filedesc, "warcinfo")
        .when(is_http, "response")
        .otherwise("resource")
        .alias("type"),
        when(timestamp.isNotNull(), iso_date).otherwise(UNKNOWN_DATE).alias("date"),
        replace("url", lit(" "), lit("%20")).alias("url"),
        nullif("ip", lit("0.0.0.0")).alias("ip"),
        content_type.alias("content_type"),
        when(is_filedesc, description.cast("binary"))
        .otherwise(col("payload"))
        .alias("payload"),
    ).withColumn("digest", sha1_base32(col("payload")))
    can_deduplicate = (
        (col("type") == "response")
        & isnull("problem")
        & (F.length("payload") >= min_revisit_bytes)
    )
    return warc_records.withColumn(
        "shared_digest", when(can_deduplicate, col("digest"))
    )


def _build_record_id(name: Column) -> Column:
    """Build a record id from the version 5 UUID of ``name`` in the URL namespace."""
    hex_digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = translate(substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_pattern = "(.{8})(.{4}).(.{3})(.{4})(.{12}).+"
    return regexp_replace(
        overlay(hex_digest, variant, 17), uuid_pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _serialize_record() -> Column:
    """Serialize a record to bytes from its WARC fields and the ``original`` capture of its payload."""
    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    is_capture = col("type") != "warcinfo"
    block = when(is_revisit, col("http_head")).otherwise(concat("http_head", "payload"))
    header = _format_header(
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise(col("type")),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": col("date"),
            "WARC-Target-URI": when(is_capture, col("url")),
            "WARC-IP-Address": when(is_capture, col("ip")),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, col("original.record_id")),
            "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
            "WARC-Refers-To-Date": when(is_revisit, col("original.date")),
            "WARC-Truncated": when(col("problem").isNotNull(), "unspecified").when(
                is_revisit, "length"
            ),
            "WARC-Payload-Digest": when(is_capture, concat(lit("sha1:"), "digest")),
            "WARC-Block-Digest": concat(lit("sha1:"), sha1_base32(block)),
            "Content-Type": col("content_type"),
            "Content-Length": F.length(block).cast("string"),
        }
    )
    return concat(header.cast("binary"), block, lit(b"\r\n\r\n"))


def _format_header(fields: Mapping[str, Column]) -> Column:
    """Format a WARC record header, omitting null fields."""
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    is_resyncing = False
    while line := stream.readline():
        if line.isspace():
            continue
        offset = stream.tell() - len(line)
        headers = _read_header_fields(stream) if line.startswith(b"WARC/") else {}
        length = headers.get("content-length", "")
        has_valid_length = length.isdecimal() and len(length) <= 18
        if has_valid_length:
            yield {"headers": headers, "offset": offset} | read_block(
                stream, int(length)
            )
        elif not is_resyncing:
            yield {"offset": offset, "problem": "unreadable header"}
        is_resyncing = not has_valid_length


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the blank line, joining the values of repeated fields with commas."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields
