"""Read and write web archives through Spark's built-in sources, reusing its file systems and commit protocol."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Columns returned by every reader in addition to its format-specific fields.
_COMMON_FIELDS = (
    "file string, offset long, http_head binary, payload binary, problem string"
)
_BATCH_BYTES = 2**22
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
# A gzip member ends with its uncompressed size as a little-endian uint32, so below 16 MiB the last byte is zero.
_MAX_GZIP_MEMBER_BYTES = 2**24 - 1


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[dict]],
    fields_ddl: str,
) -> DataFrame:
    """Read records from each gzipped or uncompressed file under ``path`` using ``parse``.

    Each file is decompressed incrementally by a single task and must fit Spark's 2 GB binary file limit.
    A decompression error stops reading that file and emits a row with only ``file`` and ``problem`` set.
    """
    schema = StructType.fromDDL(f"{fields_ddl}, {_COMMON_FIELDS}")
    arrow_schema = to_arrow_schema(schema)

    def parse_file(content: pa.Buffer) -> Iterator[dict]:
        stream = pa.BufferReader(content)
        is_gzipped = content[:2].to_pybytes() == b"\x1f\x8b"
        try:
            yield from parse(
                gzip.GzipFile(fileobj=stream)
                if is_gzipped
                else io.BufferedReader(stream)
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"problem": "broken compression"}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in parse_file(content.as_buffer()):
                    rows.append(record | {"file": file_path})
                    buffered_bytes += len(record.get("payload", b"")) + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select("path", "content").mapInArrow(parse_batches, schema)


def read_block(stream: BinaryIO, declared_length: int) -> dict:
    """Read ``declared_length`` bytes and split them into ``http_head`` (empty unless an HTTP response) and ``payload``."""
    chunks, remaining = [], declared_length
    # A corrupt length can be huge, so read in chunks to allocate memory only for bytes that exist.
    while remaining and (chunk := stream.read(min(remaining, _BATCH_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    block, header_end = b"".join(chunks), 0
    if block.startswith(b"HTTP/"):
        header_end = (
            separator.end()
            if (separator := _HEADER_END_PATTERN.search(block))
            else len(block)
        )
    return {
        "http_head": block[:header_end],
        "payload": block[header_end:],
        "problem": "truncated" if remaining else None,
    }


def write_records(records: DataFrame, path: str) -> None:
    """Write the binary ``record`` column to a new directory, with one file per partition and a gzip member per record.

    Spark's text sink writes bytes unchanged and appends a separator to each row, which supplies the member's last byte.
    """

    @arrow_udf("binary")
    def compress_records(column: pa.Array) -> pa.Array:
        return pa.array(
            [_compress_gzip_members(record)[:-1] for record in column.to_pylist()],
            pa.binary(),
        )

    records.select(compress_records("record").cast("string")).write.text(
        path, compression="none", lineSep="\0"
    )


def _compress_gzip_members(record: bytes) -> bytes:
    starts = range(0, max(len(record), 1), _MAX_GZIP_MEMBER_BYTES)
    return b"".join(
        gzip.compress(record[start : start + _MAX_GZIP_MEMBER_BYTES], 1, mtime=0)
        for start in starts
    )
