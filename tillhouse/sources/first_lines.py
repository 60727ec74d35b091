"""Find the first non-empty line of each text file, as ``(file_name, line_seq, line)`` with 1-based line numbers."""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from tillhouse.functions.parsing import strip_trailing_cr
from tillhouse.sources.file_order import with_scan_ids

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel ``line_seq`` for a file that PyArrow cannot read and needs Spark's reader. ``line`` holds the reason.
UNREADABLE_LINE_SEQ = 0
_HADOOP_CODECS = (".deflate", ".gzip", ".lz4", ".snappy", ".zstd")
_LINES_SCHEMA = pa.schema(
    {"file_name": pa.string(), "line_seq": pa.int64(), "line": pa.string()}
)


def read_first_lines(spark: SparkSession, path: str, line_sep: str | None) -> DataFrame:
    """Read each file on an executor up to its first non-empty line. ``line_sep=None`` uses universal newlines."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"file_name": uri} | _read_first_line(uri, line_sep)
                for uri in batch["file_path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, _LINES_SCHEMA)

    file_paths_df = (
        spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    )
    return file_paths_df.mapInArrow(
        read_partition, "file_name string, line_seq long, line string"
    )


def get_first_lines_from_scan(text_df: DataFrame) -> DataFrame:
    """Get the first non-empty lines from a scan with file metadata. Works for any source, but needs a full scan."""
    first_splits_df = with_scan_ids(text_df.filter(col("split_start") == 0), "id")
    line = strip_trailing_cr(col("value"))
    non_empty_line_id = when(line != "", col("id"))
    return first_splits_df.groupBy("file_name").agg(
        (F.min(non_empty_line_id) - F.min("id") + 1).alias("line_seq"),
        min_by(line, non_empty_line_id).alias("line"),
    )


def _read_first_line(uri: str, line_sep: str | None) -> dict:
    if uri.endswith(_HADOOP_CODECS):
        return {
            "line_seq": UNREADABLE_LINE_SEQ,
            "line": "compressed in a way of Hadoop's own",
        }
    try:
        file_system, path = FileSystem.from_uri(quote(uri, safe="%/:@"))
        with io.TextIOWrapper(
            file_system.open_input_stream(path), "utf-8-sig", "replace", line_sep
        ) as stream:
            lines = enumerate(
                (line.removesuffix("\n").removesuffix("\r") for line in stream), 1
            )
            return next(
                (
                    {"line_seq": line_number, "line": line}
                    for line_number, line in lines
                    if line
                ),
                {},
            )
    except (OSError, pa.ArrowException) as error:
        return {"line_seq": UNREADABLE_LINE_SEQ, "line": repr(error)}
