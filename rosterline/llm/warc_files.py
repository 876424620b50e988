"""Read and write gzipped WARC files as DataFrames with one complete binary ``record`` per row.

Reads and writes are streamed, so a task holds at most one batch of records in memory.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, substring

from rosterline.llm.warc import BLANK_LINE

_CRLF = b"\r\n"
_HEADER_PATTERN = re.compile(
    rb"WARC/.*?\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE | re.DOTALL
)


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write one gzipped WARC file per partition to a new directory."""
    unterminated = substring("record", 1, length("record") - len(BLANK_LINE))
    lines = records.filter("record IS NOT NULL").select(unterminated.cast("string"))
    lines.write.text(path, compression="gzip", lineSep=BLANK_LINE.decode())


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from gzipped WARC files, one task per file. A corrupt file fails the read."""
    lines = spark.read.text(path, lineSep=_CRLF.decode())
    if non_gzip := [file for file in lines.inputFiles() if not file.endswith(".gz")]:
        raise ValueError(
            f"{non_gzip[0]} is not gzipped, and Spark would split it inside a record"
        )
    return lines.select(col("value").cast("binary")).mapInArrow(
        _assemble_records, "record binary"
    )


def _assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reassemble lines into records using each record's Content-Length header."""
    record, expected_size = bytearray(), None
    for batch in batches:
        complete_records = []
        for line in batch["value"].to_pylist():
            record += line + _CRLF
            if expected_size is None:
                expected_size = None if line else _record_size(record)
            elif len(record) > expected_size:
                raise ValueError("a WARC record is longer than its header states")
            elif len(record) == expected_size:
                complete_records.append(bytes(record))
                record, expected_size = bytearray(), None
        yield pa.record_batch({"record": pa.array(complete_records, pa.binary())})
    if record:
        raise ValueError("a WARC file ends inside a record")


def _record_size(header: bytearray) -> int:
    if not (length_match := _HEADER_PATTERN.match(header)):
        raise ValueError(f"expected a WARC header, found {bytes(header[:40])!r}")
    return len(header) + int(length_match[1]) + len(BLANK_LINE)
