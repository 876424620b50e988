"""Write, validate and load delivered CSV files according to the feed declaration.

Spark's CSV reader silently repairs malformed quoting and cannot reject individual files. The
validating path therefore splits files into records and cells with Spark's regular expressions:

* commas separate fields, and LF or CRLF ends a record, except inside double quotes;
* a doubled quote inside a quoted field is an escaped quote;
* backslashes, and quotes inside an unquoted field, are literal characters;
* a leading byte order mark and empty lines are ignored.

Uploads are DataFrames of ``delivery_id``, ``file_name`` and ``csv_text``.
"""

import uuid
from collections.abc import Callable
from functools import cache, reduce
from itertools import groupby
from operator import itemgetter, or_

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    format_string,
    from_csv,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, TimestampNTZType

from rosterline.functions import matches_whole, parse_timestamp
from rosterline.operators.joins import semi_join
from rosterline.operators.reshape import with_column_evaluated_once
from rosterline.operators.sifting import filter_with_late_materialization
from rosterline.session import get_task_count
from rosterline.sources.declaration import FeedColumn, FeedDeclaration
from rosterline.sources.folders import Folder

# In order of precedence: a file gets the first verdict that applies to any of its records.
VERDICTS = [
    "EMPTY",
    "NOT_UTF8",
    "BAD_HEADER",
    "MALFORMED",
    "TOO_LONG",
    "BAD_VALUE",
    "ACCEPTED",
]
# Cell values treated as null, ignoring case and surrounding spaces.
NULL_CELLS = ("", "null")
# Records from files above this size are repartitioned immediately after splitting.
LARGE_FILE_BYTES = 8 * 2**20
# Sharding limits the number of entries per folder.
_SHARDS_PER_TASK = 8

_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
RECORD = f"{_FIELD}(?:,{_FIELD})*+"
# Matches the next well-formed record, or the rest of the file if the quoting is malformed.
_NEXT_RECORD = rf"(?s)\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({RECORD}(?=\r?\n|\z)|.+)"


def parse_trusted(records: DataFrame, feed: FeedDeclaration) -> DataFrame:
    """Parse records with Spark's CSV parser and the declared schema, skipping value validation.

    A header mismatch or an unparseable record fails the job instead of rejecting its file.
    """
    is_header = col("record_index") == 0
    matches_header = _parse_cells(col("record")).eqNullSafe(lit(feed.names))
    is_data = (
        when(~is_valid_utf8("record"), raise_error("a file is not UTF-8"))
        .when(
            is_header & ~matches_header,
            raise_error("a file's header is not the declared one"),
        )
        .otherwise(~is_header)
    )
    parsed = from_csv(
        "record", feed.schema.toDDL(), {"escape": '"', "mode": "FAILFAST"}
    )
    df = with_column_evaluated_once(records.filter(is_data), "parsed", parsed).select(
        "parsed.*"
    )
    string_columns = [
        column.name for column in feed.columns if column.data_type == StringType()
    ]
    return df.withColumns({name: _normalize_null(col(name)) for name in string_columns})


def write_uploads(files: DataFrame, folder: str) -> None:
    """Write each upload as a single file under ``shard=<n>/delivery_id=<id>/`` in a new folder.

    Every file is terminated with CRLF, the only line ending that never changes how a file parses,
    even one truncated right after a carriage return. Tasks write the files with Arrow because
    Spark's writer spends far longer opening and committing a small file than writing its data.
    """
    target = Folder(files.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    target.create()
    num_tasks = get_task_count(files.sparkSession)
    shard = pmod(xxhash64("delivery_id"), lit(num_tasks * _SHARDS_PER_TASK))
    partition_path = format_string(
        "shard=%s/delivery_id=%s", shard, "delivery_id"
    ).alias("place")
    uploads = files.select(partition_path, col("csv_text").cast("binary")).repartition(
        num_tasks, "place"
    )
    write_partition = _make_file_writer(*pafs.FileSystem.from_uri(target.arrow_uri()))
    uploads.sortWithinPartitions("place").mapInArrow(
        write_partition, "place string"
    ).collect()


def split_records(files: DataFrame) -> DataFrame:
    """Split uploads into one row per ``record``.

    If quoting is malformed, the rest of the file becomes a single record. ``record_index`` is 0
    for the header; a file with no records yields one row with a null index.
    """
    size = octet_length("csv_text")
    records = regexp_extract_all("csv_text", lit(_NEXT_RECORD), 1)
    columns = [
        "delivery_id",
        "file_name",
        posexplode_outer(records).alias("record_index", "record"),
    ]
    small_df = files.filter(size.isNull() | (size <= LARGE_FILE_BYTES)).select(columns)
    large_df = files.filter(size > LARGE_FILE_BYTES).select(columns)
    num_tasks = get_task_count(files.sparkSession)
    return small_df.unionByName(
        large_df.repartition(num_tasks, "delivery_id", "record_index")
    )


def classify_records(records: DataFrame, feed: FeedDeclaration) -> DataFrame:
    """Replace each ``record`` with its parsed ``cells`` and ``grade`` (a ``VERDICTS`` index)."""
    parsed = with_column_evaluated_once(
        records, "cells", transform(_parse_cells(col("record")), _normalize_null)
    )
    return with_column_evaluated_once(parsed, "grade", _record_severity(feed)).drop(
        "record"
    )


def file_verdicts(records: DataFrame) -> DataFrame:
    """Return each file's ``verdict`` and, for accepted files, its ``record_count``."""
    file_stats = records.groupBy("delivery_id", "file_name").agg(
        lit(VERDICTS)[F.min("grade")].alias("verdict"), count("*").alias("records")
    )
    record_count = when(col("verdict") == "ACCEPTED", col("records") - 1)
    return file_stats.select(
        "delivery_id", "file_name", "verdict", record_count.alias("record_count")
    )


def accepted_records(records: DataFrame, feed: FeedDeclaration) -> DataFrame:
    """Return the data records of accepted files, with ``delivery_id``.

    A single invalid record rejects the entire file.
    """
    accepted_files = file_verdicts(records).filter(col("verdict") == "ACCEPTED")
    typed_columns = [
        _cast_cell(get("cells", index), column).alias(column.name)
        for index, column in enumerate(feed.columns)
    ]
    join_keys = ["delivery_id", "file_name"]
    data_records = records.filter("record_index > 0").select(*join_keys, *typed_columns)
    return filter_with_late_materialization(
        data_records, lambda df: semi_join(df, accepted_files, join_keys)
    ).drop("file_name")


def detect_header_drift(files: DataFrame, feed: FeedDeclaration) -> DataFrame:
    """Return one row per missing, unexpected, repeated or moved column in each file's header.

    Positions are 1-based. Files without a parseable first record are skipped.
    """
    expected = lit(feed.names)
    first_record = nullif(regexp_extract("csv_text", _NEXT_RECORD, 1), lit(""))
    headers = with_column_evaluated_once(files, "record", first_record)
    headers = with_column_evaluated_once(headers, "found", _parse_cells(col("record")))
    # Append the declared names to the actual ones so that missing columns also get a row.
    header_columns = headers.filter(col("found") != expected).select(
        "delivery_id",
        F.size("found").alias("width"),
        posexplode(concat("found", expected)).alias("index", "column_name"),
    )
    found_position = when(col("index") < col("width"), col("index") + 1)
    expected_position = nullif(array_position(expected, col("column_name")), lit(0))
    drift = (
        when(col("times") == 0, "missing")
        .when(isnull("expected_position"), "unexpected")
        .when(col("times") > 1, "repeated")
        .when(col("found_position") != col("expected_position"), "moved")
    )
    return (
        header_columns.groupBy("delivery_id", "column_name")
        .agg(
            F.min(found_position).alias("found_position"),
            count(found_position).alias("times"),
        )
        .withColumn("expected_position", expected_position.cast("int"))
        .withColumn("drift", drift)
        .filter(isnotnull("drift"))
        .select(
            "delivery_id", "column_name", "drift", "expected_position", "found_position"
        )
    )


def _make_file_writer(file_system: pafs.FileSystem, root: str) -> Callable:
    # Nested so that Spark pickles it by value and executors don't need this package installed.
    def write_partition(batches):
        uploads = (upload for batch in batches for upload in batch.to_pylist())
        for partition_path, parts in groupby(uploads, itemgetter("place")):
            folder = f"{root}/{partition_path}"
            file_system.create_dir(folder)
            # Write to a temporary file and rename it when complete, so task retries are idempotent.
            temp_path = f"{folder}/{uuid.uuid4().hex}._COPYING_"
            with file_system.open_output_stream(temp_path, compression=None) as file:
                for part in parts:
                    file.write((part["csv_text"] or b"") + b"\r\n")
            file_system.move(temp_path, f"{folder}/upload.csv")
        yield from ()

    return write_partition


def _parse_cells(record: Column) -> Column:
    """Split a record into unquoted cells, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        content = field.substr(lit(2), length(field) - 2)
        unescaped = replace(content, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    is_plain = ~record.contains('"') & ~record.contains("\n")
    return when(is_plain, split(record, ",")).when(
        matches_whole(record, RECORD), transform(fields, unquote)
    )


def _normalize_null(cell: Column) -> Column:
    return when(~lower(trim(cell)).isin(*NULL_CELLS), cell)


def _cast_cell(cell: Column, column: FeedColumn) -> Column:
    if column.data_type == TimestampNTZType():
        return parse_timestamp(cell)
    return cell.try_cast(column.data_type)


@cache
def _record_severity(feed: FeedDeclaration) -> Column:
    """Return a record's most severe verdict, as an index into ``VERDICTS``."""
    cells = col("cells")
    too_long_checks, bad_value_checks = [], []
    for index, column in enumerate(feed.columns):
        cell = get(cells, index)
        if column.max_length:
            too_long_checks.append(column.is_too_long(cell))
        if column.holds_integer:
            bad_value_checks.append(column.is_not_integer(cell))
        if column.data_type != StringType():
            bad_value_checks.append(
                cell.isNotNull() & _cast_cell(cell, column).isNull()
            )

    verdict_index = VERDICTS.index
    is_header = col("record_index") == 0
    return (
        when(isnull("record_index"), verdict_index("EMPTY"))
        .when(~is_valid_utf8("record"), verdict_index("NOT_UTF8"))
        .when(is_header & (cells == lit(feed.names)), verdict_index("ACCEPTED"))
        .when(is_header, verdict_index("BAD_HEADER"))
        .when(
            cells.isNull() | (F.size(cells) != len(feed.columns)),
            verdict_index("MALFORMED"),
        )
        .when(reduce(or_, too_long_checks, lit(False)), verdict_index("TOO_LONG"))
        .when(reduce(or_, bad_value_checks, lit(False)), verdict_index("BAD_VALUE"))
        .otherwise(verdict_index("ACCEPTED"))
    )
