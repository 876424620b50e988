"""Read every file in a landing folder in chunks and split it into CSV records.

Spark's file sources skip empty files and names that start with an underscore or a dot, and cannot
load a large file as a single value. Every delivery must get a verdict, so tasks read the files
directly with Arrow, from a mounted folder, HDFS, S3, GCS or Azure storage.
"""

import re
from collections.abc import Callable
from itertools import chain

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_extract, xxhash64

from rosterline.session import materialize, get_task_count
from rosterline.sources import csv_files
from rosterline.sources.declaration import FeedDeclaration
from rosterline.sources.folders import Folder
from rosterline.sources.tables import create_literal_df

# Bytes per read, and the buffer size at which a task flushes a batch to Spark.
CHUNK_BYTES = 4 * 2**20
# If no record terminator is found within this many bytes, the quoting is treated as malformed.
LONGEST_RECORD_BYTES = 32 * 2**20

# Hadoop success markers, checksum files and in-progress writes.
_NOT_A_DELIVERY = re.compile(
    r"/(_SUCCESS|\.[^/]*\.crc|[^/]*\._COPYING_|_temporary/.*)\Z"
)
_LISTING = "file_name string, size long"
_RECORDS = "delivery_id long, file_name string, record_index long, record binary"


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files in a folder into the ``csv_files.split_records`` format.

    Files outside ``delivery_id=<id>`` subfolders are identified by a hash of their path. Records
    from large files are repartitioned before any further processing.
    """
    file_system, root = pafs.FileSystem.from_uri(Folder(spark, folder).arrow_uri())
    files = _list_files(spark, file_system, root)

    id_from_path = regexp_extract(
        "file_name", r"/delivery_id=(-?\d+)/[^/]*\z", 1
    ).try_cast("long")
    files = files.withColumn(
        "delivery_id", coalesce(id_from_path, xxhash64("file_name"))
    )
    num_tasks = get_task_count(spark)
    is_large = col("size") > csv_files.LARGE_FILE_BYTES
    small_df, large_df = (
        files.filter(size_filter)
        .repartition(num_tasks)
        .mapInArrow(_make_record_splitter(file_system), _RECORDS)
        for size_filter in (~is_large, is_large)
    )
    records = small_df.union(
        large_df.repartition(num_tasks, "file_name", "record_index")
    )
    return records.withColumn("record", col("record").cast("string"))


def read_trusted_csv(
    spark: SparkSession, folder: str, feed: FeedDeclaration
) -> DataFrame:
    """Read trusted files in one pass, without per-file verdicts. Any error fails the job."""
    return csv_files.parse_trusted(read_records(spark, folder), feed)


def _list_files(
    spark: SparkSession, file_system: pafs.FileSystem, root: str
) -> DataFrame:
    """Materialize each delivery's ``file_name`` and ``size``, listing subfolders in parallel."""
    root_info = file_system.get_file_info(root)
    if root_info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(root)
    root_entry = {
        "file_name": root_info.path,
        "size": root_info.size if root_info.is_file else None,
    }
    entries = create_literal_df(spark, [root_entry], _LISTING)
    entries = entries.mapInArrow(
        _make_folder_lister(file_system, root, recursive=False), _LISTING
    )
    entries = entries.repartition(spark.sparkContext.defaultParallelism)
    files = entries.mapInArrow(
        _make_folder_lister(file_system, root, recursive=True), _LISTING
    )
    return materialize(files.filter("size IS NOT NULL"))


def _make_folder_lister(
    file_system: pafs.FileSystem, root: str, recursive: bool
) -> Callable:
    """Return a function that replaces each folder entry (null size) with the folder's contents."""
    schema = pa.schema({"file_name": pa.string(), "size": pa.int64()})

    def list_entries(folder: str):
        for info in file_system.get_file_info(
            pafs.FileSelector(folder, recursive=recursive)
        ):
            is_folder = info.type == pafs.FileType.Directory
            is_ignored = _NOT_A_DELIVERY.search(info.path + "/" * is_folder, len(root))
            if (info.is_file or is_folder) and not is_ignored:
                yield {"file_name": info.path, "size": None if is_folder else info.size}

    def expand_folders(batches):
        for batch in batches:
            yield batch.filter(batch["size"].is_valid())
            for folder in (
                batch["file_name"].filter(batch["size"].is_null()).to_pylist()
            ):
                yield pa.RecordBatch.from_pylist(list(list_entries(folder)), schema)

    return expand_folders


def _make_record_splitter(file_system: pafs.FileSystem) -> Callable:
    record_pattern = re.compile(rf"(?:\r?\n)*+({csv_files.RECORD})\r?\n".encode())
    empty_lines_pattern = re.compile(rb"(?:\r?\n)*+")
    chunk_bytes = CHUNK_BYTES
    max_record_bytes = LONGEST_RECORD_BYTES
    file_fields = {"delivery_id": pa.int64(), "file_name": pa.string()}
    schema = pa.schema(
        file_fields | {"record_index": pa.int64(), "record": pa.binary()}
    )

    # Nested so that Spark pickles them by value and executors don't need this package installed.
    def read_chunks(path: str):
        with file_system.open_input_stream(path, compression=None) as file:
            yield file.read(3).removeprefix("\ufeff".encode())
            yield from iter(lambda: file.read(chunk_bytes), b"")
        yield b"\r\n"

    def iter_records_by_chunk(path: str):
        remainder = b""
        for chunk in read_chunks(path):
            records, buffer, offset = [], remainder + chunk, 0
            while match := record_pattern.match(buffer, offset):
                records.append(match[1])
                offset = match.end()
            remainder = buffer[empty_lines_pattern.match(buffer, offset).end() :]
            yield records
            if len(remainder) > max_record_bytes:
                remainder = b'"'
                break
        yield [remainder] if remainder else []

    def iter_rows(delivery_id: int, path: str):
        index = None
        for index, record in enumerate(
            chain.from_iterable(iter_records_by_chunk(path))
        ):
            yield delivery_id, path, index, record
        if index is None:
            yield delivery_id, path, None, None

    # Batch small files together: sending a batch to Spark costs more than splitting a small file.
    def split_files(batches):
        buffered_rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for row in iter_rows(file["delivery_id"], file["file_name"]):
                buffered_rows.append(row)
                buffered_bytes += len(file["file_name"]) + len(row[-1] or b"")
                if buffered_bytes >= chunk_bytes:
                    yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)
                    buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)

    return split_files
