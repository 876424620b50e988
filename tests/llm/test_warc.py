import gzip
import hashlib
import re
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from rosterline.llm import jobs
from rosterline.llm.buckets import read_bucketed, write_bucketed
from rosterline.llm.warc import ArchiveContents, read_archive, write_archive
from rosterline.llm.warc_files import read_warc_files, write_warc_files
from tests.comparison import assert_same_rows, get_executed_plan
from tests.llm.corpora import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"

# All pages and records are synthetic, including the header injection and corruption cases.
ROWS = [
    *[(n, f"http://hot.test/{n}", "é" * 500) for n in range(10, 40)],
    *[(n, "http://small.test/", "x" * 999) for n in (1, 2)],
    *[(50, "http://tie.test/", "t" * 2000)] * 2,
    (None, "http://no-id.test/", "t" * 2000),
    (None, None, "only without an id" * 100),
    (3, None, None),
    (4, "", ""),
    (
        5,
        "http://a.test/\r\nWARC-Type: revisit\r\n\r\n",
        "\r\n\r\nWARC/1.1\r\nPage-ID: 9\r\n\r\n",
    ),
    (6, "http://long.test/ü", "<p>long</p>\r\n" * 300_000),
]


def record(kind: bytes, content_type: bytes, block: bytes) -> bytes:
    fields = b"warc-type:%b\r\nX-Odd:  \xff \r\ncontent-type: %b\r\n" % (
        kind,
        content_type,
    )
    return b"WARC/1.0\r\n%bCONTENT-LENGTH: %d\r\n\r\n%b\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


IMAGE = bytes(range(256)) + b"\r\n\r\n\r\n"
RECORDS = [
    record(b"warcinfo", b"application/warc-fields", b"software: test\r\n"),
    record(b"request", b"application/http", b"GET / HTTP/1.1\r\n\r\n"),
    record(
        b"response",
        b"application/http",
        b"HTTP/1.1 200 OK\r\nA: \xc3\xa9\r\n\r\n" + IMAGE,
    ),
    record(b"response", b"application/http", b"HTTP/1.0 200 OK\r\n\r\n" + IMAGE),
    record(b"response", b"application/http", b"HTTP/1.0 200 cut off"),
    *[record(b"resource", b"image/png", IMAGE)] * 2,
    record(b"metadata", b"text/plain", b""),
]


def expected_listing(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [other[0] for other in rows if (other[2] or "") == (html or "")]
        canonical_id = max(
            (id_ for id_ in matching_ids if id_ is not None), default=None
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_reference


@pytest.fixture
def archive(spark, tmp_path):
    records_df = spark.createDataFrame(
        [(raw_record,) for raw_record in [*RECORDS, None]], "record binary"
    )
    write_archive(
        ArchiveContents.of_records(records_df), str(tmp_path / "an archive"), buckets=3
    )
    return tmp_path / "an archive"


@pytest.mark.parametrize("rows", [ROWS, []])
def test_pages_are_archived_as_responses_and_revisits(spark, tmp_path, rows):
    with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    listing = jobs.page_archive(spark, str(tmp_path)).collect()
    assert_same_rows([row[:5] for row in listing], expected_listing(rows))
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_archived_pages_export_to_well_formed_warc_files(spark, tmp_path):
    write_archive(
        ArchiveContents.of_pages(spark.createDataFrame(ROWS, PAGE_SCHEMA)),
        f"{tmp_path}/archive",
    )
    write_warc_files(read_archive(spark, f"{tmp_path}/archive"), f"{tmp_path}/files")
    data = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("files/*.gz")
    )
    parsed = []
    while data:
        header, data = data.split(b"\r\n\r\n", 1)
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        length = int(fields["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and data[length : length + 4] == b"\r\n\r\n"
        )
        parsed.append((fields, data[:length].split(b"\r\n\r\n", 1)[1]))
        data = data[length + 4 :]
    assert len(parsed) == len(ROWS)
    payloads = {fields["WARC-Record-ID"]: payload for fields, payload in parsed}
    for fields, payload in parsed:
        if fields["WARC-Type"] == "revisit":
            assert payload == b""
            payload = payloads[fields["WARC-Refers-To"]]
        assert (
            fields["WARC-Payload-Digest"] == f"sha1:{hashlib.sha1(payload).hexdigest()}"
        )


def test_external_records_round_trip_with_deduplicated_payloads(spark, archive):
    actual = read_archive(spark, str(archive)).collect()
    assert sorted(row.record for row in actual) == sorted(RECORDS)
    payloads = pq.read_table(archive / "payloads/rows")["payload"].to_pylist()
    assert sorted(payloads) == [b"", IMAGE, b"software: test\r\n"]


def test_unshared_payloads_use_bucketed_join(spark, archive, like_a_cluster, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "Bucketed: true" in get_executed_plan(read_archive(spark, str(archive)))


def test_read_raises_on_corrupt_payload(spark, archive, tmp_path):
    corrupt_df = read_bucketed(spark, f"{archive}/payloads").withColumn(
        "payload", lit(b"damaged")
    )
    write_bucketed(corrupt_df, f"{tmp_path}/damaged/payloads", "sha256", 3)
    shutil.copytree(archive / "headers", tmp_path / "damaged/headers")
    with pytest.raises(PySparkException, match="missing or damaged"):
        read_archive(spark, f"{tmp_path}/damaged").collect()


def test_write_raises_on_existing_archive(spark, archive):
    with pytest.raises(PySparkException, match="already exists"):
        write_archive(
            ArchiveContents.of_pages(spark.createDataFrame([], PAGE_SCHEMA)),
            str(archive),
        )


def test_reads_files_with_one_gzip_member_per_record(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    assert [
        row.record for row in read_warc_files(spark, str(tmp_path)).collect()
    ] == RECORDS


def test_read_raises_on_truncated_file(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(RECORDS[2][:-50]))
    with pytest.raises(PySparkException, match="ends inside a record"):
        read_warc_files(spark, str(tmp_path)).collect()
