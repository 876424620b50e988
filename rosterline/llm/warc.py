"""A content-addressed archive of WARC records.

Each record is split into headers, which are preserved byte for byte, and a payload, which is
deduplicated by SHA-256. Joining the two tables reconstructs the original records.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    endswith,
    equal_null,
    first,
    instr,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    startswith,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from rosterline.llm.buckets import read_bucketed, write_bucketed
from rosterline.llm.expressions import text_or_empty
from rosterline.operators.joins import lookup_join
from rosterline.session import materialize

_CRLF = "\r\n"
# Terminates the WARC headers, the HTTP headers and the record itself.
BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class ArchiveContents:
    """WARC records split into headers and payloads for ``write_archive``.

    ``headers`` has one row per record: the ``warc_header`` and ``http_header`` bytes, the payload's
    ``sha256``, and ``is_inline``, which is false if the record only references its payload.
    ``payloads`` has every ``payload`` with its ``sha256`` and may contain duplicates.
    """

    headers: DataFrame
    payloads: DataFrame

    @classmethod
    def of_records(cls, records: DataFrame) -> Self:
        """Parse the complete WARC records in the binary ``record`` column, skipping nulls."""
        record = col("record")
        rest = col("rest")
        block = col("block")
        is_http = header_field("warc_header", "Content-Type").startswith(
            "application/http"
        )
        is_complete = startswith(record, lit(b"WARC/")) & endswith(
            rest, lit(BLANK_LINE)
        )
        parsed = (
            records.select("record")
            .dropna()
            .withColumn("warc_header", _extract_header(record))
            .withColumn("rest", _strip_prefix(record, "warc_header"))
            .withColumn("block", substring(rest, 1, length(rest) - len(BLANK_LINE)))
            .withColumn(
                "block", _require(is_complete, block, "not a whole WARC record")
            )
            .withColumn(
                "http_header", when(is_http, _extract_header(block)).otherwise(b"")
            )
            .withColumn("payload", _strip_prefix(block, "http_header"))
            .withColumn("sha256", _sha256("payload"))
        )
        is_inline = lit(True).alias("is_inline")
        headers = parsed.select("warc_header", "http_header", "sha256", is_inline)
        return cls(headers, parsed.select("sha256", "payload"))

    @classmethod
    def of_pages(
        cls,
        pages: DataFrame,
        min_revisit_bytes: int = 1000,
        date: str = "1970-01-01T00:00:00Z",
    ) -> Self:
        """Build one record per page, captured on ``date``, with the UTF-8 HTML as its payload.

        Among duplicate payloads of at least ``min_revisit_bytes``, the page with the highest id is
        a ``response`` and the rest are ``revisit`` records. Rows tied for that id are all responses,
        and null ids sort lowest. Null HTML becomes an empty payload, a null URL becomes
        ``about:blank``, and whitespace and control characters in a URL become ``%20``.
        """
        url = coalesce("url", lit("about:blank"))
        normalized = pages.select(
            col("page_id").cast("long"),
            regexp_replace(url, r"[\x00- \x7f]", "%20").alias("url"),
            text_or_empty("html").cast("binary").alias("payload"),
        ).withColumn("sha256", _sha256("payload"))
        metadata_columns = {"sha1": sha1("payload"), "size": length("payload")}
        metadata = materialize(normalized.withColumns(metadata_columns).drop("payload"))
        large_payloads = metadata.filter(col("size") >= min_revisit_bytes).groupBy(
            "sha256"
        )
        originals = large_payloads.agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
        )
        metadata = lookup_join(metadata, originals.filter("pages > 1"), ["sha256"])
        is_response = isnull("original") | equal_null("page_id", "original.page_id")
        metadata = metadata.withColumns(
            {"is_inline": is_response, "http_header": _http_header()}
        )
        headers = metadata.select(
            _warc_header(date), "http_header", "sha256", "is_inline"
        )
        return cls(headers, normalized.select("sha256", "payload"))


def write_archive(
    contents: ArchiveContents, path: str, buckets: int | None = None
) -> None:
    """Write the ``payloads`` and ``headers`` tables to a directory with no existing archive.

    Payloads are deduplicated map-side, so a hot payload is shuffled once per task. A second hash
    verifies that the duplicates are identical. Payloads are bucketed by SHA-256 to avoid another
    shuffle on read.
    """
    checksummed = contents.payloads.withColumn("check", xxhash64("payload"))
    deduplicated = checksummed.groupBy("sha256").agg(
        _require(
            F.min("check") == F.max("check"),
            first("payload"),
            "two payloads under one digest",
        ).alias("payload"),
        (count("*") > 1).alias("is_shared"),
    )
    spark = deduplicated.sparkSession
    # Matching the shuffle partition count lets the bucketed write reuse the aggregation's shuffle.
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_bucketed(deduplicated, f"{path}/payloads", "sha256", buckets)
    shared = (
        read_bucketed(spark, f"{path}/payloads").filter("is_shared").drop("payload")
    )
    headers = lookup_join(contents.headers, shared, ["sha256"]).fillna(
        {"is_shared": False}
    )
    headers.write.parquet(f"{path}/headers", compression="zstd")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return each original ``record`` with its ``warc_header`` and its inline or referenced
    ``payload``. The read fails if a payload is missing or does not match its digest.

    Payloads used by a single record are joined within their bucket. Only shared payloads are
    shuffled, so that the records of a hot key can be spread across tasks.
    """
    headers = spark.read.parquet(f"{path}/headers")
    payloads = read_bucketed(spark, f"{path}/payloads")
    digest_matches = _sha256("payload") == col("sha256")
    payloads = payloads.withColumn("payload", when(digest_matches, col("payload")))

    def filter_shared(df: DataFrame, is_shared: bool) -> DataFrame:
        return df.filter(col("is_shared") == is_shared).drop("is_shared")

    unshared = filter_shared(headers, False).join(
        filter_shared(payloads, False), "sha256", "left"
    )
    joined = unshared.unionByName(
        lookup_join(
            filter_shared(headers, True), filter_shared(payloads, True), ["sha256"]
        )
    )
    payload = _require(
        isnotnull("payload"), col("payload"), "a payload is missing or damaged"
    )
    body = when(col("is_inline"), payload).otherwise(b"")
    record = concat("warc_header", "http_header", body, lit(BLANK_LINE))
    return joined.select(
        record.alias("record"), "warc_header", payload.alias("payload")
    )


def header_field(header: str, name: str) -> Column:
    """Extract a field's value from a binary header column, or null if it has no value."""
    pattern = rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)"
    return nullif(regexp_extract(col(header).cast("string"), pattern, 1), lit(""))


def _http_header() -> Column:
    fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": col("size"),
    }
    return _format_header("HTTP/1.1 200 OK", fields)


def _warc_header(date: str) -> Column:
    is_revisit = ~col("is_inline")
    original = col("original")
    revisit_fields = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original.page_id, original.url),
        "WARC-Refers-To-Target-URI": original.url,
        "WARC-Refers-To-Date": lit(date),
        "Refers-To-Page-ID": original.page_id,
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("url")),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "Page-ID": col("page_id"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("http_header")
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return _format_header("WARC/1.1", fields).alias("warc_header")


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header to bytes, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF)).cast("binary")


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    digest = md5(concat_ws(" ", page_id, url, F.hex("sha256")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _sha256(payload: str) -> Column:
    return unhex(sha2(payload, 256))


def _extract_header(data: Column) -> Column:
    """Return the bytes up to and including the first blank line, or all bytes if there is none."""
    # Latin-1 is a single-byte encoding, so character offsets equal byte offsets.
    end = instr(decode(data, "ISO-8859-1"), BLANK_LINE.decode())
    return when(end > 0, substring(data, 1, end + len(BLANK_LINE) - 1)).otherwise(data)


def _strip_prefix(data: Column, prefix: str) -> Column:
    return substring(data, length(prefix) + 1, length(data))


def _require(condition: Column, value: Column, error_message: str) -> Column:
    return when(condition, value).otherwise(raise_error(error_message))
