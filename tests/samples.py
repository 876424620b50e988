"""Helpers for building small test tables. All names and identifiers are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rosterline.providers.columns import FEED, TRACKED_COLUMNS

_TYPES = {
    pa.timestamp(
        "us"
    ): "ingested_at batch_at received_at source_ingested_at valid_from valid_to "
    "as_of requested_at queued_at run_at",
    pa.int64(): "delivery_id version_id lookup_id review_id",
    pa.bool_(): "same_provider",
}


def _schema(names: Iterable[str], **types: pa.DataType) -> pa.Schema:
    types |= {
        name: dtype for dtype, columns in _TYPES.items() for name in columns.split()
    }
    return pa.schema([(name, types.get(name, pa.string())) for name in names])


SCHEMAS = {
    "raw_provider": _schema([*FEED.names, "batch_at"]),
    "feed_files": _schema(["delivery_id", "file_name", "received_at", "csv_text"]),
    "stored_dimension": _schema(
        "npi tin provider_id provider_type provider_display_name taxonomy_code network_status "
        "address_line_1 city state zip5 phone fax source_ingested_at".split(),
        zip5=pa.int32(),
    ),
    "stored_history": _schema(
        [
            "version_id",
            "npi",
            *TRACKED_COLUMNS,
            "provider_type",
            "gender",
            "address_line_2",
        ]
        + ["valid_from", "valid_to"]
    ),
    "history_lookups": _schema(
        ["lookup_id", "npi", "as_of", "requester", "requested_at"]
    ),
    "match_reviews": _schema(
        ["review_id", "npi_a", "npi_b", "queued_at", "steward", "same_provider"]
    ),
    "load_runs": _schema(["invocation_id", "run_at", "run_kind"]),
}


def day(day_of_month: int, hour: int = 6) -> datetime:
    """Return a timestamp for the given day and hour in January 2026."""
    return datetime(2026, 1, day_of_month, hour)


def record(record_number: int | str | None = 1, **overrides) -> dict:
    """Build a valid raw provider record with the given source record number and field overrides."""
    return {
        "provider_id": "A17",
        "npi": "4455667788",
        "tin": "908070605",
        "provider_first_name": "ILSE",
        "provider_last_name": "VORNAK",
        "organization_name": None,
        "provider_type": "individual",
        "taxonomy_code": "900b19000x",
        "credential": "md",
        "gender": "f",
        "address_line_1": "4 QUAY RD",
        "address_line_2": None,
        "city": "TARNBY",
        "state": "me",
        "zip_code": "04101",
        "phone": "(555) 010-4477",
        "email": "Ilse@Clinic.example",
        "network_status": "active",
        "source_system": "registry",
        "source_file_name": "first.csv",
        "source_record_number": None if record_number is None else str(record_number),
        "ingested_at": day(1, 5),
        "batch_at": day(1),
    } | overrides


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], table: str = "raw_provider"
) -> DataFrame:
    """Create a DataFrame with the given input table's schema. Omitted fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS[table]), _spark_schema(table)
    )


def write_folder(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def csv_text(rows: Iterable[Mapping], **dialect) -> str:
    """Serialize records as the CSV text of a feed file, including the header."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, FEED.names, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted column values: scalars for a single column, tuples for multiple columns."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def _spark_schema(table: str) -> str:
    spark_types = {
        "timestamp[us]": "timestamp_ntz",
        "int64": "long",
        "int32": "int",
        "bool": "boolean",
    }
    return ", ".join(
        f"{f.name} {spark_types.get(str(f.type), 'string')}" for f in SCHEMAS[table]
    )
