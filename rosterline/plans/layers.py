"""Jobs that each build a single layer from the full landing table.

Jobs that write a table take an optional store ``location`` and return the table as read back,
without its load timestamp columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from rosterline.batch import utc_now
from rosterline.functions import timestamp
from rosterline.plans import inputs
from rosterline.providers import columns, layers
from rosterline.sources.store import Store


def bronze_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all landed records to bronze with types cast, case normalized and a lineage key."""
    df = inputs.bronze(spark, data_dir).select(
        "*", *_current_timestamp_columns("loaded_at")
    )
    return Store(spark, location).publish("bronze", df).select(*columns.BRONZE_COLUMNS)


def standardize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed records with standardized identifiers, names and addresses."""
    return inputs.read_standardized(spark, data_dir).select(
        *columns.STANDARDIZED_COLUMNS
    )


def validate_records(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all standardized records with the validation rules that each one fails."""
    df = inputs.validated(spark, data_dir).select(
        "*", *_current_timestamp_columns("loaded_at", "silver_loaded_at")
    )
    return (
        Store(spark, location)
        .publish("validated", df)
        .select(*columns.VALIDATED_COLUMNS)
    )


def reject_records(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write invalid records with their lineage and reject reasons, for data stewards to triage."""
    load_timestamps = _current_timestamp_columns("silver_loaded_at", "rejected_at")
    df = layers.rejects(inputs.validated(spark, data_dir), *load_timestamps)
    return Store(spark, location).publish("rejects", df).select(*columns.REJECT_COLUMNS)


def latest_valid_record(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the clean table: each provider's latest valid record, with its lineage."""
    df = layers.get_latest_valid_records(
        inputs.validated(spark, data_dir),
        *_current_timestamp_columns("silver_loaded_at")
    )
    return Store(spark, location).publish("clean", df).select(*columns.CLEAN_COLUMNS)


def provider_dimension(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the provider dimension: one golden record per NPI, with a display name."""
    load_timestamps = _current_timestamp_columns("silver_loaded_at", "gold_loaded_at")
    df = layers.to_dimension(inputs.clean(spark, data_dir), *load_timestamps)
    return (
        Store(spark, location)
        .publish("dimension", df)
        .select(*columns.DIMENSION_COLUMNS)
    )


def file_quality(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the accepted and rejected record counts and the reject rate for each source file."""
    load_timestamps = _current_timestamp_columns(
        "max_silver_loaded_at", "gold_loaded_at"
    )
    df = layers.file_quality(inputs.validated(spark, data_dir)).select(
        "*", *load_timestamps
    )
    return (
        Store(spark, location)
        .publish("file_quality", df)
        .select(*columns.FILE_QUALITY_COLUMNS)
    )


def _current_timestamp_columns(*names: str) -> list[Column]:
    now = timestamp(utc_now())
    return [now.alias(name) for name in names]
