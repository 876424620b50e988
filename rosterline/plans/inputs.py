"""Readers for a data directory's input tables and the layers derived from its landing table.

A data directory contains ``<table>.parquet`` for each of these tables that a job reads:

* ``raw_provider``: the landing table, with the feed contract's columns plus ``batch_at``;
* ``feed_files``: uploaded CSV files (``delivery_id``, ``file_name``, ``csv_text``);
* ``stored_dimension`` and ``stored_history``: outputs of previous runs;
* ``history_lookups``: point-in-time requests (``lookup_id``, ``npi``, ``as_of``);
* ``match_reviews``: data stewards' decisions on pairs of NPIs;
* ``load_runs``: scheduled runs (``invocation_id``, ``run_at``).
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from rosterline.functions import timestamp
from rosterline.providers import layers, records
from rosterline.providers.columns import CLEAN_COLUMNS
from rosterline.session import checkpoint, materialize
from rosterline.sources.tables import read_repartitioned, read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without transforming it."""
    return read_table(spark, f"{data_dir}/{name}.parquet")


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table, repartitioned for text cleaning."""
    return read_repartitioned(spark, f"{data_dir}/raw_provider.parquet")


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded files, repartitioned for CSV parsing."""
    return read_repartitioned(spark, f"{data_dir}/feed_files.parquet")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed records in the bronze schema."""
    return records.to_bronze(landed(spark, data_dir))


def read_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed records with standardized fields."""
    return records.standardize(bronze(spark, data_dir))


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed records with their validation results."""
    return records.validate(bronze(spark, data_dir))


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated records, excluding resent ones as an incremental load would."""
    return records.validate(records.drop_resent_records(bronze(spark, data_dir)))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each provider across all landed records."""
    return layers.get_latest_valid_records(validated(spark, data_dir))


def dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the provider dimension from all landed records."""
    return layers.to_dimension(clean(spark, data_dir))


def kept(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize validated records for reuse, so the validation rules are evaluated only once."""
    return materialize(
        validated_df.select(*CLEAN_COLUMNS, "is_valid_record", *extra_columns)
    )


def get_last_two_batch_times(
    spark: SparkSession, data_dir: str
) -> tuple[Column, Column]:
    """Return the (previous, latest) batch timestamps, with null for a batch that doesn't exist."""
    batches = table(spark, data_dir, "raw_provider").select("batch_at").distinct()
    batch_times = [row.batch_at for row in batches.orderBy(desc("batch_at")).take(2)]
    latest, previous, *_ = [*batch_times, None, None]
    return timestamp(previous), timestamp(latest)


def iter_last_two_runs(
    df: DataFrame, data_dir: str
) -> Iterator[tuple[DataFrame, Column]]:
    """Yield the cumulative input (with load timestamps) and run time for the last two runs."""
    batch_at = col("batch_at")
    with_load_times = checkpoint(df).withColumns(
        {"loaded_at": batch_at, "silver_loaded_at": batch_at}
    )
    for run_at in get_last_two_batch_times(df.sparkSession, data_dir):
        yield with_load_times.filter(batch_at <= run_at), run_at
