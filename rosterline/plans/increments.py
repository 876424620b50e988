"""Incremental loads for each table, in two runs: first without the latest batch, then with it.

Each record's load time is its ``batch_at``, and each run uses the timestamp of its latest batch.
Results therefore depend only on the landing table and are reproducible.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rosterline.batch import steps
from rosterline.operators.rules import split_valid
from rosterline.plans import inputs
from rosterline.providers import layers, records
from rosterline.providers.columns import (
    BRONZE_COLUMNS,
    CLEAN_COLUMNS,
    FILE_COLUMNS,
    REJECT_COLUMNS,
)
from rosterline.reports import lineage
from rosterline.session import checkpoint
from rosterline.sources.store import Store


def incremental_append(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append the latest batch to bronze, then replay it to show that the load is idempotent."""
    landed = inputs.table(spark, data_dir, "raw_provider")
    store = Store(spark, location)
    batch_at = col("batch_at")
    _, latest_batch_at = inputs.get_last_two_batch_times(spark, data_dir)
    for batch_filter in (
        batch_at < latest_batch_at,
        batch_at == latest_batch_at,
        batch_at == latest_batch_at,
    ):
        steps.load_bronze(store, landed.filter(batch_filter), batch_at)
    return store["bronze"].read().select(*BRONZE_COLUMNS, "loaded_at")


def incremental_rejects(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Validate only new bronze records and write the rejects; replaying a run adds no rows."""
    store = Store(spark, location)
    first_run, second_run = inputs.iter_last_two_runs(
        records.drop_resent_records(inputs.bronze(spark, data_dir)), data_dir
    )
    for bronze, run_at in (first_run, second_run, second_run):
        steps.load_validated(store["validated"], bronze, run_at)
        steps.load_rejects(store["rejects"], store["validated"].read(), run_at)
    return (
        store["rejects"]
        .read()
        .select(*REJECT_COLUMNS, "rejected_at")
        .drop("reject_reasons")
    )


def incremental_survivors(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update the clean table by reprocessing only providers with new valid records."""
    clean_table = Store(spark, location)["clean"]
    for validated, _ in inputs.iter_last_two_runs(
        _get_candidate_records(spark, data_dir), data_dir
    ):
        steps.load_clean(clean_table, validated)
    return clean_table.read()


def incremental_dimension(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert only new clean records into the dimension; other providers keep their load times."""
    store = Store(spark, location)
    for validated, run_at in inputs.iter_last_two_runs(
        _get_candidate_records(spark, data_dir), data_dir
    ):
        steps.load_clean(store["clean"], validated)
        steps.load_dimension(store["dimension"], store["clean"].read(), run_at)
    return store["dimension"].read()


def incremental_file_quality(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update metrics only for files in the batch; a file spanning runs keeps one cumulative row."""
    quality_table = Store(spark, location)["file_quality"]
    validation_results = inputs.log(spark, data_dir).select(
        *FILE_COLUMNS, "is_valid_record", "batch_at"
    )
    for validated, run_at in inputs.iter_last_two_runs(validation_results, data_dir):
        steps.load_file_quality(quality_table, validated, run_at)
    return quality_table.read()


def impacted_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the providers that must be reprocessed for the latest batch."""
    validated = inputs.kept(inputs.log(spark, data_dir), "batch_at")
    validated = validated.withColumnRenamed("batch_at", "silver_loaded_at")
    latest_batch_at = (
        inputs.table(spark, data_dir, "raw_provider").agg(F.max("batch_at")).scalar()
    )
    clean = layers.get_latest_valid_records(
        validated.filter(col("silver_loaded_at") < latest_batch_at), "silver_loaded_at"
    )
    return lineage.impacted_providers(
        validated, checkpoint(clean.select("npi", "silver_loaded_at"))
    )


def _get_candidate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = split_valid(inputs.log(spark, data_dir))
    return valid.select(*CLEAN_COLUMNS, "is_valid_record", "batch_at")
