"""Jobs that validate uploaded CSV files against the feed contract, then load and publish them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from rosterline.batch import load_layers, utc_now
from rosterline.batch.landing import land_files
from rosterline.plans import inputs
from rosterline.providers.columns import DIMENSION_COLUMNS, FEED, LINEAGE_COLUMNS
from rosterline.session import create_scratch_folder, run_concurrently
from rosterline.sources import csv_files
from rosterline.sources.store import Store


def feed_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded file is accepted or rejected, with the reason."""
    records = csv_files.split_records(inputs.read_uploads(spark, data_dir))
    return csv_files.file_verdicts(csv_files.classify_records(records, FEED))


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each file's header differs from the feed contract, so it can be fixed upstream."""
    return csv_files.detect_header_drift(
        inputs.table(spark, data_dir, "feed_files"), FEED
    )


def feed_contract_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List landed values that violate their declared length or type; raise on any if ``strict``."""
    landed = inputs.table(spark, data_dir, "raw_provider")
    if strict:
        FEED.enforce(landed)
    return FEED.violations(landed, keep=[*LINEAGE_COLUMNS, "batch_at"])


def feed_csv_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the uploads to a landing directory and load the valid files into the landing table."""
    landing_dir = f"{create_scratch_folder(spark)}/files"
    csv_files.write_uploads(inputs.table(spark, data_dir, "feed_files"), landing_dir)
    return land_files(landing_dir, Store(spark, location))


def files_to_dimension(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert uploads into the dimension built from the landing table; report each row's action."""
    store = Store(spark, location)
    uploaded, _ = run_concurrently(
        spark,
        lambda: feed_csv_load(spark, data_dir, store.location),
        lambda: load_layers(inputs.landed(spark, data_dir), store, utc_now()),
    )
    before = (
        store["dimension"]
        .read()
        .select("npi", col("gold_loaded_at").alias("loaded_before"))
    )
    load_layers(uploaded, store, utc_now())
    action = (
        when(isnull("loaded_before"), "inserted")
        .when(col("gold_loaded_at") > col("loaded_before"), "updated")
        .otherwise("kept")
    )
    after = store["dimension"].read().join(before, "npi", "left")
    return after.select(*DIMENSION_COLUMNS, action.alias("action"))
