"""Jobs that update a stored table by upsert, delete+insert or schema migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterline.operators import merges
from rosterline.operators.increments import keep_latest_batch
from rosterline.operators.schemas import sync_columns
from rosterline.plans import inputs
from rosterline.providers.columns import DIMENSION_SCHEMA, FEED
from rosterline.session import checkpoint
from rosterline.sources.store import Store


def merge_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert current providers into a copy of the stored dimension; report each row's action."""
    store = Store(spark, location)
    target = store.publish(
        "merged_dimension", inputs.table(spark, data_dir, "stored_dimension")
    )
    merged = checkpoint(
        merges.merge_upsert(target, inputs.dimension(spark, data_dir), ["npi"])
    )
    store["merged_dimension"].replace(merged.drop("action"))
    return merged


def delete_insert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Use delete+insert to keep the latest batch's rows for each source system and provider ID."""
    landed = inputs.landed(spark, data_dir).select(*FEED.names, "batch_at")
    store = Store(spark, location)
    keys = ["source_system", "provider_id"]
    _, latest_batch_at = inputs.get_last_two_batch_times(spark, data_dir)
    initial_load = keep_latest_batch(
        landed.filter(col("batch_at") < latest_batch_at), keys, "batch_at"
    )
    target = store.publish("latest_deliveries", initial_load)
    latest_batch = landed.filter(col("batch_at") == latest_batch_at)
    return store.publish(
        "latest_deliveries", merges.delete_insert(target, latest_batch, keys)
    )


def schema_sync(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Migrate the stored dimension to the current dimension schema."""
    stored = inputs.table(spark, data_dir, "stored_dimension")
    migrated = sync_columns(stored, DIMENSION_SCHEMA)
    return Store(spark, location).publish("migrated_dimension", migrated)
