"""SCD Type 2 history of the provider dimension."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from rosterline.operators.schemas import has_column
from rosterline.operators.versions import Scd2Config
from rosterline.providers.columns import TRACKED_COLUMNS
from rosterline.providers.layers import latest_records, survivor_order, to_dimension

PROVIDER_TRACKING = Scd2Config(keys=["npi"], tracked=TRACKED_COLUMNS)


def get_history_tracking(history: DataFrame) -> Scd2Config:
    """Return the SCD2 config for a stored history, with ``version_id`` as tiebreaker if present."""
    if has_column(history, "version_id"):
        return replace(PROVIDER_TRACKING, tie_break=["version_id"])
    return PROVIDER_TRACKING


def with_version_ids(history: DataFrame) -> DataFrame:
    """Fill in a missing ``version_id`` with a hash of the ``scd_id`` written by pipeline runs."""
    if not has_column(history, "scd_id"):
        return history
    existing_id = col("version_id") if has_column(history, "version_id") else lit(None)
    return history.withColumn("version_id", coalesce(existing_id, xxhash64("scd_id")))


def get_survivors_by_batch(valid_df: DataFrame) -> DataFrame:
    """Return the valid log records that became their provider's surviving record when loaded.

    A record qualifies if every higher-precedence record arrived in a later batch. Each batch is
    deduplicated first, so the window holds one row per batch however many records a provider has.
    """
    higher_precedence_window = (
        Window.partitionBy("npi")
        .orderBy(*survivor_order(), "batch_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        latest_records(valid_df, per=["npi", "batch_at"])
        .withColumn("_beaten_at", F.min("batch_at").over(higher_precedence_window))
        .filter("_beaten_at IS NULL OR _beaten_at > batch_at")
        .drop("_beaten_at")
    )


def build_versions_by_batch(valid_df: DataFrame) -> DataFrame:
    """Return each past and current dimension row as an open version starting at its batch time."""
    batch_at = col("batch_at")
    dimension_rows = to_dimension(
        get_survivors_by_batch(valid_df),
        batch_at.alias("silver_loaded_at"),
        batch_at.alias("gold_loaded_at"),
    )
    return PROVIDER_TRACKING.as_versions(dimension_rows, col("gold_loaded_at"))


def backfill(validated_log: DataFrame) -> DataFrame:
    """Build the history that a snapshot after every batch would produce, without a replay."""
    return PROVIDER_TRACKING.chain(
        build_versions_by_batch(validated_log.filter("is_valid_record"))
    )
