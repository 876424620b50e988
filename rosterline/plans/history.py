"""Jobs that maintain and query the SCD Type 2 provider history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterline.operators.point_in_time import as_of
from rosterline.plans import inputs
from rosterline.providers.columns import DIMENSION_COLUMNS, TRACKED_COLUMNS
from rosterline.providers.history import (
    backfill,
    get_history_tracking,
    with_version_ids,
)
from rosterline.reports import history as reports
from rosterline.sources.store import Store


def history_snapshot(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    at: datetime = datetime(2026, 4, 1, 6),
) -> DataFrame:
    """Apply the current dimension to the stored history: close changed versions, open new ones."""
    history = _read_stored_history(spark, data_dir)
    updated = get_history_tracking(history).snapshot(
        history, inputs.dimension(spark, data_dir), at
    )
    return (
        Store(spark, location)
        .publish("history", updated)
        .select(
            "npi",
            col("version_id").alias("stored_version_id"),
            *TRACKED_COLUMNS,
            "provider_type",
            "gender",
            "address_line_2",
            "valid_from",
            "valid_to",
        )
    )


def history_backfill(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill the history as if a snapshot had followed each batch, for later runs to extend."""
    history = Store(spark, location).publish(
        "history", backfill(inputs.log(spark, data_dir))
    )
    return history.select(*DIMENSION_COLUMNS, "scd_id", "valid_from", "valid_to")


def change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a snapshot: report new, changed and absent providers, and the changed columns."""
    history = _read_stored_history(spark, data_dir)
    return get_history_tracking(history).detect_changes(
        history, inputs.dimension(spark, data_dir)
    )


def history_as_of(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2025, 7, 1, 6)
) -> DataFrame:
    """Return the provider directory as of the given timestamp."""
    history = _read_stored_history(spark, data_dir)
    effective = as_of(history, get_history_tracking(history), at)
    return effective.select(
        "npi", "version_id", *TRACKED_COLUMNS, "valid_from", "valid_to"
    )


def history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the provider's name, address and status as of each request's timestamp."""
    history = _read_stored_history(spark, data_dir)
    requests = inputs.table(spark, data_dir, "history_lookups").select(
        "lookup_id", "npi", "as_of"
    )
    results = reports.resolve_lookups(requests, reports.build_version_finder(history))
    provider_columns = ["version_id", "tin", "provider_display_name", "network_status"]
    address_columns = ["address_line_1", "city", "state", "zip5"]
    return results.select(
        *requests.columns,
        "outcome",
        *[f"version.{c}" for c in provider_columns + address_columns],
    )


def provider_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each provider's versions in order, with their durations."""
    return reports.version_listing(_read_stored_history(spark, data_dir))


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an attribute-level change log from the history, with old and new values."""
    return reports.attribute_changes(_read_stored_history(spark, data_dir))


def history_repair(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write a history copy without overlaps or redundant versions, preserving lookup results."""
    repaired = reports.repair_history(_read_stored_history(spark, data_dir))
    return Store(spark, location).publish("repaired_history", repaired)


def network_status_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each provider's history into contiguous intervals with the same network status."""
    return reports.status_spans(_read_stored_history(spark, data_dir))


def monthly_network_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers that were active in, joined or left the network, by state and month."""
    return reports.network_movement(_read_stored_history(spark, data_dir))


def _read_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_version_ids(inputs.table(spark, data_dir, "stored_history"))
