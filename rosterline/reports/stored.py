"""Registry of read-only reports on the stored tables. No input feed is required."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterline.functions import timestamp
from rosterline.operators.counts import count_by
from rosterline.operators.schemas import sync_columns
from rosterline.providers import audits, layers, records
from rosterline.providers.columns import LANDING_SCHEMA, LINEAGE_COLUMNS
from rosterline.providers.history import PROVIDER_TRACKING, get_history_tracking
from rosterline.reports import (
    history,
    lineage,
    monitoring,
    network,
    rejects,
    violations,
)
from rosterline.sources.store import Store


def report(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Build one of ``REPORTS`` from the store at ``location``, treating missing tables as empty."""
    if name not in REPORTS:
        raise ValueError(
            f"there is no report {name}; choose among {', '.join(REPORTS)}"
        )
    build_report, *table_names = REPORTS[name]
    store = Store(spark, location)
    return build_report(
        *(_read_or_empty(store, table_name) for table_name in table_names)
    )


def provider_overview(
    dimension: DataFrame, clean: DataFrame, rejected: DataFrame, versions: DataFrame
) -> DataFrame:
    """Enrich the directory with each provider's lineage, reject count and history summary."""
    current = get_history_tracking(versions).current_versions(versions)
    lookups = [
        clean.select("npi", *LINEAGE_COLUMNS),
        count_by(rejected, ["npi"], "rejected_records"),
        count_by(versions, ["npi"], "version_count"),
        current.selectExpr(
            "npi", "valid_from current_since", "network_status history_status"
        ),
    ]
    overview = network.directory(dimension)
    for lookup in lookups:
        overview = overview.join(lookup, "npi", "left")
    overview = overview.fillna({"rejected_records": 0, "version_count": 0})
    return overview.select("position", *overview.drop("position").columns).orderBy(
        "position"
    )


def _format_row_count_audit(audit: DataFrame) -> DataFrame:
    return monitoring.format_audit_report(audit, "invocation_id", "model_name")


def _changes_between_audits(rejected: DataFrame, audit: DataFrame) -> DataFrame:
    runs = audit.selectExpr("invocation_id", "audited_at AS run_at").distinct()
    return rejects.get_reject_count_changes(rejected, runs)


# Maps each report name to its function and input table names.
REPORTS: dict[str, tuple[Callable[..., DataFrame], *tuple[str, ...]]] = {
    "provider_overview": (
        provider_overview,
        "dimension",
        "clean",
        "rejects",
        "history",
    ),
    "provider_directory": (network.directory, "dimension"),
    "network_dashboard": (network.dashboard, "dimension"),
    "cross_source_conflicts": (network.source_conflicts, "validated"),
    "reject_drilldown": (rejects.drilldown, "rejects"),
    "reject_count_changes": (_changes_between_audits, "rejects", "row_count_audit"),
    "reject_reason_trend": (rejects.reason_trend, "validated"),
    "reject_npi_suggestions": (rejects.npi_suggestions, "validated", "dimension"),
    "blocked_updates": (rejects.blocked_updates, "validated", "clean"),
    "file_traceability": (lineage.file_traceability, "bronze"),
    "record_lineage": (lineage.record_lineage, "validated"),
    "record_number_gaps": (lineage.record_number_gaps, "bronze"),
    "late_arrivals": (lineage.late_arrivals, "validated"),
    "file_quality_degradation": (monitoring.degraded_files, "validated"),
    "provider_history_report": (history.version_listing, "history"),
    "attribute_change_log": (history.attribute_changes, "history"),
    "network_status_spans": (history.status_spans, "history"),
    "monthly_network_movement": (history.network_movement, "history"),
    "check_history_intervals": (violations.history_faults, "history"),
    "check_unique_active": (violations.doubly_active_providers, "history"),
    "check_display_names": (violations.nameless_providers, "clean"),
    "audit_report": (_format_row_count_audit, "row_count_audit"),
    "volume_drift": (monitoring.volume_drift, "row_count_audit"),
    "reject_summary_listing": (monitoring.reject_summary_listing, "reject_summary"),
}


def _read_or_empty(store: Store, name: str) -> DataFrame:
    return (
        store[name].read()
        if store[name].exists()
        else _build_empty_tables(store.spark)[name].limit(0)
    )


def _build_empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Apply the pipeline's transformations to an empty feed to derive each table's schema."""
    null_timestamp = timestamp(None)
    bronze = records.to_bronze(sync_columns(spark.range(0), LANDING_SCHEMA))
    validated = records.validate(bronze)
    clean = layers.get_latest_valid_records(validated)
    dimension = layers.to_dimension(clean)
    rejected = layers.rejects(validated, null_timestamp.alias("rejected_at"))
    return {
        "bronze": bronze,
        "validated": validated,
        "rejects": rejected,
        "clean": clean,
        "dimension": dimension,
        "history": PROVIDER_TRACKING.as_versions(dimension, null_timestamp),
        "row_count_audit": audits.row_count_audit(
            {"bronze": bronze}, "", null_timestamp
        ),
        "reject_summary": audits.reject_summary(rejected, null_timestamp),
    }
