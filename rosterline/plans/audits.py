"""Audit, lineage and load monitoring jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rosterline.batch import utc_now
from rosterline.batch.steps import record_audit
from rosterline.functions import timestamp
from rosterline.operators.checks import run_suite
from rosterline.plans import inputs
from rosterline.providers import audits, layers, records
from rosterline.providers.suites import audit_checks
from rosterline.reports import lineage, monitoring
from rosterline.sources.store import Store

log = logging.getLogger(__name__)


def row_count_audit(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Record the row counts of the five audited tables after each scheduled run."""
    store = Store(spark, location)
    _record_audit_and_warn(store, "row_count_audit", _past_audits(spark, data_dir))
    return store["row_count_audit"].read()


def reject_summary(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write reject counts by file and reasons, then refresh them with the latest batch."""
    store = Store(spark, location)
    rejects = layers.rejects(inputs.validated(spark, data_dir), "batch_at")
    for run_rejects, run_at in inputs.iter_last_two_runs(
        rejects.select(*audits.REJECT_GROUP_COLUMNS, "batch_at"), data_dir
    ):
        _record_audit_and_warn(
            store, "reject_summary", audits.reject_summary(run_rejects, run_at)
        )
    return store["reject_summary"].read().drop("audited_at")


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the audited row counts for each run, newest first."""
    return monitoring.format_audit_report(
        _past_audits(spark, data_dir), "invocation_id", "model_name"
    )


def audit_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures for the six checks on the two audit tables, which the quality gate skips."""
    rejects = layers.rejects(inputs.validated(spark, data_dir))
    tables = {
        "row_count_audit": _past_audits(spark, data_dir),
        "reject_summary": audits.reject_summary(rejects, timestamp(utc_now())),
    }
    return run_suite(audit_checks(), tables)


def volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare audited row counts with previous and baseline growth, newest run first."""
    return monitoring.volume_drift(_past_audits(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the landing table and each source system as fresh, late or overdue for each run."""
    return monitoring.freshness_by_run(
        inputs.table(spark, data_dir, "raw_provider"),
        inputs.table(spark, data_dir, "load_runs"),
    )


def file_quality_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files whose reject rate is well above their source system's recent baseline."""
    return monitoring.degraded_files(inputs.validated(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw columns by source system: completeness, padding, cardinality and length."""
    return monitoring.column_profile(inputs.landed(spark, data_dir))


def file_traceability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records were loaded into bronze for each file name, and when."""
    return lineage.file_traceability(
        records.drop_resent_records(inputs.bronze(spark, data_dir))
    )


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each published provider to its source file and row, and count superseded records."""
    return lineage.record_lineage(inputs.kept(inputs.log(spark, data_dir), "batch_at"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed record counts across layers by batch and source system."""
    return lineage.layer_reconciliation(inputs.landed(spark, data_dir))


def merge_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes per batch and table to expose no-op replays and churn."""
    return lineage.merge_activity(inputs.landed(spark, data_dir))


def rebuild_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the providers that a full refresh would add or change."""
    return lineage.diff_full_refresh(inputs.landed(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List valid records that were never published because a newer record arrived first."""
    return lineage.late_arrivals(inputs.log(spark, data_dir))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List corrections ignored because their file name and row number were already loaded."""
    return lineage.find_ignored_corrections(inputs.landed(spark, data_dir))


def record_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing record numbers in each file."""
    return lineage.record_number_gaps(inputs.bronze(spark, data_dir))


def _past_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = inputs.table(spark, data_dir, "load_runs")
    return audits.backfill_row_count_audits(inputs.log(spark, data_dir), runs)


def _record_audit_and_warn(store: Store, table_name: str, df: DataFrame) -> None:
    if failed_checks := record_audit(store, table_name, df):
        log.warning("audit checks failed: %s", ", ".join(failed_checks))
