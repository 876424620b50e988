"""Simulated operational workflows on a store: individual commands, reports and recovery."""

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from rosterline import batch
from rosterline.batch.steps import record_audit
from rosterline.functions import timestamp
from rosterline.operators.reshape import union_all
from rosterline.operators.sifting import split_by_keys
from rosterline.plans import inputs
from rosterline.providers import audits, layers, records
from rosterline.providers.columns import RECORD_KEY, STANDARDIZED_COLUMNS
from rosterline.reports.stored import report
from rosterline.session import checkpoint
from rosterline.sources.store import Store
from rosterline.sources.tables import create_literal_df

FEBRUARY, MARCH, APRIL = (datetime(2026, month, 1) for month in (2, 3, 4))

# Commands in the simulated runbook, with run timestamps one hour apart.
RUNBOOK = "build snapshot build gate audit freshness build gate snapshot snapshot audit freshness"

_COUNTED_TABLES = (
    "bronze",
    "dimension",
    "history",
    "row_count_audit",
    "reject_summary",
)


def runbook_commands(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run batch steps as separate commands and return the result and row counts after each."""
    store = Store(spark, location)
    snapshots = iter(_get_monthly_snapshots(inputs.landed(spark, data_dir)))
    results, table_dfs = [], []
    for step, command in enumerate(RUNBOOK.split(), start=1):
        if command == "build":
            landed = next(snapshots)
        result = _run_command(command, landed, store, APRIL + timedelta(hours=step))
        results.append({"step": step, "command": command, **result})
        # Each read is a snapshot of the table, so all row counts can be computed at the end.
        table_dfs += [
            store[name].read().selectExpr(f"{step} AS step", f"'{name}' AS table_name")
            for name in _COUNTED_TABLES
            if store[name].exists()
        ]

    schema = "step int, command string, status string, failed_checks long"
    result_aggs = [
        F.max(name).alias(name) for name in ("command", "status", "failed_checks")
    ]
    count_aggs = [
        count_if(col("table_name") == name).alias(f"{name}_rows")
        for name in _COUNTED_TABLES
    ]
    combined = union_all(
        [union_all(table_dfs), create_literal_df(spark, results, schema)]
    )
    return combined.groupBy("step").agg(*result_aggs, *count_aggs)


def store_reports(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load three batches, then report each provider's source and history from stored tables."""
    store = Store(spark, location)
    snapshots = _get_monthly_snapshots(inputs.landed(spark, data_dir))
    for snapshot, run_at in zip(snapshots, (FEBRUARY, MARCH, APRIL)):
        batch.run_batch(snapshot, store, _generate_run_id(), run_at)
    return report(spark, "provider_overview", store.location)


def reject_summary_listing(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Audit the rejects before and after a rebuild, and list the stored summary newest first."""
    store = Store(spark, location)
    rejects = layers.rejects(inputs.validated(spark, data_dir), "batch_at")
    rejects = checkpoint(rejects.select(*audits.REJECT_GROUP_COLUMNS, "batch_at"))
    is_before_march = col("batch_at") < timestamp(MARCH)
    for batch_filter, run_at in ((is_before_march, MARCH), (~is_before_march, APRIL)):
        summary = audits.reject_summary(rejects.filter(batch_filter), timestamp(run_at))
        record_audit(store, "reject_summary", summary)
    return report(spark, "reject_summary_listing", store.location)


def gate_recovery(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine records that fail the quality gate, rerun, and return each record's status."""
    store = Store(spark, location)
    landed = inputs.landed(spark, data_dir)
    batch.load_layers(landed, store, batch.utc_now())
    _require_passed(batch.recover(store, _generate_run_id(), batch.utc_now()))
    _require_passed(batch.run_batch(landed, store, _generate_run_id(), batch.utc_now()))

    published, unpublished = split_by_keys(
        store["validated"].read(), store["clean"].read(), [RECORD_KEY]
    )
    remaining = union_all(
        [published.withColumn("is_published", lit(True)), unpublished]
    )
    status_dfs = [remaining.withColumn("quarantine_reason", lit(None).cast("string"))]
    if store["quarantine"].exists():
        status_dfs.append(records.standardize(store["quarantine"].read()))
    result = union_all(status_dfs).select(
        *STANDARDIZED_COLUMNS, "quarantine_reason", "is_published"
    )
    return result.fillna({"is_published": False})


def corrections_reload(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Reload ignored corrections under new file names and return the outcome of each."""
    store = Store(spark, location)
    landed = inputs.landed(spark, data_dir)
    batch.load_layers(landed, store, batch.utc_now())
    return batch.reload_corrections(landed, store, batch.utc_now())


def _get_monthly_snapshots(landed: DataFrame) -> list[DataFrame]:
    """Return snapshots of the landing table as of February 1, March 1 and now."""
    return [
        *(landed.filter(landed.batch_at < timestamp(end)) for end in (FEBRUARY, MARCH)),
        landed,
    ]


def _run_command(
    command: str, landed: DataFrame, store: Store, run_at: datetime
) -> dict:
    match command:
        case "build":
            batch.load_layers(landed, store, run_at)
        case "snapshot":
            batch.take_snapshot(store, run_at)
        case "audit":
            batch.write_audits(store, _generate_run_id(), run_at)
        case "freshness":
            return {"status": batch.check_freshness(landed, run_at).status}
        case "gate":
            failed = batch.run_gate(store, _generate_run_id()).failed_checks
            return {
                "status": "fail" if failed else "pass",
                "failed_checks": len(failed),
            }
    return {}


def _require_passed(run_report: batch.RunReport) -> None:
    if not run_report.passed:
        raise RuntimeError(
            f"the recovered store fails {', '.join(run_report.failed_checks)}"
        )


def _generate_run_id() -> str:
    return str(uuid.uuid4())
