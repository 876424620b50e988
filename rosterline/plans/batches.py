"""End-to-end batch runs over the landing table, and their quality gate."""

import uuid
from collections.abc import Callable
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from rosterline.batch import RunReport, load_layers, run_batch, utc_now
from rosterline.batch.run import ALERT_TOPIC
from rosterline.functions import timestamp
from rosterline.operators.checks import run_suite, verdict
from rosterline.operators.reshape import union_all
from rosterline.plans import inputs
from rosterline.providers import layers
from rosterline.providers.columns import RECORD_KEY
from rosterline.providers.suites import promotion_checks
from rosterline.session import checkpoint
from rosterline.sources.store import Store
from rosterline.sources.tables import create_literal_df

# Exclusive ``batch_at`` cutoff for each ``daily_batch`` run; the third run replays the second.
RUN_CUTOFFS = (datetime(2026, 2, 1), datetime(2026, 3, 1), datetime(2026, 3, 1), None)
ALERT_RECIPIENTS = ("stewards@alerts.example",)

_SIZE_COLUMNS = {
    "bronze": "bronze_rows",
    "validated": "validated_rows",
    "rejects": "reject_rows",
    "clean": "clean_rows",
    "dimension": "dimension_rows",
    "file_quality": "file_quality_rows",
}
_PROMOTED_SIZE_COLUMNS = {
    "history": "history_rows",
    "row_count_audit": "row_count_audit_rows",
    "reject_summary": "reject_summary_rows",
}
_TABLE_KEYS = {
    "bronze": RECORD_KEY,
    "validated": RECORD_KEY,
    "rejects": RECORD_KEY,
    "clean": "npi",
    "dimension": "npi",
    "file_quality": "provider_quality_key",
}


class _SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a run."""


def daily_batch(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the landing table incrementally and report each run's gate status and row counts."""
    landed = inputs.landed(spark, data_dir)
    store = Store(spark, location)
    count_aliases = _SIZE_COLUMNS | _PROMOTED_SIZE_COLUMNS
    gate_results, snapshots = [], []
    for run_number, cutoff in enumerate(RUN_CUTOFFS, start=1):
        run_input = (
            landed.filter(col("batch_at") < timestamp(cutoff)) if cutoff else landed
        )
        report = _run(run_input, store)
        gate_results.append(
            {"run_number": run_number, "failed_checks": len(report.failed_checks)}
        )
        # Each read is pinned to the table's current snapshot, so counting can wait until the end.
        snapshots += [
            store[name]
            .read()
            .selectExpr(f"{run_number} AS run_number", f"'{name}' AS table_name")
            for name in count_aliases
            if store[name].exists()
        ]

    failed_count = F.max("failed_checks")
    count_exprs = [
        count_if(col("table_name") == name).alias(alias)
        for name, alias in count_aliases.items()
    ]
    gate_results_df = create_literal_df(
        spark, gate_results, "run_number int, failed_checks long"
    )
    return (
        union_all([union_all(snapshots), gate_results_df])
        .groupBy("run_number")
        .agg(
            *count_exprs[: len(_SIZE_COLUMNS)],
            failed_count.alias("failed_checks"),
            when(failed_count == 0, "pass").otherwise("fail").alias("gate_status"),
            *count_exprs[len(_SIZE_COLUMNS) :],
        )
    )


def daily_batch_restart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Simulate two crashes in the latest batch, recover, and report counts by source system."""
    landed = inputs.landed(spark, data_dir)
    store = Store(spark, location)
    is_latest_batch = col("batch_at") == timestamp(
        landed.agg(F.max("batch_at")).first()[0]
    )
    load_layers(landed.filter(~is_latest_batch), store, utc_now())

    for crash_table in ("bronze", "clean", None):
        with suppress(_SimulatedCrash):
            _run(
                landed.filter(is_latest_batch),
                store.location,
                on_loaded=_crash_after(crash_table),
            )

    all_layers = union_all(
        store[name].read().withColumn("table_name", lit(name)) for name in _SIZE_COLUMNS
    )
    return all_layers.groupBy("source_system").agg(
        *[
            count_if(col("table_name") == name).alias(alias)
            for name, alias in _SIZE_COLUMNS.items()
            if name != "file_quality"
        ],
        coalesce(F.sum("total_records"), lit(0)).alias("quality_records"),
        F.max("source_ingested_at").alias("newest_source_ingested_at"),
    )


def full_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the earliest batch, fully refresh all six layers, and count rows and distinct keys."""
    landed = inputs.landed(spark, data_dir)
    store = Store(spark, location)
    earliest_batch_at = timestamp(landed.agg(F.min("batch_at")).first()[0])
    load_layers(landed.filter(col("batch_at") == earliest_batch_at), store, utc_now())
    _run(landed, store, full_refresh=True)

    table_names = create_literal_df(
        spark, [{"table_name": name} for name in _TABLE_KEYS], "table_name string"
    )
    key_dfs = [
        store[name].read().select(lit(name).alias("table_name"), col(key).alias("key"))
        for name, key in _TABLE_KEYS.items()
    ]
    return (
        union_all([table_names, *key_dfs])
        .groupBy("table_name")
        .agg(
            count("key").alias("row_count"),
            count_distinct("key").alias("distinct_keys"),
        )
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures for each promotion check on the layers a full refresh would build."""
    reason_columns = ["reject_reasons", "reject_reason_text"]
    validated = inputs.kept(inputs.validated(spark, data_dir), *reason_columns)
    clean = checkpoint(layers.get_latest_valid_records(validated))
    tables = {
        # Validation preserves every bronze row with its key and lineage, so reuse it for bronze.
        "bronze": validated,
        "validated": validated,
        "rejects": layers.rejects(validated),
        "clean": clean,
        "dimension": layers.to_dimension(clean),
        "file_quality": layers.file_quality(validated),
    }
    return run_suite(promotion_checks(), tables)


def gate_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the quality gate results as the latest run's status and alert payload."""
    runs = inputs.table(spark, data_dir, "load_runs")
    latest_run_id = runs.agg(
        F.max(struct("run_at", "invocation_id"))["invocation_id"]
    ).scalar()
    results = quality_gate(spark, data_dir)
    return verdict(results, latest_run_id, ALERT_TOPIC, ALERT_RECIPIENTS).drop(
        "failed_names"
    )


def _run(feed: DataFrame, location: str | Store, **options) -> RunReport:
    return run_batch(feed, location, str(uuid.uuid4()), utc_now(), **options)


def _crash_after(crash_table: str | None) -> Callable[[str], None]:
    def on_loaded(name: str) -> None:
        if name == crash_table:
            raise _SimulatedCrash(name)

    return on_loaded
