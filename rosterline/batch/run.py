"""Batch orchestration: load, validate, publish, run the quality gate, write history and audits.

Each stage is also a standalone entry point. Stages share state only through the store.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rosterline.batch import steps
from rosterline.functions import timestamp
from rosterline.operators.checks import run_suite, verdict
from rosterline.providers import audits
from rosterline.providers.columns import FEED
from rosterline.providers.suites import promotion_checks
from rosterline.reports.monitoring import FEED_FRESHNESS
from rosterline.session import run_concurrently
from rosterline.sources.store import Store

LAYERS = ("bronze", "validated", "rejects", "clean", "dimension", "file_quality")
ALERT_TOPIC = "Provider"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """The outcome of a batch run.

    Checks are named ``table.column.check``. ``alert`` is the quality gate result as a JSON payload
    for a notification service; it is not sent automatically.
    """

    run_id: str
    failed_checks: list[str]
    failed_audit_checks: list[str]
    alert: str

    @property
    def passed(self) -> bool:
        """Whether the run passed the quality gate."""
        return not self.failed_checks


@dataclass(frozen=True)
class FreshnessReport:
    """Whether the feed is fresh (pass), late (warn) or overdue (error)."""

    status: str
    newest: datetime | None
    age_seconds: float | None

    @property
    def passed(self) -> bool:
        """Whether the feed is not overdue."""
        return self.status != "error"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def run_batch(
    feed: DataFrame,
    location: str | Store,
    run_id: str,
    run_at: datetime,
    *,
    full_refresh: bool = False,
    strict: bool = False,
    alert_to: Sequence[str] = (),
    on_loaded: Callable[[str], None] | None = None,
) -> RunReport:
    """Load a feed into the tables stored at ``location`` and run the quality gate.

    The feed may contain records that are already loaded. A run with new records needs a later
    ``run_at`` than all previous runs. Safe to rerun after a crash.

    A gate failure does not roll back the load or block later runs; it only skips the history
    snapshot and the audits.

    :param full_refresh: rebuild the six layers from this feed alone, preserving history and audits.
    :param strict: reject the entire feed if any value violates its declared length or type.
    :param alert_to: the recipients to list in the report's alert.
    :param on_loaded: called with each layer's name as soon as that table is up to date.
    """
    log.info("run %s started", run_id)
    if strict:
        FEED.enforce(feed)
    store = (
        location if isinstance(location, Store) else Store(feed.sparkSession, location)
    )
    load_layers(feed, store, run_at, full_refresh=full_refresh, on_loaded=on_loaded)
    report = run_gate(store, run_id, alert_to)
    if not report.passed:
        return report
    if not full_refresh:
        _, failed_audits = run_concurrently(
            store.spark,
            lambda: take_snapshot(store, run_at),
            lambda: write_audits(store, run_id, run_at),
        )
        report = replace(report, failed_audit_checks=failed_audits)
    log.info("run %s succeeded", run_id)
    return report


def load_layers(
    feed: DataFrame,
    store: Store,
    run_at: datetime,
    *,
    full_refresh: bool = False,
    on_loaded: Callable[[str], None] | None = None,
) -> None:
    """Load the six bronze, silver and gold tables without running quality checks.

    A full refresh is marked as pending in the store until it completes. If it fails partway, the
    next run of any kind rebuilds the downstream layers from bronze, so old and new data never mix.
    """
    FEED.require_columns(feed)
    if full_refresh:
        mark_rebuild_pending(store, run_at)
    steps.load_bronze(store, feed, timestamp(run_at), full_refresh)
    _notify_loaded("bronze", on_loaded)
    load_downstream_layers(store, run_at, on_loaded)


def mark_rebuild_pending(store: Store, run_at: datetime) -> None:
    """Mark all downstream layers as needing a rebuild, before bronze is overwritten."""
    marker_df = store.spark.range(1, numPartitions=1).select(
        timestamp(run_at).alias("started_at")
    )
    store["unfinished_refresh"].replace(marker_df)


def load_downstream_layers(
    store: Store, run_at: datetime, on_loaded: Callable[[str], None] | None = None
) -> None:
    """Update the five layers downstream of bronze."""
    run_ts = timestamp(run_at)
    rebuild_marker = store["unfinished_refresh"]
    rebuild = rebuild_marker.exists() and not rebuild_marker.read().isEmpty()

    def load_layer(name: str, step: Callable, *args) -> DataFrame:
        step(store[name], *args)
        _notify_loaded(name, on_loaded)
        return store[name].read()

    def publish_providers() -> None:
        clean = load_layer("clean", steps.load_clean, validated, rebuild)
        load_layer("dimension", steps.load_dimension, clean, run_ts, rebuild)

    validated = load_layer(
        "validated", steps.load_validated, store["bronze"].read(), run_ts, rebuild
    )
    run_concurrently(
        store.spark,
        publish_providers,
        lambda: load_layer("rejects", steps.load_rejects, validated, run_ts, rebuild),
        lambda: load_layer(
            "file_quality", steps.load_file_quality, validated, run_ts, rebuild
        ),
    )
    if rebuild:
        rebuild_marker.replace(rebuild_marker.read().limit(0))


def run_gate(store: Store, run_id: str, alert_to: Sequence[str] = ()) -> RunReport:
    """Run the promotion checks on the stored layers. Nothing is written."""
    results = run_suite(
        promotion_checks(), {name: store[name].read() for name in LAYERS}
    )
    gate_result = verdict(results, lit(run_id), ALERT_TOPIC, alert_to).first()
    if gate_result.failed_checks:
        log.error("run %s failed the quality gate: %s", run_id, gate_result.failures)
    return RunReport(run_id, gate_result.failed_names, [], gate_result.payload)


def take_snapshot(store: Store, snapshot_at: datetime) -> None:
    """Snapshot the stored dimension into the history table, regardless of the quality gate."""
    steps.snapshot_history(store["history"], store["dimension"].read(), snapshot_at)


def write_audits(store: Store, run_id: str, audited_at: datetime) -> list[str]:
    """Write both audit tables from the stored layers and return the failed audit checks."""
    tables = {name: store[name].read() for name in audits.AUDITED_TABLES}
    row_counts = audits.row_count_audit(tables, run_id, timestamp(audited_at))
    reject_summary = audits.reject_summary(tables["rejects"], timestamp(audited_at))
    row_count_failures, summary_failures = run_concurrently(
        store.spark,
        lambda: steps.record_audit(store, "row_count_audit", row_counts),
        lambda: steps.record_audit(store, "reject_summary", reject_summary),
    )
    if failed_checks := row_count_failures + summary_failures:
        log.warning(
            "run %s left audit checks failing: %s", run_id, ", ".join(failed_checks)
        )
    return failed_checks


def check_freshness(
    landing_df: DataFrame, now: datetime | None = None
) -> FreshnessReport:
    """Check the age of the latest landing record as of ``now`` (default: the current time)."""
    freshness = FEED_FRESHNESS.of_table(
        landing_df, "ingested_at", now or utc_now()
    ).first()
    return FreshnessReport(freshness.status, freshness.newest, freshness.age_seconds)


def _notify_loaded(name: str, on_loaded: Callable[[str], None] | None) -> None:
    log.info("%s is up to date", name)
    if on_loaded:
        on_loaded(name)
