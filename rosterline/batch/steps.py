"""Load steps, one per stored table. Each step is atomic and idempotent."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull

from rosterline.batch.catch_up import load_incremental
from rosterline.batch.record_log import RecordLog
from rosterline.functions import timestamp
from rosterline.operators.checks import failed_checks, run_suite
from rosterline.operators.increments import fail_on_backdated
from rosterline.operators.merges import combine_upsert, delete_insert, upsert
from rosterline.operators.reshape import union_all
from rosterline.operators.schemas import compare_schemas, has_column
from rosterline.operators.versions import is_open
from rosterline.providers import layers, records
from rosterline.providers.columns import (
    BRONZE_COLUMNS,
    FILE_COLUMNS,
    FILE_QUALITY_COLUMNS,
    RECORD_KEY,
    VALIDATED_COLUMNS,
)
from rosterline.providers.history import PROVIDER_TRACKING, get_history_tracking
from rosterline.providers.suites import audit_checks
from rosterline.session import materialize
from rosterline.sources.store import Store, Table


def load_bronze(
    store: Store, feed: DataFrame, loaded_at: Column, rebuild: bool = False
) -> None:
    """Append the records whose lineage key is neither stored nor in an earlier batch of the feed.

    Keys in ``quarantine`` count as stored. A feed without ``batch_at`` is treated as one batch. A
    replay writes nothing. A rebuild loads every record, including resent ones.
    """
    table = store["bronze"]
    incoming_df = _as_bronze(feed, loaded_at)
    if rebuild:
        table.replace(incoming_df)
        return
    new_df = incoming_df
    existing_dfs = (
        RecordLog(store, name).known_records(incoming_df)
        for name in ("bronze", "quarantine")
    )
    if existing_keys := [
        df.select(RECORD_KEY, "file_hash") for df in existing_dfs if df is not None
    ]:
        new_df = records.exclude_known_records(incoming_df, union_all(existing_keys))
    if (
        table.exists()
        and not compare_schemas(table.read().schema, new_df.schema)
        and new_df.isEmpty()
    ):
        return
    _append_in_time_order(table, records.drop_resent_records(new_df), "loaded_at")


def load_bronze_increment(store: Store, micro_batch: DataFrame, label: str) -> None:
    """Like ``load_bronze``, but for labelled micro-batches, which may split a feed batch."""
    incoming_df = records.drop_resent_records(_as_bronze(micro_batch, col("batch_at")))
    new_df = RecordLog(store, "bronze").rest_of_batches(incoming_df)
    if not store["bronze"].exists() or not new_df.isEmpty():
        _append_in_time_order(
            store["bronze"], new_df, "loaded_at", label, same_time_is_fine=True
        )


def load_validated(
    table: Table, bronze: DataFrame, loaded_at: Column, rebuild: bool = False
) -> None:
    """Validate and append the bronze records that are not yet in the table.

    Each key enters bronze in only one load, so the ``loaded_at`` watermark identifies new records
    without a join against the stored keys.
    """
    load_incremental(
        table,
        bronze,
        loaded_at="loaded_at",
        mark="loaded_at",
        derive=lambda df: records.validate(df).select(
            *VALIDATED_COLUMNS,
            "reject_reason_text",
            "batch_at",
            "loaded_at",
            loaded_at.alias("silver_loaded_at"),
        ),
        absorb=lambda df: _append_in_time_order(table, df, "silver_loaded_at"),
        rebuild=rebuild,
    )


def load_rejects(
    table: Table, validated: DataFrame, run_at: Column, rebuild: bool = False
) -> None:
    """Append new invalid records with a ``rejected_at`` timestamp."""
    load_incremental(
        table,
        validated,
        loaded_at="silver_loaded_at",
        mark="silver_loaded_at",
        derive=lambda df: layers.rejects(
            df, "silver_loaded_at", run_at.alias("rejected_at")
        ),
        absorb=table.append,
        rebuild=rebuild,
    )


def load_clean(table: Table, validated: DataFrame, rebuild: bool = False) -> None:
    """Upsert the surviving record for each provider with newly validated records.

    The stored survivor already outranks all older records, so new records are compared only with
    it and the log is not rescanned.
    """
    load_incremental(
        table,
        validated,
        loaded_at="silver_loaded_at",
        mark="silver_loaded_at",
        derive=lambda df: layers.get_latest_valid_records(df, "silver_loaded_at"),
        absorb=lambda df: table.merge(
            df, combine_upsert, ["npi"], layers.latest_records
        ),
        rebuild=rebuild,
    )


def load_dimension(
    table: Table, clean: DataFrame, run_at: Column, rebuild: bool = False
) -> None:
    """Upsert providers with a new surviving record. The others keep their ``gold_loaded_at``."""
    load_incremental(
        table,
        clean,
        loaded_at="silver_loaded_at",
        mark="silver_loaded_at",
        derive=lambda df: layers.to_dimension(
            df, "silver_loaded_at", run_at.alias("gold_loaded_at")
        ),
        absorb=lambda df: table.merge(df, upsert, ["npi"]),
        rebuild=rebuild,
    )


def load_file_quality(
    table: Table, validated: DataFrame, run_at: Column, rebuild: bool = False
) -> None:
    """Upsert per-file quality metrics, adding newly validated records to the stored counts.

    Files are matched on source system and file name, because their hashed keys can collide. If a
    stored metric is missing, for example after a schema change, all files are recomputed.
    """

    def aggregate_metrics(partial_metrics: DataFrame) -> DataFrame:
        return layers.add_up_file_quality(
            partial_metrics,
            max_silver_loaded_at=F.max("max_silver_loaded_at"),
            gold_loaded_at=run_at,
        )

    load_incremental(
        table,
        validated,
        loaded_at="silver_loaded_at",
        mark="max_silver_loaded_at",
        derive=lambda df: layers.file_quality(
            df, max_silver_loaded_at=F.max("silver_loaded_at"), gold_loaded_at=run_at
        ),
        absorb=lambda df: table.merge(
            df, combine_upsert, FILE_COLUMNS, aggregate_metrics
        ),
        rebuild=rebuild
        or (table.exists() and _has_nulls(table.read(), FILE_QUALITY_COLUMNS)),
    )


def snapshot_history(table: Table, dimension: DataFrame, snapshot_at: datetime) -> None:
    """Atomically close changed SCD Type 2 versions and open new ones. No-op if nothing changed.

    Previously closed versions are neither read nor rewritten. Changes must be later than every
    stored version. New dimension columns are added to the history, and none are ever dropped.
    """
    history = PROVIDER_TRACKING.as_versions(dimension, timestamp(snapshot_at)).limit(0)
    is_schema_current = (
        table.exists()
        and not compare_schemas(table.read().schema, history.schema).added
    )
    if table.exists():
        history = union_all([table.read().filter(is_open()), history])
    tracking = get_history_tracking(history)
    changes = tracking.changes(history, dimension, snapshot_at)
    new_versions = materialize(fail_on_backdated(changes, history, "valid_from"))
    if not is_schema_current or not new_versions.isEmpty():
        table.revise(tracking.close_and_open(history, new_versions), is_open())


def record_audit(store: Store, name: str, audit_df: DataFrame) -> list[str]:
    """Write audit rows, replacing those with the same ``audit_key``; return the failed checks."""
    table = store[name]
    table.merge(audit_df, delete_insert, ["audit_key"])
    return failed_checks(run_suite({name: audit_checks()[name]}, {name: table.read()}))


def _as_bronze(feed: DataFrame, loaded_at: Column) -> DataFrame:
    batch_at = col("batch_at") if has_column(feed, "batch_at") else loaded_at
    return records.to_bronze(feed).select(
        *BRONZE_COLUMNS,
        "file_hash",
        batch_at.alias("batch_at"),
        loaded_at.alias("loaded_at"),
    )


def _append_in_time_order(
    table: Table,
    df: DataFrame,
    time_column: str,
    label: str | None = None,
    **options: bool,
) -> None:
    """Append to a log, failing on rows backdated relative to its latest non-empty part."""
    non_empty_parts = (
        part for part in map(table.read, reversed(table.parts())) if not part.isEmpty()
    )
    if (latest_part := next(non_empty_parts, None)) is not None:
        df = fail_on_backdated(df, latest_part, time_column, **options)
    table.append(df, label)


def _has_nulls(df: DataFrame, columns: Sequence[str]) -> bool:
    if not all(has_column(df, name) for name in columns):
        return True
    return not df.filter(greatest(*map(isnull, columns))).isEmpty()
