"""Streaming jobs. Each returns a writer: choose a trigger and call ``start``.

Each job keeps its checkpoint in the store, next to its tables. Spark replays a micro-batch if it
could not commit it, so all writes are idempotent. No job uses a watermark, because records must be
processed no matter how late they arrive.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when
from pyspark.sql.streaming import DataStreamWriter

from rosterline.batch import steps, utc_now
from rosterline.batch.record_log import RecordLog, with_content_hash
from rosterline.functions import timestamp
from rosterline.operators.joins import lookup_join, semi_join, anti_join
from rosterline.operators.merges import combine_upsert, upsert
from rosterline.operators.ranking import first_per_key
from rosterline.operators.rules import split_valid
from rosterline.operators.sifting import (
    broadcast_if_small,
    filter_with_late_materialization,
)
from rosterline.operators.versions import is_open
from rosterline.providers import layers, records
from rosterline.providers.columns import (
    CLEAN_COLUMNS,
    DIMENSION_COLUMNS,
    FILE_COLUMNS,
    LANDING_SCHEMA,
    RECORD_KEY,
)
from rosterline.providers.history import PROVIDER_TRACKING, build_versions_by_batch
from rosterline.reports.history import resolve_lookups, build_version_finder
from rosterline.session import checkpoint, scratch_scope, run_concurrently, materialize
from rosterline.sources.store import Store, Table

REQUEST_SCHEMA = "lookup_id long, npi string, as_of timestamp_ntz, requester string, requested_at timestamp_ntz"


def read_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream landed records from the Parquet files that arrive under ``input_dir``."""
    return spark.readStream.schema(LANDING_SCHEMA).parquet(
        input_dir, recursiveFileLookup=True
    )


def read_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream point-in-time requests from the Parquet files that arrive under ``input_dir``."""
    return spark.readStream.schema(REQUEST_SCHEMA).parquet(
        input_dir, recursiveFileLookup=True
    )


def bronze_log(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Append the first record for each lineage key to ``bronze``. Batches must arrive in order.

    Records are deduplicated against the log itself, so re-sent records are ignored indefinitely.
    A batch may span several triggers.
    """

    def append_bronze(micro_batch: DataFrame, epoch_id: int) -> None:
        steps.load_bronze_increment(
            store, materialize(micro_batch), _increment_label(epoch_id)
        )

    return _build_stream_writer(feed, store, "bronze_log", append_bronze)


def routed_records(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Validate incoming records and append each to either ``accepted`` or ``rejected``."""

    def route_records(micro_batch: DataFrame, epoch_id: int) -> None:
        valid, invalid = split_valid(checkpoint(_validate_landed(micro_batch)))
        reason_columns = ("reject_reasons", "reject_reason_text")
        run_concurrently(
            micro_batch.sparkSession,
            lambda: store["accepted"].append(
                valid.select(*CLEAN_COLUMNS), _increment_label(epoch_id)
            ),
            lambda: store["rejected"].append(
                invalid.select(*CLEAN_COLUMNS, *reason_columns),
                _increment_label(epoch_id),
            ),
        )

    return _build_stream_writer(feed, store, "routed_records", route_records)


def current_dimension(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert records into ``clean`` and ``dimension``. Records may arrive in any order.

    Incoming records are ranked against each provider's stored record, so duplicates and
    lower-ranked records have no effect.
    """

    def upsert_providers(micro_batch: DataFrame, _: int) -> None:
        now = timestamp(utc_now())
        incoming = layers.get_latest_valid_records(
            _validate_landed(micro_batch), now.alias("silver_loaded_at")
        )
        candidates = _union_existing_rows(store["clean"], checkpoint(incoming))
        loaded_at = col("silver_loaded_at")
        order_preferring_stored = [*layers.survivor_order(), loaded_at]
        latest = checkpoint(first_per_key(candidates, ["npi"], order_preferring_stored))
        dimension_rows = layers.to_dimension(
            latest, loaded_at, loaded_at.alias("gold_loaded_at")
        )
        run_concurrently(
            micro_batch.sparkSession,
            lambda: store["clean"].merge(latest, upsert, ["npi"]),
            lambda: store["dimension"].merge(dimension_rows, upsert, ["npi"]),
        )

    return _build_stream_writer(feed, store, "current_dimension", upsert_providers)


def provider_history(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain ``history`` as if a snapshot ran after each batch. Batches must arrive in order.

    If a batch spans several triggers, the later ones amend its snapshot. State is kept in
    ``seen_keys`` and in ``leaders``, which holds each provider's latest record. Each table is
    written before the tables it is derived from, so a replayed micro-batch completes any
    remaining writes.
    """
    history = store["history"]
    latest_table = store["leaders"]
    seen_keys = store["seen_keys"]

    def update_history(micro_batch: DataFrame, epoch_id: int) -> None:
        deduplicated = records.drop_resent_records(
            records.to_bronze(materialize(micro_batch))
        )
        new_records = RecordLog(store, "seen_keys").rest_of_batches(deduplicated)
        if history.exists() and new_records.isEmpty():
            return
        if _increment_label(epoch_id) not in latest_table.labels():
            valid, _ = split_valid(records.validate(new_records))
            incoming = valid.select(*CLEAN_COLUMNS, "batch_at")
            candidates = materialize(_union_existing_rows(latest_table, incoming))
            batches = broadcast_if_small(new_records.select("batch_at").distinct())
            _add_snapshots(
                history,
                build_versions_by_batch(candidates),
                batches,
                _increment_label(epoch_id),
            )
            latest_table.merge(
                layers.latest_records(candidates),
                upsert,
                ["npi"],
                label=_increment_label(epoch_id),
            )
        keys = with_content_hash(new_records).select(
            RECORD_KEY, "file_hash", "batch_at", "content_hash"
        )
        seen_keys.append(keys, _increment_label(epoch_id))

    return _build_stream_writer(feed, store, "provider_history", update_history)


def file_quality(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Update ``file_quality`` incrementally while files are still arriving.

    Each micro-batch's counts are added to the stored counts. There are too many files, and they
    stay open too long, to also track them in streaming state.
    """

    def merge_counts(micro_batch: DataFrame, epoch_id: int) -> None:
        counts = layers.file_quality(_validate_landed(micro_batch))
        sum_counts = layers.add_up_file_quality
        store["file_quality"].merge(
            counts,
            combine_upsert,
            FILE_COLUMNS,
            sum_counts,
            label=_increment_label(epoch_id),
        )

    return _build_stream_writer(feed, store, "file_quality", merge_counts)


def reject_windows(feed: DataFrame, store: Store, days: int = 7) -> DataStreamWriter:
    """Maintain ``reject_windows``: the reject rate per source system over sliding windows.

    A window starts every midnight and lasts ``days`` days. Windows use event time, so a late record
    updates the windows it belongs to. Spark's state store holds the running counts, one row per
    source system and day.
    """
    window = F.window("ingested_at", f"{days} days", "1 day")
    rates = (
        _validate_landed(feed)
        .groupBy(window, "source_system")
        .agg(
            count("*").alias("total_records"),
            count_if(~col("is_valid_record")).alias("rejected_records"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "source_system",
            "total_records",
            "rejected_records",
            "rejected_records / total_records AS reject_rate",
        )
    )

    def upsert_windows(updated_windows: DataFrame, _: int) -> None:
        # Struct comparison is null-safe, so windows with a null source system are also replaced.
        keyed = updated_windows.withColumn(
            "window_key", struct("window_start", "source_system")
        )
        store["reject_windows"].merge(checkpoint(keyed), upsert, ["window_key"])

    return _build_stream_writer(
        rates, store, "reject_windows", upsert_windows
    ).outputMode("update")


def lookup_answers(
    requests: DataFrame, history: DataFrame, store: Store
) -> DataStreamWriter:
    """Append one row to ``answers`` per request, deduplicating retries however late they arrive."""
    finder = build_version_finder(history)
    answers = store["answers"]

    def append_answers(micro_batch: DataFrame, _: int) -> None:
        if answers.exists():
            micro_batch = anti_join(micro_batch, answers.read(), ["lookup_id"])
        is_active = col("version.network_status").eqNullSafe("ACTIVE")
        answers.append(
            resolve_lookups(micro_batch, finder).select(
                "lookup_id",
                "requester",
                "npi",
                "as_of",
                "outcome",
                "version.version_id",
                "version.tin",
                "version.network_status",
                when(isnotnull("version"), is_active).alias("in_network"),
            )
        )

    return _build_stream_writer(requests, store, "lookup_answers", append_answers)


def _validate_landed(landed: DataFrame) -> DataFrame:
    return records.validate(records.to_bronze(landed))


def _increment_label(epoch_id: int) -> str:
    return f"increment-{epoch_id}"


def _add_snapshots(
    table: Table, snapshots: DataFrame, batches: DataFrame, label: str
) -> None:
    """Apply snapshots to the history. Closed versions are rewritten only to amend a snapshot.

    Only the snapshots of ``batches``, the batches that just delivered records, can need amending.
    """
    tracking = PROVIDER_TRACKING
    history = table.read_like(snapshots)
    current = history.filter(is_open())
    attributes = struct(*DIMENSION_COLUMNS)
    existing = current.select("npi", "valid_from", attributes.alias("taken"))
    existing = lookup_join(
        existing, batches.toDF("valid_from"), ["valid_from"], "left_semi"
    )
    amended = lookup_join(
        snapshots,
        existing,
        ["npi", "valid_from"],
        "left_semi",
        col("taken") != attributes,
    )
    if not existing.isEmpty() and not amended.isEmpty():
        rolled_back = materialize(tracking.take_back(history, amended))
        new_versions = materialize(tracking.continuation(rolled_back, snapshots))
        table.replace(tracking.close_and_open(rolled_back, new_versions), label)
        return
    new_versions = materialize(tracking.continuation(current, snapshots))
    if not table.exists() or not new_versions.isEmpty():
        table.revise(tracking.close_and_open(current, new_versions), is_open(), label)


def _union_existing_rows(table: Table, incoming: DataFrame) -> DataFrame:
    """Union the incoming rows with the stored rows for the same providers."""
    if not table.exists():
        return incoming
    existing = filter_with_late_materialization(
        table.read_like(incoming), lambda df: semi_join(df, incoming, ["npi"])
    )
    return existing.unionByName(incoming)


def _build_stream_writer(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    def process_with_cleanup(micro_batch: DataFrame, epoch_id: int) -> None:
        with scratch_scope():
            process_batch(micro_batch, epoch_id)

    checkpoint_dir = store.folder("_checkpoints") / name
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir.path)
    return writer.foreachBatch(process_with_cleanup)
