"""Replay a stored table through a streaming job, for backfills or recovery testing.

The table is split into a few increments of equal duration. The job stops after each increment and
restarts for the next, recovering only from its checkpoint and its tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit
from pyspark.sql.streaming import DataStreamWriter

from rosterline.functions import microseconds
from rosterline.operators.reshape import union_all
from rosterline.plans import inputs
from rosterline.providers.columns import (
    BRONZE_COLUMNS,
    DIMENSION_COLUMNS,
    FEED,
    LINEAGE_COLUMNS,
    RECORD_KEY,
    TRACKED_COLUMNS,
)
from rosterline.session import SCRATCH_OPTIONS, create_scratch_folder
from rosterline.sources.folders import Folder
from rosterline.sources.store import Store
from rosterline.streaming import writers

INCREMENTS = 3


def replay(
    rows: DataFrame,
    arrival_column: str,
    build_writer: Callable[[str], DataStreamWriter],
) -> None:
    """Replay ``rows`` through a streaming job in increments ordered by ``arrival_column``.

    ``build_writer`` takes the input folder's path and returns the job's stream writer.
    """
    scratch = Folder(rows.sparkSession, create_scratch_folder(rows.sparkSession))
    staging = scratch / "waiting"
    inbox = scratch / "inbox"
    arrival_micros = microseconds(col(arrival_column))
    min_micros, max_micros = rows.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    if min_micros is None:
        rows.write.parquet((staging / "increment=0").path)
    else:
        duration = (max_micros - min_micros) // INCREMENTS + 1
        increment_index = call_function(
            "div", arrival_micros - min_micros, lit(duration)
        )
        writer = rows.withColumn("increment", increment_index).write.options(
            **SCRATCH_OPTIONS
        )
        writer.partitionBy("increment").parquet(staging.path)

    inbox.create()
    for index in range(INCREMENTS):
        increment = staging / f"increment={index}"
        if increment.exists():
            increment.move_to(inbox / str(index))
            build_writer(inbox.path).trigger(
                availableNow=True
            ).start().awaitTermination()


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append incoming deliveries to the bronze log exactly once across re-sends and restarts."""
    store = _replay_feed(spark, data_dir, location, writers.bronze_log)
    return store["bronze"].read().select(*BRONZE_COLUMNS, "loaded_at")


def stream_validate_route(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Validate incoming records and route each to the accepted or rejected table."""
    store = _replay_feed(spark, data_dir, location, writers.routed_records)
    routed_df = union_all(
        store[route].read().withColumn("route", lit(route))
        for route in ("accepted", "rejected")
    )
    record_columns = [
        RECORD_KEY,
        "provider_sk",
        "npi",
        "tin",
        *LINEAGE_COLUMNS,
        "ingested_at",
    ]
    return routed_df.select("route", *record_columns, "reject_reason_text")


def stream_provider_dimension(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain the provider dimension, handling late and out-of-order records."""
    store = _replay_feed(spark, data_dir, location, writers.current_dimension)
    return store["dimension"].read().select(*DIMENSION_COLUMNS)


def stream_provider_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 provider history as daily batches arrive."""
    store = _replay_feed(spark, data_dir, location, writers.provider_history)
    return (
        store["history"]
        .read()
        .select("npi", *TRACKED_COLUMNS, "valid_from", "valid_to")
    )


def stream_file_quality(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update per-file data quality counts incrementally as records arrive."""
    return _replay_feed(spark, data_dir, location, writers.file_quality)[
        "file_quality"
    ].read()


def stream_reject_windows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain each sender's rolling seven-day reject rate by event time."""
    store = _replay_feed(spark, data_dir, location, writers.reject_windows)
    return store["reject_windows"].read().drop("window_key")


def stream_history_lookup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Resolve each incoming point-in-time lookup against the stored history exactly once."""
    store = Store(spark, location)
    history = inputs.table(spark, data_dir, "stored_history")
    replay(
        inputs.table(spark, data_dir, "history_lookups"),
        "requested_at",
        lambda inbox: writers.lookup_answers(
            writers.read_requests(spark, inbox), history, store
        ),
    )
    return store["answers"].read()


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    writer: Callable[[DataFrame, Store], DataStreamWriter],
) -> Store:
    store = Store(spark, location)
    landed_df = inputs.landed(spark, data_dir)
    FEED.require_columns(landed_df)
    replay(
        landed_df,
        "batch_at",
        lambda inbox: writer(writers.read_feed(spark, inbox), store),
    )
    return store
