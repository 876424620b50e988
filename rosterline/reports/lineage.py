"""Lineage and reconciliation reports for provider records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    get,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from rosterline.functions import hours_between
from rosterline.operators.counts import count_by
from rosterline.operators.increments import (
    flag_resends,
    high_water_mark,
    find_resent_keys,
)
from rosterline.operators.joins import lookup_join
from rosterline.operators.reshape import union_all
from rosterline.providers.columns import (
    CLEAN_COLUMNS,
    FILE_COLUMNS,
    LINEAGE_COLUMNS,
    PROVIDER_COLUMNS,
    RECORD_KEY,
    TRACKED_COLUMNS,
)
from rosterline.providers.history import PROVIDER_TRACKING, get_survivors_by_batch
from rosterline.providers.layers import (
    display_name,
    latest_records,
    survivor_order,
    get_latest_valid_records,
    to_dimension,
)
from rosterline.providers.records import to_bronze, validate
from rosterline.session import checkpoint, materialize

# Bucket size used to detect gaps in a file's record numbers.
NUMBERS_PER_RANGE = 2**16


def file_traceability(bronze_log: DataFrame) -> DataFrame:
    """Summarize bronze records, source systems and batches per file name, sorted by name."""
    return (
        count_by(bronze_log, [*FILE_COLUMNS, "batch_at"], "records")
        .groupBy("source_file_name")
        .agg(
            F.sum("records").alias("raw_records"),
            count_distinct("source_system").alias("source_systems"),
            count_distinct("batch_at").alias("batches"),
            F.min("batch_at").alias("first_batch_at"),
            F.max("batch_at").alias("last_batch_at"),
        )
        .orderBy("source_file_name")
    )


def record_lineage(log: DataFrame) -> DataFrame:
    """Return each published provider's source file and row, with superseded and reject counts."""
    is_valid = col("is_valid_record")
    provider_stats = log.groupBy("npi").agg(
        (count_if(is_valid) - 1).alias("superseded_records"),
        count_if(~is_valid).alias("rejected_records"),
        count_distinct("source_system").alias("source_systems"),
        F.min("batch_at").alias("first_loaded_at"),
    )
    published = get_latest_valid_records(
        log, col("batch_at").alias("loaded_at")
    ).select(
        "npi", "provider_sk", RECORD_KEY, *LINEAGE_COLUMNS, "ingested_at", "loaded_at"
    )
    return published.join(provider_stats, "npi")


def impacted_providers(log: DataFrame, clean: DataFrame) -> DataFrame:
    """Return providers with valid records loaded after the clean table's high-water mark."""
    watermark = high_water_mark(clean, "silver_loaded_at")
    impacted = (
        log.filter("is_valid_record")
        .withColumn("high_water_mark", watermark)
        .groupBy("npi", "high_water_mark")
        .agg(
            expr("count_if(silver_loaded_at > high_water_mark)").alias(
                "pending_records"
            ),
            count("*").alias("valid_records"),
        )
        .filter("pending_records > 0")
    )
    existing = clean.select("npi", lit(False).alias("is_new"))
    return impacted.join(existing, "npi", "left").fillna({"is_new": True})


def layer_reconciliation(landed: DataFrame) -> DataFrame:
    """Count ignored, rejected, superseded and published records per batch and source system."""
    records = _materialize_validated(landed)
    group_keys = ["batch_at", "source_system"]
    outcome_counts = records.groupBy(group_keys).agg(
        count("*").alias("landed"),
        count_if("is_resend").alias("ignored"),
        expr("count_if(NOT is_resend AND NOT is_valid_record)").alias("rejected"),
    )
    published = count_by(
        get_latest_valid_records(records.filter("NOT is_resend"), "batch_at"),
        group_keys,
        "published",
    )
    superseded = expr("landed - ignored - rejected - published").alias("superseded")
    return (
        lookup_join(outcome_counts, published, group_keys)
        .fillna({"published": 0})
        .select(*group_keys, "landed", "ignored", "rejected", superseded, "published")
    )


def merge_activity(landed: DataFrame) -> DataFrame:
    """Count inserts and updates per batch and table, as if each batch ran separately."""
    records = _materialize_validated(landed)

    has_inserts = col("bronze_inserted") > 0
    first_insert_at = F.min(when(has_inserts, col("batch_at"))).over(
        Window.partitionBy(*FILE_COLUMNS)
    )
    by_file = (
        records.groupBy(*FILE_COLUMNS, "batch_at")
        .agg(
            expr("count_if(NOT is_resend)").alias("bronze_inserted"),
            expr("count_if(NOT is_resend AND NOT is_valid_record)").alias(
                "rejects_inserted"
            ),
        )
        .withColumn("is_first", col("batch_at") == first_insert_at)
    )
    is_file_upsert = (
        has_inserts & isnotnull("source_system") & isnotnull("source_file_name")
    )
    by_file = by_file.withColumns(
        {
            "files_inserted": is_file_upsert & col("is_first"),
            "files_updated": is_file_upsert & ~col("is_first"),
        }
    )

    survivors = get_survivors_by_batch(
        records.filter("is_valid_record AND NOT is_resend")
    )
    current_state = struct(*TRACKED_COLUMNS)
    previous_state = col("before")
    by_provider = (
        to_dimension(survivors, "batch_at")
        .withColumn(
            "before",
            lag(current_state).over(Window.partitionBy("npi").orderBy("batch_at")),
        )
        .select(
            "batch_at",
            previous_state.isNull().alias("providers_inserted"),
            previous_state.isNotNull().alias("providers_updated"),
            (~previous_state.eqNullSafe(current_state)).alias("versions_opened"),
            (previous_state != current_state).alias("versions_closed"),
        )
    )

    measures = [
        "bronze_inserted",
        "rejects_inserted",
        "providers_inserted",
        "providers_updated",
        "files_inserted",
        "files_updated",
        "versions_opened",
        "versions_closed",
    ]
    totals = [coalesce(F.sum(col(m).cast("long")), lit(0)).alias(m) for m in measures]
    return union_all([by_file, by_provider]).groupBy("batch_at").agg(*totals)


def diff_full_refresh(landed: DataFrame) -> DataFrame:
    """Return providers that a full refresh would add or change by including re-sent records.

    Compares each provider's top-ranked re-sent and previously loaded records in a single pass.
    """
    valid = _with_resends_flagged(landed).filter("is_valid_record")
    precedence_window = Window.partitionBy("npi").orderBy(
        *survivor_order(), "is_resend"
    )
    rebuilt = struct(*TRACKED_COLUMNS, "ingested_at")
    incremental = col("kept")
    changed = when(
        incremental.isNotNull(), PROVIDER_TRACKING.changed_columns(incremental, rebuilt)
    )
    return (
        latest_records(valid, per=["npi", "is_resend"])
        .withColumn("provider_display_name", display_name())
        .withColumns(
            {
                "place": row_number().over(precedence_window),
                "kept": lead(rebuilt).over(precedence_window),
            }
        )
        .filter("place = 1 AND is_resend")
        .select(
            "npi",
            when(incremental.isNull(), "added")
            .otherwise("changed")
            .alias("difference"),
            changed.alias("changed_columns"),
            incremental["ingested_at"].alias("incremental_ingested_at"),
            col("ingested_at").alias("rebuilt_ingested_at"),
        )
        .filter("difference = 'added' OR changed_columns <> ''")
    )


def late_arrivals(log: DataFrame) -> DataFrame:
    """Return valid records loaded in a later batch than a newer record for the same provider."""
    columns = ["npi", RECORD_KEY, *LINEAGE_COLUMNS, "batch_at", "ingested_at"]
    timestamped = checkpoint(
        log.filter("is_valid_record AND ingested_at IS NOT NULL").select(columns)
    )
    batch_window = Window.partitionBy("npi").orderBy("batch_at")
    earlier_batches_window = batch_window.rowsBetween(Window.unboundedPreceding, -1)
    late_batches = (
        timestamped.groupBy("npi", "batch_at")
        .agg(F.min("ingested_at").alias("oldest"), F.max("ingested_at").alias("newest"))
        .withColumn("newest_known_at", F.max("newest").over(earlier_batches_window))
        .filter("oldest < newest_known_at")
    )
    ingested_at = col("ingested_at")
    watermark = col("newest_known_at")
    late = lookup_join(
        timestamped, late_batches, ["npi", "batch_at"], "inner", ingested_at < watermark
    )
    return late.select(
        *columns, watermark, hours_between(ingested_at, watermark).alias("hours_behind")
    )


def find_ignored_corrections(landed: DataFrame) -> DataFrame:
    """Return re-sent records whose content matches no loaded record with the same lineage key.

    Only records with re-sent keys are standardized and compared.
    """
    bronze = to_bronze(landed)
    resent = lookup_join(
        bronze,
        find_resent_keys(bronze, [RECORD_KEY], "batch_at"),
        [RECORD_KEY],
        "inner",
    )
    columns = [
        RECORD_KEY,
        *LINEAGE_COLUMNS,
        "npi",
        "first_batch_at",
        "batch_at",
        "is_valid_record",
    ]
    records = checkpoint(
        validate(resent).select(*columns, struct(*PROVIDER_COLUMNS).alias("content"))
    )
    join_keys = [RECORD_KEY, "content"]
    loaded = records.filter("batch_at = first_batch_at").select(join_keys).distinct()
    ignored = records.filter("batch_at > first_batch_at")
    return lookup_join(ignored, loaded, join_keys, "left_anti").select(columns)


def record_number_gaps(bronze: DataFrame) -> DataFrame:
    """Return the gaps in each file's record numbers, between 1 and the file's maximum.

    Numbers are bucketed and sorted per bucket, so a large file is spread across many tasks. A
    second pass over only the bucket boundaries finds the gaps between buckets.
    """
    record_number = col("source_record_number")
    buckets = (
        bronze.dropna(subset=list(FILE_COLUMNS))
        .filter(record_number > 0)
        .groupBy(*FILE_COLUMNS, floor(record_number / NUMBERS_PER_RANGE).alias("range"))
        .agg(sort_array(collect_set(record_number)).alias("numbers"))
    )
    adjacent_pairs = transform(
        "numbers",
        lambda number, index: struct(
            get("numbers", index - 1).alias("below"), number.alias("above")
        ),
    )
    within_buckets = buckets.select(*FILE_COLUMNS, inline(adjacent_pairs))
    file_window = Window.partitionBy(*FILE_COLUMNS).orderBy("range")
    between_buckets = buckets.select(
        *FILE_COLUMNS,
        "range",
        array_min("numbers").alias("above"),
        array_max("numbers").alias("top"),
    ).select(
        *FILE_COLUMNS, lag("top", default=0).over(file_window).alias("below"), "above"
    )
    return (
        within_buckets.unionByName(between_buckets)
        .filter("above - below > 1")
        .selectExpr(
            *FILE_COLUMNS,
            "below + 1 AS gap_start",
            "above - 1 AS gap_end",
            "bigint(above - below - 1) AS missing_records",
        )
    )


def _with_resends_flagged(landed: DataFrame) -> DataFrame:
    return validate(flag_resends(to_bronze(landed), [RECORD_KEY], "batch_at"))


def _materialize_validated(landed: DataFrame) -> DataFrame:
    validated = _with_resends_flagged(landed)
    return materialize(
        validated.select(*CLEAN_COLUMNS, "is_valid_record", "is_resend", "batch_at")
    )
