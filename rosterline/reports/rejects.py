"""Reject reports for data stewards: triage, downstream impact and suggested fixes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_overlap,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    desc,
    every,
    explode,
    expr,
    flatten,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
    unix_date,
    weekday,
    when,
)

from rosterline.functions import days_between, is_blank
from rosterline.operators.counts import count_by
from rosterline.operators.joins import lookup_join
from rosterline.operators.ranking import number_rows
from rosterline.operators.reshape import union_all
from rosterline.operators.rules import REASON_SEPARATOR, reason_codes, split_valid
from rosterline.providers.audits import REJECT_GROUP_COLUMNS
from rosterline.providers.columns import LINEAGE_COLUMNS, RECORD_KEY
from rosterline.providers.layers import display_name
from rosterline.session import checkpoint


def drilldown(rejects: DataFrame) -> DataFrame:
    """Count rejects per file and reason combination, largest first; ties share a rank."""
    groups = count_by(rejects, REJECT_GROUP_COLUMNS, "rejected_records")
    numbered = number_rows(
        groups, [desc("rejected_records"), *REJECT_GROUP_COLUMNS], "position"
    )
    # Safe to broadcast: n rejects have at most sqrt(2n) distinct group sizes (1.4M for a trillion).
    ranks = numbered.groupBy("rejected_records").agg(
        F.min("position").alias("size_rank")
    )
    ranked = numbered.join(broadcast(ranks), "rejected_records")
    return ranked.select(*groups.columns, "size_rank")


def get_reject_count_changes(rejects: DataFrame, runs: DataFrame) -> DataFrame:
    """Return, for each run, the reject groups that appeared or grew since the previous run.

    A run has an ``invocation_id`` and covers rejects with ``rejected_at`` up to its ``run_at``.
    Rejects are scanned once. Timestamps are then mapped to runs using one row per load and per run.
    """
    run_window = Window.orderBy("run_at", "invocation_id")
    previous_id = lag("invocation_id").over(run_window).alias("previous_invocation_id")
    run = struct("run_at", "invocation_id", previous_id).alias("run")
    load_counts = checkpoint(
        count_by(rejects, [*REJECT_GROUP_COLUMNS, "rejected_at"], "records")
    )
    timeline = union_all(
        [
            load_counts.select("rejected_at").distinct(),
            runs.select(run, runs.run_at.alias("rejected_at")),
        ]
    )
    next_run = F.min("run").over(Window.orderBy(desc("rejected_at")))
    run_lookup = (
        timeline.withColumn("seen_by", next_run)
        .filter("run IS NULL")
        .drop("run")
        .dropna()
    )

    count_change = F.sum("records")
    running_total = F.sum(count_change).over(
        Window.partitionBy(*REJECT_GROUP_COLUMNS).orderBy("seen_by")
    )
    return (
        lookup_join(load_counts, run_lookup, ["rejected_at"], "inner")
        .groupBy("seen_by", *REJECT_GROUP_COLUMNS)
        .agg(
            running_total.alias("rejected_record_count"),
            count_change.alias("count_change"),
        )
        .selectExpr(
            "seen_by.invocation_id",
            "seen_by.run_at",
            "seen_by.previous_invocation_id",
            *REJECT_GROUP_COLUMNS,
            "rejected_record_count - count_change AS previous_count",
            "rejected_record_count",
            "count_change",
        )
    )


def reason_trend(validated: DataFrame) -> DataFrame:
    """Return each rule's weekly failure rate per source system, with the previous week's rate."""
    day = col("batch_at").cast("date")
    weekly = validated.withColumn("week_start", date_sub(day, weekday(day)))
    reason_counts = count_by(
        weekly, ["source_system", "week_start", "reject_reason_text"], "records"
    )

    def sum_for_week(column: str, weeks_ago: int, *extra_keys: str) -> Column:
        week_window = Window.partitionBy("source_system", *extra_keys).orderBy(
            unix_date("week_start")
        )
        return F.sum(column).over(
            week_window.rangeBetween(-7 * weeks_ago, -7 * weeks_ago)
        )

    failures = (
        reason_counts.withColumns(
            {
                "total_records": sum_for_week("records", 0),
                "total_before": sum_for_week("records", 1),
            }
        )
        .withColumn("reason_code", explode(reason_codes(col("reject_reason_text"))))
        .groupBy(
            "week_start",
            "source_system",
            "reason_code",
            "total_records",
            "total_before",
        )
        .agg(F.sum("records").alias("failing_records"))
    )
    previous_failures = coalesce(
        sum_for_week("failing_records", 1, "reason_code"), lit(0)
    )
    return failures.select(
        "week_start",
        "source_system",
        "reason_code",
        "failing_records",
        "total_records",
        (col("failing_records") / col("total_records")).alias("failure_rate"),
        (previous_failures / col("total_before")).alias("previous_rate"),
    )


def track_resolution(log: DataFrame, now: Column) -> DataFrame:
    """Track each reject until a later batch has a valid record with the same source key.

    The source key is ``source_system`` and ``provider_id``. ``status`` is resolved, open, or
    untraceable if either is null. For unresolved rejects, ``days_open`` is measured up to ``now``.
    """
    source_keys = ["source_system", "provider_id"]
    records = checkpoint(
        log.select(
            RECORD_KEY,
            *source_keys,
            "reject_reason_text",
            "is_valid_record",
            "batch_at",
        )
    )
    # Sort descending to use an unbounded preceding frame, which Spark evaluates in a single pass.
    later_batches_window = (
        Window.partitionBy(source_keys)
        .orderBy(desc("batch_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_at = when(bool_or("is_valid_record"), col("batch_at"))
    resolved = (
        records.dropna(subset=source_keys)
        .groupBy(*source_keys, "batch_at")
        .agg(valid_at.alias("valid_at"), every("is_valid_record").alias("all_valid"))
        .withColumn("resolved_at", F.min("valid_at").over(later_batches_window))
        .filter("NOT all_valid AND resolved_at IS NOT NULL")
    )
    status = (
        when(isnull("source_system") | isnull("provider_id"), "untraceable")
        .when(isnull("resolved_at"), "open")
        .otherwise("resolved")
    )
    _, rejects = split_valid(records)
    return lookup_join(rejects, resolved, [*source_keys, "batch_at"]).select(
        RECORD_KEY,
        *source_keys,
        "reject_reason_text",
        col("batch_at").alias("rejected_at"),
        status.alias("status"),
        "resolved_at",
        days_between(col("batch_at"), coalesce("resolved_at", now)).alias("days_open"),
    )


def blocked_updates(validated: DataFrame, clean: DataFrame) -> DataFrame:
    """Return providers that have rejected records newer than their published record."""
    published = clean.select(
        "npi",
        col("ingested_at").alias("published_ingested_at"),
        col("network_status").alias("published_status"),
    )
    _, rejects = split_valid(validated)
    is_newer = col("ingested_at") > col("published_ingested_at")
    # The set holds one entry per combination of rules, however many rejects a provider has.
    codes = array_distinct(flatten(collect_set("reject_reasons")))
    hides_termination = expr(
        "count_if(published_status = 'ACTIVE' AND network_status = 'TERMINATED') > 0"
    )
    return (
        lookup_join(rejects, published, ["npi"], "inner", is_newer)
        .groupBy(published.columns)
        .agg(
            count("*").alias("blocked_records"),
            F.max("ingested_at").alias("newest_blocked_at"),
            array_join(sort_array(codes), REASON_SEPARATOR).alias("reason_codes"),
            hides_termination.alias("hides_termination"),
        )
    )


def npi_suggestions(validated: DataFrame, dimension: DataFrame) -> DataFrame:
    """Suggest an NPI for records without a valid one, given a unique TIN, ZIP code and name match.

    Providers are aggregated by match key before the join, so multiple matches cause no fan-out.
    """
    match_keys = ["tin", "zip5", "provider_display_name"]
    candidates = (
        dimension.filter(~is_blank("provider_display_name"))
        .dropna(subset=match_keys)
        .groupBy(match_keys)
        .agg(count("*").alias("candidates"), F.min("npi").alias("candidate"))
    )
    has_invalid_npi = arrays_overlap(
        "reject_reasons", lit(["NPI_NULL", "NPI_NOT_10_DIGITS"])
    )
    records = validated.filter(has_invalid_npi).withColumn(
        "provider_display_name", display_name()
    )
    return lookup_join(records, candidates, match_keys).select(
        RECORD_KEY,
        *LINEAGE_COLUMNS,
        "npi",
        coalesce("candidates", lit(0)).alias("candidates"),
        when(col("candidates") == 1, col("candidate")).alias("suggested_npi"),
    )
