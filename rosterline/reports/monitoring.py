"""Monitoring reports for feed freshness, volume and data quality."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    least,
    length,
    lit,
    row_number,
    sequence,
    trim,
    try_divide,
    when,
)

from rosterline.functions import microseconds, month_of
from rosterline.operators.counts import count_by
from rosterline.operators.freshness import FreshnessThresholds
from rosterline.operators.joins import lookup_join
from rosterline.operators.point_in_time import is_valid_at
from rosterline.operators.ranking import number_rows
from rosterline.providers.audits import REJECT_GROUP_COLUMNS
from rosterline.providers.columns import FILE_COLUMNS, RAW_PROVIDER_COLUMNS
from rosterline.providers.layers import file_quality
from rosterline.session import checkpoint

FEED_FRESHNESS = FreshnessThresholds(
    warn_after=timedelta(hours=24), error_after=timedelta(hours=48)
)


def freshness_by_run(
    landed: DataFrame, runs: DataFrame, thresholds: FreshnessThresholds = FEED_FRESHNESS
) -> DataFrame:
    """Compute table and source system freshness from the batches available as of each run.

    A source system's latest ingestion time is valid from one of its batches to the next. These
    validity intervals are range-joined to the runs, binned by month.
    """
    batch_window = Window.partitionBy("source_system").orderBy("batch_at")
    start = col("batch_at")
    end = col("next_batch_at")
    last_run_at = runs.agg(F.max("run_at")).scalar()
    months = sequence(month_of(start), "last_month", expr("INTERVAL 1 MONTH"))
    intervals = (
        landed.groupBy("source_system", "batch_at")
        .agg(F.max("ingested_at").alias("newest"))
        .withColumn("newest", F.max("newest").over(batch_window))
        .withColumn("next_batch_at", lead(start).over(batch_window))
        .withColumn("last_month", month_of(greatest(start, least(end, last_run_at))))
        .withColumn("month", explode(months))
    )
    run_at = col("run_at")
    monthly_runs = runs.select("invocation_id", run_at, month_of(run_at).alias("month"))
    joined = lookup_join(
        monthly_runs, intervals, ["month"], condition=is_valid_at(run_at, start, end)
    )

    source_system = when(col("scope") == "system", col("source_system"))
    return (
        joined.withColumn("scope", explode(lit(["table", "system"])))
        .filter("scope = 'table' OR source_system IS NOT NULL")
        .groupBy(
            "invocation_id", "run_at", "scope", source_system.alias("source_system")
        )
        .agg(F.max("newest").alias("newest_ingested_at"))
        .withColumns(thresholds.judge(col("newest_ingested_at"), run_at))
    )


def format_audit_report(audit: DataFrame, *then_by: str) -> DataFrame:
    """Format an audit table for display: drop its key and sort the latest run first."""
    return audit.drop("audit_key").orderBy(desc("audited_at"), *then_by)


def reject_summary_listing(summary: DataFrame) -> DataFrame:
    """Return the stored reject summary, newest audit first, with a 1-based ``recency`` rank.

    A group with ``recency`` above 1 has had no rejects since the tables were rebuilt.
    """
    audits = number_rows(
        summary.select("audited_at").distinct(), [desc("audited_at")], "recency"
    )
    return format_audit_report(
        lookup_join(summary, audits, ["audited_at"]), *REJECT_GROUP_COLUMNS
    )


def volume_drift(row_count_audit: DataFrame, usual_runs: int = 7) -> DataFrame:
    """Return audited row counts, newest run first, with each change and its trailing average."""
    run_window = Window.partitionBy("model_name").orderBy("audited_at", "invocation_id")
    run_count = count("*").over(Window.partitionBy("model_name"))
    previous_count = lag("row_count").over(run_window)
    return (
        row_count_audit.withColumn("row_change", col("row_count") - previous_count)
        .select(
            "invocation_id",
            "model_name",
            "audited_at",
            (run_count - row_number().over(run_window) + 1).alias("recency"),
            "row_count",
            "row_change",
            try_divide("row_change", previous_count).alias("change_ratio"),
            avg("row_change")
            .over(run_window.rowsBetween(-usual_runs, -1))
            .alias("usual_change"),
        )
        .orderBy("recency", "model_name")
    )


def degraded_files(
    validated: DataFrame,
    baseline: timedelta = timedelta(days=14),
    margin: Fraction = Fraction(1, 10),
    least_records: int = 20,
) -> DataFrame:
    """Compare each file's reject rate with its source system's over the preceding ``baseline``.

    A file is flagged ``is_degraded`` if it has at least ``least_records`` records and its rate
    exceeds the baseline rate by more than ``margin``.
    """
    files = checkpoint(file_quality(validated, first_batch_at=F.min("batch_at")))
    batch_keys = ["source_system", "first_batch_at"]
    baseline_window = (
        Window.partitionBy("source_system")
        .orderBy(microseconds(col("first_batch_at")))
        .rangeBetween(-(baseline // timedelta(microseconds=1)), -1)
    )
    baselines = (
        files.groupBy(batch_keys)
        .agg(
            F.sum("total_records").alias("total"),
            F.sum("rejected_records").alias("rejected"),
        )
        .select(
            *batch_keys,
            coalesce(F.sum("total").over(baseline_window), lit(0)).alias(
                "baseline_records"
            ),
            F.sum("rejected").over(baseline_window).alias("baseline_rejected"),
        )
    )

    def multiply_exact(left: str, right: str) -> Column:
        return col(left).cast("decimal(15,0)") * col(right).cast("decimal(15,0)")

    # Cross-multiply the rates, since rounding would misclassify a file at the threshold.
    excess = multiply_exact("rejected_records", "baseline_records") - multiply_exact(
        "baseline_rejected", "total_records"
    )
    allowed_excess = (
        multiply_exact("total_records", "baseline_records") * margin.numerator
    )
    is_degraded = (
        (col("baseline_records") > 0)
        & (col("total_records") >= least_records)
        & (excess * margin.denominator > allowed_excess)
    )
    return lookup_join(files, baselines, batch_keys).select(
        *FILE_COLUMNS,
        "first_batch_at",
        "total_records",
        "rejected_records",
        "reject_rate",
        "baseline_records",
        try_divide("baseline_rejected", "baseline_records").alias("baseline_rate"),
        is_degraded.alias("is_degraded"),
    )


def column_profile(landed: DataFrame) -> DataFrame:
    """Return null, blank, padded and exact distinct counts and max length per source and column."""
    unpivoted = landed.unpivot(
        "source_system", list(RAW_PROVIDER_COLUMNS), "column_name", "value"
    )
    value_counts = count_by(
        unpivoted, ["source_system", "column_name", "value"], "records"
    )
    trimmed = trim("value")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("records")).otherwise(0))

    return value_counts.groupBy("source_system", "column_name").agg(
        F.sum("records").alias("total_records"),
        count_where(isnull("value")).alias("null_values"),
        count_where(trimmed == "").alias("blank_values"),
        count_where((trimmed != "") & (trimmed != col("value"))).alias("padded_values"),
        count("value").alias("distinct_values"),
        F.max(length("value")).alias("max_length"),
    )
