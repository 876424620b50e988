"""Build rows for the row count and reject summary audit tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from rosterline.functions import surrogate_key
from rosterline.operators.counts import count_by, row_counts
from rosterline.operators.reshape import union_all
from rosterline.providers.columns import FILE_COLUMNS

AUDITED_TABLES = ["bronze", "validated", "clean", "rejects", "dimension"]
REJECT_GROUP_COLUMNS = (*FILE_COLUMNS, "reject_reason_text")


def row_count_audit(
    tables: Mapping[str, DataFrame], run_id: str, run_at: Column
) -> DataFrame:
    """Return one audit row per table with its row count for this run."""
    counts = row_counts(tables).withColumnRenamed("table_name", "model_name")
    return _build_audit_rows(
        counts.withColumns({"invocation_id": lit(run_id), "audited_at": run_at})
    )


def backfill_row_count_audits(validated_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Backfill audit rows for multiple runs, each covering batches at or before its ``run_at``.

    The log is scanned once to count the rows each batch added to each table. Running totals are
    then computed over one row per batch or run.
    """
    valid_npi = when(col("is_valid_record"), col("npi"))
    counts = count_by(
        validated_log.withColumn("npi", valid_npi), ["npi", "batch_at"], "records"
    )
    is_first_batch = (
        row_number().over(Window.partitionBy("npi").orderBy("batch_at")) == 1
    )
    new_provider_count = count_if("is_newcomer")
    batch_deltas = (
        counts.withColumn("is_newcomer", is_first_batch & isnotnull("npi"))
        .groupBy(col("batch_at").alias("audited_at"))
        .agg(
            F.sum("records").alias("bronze"),
            F.sum("records").alias("validated"),
            new_provider_count.alias("clean"),
            F.sum(when(isnull("npi"), col("records"))).alias("rejects"),
            new_provider_count.alias("dimension"),
        )
        .unpivot("audited_at", AUDITED_TABLES, "model_name", "added")
    )
    audits = runs.select(
        "invocation_id",
        col("run_at").alias("audited_at"),
        explode(lit(AUDITED_TABLES)).alias("model_name"),
        lit(0).alias("added"),
    )
    running_total = F.sum("added").over(
        Window.partitionBy("model_name").orderBy("audited_at")
    )
    totals = union_all([batch_deltas, audits]).withColumn("row_count", running_total)
    return _build_audit_rows(totals.filter(isnotnull("invocation_id")))


def reject_summary(rejects: DataFrame, run_at: Column) -> DataFrame:
    """Count rejects per file and distinct combination of reject reasons."""
    return count_by(rejects, REJECT_GROUP_COLUMNS, "rejected_record_count").select(
        surrogate_key(*REJECT_GROUP_COLUMNS).alias("audit_key"),
        "*",
        run_at.alias("audited_at"),
    )


def _build_audit_rows(counts: DataFrame) -> DataFrame:
    key = surrogate_key("invocation_id", "model_name").alias("audit_key")
    return counts.select(key, "invocation_id", "model_name", "row_count", "audited_at")
