"""Layers derived from validated records: rejects, clean, the dimension and file quality."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc_nulls_first,
    isnull,
    lit,
    struct,
    when,
)

from rosterline.functions import rounded_ratio, surrogate_key
from rosterline.operators.ranking import first_per_key
from rosterline.operators.rules import split_valid
from rosterline.providers.columns import (
    CLEAN_COLUMNS,
    DIMENSION_COLUMNS,
    FILE_COLUMNS,
    FILE_QUALITY_COLUMNS,
    PROVIDER_COLUMNS,
    RECORD_KEY,
    REJECT_COLUMNS,
)

# Rank by source timestamp, file and record number. The other columns break ties deterministically.
_RECENCY_COLUMNS = ("ingested_at", "source_file_name", "source_record_number")
_PRECEDENCE_COLUMNS = (
    *_RECENCY_COLUMNS,
    RECORD_KEY,
    *PROVIDER_COLUMNS,
    "source_system",
)


def rejects(validated: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Return invalid records with their lineage, reject reasons and any ``extra_columns``."""
    _, invalid_df = split_valid(validated)
    return invalid_df.select(*REJECT_COLUMNS, *extra_columns)


@cache
def survivor_order() -> tuple[Column, ...]:
    """Return the deduplication sort order, highest precedence first. Nulls count as latest."""
    return tuple(desc_nulls_first(name) for name in _PRECEDENCE_COLUMNS)


def precedence() -> Column:
    """Return ``survivor_order`` as a comparable struct. The greater value takes precedence."""
    return struct(
        *(field for name in _PRECEDENCE_COLUMNS for field in (isnull(name), col(name)))
    )


def latest_records(records: DataFrame, per: Sequence[str] = ("npi",)) -> DataFrame:
    """Return the latest full record for each provider, or for each group of ``per`` columns."""
    return first_per_key(records, per, survivor_order(), leading=len(_RECENCY_COLUMNS))


def get_latest_valid_records(
    validated: DataFrame, *extra_columns: str | Column
) -> DataFrame:
    """Build the clean layer: drop invalid records, then keep the latest record per provider."""
    valid_df, _ = split_valid(validated)
    return latest_records(valid_df.select(*CLEAN_COLUMNS, *extra_columns))


def display_name() -> Column:
    """Return an individual's full name, or the organization name for any other or null type."""
    full_name = concat("provider_first_name", lit(" "), "provider_last_name")
    is_individual = col("provider_type") == "INDIVIDUAL"
    return when(is_individual, full_name).otherwise(col("organization_name"))


def to_dimension(clean: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Convert clean records to dimension rows, adding a display name and dropping file lineage."""
    enriched = clean.withColumns(
        {
            "provider_display_name": display_name(),
            "source_ingested_at": col("ingested_at"),
        }
    )
    return enriched.select(*DIMENSION_COLUMNS, *extra_columns)


def file_quality(validated: DataFrame, **more: Column) -> DataFrame:
    """Compute record counts and reject rate per file, plus any extra aggregates in ``more``.

    Records with a null source system or file name are excluded. Supports streaming input.
    """
    counts = (
        validated.dropna(subset=list(FILE_COLUMNS))
        .groupBy(*FILE_COLUMNS)
        .agg(
            count("*").alias("total_records"),
            count_if(~col("is_valid_record")).alias("rejected_records"),
            *[expr.alias(name) for name, expr in more.items()],
        )
    )
    return _with_rates(counts, list(more))


def add_up_file_quality(parts: DataFrame, **more: Column) -> DataFrame:
    """Merge partial ``file_quality`` aggregates computed over disjoint sets of records."""
    counts = parts.groupBy(*FILE_COLUMNS).agg(
        F.sum("total_records").alias("total_records"),
        F.sum("rejected_records").alias("rejected_records"),
        *[expr.alias(name) for name, expr in more.items()],
    )
    return _with_rates(counts, list(more))


def _with_rates(counts: DataFrame, extra_columns: list[str]) -> DataFrame:
    total = col("total_records")
    rejected = col("rejected_records")
    derived_columns = {
        "provider_quality_key": surrogate_key(*FILE_COLUMNS),
        "accepted_records": total - rejected,
        "reject_rate": rounded_ratio(rejected, total),
    }
    return counts.withColumns(derived_columns).select(
        *FILE_QUALITY_COLUMNS, *extra_columns
    )
