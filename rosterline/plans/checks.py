"""Standalone data quality checks that return violations. An empty result means the check passed."""

from pyspark.sql import DataFrame, SparkSession

from rosterline.operators.checks import between, unique_combination
from rosterline.plans import inputs
from rosterline.providers.columns import FILE_COLUMNS
from rosterline.providers.layers import file_quality
from rosterline.reports import violations


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records missing a required identifier or lineage value."""
    return violations.find_missing_values(inputs.read_standardized(spark, data_dir))


def check_unique_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate lineage keys in the landing table, with the cause of each."""
    return violations.find_duplicate_lineage_keys(
        inputs.table(spark, data_dir, "raw_provider")
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List (NPI, TIN) combinations that occur more than once before deduplication."""
    return unique_combination("npi", "tin").violations(
        inputs.read_standardized(spark, data_dir)
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List provider types and network statuses outside the accepted values, with counts."""
    return violations.find_unaccepted_values(inputs.bronze(spark, data_dir))


def check_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records with a malformed state or ZIP code."""
    return violations.find_malformed_addresses(
        inputs.read_standardized(spark, data_dir)
    )


def check_reject_rate_range(
    spark: SparkSession, data_dir: str, max_reject_rate: float = 0.25
) -> DataFrame:
    """List files whose reject rate exceeds ``max_reject_rate``."""
    file_metrics = file_quality(inputs.validated(spark, data_dir))
    out_of_range = between("reject_rate", 0, max_reject_rate).violations(file_metrics)
    return out_of_range.select(
        *FILE_COLUMNS, "total_records", "rejected_records", "reject_rate"
    )


def check_identifier_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw records without a ten-digit NPI or without a nine-digit TIN."""
    return violations.find_malformed_identifiers(
        inputs.table(spark, data_dir, "raw_provider")
    )


def check_unique_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """List providers with more than one currently active version in the stored history."""
    return violations.doubly_active_providers(
        inputs.table(spark, data_dir, "stored_history")
    )


def check_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List published providers without a usable display name, and the source record to fix."""
    return violations.nameless_providers(inputs.clean(spark, data_dir))


def check_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List overlaps, gaps, and redundant or incorrectly open versions in the stored history."""
    return violations.history_faults(inputs.table(spark, data_dir, "stored_history"))
