"""Approximate aggregations over the full landing table."""

from pyspark.sql import DataFrame, SparkSession

from rosterline.plans import inputs
from rosterline.reports import estimates


def approx_provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct provider and tax entity counts by source system and month, and overall."""
    return estimates.provider_counts(inputs.table(spark, data_dir, "raw_provider"))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case lag from record time to load time for each source system."""
    return estimates.delivery_lag(inputs.table(spark, data_dir, "raw_provider"))


def approx_frequent_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder and high-frequency NPIs, TINs, phones and emails that pass validation."""
    return estimates.frequent_identifiers(inputs.read_standardized(spark, data_dir))


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the provider overlap between each pair of source systems."""
    return estimates.source_overlap(inputs.table(spark, data_dir, "raw_provider"))
