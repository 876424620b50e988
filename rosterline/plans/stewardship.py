"""Work lists for data stewards, and views of the published network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rosterline.plans import inputs
from rosterline.providers import layers
from rosterline.reports import identity, network, rejects


def reject_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank files and reject reasons by rejected record count, descending."""
    return rejects.drilldown(layers.rejects(inputs.validated(spark, data_dir)))


def reject_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report run-over-run increases in reject counts by file and reason."""
    rejected = layers.rejects(
        inputs.log(spark, data_dir), col("batch_at").alias("rejected_at")
    )
    return rejects.get_reject_count_changes(
        rejected, inputs.table(spark, data_dir, "load_runs")
    )


def reject_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly validation failures by rule and source system."""
    return rejects.reason_trend(inputs.validated(spark, data_dir))


def reject_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each reject until its source system sends a valid record, to show the open backlog."""
    latest_batch_at = (
        inputs.table(spark, data_dir, "raw_provider").agg(F.max("batch_at")).scalar()
    )
    return rejects.track_resolution(inputs.log(spark, data_dir), latest_batch_at)


def blocked_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers whose data is stale because their newer records were rejected."""
    validated = inputs.kept(inputs.validated(spark, data_dir), "reject_reasons")
    return rejects.blocked_updates(
        validated, layers.get_latest_valid_records(validated)
    )


def reject_npi_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely provider for each record with a missing or malformed NPI."""
    validated = inputs.kept(inputs.validated(spark, data_dir), "reject_reasons")
    return rejects.npi_suggestions(
        validated, layers.to_dimension(layers.get_latest_valid_records(validated))
    )


def cross_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where sources disagree about a provider, and how many match the published value."""
    return network.source_conflicts(inputs.validated(spark, data_dir))


def provider_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export current names, contact details and network status in NPI order."""
    return network.directory(inputs.dimension(spark, data_dir))


def network_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the network by state, type and status, with all subtotals."""
    return network.dashboard(inputs.dimension(spark, data_dir))


def provider_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster NPIs submitted under the same provider ID to detect typos and misassigned IDs."""
    return identity.identity_clusters(inputs.validated(spark, data_dir))


def affiliation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers that are connected through shared billing TINs."""
    return identity.affiliation_groups(inputs.validated(spark, data_dir))


def near_duplicate_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NPI pairs in the same ZIP code whose names have an edit distance of at most two."""
    return identity.near_duplicates(inputs.dimension(spark, data_dir))
