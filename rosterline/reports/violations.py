"""Data quality check violations, with the details a data steward needs to fix them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnull,
    lit,
    min_by,
    size,
    struct,
    when,
)

from rosterline.functions import identifier_digits, surrogate_key
from rosterline.operators.checks import not_blank, not_null
from rosterline.operators.counts import count_by
from rosterline.operators.ordered import prepare_ordered_rows
from rosterline.operators.reshape import explode_findings
from rosterline.providers import suites
from rosterline.providers.columns import LINEAGE_COLUMNS, RECORD_KEY, TRACKED_COLUMNS
from rosterline.providers.history import with_version_ids
from rosterline.providers.layers import to_dimension


def find_missing_values(standardized: DataFrame) -> DataFrame:
    """Return one row per null value in a record's required identifier and lineage columns."""
    cases = [
        (not_null(name).selects, {"column_name": lit(name)})
        for name in ("npi", "tin", *LINEAGE_COLUMNS)
    ]
    id_columns = [RECORD_KEY, *LINEAGE_COLUMNS, "provider_id"]
    return explode_findings(standardized, id_columns, cases).select(
        "column_name", *id_columns
    )


def find_malformed_addresses(standardized: DataFrame) -> DataFrame:
    """Return one row per state or ZIP code value that is present but malformed."""
    cases = [
        (
            c.selects,
            {"column_name": lit(c.column_name), "bad_value": col(c.column_name)},
        )
        for c in suites.address_format_checks()
    ]
    id_columns = [RECORD_KEY, *LINEAGE_COLUMNS]
    return explode_findings(standardized, id_columns, cases).select(
        "column_name", "bad_value", *id_columns
    )


def find_malformed_identifiers(landed: DataFrame) -> DataFrame:
    """Return one row per record's NPI or TIN with the wrong digit count, with its raw value."""
    checks = {check.column_name: check for check in suites.identifier_format_checks()}
    normalized = landed.select(
        *LINEAGE_COLUMNS,
        struct(*checks).alias("raw"),
        *[identifier_digits(name).alias(name) for name in checks],
    )
    cases = [
        (
            check.selects,
            {
                "column_name": lit(name),
                "raw_value": col("raw")[name],
                "digits": col(name),
            },
        )
        for name, check in checks.items()
    ]
    return explode_findings(normalized, LINEAGE_COLUMNS, cases).select(
        "column_name", "raw_value", "digits", *LINEAGE_COLUMNS
    )


def find_unaccepted_values(bronze: DataFrame) -> DataFrame:
    """Count occurrences of each provider type and network status that is not an accepted value."""
    cases = [
        (
            c.selects,
            {"column_name": lit(c.column_name), "bad_value": col(c.column_name)},
        )
        for c in suites.accepted_value_checks()
    ]
    return count_by(
        explode_findings(bronze, [], cases), ["column_name", "bad_value"], "n_records"
    )


def find_duplicate_lineage_keys(landed: DataFrame) -> DataFrame:
    """Return each lineage key shared by multiple records, with its ``cause``.

    The cause is ``collision`` if different lineage values have the same hash, ``repeated_in_batch``
    if the key's first batch has duplicates (so all were loaded), and otherwise ``resent``, which
    is harmless.
    """
    cause = (
        when(col("n_triples") > 1, "collision")
        .when(col("first_copies") > 1, "repeated_in_batch")
        .otherwise("resent")
    )
    # Colliding lineage values differ only in which hyphens are delimiters, so the set stays small.
    return (
        count_by(landed, [*LINEAGE_COLUMNS, "batch_at"], "copies")
        .groupBy(surrogate_key(*LINEAGE_COLUMNS).alias(RECORD_KEY))
        .agg(
            F.sum("copies").alias("n_records"),
            size(collect_set("batch_at")).cast("long").alias("n_batches"),
            size(collect_set(struct(*LINEAGE_COLUMNS))).cast("long").alias("n_triples"),
            min_by("copies", "batch_at").alias("first_copies"),
        )
        .filter("n_records > 1")
        .withColumn("cause", cause)
        .drop("first_copies")
    )


def nameless_providers(clean: DataFrame) -> DataFrame:
    """Return published providers whose display name is null or blank, with their lineage."""
    name_column = "provider_display_name"
    published = to_dimension(clean, "source_file_name", "source_record_number")
    problem = when(isnull(name_column), "missing").otherwise("blank").alias("problem")
    violations = not_blank(name_column).violations(published)
    return violations.select(
        "npi", problem, "provider_type", name_column, *LINEAGE_COLUMNS
    )


def doubly_active_providers(history: DataFrame) -> DataFrame:
    """Return providers with more than one open, active version."""
    return (
        with_version_ids(history)
        .filter(isnull("valid_to") & suites.unique_active().selects)
        .groupBy("npi")
        .agg(
            count("*").alias("n_records"),
            F.min("version_id").alias("first_version_id"),
            F.max("version_id").alias("last_version_id"),
        )
        .filter("n_records > 1")
    )


def history_faults(history: DataFrame) -> DataFrame:
    """Compare each version with the provider's next one and return one row per SCD2 violation."""
    versions = with_version_ids(history).select(
        "npi",
        "version_id",
        "valid_from",
        "valid_to",
        struct(*TRACKED_COLUMNS).alias("tracked"),
    )
    paired = (
        prepare_ordered_rows(versions, ["npi"], ["valid_from", "version_id"])
        .next("next", "version_id", "valid_from", "tracked")
        .result()
    )
    valid_to = col("valid_to")
    next_version = col("next")
    violation_conditions = {
        "empty_interval": valid_to <= col("valid_from"),
        "open_not_last": valid_to.isNull() & next_version.isNotNull(),
        "overlap": valid_to > next_version["valid_from"],
        "gap": valid_to < next_version["valid_from"],
        "closed_last": valid_to.isNotNull() & next_version.isNull(),
        "no_change": col("tracked") == next_version["tracked"],
    }
    return explode_findings(
        paired,
        ["version_id", "npi", next_version["version_id"].alias("next_version_id")],
        [
            (condition, {"problem": lit(name)})
            for name, condition in violation_conditions.items()
        ],
    ).select("version_id", "npi", "problem", "next_version_id")
