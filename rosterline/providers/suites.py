"""Data quality check suites for stored tables."""

from functools import cache

from pyspark.sql.functions import col

from rosterline.operators.checks import (
    Check,
    Suite,
    accepted_values,
    between,
    has_format,
    not_blank,
    not_null,
    unique,
    unique_combination,
    unique_where,
)
from rosterline.providers.columns import (
    LINEAGE_COLUMNS,
    NETWORK_STATUSES,
    NPI_FORMAT,
    PROVIDER_TYPES,
    RECORD_KEY,
    STATE_FORMAT,
    TIN_FORMAT,
    ZIP_FORMAT,
)


def identifier_format_checks() -> list[Check]:
    """Return checks that NPIs have ten digits, TINs have nine, and neither is null."""
    return [
        has_format("npi", NPI_FORMAT, required=True),
        has_format("tin", TIN_FORMAT, required=True),
    ]


def address_format_checks() -> list[Check]:
    """Return checks that states have two letters and ZIP codes have five digits."""
    return [has_format("state", STATE_FORMAT), has_format("zip5", ZIP_FORMAT)]


def accepted_value_checks() -> list[Check]:
    """Return accepted-value checks for provider type and network status."""
    return [
        accepted_values("provider_type", PROVIDER_TYPES),
        accepted_values("network_status", NETWORK_STATUSES),
    ]


def unique_active() -> Check:
    """Return a check that each NPI has at most one active row."""
    return unique_where("unique_active", "npi", col("network_status") == "ACTIVE")


@cache
def promotion_checks() -> Suite:
    """Return the quality gate checks. History and audits are written only if all of them pass."""
    identifier_checks = [not_null("npi"), not_null("tin"), *identifier_format_checks()]
    return {
        "bronze": [*_primary_key_checks(RECORD_KEY), *map(not_null, LINEAGE_COLUMNS)],
        "validated": [*_primary_key_checks(RECORD_KEY), not_null("provider_sk")],
        "rejects": [*_primary_key_checks(RECORD_KEY), not_null("reject_reason_text")],
        "clean": [
            *_primary_key_checks("provider_sk"),
            *identifier_checks,
            *accepted_value_checks(),
            *address_format_checks(),
            unique_combination("npi", "tin"),
        ],
        "dimension": [
            *_primary_key_checks("provider_sk"),
            *identifier_checks,
            unique("npi"),
            unique_active(),
            not_null("provider_display_name"),
            not_blank("provider_display_name"),
        ],
        "file_quality": [
            *_primary_key_checks("provider_quality_key"),
            not_null("total_records"),
            between("reject_rate", 0, 1),
        ],
    }


@cache
def audit_checks() -> Suite:
    """Return audit table checks. Audits are written after the gate, so failures don't block."""
    return {
        "row_count_audit": [
            *_primary_key_checks("audit_key"),
            not_null("invocation_id"),
        ],
        "reject_summary": [
            *_primary_key_checks("audit_key"),
            not_null("reject_reason_text"),
        ],
    }


def _primary_key_checks(column: str) -> list[Check]:
    return [unique(column), not_null(column)]
